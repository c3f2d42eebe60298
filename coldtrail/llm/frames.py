"""Column expressions and DataFrame transformations shared by the corpus operators."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.session import default_setting
from coldtrail.storage.scratch import materialize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_STRUCT = "row"

_MAX_BROADCAST_BYTES = 128 << 20


def text_or_empty(column: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def utf8_bytes(column: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is reused or referenced in nested lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key from the id and text hash, which identifies a document even with a null or non-unique id."""
    return F.struct(
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def nest_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in ``ROW_STRUCT`` to avoid name collisions with the added ``columns``."""
    return rows.select(
        F.struct("*").alias(ROW_STRUCT),
        *(value.alias(name) for name, value in columns.items()),
    )


def clear_row_field(rows: DataFrame, name: str) -> DataFrame:
    """Empty a text field in ``ROW_STRUCT`` that is also a top-level column, to avoid shuffling it twice."""
    return rows.withColumn(
        ROW_STRUCT, F.col(ROW_STRUCT).withField(f"`{name}`", F.lit(""))
    )


def unnest_row(rows: DataFrame, columns: dict[str, Column] | None = None) -> DataFrame:
    """Flatten ``ROW_STRUCT`` and add ``columns``, overwriting any original columns with the same name."""
    output = {
        name.lower(): F.col(ROW_STRUCT)[name].alias(name)
        for name in rows.schema[ROW_STRUCT].dataType.names
    }
    output |= {
        name.lower(): value.alias(name) for name, value in (columns or {}).items()
    }
    return rows.select(*output.values())


def join_edits(rows: DataFrame, edits: DataFrame, join_keys: list[str]) -> DataFrame:
    """Left join documents to ``edits``, using a shuffle hash join to avoid sorting the full texts."""
    return rows.join(edits.hint("shuffle_hash"), join_keys, "left")


def materialize_texts(rows: DataFrame) -> DataFrame:
    """Materialize a plan that sends full texts through Python workers and so moves far more data than it writes.

    Arrow batches are kept small because the JVM and Python each hold multiple off-heap copies of a batch. Shuffle
    files are cleaned up as soon as the plan finishes instead of at the next garbage collection.
    """
    with (
        default_setting(
            rows.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "8m"
        ),
        default_setting(
            rows.sparkSession,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ),
    ):
        return materialize(rows)


class _PickleByValue:
    """Wrapper that unpickles to the wrapped object, without requiring its class to be importable on the worker."""

    def __init__(self, content: object):
        self.payload = cloudpickle.dumps(content)

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model after checking its size. Each worker reuses its copy, including any caches, across tasks."""
    pickled = _PickleByValue(model)
    if len(pickled.payload) > _MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a model of {len(pickled.payload)} bytes is too large to send to every worker"
        )
    return spark.sparkContext.broadcast(pickled)
