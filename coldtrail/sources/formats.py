"""Readers and writers for the text formats. A path may be a single file or a directory of part files.

Readers take an explicit schema and fail on malformed records. Writers preserve every character, so data
round-trips unchanged.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Approximate file size limits. A JSON array is parsed in a single task's memory, and multiline CSV files
# are not splittable either.
BYTES_PER_JSON_ARRAY = 32 << 20
RECORDS_PER_CSV_FILE = 1_000_000

# Writer options for gzip output, which all readers here support. Gzip is not splittable, hence the record limit.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": "500000",
}

# RFC 4180: header row, embedded quotes doubled, whitespace preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null sentinel that never occurs in text, so only unquoted empty fields are null and "" stays an empty string.
_NONCHARACTER = chr(0xFFFF)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each contain one JSON array of objects."""
    return spark.read.json(path, schema, multiLine=True, mode="FAILFAST")


def write_json_arrays(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write one JSON array per file, limited to ``BYTES_PER_JSON_ARRAY`` unless a single record is larger.

    Each task builds arrays from its own rows, avoiding the full shuffle that an aggregation would require.
    """
    max_bytes = BYTES_PER_JSON_ARRAY

    def build_json_arrays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers: dict[str, bytearray] = {}

        def flush(partition_key: str) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "folder": [partition_key],
                    "json": pa.array([buffers.pop(partition_key) + b"]"], pa.binary()),
                }
            )

        for batch in batches:
            for partition_key, record in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            ):
                if (
                    partition_key in buffers
                    and len(buffers[partition_key]) + len(record) + len(b",\n]\n")
                    > max_bytes
                ):
                    yield flush(partition_key)
                if partition_key in buffers:
                    buffers[partition_key] += b",\n" + record
                else:
                    buffers[partition_key] = bytearray(b"[" + record)
            while sum(map(len, buffers.values())) > 4 * max_bytes:
                yield flush(
                    max(buffers, key=lambda partition_key: len(buffers[partition_key]))
                )
        yield from map(flush, list(buffers))

    data_columns = [column for column in rows.columns if column not in partition_by]
    partition_key = F.to_json(
        F.array(F.lit(""), *(F.col(column).cast("string") for column in partition_by))
    )
    records_df = rows.select(
        partition_key.alias("folder"),
        F.to_json(F.struct(*data_columns)).cast("binary").alias("json"),
    )
    partition_columns = [
        F.from_json("folder", "array<string>")[i].alias(column)
        for i, column in enumerate(partition_by, 1)
    ]
    arrays_df = records_df.mapInArrow(build_json_arrays, records_df.schema).select(
        *partition_columns, F.col("json").cast("string")
    )
    arrays_df.write.partitionBy(*partition_by).options(**options).option(
        "maxRecordsPerFile", 1
    ).text(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one JSON object per line. Unlike JSON arrays, large files in this format are split across tasks."""
    return spark.read.json(path, schema, mode="FAILFAST")


def write_json_lines(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write one JSON object per line."""
    rows.write.partitionBy(*partition_by).options(**options).json(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV, failing if the header does not match the schema or a record has the wrong number of fields."""
    return spark.read.options(**_CSV_DIALECT).csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=_NONCHARACTER,
    )


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with all columns as strings, taking column names from the header."""
    return spark.read.options(**_CSV_DIALECT).csv(path, multiLine=True, mode="FAILFAST")


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    header: bool = True,
    **options: str,
) -> None:
    """Write CSV, by default with a header in every part file. Nulls are written as empty fields."""
    writer = rows.write.partitionBy(*partition_by).options(
        **_CSV_DIALECT, maxRecordsPerFile=RECORDS_PER_CSV_FILE
    )
    writer.options(**options).csv(path, header=header)


def read_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read each line verbatim into the schema's only column."""
    return spark.read.schema(schema).text(path)


def write_lines(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write a single-column DataFrame as text. Nulls are written as empty lines."""
    rows.write.partitionBy(*partition_by).options(**options).text(path)


_FORMATS = {
    "json": (read_json_arrays, write_json_arrays),
    "jsonl": (read_json_lines, write_json_lines),
    "csv": (read_csv, write_csv),
    "txt": (read_lines, write_lines),
}


def _get_format_handlers(path: str) -> tuple[Callable, Callable]:
    extension = path.rpartition(".")[2]
    if extension not in _FORMATS:
        raise ValueError(f"{path} should end in one of: {', '.join(_FORMATS)}")
    return _FORMATS[extension]


def read_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path``, inferring the format from its extension."""
    read_fn, _ = _get_format_handlers(path)
    return read_fn(spark, path, schema)


def write_file(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write to a new ``path``, inferring the format from its extension and passing ``options`` to Spark's writer."""
    _, write_fn = _get_format_handlers(path)
    write_fn(rows, path, partition_by, **options)
