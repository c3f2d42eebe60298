"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from coldtrail.errors import JobError
from coldtrail.storage.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Codec for tables with hashed keys. It halves the size of hex strings, which the default Parquet codec cannot shrink.
COMPACT_CODEC = "zstd"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise JobError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Location(spark, _get_scratch_root(spark)).make_temporary_folder(
        f"coldtrail-{purpose}"
    )


def folder_or_scratch(spark: SparkSession, path: str | None, purpose: str) -> Location:
    """Return the directory at ``path``, or a new scratch directory if ``path`` is None."""
    return (
        create_scratch_folder(spark, purpose) if path is None else Location(spark, path)
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates lineage like a checkpoint, but downstream plans still get column pruning, predicate
    pushdown and accurate size statistics.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "table").path
    rows.write.mode("append").parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory if there is none, so MLlib can truncate long lineages."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            create_scratch_folder(spark, "checkpoints").path
        )
