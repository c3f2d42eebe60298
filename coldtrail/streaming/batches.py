"""Shared helpers for the streaming jobs."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.session import default_setting
from coldtrail.storage.location import Location
from coldtrail.streaming.inbox import Inbox

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it, no matter how late it arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation combines
    them before the shuffle. Each micro-batch has a single timestamp that is stable across retries, so a row is
    new if and only if all its occurrences share the same timestamp.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def for_each_batch(
    stream_df: DataFrame, job_dir: Location, handler: Callable[[DataFrame, str], None]
) -> None:
    """Call ``handler(batch_df, batch_name)`` for each micro-batch since the checkpoint in ``job_dir``, then stop.

    A failed batch is replayed with the same rows and name. State may grow to include every ID the stream has seen,
    so it is kept in RocksDB instead of on the heap, unless the session configures another state store.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, f"batch-{batch_id:010d}")
        )
        .option("checkpointLocation", (job_dir / "checkpoint").path)
        .trigger(availableNow=True)
    )
    with default_setting(
        stream_df.sparkSession, STATE_STORE_SETTING, _ROCKSDB_PROVIDER
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_load(
    inbox: Inbox,
    name: str,
    job_dir: Location,
    handler: Callable[[DataFrame, datetime], None],
) -> None:
    """Call ``handler(load_df, loaded_at)`` once per new load of an input, oldest first, even if there is a backlog."""

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        for loaded_at in sorted(row.loaded_at for row in batch_df.distinct().collect()):
            handler(inbox.load(name, loaded_at), loaded_at)

    for_each_batch(inbox.stream(name).select("loaded_at"), job_dir, process_batch)
