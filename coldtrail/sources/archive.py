"""Archive of all loads, stored as one ``<name>.parquet`` table per input.

A load is the set of rows sharing a ``loaded_at``, and a run is a load of the listings. Each load is a full snapshot
of its file, except for the append-only send log, which stores each line once, under the run that first ingested it.
"""

from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.concurrency import map_concurrently
from coldtrail.functions.dates import instant
from coldtrail.sources import schemas
from coldtrail.sources.delivery import INPUT_FILES, Delivery
from coldtrail.sources.formats import write_file
from coldtrail.sources.lookups import write_lookup
from coldtrail.storage.location import Location
from coldtrail.storage.scratch import create_scratch_folder


class Archive:
    """Reader for an archive directory, optionally limited to loads at or before ``until``.

    Loads are filtered by timestamp literals, so Parquet predicate pushdown can skip the others.
    """

    def __init__(self, spark: SparkSession, path: str, until: datetime | None = None):
        self.spark = spark
        self._root = Location(spark, str(path))
        self._until = until
        self._tables: dict[str, DataFrame] = {}
        self._load_times: dict[str, list[datetime]] = {}

    def as_of_previous_run(self) -> Self:
        """Return the archive as of the second-latest run, or as of the only run if there is just one."""
        return type(self)(
            self.spark, self._root.path, until=min(self.runs[-2:], default=None)
        )

    def table(self, name: str) -> DataFrame:
        """Return all rows of an input or lookup table."""
        if name not in self._tables:
            df = self.spark.read.schema(schemas.get_archive_schema(name)).parquet(
                (self._root / f"{name}.parquet").path
            )
            has_cutoff = self._until is not None and name in schemas.LANDING_SCHEMAS
            self._tables[name] = (
                df.filter(F.col("loaded_at") <= instant(self._until))
                if has_cutoff
                else df
            )
        return self._tables[name]

    def load_times(self, name: str) -> list[datetime]:
        """Collect an input's load timestamps, oldest first. Expect about one per day, regardless of data volume."""
        if name not in self._load_times:
            timestamp_rows = self.table(name).select("loaded_at").distinct().collect()
            self._load_times[name] = sorted(row.loaded_at for row in timestamp_rows)
        return self._load_times[name]

    @property
    def runs(self) -> list[datetime]:
        """The timestamps of all runs, oldest first."""
        return self.load_times("listings")

    def newest_time(self, name: str, until: datetime | None = None) -> datetime | None:
        """Return an input's latest load timestamp, at or before ``until`` if given."""
        return max(
            (ts for ts in self.load_times(name) if until is None or ts <= until),
            default=None,
        )

    def load(self, name: str, loaded_at: datetime | None) -> DataFrame:
        """Return the rows of a single load."""
        return self.table(name).filter(F.col("loaded_at") == instant(loaded_at))

    def file_at(self, name: str, until: datetime | None = None) -> DataFrame:
        """Return a snapshot of an input file as of ``until``, or the latest snapshot by default."""
        if name != "send_log":
            return self.load(name, self.newest_time(name, until))
        log_df = self.table(name)
        return (
            log_df
            if until is None
            else log_df.filter(F.col("loaded_at") <= instant(until))
        )

    def delivery(self, run_at: datetime) -> Delivery:
        """Return snapshots of the four input files as of the given run."""
        return Delivery(
            records={
                name: self.file_at(name, run_at).drop("loaded_at")
                for name in schemas.LANDING_SCHEMAS
            },
            loaded_at={
                name: self.newest_time(name, run_at) for name in schemas.LANDING_SCHEMAS
            },
        )

    def restore_loads(self, name: str) -> Location:
        """Export all loads of an input to scratch space in its source format, partitioned by ``loaded_at``."""
        output_dir = create_scratch_folder(self.spark, "inputs") / INPUT_FILES[name]
        write_file(self.table(name), output_dir.path, partition_by=["loaded_at"])
        return output_dir

    def restore_lookups(self, *names: str) -> Location:
        """Export lookup tables as CSV to a scratch directory and return that directory."""
        output_dir = create_scratch_folder(self.spark, "lookups")
        map_concurrently(
            self.spark,
            lambda name: write_lookup(self.table(name), output_dir, name),
            names,
        )
        return output_dir
