"""Inbox tables that stage raw input loads for the streaming jobs."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from coldtrail.errors import OutOfOrderError
from coldtrail.functions.dates import instant
from coldtrail.sources import schemas
from coldtrail.sources.landing import Landing
from coldtrail.storage.appendonly import AppendOnlyTable
from coldtrail.storage.location import Location, format_folder_timestamp, stamped_time


@dataclass(frozen=True)
class Inbox:
    """Streaming source with one append-only table per input and one part per load."""

    root: Location

    def _table(self, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.root / name, schemas.get_archive_schema(name))

    def deliver(self, name: str, loaded_at: datetime, df: DataFrame) -> None:
        """Append a load idempotently. Raise ``OutOfOrderError`` if a new load is older than the latest one."""
        table = self._table(name)
        part = format_folder_timestamp(loaded_at)
        existing_parts = table.parts()
        if part in existing_parts:
            return
        if existing_parts and part < existing_parts[-1]:
            raise OutOfOrderError(f"{name} already has a load later than {loaded_at}")
        table.append_once(part, df)

    def catch_up(self, name: str, landing: Landing) -> None:
        """Append a load for each run that landed after the input's latest load, using the run time as ``loaded_at``.

        The send log is cumulative, so only its new lines are appended.
        """
        table = self._table(name)
        for run in landing.runs_after(
            max(map(stamped_time, table.parts()), default=datetime.min)
        ):
            df = run.files.records[name]
            if name == "send_log" and table.parts():
                df = df.distinct().subtract(table.read().select("line").distinct())
            self.deliver(
                name,
                run.run_time,
                df.select(instant(run.run_time).alias("loaded_at"), "*"),
            )

    def stream(self, name: str) -> DataFrame:
        """Read an input as a streaming DataFrame with its declared schema."""
        return self._table(name).stream()

    def load(self, name: str, loaded_at: datetime) -> DataFrame:
        """Read a single load, or return an empty DataFrame if it doesn't exist."""
        table = self._table(name)
        return table.read(
            [
                part
                for part in table.parts()
                if part == format_folder_timestamp(loaded_at)
            ]
        )
