"""An append-only Parquet table made of named parts, each published atomically and at most once."""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coldtrail.storage.location import Location


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table whose parts are staged and then renamed into place. Requires a file system with atomic renames."""

    root: Location
    schema: StructType | str

    @property
    def _published(self) -> Location:
        return self.root / "parts"

    def parts(self) -> list[str]:
        """Return the sorted names of the published parts."""
        return self._published.child_names()

    def append_once(self, part_name: str, df: DataFrame) -> None:
        """Append ``df`` as a named part. Idempotent: an existing part is left unchanged."""
        target_dir = self._published / part_name
        if target_dir.exists():
            # A replayed micro-batch must still be fully consumed, or its state is not committed.
            df.write.format("noop").mode("append").save()
            return
        staging_dir = self.root / "pending" / uuid4().hex
        df.write.parquet(staging_dir.path)
        self._published.make_folder()
        staging_dir.rename(target_dir)

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the given parts, or all parts by default."""
        paths = [
            (self._published / part).path
            for part in (self.parts() if parts is None else parts)
        ]
        return self.root.spark.read.schema(self.schema).parquet(*paths)

    def stream(self) -> DataFrame:
        """Read the table as a stream. Each micro-batch contains one or more complete parts."""
        self._published.make_folder()
        reader = self.root.spark.readStream.schema(self.schema)
        return reader.parquet(self._published.path, recursiveFileLookup=True)
