"""A directory of named Parquet tables. Every change to a table is atomic.

Tables in which only recent data changes are partitioned. A new version rewrites only the partitions that can change,
and its commit metadata references the older versions that hold the rest.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldtrail.errors import NotFoundError
from coldtrail.session import default_setting
from coldtrail.storage.location import Location
from coldtrail.storage.scratch import COMPACT_CODEC, folder_or_scratch
from coldtrail.storage.versions import (
    Version,
    add_version,
    current_version,
    superseded_versions,
)

_PART = "part"


@dataclass(frozen=True)
class Warehouse:
    """Named tables with snapshot reads: a DataFrame keeps its rows even after its table is replaced."""

    root: Location

    @classmethod
    def open(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Open the warehouse at ``path``, or create one in scratch space if ``path`` is None."""
        return cls(folder_or_scratch(spark, path, "warehouse"))

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Self:
        """Open the warehouse at ``path``, raising ``NotFoundError`` if it does not exist."""
        if not Location(spark, path).exists():
            raise NotFoundError(f"there is no warehouse at {path}")
        return cls.open(spark, path)

    @property
    def spark(self) -> SparkSession:
        """The session that reads and writes the tables."""
        return self.root.spark

    def find(self, name: str, without: Collection[str] = ()) -> DataFrame | None:
        """Read a table's current version, excluding the partitions in ``without``. Return None for a missing table."""
        version = current_version(self.root / name)
        return self._rows(name, version, without) if version else None

    def read(self, name: str, without: Collection[str] = ()) -> DataFrame:
        """Read a table's current version, raising ``NotFoundError`` if the table does not exist."""
        df = self.find(name, without)
        if df is None:
            raise NotFoundError(f"{self.root.path} has no table {name}")
        return df

    def parts(self, name: str) -> list[str]:
        """Return a table's sorted partition labels, or an empty list if it is unpartitioned."""
        return sorted(self._details(name).get("parts", {}))

    def notes(self, name: str) -> dict:
        """Return the custom metadata recorded in the table's latest commit."""
        return self._details(name).get("notes", {})

    def replace(self, name: str, df: DataFrame, notes: dict | None = None) -> DataFrame:
        """Overwrite a table with ``df``, which may be derived from that table, and return the stored result."""
        metadata = {"schema": df.schema.jsonValue(), "notes": notes or {}}
        version = add_version(
            self.root / name,
            lambda target: df.write.parquet(target.path, compression=COMPACT_CODEC),
            metadata,
        )
        return self._rows(name, version)

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        keep: Collection[str] = (),
        build_notes: Callable[[DataFrame], dict] = lambda written_df: {},
    ) -> DataFrame:
        """Replace all partitions not in ``keep`` with ``df``, partitioned by ``partition_expr``. Return the full table."""
        retained = {
            partition: version_name
            for partition, version_name in self._details(name).get("parts", {}).items()
            if partition in keep
        }

        def write_partitions(version_dir: Location) -> dict:
            # Without concurrent output writers, Spark would sort all rows by the partition column.
            with default_setting(
                self.spark, "spark.sql.maxConcurrentOutputFileWriters", "4"
            ):
                df.withColumn(_PART, partition_expr).write.partitionBy(_PART).parquet(
                    version_dir.path, compression=COMPACT_CODEC
                )
            written = dict.fromkeys(
                _list_partition_labels(version_dir), version_dir.name
            )
            if overlap := sorted(written.keys() & retained.keys()):
                raise ValueError(
                    f"new rows of {name} belong to parts that were to be kept: {', '.join(overlap)}"
                )
            return {
                "parts": retained | written,
                "notes": build_notes(self._read_parts(name, df.schema, written)),
            }

        return self._rows(
            name,
            add_version(
                self.root / name, write_partitions, {"schema": df.schema.jsonValue()}
            ),
        )

    def superseded(self, name: str) -> list[Location]:
        """Return the old version and partition directories that the table no longer references."""
        partition_versions = self._details(name).get("parts", {})
        unreferenced_dirs = []
        for version_dir in superseded_versions(self.root / name):
            if version_dir.name in partition_versions.values():
                rewritten = [
                    partition
                    for partition in _list_partition_labels(version_dir)
                    if partition_versions.get(partition) != version_dir.name
                ]
                unreferenced_dirs += [
                    version_dir / f"{_PART}={partition}" for partition in rewritten
                ]
            else:
                unreferenced_dirs.append(version_dir)
        return unreferenced_dirs

    def _details(self, name: str) -> dict:
        version = current_version(self.root / name)
        return version.details if version else {}

    def _rows(
        self, name: str, version: Version, without: Collection[str] = ()
    ) -> DataFrame:
        schema = StructType.fromJson(version.details["schema"])
        if "parts" not in version.details:
            return self.spark.read.schema(schema).parquet(version.folder.path)
        partition_versions = {
            partition: version_name
            for partition, version_name in version.details["parts"].items()
            if partition not in without
        }
        return self._read_parts(name, schema, partition_versions)

    def _read_parts(
        self, name: str, schema: StructType, partition_versions: dict[str, str]
    ) -> DataFrame:
        paths = [
            (self.root / name / version_name / f"{_PART}={partition}").path
            for partition, version_name in partition_versions.items()
        ]
        return self.spark.read.schema(schema).parquet(*paths)


def _list_partition_labels(version_dir: Location) -> list[str]:
    return [
        child.removeprefix(f"{_PART}=")
        for child in version_dir.child_names()
        if child.startswith(f"{_PART}=")
    ]
