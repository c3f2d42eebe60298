"""The four raw inputs of a single run."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame

from coldtrail.errors import NotFoundError
from coldtrail.functions.dates import instant
from coldtrail.sources import schemas
from coldtrail.sources.formats import read_file
from coldtrail.storage.location import Location

# Default file names in an input directory. The extension determines the format.
INPUT_FILES = {
    "listings": "listings.json",
    "address_status": "address_status.csv",
    "send_log": "send_log.txt",
    "reply_log": "reply_log.txt",
}


@dataclass(frozen=True)
class Delivery:
    """A full snapshot of each input, with its load timestamp (None if the input has not been loaded yet)."""

    records: Mapping[str, DataFrame]
    loaded_at: Mapping[str, datetime | None]

    @classmethod
    def read(
        cls,
        input_dir: Location,
        loaded_at: datetime,
        file_names: Mapping[str, str] = INPUT_FILES,
    ) -> Self:
        """Read the files in an input directory as a single load."""
        missing_files = [
            name for name in file_names.values() if not (input_dir / name).exists()
        ]
        if missing_files:
            raise NotFoundError(f"{input_dir.path} lacks {', '.join(missing_files)}")
        return cls(
            read_inputs(input_dir, file_names),
            dict.fromkeys(schemas.LANDING_SCHEMAS, loaded_at),
        )

    def load(self, name: str) -> DataFrame:
        """Return an input's records with a leading ``loaded_at`` column, as staging expects."""
        return self.records[name].select(
            instant(self.loaded_at[name]).alias("loaded_at"), "*"
        )


def read_inputs(
    input_dir: Location, file_names: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read the four inputs from a directory with their declared schemas."""
    return {
        name: read_file(input_dir.spark, (input_dir / file_names[name]).path, schema)
        for name, schema in schemas.LANDING_SCHEMAS.items()
    }


def read_loads(input_dir: Location, name: str) -> DataFrame:
    """Read all loads of an input from ``loaded_at=<time>`` partition directories."""
    if not any(child.startswith("loaded_at=") for child in input_dir.child_names()):
        return input_dir.spark.createDataFrame([], schemas.get_archive_schema(name))
    return read_file(input_dir.spark, input_dir.path, schemas.get_archive_schema(name))
