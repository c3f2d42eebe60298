"""Manually maintained lookup tables: ``campaigns.csv`` and ``message_types.csv``."""

from pyspark.sql import DataFrame

from coldtrail.functions.text import empty_to_null
from coldtrail.sources import schemas
from coldtrail.sources.formats import read_csv, write_csv
from coldtrail.storage.location import Location

_DESCRIPTIVE_COLUMNS = ("campaign_name", "variant", "call_to_action", "description")


def read_lookup(lookup_dir: Location, name: str) -> DataFrame:
    """Read a lookup table with its declared schema, failing on malformed records."""
    return clean_lookup(
        read_csv(
            lookup_dir.spark,
            (lookup_dir / f"{name}.csv").path,
            schemas.LOOKUP_SCHEMAS[name],
        )
    )


def clean_lookup(df: DataFrame) -> DataFrame:
    """Convert empty strings to null in descriptive columns, leaving key columns unchanged."""
    columns_to_clean = [
        column for column in _DESCRIPTIVE_COLUMNS if column in df.columns
    ]
    return df.withColumns(
        {column: empty_to_null(column) for column in columns_to_clean}
    )


def write_lookup(df: DataFrame, lookup_dir: Location, name: str) -> None:
    """Write a lookup table to the path that ``read_lookup`` expects."""
    write_csv(df, (lookup_dir / f"{name}.csv").path)
