"""CSV exports for a dashboard.

Each export is a directory of part files, so large exports are sorted and written in parallel. Every part has
a header, and reading the parts in file name order preserves the sort order. The four exports are replaced
together, so that a dashboard never mixes two builds: ``LATEST`` points to the current version's subdirectory.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from coldtrail.concurrency import map_concurrently
from coldtrail.functions.columns import union_all
from coldtrail.functions.text import plain_number
from coldtrail.operators.ranking import add_row_numbers
from coldtrail.sources.formats import read_csv, write_csv
from coldtrail.storage.location import Location
from coldtrail.storage.scratch import materialize
from coldtrail.storage.versions import add_version

# Exported relations and their sort keys.
EXPORTS = {
    "mart_weekly_funnel": ("week_start",),
    "mart_reply_rate_by_message_type": ("first_sent_on", "message_type"),
    "mart_ml_training_set": ("sent_on", "slug"),
    "dim_campaign": ("first_sent_on", "campaign_id"),
}
_EXCLUDED_COLUMN = "description"


def prepare_export(name: str, df: DataFrame) -> DataFrame:
    """Drop the excluded column, format doubles without scientific notation, and sort by the export's sort keys."""
    export_df = df.drop(_EXCLUDED_COLUMN)
    double_exprs = {
        column: plain_number(column)
        for column, data_type in export_df.dtypes
        if data_type == "double"
    }
    return export_df.withColumns(double_exprs).orderBy(
        *map(F.asc_nulls_last, EXPORTS[name])
    )


def write_exports(relations: Mapping[str, DataFrame], export_dir: Location) -> Location:
    """Write a new version of the four exports, point ``LATEST`` to it, and return its directory."""

    def write_export(version_dir: Location, name: str) -> None:
        write_csv(
            prepare_export(name, relations[name]), (version_dir / f"{name}.csv").path
        )

    def write_all_exports(version_dir: Location) -> None:
        map_concurrently(export_dir.spark, partial(write_export, version_dir), EXPORTS)

    latest_dir = add_version(export_dir, write_all_exports, details={}).folder
    (export_dir / "LATEST").write_text(latest_dir.name)
    return latest_dir


def read_exported_records(
    relations: Mapping[str, DataFrame], version_dir: Location
) -> DataFrame:
    """Return one row per exported record with its position in the export, first field and field count."""

    def read_export(name: str) -> DataFrame:
        columns = relations[name].drop(_EXCLUDED_COLUMN).columns
        string_schema = StructType(
            [StructField(column, StringType()) for column in columns]
        )
        # The reader rejects any header or record with a different number of fields, so field_count can be a literal.
        return read_csv(
            version_dir.spark, (version_dir / f"{name}.csv").path, string_schema
        ).selectExpr(
            f"'{name}' AS export_name",
            "int(regexp_extract(_metadata.file_name, 'part-([0-9]+)')) AS part",
            "_metadata.file_name",
            "monotonically_increasing_id() AS place_in_file",
            f"coalesce(`{columns[0]}`, '') AS row_key",
            f"{len(columns)} AS field_count",
        )

    df = materialize(union_all(map(read_export, EXPORTS)))
    numbered_df = add_row_numbers(
        df, "position", ["part", "file_name", "place_in_file"], ["export_name"], start=1
    )
    return numbered_df.select("export_name", "position", "row_key", "field_count")
