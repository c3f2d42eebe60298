"""Publish the exports as single files at fixed paths, for dashboards that can't resolve the ``LATEST`` pointer.

Rows are sorted and serialized in parallel, and the file system concatenates the part files if it supports that.
Otherwise they are streamed through a single writer; if an export is too large for that, read the part files
written by ``export`` instead.
"""

import re
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from coldtrail.concurrency import map_concurrently
from coldtrail.functions.columns import union_all
from coldtrail.jobs.export import EXPORTS, prepare_export
from coldtrail.sources.formats import read_csv_as_text, write_csv
from coldtrail.storage.location import Location
from coldtrail.storage.scratch import create_scratch_folder
from coldtrail.storage.warehouse import Warehouse

# Metric columns shown on the dashboard, keyed by export.
METRIC_COLUMNS = {
    "mart_weekly_funnel": ["emails_sent", "delivered", "human_replies"],
    "mart_reply_rate_by_message_type": [
        "sends",
        "delivered",
        "human_replies",
        "reply_rate",
    ],
}

_PART_FILE_PATTERN = re.compile(r"part-([0-9]+)-.*-c([0-9]+)\.csv")


def publish(spark: SparkSession, warehouse_dir: str, export_dir: str) -> list[Location]:
    """Write each exported warehouse table to ``<name>.csv`` in ``export_dir`` and return the file locations.

    All four are written to temporary files before any is renamed, so a failure never publishes a partial file.
    """
    warehouse = Warehouse.existing(spark, warehouse_dir)
    output_dir = Location(spark, export_dir)

    def write_temp_file(name: str) -> Location:
        export_df = prepare_export(name, warehouse.read(name))
        scratch_dir = create_scratch_folder(spark, "export")
        temp_file = output_dir / f".{name}.{uuid4().hex}.pending"
        temp_file.write_joined(
            ",".join(export_df.columns) + "\n",
            partial(_write_parts, export_df),
            scratch_dir,
        )
        return temp_file

    output_files = [output_dir / f"{name}.csv" for name in EXPORTS]
    for temp_file, output_file in zip(
        map_concurrently(spark, write_temp_file, EXPORTS), output_files, strict=True
    ):
        temp_file.rename_over(output_file)
    return output_files


def read_published_metrics(folder: Location) -> DataFrame:
    """Read and unpivot ``METRIC_COLUMNS`` from the published files, keyed by each file's first column."""

    def read_metrics(name: str) -> DataFrame:
        export_df = read_csv_as_text(folder.spark, (folder / f"{name}.csv").path)
        keyed_df = export_df.selectExpr(
            f"coalesce({export_df.columns[0]}, '') AS row_key", *METRIC_COLUMNS[name]
        )
        metrics_df = keyed_df.unpivot(
            "row_key", METRIC_COLUMNS[name], "measure", "value"
        )
        return metrics_df.selectExpr(
            f"'{name}' AS export_name", "row_key", "measure", "double(value) AS value"
        )

    return union_all(map(read_metrics, METRIC_COLUMNS))


def _write_parts(rows: DataFrame, folder: Location) -> list[str]:
    """Write the rows as headerless CSV and return the part file names in row order."""
    write_csv(rows, folder.path, header=False)
    matches = filter(None, map(_PART_FILE_PATTERN.fullmatch, folder.child_names()))
    return [
        match[0]
        for match in sorted(matches, key=lambda match: (int(match[1]), int(match[2])))
    ]
