"""Warehouse jobs that run against an archive directory. Each returns a summary of what it wrote.

Jobs write to the given output directory, or to a scratch directory by default.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.concurrency import map_concurrently
from coldtrail.errors import JobError, NotFoundError
from coldtrail.functions.columns import union_all
from coldtrail.jobs import dashboard
from coldtrail.jobs.export import EXPORTS, read_exported_records, write_exports
from coldtrail.jobs.refresh import refresh_replies
from coldtrail.jobs.steps import BuildOptions
from coldtrail.plans.answered import ReplyFactBuilder
from coldtrail.plans.dimensions import VERSION_COLUMNS
from coldtrail.plans.facts import LOOKBACK_DAYS
from coldtrail.plans.marts import FEATURE_ATTRIBUTES
from coldtrail.plans.star import Star
from coldtrail.quality.audits import restated_replies
from coldtrail.reports.adhoc import MONTHLY_OUTCOMES_BY_TIER, run_query
from coldtrail.sources.archive import Archive
from coldtrail.sources.delivery import INPUT_FILES
from coldtrail.sources.formats import write_file
from coldtrail.storage.scratch import (
    folder_or_scratch,
    materialize,
    create_scratch_folder,
)
from coldtrail.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_HASHED_KEYS = {
    "dim_lead": "lead_key",
    "fact_sends": "send_id",
    "fact_replies": "reply_id",
}


def _build_export_relations(archive: Archive) -> dict[str, DataFrame]:
    return Star(
        archive, reused=["dim_lead", "fact_sends"], attributes=FEATURE_ATTRIBUTES
    ).relations(EXPORTS)


def _write_relations(warehouse: Warehouse, relations: Mapping[str, DataFrame]) -> None:
    map_concurrently(
        warehouse.spark,
        lambda name: warehouse.replace(name, relations[name]),
        relations,
    )


def export_marts_csv(
    spark: SparkSession, archive_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the marts and the campaign dimension as sorted CSV, then read back and list the exported records."""
    relations = _build_export_relations(Archive(spark, archive_dir))
    return read_exported_records(
        relations,
        write_exports(relations, folder_or_scratch(spark, export_dir, "exports")),
    )


def publish_dashboard_files(
    spark: SparkSession, archive_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard files for the previous run and then the latest run, and compare their metrics."""
    archive = Archive(spark, archive_dir)
    warehouse = Warehouse.open(spark)
    output_dir = folder_or_scratch(spark, export_dir, "dashboard")

    def publish_snapshot(snapshot: Archive, value_column: str) -> DataFrame:
        _write_relations(warehouse, _build_export_relations(snapshot))
        dashboard.publish(spark, warehouse.root.path, output_dir.path)
        return materialize(
            dashboard.read_published_metrics(output_dir).withColumnRenamed(
                "value", value_column
            )
        )

    before_df = publish_snapshot(archive.as_of_previous_run(), "value_before")
    return before_df.join(
        publish_snapshot(archive, "value_after"),
        ["export_name", "row_key", "measure"],
        "full",
    )


def query_stored_warehouse(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write all relations, then query them with SQL for sends and replies by month, campaign and tier."""
    warehouse = Warehouse.open(spark)
    _write_relations(
        warehouse,
        Star.read(
            spark, archive_dir, reused=["dim_lead", "fact_sends", "fact_replies"]
        ).relations(),
    )
    return run_query(spark, warehouse.root.path, MONTHLY_OUTCOMES_BY_TIER)
