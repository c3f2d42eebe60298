"""Queries that build each star schema relation from an archive directory.

Queries that persist their result accept ``warehouse_dir`` and write to scratch storage if it is omitted.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coldtrail.concurrency import map_concurrently
from coldtrail.plans import marts, staging
from coldtrail.plans.first_contact import build_training_set
from coldtrail.plans.star import Star
from coldtrail.quality.checks import send_count_mismatch
from coldtrail.sources.archive import Archive
from coldtrail.sources.delivery import read_loads
from coldtrail.sources.lookups import read_lookup
from coldtrail.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _stage_files(
    archive: Archive,
    source: str,
    stage_fn: Callable[[DataFrame], DataFrame],
    view_name: str,
    warehouse_dir: str | None,
) -> DataFrame:
    raw_df = read_loads(archive.restore_loads(source), source)
    if source in staging.STRICT_INPUTS:
        warehouse = Warehouse.open(archive.spark, warehouse_dir)
        warehouse.replace(
            f"quarantine_{source}", staging.find_rejected_rows({source: raw_df})
        )
    stage_fn(raw_df).createOrReplaceTempView(view_name)
    return archive.spark.table(view_name)


def stg_leads(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stage all listing loads from JSON array files as the view ``stg_leads``."""
    return _stage_files(
        Archive(spark, archive_dir), "listings", staging.stage_leads, "stg_leads", None
    )


def stg_lead_status(
    spark: SparkSession, archive_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage all status CSV files as the view ``stg_lead_status``, quarantining rows with an invalid priority."""
    archive = Archive(spark, archive_dir)
    return _stage_files(
        archive,
        "address_status",
        staging.stage_lead_status,
        "stg_lead_status",
        warehouse_dir,
    )


def stg_sends(
    spark: SparkSession, archive_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the send log text files as the view ``stg_sends``, quarantining lines without a valid date."""
    archive = Archive(spark, archive_dir)
    return _stage_files(
        archive, "send_log", staging.stage_sends, "stg_sends", warehouse_dir
    )


def stg_replies(
    spark: SparkSession, archive_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage all reply log snapshots as the view ``stg_replies``, quarantining lines without a valid date."""
    archive = Archive(spark, archive_dir)
    return _stage_files(
        archive, "reply_log", staging.stage_replies, "stg_replies", warehouse_dir
    )


def load_message_types(
    spark: SparkSession, archive_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load both CSV lookups into the warehouse and return the message types with a ``known_campaign`` flag."""
    lookup_names = ("message_types", "campaigns")
    lookup_dir = Archive(spark, archive_dir).restore_lookups(*lookup_names)
    warehouse = Warehouse.open(spark, warehouse_dir)
    message_types, campaigns = map_concurrently(
        spark,
        lambda name: warehouse.replace(name, read_lookup(lookup_dir, name)),
        lookup_names,
    )
    known_campaigns = campaigns.selectExpr("campaign_id", "true AS known").distinct()
    return message_types.join(known_campaigns, "campaign_id", "left").selectExpr(
        *message_types.columns, "known IS NOT NULL AS known_campaign"
    )


def dim_campaign(
    spark: SparkSession, archive_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the campaign lookup from CSV and write it as the campaign dimension."""
    lookup_dir = Archive(spark, archive_dir).restore_lookups("campaigns")
    return Warehouse.open(spark, warehouse_dir).replace(
        "dim_campaign", read_lookup(lookup_dir, "campaigns")
    )


def leads_with_status(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the deduplicated leads of each load, joined with the outreach status of their email address."""
    return Star.read(spark, archive_dir).leads_with_status


def dim_lead(
    spark: SparkSession, archive_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the lead dimension: one row per lead version, with its surrogate key and validity interval."""
    return Warehouse.open(spark, warehouse_dir).replace(
        "dim_lead", Star.read(spark, archive_dir).dim_lead
    )


def address_to_lead(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Map each email address to a single lead, even if several listings share the address."""
    return Star.read(spark, archive_dir).address_to_lead


def fact_sends(
    spark: SparkSession, archive_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per email sent, and log a warning if the row count differs from the staged log."""
    star = Star.read(spark, archive_dir)
    written_sends = Warehouse.open(spark, warehouse_dir).replace(
        "fact_sends", star.fact_sends
    )
    mismatch = send_count_mismatch(written_sends, star.stg_sends).first()
    if mismatch:
        logger.warning("fact_sends has %d rows, but the staged log has %d", *mismatch)
    return written_sends


def fact_replies(
    spark: SparkSession, archive_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per inbound message in the latest log, attributed to the first touch it replies to."""
    star = Star.read(spark, archive_dir)
    return Warehouse.open(spark, warehouse_dir).replace(
        "fact_replies", star.fact_replies
    )


def mart_weekly_funnel(
    spark: SparkSession, archive_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write send and inbound message counts per ISO week, including weeks without activity."""
    star = Star.read(spark, archive_dir, reused=["fact_sends"])
    return Warehouse.open(spark, warehouse_dir).replace(
        "mart_weekly_funnel", star.mart_weekly_funnel
    )


def daily_activity(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the funnel at daily grain, so that dashboards can also roll it up by weekday or month."""
    star = Star.read(spark, archive_dir, reused=["fact_sends"])
    return marts.daily_activity(star.fact_sends, star.replies, star.dim_date)


def mart_reply_rate_by_message_type(
    spark: SparkSession, archive_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the send counts and human reply rate for each message type."""
    rates = Star.read(
        spark, archive_dir, reused=["fact_sends"]
    ).mart_reply_rate_by_message_type
    return Warehouse.open(spark, warehouse_dir).replace(
        "mart_reply_rate_by_message_type", rates
    )


def mart_ml_training_set(
    spark: SparkSession, archive_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each contacted lead's features as of its first touch, with its human reply label."""
    training_set = build_training_set(Star.read(spark, archive_dir))
    return Warehouse.open(spark, warehouse_dir).replace(
        "mart_ml_training_set", training_set
    )
