"""Build the lead history and the lead and date dimensions."""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.functions.dates import (
    day_name,
    instant,
    iso_week_label,
    iso_year,
    week_start,
)
from coldtrail.functions.hashing import hash_key
from coldtrail.operators.history import history_from_loads, merge_load
from coldtrail.operators.ranking import first_per_key, deduplicate_sparse
from coldtrail.operators.sieve import BloomFilter
from coldtrail.operators.skew import is_broadcastable, lookup_join

# Columns updated by outreach. Only changes to these columns create a new version of a lead.
TRACKED_COLUMNS = (
    "tier",
    "contact_email",
    "email_confidence",
    "verify_result",
    "status",
)
VERSION_COLUMNS = ("slug", *TRACKED_COLUMNS, "valid_from", "valid_to")

CALENDAR_START = date(2026, 6, 1)
CALENDAR_END = date(2027, 12, 31)


def deduplicate_address_status(stg_lead_status: DataFrame) -> DataFrame:
    """Keep the first status row by priority for each address and load."""
    return first_per_key(
        stg_lead_status.filter("contact_email IS NOT NULL"),
        ["contact_email", "loaded_at"],
        ["priority NULLS LAST", "slug NULLS LAST", "status NULLS LAST"],
    )


def deduplicate_leads(stg_leads: DataFrame, one_load: bool = False) -> DataFrame:
    """Keep one row per load and slug, sorting the other columns descending as a deterministic tiebreaker.

    With ``one_load``, a small table is shuffled by slug alone, so a downstream join on slug can reuse the partitioning.
    """
    order_by = [
        f"{column} DESC"
        for column in stg_leads.columns
        if column not in ("slug", "loaded_at")
    ]
    keys = ["slug"] if one_load else ["slug", "loaded_at"]
    return deduplicate_sparse(stg_leads.filter("slug IS NOT NULL"), keys, order_by)


def leads_with_status(
    stg_leads: DataFrame, stg_lead_status: DataFrame, one_load: bool = False
) -> DataFrame:
    """Deduplicate leads and add each address's status from the same load, defaulting to ``none``."""
    return _with_status(
        deduplicate_leads(stg_leads, one_load), stg_lead_status, key_source=stg_leads
    )


def _with_status(
    leads: DataFrame, stg_lead_status: DataFrame, key_source: DataFrame
) -> DataFrame:
    statuses = deduplicate_address_status(stg_lead_status).select(
        "loaded_at", "contact_email", "status"
    )
    join_keys = ["contact_email", "loaded_at"]
    joined = lookup_join(
        leads, statuses, join_keys, "left", spread_by="slug", key_source=key_source
    )
    return joined.selectExpr(*leads.columns, "coalesce(status, 'none') AS status")


def build_lead_history(
    stg_leads: DataFrame,
    stg_lead_status: DataFrame,
    run_times: Sequence[datetime],
    attributes: Collection[str] | None = None,
) -> DataFrame:
    """Build the SCD Type 2 history from all loads, with the untracked columns in ``attributes`` (default: all).

    Versions are computed from the tracked columns alone. Untracked columns are joined back from the rows that opened
    each version, so they are shuffled once instead of three times. For large tables, a Bloom filter drops nearly all
    other rows before that join.
    """
    leads = deduplicate_leads(stg_leads.filter("loaded_at IS NOT NULL"))
    untracked_cols = [
        column
        for column in leads.columns
        if column not in ("loaded_at", *VERSION_COLUMNS)
    ]
    tracked_df = _with_status(
        leads.drop(*untracked_cols), stg_lead_status, key_source=stg_leads
    )
    versions = history_from_loads(tracked_df, "slug", TRACKED_COLUMNS, run_times)
    attr_cols = [
        column
        for column in untracked_cols
        if attributes is None or column in attributes
    ]
    if attr_cols:
        attr_df = leads.selectExpr("slug", "loaded_at AS valid_from", *attr_cols)
        join_keys = ["slug", "valid_from"]
        if not is_broadcastable(stg_leads):
            # The join implies this filter. Applying it to both consumers of the versions lets Spark reuse the shuffles.
            versions = versions.filter("slug IS NOT NULL AND valid_from IS NOT NULL")
            attr_df = BloomFilter.of(versions, join_keys).passed(attr_df)
        versions = attr_df.join(versions, join_keys)
    ordered_cols = [column for column in leads.columns if column in versions.columns]
    return versions.select(*ordered_cols, "status", "valid_from", "valid_to")


def update_lead_history(
    history: DataFrame | None,
    stg_leads: DataFrame,
    stg_lead_status: DataFrame,
    run_time: datetime,
    last_changed_at: datetime | None = None,
) -> DataFrame:
    """Merge one run's leads and their statuses into the history, which last changed at ``last_changed_at``.

    The status snapshot is applied even if it was loaded in an earlier run.
    """
    run_leads, statuses = (
        df.withColumn("loaded_at", instant(run_time))
        for df in (stg_leads, stg_lead_status)
    )

    def with_status(leads: DataFrame) -> DataFrame:
        return _with_status(leads, statuses, key_source=run_leads).drop("loaded_at")

    leads = deduplicate_leads(run_leads, one_load=True)
    return merge_load(
        history, leads, "slug", TRACKED_COLUMNS, run_time, last_changed_at, with_status
    )


def dim_lead(history: DataFrame) -> DataFrame:
    """Build the lead dimension: every lead version with a surrogate key and an ``is_current`` flag."""
    lead_key = hash_key("slug", F.expr("CAST(valid_from AS string)"))
    return history.select(
        lead_key.alias("lead_key"), "*", F.expr("valid_to IS NULL AS is_current")
    )


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day from ``start`` to ``end`` inclusive, so all rollups share the same week definitions."""
    if end < start:
        raise ValueError(f"the calendar ends on {end}, before its start on {start}")
    days = spark.sql(
        f"SELECT explode(sequence(DATE '{start}', DATE '{end}')) AS date_day"
    )
    return days.withColumns(
        {
            "week_start": week_start("date_day"),
            "iso_year": iso_year("date_day").cast("bigint"),
            "iso_week": F.weekofyear("date_day").cast("bigint"),
            "iso_week_label": iso_week_label("date_day"),
            "month_start": F.trunc("date_day", "month"),
            "year": F.year("date_day").cast("bigint"),
            "day_name": day_name("date_day"),
            "is_weekend": F.expr("weekday(date_day) >= 5"),
        }
    )
