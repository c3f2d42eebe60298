"""Data quality checks and audits as queries over an archive directory. Results reflect a full warehouse refresh."""

from pyspark.sql import DataFrame, SparkSession

from coldtrail.plans import marts, staging
from coldtrail.plans.facts import LOOKBACK_DAYS
from coldtrail.plans.star import Star
from coldtrail.quality import audits, checks
from coldtrail.quality.rules import get_required_relations, find_violations
from coldtrail.sources.archive import Archive
from coldtrail.storage.warehouse import Warehouse

_REUSED_RELATIONS = ("dim_lead", "fact_sends", "fact_replies")


def _read_star_for_checks(spark: SparkSession, archive_dir: str) -> Star:
    return Star.read(
        spark, archive_dir, _REUSED_RELATIONS, attributes=marts.FEATURE_ATTRIBUTES
    )


def _find_check_violations(
    spark: SparkSession, archive_dir: str, check_name: str
) -> DataFrame:
    rules = checks.get_rules_by_name(check_name)
    relations = _read_star_for_checks(spark, archive_dir).relations(
        get_required_relations(rules)
    )
    return find_violations(relations, rules).drop("check_name")


def check_unique(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return duplicate values in columns declared unique."""
    return _find_check_violations(spark, archive_dir, "unique")


def check_accepted_values(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return values that are not among their column's accepted values."""
    return _find_check_violations(spark, archive_dir, "accepted_values")


def check_relationships(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return foreign key values that are missing from the parent relation."""
    return _find_check_violations(spark, archive_dir, "relationships")


def check_not_null(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the nulls in each column that has a ``not_null`` rule."""
    rules = checks.get_rules_by_name("not_null")
    return checks.count_nulls(
        _read_star_for_checks(spark, archive_dir).relations(
            get_required_relations(rules)
        ),
        rules,
    )


def check_send_counts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row if ``fact_sends`` and ``stg_sends`` have different row counts."""
    star = Star.read(spark, archive_dir)
    return checks.send_count_mismatch(star.fact_sends, star.stg_sends)


def check_funnel_sums(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row if the weekly funnel totals don't match the fact tables."""
    star = Star.read(spark, archive_dir, reused=["fact_sends"])
    return checks.funnel_drift(star.mart_weekly_funnel, star.fact_sends, star.replies)


def check_no_future_replies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return replies dated after their load date, across all loads."""
    return checks.future_replies(
        staging.stage_replies(Archive(spark, archive_dir).table("reply_log"))
    )


def quality_report(
    spark: SparkSession, archive_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all data quality checks and write their failure counts to the warehouse."""
    report = checks.run_checks(_read_star_for_checks(spark, archive_dir).relations())
    return Warehouse.open(spark, warehouse_dir).replace("quality_report", report)


def rejected_raw_rows(
    spark: SparkSession,
    archive_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine the raw rows that staging rejects. In ``strict`` mode, raise afterwards if there are any."""
    archive = Archive(spark, archive_dir)
    rejected = staging.find_rejected_rows(
        {name: archive.table(name) for name in staging.STRICT_INPUTS}
    )
    quarantined = Warehouse.open(spark, warehouse_dir).replace("quarantine", rejected)
    if strict:
        staging.raise_if_rejected(quarantined)
    return quarantined


def lenient_cast_losses(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the scraped values that lenient casts convert to null, per load."""
    return audits.lenient_cast_losses(Archive(spark, archive_dir).table("listings"))


def reply_log_edits(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the entries manually added or removed between snapshots of the reply log."""
    archive = Archive(spark, archive_dir)
    replies = staging.stage_replies(archive.table("reply_log"))
    return audits.reply_log_edits(replies, archive.load_times("reply_log"))


def reply_lookback_audit(
    spark: SparkSession, archive_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count, per run, the replies the incremental refresh loaded and those older than its lookback window."""
    archive = Archive(spark, archive_dir)
    load_time_by_run = {
        run: archive.newest_time("reply_log", run) for run in archive.runs
    }
    replies = staging.stage_replies(archive.table("reply_log"))
    return audits.reply_lookback_audit(replies, load_time_by_run, lookback_days)


def reply_lateness(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure how late replies are logged, to help size the lookback window by what each length would miss."""
    return audits.reply_lateness(
        staging.stage_replies(Archive(spark, archive_dir).table("reply_log"))
    )


def dropped_sends(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each logged send that is missing from ``fact_sends``, with the reason."""
    star = Star.read(spark, archive_dir)
    # Every slug that was ever listed has a version, so there is no need to build the history to find them.
    all_listings = star.archive.table("listings")
    return audits.dropped_sends(
        star.stg_sends, star.message_types, star.address_to_lead, all_listings
    )


def unattributed_replies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return inbound messages with no matching first-touch send, with the reason."""
    star = Star.read(spark, archive_dir)
    return audits.unattributed_replies(star.replies, star.stg_sends, star.fact_sends)


def send_version_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count sends whose lead version wasn't valid at send time, which leaks future data into training."""
    star = Star.read(spark, archive_dir, reused=["lead_versions"])
    return audits.send_version_audit(star.fact_sends, star.lead_versions)


def restated_sends(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return sends from the previous build that the latest build dropped or changed."""
    star = Star.read(spark, archive_dir, reused=["lead_versions"])
    earlier_runs = star.archive.runs[:-1]
    previous_sends = (
        star.fact_sends_at(earlier_runs[-1])
        if earlier_runs
        else star.fact_sends.filter("false")
    )
    return audits.restated_sends(previous_sends, star.fact_sends)


def reconcile_rates_with_log(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare the reply rate mart's volumes with counts taken directly from the send log."""
    star = Star.read(spark, archive_dir)
    return audits.reconcile_rates_with_log(
        star.stg_sends, marts.sends_by_type(star.fact_sends)
    )


def reconcile_status_with_log(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return addresses whose outreach status is inconsistent with the send log."""
    star = Star.read(spark, archive_dir)
    return audits.reconcile_status_with_log(star.stg_lead_status, star.stg_sends)
