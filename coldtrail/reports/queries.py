"""Report queries that run against an archive directory."""

from pyspark.sql import DataFrame, SparkSession

from coldtrail.plans.dimensions import deduplicate_leads
from coldtrail.plans.staging import stage_leads
from coldtrail.plans.star import Star
from coldtrail.reports import estimates, leads, outreach
from coldtrail.sources.archive import Archive


def lead_changes_per_run(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarize lead history changes per run, to help detect a broken scrape or a mass re-tiering."""
    star = Star.read(spark, archive_dir)
    return leads.changes_per_run(star.leads_with_status, star.archive.runs)


def lead_absences(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report each period in which a lead was missing from the source, and the emails sent to it in that period."""
    star = Star.read(spark, archive_dir, reused=["lead_versions"])
    return leads.absences(star.lead_versions, star.fact_sends)


def lead_transitions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report lead transitions between tiers, confidence levels, verification results and statuses."""
    return leads.transitions(Star.read(spark, archive_dir).lead_versions)


def lead_stock_by_week(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count leads by tier and status as of each Monday."""
    star = Star.read(spark, archive_dir)
    return leads.weekly_lead_counts(
        star.lead_versions, star.archive.newest_time("listings")
    )


def frozen_lead_attributes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find current lead versions that are stale because descriptive changes do not create a new version."""
    star = Star.read(spark, archive_dir)
    return leads.find_stale_attributes(
        star.dim_lead, deduplicate_leads(star.stg_leads, one_load=True)
    )


def lead_mailbox_clusters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Cluster leads linked by shared mailboxes, so that each owner is treated as a single account."""
    return leads.mailbox_clusters(
        stage_leads(Archive(spark, archive_dir).table("listings"))
    )


def funnel_stage_totals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return totals for the seven outreach funnel stages, in order."""
    star = Star.read(spark, archive_dir, reused=["fact_sends"])
    return outreach.funnel_stage_totals(
        star.stg_leads,
        star.stg_lead_status,
        star.mart_weekly_funnel,
        star.mart_reply_rate_by_message_type,
    )


def campaign_performance(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare campaigns, flagging those with too few sends for a reliable rate."""
    star = Star.read(spark, archive_dir, reused=["fact_sends"])
    return outreach.campaign_performance(
        star.campaigns, star.fact_sends, star.human_replies
    )


def send_batches(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarize outcomes by send date and message type, to help detect a bad list or a bad sending day."""
    star = Star.read(spark, archive_dir, reused=["fact_sends"])
    return outreach.send_batches(star.fact_sends, star.fact_replies)


def lead_outreach_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one summary row per contacted lead."""
    star = Star.read(spark, archive_dir, reused=["lead_versions", "fact_sends"])
    return outreach.lead_summary(star.fact_sends, star.fact_replies, star.lead_versions)


def follow_up_threads(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Match each follow-up to its first touch, flagging those sent after a human reply."""
    star = Star.read(spark, archive_dir, reused=["fact_sends"])
    return outreach.follow_up_threads(star.fact_sends, star.human_replies)


def sends_after_bounce(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report campaigns that keep sending to bounced addresses, which harms sender reputation."""
    return outreach.sends_after_bounce(
        Star.read(spark, archive_dir, reused=["fact_sends"]).fact_sends
    )


def outcomes_by_lead_attribute(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute bounce and reply rates by lead attribute, to evaluate tiering and address verification."""
    star = Star.read(
        spark,
        archive_dir,
        reused=["dim_lead", "fact_sends"],
        attributes=outreach.SCREENING_COLUMNS,
    )
    return outreach.outcomes_by_attribute(
        star.fact_sends, star.human_replies, star.dim_lead
    )


def reply_rate_by_category(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute reply rates by app category, using each lead's categories as of send time."""
    star = Star.read(
        spark, archive_dir, reused=["dim_lead", "fact_sends"], attributes=["categories"]
    )
    return outreach.reply_rate_by_category(
        star.fact_sends, star.human_replies, star.dim_lead
    )


def weekly_reply_cohorts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the leads that have replied, by week of first contact."""
    star = Star.read(spark, archive_dir, reused=["fact_sends"])
    return outreach.weekly_cohorts(star.fact_sends, star.human_replies)


def reply_delay_by_campaign(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarize reply delays by campaign, to help schedule follow-ups and tell when a reply rate is final."""
    return outreach.reply_delays(Star.read(spark, archive_dir).fact_replies)


def approx_weekly_reach(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct recipients, to show when the lead list is exhausted."""
    return estimates.weekly_reach(Star.read(spark, archive_dir).stg_sends)


def approx_busiest_domains(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate which recipient domains receive a large share of all sends and so may throttle the sender."""
    return estimates.busiest_domains(Star.read(spark, archive_dir).stg_sends)


def approx_review_quantiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate review count quantiles per load and tier, as a measure of lead size."""
    return estimates.review_quantiles(
        stage_leads(Archive(spark, archive_dir).table("listings"))
    )
