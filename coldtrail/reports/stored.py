"""Reports and audits that run directly on stored warehouse tables, without recomputing them."""

from pyspark.sql import DataFrame

from coldtrail.ml.evaluation import training_readiness
from coldtrail.plans import facts, marts
from coldtrail.quality import audits
from coldtrail.reports import estimates, leads, outreach
from coldtrail.storage.warehouse import Warehouse

_FACTS = ("fact_sends", "fact_replies")
_REPLY_RATE_MART = "mart_reply_rate_by_message_type"

# Maps each report name to its function, followed by its input tables.
STORED_REPORTS = {
    "funnel_stage_totals": (
        outreach.funnel_stage_totals,
        "stg_leads",
        "stg_lead_status",
        "mart_weekly_funnel",
        _REPLY_RATE_MART,
    ),
    "daily_activity": (marts.daily_activity, *_FACTS, "dim_date"),
    "campaign_performance": (outreach.campaign_performance, "campaigns", *_FACTS),
    "send_batches": (outreach.send_batches, *_FACTS),
    "follow_up_threads": (outreach.follow_up_threads, *_FACTS),
    "weekly_reply_cohorts": (outreach.weekly_cohorts, *_FACTS),
    "lead_outreach_summary": (outreach.lead_summary, *_FACTS, "dim_lead"),
    "outcomes_by_lead_attribute": (outreach.outcomes_by_attribute, *_FACTS, "dim_lead"),
    "reply_rate_by_category": (outreach.reply_rate_by_category, *_FACTS, "dim_lead"),
    "reply_delay_by_campaign": (outreach.reply_delays, "fact_replies"),
    "sends_after_bounce": (outreach.sends_after_bounce, "fact_sends"),
    "lead_absences": (leads.absences, "snap_leads", "fact_sends"),
    "lead_transitions": (leads.transitions, "snap_leads"),
    "approx_weekly_reach": (estimates.weekly_reach, "stg_sends"),
    "approx_busiest_domains": (estimates.busiest_domains, "stg_sends"),
    "address_to_lead": (facts.address_to_lead, "stg_leads", "stg_lead_status"),
    "send_version_audit": (audits.send_version_audit, "fact_sends", "dim_lead"),
    "reconcile_rates_with_log": (
        audits.reconcile_rates_with_log,
        "stg_sends",
        _REPLY_RATE_MART,
    ),
    "reconcile_status_with_log": (
        audits.reconcile_status_with_log,
        "stg_lead_status",
        "stg_sends",
    ),
    "training_readiness": (training_readiness, "mart_ml_training_set"),
}


def build_stored_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Build one of ``STORED_REPORTS`` from the tables written by the latest build."""
    report_fn, *table_names = STORED_REPORTS[name]
    return report_fn(*map(warehouse.read, table_names))
