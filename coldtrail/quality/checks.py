"""The warehouse's 76 data quality checks: 74 rules and two reconciliation checks."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from coldtrail.functions.columns import named_exprs, sum_columns, union_all
from coldtrail.quality.rules import (
    Relations,
    Rule,
    accepted_values,
    accepted_values_from,
    count_failures,
    not_null,
    relationship,
    unique,
    find_violations,
)

# Accepted values for the categorical columns.
TIERS = ("A", "B", "C", "SKIP")
CONFIDENCE_LEVELS = ("HIGH", "MED", "LOW", "NONE")
VERIFY_RESULTS = ("ok", "catch_all", "invalid")
STATUSES = ("sent", "unsent", "queued", "bounced")
REPLY_KINDS = ("reply", "auto-ack", "redirect", "close")

ROW_COUNT = "row_count"

ONE_CURRENT_VERSION = Rule(
    "dim_lead",
    "one_current_version",
    "",
    suspects="is_current",
    value="slug",
    tolerated=1,
    per_value=True,
)
REPLIES_FOLLOW_SENDS = Rule(
    "fact_replies", "replies_follow_sends", "", suspects="days_to_reply < 0"
)
NO_FUTURE_REPLIES = Rule(
    "stg_replies", "no_future_replies", "", suspects="received_on > date(loaded_at)"
)

RULES = (
    unique("campaigns", "campaign_id"),
    *not_null("campaigns", "campaign_id"),
    unique("message_types", "message_type"),
    *not_null("message_types", "message_type"),
    relationship("message_types", "campaign_id", "campaigns"),
    unique("stg_leads", "slug"),
    *not_null("stg_leads", "slug"),
    accepted_values("stg_leads", "tier", TIERS),
    accepted_values("stg_leads", "email_confidence", CONFIDENCE_LEVELS),
    accepted_values("stg_leads", "verify_result", VERIFY_RESULTS),
    unique("stg_lead_status", "contact_email"),
    *not_null("stg_lead_status", "contact_email", "slug"),
    accepted_values("stg_lead_status", "status", STATUSES),
    unique("stg_sends", "send_id"),
    *not_null("stg_sends", "send_id", "sent_on", "address", "bounced"),
    accepted_values_from("stg_sends", "message_type", "message_types"),
    relationship("stg_sends", "address", "stg_leads", "contact_email"),
    unique("stg_replies", "reply_id"),
    *not_null("stg_replies", "reply_id", "received_on", "address"),
    accepted_values("stg_replies", "kind", REPLY_KINDS),
    relationship("stg_replies", "address", "stg_sends"),
    NO_FUTURE_REPLIES,
    unique("dim_lead", "lead_key"),
    *not_null("dim_lead", "lead_key", "slug", "valid_from", "is_current"),
    accepted_values("dim_lead", "status", (*STATUSES, "none")),
    ONE_CURRENT_VERSION,
    unique("dim_date", "date_day"),
    *not_null("dim_date", "date_day", "week_start"),
    unique("dim_campaign", "campaign_id"),
    *not_null("dim_campaign", "campaign_id"),
    unique("fact_sends", "send_id"),
    *not_null("fact_sends", "send_id", "lead_key", "campaign_id", "date_day"),
    *not_null("fact_sends", "message_type", "touch_number", "bounced", "delivered"),
    relationship("fact_sends", "lead_key", "dim_lead"),
    relationship("fact_sends", "campaign_id", "dim_campaign"),
    relationship("fact_sends", "date_day", "dim_date"),
    unique("fact_replies", "reply_id"),
    *not_null(
        "fact_replies",
        "reply_id",
        "send_id",
        "lead_key",
        "is_human_reply",
        "days_to_reply",
    ),
    accepted_values("fact_replies", "kind", REPLY_KINDS),
    relationship("fact_replies", "send_id", "fact_sends"),
    relationship("fact_replies", "lead_key", "dim_lead"),
    relationship("fact_replies", "date_day", "dim_date"),
    REPLIES_FOLLOW_SENDS,
    unique("mart_weekly_funnel", "week_start"),
    *not_null("mart_weekly_funnel", "week_start", "emails_sent", "human_replies"),
    unique("mart_reply_rate_by_message_type", "message_type"),
    *not_null("mart_reply_rate_by_message_type", "message_type", "sends"),
    unique("mart_ml_training_set", "slug"),
    *not_null("mart_ml_training_set", "slug", "replied", "campaign_id"),
)


def get_rules_as_of(today: date) -> list[Rule]:
    """Return all rules, with the future-reply check using ``today`` instead of each row's load date."""
    as_of_rule = replace(NO_FUTURE_REPLIES, suspects=f"received_on > DATE '{today}'")
    return [as_of_rule if rule is NO_FUTURE_REPLIES else rule for rule in RULES]


def get_rules_by_name(name: str) -> list[Rule]:
    """Return the rules with the given name, such as ``unique``."""
    return [rule for rule in RULES if rule.name == name]


def leads_with_multiple_current_versions(dim_lead: DataFrame) -> DataFrame:
    """Return leads with more than one current version, as an interrupted history merge would leave."""
    violations = find_violations({"dim_lead": dim_lead}, [ONE_CURRENT_VERSION])
    return violations.selectExpr("value AS slug", "occurrences AS current_versions")


def replies_before_send(fact_replies: DataFrame) -> DataFrame:
    """Return replies dated before the send they are attributed to."""
    return fact_replies.filter(REPLIES_FOLLOW_SENDS.suspects).select(
        "reply_id", "days_to_reply"
    )


def future_replies(stg_replies: DataFrame) -> DataFrame:
    """Return replies dated after their load. These would advance the lookback window and skip later arrivals."""
    return stg_replies.filter(NO_FUTURE_REPLIES.suspects).select(
        "loaded_at", "reply_id", "received_on"
    )


def send_count_mismatch(fact_sends: DataFrame, stg_sends: DataFrame) -> DataFrame:
    """Return one row with the fact and staging send counts if they differ, otherwise no rows."""
    combined = union_all(
        [
            fact_sends.selectExpr("1 AS fact_rows"),
            stg_sends.selectExpr("1 AS staging_rows"),
        ]
    )
    return combined.agg(*sum_columns("fact_rows", "staging_rows")).filter(
        "fact_rows <> staging_rows"
    )


def funnel_drift(
    funnel: DataFrame, fact_sends: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return one row of totals if the weekly funnel differs from the facts, else no rows. An empty funnel passes."""
    combined = union_all(
        [
            funnel.select("emails_sent", "human_replies"),
            fact_sends.selectExpr("true AS is_send"),
            replies.select("is_human_reply"),
        ]
    )
    totals = named_exprs(
        emails_sent="sum(emails_sent)",
        sends="count(is_send)",
        human_replies="sum(human_replies)",
        replies="count_if(is_human_reply)",
    )
    return combined.agg(*totals).filter(
        "emails_sent <> sends OR human_replies <> replies"
    )


# Each entry is (checked relation, check name, check function, other input relations).
_RECONCILIATION_CHECKS = (
    ("fact_sends", "send_counts", send_count_mismatch, ("stg_sends",)),
    ("mart_weekly_funnel", "funnel_sums", funnel_drift, ("fact_sends", "fact_replies")),
)


def run_checks(relations: Relations, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Run the rules and their relations' reconciliation checks, returning one row per check with its ``failures``."""
    checked_relations = {rule.relation for rule in rules}
    reconciliations = [
        check_fn(
            relations[relation], *(relations[dependency] for dependency in dependencies)
        ).selectExpr(
            f"'{relation}' AS relation",
            f"'{name}' AS check_name",
            "'' AS column_name",
            "count(*) AS failures",
        )
        for relation, name, check_fn, dependencies in _RECONCILIATION_CHECKS
        if relation in checked_relations
    ]
    return union_all([count_failures(relations, rules), *reconciliations]).selectExpr(
        "*", "failures = 0 AS passed"
    )


def build_row_count_rules(relations: Collection[str]) -> list[Rule]:
    """Build rules that every row fails, so row counts are computed in the same scan as the checks."""
    return [Rule(relation, ROW_COUNT, "", suspects="true") for relation in relations]


def count_nulls(relations: Relations, rules: Sequence[Rule]) -> DataFrame:
    """Return the null count for each ``not_null`` rule, along with its relation's total row count."""
    counts = count_failures(
        relations, [*rules, *build_row_count_rules({rule.relation for rule in rules})]
    )
    with_totals = counts.selectExpr(
        "*", "max(failures) OVER (PARTITION BY relation) AS total_rows"
    )
    return with_totals.filter(f"check_name <> '{ROW_COUNT}'").selectExpr(
        "relation", "column_name", "failures AS null_rows", "total_rows"
    )
