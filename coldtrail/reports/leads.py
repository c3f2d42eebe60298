"""Reports on lead changes over time. Each window partition holds one lead's versions, at most one per run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.columns import (
    differing_columns,
    create_literal_df,
    named_exprs,
    sum_columns,
    union_all,
)
from coldtrail.functions.dates import instant
from coldtrail.operators.components import connected_components
from coldtrail.operators.history import compare_loads
from coldtrail.operators.skew import lookup_join
from coldtrail.plans.dimensions import TRACKED_COLUMNS
from coldtrail.storage.scratch import materialize

# Tracked categorical columns, and untracked descriptive columns that should stay up to date.
LEVEL_COLUMNS = ("tier", "email_confidence", "verify_result", "status")
DESCRIPTIVE_COLUMNS = (
    "name",
    "developer",
    "rating",
    "review_count",
    "price",
    "categories",
)


def changes_per_run(leads: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Count the new, returned, changed, unchanged and removed leads in ``leads_with_status`` for each run."""
    events = compare_loads(leads, "slug", TRACKED_COLUMNS, runs).selectExpr(
        "stack(2, loaded_at, change, if(missing_next, next_load_at, NULL), 'removed') AS (loaded_at, change)"
    )
    all_runs = create_literal_df(
        leads.sparkSession, [(run,) for run in runs], loaded_at="timestamp_ntz"
    )
    counts = named_exprs(
        new_leads="count_if(change = 'new')",
        returned="count_if(change = 'returned')",
        changed="count_if(change = 'changed')",
        unchanged="count_if(change = 'unchanged')",
        removed="count_if(change = 'removed')",
    )
    return (
        union_all([all_runs, events.filter("loaded_at IS NOT NULL")])
        .groupBy("loaded_at")
        .agg(*counts)
    )


def absences(history: DataFrame, fact_sends: DataFrame) -> DataFrame:
    """Return each period when a lead was missing from the source, with the number of emails sent to it then."""
    gaps = history.selectExpr(
        "slug",
        "valid_to AS removed_at",
        "lead(valid_from) OVER (PARTITION BY slug ORDER BY valid_from) AS returned_at",
    ).filter("removed_at IS DISTINCT FROM returned_at")
    daily_sends = fact_sends.groupBy(
        *named_exprs(mailed_slug="slug", midnight="CAST(sent_on AS timestamp_ntz)")
    ).count()
    in_gap = "mailed_slug = slug AND midnight >= removed_at AND (returned_at IS NULL OR midnight < returned_at)"
    return (
        gaps.join(daily_sends, F.expr(in_gap), "left")
        .groupBy("slug", "removed_at", "returned_at")
        .agg(*named_exprs(sends_while_absent="coalesce(sum(count), 0)"))
    )


def transitions(history: DataFrame) -> DataFrame:
    """Count the occurrences and distinct leads for each categorical value change between consecutive versions."""
    version_pairs = history.selectExpr(
        "slug", "valid_from", f"struct({', '.join(LEVEL_COLUMNS)}) AS new"
    ).selectExpr(
        "slug", "new", "lag(new) OVER (PARTITION BY slug ORDER BY valid_from) AS old"
    )
    stack_args = ", ".join(
        f"'{column}', old.{column}, new.{column}" for column in LEVEL_COLUMNS
    )
    return (
        version_pairs.filter("old IS NOT NULL")
        .selectExpr(
            "slug",
            f"stack({len(LEVEL_COLUMNS)}, {stack_args}) AS (attribute, from_value, to_value)",
        )
        .filter("from_value IS DISTINCT FROM to_value")
        .groupBy("attribute", "from_value", "to_value")
        .agg(*named_exprs(transitions="count(*)", leads="count(DISTINCT slug)"))
    )


def weekly_lead_counts(history: DataFrame, last_run: datetime | None) -> DataFrame:
    """Count leads by tier and status as of 00:00 each Monday, up to ``last_run``.

    Versions are pre-aggregated by validity interval, so only a few rows need to be exploded into weeks.
    """
    interval_counts = history.groupBy("valid_from", "valid_to", "tier", "status").agg(
        *named_exprs(leads="count(*)", with_address="count(contact_email)")
    )
    week_ranges = interval_counts.withColumn("last_run", instant(last_run)).selectExpr(
        "*",
        "next_day(date(valid_from - INTERVAL 1 MICROSECOND), 'Monday') AS first_monday",
        "trunc(date(coalesce(valid_to - INTERVAL 1 MICROSECOND, last_run)), 'week') AS last_monday",
    )
    return (
        week_ranges.filter("first_monday <= last_monday")
        .selectExpr(
            "*",
            "explode(sequence(first_monday, last_monday, INTERVAL 7 DAYS)) AS week_start",
        )
        .groupBy("week_start", "tier", "status")
        .agg(*sum_columns("leads", "with_address"))
    )


def find_stale_attributes(dim_lead: DataFrame, latest_leads: DataFrame) -> DataFrame:
    """Return current lead versions whose descriptive columns differ from the latest lead list."""
    attributes_sql = f"struct({', '.join(DESCRIPTIVE_COLUMNS)})"
    current = dim_lead.filter("is_current").selectExpr(
        "slug", "lead_key", "valid_from", f"{attributes_sql} AS stored"
    )
    joined = current.join(
        latest_leads.selectExpr("slug", f"{attributes_sql} AS latest"), "slug"
    )
    return joined.select(
        "slug",
        "lead_key",
        "valid_from",
        differing_columns("stored", "latest", DESCRIPTIVE_COLUMNS).alias(
            "stale_columns"
        ),
        *named_exprs(
            stored_review_count="stored.review_count",
            latest_review_count="latest.review_count",
        ),
    ).filter("stale_columns <> ''")


def mailbox_clusters(stg_leads: DataFrame) -> DataFrame:
    """Cluster leads that are transitively linked by shared email addresses, current or historical.

    Graph nodes are addresses, and only leads with multiple addresses add edges. An address shared by
    many leads is therefore a single node, and most leads never enter the graph.
    """
    lead_emails = stg_leads.filter("slug IS NOT NULL").selectExpr(
        "slug", "contact_email AS address"
    )
    lead_emails = materialize(lead_emails.distinct())
    per_lead = materialize(
        lead_emails.groupBy("slug").agg(
            *named_exprs(home="min(address)", addresses="count(address)")
        )
    )
    edges = lookup_join(
        lead_emails,
        per_lead.filter("addresses > 1"),
        ["slug"],
        "inner",
        spread_by="address",
    )
    components = connected_components(edges.selectExpr("home AS a", "address AS b"))

    # Label leads and addresses in a single join. An address outside the graph is its own component.
    members = union_all(
        [
            per_lead.selectExpr("home AS node", "slug"),
            lead_emails.selectExpr("address AS node").distinct(),
        ]
    ).filter("node IS NOT NULL")
    members = lookup_join(members, components, ["node"], "left", spread_by="slug")
    members = materialize(
        members.selectExpr("slug", "coalesce(component, node) AS component")
    )
    clusters = members.groupBy("component").agg(
        *named_exprs(
            cluster_id="min(slug)",
            cluster_leads="count(slug)",
            cluster_addresses="count_if(slug IS NULL)",
        )
    )
    clustered_leads = lookup_join(
        members.filter("slug IS NOT NULL"),
        clusters,
        ["component"],
        "inner",
        spread_by="slug",
    )
    leads_without_email = per_lead.filter("home IS NULL").selectExpr(
        "slug", "slug AS cluster_id", "1L AS cluster_leads", "0L AS cluster_addresses"
    )
    return leads_without_email.unionByName(clustered_leads.drop("component"))
