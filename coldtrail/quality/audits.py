"""Audits that explain dropped, changed or inconsistent data in the staging and fact tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.columns import (
    create_literal_df,
    named_exprs,
    sum_columns,
    union_all,
)
from coldtrail.functions.dates import instant
from coldtrail.operators.history import compare_loads
from coldtrail.operators.skew import lookup_join
from coldtrail.plans.dimensions import deduplicate_address_status
from coldtrail.plans.staging import LENIENT_PARSERS


def lenient_cast_losses(listings: DataFrame) -> DataFrame:
    """Count parsed, blank and invalid scraped values per load and field, and report the most common invalid value."""
    parse_results = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("raw"),
            F.isnotnull(parse(field)).alias("ok"),
        )
        for field, parse in LENIENT_PARSERS.items()
    ]
    counts = (
        listings.select("loaded_at", F.inline(F.array(*parse_results)))
        .groupBy(
            "loaded_at",
            "field",
            "ok",
            F.expr("if(NOT ok AND trim(raw) <> '', raw, NULL) AS fault"),
        )
        .agg(*named_exprs(n="count(*)"))
    )
    return counts.groupBy("loaded_at", "field").agg(
        *named_exprs(
            parsed="sum(if(ok, n, 0))",
            blank="sum(if(NOT ok AND fault IS NULL, n, 0))",
            unreadable="sum(if(fault IS NOT NULL, n, 0))",
            commonest_unreadable="min_by(fault, struct(-n, fault)) FILTER (WHERE fault IS NOT NULL)",
        )
    )


def reply_log_edits(
    stg_replies: DataFrame, load_times: Sequence[datetime]
) -> DataFrame:
    """Return the replies added or removed in each reply log snapshot, compared with the previous one."""
    snapshots = stg_replies.filter("reply_id IS NOT NULL").distinct()
    edits = compare_loads(snapshots, "reply_id", [], load_times).selectExpr(
        "*",
        """stack(2, 'entered', if(change = 'unchanged', NULL, loaded_at),
                    'withdrawn', if(missing_next, next_load_at, NULL)) AS (edit, edited_at)""",
    )
    return edits.filter(
        F.col("edited_at") > instant(min(load_times, default=None))
    ).selectExpr(
        "edited_at AS loaded_at",
        "reply_id",
        "edit",
        "received_on",
        "kind",
        "address",
        "CAST(datediff(date(edited_at), received_on) AS bigint) AS age_days",
    )


def dropped_sends(
    stg_sends: DataFrame,
    message_types: DataFrame,
    address_leads: DataFrame,
    known_leads: DataFrame,
) -> DataFrame:
    """Report why log lines are missing from ``fact_sends``. ``known_leads`` holds every slug that has a version."""
    line_counts = stg_sends.groupBy("sent_on", "message_type", "address").agg(
        *named_exprs(lines="count(*)")
    )
    line_counts = line_counts.withColumn(
        "group_hash", F.xxhash64("sent_on", "message_type", "address")
    )
    known_slugs = known_leads.selectExpr("slug", "true AS has_version").distinct()
    address_lookup = lookup_join(
        address_leads.select("address", "slug"),
        known_slugs,
        ["slug"],
        "left",
        spread_by="address",
    )
    sends_with_type = lookup_join(
        line_counts, message_types, ["message_type"], "left", spread_by="group_hash"
    )
    sends_with_lead = lookup_join(
        sends_with_type,
        address_lookup,
        ["address"],
        "left",
        spread_by="group_hash",
        key_source=line_counts,
    )
    sends_with_reason = sends_with_lead.selectExpr(
        "*",
        """CASE WHEN message_type IS NULL OR address IS NULL THEN 'incomplete'
                WHEN touch_number IS NULL THEN 'unknown_type'
                WHEN slug IS NULL THEN 'no_lead'
                WHEN has_version IS NULL THEN 'no_version'
                ELSE 'repeated' END AS reason""",
    )
    return sends_with_reason.selectExpr(
        "sent_on",
        "message_type",
        "address",
        "reason",
        "lines - int(reason = 'repeated') AS lines_lost",
    ).filter("lines_lost > 0")


def unattributed_replies(
    replies: DataFrame, stg_sends: DataFrame, fact_sends: DataFrame
) -> DataFrame:
    """Return inbound messages with no first touch to their address on or before their date, with the reason."""
    send_stats = (
        union_all(
            [
                stg_sends.select("address"),
                fact_sends.select("address", "touch_number", "sent_on"),
            ]
        )
        .groupBy("address")
        .agg(
            *named_exprs(
                loaded_sends="count(sent_on)",
                first_touch_on="min(if(touch_number = 1, sent_on, NULL))",
            )
        )
    )
    enriched_replies = lookup_join(
        replies, send_stats, ["address"], "left", spread_by="reply_id"
    )
    return enriched_replies.filter(
        "(first_touch_on <= received_on) IS NOT TRUE"
    ).selectExpr(
        "reply_id",
        "received_on",
        "kind",
        "address",
        """CASE WHEN loaded_sends IS NULL THEN 'never_mailed'
                WHEN loaded_sends = 0 THEN 'sends_dropped'
                WHEN first_touch_on IS NULL THEN 'no_first_touch'
                ELSE 'before_first_touch' END AS reason""",
        "first_touch_on",
    )


def send_version_audit(fact_sends: DataFrame, dim_lead: DataFrame) -> DataFrame:
    """Count the sends per campaign that fall before, within or after their lead version's validity interval."""
    send_counts = fact_sends.groupBy("lead_key", "campaign_id", "sent_on").agg(
        *named_exprs(sends="count(*)", first_touches="count_if(touch_number = 1)")
    )
    version_matches = send_counts.join(dim_lead, "lead_key").selectExpr(
        "*",
        """CASE WHEN valid_from > CAST(sent_on AS timestamp_ntz) THEN 'before_history'
                WHEN valid_to <= CAST(sent_on AS timestamp_ntz) THEN 'after_removal'
                ELSE 'in_force' END AS version_match""",
        "greatest(datediff(date(valid_from), sent_on), datediff(sent_on, date(valid_to)), 0) AS days_off",
    )
    return version_matches.groupBy("campaign_id", "version_match").agg(
        *sum_columns("sends", "first_touches"),
        *named_exprs(
            leads="count(DISTINCT slug)", max_days_off="CAST(max(days_off) AS bigint)"
        ),
    )


def restated_sends(old_sends: DataFrame, new_sends: DataFrame) -> DataFrame:
    """Return the ``old_sends`` that are dropped, relinked or have a different bounce flag in ``new_sends``."""
    new_values = new_sends.selectExpr(
        "send_id",
        "lead_key AS new_lead_key",
        "slug AS new_slug",
        "bounced AS new_bounced",
    )
    comparison = old_sends.join(new_values, "send_id", "left").selectExpr(
        "send_id",
        """CASE WHEN new_lead_key IS NULL THEN 'dropped'
                WHEN new_lead_key <> lead_key THEN 'relinked'
                WHEN new_bounced <> bounced THEN 'bounced_later' END AS change""",
        "sent_on",
        "address",
        "slug AS old_slug",
        "new_slug",
    )
    return comparison.filter("change IS NOT NULL")


def restated_replies(old_replies: DataFrame, new_replies: DataFrame) -> DataFrame:
    """Return the replies added, removed or reattributed between two versions of the reply fact table."""

    def pack_into_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            "reply_id", f"struct(received_on, kind, send_id, lead_key) AS {alias}"
        )

    comparison = pack_into_struct(old_replies, "old").join(
        pack_into_struct(new_replies, "new"), "reply_id", "full"
    )
    return comparison.filter("NOT old <=> new").selectExpr(
        "reply_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'reattributed' END AS change",
        "coalesce(new.received_on, old.received_on) AS received_on",
        "coalesce(new.kind, old.kind) AS kind",
        "old.send_id AS old_send_id",
        "new.send_id AS new_send_id",
        "old.lead_key AS old_lead_key",
        "new.lead_key AS new_lead_key",
    )


def reconcile_rates_with_log(stg_sends: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare send and bounce counts per message type between the send log and the reply rate mart."""
    combined_counts = union_all(
        [
            stg_sends.selectExpr(
                "message_type", "1 AS logged_sends", "int(bounced) AS logged_bounces"
            ),
            rates.selectExpr(
                "message_type", "sends AS mart_sends", "bounced AS mart_bounces"
            ),
        ]
    )
    totals = combined_counts.groupBy("message_type").agg(
        *sum_columns("logged_sends", "logged_bounces", "mart_sends", "mart_bounces")
    )
    return totals.selectExpr(
        "*",
        "logged_sends - mart_sends AS missing_sends",
        "logged_sends = mart_sends AND logged_bounces = mart_bounces AS agrees",
    )


def reconcile_status_with_log(
    stg_lead_status: DataFrame, stg_sends: DataFrame
) -> DataFrame:
    """Return the addresses in a single status file whose status is inconsistent with the send log."""
    send_outcomes = stg_sends.groupBy(F.col("address").alias("contact_email")).agg(
        *named_exprs(
            outcome="if(any(bounced), 'bounced', 'sent')", last_sent_on="max(sent_on)"
        )
    )
    return (
        deduplicate_address_status(stg_lead_status)
        .join(send_outcomes, "contact_email", "left")
        .selectExpr(
            "contact_email",
            "status",
            "coalesce(outcome, 'unsent') AS log_status",
            "last_sent_on",
        )
        .filter("NOT if(status = 'queued', 'unsent', status) <=> log_status")
    )


def reply_lookback_audit(
    stg_replies: DataFrame,
    load_time_by_run: Mapping[datetime, datetime | None],
    lookback_days: int,
) -> DataFrame:
    """Count the replies that each incremental refresh inserted, replaced and missed.

    ``load_time_by_run`` maps each run to the reply log load it read.

    No refresh needs to be replayed. A run's latest candidate is either stored or older than the high-water mark,
    so the cutoffs can be derived from the logs alone. Cutoffs never decrease, so a reply is stored if and only if
    it was within the lookback window of the first run that read it.
    """
    runs = create_literal_df(
        stg_replies.sparkSession,
        load_time_by_run.items(),
        run="timestamp_ntz",
        loaded_at="timestamp_ntz",
    )
    replies = stg_replies.filter("reply_id IS NOT NULL")
    latest_dates = replies.groupBy("loaded_at").agg(
        *named_exprs(newest="max(received_on)")
    )
    prior_runs_window = (
        "OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    cutoffs = runs.join(latest_dates, "loaded_at", "left").selectExpr(
        "run",
        "loaded_at",
        f"date_sub(max(newest) {prior_runs_window}, {lookback_days}) AS cutoff",
    )
    # The cutoffs are safe to broadcast: like the result, they have only one row per run.
    candidates = (
        replies.select("loaded_at", "reply_id", "received_on")
        .distinct()
        .join(F.broadcast(cutoffs), "loaded_at")
        .selectExpr("run", "reply_id", "(received_on < cutoff) IS NOT TRUE AS in_time")
    )
    reply_window = "OVER (PARTITION BY reply_id ORDER BY run)"
    outcomes = candidates.selectExpr(
        "run",
        "1 AS candidates",
        f"int(in_time AND row_number() {reply_window} = 1) AS inserted",
        f"int(in_time AND row_number() {reply_window} > 1) AS replaced",
        f"int(NOT first(in_time) {reply_window}) AS missed",
    )
    counts_by_run = (
        union_all([cutoffs, outcomes])
        .groupBy(F.col("run").alias("loaded_at"))
        .agg(
            *named_exprs(cutoff="max(cutoff)"),
            *sum_columns("candidates", "inserted", "replaced", "missed"),
        )
    )
    return counts_by_run.selectExpr(
        "*", "sum(inserted) OVER (ORDER BY loaded_at) AS stored_rows"
    )


def reply_lateness(stg_replies: DataFrame) -> DataFrame:
    """For each lookback length, count the replies that require exactly that length and those it would still miss.

    A reply's required lookback is the number of days from its date to the latest reply date in the snapshots
    loaded before it first appeared.
    """
    replies = stg_replies.filter("reply_id IS NOT NULL")
    first_seen = replies.groupBy("reply_id", "received_on").agg(
        *named_exprs(entered_at="min(loaded_at)")
    )
    # The unpartitioned windows below process at most one row per load and date.
    daily_counts = first_seen.groupBy("entered_at", "received_on").agg(
        *named_exprs(replies="count(*)")
    )
    prior_loads_frame = (
        "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"
    )
    lateness = f"datediff(max(received_on) OVER (ORDER BY entered_at {prior_loads_frame}), received_on)"
    return (
        daily_counts.selectExpr(
            "replies", f"bigint(greatest({lateness}, 0)) AS lookback_days"
        )
        .groupBy("lookback_days")
        .agg(*sum_columns("replies"))
        .selectExpr(
            "*",
            "sum(replies) OVER (ORDER BY lookback_days DESC) - replies AS still_missed",
        )
    )
