"""Outreach performance reports by campaign, batch, lead and lead attribute.

Replies include their send's keys, so most reports union the two fact tables and aggregate them instead of
joining them. Where lead attributes are needed, the facts are first aggregated to one row per lead version.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.columns import named_exprs, sum_columns, union_all
from coldtrail.functions.dates import day_name, week_start
from coldtrail.plans.facts import with_first_touch
from coldtrail.plans.marts import lead_labels

# Minimum sample size for a meaningful reply rate.
MIN_SENDS = 50

# Lead attributes that might predict a bounce or a reply.
SCREENING_COLUMNS = (
    "tier",
    "email_confidence",
    "verify_result",
    "declares_protected_customer_data",
)


def _union_sends_and_replies(
    fact_sends: DataFrame, fact_replies: DataFrame, *keys: str
) -> DataFrame:
    """Union sends and attributed replies, keeping ``keys``. Columns specific to one fact are null for the other."""
    return union_all(
        [
            fact_sends.select(*keys, "touch_number", "bounced", "delivered"),
            fact_replies.filter("send_id IS NOT NULL").select(
                *keys, "is_human_reply", "received_on"
            ),
        ]
    )


def funnel_stage_totals(
    stg_leads: DataFrame,
    stg_lead_status: DataFrame,
    weekly_funnel: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Return totals for the seven ordered funnel stages, from scraped listings to human replies. Units vary by stage."""
    stage_counts = [
        stg_leads.selectExpr("count(DISTINCT slug) AS listings"),
        stg_lead_status.selectExpr("count(DISTINCT contact_email) AS addresses"),
        weekly_funnel.select("leads_first_contacted", "machine_responses"),
        rates.select("sends", "delivered", "human_replies"),
    ]
    combined = union_all(stage_counts)
    return combined.agg(*sum_columns(*combined.columns)).selectExpr("""stack(7,
            1, 'listings', listings,
            2, 'addresses', addresses,
            3, 'leads_contacted', leads_first_contacted,
            4, 'emails_sent', sends,
            5, 'delivered', delivered,
            6, 'inbound', human_replies + machine_responses,
            7, 'human_replies', human_replies
        ) AS (position, stage, total)""")


def campaign_performance(
    campaigns: DataFrame, fact_sends: DataFrame, fact_replies: DataFrame
) -> DataFrame:
    """Return each campaign's reach and reply rate across all touches, including campaigns with no sends."""
    per_lead = (
        _union_sends_and_replies(fact_sends, fact_replies, "campaign_id", "slug")
        .groupBy("campaign_id", "slug")
        .agg(
            *named_exprs(
                sends="count(touch_number)",
                first_touches="count_if(touch_number = 1)",
                delivered="count_if(delivered)",
                leads_reached="int(any(delivered))",
                human_replies="count_if(is_human_reply)",
                leads_replied="int(any(is_human_reply))",
            )
        )
    )
    count_columns = per_lead.drop("campaign_id", "slug").columns
    return (
        campaigns.select("campaign_id", "campaign_name")
        .join(
            per_lead.groupBy("campaign_id").agg(*sum_columns(*count_columns)),
            "campaign_id",
            "left",
        )
        .fillna(0, count_columns)
        .selectExpr(
            "*",
            "try_divide(human_replies, delivered) AS reply_rate",
            f"sends >= {MIN_SENDS} AS enough_sends",
        )
    )


def send_batches(fact_sends: DataFrame, fact_replies: DataFrame) -> DataFrame:
    """Return bounce and response metrics for each daily batch of a message type."""
    batch_keys = ("sent_on", "message_type", "campaign_id")
    return (
        _union_sends_and_replies(fact_sends, fact_replies, *batch_keys)
        .groupBy(*batch_keys, day_name("sent_on").alias("day_name"))
        .agg(
            *named_exprs(
                sends="count(touch_number)",
                bounced="count_if(bounced)",
                bounce_rate="try_divide(count_if(bounced), count(touch_number))",
                human_replies="count_if(is_human_reply)",
                machine_responses="count_if(NOT is_human_reply)",
            )
        )
        .filter("sends > 0")
    )


def lead_summary(
    fact_sends: DataFrame, fact_replies: DataFrame, dim_lead: DataFrame
) -> DataFrame:
    """Return one row per contacted lead with its send and reply metrics and its current tier and status."""
    send_metrics = fact_sends.groupBy("slug").agg(
        *named_exprs(
            first_sent_on="min(sent_on)",
            last_sent_on="max(sent_on)",
            sends="count(*)",
            bounced="count_if(bounced)",
            campaigns="count(DISTINCT campaign_id)",
        )
    )
    reply_metrics = fact_replies.groupBy("slug").agg(
        *named_exprs(
            human_replies="count_if(is_human_reply)",
            machine_responses="count_if(NOT is_human_reply)",
            first_reply_on="min(if(is_human_reply, received_on, NULL))",
        )
    )
    current = dim_lead.filter("is_current").selectExpr(
        "slug", "true AS is_listed", "tier AS current_tier", "status AS current_status"
    )
    summary = send_metrics.join(reply_metrics, "slug", "left").join(
        current, "slug", "left"
    )
    return summary.fillna(
        {"human_replies": 0, "machine_responses": 0, "is_listed": False}
    )


def follow_up_threads(fact_sends: DataFrame, fact_replies: DataFrame) -> DataFrame:
    """Match each follow-up to its first touch and flag whether that send had already received a human reply."""
    follow_ups = fact_sends.filter("touch_number > 1")
    threads = with_first_touch(
        follow_ups,
        fact_sends,
        ["address", "campaign_id"],
        row_id="send_id",
        day="sent_on",
    )
    first_replies = (
        fact_replies.filter("is_human_reply")
        .groupBy("address", F.col("send_id").alias("first_send_id"))
        .agg(*named_exprs(answered_on="min(received_on)"))
    )
    # Include the address in the join key to avoid null-key skew from follow-ups that have no first touch.
    joined = threads.withColumn("first_send_id", F.col("first_touch.send_id")).join(
        first_replies, ["address", "first_send_id"], "left"
    )
    return joined.selectExpr(
        "send_id",
        "campaign_id",
        "touch_number",
        "sent_on",
        "first_send_id",
        "CAST(datediff(sent_on, first_touch.sent_on) AS bigint) AS days_since_first",
        "(answered_on < sent_on) IS TRUE AS already_answered",
    )


def sends_after_bounce(fact_sends: DataFrame) -> DataFrame:
    """Count, per campaign, the sends to addresses that bounced on an earlier day and how many bounced again."""
    bounces = (
        fact_sends.filter("bounced")
        .groupBy("address")
        .agg(*named_exprs(first_bounce_on="min(sent_on)"))
    )
    counts = named_exprs(
        sends="count(*)",
        addresses="count(DISTINCT address)",
        bounced_again="count_if(bounced)",
    )
    return (
        fact_sends.join(bounces, "address")
        .filter("sent_on > first_bounce_on")
        .groupBy("campaign_id")
        .agg(*counts)
    )


def _first_touch_outcomes(
    fact_sends: DataFrame, fact_replies: DataFrame, dim_lead: DataFrame
) -> DataFrame:
    """Aggregate first-touch outcomes per lead version, excluding replies to bounced sends."""
    reply_counts = (
        fact_replies.filter("is_human_reply")
        .groupBy("send_id")
        .agg(*named_exprs(answers="count(*)"))
    )
    outcomes = named_exprs(
        first_touches="count(*)",
        bounced="count_if(bounced)",
        delivered="count_if(delivered)",
        answered="count_if(delivered AND answers > 0)",
        human_replies="sum(if(delivered, answers, 0))",
    )
    first_touches = fact_sends.filter("touch_number = 1").join(
        reply_counts, "send_id", "left"
    )
    return first_touches.groupBy("lead_key").agg(*outcomes).join(dim_lead, "lead_key")


def outcomes_by_attribute(
    fact_sends: DataFrame, fact_replies: DataFrame, dim_lead: DataFrame
) -> DataFrame:
    """Return first-touch bounce and answer rates by lead attribute value at send time."""
    count_columns = ["first_touches", "bounced", "answered"]
    return (
        _first_touch_outcomes(fact_sends, fact_replies, dim_lead)
        .unpivot(count_columns, list(SCREENING_COLUMNS), "attribute", "value")
        .groupBy("attribute", "value")
        .agg(*sum_columns(*count_columns))
        .selectExpr(
            "*",
            "bounced / first_touches AS bounce_rate",
            "try_divide(answered, first_touches - bounced) AS answer_rate",
        )
    )


def reply_rate_by_category(
    fact_sends: DataFrame, fact_replies: DataFrame, dim_lead: DataFrame
) -> DataFrame:
    """Return the reply rate of delivered first touches per app category. Uncategorized leads are grouped under null."""
    return (
        _first_touch_outcomes(fact_sends, fact_replies, dim_lead)
        .filter("delivered > 0")
        .selectExpr(
            "*", "explode_outer(array_distinct(array_compact(categories))) AS category"
        )
        .groupBy("category")
        .agg(
            *sum_columns("delivered"),
            *named_exprs(leads="count(DISTINCT slug)"),
            *sum_columns("human_replies"),
        )
        .selectExpr("*", "human_replies / delivered AS reply_rate")
    )


def weekly_cohorts(fact_sends: DataFrame, fact_replies: DataFrame) -> DataFrame:
    """Group leads by week of first contact and count those that replied within 7, 14 and 28 days, or at any time."""
    leads = lead_labels(fact_sends, fact_replies).withColumn(
        "delay", F.datediff("first_reply_on", "sent_on")
    )
    reply_count_exprs = {
        f"within_{days}_days": f"count_if(delay <= {days})" for days in (7, 14, 28)
    }
    return leads.groupBy(week_start("sent_on").alias("week_start")).agg(
        *named_exprs(
            leads="count(*)", **reply_count_exprs, ever_replied="count(first_reply_on)"
        )
    )


def reply_delays(fact_replies: DataFrame) -> DataFrame:
    """Summarize days to reply per campaign and reply kind.

    Quantiles are exact. They are computed from a histogram with one row per delay in days, which avoids
    sorting a group's replies or holding them in memory.
    """
    attributed = fact_replies.filter("send_id IS NOT NULL")
    histogram = attributed.groupBy(
        "campaign_id", "kind", F.expr("days_to_reply AS days")
    ).agg(*named_exprs(n="count(*)"))
    cumulative = histogram.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY campaign_id, kind ORDER BY days) AS so_far",
        "sum(n) OVER (PARTITION BY campaign_id, kind) AS total",
    )
    return cumulative.groupBy("campaign_id", "kind").agg(
        *named_exprs(
            messages="sum(n)",
            mean_days="sum(n * days) / sum(n)",
            median_days="min(if(2 * so_far >= total, days, NULL))",
            p90_days="min(if(10 * so_far >= 9 * total, days, NULL))",
            max_days="max(days)",
            same_day="sum(if(days = 0, n, 0))",
            over_14_days="sum(if(days > 14, n, 0))",
        )
    )
