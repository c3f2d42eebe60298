"""The three data marts. Each fact table is aggregated before it is joined to the other, to avoid fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.columns import named_exprs, sum_columns, union_all
from coldtrail.functions.text import first_field
from coldtrail.operators.ranking import first_per_key

FUNNEL_MEASURES = (
    "leads_first_contacted",
    "emails_sent",
    "first_touches",
    "bounced",
    "delivered",
    "human_replies",
    "machine_responses",
)

# The untracked lead columns that ``lead_features`` reads.
FEATURE_ATTRIBUTES = (
    "declares_protected_customer_data",
    "has_ai_signal",
    "rating",
    "review_count",
    "launched_on",
    "category_count",
)


def daily_counts(fact_sends: DataFrame, replies: DataFrame) -> DataFrame:
    """Aggregate the funnel measures for each ``date_day`` with activity.

    Inbound messages are counted on the day they were received, whether or not they are attributed, so ``replies``
    only needs ``received_on`` and ``is_human_reply``.
    """
    first_contacts = fact_sends.groupBy("slug").agg(F.expr("min(sent_on) AS date_day"))
    events = [
        first_contacts.selectExpr("date_day", "1 AS leads_first_contacted"),
        fact_sends.selectExpr(
            "date_day",
            "1 AS emails_sent",
            "int(touch_number = 1) AS first_touches",
            "int(bounced) AS bounced",
            "int(delivered) AS delivered",
        ),
        replies.selectExpr(
            "received_on AS date_day",
            "int(is_human_reply) AS human_replies",
            "int(NOT is_human_reply) AS machine_responses",
        ),
    ]
    return union_all(events).groupBy("date_day").agg(*sum_columns(*FUNNEL_MEASURES))


def daily_activity(
    fact_sends: DataFrame, replies: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Join the daily funnel measures to the date dimension, zero-filling days without activity."""
    return dim_date.join(daily_counts(fact_sends, replies), "date_day", "left").fillna(
        0, FUNNEL_MEASURES
    )


def weekly_funnel(
    fact_sends: DataFrame, replies: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Aggregate the funnel by ISO week from the first send to the last activity, zero-filling inactive weeks.

    Dates outside ``dim_date`` still determine those bounds, but are excluded from the weekly totals.
    """
    first_day = fact_sends.select(F.min("sent_on")).scalar()
    last_day = F.greatest(
        fact_sends.select(F.max("sent_on")).scalar(),
        replies.select(F.max("received_on")).scalar(),
    )
    return (
        daily_activity(fact_sends, replies, dim_date)
        .groupBy("week_start", "iso_week_label")
        .agg(
            *sum_columns(*FUNNEL_MEASURES),
            *named_exprs(begins="min(date_day)", ends="max(date_day)")
        )
        .filter((F.col("ends") >= first_day) & (F.col("begins") <= last_day))
        .drop("begins", "ends")
    )


def sends_by_type(fact_sends: DataFrame) -> DataFrame:
    """Aggregate send counts and the first and last send dates by message type."""
    return fact_sends.groupBy("message_type", "campaign_id", "touch_number").agg(
        *named_exprs(
            sends="count(*)",
            bounced="count_if(bounced)",
            delivered="count_if(delivered)",
            first_sent_on="min(sent_on)",
            last_sent_on="max(sent_on)",
        )
    )


def reply_rate_by_message_type(
    fact_sends: DataFrame, fact_replies: DataFrame
) -> DataFrame:
    """Compute send counts and human replies per delivered email for each message type.

    Every reply message is counted, so the rate can exceed 1.
    """
    reply_counts = (
        fact_replies.filter("is_human_reply")
        .groupBy("message_type")
        .agg(*named_exprs(answers="count(*)"))
    )
    type_metrics = sends_by_type(fact_sends).join(reply_counts, "message_type", "left")
    return type_metrics.selectExpr(
        "message_type",
        "campaign_id",
        "touch_number",
        "sends",
        "bounced",
        "delivered",
        "coalesce(answers, 0) AS human_replies",
        "round(try_divide(coalesce(answers, 0), delivered), 4) AS reply_rate",
        "first_sent_on",
        "last_sent_on",
    )


def lead_features(address_col: str) -> list[Column | str]:
    """Return the reply model's feature columns, derived from a lead version and the recipient in ``address_col``."""
    return [
        "tier",
        "declares_protected_customer_data",
        "has_ai_signal",
        "email_confidence",
        "verify_result",
        "rating",
        "review_count",
        F.expr("CAST(year(launched_on) AS bigint) AS launched_year"),
        "category_count",
        first_field(address_col, "@").alias("mailbox_role"),
    ]


def first_touch_per_lead(fact_sends: DataFrame) -> DataFrame:
    """Return each lead's earliest first touch, whether or not it bounced."""
    return first_per_key(
        fact_sends.filter("touch_number = 1"),
        ["slug"],
        ["sent_on", "campaign_id", "send_id"],
    )


def first_reply_per_lead(fact_replies: DataFrame) -> DataFrame:
    """Return the date of the first human reply for each lead that has one."""
    human_replies = fact_replies.filter("is_human_reply AND slug IS NOT NULL")
    return human_replies.groupBy("slug").agg(
        *named_exprs(first_reply_on="min(received_on)")
    )


def lead_labels(fact_sends: DataFrame, fact_replies: DataFrame) -> DataFrame:
    """Return each contacted lead's first touch with ``first_reply_on`` and the human reply label ``replied``."""
    leads = first_touch_per_lead(fact_sends).join(
        first_reply_per_lead(fact_replies), "slug", "left"
    )
    return leads.selectExpr("*", "first_reply_on IS NOT NULL AS replied")


def ml_training_set(
    fact_sends: DataFrame, fact_replies: DataFrame, dim_lead: DataFrame
) -> DataFrame:
    """Build one row per contacted lead, with its features as of the first touch and its human reply label."""
    leads = lead_labels(fact_sends, fact_replies).join(
        dim_lead.drop("slug"), "lead_key"
    )
    return leads.select(
        "slug", "sent_on", "campaign_id", *lead_features("address"), "replied"
    )
