"""Build the send and reply fact tables.

A send id is a hash of the date, message type and address. The log is deduplicated by id, starting map-side before
the first shuffle. After that, even an address with a third of all log rows has at most one row per day and known
type, so sends can be joined on address without salting. The id is as large as the rest of the row and doesn't
compress, so only its source columns are shuffled.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.columns import named_exprs
from coldtrail.functions.hashing import hash_key
from coldtrail.operators.asof import asof_join, is_effective_at, with_effective_range
from coldtrail.operators.incremental import filter_within_lookback
from coldtrail.operators.ranking import first_per_key
from coldtrail.operators.sieve import BloomFilter
from coldtrail.operators.skew import is_broadcastable, lookup_join
from coldtrail.plans.dimensions import deduplicate_address_status
from coldtrail.storage.scratch import materialize

LOOKBACK_DAYS = 14

# The only kind of inbound message written by a person.
HUMAN_REPLY_KIND = "reply"

# Sort order that determines which log row is kept for a duplicate send id.
SEND_DEDUP_ORDER = ("bounced DESC", "message_id NULLS LAST")


def address_to_lead(stg_leads: DataFrame, stg_lead_status: DataFrame) -> DataFrame:
    """Map each address to a lead, using a single load of each input.

    The status file takes precedence. If it names no lead, fall back to the smallest slug with that address.
    """
    lead_slugs = (
        stg_leads.selectExpr("contact_email AS address", "slug")
        .filter("address IS NOT NULL")
        .groupBy("address")
        .agg(*named_exprs(first_slug="min(slug)", lead_count="count(DISTINCT slug)"))
    )
    status_slugs = deduplicate_address_status(stg_lead_status).selectExpr(
        "contact_email AS address", "slug AS status_slug"
    )
    return lead_slugs.join(status_slugs, "address", "full").selectExpr(
        "address",
        "coalesce(status_slug, first_slug) AS slug",
        "status_slug",
        "first_slug",
        "coalesce(lead_count, 0) AS lead_count",
    )


def fact_sends(
    stg_sends: DataFrame,
    message_types: DataFrame,
    address_leads: DataFrame,
    dim_lead: DataFrame,
) -> DataFrame:
    """Build one row per email, with its campaign, touch number and the lead version as of the start of the send date.

    Emails that predate the lead's history use its first version, and emails sent after its deletion use the last.
    Emails with an unknown message type or no matching lead are dropped.
    """
    dedup_keys = ["concat(message_type, '|', address)", "sent_on"]
    deduped = first_per_key(stg_sends.drop("send_id"), dedup_keys, SEND_DEDUP_ORDER)
    sends = lookup_join(
        deduped,
        message_types,
        ["message_type"],
        "inner",
        spread_by="address",
        key_source=stg_sends,
    )
    versions = dim_lead.select("slug", "valid_from", "lead_key")
    address_slugs = address_leads.select("address", "slug")
    if not is_broadcastable(versions):
        # Materialize because salting reads this twice: once to count slugs and once to join.
        address_slugs = materialize(address_slugs)
        versions = BloomFilter.of(address_slugs, ["slug"]).passed(versions)
    address_versions = lookup_join(
        address_slugs,
        with_effective_range(versions, "slug", "valid_from"),
        ["slug"],
        "inner",
        spread_by="address",
    )
    return (
        sends.join(address_versions, "address")
        .filter(is_effective_at("CAST(sent_on AS timestamp_ntz)"))
        .withColumn(
            "send_id", hash_key(F.expr("string(sent_on)"), "message_type", "address")
        )
        .selectExpr(
            "send_id",
            "lead_key",
            "slug",
            "campaign_id",
            "sent_on AS date_day",
            "sent_on",
            "message_type",
            "touch_number",
            "address",
            "bounced",
            "NOT bounced AS delivered",
            "message_id",
        )
    )


def with_first_touch(
    df: DataFrame, fact_sends: DataFrame, keys: Sequence[str], *, row_id: str, day: str
) -> DataFrame:
    """Add a ``first_touch`` struct with the latest first-touch send matching ``keys`` on or before ``day``."""
    first_touches = fact_sends.filter("touch_number = 1").select(
        "address",
        "campaign_id",
        "send_id",
        "lead_key",
        "slug",
        "message_type",
        "sent_on",
    )
    return asof_join(
        df,
        first_touches,
        keys,
        row_id=row_id,
        row_time=day,
        event_id="send_id",
        event_time="sent_on",
        into="first_touch",
    )


def assign_reply_ids(stg_replies: DataFrame) -> DataFrame:
    """Keep inbound messages with a non-null ``reply_id`` and add an ``is_human_reply`` flag."""
    return stg_replies.filter("reply_id IS NOT NULL").selectExpr(
        "reply_id",
        "received_on",
        "kind",
        "address",
        f"kind = '{HUMAN_REPLY_KIND}' AS is_human_reply",
    )


def deduplicate_replies(stg_replies: DataFrame) -> DataFrame:
    """Deduplicate the reply log to one row per inbound message."""
    return assign_reply_ids(stg_replies).distinct()


def attribute_replies(replies: DataFrame, fact_sends: DataFrame) -> DataFrame:
    """Attribute each ``deduplicate_replies`` row to a first touch, bounced or not. Unmatched rows get null keys."""
    return with_first_touch(
        replies, fact_sends, ["address"], row_id="reply_id", day="received_on"
    ).selectExpr(
        "reply_id",
        "first_touch.send_id",
        "first_touch.lead_key",
        "first_touch.slug",
        "first_touch.campaign_id",
        "received_on AS date_day",
        "received_on",
        "kind",
        "is_human_reply",
        "address",
        "first_touch.message_type",
        "first_touch.sent_on",
        "CAST(datediff(received_on, first_touch.sent_on) AS bigint) AS days_to_reply",
    )


def fact_replies(stg_replies: DataFrame, fact_sends: DataFrame) -> DataFrame:
    """Build one row per inbound message, attributed to the latest first-touch send to its address."""
    return attribute_replies(deduplicate_replies(stg_replies), fact_sends)


def prefilter_by_reply_addresses(
    df: DataFrame, replies: DataFrame, address_col: str = "address"
) -> DataFrame:
    """Filter ``df`` to the addresses in ``replies`` without shuffling it. The result may include false positives."""
    return BloomFilter.of(replies, ["address"]).passed(df, [address_col])


def replies_since(
    stg_replies: DataFrame, fact_sends: DataFrame, cutoff: date | None
) -> DataFrame:
    """Build reply fact rows on or after ``cutoff``, filtering out older replies and unrelated sends before sorting."""
    if cutoff is None:
        return fact_replies(stg_replies, fact_sends)
    recent_replies = filter_within_lookback(stg_replies, "received_on", cutoff)
    return fact_replies(
        recent_replies, prefilter_by_reply_addresses(fact_sends, recent_replies)
    )
