"""Build the ML training set, filtering out rows that cannot affect the result.

A lead's features are taken as of its earliest first touch. A lead is labeled as replied if any first touch to one of
its addresses precedes a human reply, which implies that the earliest one to that address does too. Later sends and
loads therefore have no effect, and are filtered out before the lead history and fact tables are built.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.columns import named_exprs, union_all
from coldtrail.functions.dates import instant
from coldtrail.operators.ranking import first_per_key, add_row_numbers
from coldtrail.operators.sieve import BloomFilter
from coldtrail.operators.skew import lookup_join
from coldtrail.plans import dimensions, facts, marts
from coldtrail.plans.star import Star
from coldtrail.storage.scratch import materialize

_HAS_PIPE_DELIMITER = "contains(message_type, '|') OR contains(address, '|')"


def build_training_set(star: Star) -> DataFrame:
    """The rows of ``star.mart_ml_training_set``, for a caller that needs no other relation."""
    sends = materialize(_get_earliest_touches(star.stg_sends, star.message_types))
    address_leads = materialize(star.address_to_lead.select("address", "slug"))
    leads, statuses = star.lead_loads()
    leads = materialize(
        _prefilter_listings_by_first_touch(
            leads, sends.join(address_leads, "address"), star.archive.runs
        )
    )
    statuses = (
        BloomFilter.of(leads, ["contact_email", "loaded_at"]).stored().passed(statuses)
    )

    history = dimensions.build_lead_history(
        leads, statuses, star.archive.runs, marts.FEATURE_ATTRIBUTES
    )
    versions = materialize(dimensions.dim_lead(history))
    touches = materialize(
        facts.fact_sends(sends, star.message_types, address_leads, versions)
    )
    human_replies = facts.attribute_replies(
        star.replies.filter("is_human_reply"), touches
    )
    return marts.ml_training_set(touches, human_replies, versions)


def _get_earliest_touches(stg_sends: DataFrame, message_types: DataFrame) -> DataFrame:
    """Return the earliest first touch per address, plus every send whose type or address contains a pipe.

    The pipe is also the delimiter in the send ID's hash input, so such a send can collide with one of a different
    type and address and be dropped during deduplication.
    """
    first_touch_types = message_types.filter("touch_number = 1").selectExpr(
        "message_type",
        "campaign_id",
        "count(*) OVER (PARTITION BY campaign_id) AS _types",
    )
    sends = _get_first_touch_candidates(
        stg_sends,
        materialize(
            add_row_numbers(
                first_touch_types, "_rank", ["campaign_id", "message_type"], start=1
            )
        ),
    )
    # Many addresses share a prefix, so sorting by the hash first is faster.
    partition_keys = [
        "hash(address)",
        "address",
        f"if({_HAS_PIPE_DELIMITER}, concat(sent_on, message_type), NULL)",
    ]
    # The ID is expensive to compute and is only needed to break ties in campaigns with multiple first-touch types.
    send_id = "md5(concat(sent_on, '|', message_type, '|', address))"
    order_by = [
        "sent_on",
        "campaign_id",
        f"if(_types > 1, {send_id}, NULL)",
        *facts.SEND_DEDUP_ORDER,
    ]
    return first_per_key(sends, partition_keys, order_by).drop("campaign_id", "_types")


def _get_first_touch_candidates(
    stg_sends: DataFrame, first_touch_types: DataFrame
) -> DataFrame:
    """Reduce the send log to a few candidates per address for ``_get_earliest_touches``, without sorting it.

    The send date and message type rank are packed into one bigint, so ``min`` can replace a sort. ``bounced`` and
    ``message_id`` only break ties between sends containing a pipe, so they are cleared for all other sends.
    """
    sends = stg_sends.select(
        "sent_on", "message_type", "address", "bounced", "message_id"
    ).filter("address IS NOT NULL")
    sends_with_type = lookup_join(
        sends, first_touch_types, ["message_type"], "left", spread_by="address"
    )
    grouping_exprs = named_exprs(
        _type="if(_has_bar OR _types > 1, message_type, NULL)",
        _day="if(_has_bar, sent_on, NULL)",
        bounced="_has_bar AND bounced",
        message_id="if(_has_bar, message_id, NULL)",
    )
    earliest_sends = (
        sends_with_type.withColumn("_has_bar", F.expr(_HAS_PIPE_DELIMITER))
        .filter("_rank IS NOT NULL OR _has_bar")
        .groupBy("address", *grouping_exprs)
        .agg(
            *named_exprs(
                _first="min(shiftleft(bigint(unix_date(sent_on)), 32) + coalesce(_rank, 0))"
            )
        )
        .withColumn("_rank", F.col("_first").bitwiseAND((1 << 32) - 1))
    )
    return lookup_join(
        earliest_sends, first_touch_types, ["_rank"], "left", spread_by="address"
    ).selectExpr(
        "date_from_unix_date(int(shiftright(_first, 32))) AS sent_on",
        "coalesce(_type, message_type) AS message_type",
        "address",
        "bounced",
        "message_id",
        "campaign_id",
        "_types",
    )


def _prefilter_listings_by_first_touch(
    stg_leads: DataFrame, touches: DataFrame, runs: Sequence[datetime]
) -> DataFrame:
    """Keep each contacted lead's first listing and all its listings up to the earliest of its ``touches``.

    The result may include a few extra rows due to Bloom filter false positives.
    """

    def get_earliest_event_times(*events: DataFrame) -> DataFrame:
        agg_exprs = named_exprs(
            listed_at="min(listed_at)", touched_on="min(touched_on)"
        )
        return (
            union_all(events)
            .groupBy("slug")
            .agg(*agg_exprs)
            .filter("touched_on IS NOT NULL")
        )

    listing_events = stg_leads.selectExpr("slug", "loaded_at AS listed_at")
    initial_load = listing_events.filter(
        F.col("listed_at") == instant(min(runs, default=None))
    )
    contacted_leads = materialize(
        get_earliest_event_times(
            initial_load, touches.selectExpr("slug", "sent_on AS touched_on")
        )
    )
    # Search later loads only for leads that are missing from the initial load.
    missing_leads = contacted_leads.filter("listed_at IS NULL")
    resolved_leads = get_earliest_event_times(
        missing_leads, BloomFilter.of(missing_leads, ["slug"]).passed(listing_events)
    )
    exploded_load_times = F.explode(
        F.array(*map(instant, runs)).cast("array<timestamp_ntz>")
    )
    required_keys = (
        union_all([contacted_leads.filter("listed_at IS NOT NULL"), resolved_leads])
        .withColumn("loaded_at", exploded_load_times)
        .filter(
            "loaded_at BETWEEN listed_at AND greatest(listed_at, CAST(touched_on AS timestamp_ntz))"
        )
    )
    return (
        BloomFilter.of(required_keys, ["slug", "loaded_at"]).stored().passed(stg_leads)
    )
