"""The subset of the star schema needed to attribute inbound messages."""

from datetime import datetime

from pyspark.sql import DataFrame

from coldtrail.functions.columns import union_all
from coldtrail.functions.text import first_field
from coldtrail.operators.sieve import BloomFilter
from coldtrail.plans import staging
from coldtrail.plans.star import Star


class ReplyFactBuilder(Star):
    """Build the reply fact of a ``Star`` as of any run, for callers that need no other table.

    Follow-ups and leads with no inbound messages from any of their addresses are filtered out before any shuffle.
    The sends and lead history are therefore partial, but each remaining lead keeps all its versions.
    """

    def lead_loads(self) -> tuple[DataFrame, DataFrame]:
        """Return all lead and status loads, filtered to leads that may match an address in any reply log."""
        leads, statuses = super().lead_loads()
        sender_filter = BloomFilter.of(
            staging.stage_replies(self.archive.table("reply_log")), ["address"]
        )
        lead_addresses = union_all(
            df.select("slug", "contact_email") for df in (leads, statuses)
        )
        leads = (
            BloomFilter.of(
                sender_filter.passed(lead_addresses, ["contact_email"]), ["slug"]
            )
            .stored()
            .passed(leads)
        )
        return leads, BloomFilter.of(leads, ["contact_email"]).stored().passed(statuses)

    def sends_at(self, run_time: datetime | None) -> DataFrame:
        """Return the staged sends that may be a first touch or share a send id with one."""
        # Send id fields are pipe-delimited, so rows with the same id may differ in type after the first pipe.
        type_prefix = first_field("message_type", "|").alias("_stem")
        first_touch_filter = BloomFilter.of(
            self.message_types.filter("touch_number = 1").select(type_prefix), ["_stem"]
        )
        return first_touch_filter.passed(
            super().sends_at(run_time).select("*", type_prefix)
        ).drop("_stem")
