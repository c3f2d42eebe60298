"""All relations of a fully refreshed warehouse, computed straight from the archive."""

from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import cached_property, wraps
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.functions.dates import instant
from coldtrail.operators.incremental import filter_within_lookback
from coldtrail.plans import dimensions, facts, marts, staging
from coldtrail.sources.archive import Archive
from coldtrail.sources.lookups import clean_lookup
from coldtrail.storage.scratch import COMPACT_CODEC, materialize

RELATIONS = (
    "campaigns",
    "message_types",
    "stg_leads",
    "stg_lead_status",
    "stg_sends",
    "stg_replies",
    "snap_leads",
    "dim_lead",
    "dim_date",
    "dim_campaign",
    "fact_sends",
    "fact_replies",
    "mart_weekly_funnel",
    "mart_reply_rate_by_message_type",
    "mart_ml_training_set",
)


def _relation(plan: Callable[["Star"], DataFrame]) -> cached_property:
    @wraps(plan)
    def rows(star: "Star") -> DataFrame:
        return (
            materialize(plan(star), COMPACT_CODEC)
            if plan.__name__ in star.reused
            else plan(star)
        )

    return cached_property(rows)


class Star:
    """Each relation is a lazy plan over the ones before it.

    A plan that reads a relation twice would compute it twice, so the caller names such relations in
    ``reused``. They are written to scratch space on first use and read from there. Spark can't prune what is
    written, so a caller that reuses ``dim_lead`` also names the untracked ``attributes`` that it needs.
    """

    def __init__(
        self,
        archive: Archive,
        reused: Collection[str] = (),
        attributes: Collection[str] | None = None,
    ):
        unknown = [name for name in reused if not hasattr(Star, name)]
        if unknown:
            raise ValueError(f"no such relation: {', '.join(unknown)}")
        self.archive = archive
        self.reused = reused
        self._attributes = attributes

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        archive_dir: str,
        reused: Collection[str] = (),
        attributes: Collection[str] | None = None,
    ) -> Self:
        """The star over the archive in a folder."""
        return cls(Archive(spark, archive_dir), reused, attributes)

    def relations(self, names: Collection[str] = RELATIONS) -> dict[str, DataFrame]:
        """Relations by name."""
        return {name: getattr(self, name) for name in names}

    @_relation
    def campaigns(self) -> DataFrame:
        """The campaign lookup."""
        return self.archive.table("campaigns")

    @_relation
    def message_types(self) -> DataFrame:
        """The lookup from a log token to its campaign and touch."""
        return self.archive.table("message_types")

    @_relation
    def stg_leads(self) -> DataFrame:
        """The newest listings, staged."""
        return staging.stage_leads(self.archive.file_at("listings"))

    @_relation
    def stg_lead_status(self) -> DataFrame:
        """The newest status file, staged."""
        return staging.stage_lead_status(self.archive.file_at("address_status"))

    @_relation
    def stg_sends(self) -> DataFrame:
        """The whole send log, staged."""
        return self.sends_at(None)

    def sends_at(self, run: datetime | None) -> DataFrame:
        """The send log as an earlier run saw it, or with None as it is now, staged."""
        return staging.stage_sends(self.archive.file_at("send_log", run))

    @_relation
    def stg_replies(self) -> DataFrame:
        """The newest reply log, staged."""
        return staging.stage_replies(self.archive.file_at("reply_log"))

    @_relation
    def leads_with_status(self) -> DataFrame:
        """The leads of every load with their status."""
        return dimensions.leads_with_status(*self.lead_loads())

    def lead_loads(self) -> tuple[DataFrame, DataFrame]:
        """All loads of the listings and of the status file, staged."""
        listings = self.archive.table("listings")
        statuses = self.archive.table("address_status")
        return staging.stage_leads(listings), staging.stage_lead_status(statuses)

    def _dim_lead_with(self, attributes: Collection[str] | None) -> DataFrame:
        return dimensions.dim_lead(
            dimensions.build_lead_history(
                *self.lead_loads(), self.archive.runs, attributes
            )
        )

    @_relation
    def dim_lead(self) -> DataFrame:
        """Every version of every lead."""
        return self._dim_lead_with(self._attributes)

    @_relation
    def lead_versions(self) -> DataFrame:
        """``dim_lead`` without its descriptive columns, which makes it much cheaper to compute and to reuse."""
        versions = (
            self.dim_lead
            if "dim_lead" in self.reused
            else self._dim_lead_with(attributes=())
        )
        return versions.selectExpr(
            "lead_key", *dimensions.VERSION_COLUMNS, "is_current"
        )

    @_relation
    def snap_leads(self) -> DataFrame:
        """The tracked values and the validity of every version."""
        return self.lead_versions.drop("lead_key", "is_current")

    @_relation
    def dim_date(self) -> DataFrame:
        """The calendar."""
        return dimensions.dim_date(self.archive.spark)

    @_relation
    def dim_campaign(self) -> DataFrame:
        """The campaign dimension."""
        return clean_lookup(self.campaigns)

    @_relation
    def address_to_lead(self) -> DataFrame:
        """The lead that each address stands for."""
        return facts.address_to_lead(self.stg_leads, self.stg_lead_status)

    @_relation
    def fact_sends(self) -> DataFrame:
        """The send fact."""
        return facts.fact_sends(
            self.stg_sends, self.message_types, self.address_to_lead, self.lead_versions
        )

    def fact_sends_at(
        self, run: datetime, answered_by: DataFrame | None = None
    ) -> DataFrame:
        """The send fact as an earlier run built it. Later loads never move a version's start.

        With ``answered_by``, sends that none of those replies can answer are sifted out before any shuffle.
        """

        def wanted(rows: DataFrame, address: str) -> DataFrame:
            return (
                rows
                if answered_by is None
                else facts.prefilter_by_reply_addresses(rows, answered_by, address)
            )

        address_leads = facts.address_to_lead(
            wanted(
                staging.stage_leads(self.archive.file_at("listings", run)),
                "contact_email",
            ),
            wanted(
                staging.stage_lead_status(self.archive.file_at("address_status", run)),
                "contact_email",
            ),
        )
        return facts.fact_sends(
            wanted(self.sends_at(run), "address"),
            self.message_types,
            address_leads,
            self.lead_versions.filter(F.col("valid_from") <= instant(run)),
        )

    @_relation
    def replies(self) -> DataFrame:
        """The rows of the reply fact before they are attributed, for plans that need no attribution."""
        return facts.deduplicate_replies(self.stg_replies)

    @_relation
    def fact_replies(self) -> DataFrame:
        """The reply fact, from the whole newest log."""
        return facts.attribute_replies(self.replies, self.fact_sends)

    def fact_replies_at(self, run: datetime, cutoff: date | None) -> DataFrame:
        """The replies from ``cutoff`` on, as an earlier run attributed them."""
        recent = filter_within_lookback(
            staging.stage_replies(self.archive.file_at("reply_log", run)),
            "received_on",
            cutoff,
        )
        return facts.fact_replies(recent, self.fact_sends_at(run, answered_by=recent))

    @_relation
    def human_replies(self) -> DataFrame:
        """The human rows of the reply fact. Spark can't move this filter below the attribution itself."""
        if "fact_replies" in self.reused:
            return self.fact_replies.filter("is_human_reply")
        return facts.attribute_replies(
            self.replies.filter("is_human_reply"), self.fact_sends
        )

    @_relation
    def mart_weekly_funnel(self) -> DataFrame:
        """The weekly funnel."""
        return marts.weekly_funnel(self.fact_sends, self.replies, self.dim_date)

    @_relation
    def mart_reply_rate_by_message_type(self) -> DataFrame:
        """The reply rates."""
        return marts.reply_rate_by_message_type(self.fact_sends, self.human_replies)

    @_relation
    def lead_labels(self) -> DataFrame:
        """The training table without the lead attributes."""
        return marts.lead_labels(self.fact_sends, self.human_replies).select(
            "slug", "campaign_id", "replied"
        )

    @_relation
    def mart_ml_training_set(self) -> DataFrame:
        """The reply model's training table."""
        return marts.ml_training_set(self.fact_sends, self.human_replies, self.dim_lead)
