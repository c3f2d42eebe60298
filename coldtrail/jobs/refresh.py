"""Load late-arriving replies between builds, without modifying the lead history, the send fact table or the marts."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coldtrail.errors import NotFoundError
from coldtrail.functions.dates import instant
from coldtrail.jobs import state
from coldtrail.operators.incremental import filter_within_lookback
from coldtrail.plans import facts, staging
from coldtrail.sources import schemas
from coldtrail.sources.delivery import INPUT_FILES
from coldtrail.sources.formats import read_file
from coldtrail.storage.location import Location
from coldtrail.storage.scratch import materialize
from coldtrail.storage.warehouse import Warehouse

QUARANTINE = "quarantine_reply_log"


@dataclass(frozen=True)
class RefreshResult:
    """The reply fact table ``before`` and ``after`` a refresh, and the staged replies it processed (``taken``)."""

    before: DataFrame
    after: DataFrame
    taken: DataFrame

    def actions(self) -> DataFrame:
        """Return the refreshed fact table with an ``action`` column: inserted, replaced or kept."""
        processed_ids_df = self.taken.selectExpr(
            "reply_id", "true AS is_taken"
        ).distinct()
        existing_ids_df = self.before.selectExpr("reply_id", "true AS was_stored")
        return (
            self.after.join(processed_ids_df, "reply_id", "left")
            .join(existing_ids_df, "reply_id", "left")
            .selectExpr(
                *self.after.columns,
                "if(is_taken, if(was_stored, 'replaced', 'inserted'), 'kept') AS action",
            )
        )


def refresh_replies(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    lookback_days: int = facts.LOOKBACK_DAYS,
    file_name: str = INPUT_FILES["reply_log"],
) -> RefreshResult:
    """Attribute logged replies within the lookback window to stored sends and upsert them into ``fact_replies``.

    Lines without a date are written to ``QUARANTINE``. Fails if the warehouse has no ``fact_sends`` table.
    """
    warehouse = Warehouse.existing(spark, warehouse_dir)
    log_file = Location(spark, input_dir) / file_name
    fact_sends = warehouse.read("fact_sends")
    if not log_file.exists():
        raise NotFoundError(f"{input_dir} lacks {file_name}")
    before_df = warehouse.find("fact_replies")
    cutoff = state.reply_cutoff(warehouse, lookback_days)

    log_df = read_file(spark, log_file.path, schemas.LOG).withColumn(
        "loaded_at", instant(None)
    )
    warehouse.replace(QUARANTINE, staging.find_rejected_rows({"reply_log": log_df}))
    staged_df = materialize(
        filter_within_lookback(staging.stage_replies(log_df), "received_on", cutoff)
    )
    after_df = state.upsert_replies(
        warehouse, partial(facts.replies_since, staged_df, fact_sends), lookback_days
    )
    return RefreshResult(
        after_df.filter("false") if before_df is None else before_df,
        after_df,
        staged_df,
    )
