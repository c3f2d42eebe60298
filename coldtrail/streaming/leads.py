"""Change feed of new, changed, removed and returned leads."""

from datetime import datetime

from pyspark.sql import DataFrame

from coldtrail.functions.columns import differing_columns
from coldtrail.functions.dates import instant
from coldtrail.plans.dimensions import TRACKED_COLUMNS, leads_with_status
from coldtrail.plans.staging import stage_lead_status, stage_leads
from coldtrail.storage.appendonly import AppendOnlyTable
from coldtrail.storage.location import Location, format_folder_timestamp
from coldtrail.streaming.batches import for_each_load
from coldtrail.streaming.inbox import Inbox

CHANGE_FEED_SCHEMA = (
    "slug string, changed_at timestamp_ntz, change string, changed_columns string"
)

# One state row per lead ever seen, with its tracked values (null while removed) and its change in the latest load.
_TRACKED_TYPE = (
    f"struct<{', '.join(f'{column}: string' for column in TRACKED_COLUMNS)}>"
)
_STATE_SCHEMA = (
    f"slug string, tracked {_TRACKED_TYPE}, change string, changed_columns string"
)


def feed_lead_changes(inbox: Inbox, folder: Location) -> DataFrame:
    """Append the changes in each new lead snapshot to the change feed and return the full feed.

    A removal can only be detected as a row missing from a full snapshot, so each load is compared with a
    state table. A load's status file must be delivered before its listings. An empty load never reaches
    the job, so it doesn't mark any leads as removed.
    """
    state_table = AppendOnlyTable(folder / "lead_state", _STATE_SCHEMA)
    feed_table = AppendOnlyTable(folder / "lead_changes", CHANGE_FEED_SCHEMA)

    def process_load(listings: DataFrame, loaded_at: datetime) -> None:
        part = format_folder_timestamp(loaded_at)
        previous_state = state_table.read(
            [state_part for state_part in state_table.parts() if state_part < part][-1:]
        )
        statuses = stage_lead_status(inbox.load("address_status", loaded_at))
        leads = leads_with_status(stage_leads(listings), statuses, one_load=True)
        state_table.append_once(part, _next_state(previous_state, leads))
        changes = (
            state_table.read([part])
            .filter("change IS NOT NULL")
            .withColumn("changed_at", instant(loaded_at))
        )
        feed_table.append_once(
            part, changes.select("slug", "changed_at", "change", "changed_columns")
        )

    for_each_load(inbox, "listings", folder, process_load)
    return feed_table.read()


def _next_state(state: DataFrame, leads: DataFrame) -> DataFrame:
    previous = state.selectExpr("slug", "tracked AS old", "true AS known")
    current = leads.selectExpr(
        "slug", f"struct({', '.join(TRACKED_COLUMNS)}) AS tracked"
    )
    joined = previous.join(current, "slug", "full")
    classified = joined.withColumn(
        "differing", differing_columns("old", "tracked", TRACKED_COLUMNS)
    ).selectExpr(
        "*",
        """CASE WHEN known IS NULL THEN 'new'
                WHEN old <=> tracked THEN NULL
                WHEN old IS NULL THEN 'returned'
                WHEN tracked IS NULL THEN 'removed'
                ELSE 'changed' END AS change""",
    )
    return classified.selectExpr(
        "slug",
        "tracked",
        "change",
        "if(change = 'changed', differing, NULL) AS changed_columns",
    )
