"""Entry points that run the streaming jobs on the loads in an archive directory.

``stream_dir`` holds a job's inbox, checkpoint and tables, and defaults to a scratch directory. Rerunning a job
with the same directory processes only the loads added to the archive since the previous run.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coldtrail.plans.facts import LOOKBACK_DAYS
from coldtrail.plans.star import Star
from coldtrail.sources.archive import Archive
from coldtrail.storage.location import Location
from coldtrail.storage.scratch import folder_or_scratch
from coldtrail.streaming.inbox import Inbox
from coldtrail.streaming.leads import feed_lead_changes
from coldtrail.streaming.replies import alert_on_replies, ingest_replies
from coldtrail.streaming.sends import count_weekly_sends


def _backfill_and_resume(
    archive: Archive,
    input_names: Sequence[str],
    stream_dir: str | None,
    job: Callable[[Inbox, Location], DataFrame],
) -> DataFrame:
    """Backfill all but the latest load, then resume the job for that load as a daily scheduled run would."""
    folder = folder_or_scratch(archive.spark, stream_dir, "stream")
    inbox = Inbox(folder / "inbox")
    load_times = sorted(
        {loaded_at for name in input_names for loaded_at in archive.load_times(name)}
    )

    def deliver_loads(timestamps: Sequence[datetime]) -> None:
        for name in input_names:
            for loaded_at in sorted(set(timestamps) & set(archive.load_times(name))):
                inbox.deliver(name, loaded_at, archive.load(name, loaded_at))

    deliver_loads(load_times[:-1])
    job(inbox, folder)
    deliver_loads(load_times[-1:])
    return job(inbox, folder)


def stream_reply_ingest(
    spark: SparkSession,
    archive_dir: str,
    stream_dir: str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the deduplicated replies that arrived within the lookback window, each with its first load time."""
    job = partial(ingest_replies, lookback_days=lookback_days)
    return _backfill_and_resume(
        Archive(spark, archive_dir), ["reply_log"], stream_dir, job
    )


def stream_weekly_sends(
    spark: SparkSession, archive_dir: str, stream_dir: str | None = None
) -> DataFrame:
    """Return send and bounce counts by week and campaign, counting each email once even if it is logged repeatedly."""
    archive = Archive(spark, archive_dir)
    job = partial(count_weekly_sends, message_types=archive.table("message_types"))
    return _backfill_and_resume(archive, ["send_log"], stream_dir, job)


def stream_reply_alerts(
    spark: SparkSession, archive_dir: str, stream_dir: str | None = None
) -> DataFrame:
    """Return the human replies from all reply log snapshots, attributed to their lead and campaign."""
    star = Star.read(spark, archive_dir, reused=["fact_sends"])
    return _backfill_and_resume(
        star.archive,
        ["reply_log"],
        stream_dir,
        partial(alert_on_replies, fact_sends=star.fact_sends),
    )


def stream_lead_changes(
    spark: SparkSession, archive_dir: str, stream_dir: str | None = None
) -> DataFrame:
    """Return the change feed of new, changed, removed and returned leads."""
    return _backfill_and_resume(
        Archive(spark, archive_dir),
        ["address_status", "listings"],
        stream_dir,
        feed_lead_changes,
    )
