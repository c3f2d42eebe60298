"""SCD Type 2 history: one row per version of a key, valid from ``valid_from`` until ``valid_to``.

Each load is a full snapshot of the source with one row per key. A new key opens a version, a change in a
tracked column closes it and opens the next, and a deleted key has its version closed. Untracked columns keep
the values they had when the version was opened.

``merge_load`` applies one load to an existing history. ``history_from_loads`` builds the same rows from all
loads at once, in a single shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.errors import OutOfOrderError
from coldtrail.functions.columns import create_literal_df
from coldtrail.functions.dates import instant
from coldtrail.operators.sieve import BloomFilter
from coldtrail.operators.skew import is_broadcastable


def last_change_time(history: DataFrame | None) -> datetime | None:
    """Return the latest time a version was opened or closed, or None if there are no versions."""
    return (
        None
        if history is None
        else history.selectExpr("max(greatest(valid_from, valid_to))").first()[0]
    )


def merge_load(
    history: DataFrame | None,
    load: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    as_of: datetime,
    last_changed_at: datetime | None = None,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Merge ``load`` into the history at ``as_of``. The merge is idempotent.

    Only open versions are shuffled. Large tables are first compared on the tracked columns, so the other columns
    are shuffled only for changed keys. Pass any join that adds columns to the load as ``enrich`` so it benefits
    from the same filtering. ``enrich`` must work on any subset of the load's rows.

    Raises ``OutOfOrderError`` if the load has changes but ``as_of`` is not after the history's last change, since
    versions would overlap or share a start time. Callers that already know ``last_change_time`` can pass it as
    ``last_changed_at``, and may then omit closed versions from ``history``.
    """

    def to_open_versions(df: DataFrame) -> DataFrame:
        return enrich(df).withColumns(
            {"valid_from": instant(as_of), "valid_to": instant(None)}
        )

    incoming = to_open_versions(load)
    if history is None:
        return incoming

    unchanged = history.filter("valid_to IS NOT NULL")
    current = history.filter("valid_to IS NULL")
    tracked_equal = " AND ".join(
        f"old.`{column}` <=> new.`{column}`" for column in tracked_cols
    )
    has_changed = F.expr(f"old IS NULL OR new IS NULL OR NOT ({tracked_equal})")
    changes = _join_old_and_new(current, incoming, key, tracked_cols).filter(
        has_changed
    )

    high_watermark = last_changed_at or last_change_time(history)
    if high_watermark is not None and as_of <= high_watermark:
        if not changes.isEmpty():
            raise OutOfOrderError(
                f"a change at {as_of} is not later than the history, which reaches {high_watermark}"
            )
        return history

    if not (is_broadcastable(current) and is_broadcastable(incoming)):
        change_filter = BloomFilter.of(changes, [key]).stored()
        unchanged = unchanged.unionByName(change_filter.held_back(current))
        current = change_filter.passed(current)
        incoming = to_open_versions(change_filter.passed(load))

    joined = _join_old_and_new(current, incoming, key, history.columns)
    closed_version = F.col("old").withField("valid_to", instant(as_of))
    version_array = F.when(has_changed, F.array(closed_version, "new")).otherwise(
        F.array("old")
    )
    versions = joined.select(F.explode(version_array).alias("version")).filter(
        "version IS NOT NULL"
    )
    return unchanged.unionByName(versions.select("version.*"))


def _join_old_and_new(
    current: DataFrame, incoming: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    values = F.struct(*columns)
    return current.select(key, values.alias("old")).join(
        incoming.select(key, values.alias("new")), key, "full"
    )


def compare_loads(
    loads: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    load_times: Sequence[datetime],
) -> DataFrame:
    """Compare each row of ``loads`` with the same key in the previous and next loads.

    ``loads`` has one row per ``loaded_at`` and key, so each window partition is bounded by the length of
    ``load_times``, the ascending list of all load timestamps. Only that list is broadcast. Adds these columns:

    - ``change``: ``new``, ``returned``, ``changed`` or ``unchanged``, relative to the previous load
    - ``next_load_at``: the time of the next load, null for the latest load
    - ``next_seen_at``: the time of the next load containing the key, null if there is none
    - ``missing_next``: whether a next load exists and the key is missing from it
    """
    next_loads = create_literal_df(
        loads.sparkSession,
        zip_longest(load_times, load_times[1:]),
        loaded_at="timestamp_ntz",
        next_load_at="timestamp_ntz",
    )
    over_clause = f"OVER (PARTITION BY `{key}` ORDER BY loaded_at)"
    tracked_equal = (
        " AND ".join(
            f"lag(`{column}`) {over_clause} <=> `{column}`" for column in tracked_cols
        )
        or "true"
    )
    compared = loads.join(F.broadcast(next_loads), "loaded_at", "left").selectExpr(
        "*",
        f"""CASE WHEN lag(loaded_at) {over_clause} IS NULL THEN 'new'
                 WHEN lag(next_load_at) {over_clause} < loaded_at THEN 'returned'
                 WHEN {tracked_equal} THEN 'unchanged'
                 ELSE 'changed' END AS change""",
        f"lead(loaded_at) {over_clause} AS next_seen_at",
    )
    return compared.selectExpr(
        "*", "next_seen_at IS DISTINCT FROM next_load_at AS missing_next"
    )


def history_from_loads(
    loads: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    load_times: Sequence[datetime],
) -> DataFrame:
    """Build the full history, equivalent to merging all ``loads`` in order. See ``compare_loads`` for arguments."""
    changes = compare_loads(loads, key, tracked_cols, load_times).filter(
        "change <> 'unchanged' OR missing_next"
    )
    # A version ends at its key's next change event: an update, or a deletion flagged on the last row before it.
    change_time_sql = "if(change = 'unchanged', next_load_at, loaded_at)"
    with_validity = changes.selectExpr(
        "*",
        "loaded_at AS valid_from",
        f"if(missing_next, next_load_at, lead({change_time_sql}) OVER (PARTITION BY `{key}` ORDER BY loaded_at))"
        " AS valid_to",
    )
    data_cols = [column for column in loads.columns if column != "loaded_at"]
    return with_validity.filter("change <> 'unchanged'").select(
        *data_cols, "valid_from", "valid_to"
    )
