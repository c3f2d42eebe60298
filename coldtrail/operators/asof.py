"""As-of joins and effective ranges for point-in-time lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldtrail.functions.columns import named_exprs, union_all
from coldtrail.operators.sieve import BloomFilter
from coldtrail.operators.skew import SALT, is_broadcastable, salt_hot_keys
from coldtrail.storage.scratch import materialize


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_id: str,
    row_time: str,
    event_id: str,
    event_time: str,
    into: str,
) -> DataFrame:
    """Add the struct column ``into`` with the latest event for each row's key at or before ``row_time``.

    Ties are broken by the smallest event id, and the struct is null if no event matches. Both sides are unioned
    into one timeline per key and events are forward-filled, so the work is linear with no pairwise join. Hot keys
    are salted, and all of a key's events are replicated to each salt bucket, so events per key must be bounded
    (e.g. a few per day). If ``df`` is large, events are first prefiltered with a Bloom filter on its keys.
    """
    columns = df.columns
    payload = F.struct(*(column for column in events.columns if column not in keys))
    events = events.dropna(subset=[*keys, event_time]).select(
        *keys,
        payload.alias(into),
        *named_exprs(_time=event_time, _is_row="false", _event_id=event_id),
    )
    if not is_broadcastable(df):
        df = materialize(df)
        df, events = salt_hot_keys(
            df, BloomFilter.of(df, keys).passed(events), keys, spread_by=row_id
        )
        keys = [*keys, SALT]

    timeline = union_all(
        [df.select("*", *named_exprs(_time=row_time, _is_row="true")), events]
    )
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy("_time", "_is_row", F.desc("_event_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumn(into, F.last(into, ignorenulls=True).over(fill_window))
    return filled.filter("_is_row").select(*columns, into)


def with_effective_range(versions: DataFrame, key: str, start_col: str) -> DataFrame:
    """Add each version's effective range as ``reign_from`` and ``reign_until``.

    A version is effective from ``start_col`` until the next version starts, and the first also covers all earlier
    times. Null means unbounded. A key's ranges have no gaps or overlaps, so ``is_effective_at`` matches exactly
    one of its versions at any time.
    """
    over_clause = f"OVER (PARTITION BY `{key}` ORDER BY `{start_col}`)"
    return versions.selectExpr(
        "*",
        f"if(row_number() {over_clause} = 1, NULL, `{start_col}`) AS reign_from",
        f"lead(`{start_col}`) {over_clause} AS reign_until",
    )


def is_effective_at(time_sql: str) -> str:
    """Return a SQL predicate testing whether a ``with_effective_range`` row covers the expression ``time_sql``."""
    return f"(reign_from IS NULL OR reign_from <= {time_sql}) AND (reign_until IS NULL OR {time_sql} < reign_until)"
