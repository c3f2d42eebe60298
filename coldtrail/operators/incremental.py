"""Incremental loading of late-arriving rows within a lookback window from the latest stored date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.columns import union_all
from coldtrail.operators.ranking import first_per_key


def get_lookback_cutoff(
    existing: DataFrame | None, date_col: str, lookback_days: int
) -> date | None:
    """Return the earliest date in the lookback window, or None (no limit) if there is no existing data.

    The cutoff is relative to the table's latest ``date_col`` value, not the current date.
    """
    return cutoff_from_latest_date(
        None if existing is None else existing.agg(F.max(date_col)).first()[0],
        lookback_days,
    )


def cutoff_from_latest_date(
    latest_date: date | None, lookback_days: int
) -> date | None:
    """Return the lookback cutoff for a table whose latest date is already known."""
    if lookback_days < 0:
        raise ValueError(f"the lookback cannot be negative, got {lookback_days}")
    if latest_date is None:
        return None
    return latest_date - min(timedelta(days=lookback_days), latest_date - date.min)


def filter_within_lookback(
    df: DataFrame, date_col: str, cutoff: date | None
) -> DataFrame:
    """Return the rows dated on or after ``cutoff``, or all rows if it is None."""
    return df if cutoff is None else df.filter(f"`{date_col}` >= DATE '{cutoff}'")


def upsert_recent(
    existing: DataFrame | None,
    batch: DataFrame,
    key: str,
    date_col: str,
    cutoff: date | None,
) -> DataFrame:
    """Upsert the ``batch`` rows dated on or after ``cutoff`` into ``existing``, matching on ``key``.

    A key's date never changes, so existing rows before the cutoff can't be replaced and pass through without a
    shuffle.
    """
    incoming = filter_within_lookback(batch, date_col, cutoff)
    if existing is None:
        return incoming
    recent = filter_within_lookback(existing, date_col, cutoff).selectExpr(
        "*", "true AS _is_stored"
    )
    upserted = first_per_key(
        union_all([incoming, recent]), [key], ["_is_stored NULLS FIRST"]
    ).drop("_is_stored")
    if cutoff is None:
        return upserted
    return upserted.unionByName(
        existing.filter(f"(`{date_col}` >= DATE '{cutoff}') IS NOT TRUE")
    )
