"""Date and time expressions. Weeks are ISO weeks, and run times are timezone-naive timestamps."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldtrail.functions.columns import ColumnOrName


def instant(timestamp: datetime | None) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``lit`` would shift the value between the system and session time zones."""
    return F.expr(
        "CAST(NULL AS timestamp_ntz)"
        if timestamp is None
        else f"TIMESTAMP_NTZ '{timestamp}'"
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def iso_year(day: ColumnOrName) -> Column:
    """Return a date's ISO week-numbering year, e.g. 2026 for 2027-01-01."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def iso_week_label(day: ColumnOrName) -> Column:
    """Format a date as its ISO week, e.g. ``2027-W05``."""
    return F.concat(
        iso_year(day).cast("string"), F.format_string("-W%02d", F.weekofyear(day))
    )


def day_name(day: ColumnOrName) -> Column:
    """Return the full English name of a date's weekday."""
    return F.date_format(day, "EEEE")
