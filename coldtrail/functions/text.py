"""Conversions between raw strings and typed values.

Spark's casts accept more than the raw formats allow (``1e3``, ``2024``, a trailing tab), so every parser
validates the format first. Leading and trailing spaces are ignored; any other mismatch returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldtrail.functions.columns import ColumnOrName

# Regex patterns for the accepted number and date formats.
_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "January|February|March|April|May|June|July|August|September|October|November|December"
_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?"
_ISO_DATE = f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_LONG_DATE = f"(?i:{_MONTH}) [0-9]{{1,2}}, {_YEAR}"

# Enough optional decimal places to represent the smallest double.
_PLAIN_NUMBER_FORMAT = "0.0" + "#" * 339


def _trim_if_matches(text: ColumnOrName, pattern: str) -> Column:
    return F.when(F.rlike(text, F.lit(rf"\A *{pattern} *\z")), F.trim(text))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return _trim_if_matches(text, _INTEGER).try_cast("int")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a number such as ``4`` or ``-4.6`` as a double."""
    return _trim_if_matches(text, _DECIMAL).try_cast("double")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid ISO date such as ``2021-03-05``."""
    return _trim_if_matches(text, _ISO_DATE).try_cast("date")


def parse_long_date(text: ColumnOrName) -> Column:
    """Parse a valid date such as ``March 5, 2021``, ignoring case."""
    return F.try_to_date(_trim_if_matches(text, _LONG_DATE), "MMMM d, yyyy")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_address(address: ColumnOrName) -> Column:
    """Trim and lowercase an email address."""
    return F.lower(F.trim(address))


def first_field(text: ColumnOrName, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return F.substring_index(text, separator, 1)


def plain_number(number: ColumnOrName) -> Column:
    """Format a double at full precision without scientific notation: ``0.0005``, not ``5.0E-4``."""
    return F.call_function("format_number", number, F.lit(_PLAIN_NUMBER_FORMAT))
