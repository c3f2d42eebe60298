"""Parse raw rows into typed staging relations. Duplicates are kept so that data quality checks can detect them.

Scraped values are parsed leniently and become null if invalid. Rows with an invalid log date or priority
are excluded from staging and returned by ``find_rejected_rows`` instead.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.errors import RejectedRowsError
from coldtrail.functions.columns import named_exprs, union_all
from coldtrail.functions.hashing import hash_key
from coldtrail.functions.text import (
    empty_to_null,
    first_field,
    normalize_address,
    parse_decimal,
    parse_integer,
    parse_iso_date,
    parse_long_date,
)

# Parser for each raw listing field whose invalid values become null.
LENIENT_PARSERS = {
    "rating": parse_decimal,
    "reviews": parse_integer,
    "launched": parse_long_date,
    "verify_date": parse_iso_date,
}

# Sources whose rows can be rejected, mapped to their staging relations.
STRICT_INPUTS = {
    "address_status": "stg_lead_status",
    "send_log": "stg_sends",
    "reply_log": "stg_replies",
}


def stage_leads(listings: DataFrame) -> DataFrame:
    """Return one typed, cleaned lead row per scraped listing."""
    parsed_listings = listings.withColumns(
        {field: parse(field) for field, parse in LENIENT_PARSERS.items()}
        | {
            "contact_email": empty_to_null(normalize_address("contact_email")),
            "email_confidence": empty_to_null(first_field("email_confidence", " ")),
            "email_source": empty_to_null("email_source"),
        }
    )
    return parsed_listings.selectExpr(
        "loaded_at",
        "slug",
        "name",
        "developer",
        "url AS listing_url",
        "website",
        "rating",
        "reviews AS review_count",
        "price",
        "launched AS launched_on",
        "cust_data AS customer_data_declared",
        "store_data AS store_data_declared",
        "pcd AS declares_protected_customer_data",
        "categories",
        "CAST(array_size(categories) AS bigint) AS category_count",
        "ai = 'yes' AS has_ai_signal",
        "pre AS prequalify_tier",
        "tier",
        "contact_email",
        "email_confidence",
        "email_source",
        "verify_result",
        "verify_quality",
        "verify_date AS verified_on",
    )


def stage_lead_status(address_status: DataFrame) -> DataFrame:
    """Stage status rows, dropping those with an invalid priority. Empty fields become null."""
    return address_status.filter(~_has_bad_priority()).select(
        "loaded_at",
        normalize_address(empty_to_null("email")).alias("contact_email"),
        parse_integer("priority").alias("priority"),
        empty_to_null("status").alias("status"),
        empty_to_null("slug").alias("slug"),
        empty_to_null("app").alias("app_name"),
        empty_to_null("source").alias("email_source"),
    )


def stage_sends(send_log: DataFrame) -> DataFrame:
    """Parse lines of the form ``date type address``, optionally followed by ``bounced`` or a ``<message id>``."""
    return _parse_log_entries(send_log).selectExpr(
        "loaded_at",
        "id AS send_id",
        "day AS sent_on",
        "label AS message_type",
        "address",
        "remark <=> 'bounced' AS bounced",
        "if(startswith(remark, '<'), remark, NULL) AS message_id",
    )


def stage_replies(reply_log: DataFrame) -> DataFrame:
    """Parse lines of the form ``date kind address``."""
    return _parse_log_entries(reply_log).selectExpr(
        "loaded_at", "id AS reply_id", "day AS received_on", "label AS kind", "address"
    )


def find_rejected_rows(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the raw value and rejection reason for each row that staging rejects from the ``STRICT_INPUTS``."""

    def select_rejected(source: str, raw_df: DataFrame) -> DataFrame:
        if source == "address_status":
            is_invalid = _has_bad_priority()
            reason = "bad_priority"
            value_col = "priority"
        else:
            is_invalid = _has_bad_date()
            reason = "bad_date"
            value_col = "line"
        return raw_df.filter(is_invalid).selectExpr(
            f"'{source}' AS source_table",
            "loaded_at",
            f"'{reason}' AS reason",
            f"{value_col} AS raw_value",
        )

    return union_all(
        select_rejected(source, raw_df) for source, raw_df in inputs.items()
    )


def raise_if_rejected(rejected_rows: DataFrame) -> None:
    """Enforce strict mode: raise ``RejectedRowsError`` if ``find_rejected_rows`` returned any rows."""
    sample_row = rejected_rows.first()
    if sample_row is not None:
        raise RejectedRowsError(
            f"{rejected_rows.count()} rejected, such as {sample_row.raw_value!r} in {sample_row.source_table} "
            f"({sample_row.reason})"
        )


def _has_bad_date() -> Column:
    is_data_line = F.expr("trim(line) <> '' AND NOT startswith(line, '#')")
    return is_data_line & F.isnull(parse_iso_date(first_field(F.trim("line"), " ")))


def _has_bad_priority() -> Column:
    return F.isnotnull(empty_to_null("priority")) & F.isnull(parse_integer("priority"))


def _parse_log_entries(log_lines: DataFrame) -> DataFrame:
    """Split lines on single spaces and keep those that start with a date, which excludes blanks and comments."""
    tokenized_lines = log_lines.selectExpr(
        "loaded_at", "split(trim(line), ' ', 5) AS tokens"
    )
    fields = F.struct(
        parse_iso_date(F.get("tokens", 0)).alias("day"),
        *named_exprs(
            day_text="tokens[0]",
            label="get(tokens, 1)",
            address="lower(get(tokens, 2))",
            remark="get(tokens, 3)",
        ),
    )
    # Predicate pushdown through a projection duplicates its expressions. Use a generator to parse each line once.
    entries = tokenized_lines.select("loaded_at", F.inline(F.array(fields))).filter(
        "day IS NOT NULL"
    )
    return entries.withColumn("id", hash_key("day_text", "label", "address"))
