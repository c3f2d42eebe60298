"""Schemas of the raw inputs. Dirty values are read as strings and cast in staging."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(columns: str, **type_overrides: DataType) -> StructType:
    return StructType(
        [
            StructField(name, type_overrides.get(name, StringType()))
            for name in columns.split()
        ]
    )


LISTINGS = _build_schema(
    """slug name developer url website rating reviews price launched cust_data store_data pcd categories ai
    pre tier contact_email email_confidence email_source verify_result verify_quality verify_date""",
    categories=ArrayType(StringType()),
)
ADDRESS_STATUS = _build_schema("email priority status slug app source")
LOG = _build_schema("line")
CAMPAIGNS = _build_schema(
    "campaign_id campaign_name variant call_to_action touches first_sent_on description",
    touches=IntegerType(),
    first_sent_on=DateType(),
)
MESSAGE_TYPES = _build_schema(
    "message_type campaign_id touch_number", touch_number=IntegerType()
)

# The four inputs landed by every run, and the two manually maintained lookup tables.
LANDING_SCHEMAS = {
    "listings": LISTINGS,
    "address_status": ADDRESS_STATUS,
    "send_log": LOG,
    "reply_log": LOG,
}
LOOKUP_SCHEMAS = {"campaigns": CAMPAIGNS, "message_types": MESSAGE_TYPES}


def get_archive_schema(name: str) -> StructType:
    """Return a table's archive schema. Landed inputs have a leading ``loaded_at`` column; lookups do not."""
    if name in LOOKUP_SCHEMAS:
        return LOOKUP_SCHEMAS[name]
    return StructType(
        [StructField("loaded_at", TimestampNTZType()), *LANDING_SCHEMAS[name]]
    )
