"""Surrogate keys and row hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from coldtrail.functions.columns import ColumnOrName


def hash_key(first: ColumnOrName, *rest: ColumnOrName) -> Column:
    """Return the MD5 hex digest of string columns joined by ``|``, or null if any of them is null."""
    separator = F.lit("|")
    return F.md5(
        F.concat(first, *(part for column in rest for part in (separator, column)))
    )


def row_hash(schema: StructType) -> Column:
    """Return a 64-bit hash of all columns in the schema that is sensitive to the position of nulls.

    ``xxhash64`` skips nulls, so each value is preceded by a null flag, and nested values are serialized as JSON.
    """
    hash_inputs = []
    for field in schema:
        column = f"`{field.name}`"
        hash_inputs.append(f"{column} IS NULL")
        hash_inputs.append(
            column if isinstance(field.dataType, AtomicType) else f"to_json({column})"
        )
    return F.expr(f"xxhash64({', '.join(hash_inputs)})")
