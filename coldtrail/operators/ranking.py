"""Deduplication, row numbers and running totals that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coldtrail.functions.columns import ColumnOrName, named_exprs
from coldtrail.operators.sieve import BloomFilter
from coldtrail.operators.skew import is_broadcastable
from coldtrail.storage.scratch import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key. ``order_by`` holds SQL sort expressions, such as ``"priority NULLS LAST"``.

    Spark also applies the row number limit before the shuffle, so each task emits at most one row per key
    regardless of the number of duplicates.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number_sql} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def deduplicate_sparse(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply ``first_per_key``, shuffling only potential duplicates. Intended for wide rows with few duplicate keys."""
    if is_broadcastable(df):
        return first_per_key(df, keys, order_by)
    dup_filter = BloomFilter.of_repeated(df, keys).stored()
    return dup_filter.held_back(df).unionByName(
        materialize(first_per_key(dup_filter.passed(df), keys, order_by))
    )


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers within each group, ordered by ``order_by``.

    Rows are range-partitioned and numbered in parallel, then offset by the row count of the preceding
    partitions. One count per partition and group is broadcast, so ``group_by`` should have a fixed set of
    non-null values, such as class labels or feature names.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    partitioned = _materialize_range_partitions(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    counts = partitioned.groupBy(*group_by, "_range").agg(
        *named_exprs(_size="count(*)", _first="min(_serial)")
    )
    with_offsets = partitioned.join(
        _compute_partition_offsets(counts, group_by), [*group_by, "_range"]
    )
    return with_offsets.selectExpr(
        *df.columns, f"{start} + _offset + _serial - _first AS {output_col}"
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value_col`` over the preceding rows in the same group.

    ``order_by`` must be unique within each group. Uses range partitioning, like ``add_row_numbers``.
    """
    partitioned = _materialize_range_partitions(
        df.repartitionByRange(*group_by, *order_by)
    )
    totals = partitioned.groupBy(*group_by, "_range").agg(
        F.sum(value_col).alias("_size")
    )
    with_offsets = partitioned.join(
        _compute_partition_offsets(totals, group_by), [*group_by, "_range"]
    )
    local_sum = _exclusive_prefix_sum(
        value_col, Window.partitionBy(*group_by, "_range").orderBy(*order_by)
    )
    return with_offsets.select(
        *df.columns, (F.col("_offset") + local_sum).alias(output_col)
    )


def _materialize_range_partitions(df: DataFrame) -> DataFrame:
    """Materialize rows with their partition id, since sampled range boundaries could differ between reads."""
    return materialize(df.withColumn("_range", F.spark_partition_id()))


def _compute_partition_offsets(totals: DataFrame, group_by: Sequence[str]) -> DataFrame:
    offset = _exclusive_prefix_sum(
        "_size", Window.partitionBy(*group_by).orderBy("_range")
    )
    return F.broadcast(totals.withColumn("_offset", offset))


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
