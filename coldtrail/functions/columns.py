"""Column and DataFrame helpers for building query plans."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def named_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. Empty or all-null input sums to 0."""
    return named_exprs(
        **{column: f"coalesce(sum(`{column}`), 0)" for column in columns}
    )


def differing_columns(old: str, new: str, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, using null-safe equality."""
    diff_exprs = ", ".join(
        f"if({old}.`{column}` <=> {new}.`{column}`, NULL, '{column}')"
        for column in columns
    )
    return F.expr(f"concat_ws(',', {diff_exprs})")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], /, **column_types: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with the schema given as ``column="type"`` pairs.

    The rows are embedded in the query plan, so unlike ``createDataFrame`` this doesn't start a Python worker.
    """
    rows_json = json.dumps(
        [dict(zip(column_types, row, strict=True)) for row in rows], default=str
    )
    fields = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in column_types.items()
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{fields}>>"))
    )
