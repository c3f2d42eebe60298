"""Helpers to build inputs and compare results."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldtrail.plans.star import RELATIONS
from coldtrail.sources import schemas
from coldtrail.sqlspec import build_standalone_sql

TABLES = (*schemas.LANDING_SCHEMAS, *schemas.LOOKUP_SCHEMAS)

_FULL_SNAPSHOT_SOURCES = {
    "stg_leads": "listings",
    "stg_lead_status": "address_status",
    "stg_replies": "reply_log",
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats to nine significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def to_dict(rows: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dictionary. The keys must be unique."""
    pairs = rows.select(key_column, value_column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Columns missing from a dictionary are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_plan_nodes(rows: DataFrame) -> list[tuple[str, set[str]]]:
    """Return each physical plan node and its output columns, using the final plan if the DataFrame was executed."""

    def to_list(scala_seq):
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def walk(node):
        yield node.simpleString(100), {
            column.name() for column in to_list(node.output())
        }
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        for child in (
            [node.plan()]
            if node.nodeName().endswith("QueryStage")
            else to_list(node.children())
        ):
            yield from walk(child)

    return list(walk(rows._jdf.queryExecution().executedPlan()))


def collect_shuffle_metrics(
    rows: DataFrame, metric: str = "shuffleRecordsWritten"
) -> list[tuple[set[str], int]]:
    """Execute a DataFrame and return each shuffle's columns and ``metric`` value (records written by default)."""

    def to_list(scala_seq):
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def walk(node):
        if node.nodeName() == "Exchange":
            yield {
                column.name() for column in to_list(node.output())
            }, node.metrics().apply(metric).value()
        for child in (
            [node.plan()]
            if node.nodeName().endswith("QueryStage")
            else to_list(node.children())
        ):
            yield from walk(child)

    rows.collect()
    return list(walk(rows._jdf.queryExecution().executedPlan().executedPlan()))


def shuffled_bytes(rows: DataFrame) -> int:
    return sum(size for _, size in collect_shuffle_metrics(rows, "shuffleBytesWritten"))


def read_archive(path) -> dict[str, list]:
    return {
        name: pq.read_table(f"{path}/{name}.parquet").to_pylist() for name in TABLES
    }


def write_archive(path, **tables) -> str:
    """Write a Parquet archive. Omitted tables are written empty."""
    path.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schemas.get_archive_schema(name)),
            path / f"{name}.parquet",
        )
    return str(path)


class DuckDbReference:
    """Runs reference SQL against an archive in DuckDB, where every SQL definition can be queried by name."""

    def __init__(self, archive_dir):
        self._connection = duckdb.connect()
        self._pinned = set()
        for name in TABLES:
            self._connection.read_parquet(f"{archive_dir}/{name}.parquet").create_view(
                name
            )

    def query(self, sql: str):
        return self._connection.sql(build_standalone_sql(sql, given=self._pinned))

    def pin(self, name: str, sql: str) -> None:
        """Materialize ``sql`` as ``name``, overriding that name in later queries and dependent definitions."""
        self.query(sql).create(f"pinned_{name}")
        self._connection.table(f"pinned_{name}").create_view(name)
        self._pinned.add(name)

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each warehouse relation."""

        def count_rows(name):
            source = _FULL_SNAPSHOT_SOURCES.get(name)
            latest_load_filter = (
                f"WHERE loaded_at = (SELECT max(loaded_at) FROM {source})"
                if source
                else ""
            )
            return self.rows(f"SELECT count(*) FROM {name} {latest_load_filter}")[0][0]

        return {name: count_rows(name) for name in RELATIONS}

    def rows(self, sql: str) -> list[tuple]:
        return self.query(sql).fetchall()

    def assert_same(self, rows: DataFrame, sql: str) -> None:
        """Assert that a DataFrame matches the schema and rows of ``sql``, a statement or a definition name."""
        expected = self.query(f"SELECT * FROM {sql}" if sql.isidentifier() else sql)
        assert rows.dtypes == [
            (name, _SPARK_TYPES[str(t)])
            for name, t in zip(expected.columns, expected.types)
        ]
        assert to_multiset(rows) == to_multiset(expected.fetchall())
