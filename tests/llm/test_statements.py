"""Check that queries with a SQL equivalent return the same rows as their reference SQL."""

import re

import duckdb
import pytest

from coldtrail.llm import queries, statements
from tests.llm.corpus import write_tables
from tests.support import to_multiset, physical_plan


@pytest.fixture(scope="module")
def mirrored(sample, tmp_path_factory):
    """Write the sample tables with some pages duplicated under different IDs."""
    duplicates = [
        page | {"page_id": -page["page_id"] - 1} for page in sample["pages"][:20]
    ]
    return write_tables(
        tmp_path_factory.mktemp("mirrored"),
        **sample | {"pages": [*sample["pages"], *duplicates, {}]},
    )


@pytest.mark.parametrize(
    ("query", "sql", "telling"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL, "verdict = 'block'"),
        (
            queries.warc_round_trip,
            statements.WARC_RECORDS_SQL,
            "record_type = 'revisit'",
        ),
        (
            queries.texts_without_boilerplate,
            statements.TEXTS_WITHOUT_BOILERPLATE_SQL,
            "n_removed_lines > 0",
        ),
    ],
    ids=["urls", "warc", "boilerplate"],
)
def test_query_matches_reference_sql(spark, mirrored, query, sql, telling):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{mirrored}/{table}.parquet").create_view(table)
    assert connection.sql(sql).filter(telling).fetchall()
    assert to_multiset(query(spark, mirrored)) == to_multiset(
        connection.sql(sql).fetchall()
    )


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.texts_without_boilerplate]
)
def test_quality_rules_and_line_dedup_use_no_python_udfs(
    spark, mirrored, written, query
):
    assert not any(
        re.search("Python|Arrow|Pandas", physical_plan(df))
        for df in [query(spark, mirrored), *written]
    )
