"""Check that every query with a SQL equivalent matches its reference SQL and uses a scalable physical plan."""

import re

import pytest

from coldtrail.catalog import QUERIES
from coldtrail.sqlspec import definitions
from tests.support import physical_plan

QUERIES_WITH_SQL = [name for name in QUERIES if name in definitions()]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, odd_archive, odd_twin, written, name):
    result_df = QUERIES[name](spark, odd_archive)
    odd_twin.assert_same(result_df, name)
    for plan in map(physical_plan, [result_df, *written]):
        assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
