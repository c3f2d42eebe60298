"""Check that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from coldtrail.reports import estimates, queries
from tests.support import DuckDbReference, write_archive


@pytest.fixture(params=["odd", "large", "empty"])
def archive(request, odd_archive, data_root, tmp_path):
    return {
        "odd": odd_archive,
        "large": str(data_root / "sf0.1"),
        "empty": write_archive(tmp_path),
    }[request.param]


def test_weekly_reach(spark, archive):
    weeks = DuckDbReference(archive).rows(
        "SELECT CAST(date_trunc('week', sent_on) AS DATE), list(address) FROM stg_sends "
        "WHERE address <> '' GROUP BY ALL"
    )
    cumulative_addresses = set()
    estimated = sorted(queries.approx_weekly_reach(spark, archive).collect())
    for row, (week, addresses) in zip(estimated, sorted(weeks), strict=True):
        cumulative_addresses.update(addresses)
        assert (row.week_start, row.logged_sends) == (week, len(addresses))
        assert row.addresses == pytest.approx(len(set(addresses)), rel=0.05, abs=2)
        assert row.addresses_to_date == pytest.approx(
            len(cumulative_addresses), rel=0.05, abs=2
        )


def assert_heavy_hitters(estimated, addresses):
    exact_counts = Counter(
        address.rpartition("@")[2]
        for address in addresses
        if "@" in address and address[-1] != "@"
    )
    total = exact_counts.total()
    assert {
        domain for domain, sends in exact_counts.items() if sends >= 0.01 * total
    } <= {row.domain for row in estimated}
    for row in estimated:
        assert row.total_sends == total and exact_counts[row.domain] >= 0.005 * total
        assert abs(row.logged_sends - exact_counts[row.domain]) <= max(1, 0.002 * total)


def test_busiest_domains(spark, archive):
    addresses = [
        row[0]
        for row in DuckDbReference(archive).rows(
            "SELECT address FROM stg_sends WHERE address <> ''"
        )
    ]
    assert_heavy_hitters(
        queries.approx_busiest_domains(spark, archive).collect(), addresses
    )


def test_busiest_domains_when_cardinality_exceeds_sketch_capacity(spark, no_coalescing):
    sends_df = spark.range(0, 200_000, 1, 4).selectExpr(
        "'a@' || CASE WHEN id % 100 = 0 THEN 'busy' WHEN id % 202 = 1 THEN 'quiet' ELSE string(id) END AS address"
    )
    assert_heavy_hitters(
        estimates.busiest_domains(sends_df).collect(),
        [row.address for row in sends_df.collect()],
    )


def test_review_quantiles(spark, archive):
    groups = DuckDbReference(archive).rows(
        "SELECT loaded_at, tier, list(review_count ORDER BY review_count) FROM stg_leads "
        "WHERE review_count IS NOT NULL GROUP BY ALL"
    )
    estimated = {
        row[:2]: row
        for row in queries.approx_review_quantiles(spark, archive).collect()
    }
    assert len(estimated) == len(groups)
    for loaded_at, tier, values in groups:
        row, size = estimated[loaded_at, tier], len(values)
        assert row.lead_rows == size and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )
