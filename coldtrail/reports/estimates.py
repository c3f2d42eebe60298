"""Approximate aggregates from mergeable sketches. Each task shuffles a bounded-size sketch instead of raw values."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.columns import named_exprs
from coldtrail.functions.dates import week_start

# 2^14 HyperLogLog registers give a standard error of about 0.8 percent.
_HLL_PRECISION = 14
# A frequent-items sketch of this size has a count error below 0.1 percent of all rows.
_TRACKED_DOMAINS = 5000
# Number of per-task sketches combined in each intermediate merge.
_SKETCHES_PER_MERGE = 512
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Midpoint between 1 percent, the share at which a domain must be reported, and 0.5 percent.
_HEAVY_HITTER_SHARE = 0.0075


def weekly_reach(stg_sends: DataFrame) -> DataFrame:
    """Return logged sends per week, with approximate weekly and cumulative distinct address counts."""
    weekly_sketches = (
        stg_sends.filter("address <> ''")
        .groupBy(week_start("sent_on").alias("week_start"))
        .agg(
            *named_exprs(
                logged_sends="count(*)",
                sketch=f"hll_sketch_agg(address, {_HLL_PRECISION})",
            )
        )
    )
    # The unpartitioned window only has to union one sketch per week.
    return weekly_sketches.selectExpr(
        "week_start",
        "logged_sends",
        "hll_sketch_estimate(sketch) AS addresses",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY week_start)) AS addresses_to_date",
    )


def busiest_domains(stg_sends: DataFrame) -> DataFrame:
    """Return estimated counts for recipient domains that account for roughly 1 percent or more of logged sends."""
    domains = stg_sends.filter(
        "contains(address, '@') AND NOT endswith(address, '@')"
    ).selectExpr(
        "substring_index(address, '@', -1) AS domain",
        f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS batch",
    )
    batch_sketches = domains.groupBy("batch").agg(
        *named_exprs(
            sends="count(*)",
            sketch=f"approx_top_k_accumulate(domain, {_TRACKED_DOMAINS})",
        )
    )
    # Spark's approx_top_k_combine fails on an empty partition unless the aggregate has a grouping key.
    merged_sketch = batch_sketches.groupBy(F.lit("all")).agg(
        *named_exprs(
            total_sends="sum(sends)",
            sketch=f"approx_top_k_combine(sketch, {_TRACKED_DOMAINS})",
        )
    )
    top_k = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {ceil(1 / _HEAVY_HITTER_SHARE)})")
    )
    domain_counts = merged_sketch.select(
        top_k.alias("domain", "logged_sends"), "total_sends"
    )
    return domain_counts.filter(f"logged_sends >= {_HEAVY_HITTER_SHARE} * total_sends")


def review_quantiles(stg_leads: DataFrame) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of review counts per load and tier."""
    quantiles = (
        f"percentile_approx(review_count, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        stg_leads.filter("review_count IS NOT NULL")
        .groupBy("loaded_at", "tier")
        .agg(*named_exprs(lead_rows="count(*)", q=quantiles))
        .selectExpr(
            "loaded_at",
            "tier",
            "lead_rows",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )
