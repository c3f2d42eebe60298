"""Handle skewed join keys with broadcasting and salting.

Spark's adaptive skew handling isn't enough here. It cannot split a window partition, or a join whose other side
was just aggregated by the join key, which is how most lookup tables are built.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.session import get_shuffle_partitions
from coldtrail.storage.scratch import materialize

SALT = "_salt"

# Hot keys are split into salt buckets no larger than an average shuffle partition divided by this value.
_SPLITS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"],
    *,
    spread_by: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    The lookup is broadcast if it passes ``is_broadcastable``. Otherwise both sides are salted by ``salt_hot_keys``.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    df, lookup = salt_hot_keys(
        df, lookup, keys, spread_by=spread_by, key_source=key_source
    )
    return df.join(lookup, [*keys, SALT], how).drop(SALT)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's sources is within the session's broadcast threshold.

    Uses source file sizes because the optimizer's estimates for joins and aggregates are unreliable.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return total_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def salt_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    key_source: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both sides of a join to spread the hot keys in ``df`` across buckets.

    Keys are counted first. Rows with a hot key, including null, are bucketed by a hash of ``spread_by``, which must
    vary within the key, and its lookup rows are replicated once per bucket. Other keys add no overhead.
    Pass ``key_source`` to count keys on a cheaper DataFrame with a similar key distribution.
    """
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"{', '.join(keys)} must have the same types on both sides, or they hash differently"
        )
    hot_keys = F.broadcast(
        materialize(_find_hot_keys(df if key_source is None else key_source, keys))
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn("_key_hash", F.xxhash64(*keys)).join(
            hot_keys, "_key_hash", "left"
        )
        return joined.withColumn(SALT, salt).drop("_key_hash", "_pieces")

    row_salt = F.pmod(F.xxhash64(spread_by), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return add_salt(df, row_salt), add_salt(lookup, all_salts)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the keys that need multiple salt buckets. There are always fewer of them than the total bucket count."""
    total_buckets = _SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    key_counts = df.groupBy(F.xxhash64(*keys).alias("_key_hash")).count()
    bucket_size = key_counts.select(F.ceil(F.sum("count") / total_buckets)).scalar()
    buckets_per_key = key_counts.select(
        "_key_hash", F.ceil(F.col("count") / bucket_size).alias("_pieces")
    )
    return buckets_per_key.filter("_pieces > 1")
