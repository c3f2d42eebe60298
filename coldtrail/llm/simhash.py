"""Find near-duplicate texts with a meet-in-the-middle search over SimHash fingerprints (Charikar, 2002).

Two fingerprints are within Hamming distance 2r if and only if some value is within r bits of both. Each distinct
fingerprint emits all its variants within half the maximum distance, and equal variants are grouped. No match is missed.

The shuffle key is a variant's leading bits, called its cell. A fingerprint's variants in one cell are shuffled as one
row and expanded afterwards, which reduces 2,081 rows to 67 at 250,000 fingerprints. Oversized cells are split on more
bits, if necessary down to a single variant, whose fingerprint count is bounded by the size of a Hamming ball.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coldtrail.llm.arrays import run_start_mask
from coldtrail.llm.frames import (
    document_key,
    materialize_texts,
    unnest_row,
    utf8_bytes,
    nest_row,
)
from coldtrail.llm.groups import contract_to_stars, with_component_leaders
from coldtrail.operators.skew import lookup_join
from coldtrail.session import get_shuffle_partitions
from coldtrail.storage.scratch import materialize

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_BITS_PER_SPLIT = 8
# The target cell size is the limit divided by this factor, so that only real clusters exceed the limit.
_HEADROOM = 8


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its XXH64 shingle hashes, counting duplicates.

    A-Z are lowercased and words are split on ASCII whitespace. Text with fewer than ``shingle_words`` words forms a
    single shingle. Text that is null or has no words gets fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return simhash(utf8_bytes(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within ``max_distance`` bits are connected. Null and empty texts count as duplicates of each other.
    Duplicate input rows are preserved. A row with a null id joins its component but never supplies the
    ``component_id``, which is null if all ids in the component are null.
    """
    fingerprints = _compute_fingerprints(
        documents, shingle_words, id_column, text_column
    )
    leaders = materialize(
        _find_component_leaders(fingerprints, max_distance).select(
            "node", F.col("leader.key.id").alias("component_id")
        )
    )
    grouped = lookup_join(fingerprints, leaders, ["node"], "inner", spread_by="key")
    return grouped.select(
        F.col("key.id").alias(id_column),
        F.col("node").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``find_near_duplicate_groups`` group, preserving all columns."""
    leaders = _find_component_leaders(
        _compute_fingerprints(documents, shingle_words, id_column, text_column),
        max_distance,
    )
    leader_keys = materialize(
        leaders.filter("leader = first").selectExpr("string(leader.key) AS key")
    )
    # Casting to string gives the join key the same type on both sides, so the join can reuse the window's shuffle.
    # Spark also drops duplicate rows before that shuffle.
    rows = nest_row(documents, key=document_key(id_column, text_column).cast("string"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return unnest_row(
        rows.withColumn("copy", row_number).filter("copy = 1").join(leader_keys, "key")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell_variants: int = 2_000_000
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct fingerprints in ``node``.

    The edges give the same connected components as linking all pairs within ``max_distance``. A task holds at most
    ``max_cell_variants`` variants at once, or one Hamming ball if that is larger.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be from 0 to 6; beyond that a ball has too many variants"
        )
    radius = (max_distance + 1) // 2

    def link_cell(cell: pa.Table) -> pa.Table:
        return _link_cell(cell, max_distance)

    routed = reduce(
        DataFrame.unionByName, _route_variants(fingerprints, radius, max_cell_variants)
    )
    return routed.groupBy("free_bits", "cell").applyInArrow(link_cell, "a long, b long")


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    key = document_key(id_column, text_column)
    node = fingerprint(text_column, shingle_words)
    return materialize_texts(documents.select(key.alias("key"), node.alias("node")))


def _find_component_leaders(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the component leader for each distinct fingerprint. Exact duplicates collapse into a single node."""
    sort_key = F.struct(F.col("key.id").isNull().alias("anonymous"), "key")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    return with_component_leaders(
        nodes, link_fingerprints(nodes.select("node"), max_distance)
    )


def _route_variants(
    fingerprints: DataFrame, radius: int, max_cell_variants: int
) -> Iterator[DataFrame]:
    """Yield per-cell rows, each encoding the variants of ``node`` with up to ``spare`` low ``free_bits`` flipped."""
    n_variants = fingerprints.count() * _hamming_ball_size(64, radius)
    split_bits = max(
        (_HEADROOM * n_variants // max_cell_variants).bit_length(), _BITS_PER_SPLIT
    )
    partitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "node"
    )
    rows, free_bits = (
        partitioned.select(
            "node", F.col("node").alias("variant"), F.lit(radius).alias("spare")
        ),
        64,
    )
    while True:
        while split_bits and free_bits:
            step = min(split_bits, free_bits, _BITS_PER_SPLIT)
            split_bits, free_bits = split_bits - step, free_bits - step
            rows = _explode_bit_flips(rows, range(free_bits, free_bits + step), radius)
        rows = rows.withColumns(
            {
                "free_bits": F.lit(free_bits),
                "cell": F.shiftrightunsigned("variant", free_bits),
            }
        )
        if not free_bits:
            break
        ball_size = F.lit(
            [_hamming_ball_size(free_bits, flips) for flips in range(radius + 1)]
        )[F.col("spare")]
        cell_sizes = rows.groupBy("cell").agg(F.sum(ball_size).alias("size"))
        oversized_cells = materialize(
            cell_sizes.filter(F.col("size") > max_cell_variants).select("cell")
        )
        if oversized_cells.isEmpty():
            break
        yield rows.join(oversized_cells, "cell", "left_anti").drop("variant")
        rows = rows.join(oversized_cells, "cell", "left_semi")
        split_bits = _BITS_PER_SPLIT
    yield rows.drop("variant")


def _explode_bit_flips(rows: DataFrame, bits: range, radius: int) -> DataFrame:
    """Explode each row into one row per way of flipping up to ``spare`` of the given ``bits``."""
    masks_by_radius = F.expr(
        f"array({', '.join(_array_sql(_bit_flip_masks(bits, flips)) for flips in range(radius + 1))})"
    )
    exploded = rows.select(
        "node",
        "variant",
        "spare",
        F.explode(masks_by_radius[F.col("spare")]).alias("mask"),
    )
    return exploded.selectExpr(
        "node", "variant ^ mask AS variant", "spare - bit_count(mask) AS spare"
    )


def _array_sql(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value}L' for value in values.view(np.int64))})"


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(comb(n_bits, flips) for flips in range(radius + 1))


def _bit_flip_masks(bits: range, radius: int) -> np.ndarray:
    """Return every bitmask with at most ``radius`` of the given ``bits`` set."""
    single_bit_masks = np.uint64(1) << np.array(bits, np.uint64)
    layers = [np.zeros(1, np.uint64)]
    for _ in range(radius):
        layers.append(
            (layers[-1][:, None] | single_bit_masks)[
                layers[-1][:, None] < single_bit_masks
            ]
        )
    return np.concatenate(layers)


def _link_cell(cell: pa.Table, max_distance: int) -> pa.Table:
    """Expand a cell's variants and link the fingerprints that share a variant.

    Each fingerprint is compared only with the one nearest to the shared variant, rather than pairwise. By the
    triangle inequality, that pair is within the distance whenever any of its pairs on that variant is.
    """
    free_bits = cell["free_bits"][0].as_py()
    fingerprints = cell["node"].to_numpy().view(np.uint64)
    remaining_flips = cell["spare"].to_numpy()
    prefix = np.uint64(cell["cell"][0].as_py() % 2**64 << free_bits)
    centers = prefix | fingerprints & np.uint64((1 << free_bits) - 1)
    hamming_balls = [
        (
            np.flatnonzero(remaining_flips == flips),
            _bit_flip_masks(range(free_bits), flips),
        )
        for flips in np.unique(remaining_flips)
    ]
    variants = np.concatenate(
        [(centers[rows, None] ^ masks).ravel() for rows, masks in hamming_balls]
    )
    sources = np.concatenate(
        [np.repeat(fingerprints[rows], len(masks)) for rows, masks in hamming_balls]
    )

    order = np.argsort(variants)
    is_repeat = ~run_start_mask(variants[order])
    collision_idx = order[is_repeat | np.roll(is_repeat, -1)]
    variants = variants[collision_idx]
    sources = sources[collision_idx]
    sources = sources[
        np.lexsort([sources, np.bitwise_count(sources ^ variants), variants])
    ]
    is_group_start = run_start_mask(variants)
    nearest = sources[is_group_start][np.cumsum(is_group_start) - 1]
    is_match = ~is_group_start & (np.bitwise_count(sources ^ nearest) <= max_distance)
    nodes, roots = contract_to_stars(
        sources[is_match].view(np.int64), nearest[is_match].view(np.int64)
    )
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
