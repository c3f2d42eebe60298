import random
import re

import pytest
from xxhash import xxh64_intdigest

from coldtrail.llm import queries
from coldtrail.llm.groups import with_component_leaders
from coldtrail.llm.simhash import drop_near_duplicates, link_fingerprints
from tests.llm.corpus import make_documents, random_prose, brute_force_components
from tests.support import to_multiset, make_df, to_dict


def reference_simhash(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_clustered_fingerprints():
    """Generate fingerprints by random walks of up to six bit flips per step, so many pairs fall near any distance threshold."""
    rng = random.Random(7)
    fingerprints = {0, 2**64 - 1}
    for _ in range(40):
        value = rng.choice([rng.getrandbits(64), *fingerprints])
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.add(value)
    return sorted(value - 2**64 * (value >> 63) for value in fingerprints)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_simhash_groups_match_brute_force(spark, sample_folder, sample_texts):
    ids = [id_ for id_, _ in sample_texts]
    fingerprints = [reference_simhash(text) for _, text in sample_texts]
    components = brute_force_components(
        ids, lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= 4
    )
    assert to_multiset(queries.simhash_groups(spark, sample_folder)) == to_multiset(
        zip(ids, map("{:016x}".format, fingerprints), components)
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_variants"),
    [(0, 10**6), (1, 10**6), (3, 10**6), (4, 4000), (2, 1)],
)
def test_edges_yield_same_connected_components_as_brute_force(
    spark, max_distance, cell_variants
):
    fingerprints = make_clustered_fingerprints()
    edges_df = link_fingerprints(
        make_df(spark, "node long", [(value,) for value in fingerprints]),
        max_distance,
        cell_variants,
    )
    edges = {frozenset(edge) for edge in edges_df.collect()}
    expected = brute_force_components(
        fingerprints,
        lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= max_distance,
    )
    assert (
        brute_force_components(
            fingerprints, lambda i, j: {fingerprints[i], fingerprints[j]} in edges
        )
        == expected
    )


def test_chain_split_across_tasks_forms_one_component(spark, no_broadcast):
    nodes_df = spark.range(60).selectExpr("id AS node", "100 - id AS first")
    edges_df = spark.range(49).filter("id <> 19").selectExpr("id AS a", "id + 1 AS b")
    leaders = to_dict(
        with_component_leaders(nodes_df, edges_df, links_per_task=20), "node", "leader"
    )
    assert leaders == {
        node: 81 if node < 20 else 51 if node < 50 else 100 - node for node in range(60)
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark, no_broadcast):
    long_text = random_prose(1, 3000)
    other_text = random_prose(2, 50)
    null_id_text = random_prose(3, 50)
    uppercase_text = long_text.encode().upper().decode()
    duplicates = [
        (None, long_text),
        *[(5, f"{long_text} end")] * 2,
        *((id_, uppercase_text) for id_ in range(6, 99)),
    ]
    rows = [
        *duplicates,
        (5, other_text),
        (None, null_id_text),
        (None, null_id_text),
        (200, None),
        (201, ""),
        (202, " "),
    ]
    expected = [
        (5, f"{long_text} end"),
        (5, other_text),
        (None, null_id_text),
        (200, None),
    ]
    assert to_multiset(
        drop_near_duplicates(make_documents(spark, rows))
    ) == to_multiset(expected)
