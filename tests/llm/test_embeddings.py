import numpy as np
import pytest

from coldtrail.llm import queries
from coldtrail.llm.embeddings import SearchConfig, find_near_duplicate_vectors
from coldtrail.llm.projections import ProjectionPlan
from tests.llm.corpus import brute_force_components, write_tables
from tests.support import to_multiset, make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosines, rng):
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_near_duplicates(vectors):
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    components = brute_force_components(
        range(len(vectors)), lambda i, j: is_similar[i, j]
    )
    return [
        (vec_id, int(is_similar[vec_id].sum()) - 1, component, vec_id == component)
        for vec_id, component in enumerate(components)
    ]


def test_link_counts_and_components_match_brute_force(spark, sample, tmp_path):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(np.array([row["embedding"] for row in sample["embeddings"]]))
    neighbors = make_vectors_at_cosine(
        vectors[:150], rng.uniform(0.85, 1, (150, 1)), rng
    )
    two_hop = make_vectors_at_cosine(neighbors[:50], 0.93, rng)
    scaled = 4 * neighbors[:20]
    duplicates = neighbors[[7] * 40]
    vectors = np.concatenate([vectors, neighbors, two_hop, scaled, duplicates]).astype(
        np.float32
    )
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    corpus_dir = write_tables(tmp_path, embeddings=rows)
    assert to_multiset(queries.embedding_groups(spark, corpus_dir)) == to_multiset(
        brute_force_near_duplicates(vectors.astype(float))
    )


def test_link_counts_are_exact_for_dense_clusters(spark, no_broadcast):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((200, 24)))
    centers = np.repeat(
        [
            base_vectors[0],
            make_vectors_at_cosine(base_vectors[:1], 0.93, rng)[0],
            base_vectors[1],
        ],
        [150, 100, 120],
        axis=0,
    )
    cosines = np.concatenate(
        [rng.uniform(0.99, 1, (250, 1)), rng.uniform(0.96, 0.98, (120, 1))]
    )
    vectors = np.concatenate(
        [base_vectors, make_vectors_at_cosine(centers, cosines, rng), base_vectors[:2]]
    )
    df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    assert to_multiset(
        find_near_duplicate_vectors(
            df, search=SearchConfig(recall=1 - 1e-6, block_size=40)
        )
    ) == to_multiset(brute_force_near_duplicates(vectors))


def test_large_clique_avoids_pairwise_comparison(spark):
    coordinates_sql = ", ".join(
        f"{int(axis == 0)} + 0.001 * randn({axis})" for axis in range(8)
    )
    result = find_near_duplicate_vectors(
        spark.range(50_000).selectExpr(
            "id AS vec_id", f"array({coordinates_sql}) AS embedding"
        )
    )
    assert result.select("n_links", "component_id").distinct().collect() == [
        (49_999, 0)
    ]


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((3000, 64)))
    vectors = np.concatenate(
        [
            base_vectors,
            make_vectors_at_cosine(
                base_vectors, np.repeat([[0.900001], [0.899999]], 1500, axis=0), rng
            ),
        ]
    )
    df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    result = find_near_duplicate_vectors(
        df, search=SearchConfig(recall=0.95, cell_size=100)
    )
    dropped_ids = [row.vec_id for row in result.filter("NOT kept").collect()]
    assert len(dropped_ids) >= 0.94 * 1500 and max(dropped_ids) < 4500


def test_candidate_generation_prunes_nearly_all_pairs():
    vectors = np.random.default_rng(4).standard_normal((1000, 64))
    left_indices, _ = ProjectionPlan.calibrate(
        1000, 0.9, 0.999, 512, seed=0
    ).candidates(vectors, 1000, 0)
    assert len(left_indices) < 0.01 * 1000**2 / 2


@pytest.mark.parametrize("element", ["float", "double"])
def test_invalid_vectors_have_no_links(spark, element):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [float("-inf"), 1.0],
    ] * 2
    large_value = 1e37 if element == "float" else 1e300
    valid_rows = [
        *[(20, [1.0, 1.0])] * 2,
        (None, [large_value] * 2),
        (21, [1 / large_value] * 2),
        (22, [1.0, 1.0, 0.0]),
    ]
    df = make_df(
        spark,
        f"vec_id long, embedding array<{element}>",
        [*enumerate(invalid_vectors), (None, None), *valid_rows],
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), None, 22)
    ]
    linked = [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, None, 21)]
    assert to_multiset(find_near_duplicate_vectors(df)) == to_multiset(
        singletons + linked
    )
