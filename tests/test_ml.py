import json
import random
from collections import Counter
from datetime import datetime, timedelta
from statistics import mean

import pytest

from coldtrail.ml import queries
from coldtrail.ml.evaluation import feature_aucs, roc_auc, stratified_folds
from coldtrail.ml.features import FEATURES, category_codes, encode
from coldtrail.ml.model import ReplyModel
from coldtrail.ml.training import (
    RUN_LOG,
    TrainingData,
    fit_model,
    held_out_scores,
    in_sample_scores,
)
from coldtrail.ml.trees import lay_out, n_training_tasks
from coldtrail.plans.queries import mart_ml_training_set
from coldtrail.storage.warehouse import Warehouse
from tests.scenario import FIRST_RUN, Inputs, build_archive_tables
from tests.support import to_multiset, make_df, to_dict, write_archive

# Enough trees for tests that don't check model quality.
TEST_NUM_TREES = 3


def brute_force_auc(rows):
    positives, negatives = (
        [row.score for row in rows if row.label == label] for label in (1, 0)
    )
    return mean((p > n) + (p == n) / 2 for p in positives for n in negatives)


def make_leads(spark, count, replied_expr):
    return spark.range(count).selectExpr(
        "string(id) AS slug",
        "'c' AS campaign_id",
        "if(id % 3 = 0, NULL, 'A') AS tier",
        "'HIGH' AS email_confidence",
        "'ok' AS verify_result",
        "md5(string(id)) AS mailbox_role",
        "'yes' AS declares_protected_customer_data",
        "boolean(NULL) AS has_ai_signal",
        "pmod(hash(id, 1), 50) / 10 AS rating",
        "if(id % 4 = 0, NULL, pmod(hash(id, 2), 90) - 5) AS review_count",
        "2000 + pmod(hash(id, 3), 25) AS launched_year",
        "1 AS category_count",
        f"{replied_expr} AS replied",
    )


@pytest.mark.parametrize(
    ("labels", "scores", "expected"),
    [
        ([0, 0, 1, 1, 1], [1, 5, 5, 9, None], (2, 2, 0.875)),
        ([0, 1, 1], [3, 3, 3], (2, 1, 0.5)),
        ([1, 1], [1, 2], (2, 0, None)),
        ([], [], (0, 0, None)),
    ],
)
def test_auc_matches_known_values(spark, labels, scores, expected):
    assert roc_auc(
        make_df(spark, "label int, score double", zip(labels, scores))
    ).collect() == [expected]


def test_auc_matches_brute_force_across_range_partitions(spark, no_coalescing):
    rng = random.Random(6)
    pairs = [
        (label, rng.randrange(200) + 30 * label)
        for label in rng.choices([0, 0, 1], k=600)
    ]
    scores_df = make_df(spark, "label int, score double", pairs)
    assert roc_auc(scores_df).first().auc == pytest.approx(
        brute_force_auc(scores_df.collect()), abs=1e-12
    )


def test_folds_are_balanced_deterministic_and_shuffled(spark, no_coalescing):
    df = spark.range(1007).selectExpr("id", "id < 7 AS replied")
    folds = to_dict(stratified_folds(df, "replied", "id"), "id", "fold")
    assert Counter(folds[key] for key in range(7)) == {0: 2, 1: 2, 2: 1, 3: 1, 4: 1}
    assert Counter(folds[key] for key in range(7, 1007)) == dict.fromkeys(range(5), 200)
    delta_counts = Counter((folds[key + 1] - folds[key]) % 5 for key in range(7, 1006))
    assert all(150 < delta_counts[delta] < 250 for delta in range(5))
    assert (
        to_dict(stratified_folds(df.repartition(3), "replied", "id"), "id", "fold")
        == folds
    )


def test_every_training_lead_is_assigned_a_fold(spark, odd_archive, odd_twin):
    folds_df = queries.stratified_folds(spark, odd_archive).filter(
        "fold BETWEEN 0 AND 4"
    )
    odd_twin.assert_same(
        folds_df.drop("fold"), "SELECT slug, replied FROM mart_ml_training_set"
    )


def test_unseen_category_is_encoded_as_null(spark):
    codes = category_codes(make_leads(spark, 1, "true"))
    assert to_dict(encode(make_leads(spark, 2, "true"), codes), "slug", "tier") == {
        "0": 0.0,
        "1": None,
    }


def test_model_learns_from_missing_values_and_ignores_row_order(spark):
    leads_df = make_leads(spark, 12_000, "id % 4 = 0")
    data = TrainingData.prepare(leads_df)
    shuffled = TrainingData.prepare(leads_df.repartition(3))
    scores_df = in_sample_scores(data, fit_model(data, TEST_NUM_TREES))
    assert roc_auc(scores_df).first().auc == 1
    assert to_multiset(
        in_sample_scores(shuffled, fit_model(shuffled, TEST_NUM_TREES))
    ) == to_multiset(scores_df)


def test_reloaded_model_reproduces_scores_on_subset(spark, folder):
    leads_df = make_leads(spark, 200, "md5(string(id)) < '8'")
    data = TrainingData.prepare(leads_df)
    model = fit_model(data, TEST_NUM_TREES)
    model.save(Warehouse(folder))
    subset_filter = "slug LIKE '%7'"
    rescored_df = ReplyModel.load(Warehouse(folder)).score(
        leads_df.filter(subset_filter)
    )
    assert to_multiset(rescored_df) == to_multiset(
        in_sample_scores(data, model).filter(subset_filter).drop("label")
    )


def test_held_out_scores_show_no_leakage_on_random_labels(spark):
    data = TrainingData.prepare(make_leads(spark, 300, "hash(id, 4) > 0"))
    assert (
        brute_force_auc(in_sample_scores(data, fit_model(data, trees=10)).collect())
        > 0.7
    )
    assert brute_force_auc(held_out_scores(data, trees=10).collect()) < 0.6


def test_full_model_meets_minimum_auc_and_single_feature_baseline(spark, data_root):
    data = TrainingData.prepare(mart_ml_training_set(spark, str(data_root / "sf0.1")))
    baseline_auc = max(
        max(row.auc, 1 - row.auc) for row in feature_aucs(data.matrix).collect()
    )
    assert data.rows >= 5000
    for scores_df in (in_sample_scores(data, fit_model(data)), held_out_scores(data)):
        assert roc_auc(scores_df).first().auc >= max(0.70, baseline_auc)
        assert mean(row.score for row in scores_df.collect()) == pytest.approx(
            data.positives / data.rows, abs=0.05
        )


def test_folds_share_one_layout_with_requested_partition_count(spark, monkeypatch):
    layouts = []

    def lay_out_spy(*args):
        layouts.append(lay_out(*args))
        return layouts[-1]

    monkeypatch.setattr("coldtrail.ml.training.lay_out", lay_out_spy)
    held_out_scores(
        TrainingData.prepare(make_leads(spark, 100, "id < 30"), tasks=3), trees=1
    )
    assert [layout.rdd.getNumPartitions() for layout in layouts] == [3]


def test_training_task_count_scales_with_row_count():
    assert [
        n_training_tasks(num_rows, cores=64) for num_rows in (0, 30_000, 10**6, 10**8)
    ] == [1, 3, 64, 200]


def test_run_record_aucs_match_returned_scores(spark, odd_archive):
    in_sample = queries.fit_reply_model(
        spark, odd_archive, trees=TEST_NUM_TREES
    ).collect()
    held_out = queries.cross_validate_reply_model(
        spark, odd_archive, trees=TEST_NUM_TREES
    ).collect()
    record = queries.train_reply_model(spark, odd_archive, trees=TEST_NUM_TREES).first()
    assert (record.rows, record.positives) == (
        len(held_out),
        sum(row.label for row in in_sample),
    )
    assert record.in_sample_auc == pytest.approx(brute_force_auc(in_sample))
    assert record.auc == pytest.approx(brute_force_auc(held_out))
    assert list({row.pooled_auc for row in held_out}) == [pytest.approx(record.auc)]
    assert record.note.startswith("five-fold stratified cross-validation")


def test_logs_null_auc_when_too_few_replies(spark, tmp_path):
    log_dir = tmp_path / "warehouse" / RUN_LOG
    for inputs in (Inputs(), Inputs(sends=[])):
        archive = write_archive(
            tmp_path / f"archive{len(inputs.sends)}",
            **build_archive_tables({FIRST_RUN: inputs}),
        )
        queries.train_reply_model(
            spark, archive, str(log_dir.parent), trees=TEST_NUM_TREES
        )
    records = sorted(
        (json.loads(part.read_text()) for part in log_dir.glob("part-*")),
        key=lambda r: r["rows"],
    )
    assert [(r["rows"], r["positives"], r["auc"]) for r in records] == [
        (0, 0, None),
        (5, 1, None),
    ]
    assert records[0]["in_sample_auc"] is None and records[1]["in_sample_auc"] >= 0.5
    assert (
        records[1]["features"] == list(FEATURES)
        and "1 positive and 4 negative" in records[1]["note"]
    )
    assert datetime.fromisoformat(records[1]["ran_at"]).utcoffset() == timedelta(0)


def test_uncontacted_leads_are_ranked_by_score_then_slug(spark, odd_archive, odd_twin):
    ranked_df = queries.score_uncontacted_leads(
        spark, odd_archive, trees=TEST_NUM_TREES
    )
    odd_twin.assert_same(
        ranked_df.select("slug", "contact_email", "campaign_id"),
        """SELECT slug, contact_email, (
               SELECT campaign_id FROM mart_ml_training_set GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1
           ) AS campaign_id
           FROM dim_lead
           WHERE is_current AND slug NOT IN (SELECT slug FROM fact_sends)
               AND contact_email NOT IN (SELECT address FROM fact_sends)""",
    )
    rows = sorted(ranked_df.collect(), key=lambda row: (-row.score, row.slug))
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert 0 < rows[-1].score < rows[0].score < 1


def test_ranking_is_empty_without_training_rows(spark, tmp_path):
    archive = write_archive(
        tmp_path, **build_archive_tables({FIRST_RUN: Inputs(sends=[])})
    )
    assert queries.score_uncontacted_leads(spark, archive).collect() == []
