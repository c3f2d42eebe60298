import re
from collections import Counter

import numpy as np
import pytest

from coldtrail.llm import queries
from coldtrail.llm.decision_lists import Condition, Rule, learn_rules
from coldtrail.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    judge_quality,
    learn_quality_rules,
)
from tests.llm.corpus import make_documents, random_prose
from tests.support import to_multiset, make_df, to_dict, physical_plan


def reference_quality_stats(text):
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_quality_stats_match_reference(spark, sample_folder, sample_texts):
    verdicts_df = queries.quality_verdicts(spark, sample_folder)
    rows = verdicts_df.collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        (id_, *reference_quality_stats(text)) for id_, text in sample_texts
    )
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in rows)
    assert not re.search("Python|Exchange", physical_plan(verdicts_df))


def test_base_rules_at_threshold_boundaries(spark):
    duplicate_lines = "a b c d e\n \n \na b c d e\n"
    texts = [
        random_prose(1, 9),
        random_prose(1, 10),
        duplicate_lines + random_prose(2, 39),
        duplicate_lines + random_prose(2, 40),
        "x x x x x",
        "x x x x x x",
    ]
    result_df = (
        judge_quality(make_documents(spark, texts), [])
        .orderBy("doc_id")
        .select("n_dup_lines", "n_repeat_words", "kept")
    )
    assert result_df.collect() == [
        (0, 0, False),
        (0, 0, True),
        (1, 10, False),
        (1, 10, True),
        (0, 0, False),
        (0, 6, False),
    ]


def test_learned_rules_generalize_to_held_out_labels(spark, data_root):
    corpus_df, labels_df = (
        queries.read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        corpus_df, labels_df.filter("doc_id % 2 = 0"), max_examples=1000
    )
    held_out_df = judge_quality(
        corpus_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    ).filter("NOT base_failed")
    pass_rates_df = (
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    pass_rate_by_label = to_dict(pass_rates_df, "quality", "avg(kept)")
    assert 1 <= len(rules) <= 5
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05


def test_learn_rules_recovers_concept_without_overfitting_label_noise():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (features["a"] > 0.8) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.05))
    predicted = np.any([rule.holds(features) for rule in rules], axis=0)
    assert (predicted == true_labels).mean() > 0.99
    assert sorted(len(rule.conditions) for rule in rules) == [1, 2]


def test_reports_first_matching_rule_and_computes_counts_once(spark):
    over_20 = Condition("n_words", True, 20.0)
    over_30 = Condition("n_words", True, 30.0)
    rules = [Rule((over_30, Condition("n_words", False, 40.0))), Rule((over_20,))]
    corpus_df = make_documents(
        spark, [random_prose(1, n_words) for n_words in (20, 40, 41)]
    ).repartition(2)
    rule_by_word_count = to_dict(judge_quality(corpus_df, rules), "n_words", "rule")
    assert rule_by_word_count == {
        20: None,
        40: "n_words > 30.0 AND n_words <= 40.0",
        41: "n_words > 20.0",
    }
    assert drop_low_quality(corpus_df, rules).collect() == [(0, random_prose(1, 20))]
    assert (
        physical_plan(drop_low_quality(corpus_df, rules)).count("regexp_extract_all")
        == 1
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(0, 1), (1, 1)],
        [(0, 0), (1, 0)],
        [(0, None), (None, 0), (7, 0), (1, 1), (1, 1), (1, 0)],
    ],
)
def test_uninformative_labels_produce_no_rules(spark, labels):
    corpus_df = make_documents(spark, [random_prose(1, 20), random_prose(2, 30), None])
    assert (
        learn_quality_rules(
            corpus_df, make_df(spark, "doc_id long, quality int", labels)
        )
        == []
    )


def test_null_and_empty_texts_have_zero_counts(spark):
    assert to_multiset(
        judge_quality(make_documents(spark, [None, ""]), []).select(
            *COUNT_COLUMNS, "kept"
        )
    ) == {(0, 0, 0, 0, 0, False): 2}
