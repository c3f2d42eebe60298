from hashlib import sha256

import numpy as np
import pytest

from coldtrail.llm import queries, segments, shards, substrings
from coldtrail.llm.substrings import find_repeats, remove_repeats
from coldtrail.llm.suffix_arrays import IndexFamily
from tests.llm.corpus import make_documents, random_prose
from tests.llm.passages import make_overlapping_texts, brute_force_repeated_spans
from tests.support import to_multiset


def test_repeated_passage_removal_matches_brute_force(
    spark, sample_folder, sample_texts
):
    def expected_row(id_, text, spans):
        remaining = bytearray(text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        return (
            id_,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )

    expected = [
        expected_row(*row, spans)
        for row, spans in zip(
            sample_texts, brute_force_repeated_spans(sample_texts, 50)
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_folder)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("min_length", "shard_segments"),
    [(50, 10**6), (50, 500), (50, 40), (8, 10**6), (21, 2000)],
)
def test_spans_are_exact_regardless_of_shard_size(
    spark, monkeypatch, min_length, shard_segments
):
    monkeypatch.setattr(segments, "_WINDOWS_AT_ONCE", 700)
    monkeypatch.setattr(shards, "_SHUFFLED_AT_ONCE", 300)
    monkeypatch.setattr(shards, "_DENSE_SUFFIXES_AT_ONCE", 1000)
    monkeypatch.setattr(substrings, "_FAN_OUT", 3)
    monkeypatch.setattr(substrings, "_LONGEST_RUN", 4)
    rows = make_overlapping_texts(250)
    repeats_df = find_repeats(
        make_documents(spark, rows),
        min_length=min_length,
        shard_segments=shard_segments,
    )
    assert to_multiset(repeats_df) == to_multiset(
        (*row, spans)
        for row, spans in zip(rows, brute_force_repeated_spans(rows, min_length))
    )


def test_remove_repeats_keeps_first_occurrence_and_valid_utf8(spark, no_broadcast):
    passage = "0123456789" * 5
    doubled_text = random_prose(5, 30) * 2
    rows = [(1, f"é{passage}é"), (2, f"<ũ{passage}è>"), (3, passage), (4, passage[:49])]
    rows += [(5, None), (6, ""), (7, doubled_text)]
    expected = [rows[0], (2, "<è>"), *rows[3:]]
    assert to_multiset(remove_repeats(make_documents(spark, rows))) == to_multiset(
        expected
    )


def test_index_levels_stay_sorted_and_merge_like_a_binary_counter():
    text = np.random.default_rng(0).integers(0, 256, 1307, np.uint8)
    index_family = IndexFamily(np.concatenate([text, text]), depth=8)
    for batch in np.split(np.arange(1300), 13):
        assert (index_family.add(batch) == batch).all()
    assert [len(level.starts) for level in index_family.levels] == [800, 400, 100]
    assert all(
        (level.heads[:-1] < level.heads[1:]).all() for level in index_family.levels
    )
    assert (index_family.add(np.arange(1300) + 1307) == np.arange(1300)).all()


def test_retried_task_output_is_independent_of_row_order(spark, monkeypatch, written):
    monkeypatch.setattr(shards, "_SHUFFLED_AT_ONCE", 300)
    monkeypatch.setattr(segments, "_WINDOWS_AT_ONCE", 700)
    rows = make_overlapping_texts(100)
    for ordered_rows in (rows, rows[::-1]):
        find_repeats(make_documents(spark, ordered_rows).coalesce(1))
    forward_df, reversed_df = (
        df.selectExpr("inline(spans)") for df in written if "packed" in df.columns
    )
    assert to_multiset(forward_df) == to_multiset(reversed_df)


def test_phrase_in_every_document_does_not_cause_shard_skew(spark, written):
    rows = [
        (
            id_,
            f"{random_prose(id_, 9)} all rights are reserved by the owner {random_prose(-id_ - 0.5, 9)}",
        )
        for id_ in range(900)
    ]
    repeats_df = find_repeats(
        make_documents(spark, rows).repartition(6), shard_segments=199
    )
    assert to_multiset(repeats_df) == to_multiset(
        (*row, spans) for row, spans in zip(rows, brute_force_repeated_spans(rows, 50))
    )
    first_pass_df = next(df for df in written if "packed" in df.columns)
    forwarded_shards = {
        row.shard for row in first_pass_df.filter("n_segments > 0").collect()
    }
    assert len(forwarded_shards) > 1 and max(forwarded_shards) < 0
