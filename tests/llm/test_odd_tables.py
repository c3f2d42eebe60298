"""Test that every operator handles empty input and input columns that collide with its own column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coldtrail.llm import (
    boilerplate,
    bpe,
    embeddings,
    packing,
    quality,
    queries,
    simhash,
    substrings,
    urls,
    warc,
)
from coldtrail.llm.token_counts import count_tokens
from coldtrail.llm.vocabulary import tokenizer_path
from coldtrail.storage.scratch import materialize
from tests.llm.corpus import random_prose, write_tables
from tests.support import make_df

QUERIES = [
    queries.token_counts,
    queries.url_verdicts,
    queries.simhash_groups,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.packed_pieces,
    queries.bpe_round_trip,
    queries.warc_round_trip,
    queries.embedding_groups,
    queries.texts_without_boilerplate,
    corpus_pipeline.run,
]

CONFLICTING_COLUMN_NAMES = """row key id data doc variant spans node copy item line line_hash number numbers site host path match rule
verdict kept n_words n_tokens ids coded offset payload digest vector n_removed_lines fingerprint a.b""".split()


def vocabulary_path():
    return tokenizer_path("byte_bpe_50k.json")


def judge_by_own_rules(rows):
    return urls.judge_urls(rows, rows.select("verdict", "host", "path"))


# Operators that pass input columns through, each paired with the conflicting columns it overwrites.
PASSTHROUGH_OPERATORS = {
    "count_tokens": (lambda rows: count_tokens(rows, vocabulary_path()), "n_tokens"),
    "round_trip": (lambda rows: bpe.round_trip(rows, vocabulary_path()), "ids"),
    "judge_urls": (judge_by_own_rules, "host path rule verdict"),
    "judge_quality": (
        lambda rows: quality.judge_quality(rows, []),
        "n_words rule kept",
    ),
    "drop_low_quality": (
        lambda rows: quality.drop_low_quality(
            rows, quality.learn_quality_rules(rows, rows)
        ),
        "",
    ),
    "drop_near_duplicates": (simhash.drop_near_duplicates, ""),
    "find_repeats": (substrings.find_repeats, "spans"),
    "remove_repeats": (substrings.remove_repeats, ""),
    "pack_pieces": (lambda rows: packing.pack_pieces(rows, capacity=8), "offset"),
    "remove_boilerplate": (boilerplate.remove_boilerplate, "n_removed_lines"),
    "drop_boilerplate": (boilerplate.drop_boilerplate, ""),
}


@pytest.fixture(scope="module")
def crowded_row(spark):
    schema = "doc_id long, text string, source string, url string, length int, quality int, embedding array<float>"
    df = make_df(
        spark,
        schema,
        [(1, random_prose(1, 30), "site", "http://example.com/", 3, 1, [1.0])],
    )
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("name", PASSTHROUGH_OPERATORS)
def test_passthrough_operators_overwrite_only_their_output_columns(crowded_row, name):
    operator, overwritten_columns = PASSTHROUGH_OPERATORS[name]
    result = operator(crowded_row)
    input_row, (output_row,) = crowded_row.first(), result.collect()
    assert result.columns[: len(input_row)] == crowded_row.columns and len(
        set(result.columns)
    ) == len(result.columns)
    assert {
        column
        for column in crowded_row.columns
        if input_row[column] != output_row[column]
    } == set(overwritten_columns.split())


def test_fixed_schema_operators_ignore_extra_columns(spark, crowded_row, tmp_path):
    assert simhash.find_near_duplicate_groups(crowded_row).first().component_id == 1
    assert embeddings.find_near_duplicate_vectors(
        crowded_row, id_column="doc_id"
    ).collect() == [(1, 0, 1, True)]
    assert (
        packing.split_documents(
            crowded_row, vocabulary_path(), capacity=1024, end_id=2
        ).count()
        == 1
    )
    warc.write_warc(
        crowded_row, f"{tmp_path}/out", id_column="doc_id", html_column="source"
    )
    assert warc.read_warc(spark, f"{tmp_path}/out").first().payload == b"site"


def test_filter_stages_preserve_input_columns(spark, crowded_row, tmp_path):
    docs = crowded_row
    corpus_dir = write_tables(tmp_path)
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, corpus_dir))
    assert (
        docs.collect() == crowded_row.collect()
        and packing_stage(spark, docs, corpus_dir).count() == 1
    )
