"""Build training sequences from a raw corpus with quality filtering, three deduplication stages and packing.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its result is
materialized to shared storage, so no stage is ever recomputed.

Every stage accepts any table with ``doc_id``, ``text`` and ``source``, and returns an empty table for empty input. All
but the last pass extra columns through, whatever their names, and keep ``n_chars`` in sync with ``text``. Texts are
never truncated. Null and duplicate ids are allowed; ties are broken by the smallest id, with nulls last.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.llm import boilerplate, packing, quality, simhash, substrings
from coldtrail.llm.queries import SEQUENCE_TOKENS, read_table, training_pieces
from coldtrail.session import get_session
from coldtrail.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the ``labels`` table.

    Null and empty texts are rejected as too short. Duplicate rows get the same result.
    """
    return quality.drop_low_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and drop documents that contain only such lines.

    For each boilerplate-only text, the copy with the smallest id is kept intact, so a widely copied text isn't lost.
    Null sources and duplicate rows don't add to the source count. Null and empty texts pass through unchanged.
    """
    return _recompute_char_counts(
        boilerplate.drop_boilerplate(docs, keep_originals=True)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate group.

    Duplicate rows are reduced to one. All null and empty texts are treated as a single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document, and drop documents with nothing left.

    Rows that share an id aren't deduplicated against each other. Null and empty texts, and rows with a null id,
    pass through unchanged.
    """
    return _recompute_char_counts(substrings.remove_repeats(docs, min_length=50))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and assign each piece a training sequence and an offset.

    A null or empty text yields only the end token. Duplicate rows are each packed.
    """
    return packing.pack_pieces(training_pieces(docs), capacity=SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write whole training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(get_session(), args.tables)).write.parquet(
        args.output
    )


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
