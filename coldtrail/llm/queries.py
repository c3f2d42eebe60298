"""Queries that run each corpus operator with production settings on a full table from a folder of Parquet tables.

Outputs as large as the corpus are reduced to digests, which can be used to compare runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.llm import (
    boilerplate,
    bpe,
    embeddings,
    packing,
    quality,
    simhash,
    substrings,
    urls,
    warc,
)
from coldtrail.llm.frames import utf8_bytes
from coldtrail.llm.token_counts import count_tokens
from coldtrail.llm.vocabulary import tokenizer_path
from coldtrail.storage.scratch import create_scratch_folder

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
URL_RULES = [
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte count, SentencePiece token count, and whether it exceeds the context length."""
    with_counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model")
    )
    return with_counts.select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    rules = urls.parse_rules(
        spark.range(1).select(F.explode(F.lit(URL_RULES)).alias("value"))
    )
    verdicts = urls.judge_urls(read_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and those learned from ``labels``."""
    documents = read_table(spark, folder, "documents")
    rules = quality.learn_quality_rules(documents, read_table(spark, folder, "labels"))
    return quality.judge_quality(documents, rules).select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "rule"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes that duplicate an earlier document, and hash the remaining text."""
    repeats = substrings.find_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text"), min_length=50
    )
    text_bytes = utf8_bytes("text")
    spans = F.col("spans")
    return repeats.select(
        "doc_id",
        F.length(text_bytes).cast("long").alias("n_bytes"),
        substrings.count_span_bytes(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(substrings.remove_spans(text_bytes, spans), 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum in place of its token ids."""
    pieces = training_pieces(read_table(spark, folder, "documents"))
    return packing.pack_pieces(pieces.drop("ids"), capacity=SEQUENCE_TOKENS)


def training_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a training sequence, each with its token ``ids`` and their checksum."""
    vocab_path = tokenizer_path("byte_bpe_50k.json")
    pieces = packing.split_documents(
        documents, vocab_path, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    round_tripped = bpe.round_trip(
        read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json")
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files in scratch space, read them back, and return each record's metadata."""
    archive_path = (create_scratch_folder(spark, "warc") / "archives").path
    warc.write_warc(read_table(spark, folder, "pages"), archive_path)
    return warc.read_warc(spark, archive_path).select(
        F.col("headers")[warc.PAGE_HEADER].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("headers")[warc.ORIGINAL_HEADER].cast("long").alias("refers_to"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its group, and whether deduplication keeps it."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.9
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that occur in ten or more sources, and return each document's text and removed line count."""
    cleaned = boilerplate.remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")
