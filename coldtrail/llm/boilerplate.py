"""Remove boilerplate lines that appear on many sites, such as cookie notices, share buttons and licence footers.

Frequency is measured in distinct sites, so a line repeated on every page of one large site is not boilerplate. Site
counts are estimated with HyperLogLog sketches, which are merged map-side before the shuffle. Exact counts are computed
only when the estimate is too close to the threshold to be reliable. A single salted join selects the candidate lines
that the sketches cannot rule out, and later steps process only those. Only built-in Spark functions are used.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.frames import (
    ROW_STRUCT,
    WORD_PATTERN,
    bind,
    document_key,
    unnest_row,
    join_edits,
    clear_row_field,
    nest_row,
)
from coldtrail.operators.skew import lookup_join
from coldtrail.storage.scratch import materialize

MIN_SITES = 10
SKETCH_BITS = 10

# Estimates more than this many standard errors from the threshold skip the exact count.
_STANDARD_ERRORS = 6
_WHITESPACE = " \t\x0b\x0c\r"


def find_boilerplate_lines(
    documents: DataFrame,
    *,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Return ``line_hash``, ``n_sites`` and an ``exact`` count flag for each line on at least ``min_sites`` sites.

    Lines are trimmed before comparison, and blank lines are ignored. Null sites are not counted. Each sketch has
    ``2 ** sketch_bits`` registers; fewer registers give smaller sketches but require more exact counts.
    """
    lines = materialize(
        _explode_lines(
            documents,
            text_column,
            key=F.monotonically_increasing_id(),
            site=F.col(site_column),
        )
    )
    return _confirm_frequent_lines(
        _find_candidate_lines(lines, min_sites, sketch_bits), min_sites
    )


def remove_lines(
    documents: DataFrame,
    blocklist: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line whose ``line_hash`` is in ``blocklist``, and add an ``n_removed_lines`` column.

    Remaining lines, including blank ones, keep their content and order. Null text stays null, and text with all its
    lines removed becomes empty. All rows are returned, including duplicates and rows with a null or non-unique id.
    Other columns pass through, but an existing ``n_removed_lines`` column is overwritten.
    """
    key = document_key(id_column, text_column)
    return _apply_edits(
        documents,
        key,
        text_column,
        _build_edits(_explode_lines(documents, text_column, key=key), blocklist),
    )


def remove_boilerplate(
    documents: DataFrame,
    *,
    min_sites: int = MIN_SITES,
    keep_originals: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Combine ``find_boilerplate_lines`` and ``remove_lines``, splitting and hashing the texts only once.

    A text duplicated across ``min_sites`` sites consists entirely of boilerplate. With ``keep_originals``, each
    distinct text that would lose all its words is left intact in the document with the smallest id. A null id is
    chosen only if there is no other id, and duplicate rows get the same result.
    """
    key = document_key(id_column, text_column)
    extra_columns = {"n_lines": _count_lines(text_column)} if keep_originals else {}
    lines = materialize(
        _explode_lines(
            documents, text_column, key=key, site=F.col(site_column), **extra_columns
        )
    )
    candidates = _find_candidate_lines(lines, min_sites, SKETCH_BITS)
    build_edits = _build_edits_keeping_originals if keep_originals else _build_edits
    return _apply_edits(
        documents,
        key,
        text_column,
        build_edits(candidates, _confirm_frequent_lines(candidates, min_sites)),
    )


def drop_boilerplate(
    documents: DataFrame,
    *,
    min_sites: int = MIN_SITES,
    keep_originals: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Apply ``remove_boilerplate`` and drop the documents that lose all their words. No columns are added."""
    rows = nest_row(
        documents,
        doc_id=F.col(id_column),
        text=F.col(text_column),
        source=F.col(site_column),
    )
    cleaned = remove_boilerplate(
        clear_row_field(rows, text_column),
        min_sites=min_sites,
        keep_originals=keep_originals,
    )
    filtered = cleaned.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return unnest_row(filtered, {text_column: F.col("text")})


def _explode_lines(
    documents: DataFrame, text_column: str, **columns: Column
) -> DataFrame:
    """Return the ``number`` and 128-bit ``line_hash`` of each non-blank line. 64 bits would collide at 10^11 lines."""
    texts = documents.select(
        F.col(text_column).alias("text"),
        *(value.alias(name) for name, value in columns.items()),
    )
    lines = texts.select(
        *columns, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(_WHITESPACE))).filter(
        "line <> ''"
    )
    return trimmed.withColumn("line_hash", F.unhex(F.md5("line"))).drop("line")


def _count_lines(text_column: str) -> Column:
    """Count the non-blank lines in a text, consistent with ``_explode_lines``."""
    return F.array_size(
        F.filter(
            F.split(text_column, "\n"),
            lambda line: F.btrim(line, F.lit(_WHITESPACE)) != "",
        )
    )


def _find_candidate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the ``lines`` that may reach ``min_sites`` according to their sketch.

    Adds the estimated ``n_sites`` and a ``doubtful`` flag for estimates that need an exact count.
    """
    margin = _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    low = math.floor(min_sites * (1 - margin))
    high = math.ceil(min_sites * (1 + margin))
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    ).alias("n_sites")
    site_counts = (
        lines.filter("site IS NOT NULL")
        .groupBy("line_hash")
        .agg(estimate)
        .filter(F.col("n_sites") >= low)
    )
    candidates = lookup_join(
        lines, materialize(site_counts), ["line_hash"], "inner", spread_by="key"
    )
    return materialize(candidates.withColumn("doubtful", F.col("n_sites") <= high))


def _confirm_frequent_lines(candidates: DataFrame, min_sites: int) -> DataFrame:
    # After deduplication by site, a borderline line has about ``min_sites`` rows, however many pages contain it.
    exact_counts = (
        candidates.filter("doubtful")
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("n_sites"))
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "exact", F.lit(True)
    )
    approx_counts = (
        candidates.filter("NOT doubtful").select("line_hash", "n_sites").distinct()
    )
    return approx_counts.withColumn("exact", F.lit(False)).unionByName(confirmed)


def _match_lines(lines: DataFrame, blocklist: DataFrame) -> DataFrame:
    return lookup_join(
        lines,
        materialize(blocklist.select("line_hash")),
        ["line_hash"],
        "inner",
        spread_by="key",
    )


def _build_edits(lines: DataFrame, blocklist: DataFrame) -> DataFrame:
    return materialize(
        _match_lines(lines, blocklist)
        .groupBy("key")
        .agg(F.collect_set("number").alias("numbers"))
    )


def _build_edits_keeping_originals(lines: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Like ``_build_edits``, but for each text that would be emptied, skip the copy with the smallest id."""
    by_document = _match_lines(lines, blocklist).groupBy("key", "n_lines")
    edits = materialize(
        by_document.agg(
            F.collect_set("number").alias("numbers"), F.min("line_hash").alias("line")
        )
    )
    # Also group by one line hash to distinguish texts whose 64-bit hashes collide.
    by_text = edits.filter(F.array_size("numbers") == F.col("n_lines")).groupBy(
        "key.text_hash", "line"
    )
    originals = by_text.agg(F.min("key.id").alias("id")).select(
        F.struct("id", "text_hash").alias("key")
    )
    return materialize(
        edits.select("key", "numbers").join(
            originals.hint("shuffle_hash"), "key", "left_anti"
        )
    )


def _apply_edits(
    documents: DataFrame, key: Column, text_column: str, edits: DataFrame
) -> DataFrame:
    rows = join_edits(nest_row(documents, key=key), edits, ["key"])

    def concat_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "numbers"
        )
        return F.concat_ws(
            "\n", F.transform(line_numbers, lambda number: lines[number])
        )

    text = F.col(ROW_STRUCT)[text_column]
    cleaned = F.when(F.col("numbers").isNull(), text).otherwise(
        bind(F.split(text, "\n"), concat_remaining_lines)
    )
    return unnest_row(
        rows,
        {
            text_column: cleaned,
            "n_removed_lines": F.zeroifnull(F.array_size("numbers")).cast("long"),
        },
    )
