"""Evaluate quality with interpretable rules on text statistics: two fixed rules, then a learned decision list.

Statistics and rules are native Spark expressions, so evaluating a corpus takes one scan with no Python UDFs or shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.decision_lists import Rule, first_matching_rule, learn_rules
from coldtrail.llm.frames import WORD_PATTERN, bind, text_or_empty, unnest_row, nest_row

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 5
_SYMBOL_PATTERN = "[#*$%&|<>]"


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> list[Rule]:
    """Learn rejection rules from quality labels (1 for good, 0 for bad).

    Rules are fitted on the statistics of at most ``max_examples`` labelled documents, sampled by id hash, minus those
    that fail the fixed rules. Null labels and labels with no matching document are ignored. Duplicate labels count
    once, and conflicting labels both count. No rules are returned unless both classes are present.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"),
        (F.col(label_column).cast("int") == 0).alias("bad"),
    ).dropna()
    valid_labels = valid_labels.distinct()
    # Prefilter by hash, since a limit alone would collect up to max_examples rows from every partition.
    prefiltered = valid_labels.filter(
        F.pmod(F.xxhash64("id"), F.lit(max(valid_labels.count(), 1))) < 2 * max_examples
    )
    sampled_labels = prefiltered.orderBy(F.xxhash64("id"), "id", "bad").limit(
        max_examples
    )
    texts = documents.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    text_stats = _with_counts(texts.join(F.broadcast(sampled_labels), "id")).filter(
        ~_fails_fixed_rules()
    )
    features = _feature_columns()
    examples = text_stats.select(
        F.xxhash64("id").alias("draw"),
        "bad",
        F.array(*features.values()).alias("values"),
    )
    sample = examples.orderBy(*examples.columns).limit(max_examples).collect()
    feature_matrix = np.array([row["values"] for row in sample], float).reshape(
        len(sample), len(features)
    )
    return learn_rules(
        dict(zip(features, feature_matrix.T)),
        np.array([row["bad"] for row in sample], bool),
    )


def judge_quality(
    documents: DataFrame, rules: Sequence[Rule], *, text_column: str = "text"
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed`` (fails a fixed rule), ``rule`` (first learned rule to reject) and ``kept``.

    - ``word_chars``: number of characters in words, which are split on ASCII whitespace.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a five-word window that occurs more than once in the text.

    Null and empty texts have zero counts and are rejected as too short; long texts are not truncated. Rows are evaluated
    independently, including duplicates. Existing columns with the output names are replaced; all others are preserved.
    """
    df = _with_counts(nest_row(documents, text=text_or_empty(text_column))).withColumn(
        "base_failed", _fails_fixed_rules()
    )
    df = df.withColumn(
        "rule",
        F.when(~F.col("base_failed"), first_matching_rule(rules, _feature_columns())),
    )
    df = df.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    return unnest_row(
        df,
        {name: F.col(name) for name in (*COUNT_COLUMNS, "base_failed", "kept", "rule")},
    )


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule], *, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with only their original columns."""
    return unnest_row(
        judge_quality(nest_row(documents, text=F.col(text_column)), rules).filter(
            "kept"
        )
    )


def _fails_fixed_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _feature_columns() -> dict[str, Column]:
    """Return the features for learned rules. Those that rescan the text are only computed if a rule uses them."""

    def ratio(numerator: Column | str, denominator: str) -> Column:
        return F.try_divide(numerator, F.greatest(denominator, F.lit(1)))

    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "words_per_line": ratio("n_words", "n_lines"),
        "capital_share": ratio(_characters(r"\p{Lu}"), "word_chars"),
        "digit_share": ratio(_characters(r"\p{Nd}"), "word_chars"),
        "punctuation_share": ratio(_characters(r"\p{P}"), "word_chars"),
    }


def _characters(pattern: str) -> Column:
    return F.length("text") - F.length(F.regexp_replace("text", f"{pattern}+", ""))


def _with_counts(df: DataFrame) -> DataFrame:
    """Add the count columns for ``text``. The ``inline`` generator stops downstream filters from recomputing them."""

    def build_counts(words: Column, lines: Column) -> Column:
        has_two_windows = F.size(words) > _WINDOW_WORDS
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _characters(_SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                has_two_windows, bind(_hash_windows(words), _count_repeated_words)
            ).otherwise(0),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    return df.select(
        "*", F.inline(F.zip_with(F.array(words), F.array(lines), build_counts))
    )


def _hash_windows(words: Column) -> Column:
    """Hash each word window. 64 bits are enough because hashes are only compared within a single text."""
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(_WINDOW_WORDS))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words in repeated windows. Sorting makes duplicates adjacent, avoiding quadratic time on long texts."""

    def count_covered_words(sorted_windows: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(sorted_windows) - 1)
        dup_indices = F.filter(
            indices,
            lambda i: sorted_windows[i]["window"] == sorted_windows[i - 1]["window"],
        )
        starts = F.array_union(
            *(
                F.transform(dup_indices, lambda i: sorted_windows[i - lag]["start"])
                for lag in (0, 1)
            )
        )
        word_positions = F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
            )
        )
        return F.size(F.array_distinct(word_positions))

    indexed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        bind(F.sort_array(indexed), count_covered_words),
    ).otherwise(0)
