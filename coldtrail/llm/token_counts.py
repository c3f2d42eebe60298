"""Count tokens without building token sequences: a word's count is its initial symbol count minus its merge count."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.frames import broadcast_model, utf8_bytes
from coldtrail.llm.vocabulary import (
    ByteVocabulary,
    PieceVocabulary,
    load_vocabulary,
    merge_in_place,
)

# Per-worker limit on the total characters of cached words (about 150 MB of memory).
_REMEMBERED_CHARACTERS = 12_000_000


def count_tokens(
    documents: DataFrame, vocabulary_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, matching the count from the vocabulary's own library without BOS or EOS tokens.

    The vocabulary is a sentencepiece ``.model`` or a byte-level tokenizers ``.json``. Rows are processed independently,
    with no shuffle or deduplication. Null and empty texts count as 0, long texts are not truncated, and invalid UTF-8
    is treated as U+FFFD. Other columns are preserved, but an existing ``n_tokens`` column is overwritten.
    """
    broadcast_cache = broadcast_model(
        documents.sparkSession, _WordTokenCountCache(load_vocabulary(vocabulary_path))
    )

    @F.arrow_udf("long")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        count_text_tokens = broadcast_cache.value.of_text
        return pa.array(
            (
                count_text_tokens(text.as_py().decode(errors="replace"))
                for text in texts
            ),
            pa.int64(),
        )

    return documents.withColumn("n_tokens", token_count_udf(utf8_bytes(text_column)))


class _WordTokenCountCache(dict):
    """A cache of token counts by word, computed on first access."""

    def __init__(self, vocabulary: PieceVocabulary | ByteVocabulary):
        super().__init__()
        self._vocabulary = vocabulary
        self._characters = 0

    def of_text(self, text: str) -> int:
        return sum(map(self.__getitem__, self._vocabulary.words(text)))

    def __missing__(self, word: str | int) -> int:
        if self._characters > _REMEMBERED_CHARACTERS:
            self._forget_latest_words()
        symbols = self._vocabulary.symbols(word)
        self[word] = count = len(symbols) - merge_in_place(
            symbols, self._vocabulary.merges
        )
        self._characters += len(str(word))
        return count

    def _forget_latest_words(self) -> None:
        """Evict the most recently added words, since words first seen later are likely to be rarer."""
        while self._characters > 0.8 * _REMEMBERED_CHARACTERS:
            self._characters -= len(str(self.popitem()[0]))
