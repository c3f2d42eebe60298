"""Encode text to token ids and decode it again, matching the output of the tokenizers library.

The vocabulary is a byte-level BPE ``.json`` file. Rows, including duplicates, are processed independently with no
shuffle. Other columns pass through, but an existing column with the same name as an output column is overwritten.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.arrays import (
    concat_lists,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from coldtrail.llm.chunks import ChunkCache
from coldtrail.llm.frames import broadcast_model, unnest_row, utf8_bytes, nest_row
from coldtrail.llm.speculation import SpeculativeEncoder
from coldtrail.llm.vocabulary import ByteVocabulary

_DECODE_BATCH_SIZE = 1 << 20


def encode(
    documents: DataFrame, vocabulary_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Add an ``ids`` column of token ids, without BOS/EOS tokens, truncation or padding.

    Null and empty texts produce an empty list. Special token strings are encoded as their special tokens, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    encoder = broadcast_model(
        documents.sparkSession, _create_encoder(ByteVocabulary(vocabulary_path))
    )

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoder.value.token_ids(batches)

    return documents.withColumn("ids", encode_udf(utf8_bytes(text_column)))


def decode(
    df: DataFrame, vocabulary_path: str, *, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` text column, including special tokens. If the model has no decoder, tokens are space-separated.

    Null and empty lists decode to an empty string. Null and unknown ids are skipped, and incomplete UTF-8 sequences
    are replaced with U+FFFD.
    """
    decoder = broadcast_model(
        df.sparkSession, _Decoder(ByteVocabulary(vocabulary_path))
    )

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                decoder.value,
                slice_by_size(
                    batch, batch.value_lengths().to_numpy(), _DECODE_BATCH_SIZE
                ),
            )

    return df.withColumn("decoded", decode_udf(F.coalesce(ids_column, F.array())))


def round_trip(
    documents: DataFrame, vocabulary_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single pass to show each text as a model would receive it."""
    vocabulary = ByteVocabulary(vocabulary_path)
    codec = broadcast_model(
        documents.sparkSession, (_create_encoder(vocabulary), _Decoder(vocabulary))
    )

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = codec.value
        for ids in encoder.token_ids(batches):
            yield pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    nested = nest_row(documents, coded=round_trip_udf(utf8_bytes(text_column)))
    return unnest_row(
        nested, {"ids": F.col("coded.ids"), "decoded": F.col("coded.decoded")}
    )


def _create_encoder(vocabulary: ByteVocabulary) -> ChunkCache:
    encoder = SpeculativeEncoder(
        vocabulary.merges, max((vocabulary.ids | vocabulary.special).values()) + 1
    )

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        words = [vocabulary.words(chunk) for chunk in chunks]
        word_symbols = [vocabulary.symbols(word) for word in chain.from_iterable(words)]
        symbols = np.fromiter(chain.from_iterable(word_symbols), np.int64)
        ids = encoder.encode(symbols, lengths_to_offsets(list(map(len, word_symbols))))
        return concat_lists(ids, lengths_to_offsets(list(map(len, words))))

    return ChunkCache(encode_chunks, vocabulary.restarts_at_words)


class _Decoder:
    def __init__(self, vocabulary: ByteVocabulary):
        char_to_byte = _byte_alphabet()
        to_bytes = (
            (lambda token: bytes(map(char_to_byte.get, token)))
            if vocabulary.decodes_to_bytes
            else str.encode
        )
        id_to_bytes = {
            id_: to_bytes(token)
            for token, id_ in vocabulary.ids.items()
            if token not in vocabulary.special
        }
        id_to_bytes |= {
            id_: token.encode() for token, id_ in vocabulary.special.items()
        }
        # Out-of-range ids map to a trailing null sentinel.
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )
        self._separator = b"" if vocabulary.decodes_to_bytes else b" "

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        texts = pc.binary_join(
            to_list_array(tokens.drop_null(), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace").encode() for text in texts.to_pylist()],
            pa.string(),
        )


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE.

    Visible Latin-1 bytes represent themselves. The rest are assigned code points in order, starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }
