"""Tokenize each distinct stretch of text once. A corpus has far fewer of them than words."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coldtrail.llm.arrays import (
    to_binary_array,
    concat_lists,
    to_list_array,
    to_byte_buffers,
    slice_by_size,
)
from coldtrail.llm.vocabulary import PUNCTUATION, restarts_at_words

_SLICE_BYTES = 3 << 20
_NEW_CHUNK_BYTES = 64 << 10
# With their ids and offsets, the remembered chunks take five times this.
_REMEMBERED_BYTES = 9 << 20

# No chunk holds this, since texts are cut between its two characters.
_SEPARATOR = f"z{PUNCTUATION[0]}"
_CHUNKS_PER_CALL = 200

# The characters beyond ASCII that Unicode counts as white space.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_UNICODE_SPACE_SUFFIXES = np.array(
    [int.from_bytes(chr(space).encode()[-2:]) for space in _UNICODE_SPACES]
)


class ChunkCache:
    """Cuts texts into chunks, has ``encode`` turn those that it hasn't met into ids, and joins the ids up again.

    Texts are cut before each run of white space and between a letter and one of the ``STOPS``, or not at all
    without ``cut_at_words``.
    """

    def __init__(self, encode: Callable[[list[str]], pa.ListArray], cut_at_words: bool):
        self._encode = encode
        self._cut_at_words = cut_at_words
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.float32)

    def token_ids(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """The ids of each UTF-8 text, in order, a few megabytes of text at a time."""
        for batch in batches:
            for texts in _slice_by_bytes(batch, _SLICE_BYTES):
                data, offsets = to_byte_buffers(texts)
                is_cut = (
                    _word_boundary_mask(data)
                    if self._cut_at_words
                    else np.zeros(len(data) + 1, bool)
                )
                is_cut[offsets] = True
                cuts = np.flatnonzero(is_cut)
                yield concat_lists(
                    self._look_up(to_binary_array(data, cuts)),
                    np.searchsorted(cuts, offsets),
                )
                # Arrow's allocator would otherwise sit on three times what the cache holds.
                pa.default_memory_pool().release_unused()

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        self._forget_rare_chunks()
        coded = chunks.dictionary_encode()
        # The remembered chunks probe the slice's table and not the reverse, since that one fits a processor's cache.
        met_as = pc.index_in(self._chunks, coded.dictionary).fill_null(-1).to_numpy()
        place = np.full(len(coded.dictionary), -1)
        place[met_as[met_as >= 0]] = np.flatnonzero(met_as >= 0)

        new = coded.dictionary.filter(place < 0)
        place[place < 0] = len(self._chunks) + np.arange(len(new))
        new_ids = [
            self._encode([chunk.decode(errors="replace") for chunk in some.to_pylist()])
            for some in _slice_by_bytes(new, _NEW_CHUNK_BYTES)
        ]
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, new]
        ), pa.concat_arrays([self._ids, *new_ids])
        self._uses = np.append(self._uses, np.zeros(len(new), np.float32))
        self._uses[place] += 1
        return self._ids.take(place).take(coded.indices)

    def _forget_rare_chunks(self) -> None:
        sizes = np.diff(to_byte_buffers(self._chunks)[1])
        if sizes.sum() > _REMEMBERED_BYTES:
            by_use = np.argsort(-self._uses)
            kept = np.sort(by_use[np.cumsum(sizes[by_use]) <= 0.8 * _REMEMBERED_BYTES])
            self._chunks, self._ids, self._uses = (
                self._chunks.take(kept),
                self._ids.take(kept),
                0.9 * self._uses[kept],
            )


def create_library_encoder(tokenizer_path: str) -> ChunkCache:
    """A cache in front of the tokenizers library, for any of its models, without special tokens being added."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: list[str]) -> pa.ListArray:
        # A task has one core, whatever the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        """A text costs the library as much as a word does, so chunks go in by the hundred, with a token after each."""
        starts = range(0, len(chunks), _CHUNKS_PER_CALL)
        texts = [
            _SEPARATOR.join([*chunks[start : start + _CHUNKS_PER_CALL], ""])
            for start in starts
        ]
        ids = encode_texts(texts).flatten().to_numpy()
        ends = np.flatnonzero(ids == tokenizer.token_to_id(_SEPARATOR))
        return to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    if not restarts_at_words(json.loads(tokenizer.to_str())):
        return ChunkCache(encode_texts, cut_at_words=False)
    tokenizer.add_special_tokens([_SEPARATOR])
    return ChunkCache(encode_chunks, cut_at_words=True)


def _slice_by_bytes(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    return slice_by_size(values, np.diff(to_byte_buffers(values)[1]), limit)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark the bytes before which a text may be cut, with one more mark, unset, for the end."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    spaces = np.flatnonzero(is_space[2:] & ~is_space[1:-1]) + 2
    two_before = data[spaces - 2].astype(np.int32) << 8 | data[spaces - 1]
    stops = (
        np.flatnonzero(
            reduce(np.logical_or, (data[1:] == stop for stop in PUNCTUATION.encode()))
        )
        + 1
    )
    lower_cased = data[stops - 1] | 0x20
    marks = np.zeros(len(data) + 1, bool)
    marks[spaces] = ~np.isin(two_before, _UNICODE_SPACE_SUFFIXES, kind="table")
    marks[stops] = (lower_cased >= ord("a")) & (lower_cased <= ord("z"))
    return marks
