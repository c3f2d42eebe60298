"""Split texts into overlapping segments so that identical substrings are shuffled to the same shard.

A window is a substring of the match length. Its anchor (minimizer) is its substring with the smallest hash, leftmost
on ties (Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so identical windows have the same anchor at the same
offset. A segment is a run of consecutive windows that share an anchor, and the anchor hash determines its shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from coldtrail.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges

_WINDOWS_AT_ONCE = 1 << 16
_POSITION_BITS = 20
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Source location of a text fragment: document id, text variant under that id, and byte offset within that text.
SOURCE_DTYPE = np.dtype([("doc", "<i8"), ("variant", "<i8"), ("origin", "<i4")])


@dataclass(frozen=True)
class SegmentLayout:
    """Fixed-width record layout for segments with ``window``-byte windows and ``anchor``-byte anchors.

    The anchor is centered in ``text``, whose first byte is at offset ``origin`` in the document. Windows start in
    columns ``first`` through ``last``, and bytes outside those windows are zeroed.
    """

    window: int
    anchor: int

    @property
    def reach(self) -> int:
        """Maximum number of bytes a window can extend on either side of its anchor."""
        return self.window - self.anchor

    @property
    def width(self) -> int:
        """Maximum segment length in bytes."""
        return self.window + self.reach

    @property
    def dtype(self) -> np.dtype:
        """Record dtype. Two segments are equal if and only if the fields preceding ``SOURCE_DTYPE`` match."""
        return np.dtype(
            [
                ("text", "u1", (self.width,)),
                ("first", "<i2"),
                ("last", "<i2"),
                *SOURCE_DTYPE.descr,
            ]
        )

    def expected_segments(self, n_windows: int) -> int:
        """Estimate the number of segments produced by ``n_windows`` windows of typical text."""
        return 2 * n_windows // (self.reach + 2)

    def cut(
        self, data: np.ndarray, offsets: np.ndarray, sources: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Segment the texts in ``data`` delimited by ``offsets``. Each window belongs to exactly one segment."""
        padding = np.zeros(self.reach, np.uint8)
        for start in range(0, len(data) - self.window + 1, _WINDOWS_AT_ONCE):
            chunk = data[start : start + _WINDOWS_AT_ONCE + self.window - 1]
            anchors, first, last = (
                start + positions for positions in self._runs(chunk)
            )
            text_idx = np.searchsorted(offsets, anchors, "right") - 1
            first, last = np.maximum(first, offsets[text_idx]), np.minimum(
                last, offsets[text_idx + 1] - self.window
            )
            anchors, first, last, text_idx = (
                values[first <= last] for values in (anchors, first, last, text_idx)
            )

            origin = anchors - self.reach
            segments = np.empty(len(anchors), self.dtype)
            segments["first"], segments["last"] = first - origin, last - origin
            segments["doc"], segments["variant"] = (
                sources["doc"][text_idx],
                sources["variant"][text_idx],
            )
            segments["origin"] = (
                sources["origin"][text_idx] + origin - offsets[text_idx]
            )
            contexts = sliding_window_view(
                np.concatenate([padding, chunk, padding]), self.width
            )
            segments["text"] = contexts[anchors - start] * self._covered(segments)
            yield segments

    def texts(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert segments back to the arguments of ``cut`` so that a finer layout can re-segment them."""
        sources = segments[list(SOURCE_DTYPE.names)].astype(SOURCE_DTYPE)
        sources["origin"] += segments["first"]
        lengths = segments["last"] - segments["first"] + self.window
        return (
            segments["text"][self._covered(segments)],
            lengths_to_offsets(lengths),
            sources,
        )

    def anchors(self, segments: np.ndarray) -> np.ndarray:
        """Return the hash of each segment's anchor."""
        return _hash_rows(segments["text"][:, self.reach : self.window]).view(np.int64)

    def window_hashes(
        self, segments: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Return the hash of the full window at each (row, column) position."""
        return _hash_rows(
            sliding_window_view(segments["text"], self.window, axis=1)[rows, columns]
        ).view(np.int64)

    def candidates(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each segment's ``first`` and ``last`` to the windows that may have a duplicate in ``segments``.

        A window contains its anchor plus at least half the reach on one side. If no other segment shares those bytes,
        the windows on that side are pruned. ``first`` exceeds ``last`` when no candidates remain.
        """
        first = segments["first"]
        last = segments["last"]
        middle = self.reach // 2
        left = _duplicate_hash_mask(
            segments["text"][:, middle : self.window], first <= middle
        )
        right = _duplicate_hash_mask(
            segments["text"][:, self.reach : middle + 1 + self.window], last > middle
        )
        return np.where(left, first, np.maximum(first, middle + 1)), np.where(
            right, last, np.minimum(last, middle)
        )

    def pack(self, segments: np.ndarray) -> bytes:
        """Compress segments for the shuffle. Numeric fields are stored as byte planes, most of which are constant."""
        metadata = segments.view(np.uint8).reshape(len(segments), -1)[:, self.width :]
        compressor = zstandard.ZstdCompressor(level=5).compressobj()
        parts = [
            compressor.compress(metadata.T.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
        return b"".join(
            [
                *parts,
                compressor.compress(segments["text"][self._covered(segments)]),
                compressor.flush(),
            ]
        )

    def unpack(self, packed: bytes, count: int) -> np.ndarray:
        """Decompress ``count`` segments serialized by ``pack``."""
        data = np.frombuffer(
            zstandard.decompress(packed, count * self.dtype.itemsize), np.uint8
        )
        metadata, text = np.split(data, [count * (self.dtype.itemsize - self.width)])
        segments = np.zeros(count, self.dtype)
        segments.view(np.uint8).reshape(count, -1)[:, self.width :] = metadata.reshape(
            -1, count
        ).T
        segments["text"][self._covered(segments)] = text
        return segments

    def _covered(self, segments: np.ndarray) -> np.ndarray:
        columns = np.arange(self.width, dtype=np.int16)
        return (columns >= segments["first"][:, None]) & (
            columns < segments["last"][:, None] + self.window
        )

    def _runs(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, first-window and last-window offsets for each run of windows sharing an anchor."""
        hashes = _hash_rows(sliding_window_view(data, self.anchor))
        minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        n_covered = 1
        while n_covered <= self.reach:
            step = min(n_covered, self.reach + 1 - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step
        first = np.flatnonzero(run_start_mask(minimizers))
        anchors = (minimizers[first] % (1 << _POSITION_BITS)).astype(np.int64)
        return anchors, first, np.append(first[1:], len(minimizers)) - 1


def enumerate_windows(
    first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and start column of every window from ``first`` through ``last``."""
    counts = np.maximum(last - first + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(first, counts)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of a byte matrix that has at least eight columns."""
    hashes = np.full(len(rows), _HASH_MULTIPLIER)
    for column in [*range(0, rows.shape[1] - 8, 8), rows.shape[1] - 8]:
        hashes ^= rows[:, column : column + 8].view("<u8")[:, 0]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _duplicate_hash_mask(rows: np.ndarray, row_mask: np.ndarray) -> np.ndarray:
    """Flag the rows selected by ``row_mask`` that share a hash with another selected row."""
    indices = np.flatnonzero(row_mask)
    hashes = _hash_rows(rows)[indices]
    order = np.argsort(hashes)
    duplicate_idx = np.flatnonzero(~run_start_mask(hashes[order]))
    is_duplicate = np.zeros(len(rows), bool)
    is_duplicate[indices[order[duplicate_idx]]] = is_duplicate[
        indices[order[duplicate_idx - 1]]
    ] = True
    return is_duplicate
