"""Tasks used by ``passage_index``. Each operates on blocks: a set of segments and a suffix array over their windows.

Windows are sorted once, when their batch is ingested. Splitting a block preserves the sort order, and combining
blocks merges their sorted runs.
"""

from collections.abc import Iterable, Iterator, Sequence, Sized
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from coldtrail.llm.arrays import (
    to_binary_array,
    run_start_mask,
    lengths_to_offsets,
    to_byte_buffers,
)
from coldtrail.llm.segments import SegmentLayout, enumerate_windows
from coldtrail.llm.shards import Batches, cut_documents, occurs_in_earlier_document
from coldtrail.llm.suffix_arrays import SuffixArray, leading_bytes, merge_scan

SEGMENT_SCHEMA = "shard long, segment binary"
BLOCK_SCHEMA = (
    "shard long, block struct<n_segments: long, packed: binary, suffixes: binary>"
)
SPAN_SCHEMA = "doc long, variant long, start int, end int"

_BLOCK_TYPE = pa.struct(
    {"n_segments": pa.int64(), "packed": pa.binary(), "suffixes": pa.binary()}
)


@dataclass(frozen=True)
class Routing:
    """Hash-partitions windows by anchor, or by the full window contents if the anchor is in ``hot_anchors``.

    ``n_shards`` is a power of two, so each shard maps to only a few new shards when its level grows.
    """

    n_shards: int
    hot_anchors: list[int]

    def shards(
        self,
        layout: SegmentLayout,
        segments: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        """Return the shard id of the window at each (row, column) position in ``segments``."""
        hashes = layout.anchors(segments)
        is_hot = np.isin(hashes, self.hot_anchors)[rows]
        hashes = hashes[rows]
        hashes[is_hot] = layout.window_hashes(segments, rows[is_hot], columns[is_hot])
        return hashes % self.n_shards


@dataclass(frozen=True)
class Block:
    """A set of segments and their suffix array.

    ``starts`` holds byte offsets into ``segments``, sorted by window contents. ``len()`` is the number of segments.
    """

    layout: SegmentLayout
    segments: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.segments)

    @classmethod
    def index(cls, layout: SegmentLayout, segments: np.ndarray) -> Self:
        """Build a block that indexes every window in ``segments``."""
        rows, columns = enumerate_windows(segments["first"], segments["last"])
        return cls(layout, segments, rows * segments.itemsize + columns)._sorted()

    @classmethod
    def merge(cls, blocks: Sequence[Self]) -> Self:
        """Merge blocks into one. The stable sort takes advantage of their already sorted runs."""
        offsets = lengths_to_offsets([block.segments.nbytes for block in blocks])
        starts = np.concatenate(
            [block.starts + offset for block, offset in zip(blocks, offsets)]
        )
        return cls(
            blocks[0].layout,
            np.concatenate([block.segments for block in blocks]),
            starts,
        )._sorted()

    @classmethod
    def read(cls, layout: SegmentLayout, value: pa.StructScalar) -> Self:
        """Deserialize a block written by ``row``."""
        segments = layout.unpack(value["packed"].as_py(), value["n_segments"].as_py())
        return cls(
            layout,
            segments,
            np.frombuffer(value["suffixes"].as_py(), "<u4").astype(np.int64),
        )

    def row(self, shard: int) -> pa.RecordBatch:
        """Serialize the block as a single ``BLOCK_SCHEMA`` row."""
        fields = (
            len(self),
            self.layout.pack(self.segments),
            self.starts.astype("<u4").tobytes(),
        )
        return pa.record_batch(
            {
                "shard": pa.array([shard], pa.int64()),
                "block": pa.array([fields], _BLOCK_TYPE),
            }
        )

    def suffix_array(self) -> SuffixArray:
        """Return a ``SuffixArray`` of the start offsets and the window bytes at each offset."""
        return SuffixArray(
            self.starts,
            leading_bytes(self.segments.view(np.uint8), self.layout.window)[
                self.starts
            ],
        )

    def take(self, selection: np.ndarray) -> Self:
        """Return a block with the selected suffixes and only the segments they reference."""
        rows, columns = np.divmod(self.starts[selection], self.segments.itemsize)
        used_rows, rows = np.unique(rows, return_inverse=True)
        return replace(
            self,
            segments=self.segments.take(used_rows),
            starts=rows * self.segments.itemsize + columns,
        )

    def distinct(self) -> Self:
        """Deduplicate the block, keeping one suffix per distinct window."""
        return self.take(run_start_mask(self.suffix_array().heads))

    def _sorted(self) -> Self:
        return replace(
            self,
            starts=self.starts[np.argsort(self.suffix_array().heads, kind="stable")],
        )


@dataclass(frozen=True)
class BlockTasks:
    """Tasks that build, split, merge and scan blocks.

    Shards are sized for up to ``size`` segments. A shard with more than twice that is split into several blocks.
    """

    layout: SegmentLayout
    size: int

    def deal(self, routing: Routing, texts: Batches) -> Batches:
        """Split texts into segments and assign them to shards. Segments with a hot anchor are routed per window.

        A hot window that also occurs under a smaller document id is skipped, since the within-batch search finds it.
        """
        for parts in _batch_parts(cut_documents(self.layout, texts), self.size):
            segments = np.concatenate(parts)
            segments = segments.take(np.argsort(segments["doc"], kind="stable"))
            is_hot = np.isin(self.layout.anchors(segments), routing.hot_anchors)
            segments = np.concatenate(
                [segments[~is_hot], self._first_windows(segments[is_hot])]
            )
            shards = routing.shards(
                self.layout, segments, np.arange(len(segments)), segments["first"]
            )
            records = to_binary_array(
                segments.view(np.uint8),
                np.arange(len(segments) + 1) * segments.itemsize,
            )
            yield pa.record_batch(
                {"shard": shards, "segment": records.cast(pa.binary())}
            )

    def index(self, shard: int, batches: Batches) -> Batches:
        """Build suffix array blocks from a shard's segments."""
        records = (
            to_byte_buffers(batch["segment"])[0].view(self.layout.dtype)
            for batch in batches
        )
        for parts in _batch_parts(records, 2 * self.size):
            yield Block.index(self.layout, np.concatenate(parts)).row(shard)

    def split(
        self,
        routing: Routing,
        include: list[int] | None,
        exclude: list[int],
        batches: Batches,
    ) -> Batches:
        """Repartition blocks by a new routing.

        Keeps the windows whose anchor is in ``include`` or, if that is None, whose anchor is not in ``exclude``.
        """
        for block in self._blocks(batches):
            anchors = self.layout.anchors(block.segments)
            is_selected = (
                ~np.isin(anchors, exclude)
                if include is None
                else np.isin(anchors, include)
            )
            rows, columns = np.divmod(block.starts, block.segments.itemsize)
            shards = routing.shards(self.layout, block.segments, rows, columns)
            order = np.argsort(shards, kind="stable")
            order = order[is_selected[rows[order]]]
            for indices in np.split(
                order, np.flatnonzero(run_start_mask(shards[order]))
            )[1:]:
                yield block.take(indices).row(shards[indices[0]])

    def merge(self, shard: int, batches: Batches) -> Batches:
        """Merge a shard's partial blocks."""
        for blocks in _batch_parts(self._blocks(batches), 2 * self.size):
            yield Block.merge(blocks).row(shard)

    def merge_distinct(self, shard: int, batches: Batches) -> Batches:
        """Like ``merge``, but deduplicate the windows in each output block."""
        for blocks in _batch_parts(
            map(Block.distinct, self._blocks(batches)), 2 * self.size
        ):
            yield Block.merge(blocks).distinct().row(shard)

    def scan(self, pairs: Batches) -> Batches:
        """Yield the spans of the windows in each ``new`` block that also occur in its paired ``known`` block."""
        for batch in pairs:
            for pair in zip(batch["new"], batch["known"]):
                new_block, known_block = (
                    Block.read(self.layout, value) for value in pair
                )
                matched, _ = merge_scan(
                    new_block.suffix_array(), known_block.suffix_array()
                )
                yield self._spans(
                    new_block.segments, np.sort(new_block.starts[matched])
                )

    def segments(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield the segments of each block."""
        return (block.segments for block in self._blocks(batches))

    def _blocks(self, batches: Batches) -> Iterator[Block]:
        return (
            Block.read(self.layout, value)
            for batch in batches
            for value in batch["block"]
        )

    def _first_windows(self, segments: np.ndarray) -> np.ndarray:
        rows, columns = enumerate_windows(segments["first"], segments["last"])
        is_first = ~occurs_in_earlier_document(
            segments, rows, columns, self.layout.window
        )
        window_segments = segments.take(rows[is_first])
        window_segments["first"] = window_segments["last"] = columns[is_first]
        return window_segments

    def _spans(self, segments: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        """Return one ``SPAN_SCHEMA`` row per run of consecutive windows."""
        run_starts = np.flatnonzero(run_start_mask(starts - np.arange(len(starts))))
        rows, columns = np.divmod(starts[run_starts], segments.itemsize)
        start = segments["origin"][rows] + columns
        end = start + np.diff(run_starts, append=len(starts)) - 1 + self.layout.window
        doc_keys = {name: segments[name][rows] for name in ("doc", "variant")}
        return pa.record_batch(
            doc_keys | {"start": start.astype(np.int32), "end": end.astype(np.int32)}
        )


def _batch_parts(parts: Iterable[Sized], size: int) -> Iterator[list]:
    """Group parts into batches with a total length of at least ``size``. The last batch may be smaller."""
    batch, total_length = [], 0
    for part in parts:
        batch.append(part)
        total_length += len(part)
        if total_length >= size:
            yield batch
            batch, total_length = [], 0
    if total_length:
        yield batch
