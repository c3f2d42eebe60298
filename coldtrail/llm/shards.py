"""Executor-side tasks for ``substrings``: partitioning segments into shards and searching each shard.

Both emit two row types: packed segments that still need to be searched, and confirmed repeated spans.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from coldtrail.llm.arrays import run_start_mask, to_byte_buffers
from coldtrail.llm.segments import SOURCE_DTYPE, SegmentLayout, enumerate_windows
from coldtrail.llm.suffix_arrays import first_occurrences

Batches = Iterator[pa.RecordBatch]

TASK_SCHEMA = (
    "shard long, n_segments long, n_windows long, packed binary, "
    "spans array<struct<doc: long, variant: long, start: int, end: int>>"
)

_SPAN_TYPE = pa.struct(
    {"doc": pa.int64(), "variant": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)
_SHUFFLED_AT_ONCE = 250_000
_DENSE_SUFFIXES_AT_ONCE = 400_000


def cut_documents(layout: SegmentLayout, batches: Batches) -> Iterator[np.ndarray]:
    """Yield segments from batches with ``doc``, ``variant`` and ``data`` columns."""
    for batch in batches:
        sources = np.zeros(len(batch), SOURCE_DTYPE)
        sources["doc"], sources["variant"] = (
            batch["doc"].to_numpy(),
            batch["variant"].to_numpy(),
        )
        yield from layout.cut(*to_byte_buffers(batch["data"]), sources)


def cut_again(
    coarse_layout: SegmentLayout, layout: SegmentLayout, batches: Batches
) -> Iterator[np.ndarray]:
    """Unpack segments stored in ``coarse_layout`` and re-segment them with the finer ``layout``."""
    return chain.from_iterable(
        layout.cut(*coarse_layout.texts(segments))
        for segments in _unpack_segments(coarse_layout, batches)
    )


@dataclass(frozen=True)
class Sharding:
    """Partitions segments into ``count`` shards. Tasks search shards of up to ``max_segments`` and forward the rest.

    Segments whose anchor is in ``hot_anchors`` would overflow their shard. They get a negative shard id instead,
    which varies by task, and are also forwarded.
    """

    layout: SegmentLayout
    count: int
    max_segments: int
    hot_anchors: np.ndarray

    def deal(self, parts: Iterable[np.ndarray], stride: int) -> Batches:
        """Emit spans for segments repeated within the task, and pack the rest by ranges of ``stride`` shards."""
        for segments in _batch_segments(parts):
            segments, repeats = _split_repeated_segments(self.layout, segments)
            anchors = self.layout.anchors(segments)
            shards = anchors % self.count // stride
            overflow_shard = -1 - int(
                np.bitwise_xor.reduce(anchors ^ segments["doc"]) % self.count
            )
            shards[np.isin(anchors, self.hot_anchors)] = overflow_shard
            yield _build_span_row(self.layout, repeats, overflow_shard)

            order = np.argsort(shards, kind="stable")
            groups = np.split(order, np.flatnonzero(run_start_mask(shards[order]))[1:])
            n_windows = segments["last"] - segments["first"] + 1
            yield _build_task_rows(
                shard=[shards[group[0]] for group in groups],
                n_segments=[len(group) for group in groups],
                n_windows=[n_windows[group].sum() for group in groups],
                packed=[self.layout.pack(segments.take(group)) for group in groups],
            )

    def relay(self, batches: Batches, stride: int) -> Batches:
        """Repartition packed segments into smaller shard ranges, passing span rows through."""
        for batch in batches:
            yield batch.filter(batch["spans"].is_valid())
            yield from self.deal(_unpack_segments(self.layout, [batch]), stride)

    def search(self, run: int, stride: int, batches: Batches) -> Batches:
        """Emit the repeated spans in a range of ``stride`` shards, or forward its segments if oversized or hot.

        The range is buffered in packed form, and only one shard is unpacked at a time.
        """
        buffered = []
        count = 0
        limit = self.max_segments * (stride + 1) // 2 if run >= 0 else 0
        for batch in self.relay(batches, 1) if stride > 1 and run >= 0 else batches:
            yield batch.filter(batch["spans"].is_valid())
            buffered.append(batch.filter(batch["packed"].is_valid()))
            count += batch["n_segments"].to_numpy().sum()
            while buffered and count > limit:
                yield buffered.pop()
        for shard in {
            shard for batch in buffered for shard in batch["shard"].unique().to_pylist()
        }:
            shard_batches = (
                batch.filter(batch["shard"].to_numpy() == shard) for batch in buffered
            )
            segments = np.concatenate(
                list(_unpack_segments(self.layout, shard_batches))
            )
            segments, repeats = _split_repeated_segments(
                self.layout, segments, keep_unique=False
            )
            for matches in chain(
                [repeats], _find_repeated_windows(self.layout, segments)
            ):
                yield _build_span_row(self.layout, matches, shard)


def _unpack_segments(
    layout: SegmentLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        for packed, count in zip(batch["packed"], batch["n_segments"].to_pylist()):
            if count:
                yield layout.unpack(packed.as_py(), count)


def _batch_segments(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffered, count = [], 0
    for part in parts:
        buffered.append(part)
        count += len(part)
        if count >= _SHUFFLED_AT_ONCE:
            batch = np.concatenate(buffered)
            buffered = []
            count = 0
            yield batch
    if count:
        yield np.concatenate(buffered)


def _split_repeated_segments(
    layout: SegmentLayout, segments: np.ndarray, keep_unique: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Sparse pass: return the segments left to search and those that occur in full in an earlier document.

    If ``keep_unique`` is false, segments with no candidate windows are dropped from both outputs.
    """
    first, last = layout.candidates(segments)
    candidate_idx = np.flatnonzero(first <= last)
    candidate_idx = candidate_idx[
        np.argsort(segments["doc"][candidate_idx], kind="stable")
    ]
    rows = np.arange(len(candidate_idx))
    repeated_idx = candidate_idx[
        occurs_in_earlier_document(
            segments.take(candidate_idx),
            rows,
            0,
            depth=segments.itemsize - SOURCE_DTYPE.itemsize,
        )
    ]
    needs_search = (first <= last) | keep_unique
    needs_search[repeated_idx] = False
    return segments.compress(needs_search), segments.take(repeated_idx)


def _find_repeated_windows(
    layout: SegmentLayout, segments: np.ndarray
) -> Iterator[np.ndarray]:
    """Dense pass: yield each window that occurs in an earlier document as a single-window segment.

    Identical windows start in the same column, so columns can be processed in batches to bound memory usage.
    """
    segments = segments.take(np.argsort(segments["doc"], kind="stable"))
    first, last = layout.candidates(segments)
    step = (
        min(
            _DENSE_SUFFIXES_AT_ONCE // max(np.count_nonzero(first <= last), 1),
            layout.reach,
        )
        + 1
    )
    for column in range(0, layout.reach + 1, step):
        rows, columns = enumerate_windows(
            np.maximum(first, column), np.minimum(last, column + step - 1)
        )
        is_repeat = occurs_in_earlier_document(
            segments, rows, columns, depth=layout.window
        )
        repeats = segments.take(rows[is_repeat])
        repeats["first"] = repeats["last"] = columns[is_repeat]
        yield repeats


def occurs_in_earlier_document(
    segments: np.ndarray, rows: np.ndarray, columns: np.ndarray | int, depth: int
) -> np.ndarray:
    """Flag suffixes whose first ``depth`` bytes first occur under a smaller id. Segments must be sorted by ``doc``."""
    first_offsets = first_occurrences(
        segments.view(np.uint8), rows * segments.itemsize + columns, depth
    )
    return segments["doc"][first_offsets // segments.itemsize] < segments["doc"][rows]


def _build_span_row(
    layout: SegmentLayout, repeats: np.ndarray, shard: int
) -> pa.RecordBatch:
    """Build one row holding the spans of repeated segments, merging consecutive segments into a single span."""
    doc, variant = repeats["doc"], repeats["variant"]
    first = repeats["origin"] + repeats["first"]
    last = repeats["origin"] + repeats["last"]
    is_start = (
        run_start_mask(doc) | run_start_mask(variant) | (first != np.roll(last, 1) + 1)
    )
    columns = [
        doc[is_start],
        variant[is_start],
        first[is_start],
        last[np.roll(is_start, -1)] + layout.window,
    ]
    spans = pa.StructArray.from_arrays(columns, fields=list(_SPAN_TYPE))
    return _build_task_rows(
        [shard], [0], [0], [None], pa.ListArray.from_arrays([0, len(spans)], spans)
    )


def _build_task_rows(
    shard: list,
    n_segments: list,
    n_windows: list,
    packed: list,
    spans: pa.Array | None = None,
) -> pa.RecordBatch:
    int_columns = {"shard": shard, "n_segments": n_segments, "n_windows": n_windows}
    columns = {
        name: pa.array(values, pa.int64()) for name, values in int_columns.items()
    }
    columns["packed"] = pa.array(packed, pa.binary())
    columns["spans"] = (
        pa.nulls(len(shard), pa.list_(_SPAN_TYPE)) if spans is None else spans
    )
    return pa.record_batch(columns)
