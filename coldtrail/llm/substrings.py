"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

The corpus is segmented and partitioned into bounded shards that co-locate identical windows (``segments``). Each
shard inserts documents in id order, batch by batch, into a log-structured set of suffix arrays (``suffix_arrays``).
A sparse pass, with one suffix per segment, finds fully repeated segments. A dense pass over the remaining candidate
suffixes finds the rest. All matches are verified byte for byte.

The sparse pass also runs before each shuffle, so even a passage in a third of all documents is shuffled only a few
times per task. Segments with hot anchors, and any shards that still exceed the size limit, are re-segmented with
longer anchors. Any remaining skew is mostly copies of a single string and is handled by an aggregation.

For incremental ingestion of crawls, the upper suffix array levels are persisted as tables (``passage_index``).
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrail.llm.arrays import to_binary_array
from coldtrail.llm.frames import (
    ROW_STRUCT,
    bind,
    document_key,
    materialize_texts,
    broadcast_model,
    unnest_row,
    utf8_bytes,
    join_edits,
    nest_row,
)
from coldtrail.llm.passage_index import PassageIndex
from coldtrail.llm.segments import SegmentLayout
from coldtrail.llm.shards import (
    TASK_SCHEMA,
    Batches,
    Sharding,
    cut_again,
    cut_documents,
)
from coldtrail.operators.skew import lookup_join
from coldtrail.session import get_shuffle_partitions
from coldtrail.storage.scratch import materialize

_ANCHOR_LENGTHS = (12, 32)
# Segments compress well only in batches of hundreds, so fan-out per shuffle is capped. More shards take more shuffles.
_FAN_OUT = 1024
# A task can split a range of this many shards in memory, which may save a shuffle.
_LONGEST_RUN = 16
_SHARDS_PER_TASK = 2
# A shard may grow to this multiple of its target size before it is re-segmented.
_SKEW_TOLERANCE = 3
# Expected sample count of an anchor that fills a shard. Hot anchor sampling affects only routing, not results.
_HOT_ANCHOR_SAMPLE_HITS = 200
_MAX_HOT_ANCHORS = 100_000


def find_repeats(
    documents: DataFrame,
    *,
    min_length: int = 50,
    shard_segments: int = 200_000,
    index: PassageIndex | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``spans``: maximal byte ranges covered by ``min_length``-byte substrings that also occur under a smaller id.

    Spans are sorted, zero-based, half-open ``(start, end)`` ranges in the UTF-8 text. Ids must be integers. A task
    holds about ``shard_segments`` segments of roughly 100 bytes each; this setting does not affect the result.

    If ``index`` is given, all documents in its previous batches count as earlier regardless of id, and ``documents``
    is added as a new batch. This is idempotent: rerunning with the same documents returns the same spans and adds
    nothing to the index.

    Null, empty and short texts have no spans, and long texts are searched in full. Repeats within a document or
    between rows with the same id are ignored. Rows with a null id are excluded from matching. All input rows and
    columns are preserved, including duplicate rows, except that an existing ``spans`` column is overwritten.
    """
    if not 8 <= min_length <= 1000:
        raise ValueError("min_length must be from 8 to 1000")
    rows = nest_row(
        documents,
        key=document_key(id_column, text_column),
        data=utf8_bytes(text_column),
    )
    is_sampled = (
        F.pmod(F.xxhash64("key"), shard_segments // _HOT_ANCHOR_SAMPLE_HITS + 1) == 0
    )
    profile_columns = (
        "key",
        F.length("data").alias("size"),
        F.when(is_sampled, F.col("data")).alias("data"),
    )
    profiles = materialize(rows.filter("key.id IS NOT NULL").select(*profile_columns))
    rows = _with_variants(rows, profiles)
    texts = rows.filter("doc IS NOT NULL").select("doc", "variant", "data")
    repeats = _find_repeated_spans(texts, profiles, min_length, shard_segments)
    if index is not None:
        repeats = repeats.unionByName(
            index.add(
                texts, SegmentLayout(min_length, min(_ANCHOR_LENGTHS[0], min_length))
            )
        )
    spans = materialize(_merge_overlapping_spans(repeats))
    return unnest_row(
        join_edits(rows, spans, ["doc", "variant"]),
        {"spans": F.coalesce("spans", F.array())},
    )


def remove_repeats(
    documents: DataFrame,
    *,
    min_length: int = 50,
    index: PassageIndex | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, and drop documents that become empty.

    A partially covered character is removed only if its last byte is covered. Texts without spans, including null
    and empty ones, are unchanged, as are all other columns.
    """
    rows = nest_row(documents, doc_id=F.col(id_column), text=F.col(text_column))
    with_spans = find_repeats(rows, min_length=min_length, index=index).select(
        ROW_STRUCT, "spans"
    )
    text = F.col(ROW_STRUCT)[text_column]
    remaining_bytes = bind(
        utf8_bytes(text),
        lambda data: remove_spans(
            data, _align_to_char_boundaries(data, F.col("spans"))
        ),
    )
    retained_rows = with_spans.filter(
        (F.size("spans") == 0)
        | (count_span_bytes(F.col("spans")) < F.octet_length(text))
    )
    return unnest_row(
        retained_rows,
        {
            text_column: F.when(F.size("spans") == 0, text).otherwise(
                remaining_bytes.cast("string")
            )
        },
    )


def count_span_bytes(spans: Column) -> Column:
    """Return the total number of bytes covered by the spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``data`` that fall outside the spans."""

    def extract_gaps(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(data)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(bind(data, extract_gaps), "").cast("binary")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Round each span's start and end offsets down to a UTF-8 character boundary."""

    def find_char_start(offset: Column) -> Column:
        is_continuation = [
            F.substring(data, offset + 1 - lookback, 1).between(b"\x80", b"\xbf")
            for lookback in range(3)
        ]
        return F.greatest(
            offset
            - F.array_position(F.array(*is_continuation, F.lit(False)), False).cast(
                "int"
            )
            + 1,
            F.lit(0),
        )

    return F.transform(
        spans,
        lambda span: F.struct(
            *(find_char_start(span[field]).alias(field) for field in ("start", "end"))
        ),
    )


def _with_variants(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``doc`` and ``variant``: the text hash if an id has multiple distinct texts, else 0 to avoid shuffle cost."""
    is_shared = (F.min("key.text_hash") != F.max("key.text_hash")).alias("is_shared")
    doc = F.col("key.id").cast("long").alias("doc")
    shared_ids = materialize(profiles.groupBy(doc).agg(is_shared).filter("is_shared"))
    flagged_rows = rows.select("*", doc).join(shared_ids, "doc", "left")
    return flagged_rows.withColumn(
        "variant", F.when(F.col("is_shared"), F.col("key.text_hash")).otherwise(0)
    )


def _find_repeated_spans(
    texts: DataFrame, profiles: DataFrame, window_length: int, shard_segments: int
) -> DataFrame:
    """Return ``doc, variant, start, end`` rows that together cover all repeated windows."""
    span_dfs = []
    segment_fn = cut_documents
    n_windows = profiles.agg(F.sum("size")).first()[0] or 0
    for anchor_length in sorted(
        {min(length, window_length) for length in _ANCHOR_LENGTHS}
    ):
        layout = SegmentLayout(window_length, anchor_length)
        n_shards = layout.expected_segments(n_windows) // shard_segments + 1
        sharding = Sharding(
            layout,
            n_shards,
            _SKEW_TOLERANCE * shard_segments,
            _find_hot_anchors(profiles, layout),
        )
        results = materialize_texts(
            _search_shards(texts, partial(segment_fn, layout), sharding)
        )
        span_dfs.append(results.select(F.inline("spans")))
        texts = results.filter("n_segments > 0").drop("spans")
        segment_fn = partial(cut_again, layout)
        n_windows = texts.agg(F.sum("n_windows")).first()[0]
        if not n_windows:
            break
    else:
        span_dfs.append(_search_skewed_segments(texts, layout))
    return reduce(DataFrame.unionByName, span_dfs)


def _find_hot_anchors(profiles: DataFrame, layout: SegmentLayout) -> np.ndarray:
    def extract_anchors(batches: Batches) -> Batches:
        return (
            pa.record_batch({"anchor": layout.anchors(segments)})
            for segments in cut_documents(layout, batches)
        )

    sample = profiles.filter("data IS NOT NULL").selectExpr(
        "0L AS doc", "0L AS variant", "data"
    )
    hot_anchors = (
        sample.mapInArrow(extract_anchors, "anchor long")
        .groupBy("anchor")
        .count()
        .filter(F.col("count") >= _HOT_ANCHOR_SAMPLE_HITS)
    )
    return np.array(
        [
            row.anchor
            for row in hot_anchors.orderBy(F.desc("count"), "anchor").take(
                _MAX_HOT_ANCHORS
            )
        ],
        np.int64,
    )


def _search_shards(
    texts: DataFrame,
    segment_fn: Callable[[Batches], Iterator[np.ndarray]],
    sharding: Sharding,
) -> DataFrame:
    """Shuffle each shard's segments to one task and search them. Each shuffle partitions into smaller shard ranges.

    Which segments a task resolves or forwards depends on its row order. Rows are sorted so that a task retried after
    an executor loss produces the same output.
    """
    spark, n_shuffles = texts.sparkSession, 1
    while _FAN_OUT**n_shuffles * _LONGEST_RUN < sharding.count:
        n_shuffles += 1
    final_stride = ceil(sharding.count / _FAN_OUT**n_shuffles)
    strides = [final_stride * _FAN_OUT**level for level in reversed(range(n_shuffles))]
    target_tasks = max(
        get_shuffle_partitions(spark), sharding.count // _SHARDS_PER_TASK
    )
    n_tasks = min(ceil(sharding.count / final_stride), target_tasks)
    sharding_bc = broadcast_model(spark, sharding)

    def reshard(stride: int, batches: Batches) -> Batches:
        return sharding_bc.value.relay(batches, stride)

    def search(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        return sharding_bc.value.search(
            key[1].as_py(),
            final_stride,
            (batch.drop_columns("task") for batch in batches),
        )

    sorted_rows = texts.sortWithinPartitions(texts.columns)
    sharded = sorted_rows.mapInArrow(
        lambda batches: sharding_bc.value.deal(segment_fn(batches), strides[0]),
        TASK_SCHEMA,
    )
    for input_stride, output_stride in pairwise(strides):
        salt = F.pmod(
            F.xxhash64("packed", "spans"), input_stride // _SHARDS_PER_TASK + 1
        )
        sorted_rows = sharded.repartition(n_tasks, "shard", salt).sortWithinPartitions(
            sharded.columns
        )
        sharded = sorted_rows.mapInArrow(partial(reshard, output_stride), TASK_SCHEMA)
    # Hash partitioning would give some tasks three times as many shards as others.
    partitioned = sharded.withColumn(
        "task", F.pmod("shard", F.lit(n_tasks)).cast("int")
    ).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", "shard").applyInArrow(search, TASK_SCHEMA)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    window_spec = Window.partitionBy("doc", "variant").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("opens", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("opens").over(window_spec)
    )
    merged = runs.groupBy("doc", "variant", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc", "variant").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _search_skewed_segments(packed: DataFrame, layout: SegmentLayout) -> DataFrame:
    """Find repeated spans in segments that stay skewed at every anchor length by aggregating one row per window."""

    def explode_windows(batches: Batches) -> Batches:
        window_layout = SegmentLayout(layout.window, layout.window)
        for segments in cut_again(layout, window_layout, batches):
            data, offsets, sources = window_layout.texts(segments)
            columns = {
                "doc": sources["doc"],
                "variant": sources["variant"],
                "start": sources["origin"],
            }
            yield pa.record_batch(
                columns | {"text": to_binary_array(data, offsets).cast(pa.binary())}
            )

    rows = packed.mapInArrow(
        explode_windows, "doc long, variant long, start int, text binary"
    )
    earliest_docs = materialize(
        rows.groupBy("text").agg(F.min("doc").alias("earliest"))
    )
    salted_rows = rows.withColumn("place", F.xxhash64("doc", "start"))
    repeats = lookup_join(
        salted_rows, earliest_docs, ["text"], "inner", spread_by="place"
    )
    end = F.col("start") + layout.window
    return repeats.filter("doc > earliest").select(
        "doc", "variant", "start", end.alias("end")
    )
