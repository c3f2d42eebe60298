"""Persist suffix arrays in a log-structured index, so each new crawl can be checked against all previous ones.

A level is a table of ``blocks``, bucketed by shard. The suffix arrays of a new batch are resharded to match each larger
level and merge-scanned against it with a join on the shard; that level is read in place, without a shuffle.
The batch then becomes a new level, and levels of similar size are compacted. As a result there are O(log n) levels, and
each suffix is rewritten O(log n) times.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.llm.blocks import (
    BLOCK_SCHEMA,
    SEGMENT_SCHEMA,
    SPAN_SCHEMA,
    BlockTasks,
    Routing,
)
from coldtrail.llm.frames import materialize_texts
from coldtrail.llm.segments import SegmentLayout
from coldtrail.llm.shards import Batches, cut_documents
from coldtrail.storage.location import Location
from coldtrail.storage.scratch import materialize, create_scratch_folder
from coldtrail.storage.versions import add_version, committed_versions

_SHARDS_PER_BUCKET = 8
_MAX_BUCKETS = 1 << 16
# Hot anchor threshold: the expected sample count of an anchor that fills a shard. It only affects routing.
_HOT_ANCHOR_SAMPLE_HITS = 50
_MAX_HOT_ANCHORS = 100_000


@dataclass(frozen=True)
class IndexLevel:
    """A bucketed table of blocks, with its shard routing and segment count."""

    folder: Location
    routing: Routing
    n_segments: int

    @classmethod
    def write(cls, blocks: DataFrame, folder: Location, routing: Routing) -> Self:
        """Write blocks to a new folder, one file per bucket."""
        n_buckets = _n_buckets(routing)
        writer = (
            blocks.repartition(n_buckets, "shard")
            .write.bucketBy(n_buckets, "shard")
            .sortBy("shard")
        )
        # Rows are megabytes in size, so Parquet must check the row group size after every row.
        writer = writer.option("parquet.page.size.row.check.min", 1)
        with _temporary_table_name(folder.spark) as name:
            writer.saveAsTable(
                name, format="parquet", path=folder.path, compression="zstd"
            )
            return cls(
                folder,
                routing,
                folder.spark.table(name).agg(F.sum("block.n_segments")).first()[0] or 0,
            )

    def read(self) -> DataFrame:
        """Read the blocks through a short-lived table, since Spark only gets bucketing metadata from the catalog."""
        spark = self.folder.spark
        n_buckets = _n_buckets(self.routing)
        with _temporary_table_name(spark) as name:
            table_ddl = f"{name} ({BLOCK_SCHEMA}) USING parquet CLUSTERED BY (shard) INTO {n_buckets} BUCKETS"
            spark.sql(
                f"CREATE TABLE {table_ddl} LOCATION :folder",
                args={"folder": self.folder.path},
            )
            return spark.table(name)


class PassageIndex:
    """An index of the passages in all batches added so far, stored in ``folder``, for ``substrings.find_repeats``.

    Batches are committed atomically, so a failed batch has no effect and can be retried. Concurrent writers are not
    supported. Each task holds about ``block_segments`` segments of roughly 100 bytes; this does not affect the results.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *, block_segments: int = 25_000
    ):
        self._folder = Location(spark, folder)
        self._block_segments = block_segments

    def levels(self) -> list[IndexLevel]:
        """Return the active levels, oldest first."""
        latest_version = next(committed_versions(self._folder), None)
        return [
            IndexLevel(
                self._folder / level["version"] / "level",
                Routing(**level["routing"]),
                level["n_segments"],
            )
            for level in (latest_version.details["levels"] if latest_version else [])
        ]

    def superseded(self) -> list[Location]:
        """Return the folders of levels replaced by compaction. They are no longer read and are safe to expire."""
        active_folders = [level.folder for level in self.levels()]
        folders = (
            version.folder / "level" for version in committed_versions(self._folder)
        )
        return [
            folder
            for folder in folders
            if folder not in active_folders and folder.exists()
        ]

    def add(self, texts: DataFrame, layout: SegmentLayout) -> DataFrame:
        """Index rows of ``doc``, ``variant`` and ``data``, and return the spans that also occur in earlier batches.

        Idempotent: adding a batch with the same ids and texts again returns the same spans and changes nothing.
        """
        versions = list(committed_versions(self._folder))
        if versions and versions[0].details["layout"] != asdict(layout):
            raise ValueError(
                f"{self._folder.path} is an index of another min_length: {versions[0].details['layout']}"
            )
        texts = materialize(texts.dropDuplicates(["doc", "variant"]))
        n_bytes, digest = texts.agg(
            F.sum(F.length("data")), F.bit_xor(F.xxhash64("doc", "data"))
        ).first()
        details = {"layout": asdict(layout), "batch": [n_bytes, digest]}
        version = next(
            (
                version
                for version in versions
                if version.details["batch"] == details["batch"]
            ),
            None,
        )
        if version is None:
            tasks = BlockTasks(layout, self._block_segments)
            batch = _index_batch(tasks, texts, layout.expected_segments(n_bytes or 0))
            version = add_version(
                self._folder, partial(self._absorb, tasks, batch), details
            )
        return texts.sparkSession.read.schema(SPAN_SCHEMA).parquet(
            (version.folder / "spans").path
        )

    def _absorb(
        self, tasks: BlockTasks, batch: IndexLevel, version_folder: Location
    ) -> dict:
        levels = self.levels()
        matches = [
            materialize_texts(spans)
            for level in levels
            for spans in _scan_level(tasks, batch, level)
        ]
        spans = reduce(
            DataFrame.unionByName,
            matches,
            version_folder.spark.createDataFrame([], SPAN_SCHEMA),
        )
        spans.write.parquet((version_folder / "spans").path)

        if batch.n_segments:
            levels_to_merge = [batch]
            while (
                levels
                and levels[-1].n_segments.bit_length()
                <= _size(levels_to_merge).bit_length()
            ):
                levels_to_merge.append(levels.pop())
            levels.append(
                _merge_levels(tasks, levels_to_merge, version_folder / "level")
            )
        return {"levels": [_serialize_level(level) for level in levels]}


def _index_batch(tasks: BlockTasks, texts: DataFrame, n_segments: int) -> IndexLevel:
    """Build the batch's suffix arrays in scratch space, keeping every window occurrence that may need to be removed."""
    routing = Routing(
        _n_shards(tasks, n_segments),
        _find_hot_anchors(tasks, texts, partial(cut_documents, tasks.layout)),
    )
    segments = texts.mapInArrow(partial(tasks.deal, routing), SEGMENT_SCHEMA)
    return IndexLevel.write(
        _apply_per_shard(segments, routing, tasks.index),
        create_scratch_folder(texts.sparkSession, "batch"),
        routing,
    )


def _scan_level(
    tasks: BlockTasks, batch: IndexLevel, level: IndexLevel
) -> Iterator[DataFrame]:
    """Yield the batch's spans that occur in ``level``, resharding the more coarsely sharded side to match the other."""

    def find_matches(new_blocks: DataFrame, existing_blocks: DataFrame) -> DataFrame:
        pairs = new_blocks.toDF("shard", "new").join(
            existing_blocks.toDF("shard", "known").hint("merge"), "shard"
        )
        return pairs.mapInArrow(tasks.scan, SPAN_SCHEMA)

    def reshard(
        blocks: DataFrame,
        target: IndexLevel,
        include: list[int] | None = None,
        exclude: Sequence[int] = (),
    ) -> DataFrame:
        split_blocks = blocks.mapInArrow(
            partial(tasks.split, target.routing, include, list(exclude)), BLOCK_SCHEMA
        )
        return _apply_per_shard(split_blocks, target.routing, tasks.merge)

    new_blocks = batch.read()
    existing_blocks = level.read()
    if level.routing.n_shards < batch.routing.n_shards:
        hot_anchors = sorted(
            {*level.routing.hot_anchors} - {*batch.routing.hot_anchors}
        )
        yield find_matches(
            new_blocks, reshard(existing_blocks, batch, exclude=hot_anchors)
        )
        if hot_anchors:
            yield find_matches(
                reshard(
                    _filter_blocks_by_anchors(new_blocks, batch, hot_anchors),
                    level,
                    include=hot_anchors,
                ),
                existing_blocks,
            )
    else:
        hot_anchors = sorted(
            {*batch.routing.hot_anchors} - {*level.routing.hot_anchors}
        )
        yield find_matches(
            reshard(new_blocks, level, exclude=hot_anchors), existing_blocks
        )
        if hot_anchors:
            yield find_matches(
                new_blocks,
                reshard(
                    _filter_blocks_by_anchors(existing_blocks, level, hot_anchors),
                    batch,
                    include=hot_anchors,
                ),
            )


def _merge_levels(
    tasks: BlockTasks, levels: list[IndexLevel], folder: Location
) -> IndexLevel:
    """Merge ``levels`` into a single level, deduplicating their windows."""
    blocks = reduce(DataFrame.unionByName, (level.read() for level in levels))
    routing = Routing(
        _n_shards(tasks, _size(levels)),
        _find_hot_anchors(tasks, blocks, tasks.segments),
    )
    split_blocks = blocks.mapInArrow(
        partial(tasks.split, routing, None, []), BLOCK_SCHEMA
    )
    return IndexLevel.write(
        _apply_per_shard(split_blocks, routing, tasks.merge_distinct), folder, routing
    )


def _find_hot_anchors(
    tasks: BlockTasks,
    df: DataFrame,
    extract_segments: Callable[[Batches], Iterator[np.ndarray]],
) -> list[int]:
    sample_rate = min(_HOT_ANCHOR_SAMPLE_HITS / tasks.size, 1)

    def sample_anchors(batches: Batches) -> Batches:
        rng = np.random.default_rng(0)
        for segments in extract_segments(batches):
            yield pa.record_batch(
                {
                    "anchor": tasks.layout.anchors(segments)[
                        rng.random(len(segments)) < sample_rate
                    ]
                }
            )

    hot_anchors = (
        df.mapInArrow(sample_anchors, "anchor long")
        .groupBy("anchor")
        .count()
        .filter(F.col("count") >= _HOT_ANCHOR_SAMPLE_HITS)
    )
    return [
        row.anchor
        for row in hot_anchors.orderBy(F.desc("count"), "anchor").take(_MAX_HOT_ANCHORS)
    ]


def _apply_per_shard(
    df: DataFrame, routing: Routing, task: Callable[[int, Batches], Batches]
) -> DataFrame:
    """Apply ``task`` to each shard. The partition count is explicit because shards are small but CPU-intensive."""

    def process_shard(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        return task(key[0].as_py(), batches)

    partitioned = df.repartition(_n_buckets(routing), "shard")
    return partitioned.groupBy("shard").applyInArrow(process_shard, BLOCK_SCHEMA)


def _filter_blocks_by_anchors(
    blocks: DataFrame, level: IndexLevel, anchors: list[int]
) -> DataFrame:
    """Filter blocks to the shards containing ``anchors``, none of which may be hot in ``level``."""
    shards = sorted({anchor % level.routing.n_shards for anchor in anchors})
    return blocks.filter(f"shard IN ({', '.join(map(str, shards))})")


def _n_shards(tasks: BlockTasks, n_segments: int) -> int:
    return 1 << (n_segments // tasks.size).bit_length()


def _n_buckets(routing: Routing) -> int:
    return min(max(routing.n_shards // _SHARDS_PER_BUCKET, 1), _MAX_BUCKETS)


def _size(levels: list[IndexLevel]) -> int:
    return sum(level.n_segments for level in levels)


def _serialize_level(level: IndexLevel) -> dict:
    version = level.folder.path.split("/")[-2]
    return {
        "version": version,
        "routing": asdict(level.routing),
        "n_segments": level.n_segments,
    }


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and existing DataFrames remain valid."""
    name = f"passage_level_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
