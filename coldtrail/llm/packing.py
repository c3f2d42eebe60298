"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

``split_documents`` creates the pieces, ``pack_pieces`` assigns them to sequences, and ``assemble_sequences``
concatenates them. Token ids are serialized as little-endian unsigned 32-bit integers.

Pieces are hash-partitioned into pools of bounded size. Each pool is packed with an island model: separate tasks run
the ``genetic`` algorithm on the lengths only. Between epochs, each island's best packing migrates to the next island.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldtrail.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from coldtrail.llm.chunks import create_library_encoder
from coldtrail.llm.frames import (
    materialize_texts,
    broadcast_model,
    unnest_row,
    utf8_bytes,
    nest_row,
)
from coldtrail.llm.genetic import GeneticPacker
from coldtrail.session import get_shuffle_partitions
from coldtrail.storage.scratch import materialize

_INDIVIDUAL_SCHEMA = (
    "pool long, island int, lengths array<int>, packing array<int>, cost array<long>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings for each pool of about ``pool_size`` pieces. ``generations`` is per island and per epoch."""

    pool_size: int = 16_384
    islands: int = 4
    population: int = 4
    epochs: int = 3
    generations: int = 60
    seed: int = 0


def split_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into rows of id, ``piece``, ``start``, ``length`` and ``ids``.

    The first piece holds the remainder, so all others have exactly ``capacity`` tokens. A null or empty text yields one
    piece containing only the end token. Rows are processed independently, including duplicates and those with null ids.
    """
    encoder = broadcast_model(
        documents.sparkSession, create_library_encoder(tokenizer_path)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining_doc_ids = batch["id"]
            for token_ids in encoder.value.token_ids([batch["data"]]):
                yield _split_into_pieces(
                    remaining_doc_ids[: len(token_ids)], token_ids, capacity, end_id
                )
                remaining_doc_ids = remaining_doc_ids[len(token_ids) :]

    texts = documents.select(
        F.col(id_column).alias("id"), utf8_bytes(text_column).alias("data")
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_and_split, schema).withColumnRenamed(
        "id", id_column
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows whose ``length`` is between 1 and ``capacity``.

    No pool uses more sequences than best-fit decreasing would. Pieces of equal length are interchangeable, and every
    row, including duplicates, is placed exactly once. Both outputs are null if the length is null or out of range.
    Existing columns with the output names are replaced; all others are preserved.
    """
    rows = materialize_texts(
        nest_row(pieces, length=F.col("length"), item=F.monotonically_increasing_id())
    )
    is_partial = F.coalesce(F.col("length").between(1, capacity - 1), F.lit(False))
    partial_rows = rows.filter(is_partial)
    placed_rows = partial_rows.join(
        _assign_placements(partial_rows.select("item", "length"), capacity, evolution),
        "item",
    )
    is_full = F.col("length") == capacity
    full_placement = {
        "sequence_id": F.when(is_full, F.col("item")),
        "offset": F.when(is_full, F.lit(0).cast("long")),
    }
    all_rows = placed_rows.unionByName(
        rows.filter(~is_partial).withColumns(full_placement)
    )
    return unnest_row(
        all_rows, {"sequence_id": F.col("sequence_id"), "offset": F.col("offset")}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids``, and the ``offsets`` where attention resets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        parts["offset"].alias("offsets"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    token_counts = token_ids.value_lengths().to_numpy()
    tokens = np.insert(
        token_ids.flatten().to_numpy().astype("<u4"),
        lengths_to_offsets(token_counts)[1:],
        end_id,
    )
    n_full = token_counts // capacity
    first_length = token_counts % capacity + 1
    doc_index = np.repeat(np.arange(len(token_counts)), n_full + 1)
    piece_index = concat_ranges(np.zeros_like(token_counts), n_full + 1)
    length = np.where(piece_index == 0, first_length[doc_index], capacity).astype(
        np.int64
    )
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": first_length[doc_index] + piece_index * capacity - length,
            "length": length,
            "ids": to_binary_array(
                tokens, lengths_to_offsets(length) * tokens.itemsize
            ).cast(pa.binary()),
        }
    )


def _assign_placements(
    items: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Assign each item a ``sequence_id`` (the id of the first item in its sequence) and an ``offset``."""
    n_pools = items.count() // evolution.pool_size + 1
    members = F.sort_array(
        F.collect_list(F.struct(F.col("length").cast("int").alias("length"), "item")),
        asc=False,
    )
    pools = materialize(
        items.groupBy(F.pmod(F.xxhash64("item"), n_pools).alias("pool")).agg(
            members.alias("members")
        )
    )

    island = F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias(
        "island"
    )
    population = pools.select("pool", island, F.col("members.length").alias("lengths"))
    # Islands are small but CPU-intensive, so Spark must not derive the partition count from data size.
    n_partitions = min(
        n_pools * evolution.islands, get_shuffle_partitions(items.sparkSession)
    )
    for epoch in range(evolution.epochs):
        islands = population.repartition(n_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        population = islands.applyInArrow(
            _make_epoch_runner(capacity, evolution, epoch), _INDIVIDUAL_SCHEMA
        )
    best_packings = population.groupBy("pool").agg(
        F.min(F.struct("cost", "packing"))["packing"].alias("packing")
    )

    packed = pools.join(best_packings, "pool").select(
        "pool", F.inline(F.arrays_zip("members", "packing"))
    )
    bin_window = Window.partitionBy("pool", "packing").orderBy("item")
    return packed.select("pool", "packing", "members.*").select(
        "item",
        F.min("item").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - F.col("length")).alias("offset"),
    )


def _make_epoch_runner(capacity: int, evolution: EvolutionConfig, epoch: int):
    def run_epoch(rows: pa.Table) -> pa.Table:
        """Evolve one island and copy its best packing to the next island. Deterministic across task retries."""
        pool = rows["pool"][0].as_py()
        island = rows["island"][0].as_py()
        lengths = rows["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([evolution.seed, pool, island, epoch])
        packer = GeneticPacker(lengths.astype(np.int64), capacity, rng)
        if epoch == 0:
            population = packer.founders(evolution.population)
        else:
            population = sorted(
                (packing.values.to_numpy() for packing in rows["packing"]),
                key=np.ndarray.tobytes,
            )
        survivors = packer.evolve(population, evolution.generations)[
            : evolution.population
        ]
        packings = [*survivors, survivors[0]]
        return pa.table(
            {
                "pool": [pool] * len(packings),
                "island": pa.array(
                    [island] * len(survivors) + [(island + 1) % evolution.islands],
                    pa.int32(),
                ),
                "lengths": [lengths] * len(packings),
                "packing": [packing.astype(np.int32) for packing in packings],
                "cost": [packer.cost(packing) for packing in packings],
            }
        )

    return run_epoch
