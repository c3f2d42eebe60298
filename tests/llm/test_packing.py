import random
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from coldtrail.llm import packing, queries
from coldtrail.llm.genetic import GeneticPacker
from coldtrail.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_documents,
    pack_pieces,
)
from coldtrail.llm.vocabulary import tokenizer_path
from tests.llm.corpus import make_documents, random_prose
from tests.support import to_multiset, make_df


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


def make_exact_fit_triplets(n_bins):
    """Generate length triplets that exactly fill ``n_bins`` bins of size 100, where best fit wastes about a sixth."""
    rng = random.Random(2)
    pairs = [(rng.randint(38, 48), rng.randint(25, 27)) for _ in range(n_bins)]
    return [length for a, b in pairs for length in (a, b, 100 - a - b)]


def test_packs_each_token_once_with_near_optimal_sequence_count(
    spark, sample_folder, sample_texts
):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in sample_texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        split_points = sorted(range(len(ids) - 1024, 0, -1024))
        for piece_index, (start, piece_tokens) in enumerate(
            zip([0, *split_points], np.split(ids, split_points))
        ):
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), crc32(piece_tokens))
            )
    rows = queries.packed_pieces(spark, sample_folder).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert (
        validate_and_count_sequences(rows, 1024)
        <= 1.01 * sum(row.length for row in rows) / 1024 + 1
    )


def test_splits_only_documents_that_exceed_capacity(spark):
    texts = [" a" * count for count in (0, 6, 7, 8, 15)]
    pieces = split_documents(
        make_documents(spark, texts),
        tokenizer_path("byte_bpe_50k.json"),
        capacity=8,
        end_id=2,
    )
    expected = [
        (0, 0, 0, 1),
        (1, 0, 0, 7),
        (2, 0, 0, 8),
        (3, 0, 0, 1),
        (3, 1, 1, 8),
        (4, 0, 0, 8),
        (4, 1, 8, 8),
    ]
    assert to_multiset(pieces.drop("ids")) == to_multiset(expected)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = make_documents(spark, [random_prose(seed, seed) for seed in range(60)])
    pieces = split_documents(
        docs, tokenizer_path("byte_bpe_50k.json"), capacity=64, end_id=2
    )
    packed = pack_pieces(
        pieces,
        capacity=64,
        evolution=EvolutionConfig(pool_size=25, islands=2, epochs=2),
    )
    rows = packed.collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert validate_and_count_sequences(rows, 64) == len(sequences)
    for row in rows:
        assert (
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )
        assert row.offset in sequences[row.sequence_id].offsets


def test_genetic_packing_outperforms_best_fit_on_adversarial_input(spark):
    lengths = make_exact_fit_triplets(60)
    packer = GeneticPacker(np.array(lengths), 100, np.random.default_rng(0))
    n_best_fit_bins, _ = packer.cost(packer.founders(1)[0])
    packed = pack_pieces(
        make_df(spark, "length int", [(length,) for length in lengths]), capacity=100
    )
    assert packer.lower_bound() == 60 and n_best_fit_bins >= 66
    assert validate_and_count_sequences(packed.collect(), 100) <= 63


def test_best_packing_migrates_to_next_island():
    island = pa.table(
        {"pool": [0], "island": [3], "lengths": [make_exact_fit_triplets(20)]}
    )
    offspring = packing._make_epoch_runner(100, EvolutionConfig(), epoch=0)(
        island
    ).to_pylist()
    assert [row["island"] for row in offspring] == [3, 3, 3, 3, 0]
    assert offspring[-1]["cost"] == min(row["cost"] for row in offspring)


def test_invalid_lengths_get_null_offsets(spark):
    pieces = make_df(spark, "length long", [(None,), (0,), (11,), (10,), (5,), (5,)])
    expected = [(None, None), (0, None), (11, None), (10, 0), (5, 0), (5, 5)]
    assert to_multiset(
        pack_pieces(pieces, capacity=10).select("length", "offset")
    ) == to_multiset(expected)
