import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from coldtrail.llm import bpe, chunks, queries
from coldtrail.llm.arrays import lengths_to_offsets
from coldtrail.llm.speculation import SpeculativeEncoder
from coldtrail.llm.vocabulary import REMOVED_SYMBOL, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import to_multiset, make_df, to_dict


def reference_token_ids(path, texts):
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            [text or "" for text in texts], False, False
        )
    ]


def apply_merges_naively(word, merges):
    while candidates := [
        (merges[pair][0], index)
        for index, pair in enumerate(pairwise(word))
        if pair in merges
    ]:
        _, index = min(candidates)
        word = [
            *word[:index],
            merges[word[index], word[index + 1]][1],
            *word[index + 2 :],
        ]
    return word


def random_bpe_case(seed):
    """Generate a random merge table and words, using only three base symbols so that merges overlap often."""
    rng = random.Random(seed)
    vocab = ["a", "b", "c"]
    merges = {}
    while len(merges) < 25:
        left, right = rng.choices(
            range(len(vocab)), [len(token) ** -2 for token in vocab], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges[left, right] = (len(merges), len(vocab))
            vocab.append(vocab[left] + vocab[right])
    return merges, [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(400)]


def test_round_trip_matches_reference_tokenizer(spark, sample_folder, sample_texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))

    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(sha256(output.encode()).hexdigest() for output in outputs),
        )

    assert to_multiset(queries.bpe_round_trip(spark, sample_folder)) == to_multiset(
        build_expected_row(*row) for row in sample_texts
    )


def test_byte_level_round_trip_is_lossless_with_small_cache(spark, monkeypatch):
    for name in ("_SLICE_BYTES", "_NEW_CHUNK_BYTES", "_REMEMBERED_BYTES"):
        monkeypatch.setattr(chunks, name, 1000)
    path = tokenizer_path("byte_bpe_50k.json")
    rows = (
        bpe.decode(bpe.encode(make_documents(spark, EDGE_CASE_TEXTS), path), path)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in rows] == reference_token_ids(path, EDGE_CASE_TEXTS)
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]


def test_skips_chunking_for_boundary_sensitive_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    path = f"{tmp_path}/prefixed.json"
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    texts = ["one\ntwo\tthree", None, "four<|endoftext|>five"]
    encoded = bpe.encode(make_documents(spark, texts), path)
    assert to_dict(encoded, "doc_id", "ids") == dict(
        enumerate(reference_token_ids(path, texts))
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_decoding_skips_null_and_unknown_ids(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    df = make_df(
        spark,
        "row int, ids array<long>",
        [(0, None), (1, []), (2, [64, None, -5, 10**12, 127, 65])],
    )
    decoded = to_dict(bpe.decode(df, tokenizer_path(name)), "row", "decoded")
    assert decoded == {0: "", 1: "", 2: tokenizer.decode([64, 127, 65])}


@pytest.mark.parametrize("seed", range(25))
def test_speculative_encoder_rejects_exactly_the_incorrect_proposals(seed):
    merges, words = random_bpe_case(seed)
    symbols = np.concatenate(words)
    offsets = lengths_to_offsets([len(word) for word in words])
    encoder = SpeculativeEncoder(merges, 28)
    expected = [apply_merges_naively(word, merges) for word in words]
    proposal = encoder.propose(symbols, offsets)
    proposed_tokens = [
        [token for token in part if token != REMOVED_SYMBOL]
        for part in np.split(proposal, offsets[1:-1])
    ]
    mismatched_indices = [
        index
        for index, tokens in enumerate(proposed_tokens)
        if tokens != expected[index]
    ]
    assert 0 < len(mismatched_indices) < len(words)
    assert encoder.refute(proposal, offsets).tolist() == mismatched_indices
    assert encoder.encode(symbols, offsets).to_pylist() == expected


def test_encodes_correctly_with_out_of_order_merge_ranks():
    merges, words = random_bpe_case(0)
    merges = {
        pair: (len(merges) - rank, merged_id)
        for pair, (rank, merged_id) in merges.items()
    }
    encoded = SpeculativeEncoder(merges, 28).encode(
        np.concatenate(words), lengths_to_offsets([len(word) for word in words])
    )
    assert encoded.to_pylist() == [apply_merges_naively(word, merges) for word in words]
