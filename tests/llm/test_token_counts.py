import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from coldtrail.llm import queries, token_counts
from coldtrail.llm.token_counts import count_tokens
from coldtrail.llm.vocabulary import REMOVED_SYMBOL, merge_in_place, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import to_multiset, to_dict, physical_plan


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


def test_counts_match_sentencepiece(spark, sample_folder, sample_texts, pieces):
    expected = [
        (id_, len(text.encode()), len(pieces.encode(text)))
        for id_, text in sample_texts
    ]
    counts_df = queries.token_counts(spark, sample_folder)
    assert to_multiset(counts_df) == to_multiset(
        (*row, row[2] > 4096) for row in expected
    )
    assert "Exchange" not in physical_plan(counts_df)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_match_tokenizers_library_with_small_cache(spark, monkeypatch, name):
    monkeypatch.setattr(token_counts, "_REMEMBERED_CHARACTERS", 500)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for text in EDGE_CASE_TEXTS
    ]
    counts_df = count_tokens(
        make_documents(spark, EDGE_CASE_TEXTS), tokenizer_path(name)
    )
    assert to_dict(counts_df, "doc_id", "n_tokens") == dict(enumerate(expected))


def test_invalid_utf8_counts_as_replacement_character(spark, pieces):
    invalid_df = spark.sql("SELECT string(x'61FF62') AS text")
    counts_df = count_tokens(invalid_df, tokenizer_path("piece_bpe_32k.model"))
    assert counts_df.first().n_tokens == len(pieces.encode("a\ufffdb"))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    symbols = [1, 1, 1, 1, 2]
    assert (
        merge_in_place(symbols, {(1, 2): (0, 12), (1, 1): (1, 11), (11, 12): (2, 99)})
        == 2
    )
    assert symbols == [11, REMOVED_SYMBOL, 1, 12, REMOVED_SYMBOL]


def test_rejects_unsupported_tokenizer_model(spark, tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(f"{tmp_path}/words.json")
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(make_documents(spark, []), f"{tmp_path}/words.json")
