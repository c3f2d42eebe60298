"""Byte-pair encoding (BPE) vocabularies as merge tables, and an exact implementation of the merge algorithm.

The sentencepiece and tokenizers libraries handle file loading, normalisation and pre-tokenisation. This module applies
the merges.
"""

import json
import os
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Maps a pair of adjacent symbols to (merge rank, merged symbol).
Merges = dict[tuple[int, int], tuple[int, int]]

REMOVED_SYMBOL = -1

# Punctuation that every known split pattern separates from a preceding letter.
PUNCTUATION = ".,;:!?"

# The split pattern used by vocabularies that drop whitespace.
_SPACELESS_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default ``$TOKENIZER_DIR``). Only the driver opens it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def merge_in_place(symbols: list[int], merges: Merges) -> int:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties, and return the number of merges.

    Candidate pairs are kept in a heap and symbols in a doubly linked list, so a word of n symbols takes O(n log n).
    The merged symbol replaces the left symbol, and the right one is set to ``REMOVED_SYMBOL``.
    """
    end = len(symbols)
    get_merge = merges.get
    heap = [
        (merge[0], left, merge)
        for left, merge in enumerate(map(get_merge, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    next_index = list(range(1, end + 1))
    prev_index = list(range(-1, end))
    n_merges = 0
    while heap:
        _, left, merge = heappop(heap)
        right = next_index[left]
        if right == end or get_merge((symbols[left], symbols[right])) is not merge:
            continue
        symbols[left] = merged_id = merge[1]
        symbols[right] = REMOVED_SYMBOL
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        n_merges += 1
        if before >= 0 and (merge := get_merge((symbols[before], merged_id))):
            heappush(heap, (merge[0], before, merge))
        if after < end and (merge := get_merge((merged_id, symbols[after]))):
            heappush(heap, (merge[0], left, merge))
    return n_merges


class PieceVocabulary:
    """A sentencepiece BPE model with byte fallback. Strings such as ``<s>`` are treated as ordinary text."""

    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(model_file=path)
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        self._ids = {
            model.id_to_piece(i): i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        }
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, self._byte_ids)) or any(
            re.search("[^▁]▁", piece) for piece in self._ids
        ):
            raise ValueError(
                f"{path} must have byte fallback, and no piece that spans two words"
            )
        # Split off trailing punctuation unless a piece joins it to a letter. This leaves far fewer distinct words.
        joins_punctuation = any(
            re.search(f"[A-Za-z][{PUNCTUATION}]", piece) for piece in self._ids
        )
        up_to_punctuation = (
            "" if joins_punctuation else f"[^▁{PUNCTUATION}]++(?<=[A-Za-z])|"
        )
        self._word = re.compile(f"▁*+(?:{up_to_punctuation}[^▁]+)|▁+")
        self.merges: Merges = {
            (self._ids[piece[:split]], self._ids[piece[split:]]): (
                round(-model.get_score(merged_id)),
                merged_id,
            )
            for piece, merged_id in self._ids.items()
            for split in range(1, len(piece))
            if piece[:split] in self._ids and piece[split:] in self._ids
        }
        if not all(
            model.get_score(piece_id).is_integer() for piece_id in self._ids.values()
        ):
            raise ValueError(f"{path} is not a BPE model: its scores are not ranks")

    def words(self, text: str) -> list[str]:
        """Normalise ``text`` and split it into words. Merges never cross word boundaries."""
        return self._word.findall(self._model.normalize(text))

    def symbols(self, word: str) -> list[int]:
        """Return a word's initial symbol ids: one per character, with byte fallback for unknown characters."""
        symbols = []
        for character in word:
            if character in self._ids:
                symbols.append(self._ids[character])
            else:
                symbols.extend(self._byte_ids[byte] for byte in character.encode())
        return symbols


class ByteVocabulary:
    """A byte-level BPE model of the tokenizers library. A special token's string inside a text is that token."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        _require_plain_byte_model(spec, path)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special: dict[str, int] = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.word_end: str = spec["model"]["end_of_word_suffix"] or ""
        self.merges: Merges = {
            (self.ids[left], self.ids[right]): (rank, self.ids[left + right])
            for rank, (left, right) in enumerate(spec["model"]["merges"])
        }
        self.decodes_to_bytes = spec["decoder"] is not None
        self.restarts_at_words = restarts_at_words(spec)

    def words(self, text: str) -> list[str | int]:
        """Split ``text`` into words (one character per byte) and special token ids. Merges never cross words."""
        words = []
        for index, part in enumerate(self._special_pattern.split(text)):
            if index % 2:
                words.append(self.special[part])
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def symbols(self, word: str | int) -> list[int]:
        """Return a word's initial symbol ids: one per byte, with any end-of-word suffix applied to the last."""
        if isinstance(word, int):
            return [word]
        return [
            *map(self.ids.__getitem__, word[:-1]),
            self.ids[word[-1] + self.word_end],
        ]


def load_vocabulary(path: str) -> PieceVocabulary | ByteVocabulary:
    """Load a sentencepiece ``.model`` or a tokenizers ``.json`` file."""
    return PieceVocabulary(path) if path.endswith(".model") else ByteVocabulary(path)


def restarts_at_words(spec: dict) -> bool:
    """Return whether a tokenizers model is known to produce the same ids when text is split at word ends."""
    local_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    ]
    spaceless_split = {
        "type": "Split",
        "pattern": {"Regex": _SPACELESS_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    *split_steps, last_step = _get_component_steps(spec["pre_tokenizer"]) or [{}]
    added_tokens = spec["added_tokens"]
    return (
        last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps == ([] if last_step["use_regex"] else [spaceless_split])
        and all(
            step in local_normalizers
            for step in _get_component_steps(spec["normalizer"])
        )
        and all(
            _is_plain_token(token)
            and not re.search(rf"[\s{PUNCTUATION}]", token["content"])
            for token in added_tokens
        )
    )


def _get_component_steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]


def _is_plain_token(token: dict) -> bool:
    return not any(
        token[option] for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


def _require_plain_byte_model(spec: dict, path: str) -> None:
    model = spec["model"]
    if (
        model["type"] != "BPE"
        or any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or not any(
            step["type"] == "ByteLevel"
            for step in _get_component_steps(spec["pre_tokenizer"])
        )
        or any(
            step["type"] != "ByteLevel"
            for step in _get_component_steps(spec["decoder"])
        )
        or not all(map(_is_plain_token, spec["added_tokens"]))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE model")
