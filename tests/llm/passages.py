"""Test data and a brute-force reference implementation for repeated passage detection."""

import random
import re

from tests.llm.corpus import random_prose


def brute_force_repeated_spans(rows, min_length):
    """Yield each row's repeated byte spans, using an index of every ``min_length``-byte window."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            min_id_by_window.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in encoded_rows:
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if min_id_by_window[data[start : start + min_length]] < doc_id:
                mask[start : start + min_length] = b"x" * min_length
        yield [match.span() for match in re.finditer(b"x+", mask)]


def make_overlapping_texts(count):
    """Generate rows by concatenating slices of a few source texts, some periodic, to get matches of all lengths."""
    rng = random.Random(4)
    sources = [
        random_prose(1, 120),
        random_prose(2, 40),
        "a" * 200,
        "abc" * 70,
        "\0\0\0é" * 40,
    ]

    def make_fragment():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 90)] + random_prose(
            rng.random(), rng.randint(0, 3)
        )

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(0, 6))) for _ in range(count)
    ]
    rows = [(rng.randint(-count, count) * 2**40, text) for text in texts]
    return [*rows, *rows[:5], (None, sources[0]), (0, None)]
