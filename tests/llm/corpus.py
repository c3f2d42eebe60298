"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tests.support import make_df

_TYPES = {
    "text": StringType(),
    "id": LongType(),
    "flag": IntegerType(),
    "vector": ArrayType(FloatType()),
}
_TABLES = {
    "documents": {
        "doc_id": "id",
        "text": "text",
        "lang": "text",
        "source": "text",
        "n_chars": "id",
    },
    "labels": {"doc_id": "id", "quality": "flag", "toxic": "flag"},
    "pages": {"page_id": "id", "url": "text", "html": "text"},
    "embeddings": {"vec_id": "id", "embedding": "vector", "label": "flag"},
}

# Strings that tokenizers and word splitters often handle differently.
_EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x00\x1c\x85\xa0\u1680\u2003\u200b\u2028\u202f\u3000\ufeff▁",
    *"aeéàßİΣK7²中ㄱ\u1100\u1161\u0301\U0001f600\U00030000.;'<",
    *(
        "  ",
        "the",
        "ing",
        "'s",
        "'LL",
        "<s>",
        "<0x41>",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
]


def random_prose(seed, n_words: int) -> str:
    """Generate random text in which word 5-grams are very unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def random_edge_case_text(seed, n_fragments: int) -> str:
    return "".join(random.Random(seed).choices(_EDGE_CASE_FRAGMENTS, k=n_fragments))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " " * 70 + "indented\r\nline;\r\n",
    "ΟΔΟΣ Straße İstanbul",
    "a" * 20_001,
    "ab " * 5_000,
    random_prose("long", 60_000),
    *(random_edge_case_text(seed, 1 + seed % 40) for seed in range(300)),
]


def make_documents(spark, texts):
    """Create a documents DataFrame from ``(id, text)`` pairs, or from plain texts with ids starting at 0."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id long, text string", rows)


def write_tables(path, **tables) -> str:
    """Write the corpus tables to ``path`` as Parquet. Omitted tables are written empty."""
    for name, columns in _TABLES.items():
        schema = to_arrow_schema(
            StructType(
                [
                    StructField(column, _TYPES[type_name])
                    for column, type_name in columns.items()
                ]
            )
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema), path / f"{name}.parquet"
        )
    return str(path)


def brute_force_components(ids: list, has_edge) -> list:
    """Return the smallest id in each index's connected component, with edges defined by ``has_edge(i, j)``."""
    components = [{index} for index in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if components[i] is not components[j] and has_edge(i, j):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return [
        min(
            (ids[member] for member in component if ids[member] is not None),
            default=None,
        )
        for component in components
    ]
