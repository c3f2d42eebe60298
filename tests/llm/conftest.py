import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, write_tables


@pytest.fixture(scope="session")
def sample(data_root):
    """Load the smallest sample corpus and add edge-case texts, a duplicate row and null values to its documents."""
    table_names = ("documents", "labels", "pages", "embeddings")
    tables = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
        for name in table_names
    }
    edge_case_rows = [
        {"doc_id": 10_000 + index, "text": text, "source": None}
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tables["documents"] += [
        *edge_case_rows,
        tables["documents"][0],
        {"doc_id": None, "text": "no id", "source": None},
    ]
    return tables


@pytest.fixture(scope="session")
def sample_folder(sample, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("corpus"), **sample)


@pytest.fixture(scope="session")
def sample_texts(sample):
    """Return ``(doc_id, text)`` pairs, with null texts replaced by empty strings."""
    return [(row["doc_id"], row["text"] or "") for row in sample["documents"]]
