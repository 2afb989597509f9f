import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def given_texts(data_dir):
    """Map each `doc_id` in the `documents` table to its text, replacing nulls with empty strings."""
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"], table["text"], strict=True)
    }
