import pyarrow.parquet as pq
import pytest

from tillbook.llm import routes


@pytest.fixture
def relays(monkeypatch):
    """Lower the fan-out so that small inputs are shuffled through relays, as a large corpus would be."""
    recorded_keys = []
    original_grouped = routes.grouped
    monkeypatch.setattr(routes, "FAN_OUT", 5)
    monkeypatch.setattr(
        routes,
        "grouped",
        lambda cells, n, *keys: recorded_keys.append(keys)
        or original_grouped(cells, n, *keys),
    )
    yield
    assert ("target", "lane") in recorded_keys


@pytest.fixture(scope="session")
def corpus_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_documents(corpus_dir):
    """Return the ``(doc_id, text)`` rows of the smallest sample dataset."""
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    ]
