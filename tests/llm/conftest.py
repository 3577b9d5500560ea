import pytest

from tallyhouse.llm import occurrences
from tests.llm.samples import EDGE_CASE_DOCUMENTS, Document, load_documents


@pytest.fixture(scope="session")
def mixed_documents(small_data: str) -> list[Document]:
    """Return realistic documents, including duplicates and low-quality text, plus the edge cases."""
    return load_documents(small_data) + EDGE_CASE_DOCUMENTS


@pytest.fixture
def eager_salting(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot-key threshold so that keys with a few dozen rows are salted."""
    monkeypatch.setattr(occurrences, "HOT_KEY_ROWS", 20)
