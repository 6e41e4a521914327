import os

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a corpus of edge-case texts, duplicate rows, and duplicate or null ids."""
    languages = {6: None, 11: "de"}
    rows = [
        (doc_id, text, languages.get(doc_id, "en"))
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    rows += [*rows[:12], (3, "other text, same id", None), (3, None, None)]
    rows += [(None, "no id", "en"), (None, None, None)]
    labels = [(doc_id, int(doc_id < 13)) for doc_id in EDGE_CASE_TEXTS] + [
        (None, 1),
        (6, None),
        (8, 0),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), rows, labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], benchmark=[])


@pytest.fixture(scope="session")
def sample_corpus(sample_tables: str) -> str:
    """Return the path to a corpus with enough labels to train a model."""
    return os.path.join(sample_tables, "sf0.01")
