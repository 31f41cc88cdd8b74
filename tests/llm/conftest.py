from pathlib import Path

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    add_toxic_words,
    generate_text,
    write_corpus,
)


def _rows() -> tuple[list[tuple], list[tuple]]:
    documents = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    labels = [(0, 0, 0), (1, None, None), (2, 7, 7), (-5, 1, 1)]
    for doc_id in range(100, 220):
        lang = list(SYLLABLES)[doc_id % 3]
        is_toxic = doc_id % 8 == 0
        is_low_quality = doc_id % 7 == 0
        text = (
            add_toxic_words(generate_text(doc_id, lang=lang), doc_id)
            if is_toxic
            else generate_text(doc_id, lang=lang)
        )
        text = text.replace(" ", "### ") if is_low_quality else text
        documents.append((doc_id, text, lang, f"site{doc_id % 4}", len(text)))
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    return documents, labels


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus of ``EDGE_CASE_TEXTS`` with null metadata, plus normal documents from ID 100."""
    return write_corpus(tmp_path_factory.mktemp("odd"), *_rows())


@pytest.fixture(scope="session")
def keyless_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus with duplicate rows, duplicate IDs and null IDs."""
    documents, labels = _rows()
    documents = documents[len(EDGE_CASE_TEXTS) :]
    documents += [documents[1]] * 3 + [
        (102, generate_text("other"), "aa"),
        (None, generate_text("nameless")),
        (),
    ]
    labels += [labels[-1], (101, 0, 1), (None, 1, 1)]
    return write_corpus(tmp_path_factory.mktemp("keyless"), documents, labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [])


@pytest.fixture(scope="session")
def larger_tables(sample_tables: str) -> str:
    """Return the path to a dataset with enough labelled documents to measure accuracy."""
    return str(Path(sample_tables).with_name("sf0.1"))
