"""Small document tables with the odd rows that every operator must take."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, non-Latin and very long texts, made up for the tests."""
    plain = "The quick brown fox isn't here; it'll jump over 12 lazy dogs tomorrow morning. "
    return [None, "", " ", "\n\n", plain, plain, "ärger über\tÖl\xa0 und  Wörter…  \n  日本語のテキスト 🙂🙂 x",
            plain * 500, "x" * 30_000, " " * 25_000 + "end", "a\r\n  b \x1c c <|endoftext|>"]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """doc_id and text, with further columns whose names the operators use themselves."""
    rows = [(i, text, "en", -1, -2.0) for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size int, score double")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
