import os

import pytest
from pyspark.sql import functions as F

from restorekit.llm.languages import LanguageModel, fit_languages, identify_languages


def test_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.xxhash64("doc_id") % 3 == 0
    model = fit_languages(documents.where(~held_out))
    found = identify_languages(documents.where(held_out), model).join(documents.select("doc_id", "lang"), "doc_id").collect()
    right = [r.lang_pred == r.lang for r in found]
    assert len(right) > 200 and sum(right) >= 0.97 * len(right)


@pytest.fixture(scope="module")
def model(spark):
    """Two small word lists stand for languages."""
    texts = [("the cat and the dog were sleeping under the old tree " * 3, "en", 1), ("der hund und die katze schliefen unter dem alten baum " * 3, "de", 1),
             (None, "de", 1), ("lost without a language", None, 1), ("", "en", 1)]
    return fit_languages(spark.createDataFrame(texts, "text string, lang string, word int"))


def test_odd_texts(spark, model, odd_texts, documents):
    assert set(model.words) == {"de", "en"}
    found = {r.doc_id: r for r in identify_languages(documents, model).collect()}
    assert len(found) == len(odd_texts)
    for doc_id, text in enumerate(odd_texts):
        row = found[doc_id]
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_short_and_long_texts(model):
    assert model.identify("DER BAUM")[0] == "de" and model.identify("the tree")[0] == "en"
    assert model.identify("12 34 " * 10_000 + "the old cat and the dog")[0] == "en"


def test_close_languages_are_not_accepted(spark, model):
    rows = spark.createDataFrame([(1, "qqq"), (2, "the cat and the dog were sleeping")], "doc_id long, text string")
    assert {r.doc_id: r.accepted for r in identify_languages(rows, model).collect()} == {1: False, 2: True}


def test_nothing_learned(spark, no_documents, documents):
    model = fit_languages(no_documents)
    assert model == LanguageModel({})
    assert {r.lang_pred for r in identify_languages(documents, model).collect()} == {"und"}
    assert identify_languages(no_documents, model).collect() == []
