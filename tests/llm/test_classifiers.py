"""Held-out accuracy on made-up texts whose labels follow from how they were made."""

import random

import pytest

from restorekit.llm.quality import score_quality
from restorekit.llm.toxicity import fit_toxicity, passages, score_toxicity

SYLLABLES = "ba ko ri tu ne la mo si pe da vu".split()


def _prose(chance, n):
    return [("".join(chance.choices(SYLLABLES, k=chance.randrange(1, 4)))) for _ in range(n)]


def _labelled(spoil):
    """600 texts, every fourth one spoilt and labelled so."""
    chance = random.Random(8)
    rows = []
    for i in range(600):
        words = _prose(chance, chance.randrange(20, 200))
        rows.append((i, " ".join(spoil(chance, words) if i % 4 == 0 else words) + ".", int(i % 4 == 0)))
    return rows


def _insult(chance, words):
    for _ in range(4):
        words.insert(chance.randrange(len(words)), chance.choice(["grommel", "snarfo", "blixten"]) + chance.choice(["", "es", "ing"]))
    return words


def _held_out_accuracy(scored, rows, threshold):
    truth = {i: label for i, _, label in rows if i % 3 == 0}
    got = {r.doc_id: int(r.score >= threshold) for r in scored.collect() if r.doc_id in truth}
    return sum(got[i] == label for i, label in truth.items()) / len(truth)


def _frames(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    return frame.select("doc_id", "text"), frame.where("doc_id % 3 > 0").select("doc_id", "label")


def test_toxicity_of_held_out_texts(spark):
    rows = _labelled(_insult)
    documents, labels = _frames(spark, rows)
    assert _held_out_accuracy(score_toxicity(documents, fit_toxicity(documents, labels)), rows, 0.7) >= 0.97


def test_quality_of_held_out_texts(spark):
    rows = [(i, text, 1 - bad) for i, text, bad in _labelled(lambda chance, words: [w.upper() + "!!" for w in words])]
    documents, labels = _frames(spark, rows)
    assert _held_out_accuracy(score_quality(documents, labels), rows, 0.3) >= 0.97


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(4, 1), (7, 1), (1, None)], [(4, 1), (7, 0)]])
def test_odd_rows_with_few_labels(spark, documents, no_documents, odd_texts, labels):
    known = spark.createDataFrame(labels, "doc_id long, label int")
    for score in (score_quality, lambda d, k: score_toxicity(d, fit_toxicity(d, k))):
        rows = score(documents, known).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(odd_texts)))
        assert all(0 <= r.score <= 1 for r in rows)
        assert score(no_documents, known).collect() == []


def _all_passages(values, offset=0):
    """The definition: take the best stretch (the shortest of equals), then do the same on either side."""
    best = max(((sum(values[a:b]), a - b, a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    return [*_all_passages(values[:a], offset), (a + offset, b + offset, best[0]), *_all_passages(values[b:], offset + b)]


def test_passages_equal_their_definition():
    chance = random.Random(4)
    for _ in range(300):
        values = [chance.uniform(-1, 1) for _ in range(chance.randrange(15))]
        got = passages(values)
        assert [(a, b, pytest.approx(v)) for a, b, v in got] == _all_passages(values)
