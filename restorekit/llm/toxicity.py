"""Find toxic passages in documents and score how toxic each document is.

Every word has the log odds of coming from a toxic rather than a clean text,
smoothed by a Dirichlet prior. Words that tell nothing share one slightly
negative value, so the sums drift down in clean text. One linear scan finds all
maximal passages, those whose sum no longer or shorter stretch betters. As the
values are log odds, the best sum in clean text follows an extreme-value law
with a known decay; its scale is fitted, and a passage counts by how unlikely
clean text of that length is to reach its sum.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restorekit.session import checkpoint_root

_WORD = re.compile(r"[^\W\d_]+")
#: Beginnings of words that are units of their own, by their number of letters: offensive stems take many endings.
STEMS = range(4, 11)
#: Marks a unit that is a whole word.
WHOLE = "$"
#: Added to every count: the Dirichlet prior.
PRIOR = 0.5


# Batches of texts take much room, so each one is let go of before the next is read (``del batch``).


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def units_of(word: str) -> list[str]:
    """The word itself, then its beginnings, longest first."""
    return [word + WHOLE, *(word[:n] for n in reversed(STEMS) if n < len(word))]


class WordValues(dict):
    """Values by word, filled in from the longest known unit of each word that comes up."""

    def __init__(self, units: dict[str, float], other: float, remembered: int = 200_000):
        super().__init__()
        self.units, self.other, self.remembered = units, other, remembered

    def __missing__(self, word: str) -> float:
        value = next((self.units[u] for u in units_of(word) if u in self.units), self.other)
        if len(self) >= self.remembered:
            self.clear()
        self[word] = value
        return value


def passages(values: list[float]) -> list[tuple[int, int, float]]:
    """Start, end and sum of all maximal-scoring stretches of ``values``, from left to right.

    Each candidate remembers the nearest earlier one that begins lower, so the
    search back never walks the same ground twice.
    """
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, nearest lower beginning
    total = 0.0
    for i, value in enumerate(values):
        before, total = total, total + value
        if value <= 0:
            continue
        start, low, j = i, before, len(found) - 1
        while True:
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= total:
                found.append((low, total, start, i + 1, j))
                break
            low, start = found[j][0], found[j][2]
            del found[j:]
            j -= 1
    return [(start, end, high - low) for low, high, start, end, _ in found]


@dataclass
class ToxicityModel:
    """Values of units and of other words, scale of the extreme-value law, and weights from evidence to log odds."""

    units: dict[str, float]
    other: float
    scale: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def scan(self, text: str | None, values: WordValues) -> tuple[int, list[tuple[int, int, float]]]:
        words = words_of(text)
        sums = [values[word] for word in words]
        return len(words), passages(sums) if sums and max(sums) > 0 else []

    def surprise(self, n_words: int, value: float) -> float:
        """Minus the log of the chance that clean text of this length has a passage of this sum."""
        expected = self.scale * n_words * math.exp(-value)
        return -math.log(-math.expm1(-expected)) if expected > 1e-12 else -math.log(max(expected, 1e-300))

    def evidence(self, n_words: int, found: list[tuple[int, int, float]], level: float = 0.05) -> float:
        """The surprise of all significant passages together, or else of the best one; 0 without any."""
        each = [self.surprise(n_words, value) for _, _, value in found]
        return sum(e for e in each if e >= -math.log(level)) or max(each, default=0.0)

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * evidence + self.intercept))))


def _training_rows(documents: DataFrame, labels: DataFrame, max_texts: int) -> DataFrame:
    """doc_id and label for one document of each labelled text, at most about ``max_texts`` of them."""
    keys = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"))
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"))
    texts = (keys.join(known, "doc_id").groupBy("text_key").agg(F.min(F.struct("doc_id", "label")).alias("row"))
             .select("row.*").checkpoint())
    share = max_texts / max(1, texts.count())
    return texts if share >= 1 else texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))


def _count_words(labelled: DataFrame) -> DataFrame:
    """word, toxic, clean: in how many toxic and clean texts each word is."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"], strict=True):
                counts[label].update(set(words_of(text)))
            words = list(counts[0].keys() | counts[1].keys())
            yield pd.DataFrame({"word": words, "toxic": [counts[1][w] for w in words], "clean": [counts[0][w] for w in words]})

    return (labelled.select("text", "label").mapInPandas(count, "word string, toxic long, clean long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _telling_units(words: DataFrame, share: float) -> set[str]:
    """Units that are toxic more often than chance explains, and longer units that refine them.

    A unit is telling if less than one in all units would reach its counts by
    chance (Chernoff's bound for a share of ``share``). The texts that were
    learned from bound how many units there are.
    """
    unit = F.explode(F.concat(F.array(F.concat("word", F.lit(WHOLE))),
                              F.transform(F.filter(F.array(*map(F.lit, STEMS)), lambda n: n < F.length("word")),
                                          lambda n: F.col("word").substr(F.lit(1), n))))
    counts = (words.select(unit.alias("unit"), "toxic", "clean").groupBy("unit")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .withColumn("n", F.col("toxic") + F.col("clean")).where("n >= 3").checkpoint())
    rate = F.col("toxic") / F.col("n")
    clean_part = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    tested = counts.where(rate > share).withColumn("bound", F.col("toxic") * F.log(rate / share) + clean_part)
    telling = {r.unit for r in tested.where(F.col("bound") > math.log(max(2, words.count())))
               .select("unit").collect()}

    def refine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[any(u[:n] in telling for n in STEMS if n < len(u)) for u in batch["unit"]]]

    finer = (counts.where("n >= 5").select("unit").mapInPandas(refine, "unit string").collect())
    return telling | {r.unit for r in finer}


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_texts: int = 100_000) -> ToxicityModel:
    """Fit on ``documents`` (doc_id, text) that have a ``labels`` row (doc_id, label: 1 toxic, 0 clean).

    Equal texts count once. At most about ``max_texts`` texts are learned from,
    which bounds what is sent to every task. Without both labels the model knows no unit and scores the share of
    label 1, or 0.5 without any label.
    """
    checkpoint_root(documents.sparkSession)
    chosen = _training_rows(documents, labels, max_texts)
    texts = {r.label: r["count"] for r in chosen.groupBy("label").count().collect()}
    if len(texts) < 2:
        share = float(next(iter(texts), 0.5))
        return ToxicityModel({}, 0.0, intercept=math.log((share + 0.01) / (1.01 - share)))
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by max_texts
    words = _count_words(labelled).checkpoint()
    kept = _telling_units(words, texts[1] / sum(texts.values()))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(word=[next((u for u in units_of(w) if u in kept), None) for w in batch["word"]])

    counts = {r.word: (r.toxic, r.clean) for r in words.mapInPandas(assign, words.schema).groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect()}
    toxic, clean = (sum(c[i] for c in counts.values()) + PRIOR * len(counts) for i in (0, 1))
    values = {u: math.log((t + PRIOR) / toxic) - math.log((c + PRIOR) / clean) for u, (t, c) in counts.items()}
    other = values.pop(None, 0.0)
    return _calibrate(ToxicityModel(values, min(other, -1e-3)), labelled)


def _calibrate(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Fit the scale on clean texts, then the weights of a logistic curve on all."""

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = WordValues(model.units, model.other)
        for batch in batches:
            scanned = [model.scan(text, values) for text in batch["text"]]
            yield pd.DataFrame({"reach": [n * math.exp(-max((v for _, _, v in found), default=0.0)) for n, found in scanned]})
            del batch

    reach = labelled.where("label = 0").select("text").mapInPandas(best, "reach double").agg(F.avg("reach")).first()[0]
    model.scale = 1 / max(reach or 1.0, 1e-9)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = WordValues(model.units, model.other)
        for batch in batches:
            each = [model.evidence(*model.scan(text, values)) for text in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "evidence": np.round(np.minimum(each, 50), 1)})
            del batch

    bins = (labelled.select("text", "label").mapInPandas(weigh, "label int, evidence double")
            .groupBy("label", "evidence").count().collect())  # 501 values of evidence for each label at most
    x = np.array([[b.evidence, 1.0] for b in bins])
    y, n = np.array([float(b.label) for b in bins]), np.array([float(b["count"]) for b in bins])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (y - p)) - 1e-2 * weights
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
        weights += np.clip(step, -2, 2)
    model.slope, model.intercept = max(float(weights[0]), 0.0), float(weights[1])
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text).

    A null or empty text has no passages and gets the score of clean text.
    Repeated rows each keep theirs, an empty table gives no rows, and other
    columns are ignored.

    Returns doc_id, score (0 to 1) and passages: first word, end and sum of each significant one.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = WordValues(model.units, model.other)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                n_words, found = model.scan(text, values)
                significant = [dict(zip(("start", "end", "value"), p, strict=True)) for p in found
                               if model.surprise(n_words, p[2]) >= -math.log(0.05)]
                rows.append((doc_id, model.score(model.evidence(n_words, found)), significant))
            yield pd.DataFrame(rows, columns=["doc_id", "score", "passages"])
            del batch

    return documents.select("doc_id", "text").mapInPandas(
        score, "doc_id long, score double, passages array<struct<start: int, end: int, value: double>>")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``documents`` without the rows whose text scores ``threshold`` or more; all columns stay as they are."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = WordValues(model.units, model.other)
        for batch in batches:
            yield batch[[model.score(model.evidence(*model.scan(text, values))) < threshold for text in batch["text"]]]
            del batch

    return documents.mapInPandas(keep, documents.schema)
