"""Quality scores for documents by a regularised quadratic discriminant.

A document becomes a short vector of transformed statistics of its text. Each
label has its own mean and covariance over those vectors; the covariances are
shrunk towards their diagonal and kept as Cholesky factors, and a score is the
difference of the two log densities, taken as a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restorekit.session import checkpoint_root

STATISTICS = ["log_bytes", "upper", "digits", "spaces", "sentence_marks", "shouts", "rules", "symbols",
              "word_length", "distinct_words", "distinct_lines", "line_words"]


def _bytes_of(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), np.uint8)


_UPPER, _DIGITS = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_of("0123456789")
_LETTERS = np.r_[_UPPER, _UPPER + 32, np.arange(0xC3, 0xF5, dtype=np.uint8)]
_SYMBOLS = _bytes_of("#$%&*+/<=>@\\^_`{}~")


def text_statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; a null or empty text gives those of no characters."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = text.split(), text.splitlines()
    size, letters = len(raw) + 1, counts[_LETTERS].sum() + 1
    root = np.sqrt  # spreads the shares near zero, where most of them lie
    return [
        np.log(size), root(counts[_UPPER].sum() / letters), root(counts[_DIGITS].sum() / size),
        root((counts[32] + counts[10]) / size), root((counts[44] + counts[46]) / size),
        root((counts[33] + counts[63]) / size), root(counts[124] / size), root(counts[_SYMBOLS].sum() / size),
        np.log1p(len(text) / (len(words) + 1)), len(set(words)) / (len(words) + 1),
        len(set(lines)) / (len(lines) + 1), np.log1p(len(words) / (len(lines) + 1)),
    ]


def document_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and one double column for each of ``STATISTICS``, over whole texts."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([text_statistics(text) for text in batch["text"]], float).reshape(-1, len(STATISTICS))
            out = pd.DataFrame(values, columns=STATISTICS)
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return documents.select("doc_id", "text").mapInPandas(
        measure, "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS))


@dataclass(frozen=True)
class Discriminant:
    """Both labels' log prior, mean, inverse Cholesky factor and log determinant."""

    classes: list[tuple[float, np.ndarray, np.ndarray, float]]
    constant: float = 0.5

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        if len(self.classes) < 2:
            return np.full(len(values), self.constant)
        density = [prior - 0.5 * log_det - 0.5 * (((values - mean) @ whiten.T) ** 2).sum(axis=1)
                   for prior, mean, whiten, log_det in self.classes]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def fit_discriminant(labelled: DataFrame, shrinkage: float = 0.1, ridge: float = 1e-4) -> Discriminant:
    """Fit on rows of ``STATISTICS`` and ``label`` (0 or 1).

    Equal rows count once, so that a text copied many times doesn't decide its
    class. Sums of products are taken by Spark over all rows; only they reach
    the caller. With a label missing, every score is the share of label 1, or
    0.5 without any label.
    """
    pairs = [(a, b) for i, a in enumerate(STATISTICS) for b in STATISTICS[i:]]
    sums = (labelled.select("label", *STATISTICS).distinct().groupBy("label")
            .agg(F.count("*").alias("n"), F.array(*[F.sum(a) for a in STATISTICS]).alias("sums"),
                 F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).alias("products"))
            .collect())
    total, classes = sum(r.n for r in sums), []
    upper = np.triu_indices(len(STATISTICS))
    for r in sorted(sums, key=lambda r: r.label):
        mean, products = np.array(r.sums) / r.n, np.zeros((len(STATISTICS),) * 2)
        products[upper] = products.T[upper] = np.array(r.products) / r.n
        covariance = products - np.outer(mean, mean)
        spread = np.diag(np.maximum(np.diag(covariance), 0) + ridge)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + ridge * np.eye(len(mean)))
        classes.append((np.log(r.n / total), mean, np.linalg.inv(factor), 2 * np.log(np.diag(factor)).sum()))
    return Discriminant(classes, sum(r.n for r in sums if r.label == 1) / total if total else 0.5)


def score_quality(documents: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text) after fitting on ``labels`` (doc_id, label).

    Labels other than 0 and 1 are ignored. A null text is scored like an empty
    one, repeated rows each keep their score, an empty table gives no rows, and
    other columns are ignored. Returns doc_id and score (0 to 1).
    """
    checkpoint_root(documents.sparkSession)
    statistics = document_statistics(documents).checkpoint()
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label")
    model = fit_discriminant(statistics.join(known, "doc_id"), **options)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(batch[STATISTICS].to_numpy(float))})

    return statistics.mapInPandas(apply, "doc_id long, score double")
