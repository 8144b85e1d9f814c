"""Quality classifier: a regularised quadratic discriminant over document statistics.

Every text is described by eleven statistics (length, repetition, case, symbols, lines),
transformed so that each is roughly bell-shaped. Training gathers only sums per class
(counts, sums and products of statistics, a fixed number of figures however large the
corpus), from which each class gets a mean and a shrunk covariance. A score is the
posterior probability of label 1, from the difference of the two log densities; the
Mahalanobis distances use Cholesky factors computed once per model.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrolake.session import checkpoint_root
from registrolake.sources.tables import read_table

STATISTICS = (
    "log_words", "word_length", "distinct_words", "distinct_pairs", "top_word",
    "upper_case", "symbols", "digits", "end_marks", "line_length", "repeated_lines",
)
# Share of each class covariance that is replaced by the pooled diagonal.
SHRINKAGE = 0.1
# A document is kept when label 1 is at least this likely.
KEEP_SCORE = 0.3

_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_END_MARKS = b".!?"
# Letters, digits, white space and every byte of a non-ASCII character.
_PLAIN = _DIGITS + _UPPER + bytes(range(97, 123)) + bytes(range(128, 256)) + b" \t\n\r\x0b\x0c"


def _share(part: float, whole: float) -> float:
    """Log of a share, smoothed by half a count so that empty texts are defined."""
    return math.log((part + 0.5) / (whole + 1.0))


def text_statistics(text: str | None) -> list[float]:
    """The statistics of one whole text, in the order of ``STATISTICS``; a null text
    counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n_bytes, n_words = len(raw), len(words)
    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line]
    return [
        math.log1p(n_words),
        math.log1p(sum(map(len, words)) / max(n_words, 1)),
        _share(len(counts), n_words) / math.log(n_words + 3.0),
        _share(len(set(zip(words, words[1:]))), max(n_words - 1, 0)),
        _share(max(counts.values(), default=0), n_words),
        _share(n_bytes - len(raw.translate(None, _UPPER)), n_bytes),
        _share(len(raw.translate(None, _PLAIN)), n_bytes),
        _share(n_bytes - len(raw.translate(None, _DIGITS)), n_bytes),
        _share(n_bytes - len(raw.translate(None, _END_MARKS)), n_words),
        math.log1p(n_bytes / max(len(lines), 1)),
        _share(len(lines) - len(set(lines)), len(lines)),
    ]


def statistics_of(text: Column) -> Column:
    """The statistics of a text column as an array of doubles."""
    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    return describe(text)


@dataclass(frozen=True)
class QualityModel:
    """Prior, mean and inverse Cholesky factor of each class (label 0, label 1).

    ``means`` is empty when one class had no labelled text; every text then scores
    ``prior``, the smoothed share of label 1.
    """

    prior: float
    means: tuple[np.ndarray, ...] = ()
    inverse_factors: tuple[np.ndarray, ...] = ()

    def log_density(self, rows: np.ndarray, label: int) -> np.ndarray:
        """Log density of each row under one class, up to a shared constant."""
        factor = self.inverse_factors[label]
        scaled = (rows - self.means[label]) @ factor.T
        return np.log(np.diag(factor)).sum() - 0.5 * (scaled ** 2).sum(axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        if not self.means:
            return np.full(len(rows), self.prior)
        odds = self.log_density(rows, 1) - self.log_density(rows, 0) \
            + math.log(self.prior / (1.0 - self.prior))
        return 1.0 / (1.0 + np.exp(-np.clip(odds, -500.0, 500.0)))


def fit_quality_model(labelled: DataFrame, statistics: str = "statistics",
                      label: str = "quality", shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit the discriminant to all rows of ``labelled`` whose label is 0 or 1.

    Executors add up counts, sums and products per class; only those sums, whose number
    does not depend on the rows, reach the driver.
    """
    size = len(STATISTICS)
    x = [F.col(statistics)[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = {row[label]: row for row in (
        labelled.where(F.col(label).isin(0, 1)).groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"),
             F.array(*[F.sum(v) for v in x]).alias("sums"),
             F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect())}
    counts = [sums[c]["n"] if c in sums else 0 for c in (0, 1)]
    prior = (counts[1] + 1.0) / (sum(counts) + 2.0)
    if 0 in counts:
        return QualityModel(prior)
    means, covariances = [], []
    for c in (0, 1):
        mean = np.array(sums[c]["sums"]) / counts[c]
        products = np.zeros((size, size))
        for (i, j), value in zip(pairs, sums[c]["products"]):
            products[i, j] = products[j, i] = value / counts[c]
        means.append(mean)
        covariances.append(products - np.outer(mean, mean))
    pooled = np.diag((np.diag(covariances[0]) + np.diag(covariances[1])) / 2.0)
    ridge = 1e-3 * np.eye(size)
    factors = [np.linalg.inv(np.linalg.cholesky(
        (1.0 - shrinkage) * c + shrinkage * pooled + ridge)) for c in covariances]
    return QualityModel(prior, tuple(means), tuple(factors))


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """The probability of label 1 for a column of statistics."""
    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(rows.tolist()).reshape(-1, len(STATISTICS))))

    return score(statistics)


def reject_low_quality(docs: DataFrame, labels: DataFrame,
                       keep_score: float = KEEP_SCORE) -> DataFrame:
    """Documents that score at least ``keep_score`` under a model fitted to all labels.

    Null and empty texts are scored like any other; repeated rows are judged alike. If one
    class has no labelled text, nothing tells good from bad and every document is kept.
    Columns are those of ``docs``.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), "quality")
    described = docs.select(F.col("doc_id").alias("described_id"),
                            statistics_of(F.col("text")).alias("statistics"))
    model = fit_quality_model(described.join(known, F.col("described_id") == F.col("labelled_id")))
    if not model.means:
        return docs
    return docs.where(quality_score(statistics_of(F.col("text")), model) >= keep_score)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out fifth.

    A document is held out when crc32 of its id, as text, is divisible by five. Labels,
    language, source and id take no part in a score. Statistics are computed once, stored
    under the checkpoint folder, and used for training and for scoring.
    """
    checkpoint_root(spark)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    described = read_table(spark, data_dir, "documents").select(
        "doc_id", statistics_of(F.col("text")).alias("statistics")).checkpoint()
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    model = fit_quality_model(described.join(labels, "doc_id"))
    return (described.select("doc_id", held_out.alias("held_out"),
                             quality_score(F.col("statistics"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))
