"""Score text quality with a regularised quadratic discriminant.

Each class (label 1: good, label 0: poor) is a normal distribution over
transformed text statistics.  Its mean and covariance come from sums that
Spark gathers over all labelled rows; the covariance is shrunk towards the
pooled one and towards a multiple of the identity, and factored once
(Cholesky).  A text's score is the logistic of the difference of its two log
densities, evaluated as plain column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.label_sample import SAMPLE_ROWS, sample_labels
from logloom.llm.text_stats import RATE_NAMES, let, rates, text_stats
from logloom.session import shared_dir

KEEP_SCORE = 0.7


@dataclass(frozen=True)
class ClassDensity:
    """A class's mean, inverse Cholesky factor of its covariance, and log weight."""

    mean: np.ndarray
    whiten: np.ndarray
    log_weight: float


@dataclass(frozen=True)
class QualityModel:
    """The two class densities; without rows of both classes, only a constant score."""

    good: ClassDensity | None
    poor: ClassDensity | None
    constant: float = 0.5


def features(stats: Column) -> Column:
    """Transformed statistics as an array: logarithms tame the long tails of rates."""
    return F.array(*[F.log1p(20.0 * v) for v in rates(stats).values()])


def _density(n: float, total: np.ndarray, squares: np.ndarray, pooled: np.ndarray,
             shrink: float, ridge: float, weight: float) -> ClassDensity:
    mean = total / n
    own = squares / n - np.outer(mean, mean)
    few = len(mean) / (n + len(mean))  # small classes lean on the pooled covariance
    mix = min(1.0, shrink + few)
    spread = (1 - mix) * own + mix * pooled
    spread += np.eye(len(mean)) * (ridge * np.trace(pooled) / len(mean) + 1e-9)
    factor = np.linalg.cholesky(spread)
    return ClassDensity(mean, np.linalg.inv(factor),
                        np.log(weight) - np.log(np.diag(factor)).sum())


def fit(labelled: DataFrame, shrink: float = 0.1, ridge: float = 0.02) -> QualityModel:
    """Fit from ``features, quality``; rows with a null in either are passed over."""
    rows = labelled.where(F.col("quality").isin(0, 1) & F.col("features").isNotNull())
    d = len(RATE_NAMES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = F.col("features")
    sums = {int(r["quality"]): r for r in rows.groupBy("quality").agg(
        F.count("*").alias("n"), *[F.sum(x[i]).alias(f"s{i}") for i in range(d)],
        *[F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in pairs]).collect()}
    if len(sums) < 2:
        return QualityModel(None, None, float(next(iter(sums), 0.5)))
    moments = {}
    for label, r in sums.items():
        squares = np.zeros((d, d))
        for i, j in pairs:
            squares[i, j] = squares[j, i] = r[f"p{i}_{j}"]
        moments[label] = (r["n"], np.array([r[f"s{i}"] for i in range(d)]), squares)
    n = sum(m[0] for m in moments.values())
    within = sum(m[2] - np.outer(m[1], m[1]) / m[0] for m in moments.values()) / n
    good, poor = (_density(*moments[k], within, shrink, ridge, moments[k][0] / n) for k in (1, 0))
    return QualityModel(good, poor)


def _log_density(x: Column, c: ClassDensity) -> Column:
    distance = F.lit(0.0)
    for i, row in enumerate(c.whiten):
        z = F.lit(0.0)
        for j in range(i + 1):
            z = z + float(row[j]) * (x[j] - float(c.mean[j]))
        distance = distance + z * z
    return F.lit(float(c.log_weight)) - distance / 2


def score(x: Column, model: QualityModel) -> Column:
    """0 to 1, higher when the good class is likelier, from the ``features`` of a text."""
    if model.good is None or model.poor is None:
        return F.lit(model.constant)
    gap = _log_density(x, model.good) - _log_density(x, model.poor)
    return 1.0 / (1.0 + F.exp(-F.greatest(F.lit(-50.0), F.least(F.lit(50.0), gap))))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of documents whose labels are never learned from."""
    key = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % 4 == 2


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Learns from the labelled documents outside the held-out quarter.  Null
    and empty texts are scored like any other; null labels teach nothing;
    repeated rows are scored alike.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    measured = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                           let(text_stats(F.col("text")), features).alias("features")).checkpoint()
    model = fit(measured.where(~F.col("held_out")).join(labels.select("doc_id", "quality"), "doc_id"))
    scored = measured.select("doc_id", "held_out", score(F.col("features"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores as good.

    The model is fitted on at most ``sample_rows`` labelled documents, so that
    only those texts are measured twice; every document is scored.  No text
    is shuffled.  Null labels, and labels of no document, teach nothing; without
    a good and a poor document to learn from, nothing can be judged, and an
    error is raised.
    """
    shared_dir(docs.sparkSession)
    sample = sample_labels(labels.where(~held_out(F.col("doc_id"))), sample_rows)
    learned = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
               .select("quality", let(text_stats(F.col("text")), features).alias("features")))
    model = fit(learned.checkpoint())  # stored, as filters on the features would measure the texts again
    if model.good is None and not docs.isEmpty():
        raise ValueError("labels must mark good (1) and poor (0) documents among those given, outside the held-out quarter")
    keep = let(let(text_stats(F.col("text")), features), lambda x: score(x, model)) >= KEEP_SCORE
    return docs.where(keep)
