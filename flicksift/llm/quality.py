"""Document quality by a regularised quadratic discriminant.

Each text becomes a few statistics, transformed so that clean documents form
one compact cloud. Good and bad texts get a Gaussian each, whose covariance is
shrunk towards its diagonal. A document's score is the probability of the good
class, from the difference of the two log densities, that is of the Mahalanobis
distances, which the cached Cholesky factors give by one small product.

Means and covariances come from sums over all labelled documents, added up by
Spark; the driver only sees a matrix for each class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
PROSE_MARKS = b" \t\r\n.,;:'\"!?()-"
FEATURES = 7


def text_statistics(text: bytes) -> list[float]:
    """The features of one UTF-8 text; an empty one has defined values as well.

    Shares are smoothed by a few typical characters or words, so that a short
    text is not judged by one odd sign.
    """
    size = len(text)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    upper = size - len(text.translate(None, UPPER))
    marks = len(text.translate(None, LETTERS + DIGITS + PROSE_MARKS))
    loud = text.count(b"!") + text.count(b"?")
    digits = size - len(text.translate(None, DIGITS))
    variety = math.log((len(set(words)) + 10) / (len(words) + 10)) / math.log(len(words) + 20)
    return [
        math.log((upper + 1) / (size + 60)),
        math.sqrt(marks / (size + 50)),
        math.sqrt(loud / (size + 50)),
        math.sqrt(math.sqrt(digits / (size + 200))),
        variety,
        math.log((size + 60) / (len(words) + 10)),
        math.sqrt(1 - (len(set(lines)) + 10) / (len(lines) + 10)),
    ]


def _statistics(batches):
    for batch in batches:
        rows = [text_statistics(t.as_py() or b"") for t in batch.column("text")]
        yield np.array(rows, dtype=np.float64).reshape(-1, FEATURES), batch


@dataclass
class Discriminant:
    """Per class (bad, good): log prior, mean, inverse Cholesky factor, log determinant."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        logs = [
            self.priors[c] - self.log_dets[c] / 2 - (((x - self.means[c]) @ self.factors[c].T) ** 2).sum(axis=1) / 2
            for c in (0, 1)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> Discriminant:
    """From each class's number of rows, sum of features and sum of their products."""
    means, factors, log_dets = [], [], []
    for n, total, product in zip(counts, sums, products):
        mean = total / n
        covariance = product / n - np.outer(mean, mean)
        shrunk = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + 1e-4 * np.eye(len(mean))
        lower = np.linalg.cholesky(shrunk)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        log_dets.append(2 * np.log(np.diag(lower)).sum())
    priors = np.log(counts / counts.sum())
    return Discriminant(priors, np.array(means), np.array(factors), np.array(log_dets))


def _statistics_by_id(batches):
    for x, batch in _statistics(batches):
        statistics = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), FEATURES).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), statistics], names=["doc_id", "statistics"])


def train_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit on the documents that ``labels`` (``doc_id, quality`` 0 or 1) covers.

    Other labels and rows without a text's doc_id are ignored. If all labelled documents
    have one quality, every text scores as that; if there are none, every text scores 1.
    Texts become statistics where they are read, so the join with the labels moves no text.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("bigint").alias("label"))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    # With a leading 1, one matrix of products holds the count, the sums and the sums of products.
    side = FEATURES + 1
    x = F.concat(F.array(F.lit(1.0)), F.col("statistics"))
    cells = [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(side) for j in range(side)]
    classes = (
        texts.mapInArrow(_statistics_by_id, "doc_id bigint, statistics array<double>")
        .join(known, "doc_id").select("label", x.alias("x"))
        .groupBy("label").agg(F.array(*cells).alias("cells")).collect()
    )
    moments = np.zeros((2, side, side))
    for row in classes:
        moments[row.label] = np.reshape(row.cells, (side, side))
    if not moments[:, 0, 0].all():
        alike = np.zeros((2, FEATURES)), np.array([np.eye(FEATURES)] * 2), np.zeros(2)
        return Discriminant(np.array([0.0, -50.0] if moments[0, 0, 0] else [-50.0, 0.0]), *alike)
    return fit_discriminant(moments[:, 0, 0], moments[:, 0, 1:], moments[:, 1:, 1:], shrinkage)


def quality_scores(docs: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id, score`` for every row; a null text scores as an empty one."""

    def run(batches):
        for x, batch in _statistics(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, score double"
    )


def good_documents(docs: DataFrame, model: Discriminant, least: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``least``."""

    def run(batches):
        for batch in batches:
            x = [text_statistics((t.as_py() or "").encode()) for t in batch.column("text")]
            keep = model.score(np.array(x, dtype=np.float64).reshape(-1, FEATURES)) >= least
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)
