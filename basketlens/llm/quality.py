"""Document quality by regularised quadratic discriminant analysis.

Each document becomes a few transformed statistics of its whole text. Each
class is a normal distribution over them, with a covariance shrunk towards its
diagonal. A score is the difference of the two log densities, from Mahalanobis
distances by Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.hashed_words import text_chunks, word_hashes
from basketlens.session import output_root
from basketlens.sources.store import replace_table

#: Byte classes: lower case and non-ASCII, upper case, digits, spaces, sentence marks, other symbols.
_CLASSES = 6
_CLASS = np.full(256, 5, np.uint8)
_CLASS[97:123] = _CLASS[128:] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[0x20, *range(0x09, 0x0E)]] = 3
_CLASS[[ord(c) for c in ".,;:'\"()-"]] = 4

FEATURES = ("words", "upper", "digits", "marks", "symbols", "word_length", "distinct_words", "top_word")


def _log_share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.log((part + 0.5) / (whole + 10.0))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; an empty text has those of no words."""
    out = np.zeros((len(texts), len(FEATURES)))
    for first, raw, at in text_chunks(texts):
        rows = len(at) - 1
        owner = np.repeat(np.arange(rows) * _CLASSES, np.diff(at))
        n = np.bincount(owner + _CLASS[raw], minlength=rows * _CLASSES).reshape(rows, _CLASSES).astype(float)
        words, bounds = word_hashes(raw, at)
        count = np.diff(bounds).astype(float)
        distinct, top = np.zeros(rows), np.zeros(rows)
        for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if b > a:
                own = np.sort(words[a:b])
                new = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True])))
                distinct[k], top[k] = len(new) - 1, np.diff(new).max()
        solid = n.sum(axis=1) - n[:, 3]
        out[first:first + rows] = np.column_stack([
            np.log1p(count), _log_share(n[:, 1], solid), _log_share(n[:, 2], solid), _log_share(n[:, 4], solid),
            _log_share(n[:, 5], solid), np.log((solid + 5) / (count + 1)),
            np.log((distinct + 20) / (count + 20)), _log_share(top, count)])
    return out


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = text_statistics(batch.column(1))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
        yield pa.record_batch([batch.column(0), lists], ["doc_id", "x"])


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and constants of both classes."""

    means: np.ndarray
    inverse_factors: np.ndarray
    constants: np.ndarray

    @staticmethod
    def from_moments(moments: dict[int, tuple[int, np.ndarray, np.ndarray]], shrinkage: float) -> "Discriminant":
        """``moments`` has the number of rows, sums and sums of products of classes 0 and 1."""
        means, factors, constants = [], [], []
        for label in (0, 1):
            n, total, products = moments[label]
            mean = total / n
            spread = products / n - np.outer(mean, mean)
            spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + 1e-3 * np.eye(len(mean))
            factor = np.linalg.cholesky(spread)
            means.append(mean)
            factors.append(np.linalg.inv(factor))
            constants.append(np.log(n) - np.log(np.diag(factor)).sum())
        return Discriminant(np.array(means), np.array(factors), np.array(constants))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                   for m, f, c in zip(self.means, self.inverse_factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit on all rows of ``labelled`` (``x``, ``label`` 0 or 1).

    Spark adds up each class's moments; only those sums reach the driver. A class
    without rows gets those of both together, so that scores stay defined.
    """
    d = len(FEATURES)
    sums = [F.sum(F.col("x")[i]) for i in range(d)]
    products = [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(d) for j in range(i, d)]
    upper = np.triu_indices(d)
    found = {}
    for row in labelled.where("label in (0, 1)").groupBy("label").agg(F.count(F.lit(1)), *sums, *products).collect():
        square = np.zeros((d, d))
        square[upper] = row[2 + d:]
        found[row[0]] = row[1], np.array(row[2:2 + d]), square + np.triu(square, 1).T
    if not found:
        found[0] = 1, np.zeros(d), np.eye(d)
    both = tuple(sum(x[k] for x in found.values()) for k in range(3))
    return Discriminant.from_moments({k: found.get(k, both) for k in (0, 1)}, shrinkage)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _described_texts(docs: DataFrame) -> DataFrame:
    """Stored statistics of all documents: about 70 bytes each."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return replace_table(rows.mapInArrow(_described, "doc_id long, x array<double>").withColumn("held_out", _held_out()),
                         output_root(docs.sparkSession), "text_statistics")


def _fitted(described: DataFrame, labels: DataFrame, shrinkage: float) -> Discriminant:
    marked = labels.groupBy("doc_id").agg(F.max("quality").alias("label"))
    return fit_discriminant(described.where("not held_out").join(marked, "doc_id"), shrinkage)


def quality_scores(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1, threshold: float = 0.7) -> DataFrame:
    """Score every document for quality.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality``
    (1 good, 0 bad, anything else ignored); further columns are ignored. Rows
    whose CRC-32 of ``doc_id`` leaves 2 modulo 4 are held out of fitting. Returns
    ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and
    ``predicted`` (1 if the score reaches ``threshold``) for each row of
    ``docs``. Null texts count as empty and are scored like any other.
    """
    described = _described_texts(docs)
    model = _fitted(described, labels, shrinkage)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(2).flatten().to_numpy().reshape(len(batch), len(FEATURES))
            score = model.scores(x)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(score),
                                   pa.array((score >= threshold).astype(np.int32))],
                                  ["doc_id", "held_out", "score", "predicted"])

    return described.select("doc_id", "held_out", "x").mapInArrow(
        scored, "doc_id long, held_out boolean, score double, predicted int")


def good_documents(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose quality score reaches ``threshold``.

    Fitted like ``quality_scores``; rows are judged where they lie, without a join.
    """
    model = _fitted(_described_texts(docs), labels, shrinkage)
    place = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(text_statistics(batch.column(place))) >= threshold))

    return docs.mapInArrow(kept, docs.schema)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labels outside the held-out part."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/labels.parquet"))
