"""A quality classifier for whole texts: regularised quadratic discriminant analysis.

Each class is a Gaussian over transformed statistics of a text. Its covariance is
shrunk towards that of all classes and towards a diagonal, so that a class with
few rows stays well-conditioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifa.llm.words import Words, words_of

#: Shares of the pooled and of the diagonal covariance in that of a class.
POOLED, DIAGONAL = 0.1, 0.01
UPPER, LOWER_CASE, DIGIT, SIGN, LINE_END, HIGH = range(6)
KINDS = np.full(256, HIGH, np.uint8)
KINDS[:128] = SIGN
KINDS[ord("A") : ord("Z") + 1], KINDS[ord("a") : ord("z") + 1], KINDS[ord("0") : ord("9") + 1] = UPPER, LOWER_CASE, DIGIT
KINDS[[9, 11, 12, 13, 32]], KINDS[10] = 6, LINE_END


def _logit(part: np.ndarray, out_of: np.ndarray) -> np.ndarray:
    return np.log((part + 0.5) / (out_of - part + 0.5))


def text_statistics(words: Words) -> np.ndarray:
    """A row of transformed statistics for each text; an empty text has that of no words."""
    n, text = len(words.counts), words.text
    size, count = np.diff(words.text_starts).astype(float), words.counts.astype(float)
    of_byte = np.repeat(np.arange(n), np.diff(words.text_starts))
    kinds = np.bincount(of_byte * 7 + KINDS[words.data], minlength=7 * n).reshape(n, 7).astype(float)
    letters = kinds[:, UPPER] + kinds[:, LOWER_CASE] + kinds[:, HIGH]
    hashes, length = words.hashes(lower=True), (words.ends - words.starts).astype(float)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    # The text's number stands above 40 bits of the word's hash, so plain numbers are sorted.
    keys = np.sort(text.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
    distinct = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] >> np.uint64(40) if len(keys) else keys
    last, one_before = KINDS[words.data[words.ends - 1]] == SIGN, KINDS[words.data[np.maximum(words.ends - 2, 0)]] == SIGN
    per_text = lambda weights: np.bincount(text, weights, minlength=n)
    some = np.maximum(count, 1)
    mean = per_text(length) / some
    spread = np.sqrt(np.maximum(per_text(length**2) / some - mean**2, 0))
    return np.stack([
        np.log1p(count), np.log1p(mean), np.log1p(spread),
        _logit(kinds[:, UPPER], np.maximum(letters, kinds[:, UPPER])), _logit(kinds[:, DIGIT], size), _logit(kinds[:, SIGN], size), _logit(kinds[:, LINE_END], size),
        _logit(np.bincount(distinct.astype(np.int64), minlength=n), count), _logit(per_text(again), count),
        _logit(per_text(last), count), _logit(per_text(last & one_before & (length > 1)), count), _logit(per_text(last & (length == 1)), count),
    ], axis=1)


N_STATISTICS = 12


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """For each class: log prior, mean, and the inverse Cholesky factor of its covariance with its log determinant."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray, float], ...]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1, from the difference of the two log densities."""
        if len(self.classes) < 2:
            return np.full(len(rows), self.classes[0][0] if self.classes else 0.5)
        logs = [prior - 0.5 * log_det - 0.5 * (((rows - mean) @ whiten.T) ** 2).sum(axis=1) for prior, mean, whiten, log_det in self.classes]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def statistics_column(text: Column) -> Column:
    """``text_statistics`` as an array of doubles."""

    @F.arrow_udf("array<double>")
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.concatenate([np.zeros((0, N_STATISTICS)), *map(text_statistics, words_of(texts))])
            yield pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))

    return statistics(text)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit on every document that ``labels`` (``doc_id, quality``) marks 0 or 1.

    Only moments leave the tasks: counts, sums and products of the statistics by
    class, added up by Spark. An id with contradicting labels is left out, and
    repeated labels count once. With labels of one class only, every score is 0
    or 1 accordingly; without any it is 0.5.
    """
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    rows = docs.select("doc_id", statistics_column(F.col("text")).alias("x")).join(marked.select("doc_id", "quality"), "doc_id").select("quality", "x")
    width = N_STATISTICS + 1

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, width, width))
        for batch in batches:
            quality = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.column_stack([np.ones(len(batch)), batch.column(1).flatten().to_numpy().reshape(-1, N_STATISTICS)])
            for k in (0, 1):
                sums[k] += x[quality == k].T @ x[quality == k]
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(sums.size), pa.int32()), "value": sums.ravel()})

    cells = rows.mapInArrow(moments, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    sums = np.zeros(2 * width * width)
    for cell, value in cells.collect():  # as many rows as a class has moments
        sums[cell] = value
    return discriminant(sums.reshape(2, width, width))


def discriminant(moments: np.ndarray) -> QuadraticDiscriminant:
    """The classifier for the summed products of ``(1, statistics)`` of each class."""
    counts = moments[:, 0, 0]
    there = [k for k in (0, 1) if counts[k]]
    if len(there) < 2:
        return QuadraticDiscriminant(tuple((float(k), np.zeros(0), np.zeros(0), 0.0) for k in there))
    means = moments[:, 0, 1:] / counts[:, None]
    scatter = [moments[k][1:, 1:] - counts[k] * np.outer(means[k], means[k]) for k in there]
    pooled = sum(scatter) / counts.sum()
    classes = []
    for k in there:
        # A class with few rows leans on all of them.
        own = counts[k] / (counts[k] + N_STATISTICS) * (1 - POOLED)
        covariance = own * scatter[k] / counts[k] + (1 - own) * pooled
        covariance = (1 - DIAGONAL) * covariance + DIAGONAL * np.diag(np.diag(covariance)) + 1e-6 * np.eye(N_STATISTICS)
        factor = np.linalg.cholesky(covariance)
        classes.append((float(np.log(counts[k] / counts.sum())), means[k], np.linalg.inv(factor), float(2 * np.log(np.diag(factor)).sum())))
    return QuadraticDiscriminant(tuple(classes))


def score_quality(docs: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """The documents with ``score`` (0 to 1, higher is better); a null text is scored as an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [model.score(text_statistics(words)) for words in words_of(texts)]
            yield pa.array(np.concatenate([np.zeros(0), *scores]))

    return docs.withColumn("score", score(F.col("text")))
