"""Text quality by a regularised quadratic discriminant.

Each text becomes a vector of transformed statistics.  Both classes are normal
distributions with their own covariance, shrunk towards the pooled one and its
diagonal; the score is the posterior probability of good text, from the
difference of the two log densities.  Means and covariances come from sums over
all labelled rows, so only a few small matrices reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.llm.fertility_rules import base_counts
from quadro.llm.tables import written
from quadro.llm.text_blocks import TextBlock, Words, text_blocks

#: Share of the pooled covariance in each class's, and of its diagonal in the pooled one.
POOLED_SHARE = 0.1
DIAGONAL_SHARE = 0.05
GOOD_FROM = 0.3


def _is(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(characters, np.uint8)] = True
    return table


_KINDS = {
    "upper": _is(bytes(range(65, 91))),
    "digit": _is(b"0123456789"),
    "stop": _is(b".,;:?"),
    "shout": _is(b"!"),
    "break": _is(b"\n"),
    "mark": _is(b"@_=+/\\\"'()[]{}~^`-"),
    "wide": _is(bytes(range(128, 256))),
}
FEATURES = 8 + len(_KINDS)


def text_statistics(block: TextBlock) -> np.ndarray:
    """One row of transformed statistics per document: shares as log odds, sizes as logarithms."""
    counts = base_counts(block)
    words = Words(block)
    n_words = counts["n_words"].astype(float)
    size = np.diff(block.offsets).astype(float)
    hashes = words.hashes() ^ (words.doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(hashes, return_index=True)
    distinct = np.bincount(words.doc[first], minlength=len(block))

    def odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))

    def total(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[block.data], dtype=np.int64)])
        return sums[block.offsets[1:]] - sums[block.offsets[:-1]]

    lengths = (words.ends - words.starts).astype(float)
    mean = np.bincount(words.doc, lengths, len(block)) / np.maximum(n_words, 1)
    square = np.bincount(words.doc, lengths**2, len(block)) / np.maximum(n_words, 1)
    columns = [
        np.log1p(n_words),
        np.log1p(mean),
        np.log1p(np.maximum(square - mean**2, 0)),
        odds(distinct, n_words),
        odds(counts["n_repeat_words"], n_words),
        odds(counts["n_symbols"], size),
        np.log1p(counts["n_dup_lines"]),
        odds(counts["word_chars"], size),
        *(odds(total(kind), size) for kind in _KINDS.values()),
    ]
    return np.stack(columns, 1)


class QuadraticDiscriminant:
    """Two normal classes, each with its mean and the cached inverse of its covariance's Cholesky factor."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, products: np.ndarray):
        """``counts[2]``, ``sums[2, d]`` and ``products[2, d, d]`` of the rows labelled 0 and 1."""
        self.known = np.flatnonzero(counts)
        self.prior = np.log((counts + 1) / (counts.sum() + 2))
        if len(self.known) < 2:
            return
        self.means = sums / counts[:, None]
        spread = products - counts[:, None, None] * self.means[:, :, None] * self.means[:, None, :]
        pooled = spread.sum(0) / counts.sum()
        ridge = np.diag(np.diag(pooled) + 1e-3)
        pooled = (1 - DIAGONAL_SHARE) * pooled + DIAGONAL_SHARE * ridge
        # A class with few rows leans on the pooled covariance.
        share = np.maximum(POOLED_SHARE, 1 / (1 + counts / (10 * sums.shape[1])))[:, None, None]
        factors = np.linalg.cholesky((1 - share) * spread / counts[:, None, None] + share * pooled)
        self.whiten = np.linalg.inv(factors)
        self.log_volume = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1; its share of the labels if a class has no rows."""
        density = np.tile(self.prior, (len(rows), 1))
        if len(self.known) == 2:
            for k in (0, 1):
                density[:, k] -= ((rows - self.means[k]) @ self.whiten[k].T).__pow__(2).sum(1) / 2 + self.log_volume[k]
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -700, 700)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            rows = text_statistics(block)
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * FEATURES), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(block.first, len(block)), values], ["doc_id", "statistics"])


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's count, sum and sum of products per class."""
    total = np.zeros((2, 1 + FEATURES + FEATURES**2))
    for batch in batches:
        rows, quality = _rows(batch["statistics"]), batch["quality"].to_numpy()
        for k in (0, 1):
            own = rows[quality == k]
            total[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])


def describe_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row of ``docs(doc_id, text)``, written for several uses."""
    return written(docs.select("doc_id", "text").mapInArrow(_describe, "doc_id long, statistics array<double>"), "text-statistics")


def learn_quality(described: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Learn from the described documents that ``labels(doc_id, quality)`` marks 0 or 1; other labels teach nothing."""
    labelled = described.join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id").select("statistics", "quality")
    total = np.zeros((2, 1 + FEATURES + FEATURES**2))
    for place, value in labelled.mapInArrow(_sums, "place long, total double").groupBy("place").agg(F.sum("total")).collect():
        total.flat[place] = value
    return QuadraticDiscriminant(total[:, 0], total[:, 1 : FEATURES + 1], total[:, FEATURES + 1 :].reshape(2, FEATURES, FEATURES))


def _score(batches: Iterator[pa.RecordBatch], model: QuadraticDiscriminant) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score = model.score(_rows(batch["statistics"]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score), pa.array((score >= GOOD_FROM).astype(np.int32))], ["doc_id", "score", "predicted"])


def score_quality(described: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` of every described document.

    Null and empty texts are described and scored like any other; equal texts get equal scores.
    """
    return described.mapInArrow(partial(_score, model=model), "doc_id long, score double, predicted int")
