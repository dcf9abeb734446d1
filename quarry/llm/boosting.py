"""Histogram gradient-boosted trees for scoring documents by dense features.

Spark computes the features where the documents lie. Trees are fitted on a
bounded sample of labelled rows, a few megabytes of numbers, and kept as plain
arrays: every tree is a complete binary tree, so numpy moves all rows through
all trees one level at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import map_texts, sample_by_hash

Features = Callable[[bytes], list[float]]


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` by tree and inner node, ``value`` by tree and leaf; node n's children are 2n+1 and 2n+2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of label 1 for each row of features."""
        trees, inner = self.feature.shape
        node = np.zeros((len(rows), trees), np.int64)
        tree, row = np.arange(trees), np.arange(len(rows))[:, None]
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.threshold[tree, node])
        return self.base + self.value[tree, node - inner].sum(axis=1)


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, least_weight: float = 3.0, smoothing: float = 1.0) -> Trees:
    """Fits trees to 0/1 labels by second-order boosting of the logistic loss.

    Each feature is cut into ``bins`` at its quantiles once; a split is then
    chosen from sums of gradients by node and bin. With rows of one label only,
    or none, every score is the smoothed share of label 1.
    """
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    inner = 2 ** depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold, value = np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if len(np.unique(labels)) < 2:
        return Trees(base, feature, threshold, value)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)])
    margin = np.full(len(labels), base)
    for tree in range(trees):
        p = probability(margin)
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            place = (node - first) * bins
            sums = np.stack([[np.bincount(place + b, w, width * bins).reshape(width, bins) for w in (slope, curve)]
                             for b in binned])  # feature, (slope, curve), node, bin
            left = sums.cumsum(axis=3)
            whole = left[..., -1:]
            worth = lambda x: x[:, 0] ** 2 / (x[:, 1] + smoothing)
            gain = worth(left) + worth(whole - left) - worth(whole)
            gain[(left[:, 1] < least_weight) | ((whole - left)[:, 1] < least_weight)] = 0
            gain = gain.transpose(1, 0, 2).reshape(width, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(width), best] > 1e-6
            for n in np.flatnonzero(split):
                f, b = divmod(int(best[n]), bins)
                feature[tree, first + n], threshold[tree, first + n] = f, cuts[f][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[tree, node]] > threshold[tree, node])
        leaf = node - inner
        value[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smoothing)
        margin += value[tree, leaf]
    return Trees(base, feature, threshold, value)


def labelled_texts(documents: DataFrame, labels: DataFrame, target: str, rows: int) -> DataFrame:
    """``doc_id, label, text`` of about ``rows`` labelled documents at most, chosen by a hash of their id.

    The chosen ids are few enough to be broadcast, so the texts stay where they lie.
    """
    chosen = sample_by_hash(labels.filter(F.col(target).isNotNull()).select("doc_id", F.col(target).alias("label")), "doc_id", rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def labelled_features(documents: DataFrame, labels: DataFrame, target: str, features: Features,
                      rows: int = 60_000) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of about ``rows`` labelled documents at most, on the driver."""
    found = labelled_texts(documents, labels, target, rows)
    table = map_texts(found, F.col("text"), lambda texts: [[features(t) for t in texts]], "features array<double>",
                      keep=("doc_id", "label")).select("row.doc_id", "row.label", "features").toPandas()
    table["features"] = table.features.map(tuple)
    table = table.sort_values(["doc_id", "features"])  # the fit is then the same however the rows arrive
    width = len(features(b""))
    return np.array(table.features.to_list(), float).reshape(-1, width), table.label.to_numpy(float)


def score_texts(documents: DataFrame, text: Column, features: Features, score: Callable[[np.ndarray], np.ndarray],
                keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """``row`` (the kept columns) and ``score`` for each document, one pass without a shuffle."""
    return map_texts(documents, text, lambda texts: [score(np.array([features(t) for t in texts], float))],
                     "score double", keep)


def learning_fold(doc_id: str = "doc_id", folds: int = 3) -> Column:
    """The remainder that deals documents into folds by a checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
