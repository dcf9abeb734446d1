"""Document quality by boosted trees over simple statistics of the text.

The statistics describe form, not words of any language: how long words and
lines are, how much is repeated, and how much of the text is capitals, digits,
punctuation or other symbols. See ``boosting`` for the trees.
"""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from math import log1p

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.boosting import fit_trees, labelled_features, learning_fold, probability, score_texts
from quarry.sources.tables import read_table

CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
           "space": b" \t", "line": b"\n\r", "stop": b".?!", "mark": b",;:'\"()-", "beyond": bytes(range(128, 256))}
BYTES = np.array([[b in chars for b in range(256)] for chars in CLASSES.values()], float)


def text_statistics(text: bytes) -> list[float]:
    """The document statistics that the trees see; all are defined for empty text."""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    size, n, counts = max(len(text), 1), max(len(words), 1), Counter(words)
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = BYTES @ histogram / size
    symbols = 1 - shares.sum() if text else 0.0
    common = counts.most_common(3) or [(b"", 0)]
    return [log1p(len(text)), log1p(len(words)), len(text) / n, *shares, symbols,
            histogram.max() / size, len(counts) / n, common[0][1] / n, sum(c for _, c in common) / n,
            sum(a == b for a, b in pairwise(words)) / n,
            sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n,
            sum(not w.isalpha() and w.isascii() for w in words) / n,
            sum(w.isupper() for w in words) / n, max(map(len, words), default=0),
            len(set(lines)) / max(len(lines), 1), len(text) / max(len(lines), 1),
            len(set(pairwise(words))) / n]


def quality_scores(documents: DataFrame, labelled: DataFrame, labels: DataFrame, text_column: str = "text",
                   keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """``row`` (the kept columns) and ``score``, the probability that the text is of good quality.

    Learns from ``labels`` (``doc_id, quality``) of texts in ``labelled``
    (``doc_id, text``). NULL texts count as empty; equal texts score alike;
    without labels every score is 0.5.
    """
    trees = fit_trees(*labelled_features(labelled, labels, "quality", text_statistics))
    return score_texts(documents, F.col(text_column), text_statistics, lambda x: probability(trees.margin(x)), keep)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out from learning."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = quality_scores(documents, documents, labels.filter(learning_fold() != 1), keep=("doc_id",))
    return scored.select("row.doc_id", (learning_fold("row.doc_id") == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
