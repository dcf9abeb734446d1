"""Toxicity by boosted trees over dense features, calibrated to probabilities.

Features count insults from a lexicon of words and word beginnings (plain, and
with letters replaced by look-alikes or split by signs), how close they stand
to words for the reader, and how much of the text shouts: capitals,
exclamation marks, repeated signs. The trees' margins are turned into
probabilities by isotonic regression, where each labelled text's margin comes
from trees that did not see it. See ``boosting`` for the trees.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import partial
from itertools import pairwise
from math import log, log1p

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.boosting import (fit_trees, labelled_features, labelled_texts, learning_fold, probability,
                                 score_texts)
from quarry.llm.rows import map_texts
from quarry.llm.text import LOWER
from quarry.sources.tables import read_table

# Insults to start from; more are learned from labelled texts.
INSULTS = """
idiot idiots idiotic moron morons stupid dumb dumbass fool loser losers pathetic scum clown clowns worthless disgusting
trash garbage filth vermin imbecile cretin bastard asshole shit fuck fucking bitch jerk creep parasite degenerate
blöd dummkopf trottel arschloch abschaum versager widerlich connard connasse salaud ordure débile dégoûtant
estúpido estúpida imbécil basura asqueroso mierda cabrón
"""
# Words that address the reader.
SECOND_PERSON = "you your yours yourself youre u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti usted"
READER = {w.encode() for w in SECOND_PERSON.split()}

LETTERS = bytes(c if chr(c).isalpha() and c < 128 or c >= 128 else 32 for c in LOWER)
# Digits and signs that stand for letters.
LOOKALIKE = bytes.maketrans(b"013457@$", b"oieastas")
SPLIT_WORD = re.compile(rb"(?<![a-z])[a-z](?:[ .*_-][a-z]){2,}(?![a-z])")
STARRED = re.compile(rb"[a-z][*#$%@!]{2,}[a-z]?")
NEAR = 6
FOLDS = 4
CLEAR = log(20)  # the weight of a word that hardly occurs in other texts


STEM = 5


def plain_words(low: bytes) -> list[bytes]:
    """The letter runs of a lower-cased text."""
    return low.translate(LETTERS).split()


def stem(word: bytes) -> bytes:
    """A word's beginning, marked so that it can't be taken for a whole word."""
    return word[:STEM] + b"*"


def learn_lexicon(labelled: DataFrame, labels: DataFrame, rows: int = 30_000, least: int = 5, ratio: float = 5.0) -> dict[bytes, float]:
    """Insults with their weights: the log of how much likelier a toxic text has the word than another one.

    Takes words and word beginnings that ``least`` toxic texts have and that are
    ``ratio`` times as frequent there, and those of INSULTS that the labelled
    texts (about ``rows`` at most, which bounds the lexicon) don't contradict.
    """
    texts = labelled_texts(labelled, labels, "toxic", rows)

    def distinct_terms(batch: list[bytes]) -> list:
        found = [set(plain_words(t.translate(LOWER))) for t in batch]
        return [[sorted(w | {stem(x) for x in w if len(x) > STEM}) for w in found]]

    terms = map_texts(texts, F.col("text"), distinct_terms, "terms array<binary>", keep=("label",))
    totals = texts.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, clean = (totals[0] or 0), (totals[1] or 0)
    counts = terms.select("row.label", F.explode("terms").alias("term")).groupBy("term") \
        .agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c")) \
        .withColumn("weight", F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1)))
    start = [w.encode() for w in INSULTS.split()]
    telling = (F.col("t") >= least) & (F.col("weight") >= float(np.log(ratio)))
    learned = counts.filter(telling).collect()
    known = counts.filter(F.col("term").isin(start) & (F.col("t") + F.col("c") >= least)).collect()
    lexicon = dict.fromkeys(start, float(np.log(ratio))) | {bytes(r.term): r.weight for r in [*known, *learned]}
    return {word: w for word, w in lexicon.items() if w > 1}


def toxicity_features(text: bytes, lexicon: dict[bytes, float]) -> list[float]:
    """The features that the trees see; all are defined for empty text."""
    low = text.translate(LOWER)
    words = plain_words(low)
    n, size = max(len(words), 1), max(len(text), 1)
    known = {w: max(lexicon.get(w, 0), lexicon.get(stem(w), 0)) for w in set(words)}
    insults = [i for i, w in enumerate(words) if known[w]]
    weights = [known[w] for w in {words[i] for i in insults}]
    readers = np.array([i for i, w in enumerate(words) if w in READER], np.int64)
    at = np.array(insults, np.int64)
    place = np.searchsorted(readers, at)
    padded = np.concatenate(([-10**9], readers, [10**9]))
    gap = np.minimum(at - padded[place], padded[place + 1] - at) if insults else np.array([10**9])
    disguised = sum(w in lexicon and w not in known for w in plain_words(low.translate(LOOKALIKE)))
    disguised += sum(re.sub(rb"[^a-z]", b"", m) in lexicon for m in SPLIT_WORD.findall(low))
    upper = sum(w.isupper() and len(w) > 1 for w in text.split())
    clear = sum(known[words[i]] > CLEAR for i in insults)
    repeated = Counter(stem(words[i]) for i in insults).most_common(1)
    return [len(insults), len(weights), sum(weights), clear, clear / n, repeated[0][1] if repeated else 0, max(weights, default=0), len(insults) / n, log1p(n),
            float((gap <= NEAR).sum()), float(np.exp(-gap.min() / NEAR)), len(readers) / n,
            sum(b - a <= NEAR for a, b in pairwise(insults)), disguised, len(STARRED.findall(low)) / n,
            upper / n, text.count(b"!") / size, text.count(b"?") / size, text.count(b"!!") / size]


def fit_isotonic(margin: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Increasing steps from margins to shares of label 1, by pooling adjacent violators.

    Each pool's share is smoothed by one row of each label spread over all
    pools, so that no score is exactly 0 or 1.
    """
    pools: list[list[float]] = []  # sum of labels, rows, smallest and largest margin
    for x, y in sorted(zip(margin.tolist(), labels.tolist())):
        pools.append([y, 1, x, x])
        while len(pools) > 1 and (pools[-2][3] == pools[-1][2]
                                  or pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]):
            y2, n2, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + y2, pools[-1][1] + n2, pools[-1][2], high]
    extra = 1 / max(len(pools), 1)
    share = [(y + extra / 2) / (n + extra) for y, n, _, _ in pools]
    points = [(x, s) for (_, _, low, high), s in zip(pools, np.maximum.accumulate(share or [0])) for x in (low, high)]
    x, s = np.array(points, float).reshape(-1, 2).T
    return x, s


def toxicity_scores(documents: DataFrame, labelled: DataFrame, labels: DataFrame, text_column: str = "text",
                    keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """``row`` (the kept columns) and ``score``, the calibrated probability that the text is toxic.

    Learns from ``labels`` (``doc_id, toxic``) of texts in ``labelled``
    (``doc_id, text``): a third of them gives the lexicon, the rest the trees
    and the calibration. NULL texts count as empty; equal texts score alike;
    with labels of one kind only, or none, the trees' own probability is the
    score.
    """
    part = F.pmod(F.xxhash64(F.lit("lexicon"), "doc_id"), F.lit(3))
    features = partial(toxicity_features, lexicon=learn_lexicon(labelled, labels.filter(part == 0)))
    rows, target = labelled_features(labelled, labels.filter(part > 0), "toxic", features)
    fit = partial(fit_trees, least_weight=1.0)
    trees, fold = fit(rows, target), np.arange(len(target)) % FOLDS
    margin = np.zeros(len(target))
    for k in range(FOLDS):
        margin[fold == k] = fit(rows[fold != k], target[fold != k]).margin(rows[fold == k])
    x, share = fit_isotonic(margin, target)

    def score(rows: np.ndarray) -> np.ndarray:
        margin = trees.margin(rows)
        return np.interp(margin, x, share) if len(np.unique(target)) == 2 else probability(margin)

    return score_texts(documents, F.col(text_column), features, score, keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out from learning."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = toxicity_scores(documents, documents, labels.filter(learning_fold() != 1), keep=("doc_id",))
    return scored.select("row.doc_id", (learning_fold("row.doc_id") == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
