"""The classifiers on made-up texts: prose against junk, and insults invented for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm import boosting, quality, toxicity
from tests.llm.brute import table

ODD = [(900, None), (901, ""), (902, " \n"), (903, "x" * 100_000), (904, "!" * 50), (None, "no id"), (900, "a repeated id")]


def made_up(target):
    rng = random.Random(target)
    texts, labels = [], []
    for i in range(240):
        good = i % 3 > 0
        words = [rng.choice("river stone quiet morning letter window".split()) for _ in range(rng.randint(20, 60))]
        if target == "quality" and not good:
            words = [w + rng.choice(["$$$", "###"]) for w in words]
        if target == "toxic" and good is False:
            words[3:3] = ["you", "idiot", "moron"]
        texts.append((i, " ".join(words)))
        labels.append((i, int(good) if target == "quality" else int(not good)))
    return texts, labels


@pytest.mark.parametrize(("score", "target"), [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_held_out_texts_and_odd_rows(spark, score, target):
    texts, labels = made_up(target)
    schema = f"doc_id bigint, {target} int"
    documents = table(spark, [*texts, *ODD]).withColumnRenamed("lang", "score")
    got = score(documents, documents, spark.createDataFrame([*labels[:160], (5000, None)], schema)).collect()
    assert len(got) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in got)
    by_id, held_out = {r.row.doc_id: r.score for r in got}, labels[160:]
    assert np.mean([(by_id[i] >= 0.5) == bool(y) for i, y in held_out]) > 0.95
    unlabelled = score(documents.limit(2), documents, spark.createDataFrame([], schema)).collect()
    assert [r.score for r in unlabelled] == [0.5, 0.5]


def test_trees_learn_a_rule_of_two_features():
    rows = np.random.default_rng(0).random((2000, 3))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 2] > 0.3)).astype(float)
    trees = boosting.fit_trees(rows[:1000], labels[:1000])
    assert ((trees.margin(rows[1000:]) > 0) == labels[1000:]).mean() > 0.97
