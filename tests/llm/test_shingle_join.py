from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import shingle_join
from tests.llm.brute import groups, lower, random_texts, table, words


def plain_set(text, width=5) -> frozenset:
    w = words(lower(text))
    return frozenset(" ".join(w[i:i + width]) for i in range(max(len(w) - width, 0) + 1)) if w else frozenset()


def linked(a: frozenset, b: frozenset, percent=80) -> bool:
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def edited_copies(seed: int, copies: int, length: int, edits: int) -> list[str]:
    """An invented text and copies of it, each with some words replaced; some copies are copied again."""
    rng = random.Random(seed)
    made = [[f"w{i}" for i in range(length)]]
    for _ in range(copies):
        text = list(rng.choice([made[0], made[0], rng.choice(made)]))
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(length)] = f"x{rng.randrange(30)}"
        made.append(text)
    return [" ".join(t) for t in made]


ODD_TEXTS = ["", None, " \t\n", "one", "One", "a b c d", "a b c d e", "A b c d e f", "é ß\x0b日本 x y", "x " * 70_000, "same words " * 9]


@pytest.mark.parametrize("at_once", [1_000, 7])
def test_groups_match_all_pairs(spark, at_once):
    texts = [*enumerate([*random_texts(3, 80, 90), *edited_copies(4, 70, 100, 5), *ODD_TEXTS]), (3, "a repeated id"), (None, "one")]
    sets = {t: plain_set(t) for _, t in texts}
    names = {s: i for i, s in enumerate(dict.fromkeys(sets.values()))}
    by_name = {i: s for s, i in names.items()}
    component = groups(set(by_name), lambda a, b: linked(by_name[a], by_name[b]))
    smallest = {}
    for i, t in texts:
        if i is not None:
            g = component[names[sets[t]]]
            smallest[g] = min(i, smallest.get(g, i))
    rows = table(spark, texts).withColumn("node", F.lit("another column"))
    got = shingle_join.similar_groups(rows, at_once=at_once).collect()
    want = [(i, len(sets[t]), smallest[component[names[sets[t]]]] if sets[t] else i) for i, t in texts]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in got)


def test_search_finds_exactly_the_similar_sets():
    rng = np.random.default_rng(5)
    base = rng.integers(-2**63, 2**63 - 1, 300)
    sets = [np.unique(np.where(rng.random(300) < rng.random() / 5, rng.choice(base[:50], 300) + 1, base)[:rng.integers(1, 301)])
            for _ in range(150)]
    lists = shingle_join.InvertedLists(sets, 80)
    for s in sets:
        want = [i for i, other in enumerate(sets) if linked(frozenset(s.tolist()), frozenset(other.tolist()))]
        assert lists.similar(s).tolist() == want
    assert lists.similar(np.array([5])).size == 0


def test_linked_sets_share_enough_of_their_smallest_hashes():
    rng = random.Random(6)
    for n in range(1, 120):
        a = set(rng.sample(range(10**6), n))
        b = set(a)
        while 100 * len(a & b) >= 80 * len(a | b):
            for x, y in ((a, b), (b, a)):
                kept = [set(shingle_join.smallest(np.array(sorted(s)), 80).tolist()) for s in (x, y)]
                assert len(kept[0] & kept[1]) >= shingle_join.least_shared(len(x), 80)
            b = b - {rng.choice(sorted(a & b))} if rng.random() < 0.6 else b | {rng.randrange(10**6)}
            if not b:
                break


def test_empty_table(spark):
    assert shingle_join.similar_groups(table(spark, [])).count() == 0
