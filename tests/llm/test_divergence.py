from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest

from quarry.llm import divergence
from tests.llm.brute import DOCUMENTS, lower

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_divergence(rows, least_documents, leading):
    """Both reports by comparing every two groups and every term, in Python's whole numbers."""
    counts, langs, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = Counter(TERM.findall(lower(text)))
        counts[lang or "", source or ""].update(terms)
        langs[lang or ""].update(terms)
        docs[lang or ""].update(terms.keys())
    out = set()
    for lang in langs:
        kept = [t for t in langs[lang] if docs[lang][t] >= least_documents]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        sources, q = {s: shares(c) for (of, s), c in counts.items() if of == lang}, shares(langs[lang])
        for s, p in sources.items():
            pairs = [(sum(abs(p[t] - other[t]) for t in kept), o) for o, other in sources.items() if o != s]
            terms = [(p[t] - q[t], t) for t in kept if counts[lang, s][t] and p[t] > q[t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, leading)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:last]
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def made_up_rows(seed, rows, sources=7):
    rng = random.Random(seed)
    words = [w for i in range(60) for w in (f"w{'abcdefghij'[i % 10]}{'xyzuvk'[i // 10]}", f"É{chr(0x4e00 + i)}")]
    made = [(" ".join(rng.choices(words, [1 / (1 + (i * (s + 3)) % 41) for i in range(len(words))], k=rng.randrange(40))), lang, f"s{s}")
            for _ in range(rows) for lang, s in [(rng.choice("ab"), rng.randrange(sources))]]
    return made + [(None, "a", None), (None, None, None), ("", "a", "no terms"), ("Only-Here 12 only_here", "c", "x"), ("other", "c", "y"), (" \x00 é", None, "é")]


def table(spark, rows):
    return spark.createDataFrame([(1, t, lang, source, 0) for t, lang, source in rows], DOCUMENTS)


@pytest.mark.parametrize(("least", "leading", "at_once"), [(3, 10, 250), (1, 50, 2), (1000, 5, 250)])
def test_reports_match_comparing_everything(spark, least, leading, at_once):
    rows = made_up_rows(least, 300)
    got = divergence.source_divergence(table(spark, rows), least, leading, at_once).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_divergence(rows, least, leading)


def test_terms_in_many_parts_give_the_same_distances(spark, monkeypatch):
    monkeypatch.setattr(divergence, "source_distances", partial(divergence.source_distances, cells=60))
    rows = made_up_rows(9, 200)
    got = divergence.source_divergence(table(spark, rows), 2, 10, 3).collect()
    assert sorted(map(tuple, got)) == sorted(plain_divergence(rows, 2, 10))


def test_skyband_keeps_exactly_what_few_dominate():
    rng = np.random.default_rng(2)
    for size in (0, 1, 700):
        n, everywhere, place = rng.integers(0, 12, size), rng.integers(0, 12, size), rng.permutation(size)
        dominated = [((n >= n[i]) & (everywhere <= everywhere[i]) & (place < place[i])).sum() for i in range(size)]
        assert sorted(divergence.skyband(n, everywhere, place, 4)) == [i for i, d in enumerate(dominated) if d < 4]


def test_empty_table(spark):
    assert divergence.source_divergence(table(spark, [])).count() == 0
