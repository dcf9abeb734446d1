"""The queries over whole tables, column by column against plain Python, on small made-up tables."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest
import sentencepiece

from quarry.llm import (boosting, decontaminate, exact_dedup, language, likelihood, quality, shingle_join, simhash, substrings, token_counts,
                        toxicity, transducer)
from quarry.llm.vocabulary import default_model
from tests.llm.brute import groups, lower, random_texts, table, words
from tests.llm.test_copies_and_passages import WORD
from tests.llm.test_shingle_join import linked, plain_set
from tests.llm.test_simhash import plain_fingerprint

digest = lambda text: sha256(text.encode()).hexdigest()


def made_up_texts():
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(70))
    texts = [*random_texts(7, 60, 80), "", None, "One Two", "one two", " \n", f"before {passage} after it", f"{passage} and more", "Ça va? you idiot!"]
    ids = rng.sample(range(1_000), len(texts))
    return list(zip(ids, texts))


TEXTS = made_up_texts()
TESTS = [(1, TEXTS[5][1]), (20, "p3 p4 p5 p6 p7 p8 p9 p10 p11 p12 p13"), (3, "One-two"), (4, ""), (5, None), (100, f"as above: {TEXTS[5][1]}")]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="quarry-small-tables-")
    labels = [(i, n % 2, (n + 1) % 2) for n, (i, _) in enumerate(TEXTS[:50])]
    for name, rows in (("documents", table(spark, TEXTS)), ("benchmark", spark.createDataFrame(TESTS, "item_id long, text string")),
                       ("labels", spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))):
        rows.write.parquet(f"{path}/{name}.parquet")
    return path


def columns(rows, *names):
    return {r.doc_id: tuple(r[n] for n in names) for r in rows.collect()}


def test_copies(spark, folder):
    same = defaultdict(list)
    for i, t in TEXTS:
        same[lower(t)].append(i)
    want = {i: (max(same[lower(t)]), len(same[lower(t)]), i == max(same[lower(t)]), digest(lower(t))) for i, t in TEXTS}
    assert columns(exact_dedup.document_copies(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == want


def test_repeated_passages(spark, folder):
    windows = {i: [tuple(words(t)[k:k + 50]) for k in range(len(words(t)) - 49)] for i, t in TEXTS}
    first = {}
    for i, found in sorted(windows.items()):
        for w in found:
            first.setdefault(w, i)
    want = {}
    for i, t in TEXTS:
        hit = {k + n for k, w in enumerate(windows[i]) if first[w] < i for n in range(50)}
        want[i] = (len(words(t)), len(hit), digest(" ".join(w for k, w in enumerate(words(t)) if k not in hit)))
    assert any(n for _, n, _ in want.values())
    assert columns(substrings.document_repeats(spark, folder), "n_words", "n_removed", "kept_sha256") == want


def test_test_passages(spark, folder):
    want = {}
    for i, t in TEXTS:
        text, hit, items = WORD.findall(lower(t)), set(), set()
        for item, test in TESTS:
            test = WORD.findall(lower(test))
            size = min(10, len(test))
            for a in range(len(test) - size + 1 if test else 0):
                for b in range(len(text) - size + 1):
                    if text[b:b + size] == test[a:a + size]:
                        hit.update(range(b, b + size))
                        items.add(str(item))
        want[i] = (len(text), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))
    assert any(items > 1 for _, _, items, _, _ in want.values())
    got = decontaminate.contaminated_documents(spark, folder)
    assert columns(got, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


@pytest.mark.parametrize("kind", ["fingerprint", "shingles"])
def test_near_copies(spark, folder, kind):
    if kind == "fingerprint":
        of = {i: plain_fingerprint(t) for i, t in TEXTS}
        component = groups(of, lambda a, b: (of[a] ^ of[b]).bit_count() <= 4)
        got, shown = columns(simhash.document_groups(spark, folder), "fingerprint", "component_id"), lambda x: f"{x:016x}"
    else:
        of = {i: plain_set(t) for i, t in TEXTS}
        component = groups(of, lambda a, b: linked(of[a], of[b]))
        got, shown = columns(shingle_join.document_shingle_groups(spark, folder), "n_shingles", "component_id"), len
    assert got == {i: (shown(of[i]), component[i]) for i, _ in TEXTS}


@pytest.mark.parametrize(("query", "border"), [(quality.document_quality, 0.5), (toxicity.document_toxicity, 0.7)])
def test_scores_hold_out_a_third(spark, folder, query, border):
    rows = query(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: crc32(str(i).encode()) % 3 == 1 for i, _ in TEXTS}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= border) for r in rows)


def test_probabilities_hold_out_a_seventh(spark, folder):
    held_out = {i: crc32(str(i).encode()) % 7 == 2 for i, _ in TEXTS}
    learned = [w for i, t in TEXTS if not held_out[i] for w in [*words(lower(t)), None]]
    want = {i: (held_out[i], len(words(t)) + 1, sum(w in learned for w in [*words(lower(t)), None]), len(learned)) for i, t in TEXTS}
    assert columns(likelihood.document_likelihoods(spark, folder), "held_out", "n_tokens", "n_known", "train_tokens") == want


def test_pieces_and_their_number(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    want = {i: library.encode(t or "") for i, t in TEXTS}
    assert {i: ids for i, (ids,) in columns(transducer.document_pieces(spark, folder), "ids").items()} == want
    assert {i: n for i, (n,) in columns(token_counts.document_token_counts(spark, folder), "n_tokens").items()} == {i: len(x) for i, x in want.items()}


def test_trees_match_walking_them_row_by_row():
    rng = np.random.default_rng(3)
    rows, labels = rng.normal(size=(300, 4)), rng.integers(0, 2, 300).astype(float)
    trees = boosting.fit_trees(rows, labels, trees=7, depth=3)
    for row, margin in zip(rows, trees.margin(rows)):
        total = trees.base
        for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += value[node - len(feature)]
        assert margin == pytest.approx(total)


def test_isotonic_steps_match_their_definition():
    """Each step is the largest mean that starts at or before a row over the smallest that ends at or after it, apart from smoothing."""
    rng = np.random.default_rng(4)
    margin = np.sort(rng.normal(size=80))
    labels = (rng.random(80) < 1 / (1 + np.exp(-2 * margin))).astype(float)
    x, share = toxicity.fit_isotonic(margin, labels)
    want = [max(min(labels[a:b + 1].mean() for b in range(i, 80)) for a in range(i + 1)) for i in range(80)]
    got = np.interp(margin, x, share)
    assert np.abs(got - want).max() < 0.1 and all(a <= b for a, b in pairwise(share))
    assert [a == b for a, b in pairwise(want)] == [a == b for a, b in pairwise(got.tolist())]


def test_language_evidence_is_fused_by_bayes_rule(spark):
    rng = np.random.default_rng(5)
    texts = {"aa": "ba be bi bo bu", "bb": "ko ka ke ki ku", "cc": "zo za ze ba ka"}
    known = language.learn_languages(spark.createDataFrame([(i, " ".join(rng.choice(t.split(), 20)), n) for i in range(30) for n, t in texts.items()],
                                                           "doc_id long, text string, lang string"))
    pages = []
    for i in range(60):
        lang = list(texts)[i % 3]
        declared = rng.choice([lang, "aa", "xx"])
        pages.append((i, f"http://h{i % 7}.{'xy'[i % 2]}/", f"<html lang={declared}>" + " ".join(rng.choice(texts[lang].split(), i % 4))))
    softmax = lambda w: np.exp(w - w.max()) / np.exp(w - w.max()).sum()
    text = np.array([known.likelihood(language.page_text(h.encode()), 0.2) for _, _, h in pages])
    names = ["", *known.names]
    declared = [names.index(d) if (d := h[11:13]) in names else 0 for _, _, h in pages]
    table_ = np.full((4, 3), 0.5)
    for d, w in zip(declared, text):
        table_[d] += softmax(w)
    evidence = text + np.log(table_ / table_.sum(axis=0))[declared]
    own, host = np.array([softmax(w) for w in evidence]), np.array([u[7:11] for _, u, _ in pages])
    smooth = lambda sums, prior: (sums + 5 * prior) / (sums.sum() + 5)
    overall = (own.sum(axis=0) + 1) / (own.sum() + 3)
    got = {r.row.page_id: (r.lang, r.probability) for r in language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), known).collect()}
    for i, mine in enumerate(own):
        suffix = own[[h[-1] == host[i][-1] for h in host]].sum(axis=0)
        p = softmax(evidence[i] + np.log(smooth(np.maximum(own[host == host[i]].sum(axis=0) - mine, 0), smooth(suffix, overall))))
        assert got[i] == (known.names[p.argmax()], pytest.approx(p.max()))
