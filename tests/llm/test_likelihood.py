from __future__ import annotations

from collections import Counter
from math import exp, log, log10
from time import monotonic

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import likelihood
from quarry.llm.vocabulary import default_model, read_vocabulary
from tests.llm.brute import lower, random_texts, table, words


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(default_model())


@pytest.fixture(scope="module")
def pieces(vocabulary):
    return likelihood.first_pieces(vocabulary)


def cuts(text):
    """All ways to cut a text into parts."""
    for n in range(1, len(text)):
        for rest in cuts(text[n:]):
            yield [text[:n], *rest]
    yield [text]


MADE = [b"the", b"a", "é".encode(), b"", b"thing", "日本x".encode(), b"abcabc", b"\xff\x00"]


def test_spelling_sums_all_ways_to_cut(pieces):
    weights = dict(zip(pieces.texts, pieces.weights.tolist()))
    for word, got in zip(MADE, likelihood.spell(MADE, pieces)):
        total = sum(exp(sum(weights[p] for p in c)) for c in cuts(b" " + word) if all(p in weights for p in c))
        assert got == pytest.approx(log(total) + pieces.end)


def test_expected_counts_weigh_all_ways_to_cut(pieces):
    weights = dict(zip(pieces.texts, pieces.weights.tolist()))
    want = Counter()
    for word in MADE:
        ways = [(exp(sum(weights[p] for p in c)), c) for c in cuts(b" " + word) if all(p in weights for p in c)]
        for share, c in ways:
            for p in c:
                want[p] += share / sum(s for s, _ in ways)
    got = likelihood.expected_counts(MADE, pieces)
    assert np.allclose(got, [want[t] for t in pieces.texts])


def test_long_words_are_cut_like_short_ones(pieces, monkeypatch):
    word = "abcabc thing 日本 ".replace(" ", "") * 30
    want = likelihood.spell([word.encode()], pieces), likelihood.expected_counts([word.encode()], pieces)
    monkeypatch.setattr(likelihood, "LONG", 100)
    monkeypatch.setattr(likelihood, "CELLS", 333)
    assert np.allclose(likelihood.spell([word.encode()], pieces), want[0])
    assert np.allclose(likelihood.expected_counts([word.encode()], pieces), want[1])


def test_a_word_of_a_megabyte_takes_seconds(pieces):
    begun = monotonic()
    assert np.isfinite(likelihood.spell([b"ab1/" * 250_000, b"c"], pieces)).all()
    assert monotonic() - begun < 30


@pytest.mark.parametrize("frequent", [5, 1000])
def test_scores_match_their_definition(spark, vocabulary, pieces, frequent):
    texts = [*enumerate([*random_texts(5, 60), "", None, "new WORDS only", "Te te tE " * 30, "once-seen wörd"]), (7, "twice"), (7, "twice"), (None, "w1")]
    got = likelihood.document_scores(table(spark, texts), F.col("doc_id") % 7 != 2, vocabulary, frequent=frequent)
    learned = Counter(w for i, t in texts if i is not None and i % 7 != 2 for w in [*words(lower(t)), None])
    total, distinct = sum(learned.values()), len(learned)
    bytes_of = lambda w: b"\n" if w is None else w.encode()
    weighed = pieces.with_counts(likelihood.expected_counts([*map(bytes_of, learned)], pieces), distinct)
    once, twice = (sum(n == k for n in learned.values()) for k in (1, 2))
    discount = (once + 1) / (once + 2 * twice + 2)

    def word_score(w):
        """By summing over all ways to cut the word."""
        by_piece, word = dict(zip(weighed.texts, weighed.weights.tolist())), b" " + bytes_of(w)
        ways = [1.0] + [0.0] * len(word)
        for end in range(1, len(word) + 1):
            ways[end] = sum(ways[start] * exp(by_piece[word[start:end]]) for start in range(end) if word[start:end] in by_piece)
        return log10(max(learned[w] - discount, 0) / total + discount * distinct / total * ways[-1] * exp(weighed.end))

    want = []
    for i, t in texts:
        tokens = [*words(lower(t)), None]
        base = sum(log10((learned[w] + 1) / (total + distinct + 1)) for w in tokens)
        want.append((-1 if i is None else i, len(tokens), sum(learned[w] > 0 for w in tokens), total, base, sum(map(word_score, tokens))))
    rows = sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got.collect())
    assert np.allclose(rows, sorted(want))


def test_probabilities_of_all_short_texts_sum_to_at_most_one(spark, vocabulary):
    """Scores are true log-probabilities: those of different word sequences can't add up to more than one."""
    texts = [*enumerate(["a b", "a a b", "b"] * 5), *((1000 + 7 * i, t) for i, t in enumerate(
        ["", "a", "b", "c", *(f"{x} {y}" for x in "abc" for y in "abc")]))]
    learns = F.col("doc_id") < 1000
    scored = likelihood.document_scores(table(spark, texts), learns, vocabulary).filter(~learns)
    total = sum(10 ** r.score for r in scored.collect())
    assert 0.05 < total <= 1


def test_nothing_to_learn_from(spark, vocabulary):
    scored = likelihood.document_scores(table(spark, [(1, "some text"), (2, None)]), F.lit(False), vocabulary).collect()
    assert all(np.isfinite(r.score) and r.base_score == 0 and r.n_known == 0 for r in scored) and len(scored) == 2
    assert likelihood.document_scores(table(spark, []), F.lit(True), vocabulary).count() == 0


def test_long_unseen_word_costs_its_spelling(spark, vocabulary, pieces):
    """Also where its probability is too small for a float."""
    words = ["語" * 500, "zq" * 500]  # made up for the test
    rows = likelihood.document_scores(table(spark, [*enumerate(words), (9, "")]), F.lit(False), vocabulary).collect()
    scores = {r.doc_id: r.score for r in rows}
    for i, spelled in enumerate(likelihood.spell([w.encode() for w in words], pieces)):
        assert spelled < -1_000 and scores[i] - scores[9] == pytest.approx(spelled / log(10))


def test_pieces_learn_from_every_word(spark, pieces):
    made = [b"thing", b"house"]
    words = spark.createDataFrame([(bytearray(w),) for w in made], "word binary")
    want = pieces.with_counts(likelihood.expected_counts(made, pieces), len(made))
    assert np.allclose(likelihood.learn_pieces(words, pieces).weights, want.weights)
    assert likelihood.learn_pieces(words.limit(0), pieces) is pieces
