from __future__ import annotations

import random

import pytest

from quarry.llm import substrings
from tests.llm.brute import random_texts, table, words

LAST = 2**63


def plain_removal(texts, size):
    first = {}
    for i, t in texts:
        w = words(t)
        for k in range(len(w) - size + 1):
            key = tuple(w[k:k + size])
            first[key] = min(first.get(key, LAST), LAST - 1 if i is None else i)
    out = []
    for i, t in texts:
        w = words(t)
        gone = {j for k in range(len(w) - size + 1) for j in range(k, k + size)
                if first[tuple(w[k:k + size])] < (LAST - 1 if i is None else i)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(map(str, out))


@pytest.mark.parametrize(("size", "anchor"), [(6, 3), (5, 5), (1, 1), (50, 20)])
def test_matches_plain_removal(spark, size, anchor):
    rng = random.Random(size)
    made = random_texts(size, 60, 4 * size + 5, 9)
    shared = " ".join(f"s{i}" for i in range(3 * size))
    made += [f"{made[rng.randrange(40)]}\n{shared}\t {rng.choice(made)}" for _ in range(12)]
    made += ["", None, " \n", "only", "x " * 400, "y x " * 150 + "x " * 90, shared, shared.upper(), f"é {shared}\x0b日本"]
    ids = list(range(len(made)))
    rng.shuffle(ids)
    texts = [*zip(ids, made), (ids[3], made[4]), (ids[3], made[3]), (None, shared), (None, shared)]
    got = substrings.remove_repeats(table(spark, texts), size=size, anchor=anchor)
    assert sorted(str((r.row.doc_id, r.n_words, r.n_removed, r.kept)) for r in got.collect()) == plain_removal(texts, size)


def test_empty_table(spark):
    assert substrings.remove_repeats(table(spark, [])).count() == 0


def test_equal_runs_have_equal_hashes_wherever_they_stand():
    made = [str(random.Random(i).random()).encode() for i in range(300)]
    whole = substrings.hash_runs(substrings.hash_words(made), 7)
    part = substrings.hash_runs(substrings.hash_words(made[100:140]), 7)
    assert (whole[100:134] == part).all() and len(set(whole.tolist())) == 294


def test_words_other_than_those_at_the_source_stay():
    ranges = [{"start": 0, "stop": 3, "proof": substrings.digest_words([b"z", b"a", b"b", b"c"], 1, 4)}]
    assert substrings.cut_words(b"a b c d", ranges) == (4, 3, b"d")
    assert substrings.cut_words(b"a b x d", ranges) == (4, 0, b"a b x d")


def test_sources_are_read_at_their_coordinates(spark):
    texts = spark.createDataFrame([(1, 10, "a b c d"), (1, 10, "a b c d"), (2, 20, "e f")], "doc bigint, digest bigint, text string")
    spans = spark.createDataFrame([(1, 10, 1, 3), (1, 10, 1, 3), (1, 10, 0, 4), (2, 20, 0, 1)],
                                  ", ".join(f"{c} bigint" for c in substrings.SOURCE))
    got = {(r.source_doc, r.source_start, r.source_stop): bytes(r.proof) for r in substrings.digest_sources(texts, spans).collect()}
    digest = lambda text: substrings.digest_words(text.split(), 0, 9)
    assert got == {(1, 1, 3): digest(b"b c"), (1, 0, 4): digest(b"a b c d"), (2, 0, 1): digest(b"e")}
