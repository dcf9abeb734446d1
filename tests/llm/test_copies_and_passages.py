from __future__ import annotations

import pickle
import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from quarry.llm import decontaminate, exact_dedup
from tests.llm.brute import lower, random_texts, table

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def test_copies_match_plain_grouping_and_later_loads_find_the_index(spark, scratch):
    texts = [*enumerate([*random_texts(1, 60, 3, 4), "", None, "ÉA", "éa", "Éa"]), (4, "twice"), (4, "twice"), (None, "w1")]
    groups = defaultdict(list)
    for i, t in texts:
        groups[lower(t)].append(i)
    want = [(i, max((x for x in groups[lower(t)] if x is not None), default=None), len(groups[lower(t)]),
             sha256(lower(t).encode()).hexdigest()) for i, t in texts]
    index = exact_dedup.open_index(spark, f"{scratch}/index", buckets=3)
    got = exact_dedup.add_documents(table(spark, texts), index).collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)

    later = exact_dedup.drop_exact_copies(table(spark, [(900, "TWICE"), (901, "new"), (902, "New")]), index).collect()
    assert [(r.doc_id, r.text) for r in later] == [(902, "New")]
    assert exact_dedup.add_documents(table(spark, []), index).count() == 0


def test_an_index_opened_again_finds_every_copy(spark, scratch):
    texts = random_texts(9, 150, 4)
    first = exact_dedup.open_index(spark, f"{scratch}/index", buckets=5)
    kept = exact_dedup.drop_exact_copies(table(spark, enumerate(texts)), first).count()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = exact_dedup.open_index(spark, f"{scratch}/index")
        assert exact_dedup.drop_exact_copies(table(spark, enumerate(texts, 1_000)), again).count() == 0
        assert spark.table(again).count() == kept == len(set(texts))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    with pytest.raises(ValueError, match="5 buckets"):
        exact_dedup.open_index(spark, f"{scratch}/index", buckets=4)


def test_passages_match_plain_search_in_one_block_and_in_many(spark):
    rng = random.Random(3)
    items = [*enumerate(random_texts(5, 15, 20, 12)), (50, "Two WORDS"), (51, ""), (52, None), (53, "...")]
    made = random_texts(6, 40, 30, 12)
    texts = [*enumerate([*(f"{m}, {rng.choice(items[:15])[1]}! {m}" for m in made), *made, "", None, "two-words é", "two"])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    words = lambda t: WORD.findall(lower(t))
    want = []
    for i, t in texts:
        w, hit, found = words(t), set(), set()
        for item, passage in items:
            p = words(passage)
            size = min(6, len(p))
            windows = {tuple(p[k:k + size]) for k in range(len(p) - size + 1)} if p else set()
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(str(item))
        want.append((i, len(w), len(hit), sorted(found)))
    for at_once in (2_000_000, 60):
        got = decontaminate.find_test_passages(table(spark, texts), benchmark, width=6, words_at_once=at_once).collect()
        assert sorted((r.row.doc_id, r.n_words, sum(h.stop - h.start for h in r.hits), r["items"]) for r in got) == want
    assert decontaminate.find_test_passages(table(spark, texts), benchmark.limit(0)).filter("size(hits) > 0").count() == 0


def test_long_test_texts_are_cut_without_losing_a_window():
    text = " ".join(f"w{i}" for i in range(23))
    for most in (3, 5, 22, 100):
        passages = [p.decode().split() for p in decontaminate.cut_long(text.encode(), 3, most)]
        windows = [tuple(p[i:i + 3]) for p in passages for i in range(len(p) - 2)]
        assert windows == [(f"w{i}", f"w{i + 1}", f"w{i + 2}") for i in range(21)] and max(map(len, passages)) <= most
    assert decontaminate.cut_long(b"two words", 3, 9) == [b"two words"]


def test_two_million_test_words_stay_small():
    rng = random.Random(4)
    words = [f"word{i}" for i in range(200_000)]
    items = [(str(i), " ".join(rng.choices(words, k=2_000)).encode()) for i in range(1_000)]
    assert len(pickle.dumps(decontaminate.TestWindows(items, 10), protocol=5)) < 100_000_000
