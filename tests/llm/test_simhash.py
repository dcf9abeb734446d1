from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import simhash
from tests.llm.brute import groups, lower, random_texts, table, words


def plain_fingerprint(text, width=4):
    w = words(lower(text))
    shingles = [" ".join(w[i:i + width]) for i in range(max(len(w) - width, 0) + 1)] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))


ODD_TEXTS = ["", None, " \t\n", "one", "One", "a b c", "a b c d", "é ß\x0b日本 x y", "a b c d e", "x " * 70_000]


def test_fingerprint_matches_its_definition():
    for text in [*ODD_TEXTS[:-1], "spam egg " * 50, *random_texts(1, 20)]:
        assert simhash.fingerprint((text or "").encode(), 4) % 2**64 == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    texts = [*enumerate([*random_texts(2, 120, 200), *ODD_TEXTS]), (3, "a repeated id"), (3, "a repeated id"), (None, "one")]
    prints = {t: plain_fingerprint(t) for _, t in texts}
    component = groups(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 4)
    smallest = {}
    for i, t in texts:
        if i is not None:
            g = component[prints[t]]
            smallest[g] = min(i, smallest.get(g, i))
    got = simhash.near_duplicate_groups(table(spark, texts).withColumn("fingerprint", F.lit("another column"))).collect()
    want = [(i, prints[t], smallest[component[prints[t]]]) for i, t in texts]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.fingerprint % 2**64, r.component_id)) for r in got)


@pytest.mark.parametrize(("distance", "parts", "crowd"), [(4, None, 2000), (4, 2, 2000), (4, 3, 3), (3, 4, 2), (1, 2, 1), (0, 2, 9)])
def test_links_connect_all_close_fingerprints(spark, distance, parts, crowd):
    rng = random.Random(distance)
    made = [rng.getrandbits(64) for _ in range(25)]
    for _ in range(100):
        made.append(rng.choice(made) ^ sum(1 << b for b in {rng.randrange(64) for _ in range(rng.randint(1, distance + 1))}))
    made = sorted({x - 2**64 if x >= 2**63 else x for x in made})
    close = lambda a, b: (a % 2**64 ^ b % 2**64).bit_count() <= distance
    prints = spark.createDataFrame([(x, x) for x in made], "id bigint, fingerprint bigint")
    links = {(r.a, r.b) for r in simhash.link_fingerprints(prints, distance, parts, crowd).collect()}
    assert all(close(a, b) for a, b in links)
    both = links | {(b, a) for a, b in links}
    assert groups(made, lambda a, b: (a, b) in both) == groups(made, close)


@pytest.mark.parametrize("distance", [3, 4])
def test_points_around_fingerprints_are_never_broadcast(spark, distance):
    links = simhash.link_through_points(spark.createDataFrame([(i, i) for i in range(4)], "a bigint, f bigint"), distance)
    assert {(r.a, r.b) for r in links.collect()} >= {(1, 0), (2, 0), (3, 0)}
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_thresholds_cover_the_distance_at_least_cost():
    cost, chosen = simhash.choose_thresholds([1e9, 10, 10, 10], [16] * 4, 1000, 4)
    assert sum(t + 1 for t in chosen) == 5 and chosen[0] == -1 and cost > 0


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(300))
    texts = [(5, long), (2, long.replace("w150", "other")), (9, "short text"), (9, "unlike the one before"), (1, None), (4, "")]
    kept = simhash.drop_near_duplicates(table(spark, texts))
    assert kept.columns == table(spark, []).columns
    assert sorted((r.doc_id, (r.text or "")[:5]) for r in kept.collect()) == [(1, ""), (2, "w0 w1"), (9, "short"), (9, "unlik")]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(table(spark, [])).count() == 0
    assert simhash.drop_near_duplicates(table(spark, [])).count() == 0
