"""Column functions and DataFrame operators on rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.functions import has_any_word, lead_name, lenient_double, space_tokens, whole_number
from quarry.operators.graph import connected_components
from quarry.operators.joins import override_join
from quarry.operators.relational import best_row_per_key, collapse_rare, sample_by_hash, share_of_total
from quarry.operators.sets import first_of_copies, union_tagged
from quarry.plans import analysis, media, names


def test_whole_word_match(spark):
    df = spark.createDataFrame([("Drama",), ("Comedy,Romance",), ("Melodrama",), ("drama",), (None,),
                                ("Drama_x",), ("Sci-Fi,Drama",)], "g string")
    kept = [r.g for r in df.filter(has_any_word("g", ["Drama", "Romance"])).collect()]
    assert kept == ["Drama", "Comedy,Romance", "Sci-Fi,Drama"]


def test_lenient_parsing(spark):
    df = spark.createDataFrame([("1980",), ("n/a",), ("\\N",), ("",), (None,), (" 1990 ",)], "y string")
    assert [r.y for r in df.select(whole_number("y").alias("y")).collect()] == [1980, None, None, None, None, 1990]
    d = spark.createDataFrame([("4.1",), ("NaN",), ("Infinity",), ("x",)], "r string")
    assert [r.r for r in d.select(lenient_double("r").alias("r")).collect()] == [4.1, None, None, None]


def test_lead_name_and_empty_cast(spark):
    schema = "cast array<struct<name:string,character:string,credit_order:int>>"
    df = spark.createDataFrame([([("B", "x", 2), ("A", "y", 1)],), ([],), ([(None, "z", 0), ("C", "w", 1)],)],
                               schema)
    assert [r.lead for r in df.select(lead_name("cast").alias("lead")).collect()] == ["A", "N/A", None]


def test_space_tokens_keep_empty_tokens(spark):
    df = spark.createDataFrame([("a  A",), ("",), (None,), ("x\ny z.",)], "overview string")
    counts = {r.word: r.n for r in media.word_count(df).collect()}
    assert counts == {"a": 1, "A": 1, "": 2, "x": 1, "y": 1, "z.": 1}
    assert df.select(space_tokens("overview")).count() == 4


def test_best_row_per_key_breaks_ties(spark):
    df = spark.createDataFrame([(1, 5, 10), (1, 5, 9), (1, 4, 1), (2, None, 3), (2, 1, 4)], "k int, v int, t int")
    got = best_row_per_key(df, ["k"], [F.col("v").desc_nulls_last(), F.col("t").asc()]).collect()
    assert sorted((r.k, r.v, r.t) for r in got) == [(1, 5, 9), (2, 1, 4)]


def test_first_of_copies_keeps_smallest_line(spark):
    df = spark.createDataFrame([(3, "a", None), (1, "a", None), (2, "b", "x")], "line_no int, v string, w string")
    assert sorted((r.line_no, r.v) for r in first_of_copies(df, "line_no").collect()) == [(1, "a"), (2, "b")]


def test_collapse_rare_and_shares(spark):
    df = spark.createDataFrame([("A",)] * 984 + [("B",)] * 16 + [("C",)] * 17 + [(None,)] * 5, "c string")
    count = lambda rows: {r.c: r["count"] for r in rows.groupBy("c").count().collect()}
    assert count(collapse_rare(df, "c", 16, 1017)) == {"A": 984, "B": 16, "C": 17, None: 5}
    assert count(collapse_rare(df, "c", 17, 1017)) == {"A": 984, "Other": 16, "C": 17, None: 5}
    assert count(collapse_rare(df, "c", 17, 1017, total=F.lit(1022))) == {"A": 984, "Other": 33, None: 5}
    shares = share_of_total(df, "c", F.count(F.lit(1))).collect()
    assert abs(sum(r.share for r in shares) - 100.0) < 1e-9


def test_override_join_right_wins_even_when_null(spark):
    left = spark.createDataFrame([(1, "T1", 100), (2, "T2", 110), (3, None, 120)], "id int, title string, d int")
    right = spark.createDataFrame([("T1", None), ("T2", 95), ("T2", 97)], "t string, r int")
    got = sorted((r.id, r.runtime) for r in override_join(left, right, "title", "t", "d", "r", "runtime").collect())
    assert got == [(1, None), (2, 95), (2, 97), (3, 120)]


def test_union_tagged_fills_missing(spark):
    a = spark.createDataFrame([(1, 90)], "id int, runtime int")
    b = spark.createDataFrame([(1,)], "id int")
    rows = union_tagged({"Filme": a, "Serie": b}).collect()
    assert sorted((r.kind, r.id, r.runtime) for r in rows) == [("Filme", 1, 90), ("Serie", 1, None)]


def test_sample_by_hash_stable(spark):
    df = spark.range(100).withColumnRenamed("id", "line_no")
    one = [r.line_no for r in sample_by_hash(df.repartition(1), "line_no", 5, "42").collect()]
    three = [r.line_no for r in sample_by_hash(df.repartition(3), "line_no", 5, "42").collect()]
    assert one == three and len(set(one)) == 5
    assert sample_by_hash(df.limit(3), "line_no", 5, "42").count() == 3


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for m, g in edges:
        find(m)
        by_group.setdefault(g, []).append(m)
    for members in by_group.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comps = {}
    for m in parent:
        comps.setdefault(find(m), []).append(m)
    out = {}
    for members in comps.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(f"a{i:03d}", f"t{i}") for i in range(40)] + [(f"a{i + 1:03d}", f"t{i}") for i in range(39)]
    edges += [(f"b{rng.randrange(30):02d}", f"g{rng.randrange(12)}") for _ in range(60)]
    edges += [("solo", "alone"), ("Ábc", "t_u"), ("abc", "t_u")]
    df = spark.createDataFrame(edges, "artist string, title string")
    got = {r.member: (r.component, r.component_size)
           for r in connected_components(df, "artist", "title").collect()}
    assert got == _brute_components(edges)


def test_pearson_null_for_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "x double, y double")
    assert df.agg(analysis.pearson("x", "y").alias("c")).first().c is None
    df2 = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, None)], "x double, y double")
    assert abs(df2.agg(analysis.pearson("x", "y").alias("c")).first().c - 1.0) < 1e-12


def test_inflation_outside_index_is_null(spark):
    latest = spark.createDataFrame(
        [("movie", 1, "A", "1959-01-01", 10, 20, (7, "F")), ("movie", 2, "B", "2000-05-05", 0, 30, (7, "F")),
         ("movie", 3, "C", "", 5, 5, (7, "F"))],
        "media_type string, id bigint, title string, release_date string, budget bigint, revenue bigint, "
        "collection struct<id:bigint,name:string>")
    rows = {r.id: r for r in analysis.franchise_inflation_adjusted(latest).collect()}
    assert rows[1].real_budget is None and rows[3].real_revenue is None
    assert rows[2].budget is None and abs(rows[2].real_revenue - 30 * 420 / 300) < 1e-9


def test_names_case_variants_group(spark):
    df = spark.createDataFrame([("Ana", "F", "1", "2000"), ("ANA", "F", "2", "2000"), ("Bia", "F", "1", "1999"),
                                (" Ana", "F", "1", "2000"), ("Ana", "f", "9", "2000")],
                               "given_name string, sex string, total string, birth_year string")
    top = names.names_top_by_sex(df).collect()
    assert [(r.sex, r.given_name, r.birth_year, r.n) for r in top] == [("F", "ANA", 2000, 2)]
    reg = {(r.given_name, r.sex): r.registrations for r in names.names_total_registrations(df).collect()}
    assert reg[("ANA", "F")] == 13


def test_daily_lateness_rule(spark):
    from quarry.streaming.jobs import on_time
    day = dt.date(2024, 1, 10)
    df = spark.createDataFrame([(day, dt.datetime(2024, 1, 12, 23, 59)), (day, dt.datetime(2024, 1, 13, 0, 0))],
                               "sold_on date, loaded_at timestamp_ntz")
    assert [r.ok for r in df.select(on_time(2).alias("ok")).collect()] == [True, False]
