"""Streaming jobs: files arrive in several batches with a stop and restart in between."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from quarry.operators.sets import newest_per_key
from quarry.plans import media, sales, zones
from quarry.sources.lake import merge_newest
from quarry.streaming import jobs
from tests.oracle import normalized

TITLE_SCHEMA = ("media_type string, page int, position int, id bigint, title string, fetched_at timestamp_ntz")
SALE_SCHEMA = ("sale_id bigint, seller_id bigint, quantity int, unit_price decimal(18,2), status string, "
               "sold_on date, loaded_at timestamp_ntz")


def _arrive(spark, rows, schema, inbox, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(inbox, name))


def test_titles_upsert_survives_restart_and_late_rows(spark, scratch):
    t = dt.datetime
    newer = [("movie", 1, 0, 7, "new", t(2024, 1, 5)), ("tv", 1, 1, 7, "series", t(2024, 1, 1))]
    older = [("movie", 2, 0, 7, "old", t(2024, 1, 1)), ("movie", 2, 1, 8, "only", t(2024, 1, 2))]
    same_time = [("movie", 3, 0, 8, "tie-later-page", t(2024, 1, 2))]
    source, table, ckpt = (os.path.join(scratch, p) for p in ("src", "table", "ckpt"))
    _arrive(spark, newer, TITLE_SCHEMA, source, "a")
    jobs.run_titles_upsert(spark, f"{source}/*", TITLE_SCHEMA, table, ckpt)
    _arrive(spark, older, TITLE_SCHEMA, source, "b")
    _arrive(spark, same_time, TITLE_SCHEMA, source, "c")
    jobs.run_titles_upsert(spark, f"{source}/*", TITLE_SCHEMA, table, ckpt, max_files=1)
    jobs.run_titles_upsert(spark, f"{source}/*", TITLE_SCHEMA, table, ckpt)
    got = sorted((r.media_type, r.id, r.title) for r in zones.latest_titles(spark, table).collect())
    assert got == [("movie", 7, "new"), ("movie", 8, "only"), ("tv", 7, "series")]
    everything = spark.createDataFrame(newer + older + same_time, TITLE_SCHEMA)
    want = newest_per_key(everything, ["media_type", "id"], media.newest_first())
    assert sorted((r.media_type, r.id, r.title) for r in want.collect()) == got


def test_seller_revenue_counts_each_row_once(spark, scratch):
    d, t = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)
    batch1 = [(1, 10, 2, Decimal("1.50"), "Concluído", d, t), (1, 10, 2, Decimal("1.50"), "Concluído", d, t),
              (2, 11, 1, None, "Concluído", d, t), (3, 10, 9, Decimal("9.00"), "Cancelado", d, t)]
    batch2 = [(4, 10, 1, Decimal("0.25"), "Concluído", d, t), (5, 12, 1, Decimal("1.00"), "concluido", d, t)]
    source, table, ckpt = (os.path.join(scratch, p) for p in ("src", "table", "ckpt"))
    _arrive(spark, batch1, SALE_SCHEMA, source, "a")
    jobs.run_seller_revenue(spark, f"{source}/*", SALE_SCHEMA, table, ckpt)
    jobs.run_seller_revenue(spark, f"{source}/*", SALE_SCHEMA, table, ckpt)
    _arrive(spark, batch2, SALE_SCHEMA, source, "b")
    got = jobs.run_seller_revenue(spark, f"{source}/*", SALE_SCHEMA, table, ckpt)
    want = sales.completed(spark.createDataFrame(batch1 + batch2, SALE_SCHEMA)).groupBy("seller_id") \
        .agg(sales._exact_sum(sales._amount()).alias("revenue"), jobs.F.count(jobs.F.lit(1)).alias("n_rows"))
    assert normalized(got.collect()) == normalized(want.collect())
    assert {r.seller_id: r.revenue for r in got.collect()} == {10: Decimal("6.25"), 11: Decimal("0.00")}


def test_daily_units_do_not_depend_on_arrival_order(spark, scratch):
    d = dt.date(2024, 1, 10)
    rows = [(1, 1, 5, Decimal("1"), "Concluído", d, dt.datetime(2024, 1, 10, 9)),
            (2, 1, 7, Decimal("1"), "Concluído", d, dt.datetime(2024, 1, 12, 23, 59)),
            (3, 1, 4, Decimal("1"), "Concluído", d, dt.datetime(2024, 1, 13, 0, 0)),
            (4, 1, 1, Decimal("1"), "Cancelado", d, dt.datetime(2024, 1, 10, 9)),
            (5, 1, 2, Decimal("1"), "Concluído", dt.date(2024, 1, 20), dt.datetime(2024, 1, 20, 10))]
    results = []
    for name, order in (("fwd", rows), ("rev", rows[::-1])):
        source, out, ckpt = (os.path.join(scratch, name, p) for p in ("src", "out", "ckpt"))
        for i, row in enumerate(order):
            _arrive(spark, [row], SALE_SCHEMA, source, f"f{i}")
            if i == 2:
                jobs.run_daily_units(spark, f"{source}/*", SALE_SCHEMA, out, ckpt)
        jobs.run_daily_units(spark, f"{source}/*", SALE_SCHEMA, out, ckpt, max_files=1)
        daily = jobs.daily_units(spark, out).collect()
        results.append(sorted((str(r.sold_on), r.units, r.n_on_time, r.n_late, r.closed) for r in daily))
        assert jobs.late_rows(spark, out).count() == 1
        closed = jobs.closed_days(spark, out).collect()
        assert [str(r.sold_on) for r in closed] == ["2024-01-10"]
    assert results[0] == results[1] == [("2024-01-10", 12, 2, 1, True), ("2024-01-20", 2, 1, 0, False)]


def test_a_batch_adds_only_its_own_sums_and_new_checkpoints_are_refused(spark, scratch):
    source, table, ckpt = (os.path.join(scratch, p) for p in ("src", "table", "ckpt"))
    for i in range(3):
        _arrive(spark, [(i, i % 2, 1, Decimal("1"), "Concluído", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1))],
                SALE_SCHEMA, source, f"f{i}")
    totals = jobs.run_seller_revenue(spark, f"{source}/*", SALE_SCHEMA, table, ckpt, max_files=1)
    assert {r.seller_id: r.n_rows for r in totals.collect()} == {0: 2, 1: 1}
    assert [spark.read.parquet(f"{table}/batch={i}").count() for i in range(3)] == [1, 1, 1]
    with pytest.raises(ValueError, match="another checkpoint"):
        jobs.run_seller_revenue(spark, f"{source}/*", SALE_SCHEMA, table, f"{ckpt}-new")


def test_titles_stream_adds_to_earlier_merges(spark, scratch):
    source, table = (os.path.join(scratch, p) for p in ("src", "table"))
    row = lambda i, title, day: ("movie", 1, 0, i, title, dt.datetime(2024, 1, day))
    for i in range(3):
        merge_newest(spark.createDataFrame([row(i, "batch", 2)], TITLE_SCHEMA), table, media.TITLE_KEY, media.newest_first())
    _arrive(spark, [row(0, "older", 1), row(1, "newer", 3), row(9, "added", 1)], TITLE_SCHEMA, source, "a")
    for checkpoint in ("first", "second"):
        got = jobs.run_titles_upsert(spark, f"{source}/*", TITLE_SCHEMA, table, os.path.join(scratch, checkpoint))
        assert {r.id: r.title for r in got.collect()} == {0: "batch", 1: "newer", 2: "batch", 9: "added"}


def test_closed_days_are_emitted_again_when_they_change(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, p) for p in ("src", "out", "ckpt"))
    first, unseen = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    sale = lambda i, n, day, loaded, status="Concluído": (i, 1, n, Decimal("1"), status, day, loaded)
    arrivals = [[sale(1, 5, first, dt.datetime(2024, 1, 1))], [sale(2, 1, first, dt.datetime(2024, 1, 9), "Cancelado")],
                [sale(3, 7, first, dt.datetime(2024, 1, 2)), sale(4, 2, unseen, dt.datetime(2024, 1, 2))]]
    seen = []
    for i, rows in enumerate(arrivals):
        _arrive(spark, rows, SALE_SCHEMA, source, f"f{i}")
        jobs.run_daily_units(spark, f"{source}/*", SALE_SCHEMA, out, ckpt)
        seen.append({r.sold_on: r.units for r in jobs.closed_days(spark, out).collect()})
    assert seen == [{}, {first: 5}, {first: 12, unseen: 2}]
