"""Lake zone jobs: round trips, reruns of one date, batch files and upserts, on rows built here."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.plans import admissions, names, zones
from quarry.plans.catalog import CATALOG_COLUMNS
from quarry.sources import files, lake
from quarry.sources.files import read_json_arrays, write_json_arrays
from quarry.sources.lake import merge_newest, read_newest


def _catalog_line(ref, source, title, year="1985", genres="Drama", runtime="90"):
    values = [ref, source, title, title, year, "\\N", runtime, genres, "6.1", "10", "F", "\\N", "Artist " + ref,
              "1950", "\\N", "actor", "tt1,tt2"]
    return "|".join(values)


def _write_catalog_files(folder, rows_by_file):
    os.makedirs(folder, exist_ok=True)
    for file_name, lines in rows_by_file.items():
        with open(os.path.join(folder, file_name), "w", encoding="utf-8") as fh:
            fh.write("|".join(CATALOG_COLUMNS) + "\n")
            fh.write("\n".join(lines) + "\n")


def test_land_raw_zone_round_trip_and_rerun(spark, scratch):
    src1 = os.path.join(scratch, "day1")
    _write_catalog_files(src1, {
        "movies.csv": [_catalog_line("tt01", "movies.csv", " Spaced Title "),
                       _catalog_line("tt01", "movies.csv", " Spaced Title "),
                       _catalog_line("tt02", "movies.csv", "Ação, \"quoted\"", runtime="\\N")],
        "series.csv": [_catalog_line("tt03", "series.csv", "Série")]})
    root = os.path.join(scratch, "lake")
    day1 = zones.land_raw_catalog_job(spark, src1, root, "2024-01-01").collect()
    assert len(day1) == 4
    titles = sorted(r.primary_title for r in day1)
    assert titles == sorted([" Spaced Title ", " Spaced Title ", "Ação, \"quoted\"", "Série"])
    assert {r.dataset for r in day1} == {"Movies", "Series"}
    assert all(r.layer == "Raw" and r.origin == "Local" and r.file_format == "CSV" for r in day1)
    assert any(r.runtime_minutes == "\\N" for r in day1)
    src2 = os.path.join(scratch, "day2")
    _write_catalog_files(src2, {"movies.csv": [_catalog_line("tt09", "movies.csv", "Other")]})
    zones.land_raw_catalog_job(spark, src2, root, "2024-01-02")
    zones.land_raw_catalog_job(spark, src2, root, "2024-01-02")
    again = zones.land_raw_catalog_job(spark, src1, root, "2024-01-01").collect()
    assert len(again) == 4
    day2 = zones.land_raw_catalog_job(spark, src2, root, "2024-01-02").collect()
    assert [r.title_ref for r in day2] == ["tt09"]


def test_trusted_catalog_job_reads_pipe_csv(spark, scratch):
    src = os.path.join(scratch, "raw")
    _write_catalog_files(src, {"movies.csv": [
        _catalog_line("a", "movies.csv", "Keep", year="1980", genres="Comedy,Drama"),
        _catalog_line("b", "movies.csv", "Drop melodrama", year="1985", genres="Melodrama"),
        _catalog_line("c", "movies.csv", "Drop year", year="n/a", genres="Drama"),
        _catalog_line("d", "movies.csv", "Drop lower", year="1990", genres="drama"),
        _catalog_line("e", "movies.csv", "Keep too", year="1990", genres="Romance"),
        _catalog_line("f", "movies.csv", "Drop late", year="1991", genres="Romance")]})
    rows = zones.trusted_catalog_job(spark, src, os.path.join(scratch, "trusted"), "Movies").collect()
    assert sorted(r.title_ref for r in rows) == ["a", "e"]


def test_json_batches_are_exact_in_any_partitioning(spark, scratch):
    base = spark.range(250).select(
        (F.floor(F.col("id") / 20) + 1).cast("int").alias("page"), (F.col("id") % 20).cast("int").alias("position"),
        F.when(F.col("id") == 3, F.lit(None)).otherwise(F.concat(F.lit("Ação "), F.col("id"))).alias("title"))
    for parts in (1, 4, 7):
        records = base.repartition(parts).withColumn("batch", F.floor(
            ((F.col("page") - 1) * 20 + F.col("position")) / 100).cast("int"))
        path = os.path.join(scratch, f"json{parts}")
        write_json_arrays(records, path, "batch", ["page", "position"])
        files = sorted(glob.glob(os.path.join(path, "batch=*", "part-*")))
        files = [f for f in files if os.path.getsize(f) > 0]
        sizes = sorted(len(json.load(open(f, encoding="utf-8"))) for f in files)
        assert sizes == [50, 100, 100]
        text = "".join(open(f, encoding="utf-8").read() for f in files)
        assert "Ação" in text and '"title":null' in text
        back = read_json_arrays(spark, path, "page int, position int, title string, batch int")
        assert back.count() == 250


def test_snapshot_rerun_replaces_only_its_day(spark, scratch):
    from quarry.sources.lake import read_dated_snapshot, write_dated_snapshot
    root = os.path.join(scratch, "snap")
    day1 = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    day2 = spark.createDataFrame([(3, "c")], "id bigint, v string")
    write_dated_snapshot(day1, root, "2024-01-01")
    write_dated_snapshot(day2, root, "2024-01-02")
    write_dated_snapshot(day2, root, "2024-01-02")
    all_rows = read_dated_snapshot(spark, root).collect()
    assert sorted((r.id, str(r.ingest_date)) for r in all_rows) == \
        [(1, "2024-01-01"), (2, "2024-01-01"), (3, "2024-01-02")]
    assert read_dated_snapshot(spark, root, "2024-01-01").count() == 2


def test_upsert_is_order_independent_and_idempotent(spark, scratch):
    schema = "k bigint, v string, ts timestamp_ntz"
    t = dt.datetime
    rows = [(1, "old", t(2024, 1, 1)), (1, "new", t(2024, 1, 3)), (2, "only", t(2024, 1, 2)),
            (3, "late-old", t(2024, 1, 1)), (3, "newer", t(2024, 1, 5))]
    order = [F.col("ts").desc()]
    a, b = rows[:2] + rows[4:], rows[2:4]
    results = []
    for i, parts in enumerate(([a, b], [b, a], [rows], [rows, rows])):
        root = os.path.join(scratch, f"table{i}")
        for part in parts:
            merge_newest(spark.createDataFrame(part, schema), root, ["k"], order)
        results.append(sorted((r.k, r.v) for r in read_newest(spark, root, ["k"], order).collect()))
    assert all(r == [(1, "new"), (2, "only"), (3, "newer")] for r in results)


def test_commission_csv_quotes_and_nulls(spark, scratch):
    sales = spark.createDataFrame(
        [(1, 10, 2, Decimal("10.00"), "Concluído"), (2, 11, 1, Decimal("5.00"), "Concluído")],
        "sale_id bigint, seller_id bigint, quantity int, unit_price decimal(18,2), status string")
    # Seller names made up for the test, with a comma and a quote to exercise CSV quoting.
    sellers = spark.createDataFrame([(10, 'Silva, "Ana"', Decimal("1.00")), (11, "Bo", None)],
                                    "seller_id bigint, seller_name string, commission_pct decimal(5,2)")
    target = os.path.join(scratch, "report")
    rows = zones.sales_report_csv_export_job(spark, sales, sellers, target).collect()
    assert [tuple(r) for r in rows] == [("10", 'Silva, "Ana"', "20.00", "0.20"), ("11", "Bo", "5.00", None)]
    files = glob.glob(os.path.join(target, "part-*.csv"))
    assert len(files) == 1
    assert open(files[0], encoding="utf-8").readline().strip() == "seller_id,seller_name,revenue,commission"


def test_admissions_compare_numbers_not_text(spark, scratch):
    src = os.path.join(scratch, "adm")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as fh:
        fh.write("year,month,total\r\n2016,5,4\r\n2016,6,5\r\n2016,7,30\r\n2016,8,100\r\n2015,1,99\r\n")
    row = admissions.admissions_summary_job(spark, src, os.path.join(scratch, "out")).first()
    assert (row.total_rows, row.high_count) == (4, 1)
    none = admissions.admissions_summary_job(spark, src, os.path.join(scratch, "out2"), year=2000).first()
    assert (none.total_rows, none.high_count) == (0, 0)


def test_names_export_partitions_and_reads_back(spark, scratch):
    src = os.path.join(scratch, "names")
    os.makedirs(src)
    with open(os.path.join(src, "n.csv"), "w", encoding="utf-8") as fh:
        fh.write("given_name,sex,total,birth_year\nAna,F,5,2001\nana,F,3,2001\nJosé,M,,n/a\nZé,,2,\n")
    rows = names.names_export_job(spark, src, os.path.join(scratch, "export")).collect()
    got = sorted((r.given_name, r.total, r.sex, r.birth_year) for r in rows)
    assert got == sorted([("ANA", "5", "F", "2001"), ("ANA", "3", "F", "2001"), ("JOSÉ", None, "M", "n/a"),
                          ("ZÉ", "2", None, None)])


def test_batch_numbers_cross_page_blocks(spark):
    from quarry.plans.media import _batch_numbers
    rows = spark.range(0, 3000).select((F.col("id") % 600 + 1).cast("int").alias("page"),
                                       (F.floor(F.col("id") / 600)).cast("int").alias("position"))
    got = _batch_numbers(rows, size=7, pages_per_block=16).orderBy("page", "position").collect()
    assert [r.batch for r in got] == [i // 7 for i in range(3000)]


def test_csv_keeps_null_empty_text_and_line_breaks(spark, scratch):
    rows = [("a", None), ("b", ""), ("c", "two\nlines"), ("d", 'a "quote", \\N'), ("e", " spaces ")]
    files.write_csv(spark.createDataFrame(rows, "k string, v string"), f"{scratch}/exact", sep="|")
    back = files.read_csv(spark, f"{scratch}/exact", sep="|", line_breaks=True)
    assert sorted(map(tuple, back.collect())) == rows


def test_reruns_replace_all_earlier_output(spark, scratch):
    source, root = os.path.join(scratch, "src"), os.path.join(scratch, "raw")
    _write_catalog_files(source, {"movies.csv": [_catalog_line("tt01", "movies.csv", "A")],
                                  "series.csv": [_catalog_line("tt02", "series.csv", "B")]})
    zones.land_raw_catalog_job(spark, source, root, "2024-01-01")
    zones.land_raw_catalog_job(spark, source, root, "2024-01-02")
    only = os.path.join(scratch, "only-movies")
    _write_catalog_files(only, {"movies.csv": [_catalog_line("tt03", "movies.csv", "C")]})
    landed = zones.land_raw_catalog_job(spark, only, root, "2024-01-01")
    assert [r.title_ref for r in landed.collect()] == ["tt03"]
    assert lake.read_raw_zone(spark, root, CATALOG_COLUMNS).count() == 3

    records = lambda n: spark.createDataFrame([(i // 100, i) for i in range(n)], "batch int, id int")
    for n in (250, 120):
        files.write_json_arrays(records(n), f"{scratch}/batches", "batch", ["id"])
    assert files.read_json_arrays(spark, f"{scratch}/batches", "id int, batch int").count() == 120

    people = spark.createDataFrame([("Ana", "1", "F", "1990"), ("Rui", "1", "M", "1990")],
                                   "given_name string, total string, sex string, birth_year string")
    names.export_names(people, f"{scratch}/names")
    names.export_names(people.filter("sex = 'F'"), f"{scratch}/names")
    assert [r.given_name for r in names.read_names_export(spark, f"{scratch}/names").collect()] == ["ANA"]
