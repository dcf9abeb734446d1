"""The command-line entry runs the lake jobs with paths and run dates as arguments."""

from __future__ import annotations

import os

import pytest

from quarry.__main__ import main
from quarry.plans import media, star, zones
from tests.test_zones import _catalog_line, _write_catalog_files


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "land-raw-catalog" in capsys.readouterr().out


def test_raw_then_trusted_then_merge(spark, scratch, odd):
    src = os.path.join(scratch, "local")
    _write_catalog_files(src, {"movies.csv": [_catalog_line("a", "movies.csv", "Keep", genres="Drama"),
                                              _catalog_line("b", "movies.csv", "Drop", genres="Action")],
                               "series.csv": [_catalog_line("c", "series.csv", "S", genres="Romance")]})
    raw = os.path.join(scratch, "raw")
    main(["land-raw-catalog", "--source", src, "--target", raw, "--run-date", "2024-03-01"], spark)
    movies_raw = os.path.join(raw, "layer=Raw", "origin=Local", "file_format=CSV", "dataset=Movies",
                              "ingest_date=2024-03-01")
    trusted = os.path.join(scratch, "trusted")
    main(["trusted-movies", "--source", movies_raw, "--target", trusted], spark)
    assert [r.title_ref for r in spark.read.parquet(trusted).collect()] == ["a"]
    table = os.path.join(scratch, "sales_table")
    main(["merge-sales", "--source", f"{odd}/sale_records.parquet", "--target", table], spark)
    merged = zones.current_sales(spark, table)
    assert merged.count() == merged.select("sale_id").distinct().count()


def test_media_lake_from_landing_to_star(spark, scratch, odd):
    lines = {"movies.csv": [_catalog_line("a", "movies.csv", "Keep", genres="Drama")],
             "series.csv": [_catalog_line("c", "series.csv", "S", genres="Romance")]}
    src, lake, day = os.path.join(scratch, "local"), os.path.join(scratch, "lake"), "2024-03-01"
    _write_catalog_files(src, lines)
    titles = f"{odd}/api_titles.parquet"
    for _ in range(2):
        main(["media-lake", "--source", titles, "--catalog", src, "--target", lake, "--run-date", day], spark)
    api, catalog = spark.read.parquet(titles), spark.read.parquet(f"{lake}/trusted/catalog_movies")
    shows = star.shows_from_titles(api, catalog)
    for name in ("dim_show", "dim_actor", "fact_ratings"):
        got, want = spark.read.parquet(f"{lake}/refined/{name}"), getattr(star, name)(shows)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).isEmpty()
    with pytest.raises(ValueError, match="media_type"):
        main(["trusted-api-snapshot", "--source", zones.dated_path(lake, "Raw", "TMDB", "JSON", "Movies", run_date=day),
              "--target", os.path.join(scratch, "snapshot"), "--run-date", day], spark)


def test_results_find_their_own_details_and_credits(spark):
    pages = spark.createDataFrame([("movie", 1, [(0, 7), (1, 7), (2, 8)]), ("tv", 1, [(0, 7)]), ("tv", 2, [])],
                                  "media_type string, page int, results array<struct<position:int,id:bigint>>")
    details = spark.createDataFrame(
        [("movie", 7, "Film", None, "1980", None), ("tv", 7, None, "Series", None, "1990")],
        "media_type string, id bigint, title string, name string, release_date string, first_air_date string") \
        .selectExpr("*", "'pt' original_language", "'' overview", "1D popularity", "2D vote_average", "3L vote_count", "4L runtime")
    credits = spark.createDataFrame([("movie", 7, [("Second", 2), ("First", 1)])],
                                    "media_type string, id bigint, cast array<struct<name:string,credit_order:int>>")
    got = media.enriched_results(pages, details, credits).collect()
    assert sorted((r.media_type, r.page, r.position, r.id, r.title, r.release_date, r.main_actor) for r in got
                  if r.title) == [("movie", 1, 0, 7, "Film", "1980", "First"), ("movie", 1, 1, 7, "Film", "1980", "First"),
                                  ("tv", 1, 0, 7, "Series", "1990", "N/A")]
    assert [(r.id, r.main_actor) for r in got if not r.title] == [(8, "N/A")]
