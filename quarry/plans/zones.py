"""Jobs that move data between lake zones. Each takes its paths and run date as arguments.

* ``land_raw_catalog_job``: local pipe-delimited catalog files into the raw zone.
* ``ingest_records_job``: stored API responses into dated JSON batches of 100.
* ``trusted_catalog_job``: raw catalog CSV into trusted Parquet, filtered.
* ``trusted_api_snapshot_job``: landed JSON batches into a dated Parquet snapshot.
* ``trusted_records_job``: landed movie or series records into a dated Parquet table.
* ``media_lake_job``: all zones for one day, with a report of how complete each table is.
* ``merge_latest_titles_job`` / ``merge_current_sales_job``: upserts keeping the newest row per key.
* ``sales_report_csv_export_job``: the commission report as one CSV file.
* ``register_lake_tables``: names for the zone directories, partitions discovered.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.common import session_timestamps
from quarry.plans.catalog import CATALOG_COLUMNS, MOVIES_FILE, SERIES_FILE, trusted_movies, trusted_series
from quarry.plans.media import TITLE_COLUMNS, TITLE_KEY, movie_records, newest_first, series_records
from quarry.plans.sales import seller_commissions
from quarry.plans.star import star_schema_job
from quarry.session import work_folder
from quarry.sources.files import read_csv, read_json_arrays, write_json_arrays, write_single_csv
from quarry.sources.lake import (as_date, land_raw_zone, merge_newest, read_dated_snapshot, read_newest,
                                 read_raw_zone, register_table, write_dated_snapshot)
from quarry.sources.tables import read_table

CATALOG_DATASETS = {MOVIES_FILE: "Movies", SERIES_FILE: "Series"}

API_TITLE_SCHEMA = (
    "media_type string, page int, position int, id bigint, title string, name string, release_date string, "
    "first_air_date string, original_language string, overview string, popularity double, vote_average double, "
    "vote_count bigint, runtime bigint, genre_ids array<bigint>, "
    "cast array<struct<name:string,character:string,credit_order:int>>, budget bigint, revenue bigint, "
    "collection struct<id:bigint,name:string>, fetched_at timestamp")

API_TITLE_COLUMNS = ["media_type", "page", "position", "id", "title", "name", "release_date", "first_air_date",
                     "original_language", "overview", "popularity", "vote_average", "vote_count", "runtime",
                     "genre_ids", "cast", "budget", "revenue", "collection", "fetched_at"]

MOVIE_RECORD_SCHEMA = ("page int, position int, id bigint, title string, release_date string, "
                       "original_language string, overview string, popularity double, vote_average double, "
                       "vote_count bigint, duration bigint, main_actor string, batch int")
SERIES_RECORD_SCHEMA = ("page int, position int, id bigint, name string, first_air_date string, "
                        "original_language string, overview string, popularity double, vote_average double, "
                        "vote_count bigint, main_actor string, batch int")


def dated_path(root: str, *parts: str, run_date: str | dt.date) -> str:
    """``root/parts.../yyyy/mm/dd`` for the run date."""
    day = as_date(run_date)
    return "/".join([root.rstrip("/"), *parts, f"{day:%Y}", f"{day:%m}", f"{day:%d}"])


def land_raw_catalog_job(spark: SparkSession, source: str, raw_root: str, run_date: str | dt.date) -> DataFrame:
    """Lands the catalog files (movies.csv, series.csv) in the raw zone and returns that
    date's rows read back from it."""
    land_raw_zone(spark, source, raw_root, run_date, CATALOG_DATASETS, origin="Local", file_format="CSV")
    back = read_raw_zone(spark, raw_root, CATALOG_COLUMNS)
    return back.filter(F.col("ingest_date") == F.lit(as_date(run_date))).select(
        *CATALOG_COLUMNS, "layer", "origin", "file_format", "dataset", "ingest_date")


def ingest_records_job(spark: SparkSession, source: str, target: str, run_date: str | dt.date,
                       media_type: str = "movie") -> DataFrame:
    """Flattens stored API responses (Parquet at ``source``) into drama-and-romance records
    and writes them as JSON array files of 100 records under the raw zone, dated by
    ``run_date``. Returns the records read back from the files."""
    titles = spark.read.parquet(source)
    if media_type == "movie":
        records, dataset, schema = movie_records(titles), "Movies", MOVIE_RECORD_SCHEMA
    else:
        records, dataset, schema = series_records(titles), "Series", SERIES_RECORD_SCHEMA
    path = dated_path(target, "Raw", "TMDB", "JSON", dataset, run_date=run_date)
    write_json_arrays(records, path, "batch", ["page", "position"])
    return read_json_arrays(spark, path, schema)


def trusted_catalog_job(spark: SparkSession, source: str, target: str, dataset: str = "Movies") -> DataFrame:
    """Reads the pipe-delimited catalog CSV with its header and writes the trusted
    Parquet (movies of 1980-1990 or series, Drama or Romance), replacing the previous
    output. Returns the trusted rows read back."""
    catalog = read_csv(spark, source, sep="|")
    trusted = trusted_movies(catalog) if dataset == "Movies" else trusted_series(catalog)
    trusted.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def trusted_api_snapshot_job(spark: SparkSession, source: str, target: str, run_date: str | dt.date) -> DataFrame:
    """Reads the day's landed JSON array files with an explicit schema and stores them,
    unfiltered, as the ``run_date`` partition of a Parquet snapshot. Returns that day.
    Records of another kind, which have no media type, raise an error."""
    landed = read_json_arrays(spark, source, API_TITLE_SCHEMA).select(*API_TITLE_COLUMNS)
    if landed.filter("media_type IS NOT NULL").isEmpty() and not landed.isEmpty():
        raise ValueError(f"{source} holds no API titles: none of its records has a media_type")
    write_dated_snapshot(landed, target, run_date)
    return read_dated_snapshot(spark, target, run_date)


def trusted_records_job(spark: SparkSession, source: str, target: str, run_date: str | dt.date,
                        media_type: str = "movie") -> DataFrame:
    """Stores the day's landed movie or series records as the ``run_date`` partition of a
    Parquet table, replacing only that day. Returns that day."""
    schema = MOVIE_RECORD_SCHEMA if media_type == "movie" else SERIES_RECORD_SCHEMA
    write_dated_snapshot(read_json_arrays(spark, source, schema), target, run_date)
    return read_dated_snapshot(spark, target, run_date)


def filled_columns(table: DataFrame, zone: str, name: str) -> DataFrame:
    """One row per column: the table's rows, and those in which the column isn't NULL."""
    counts = table.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(c) for c in table.columns])
    columns = [F.struct(F.lit(c).alias("column_name"), "n_rows", F.col(c).alias("n_filled")) for c in table.columns]
    return counts.select(F.lit(zone).alias("zone"), F.lit(name).alias("table_name"), F.inline(F.array(*columns)))


def media_lake_job(spark: SparkSession, responses: str, catalog_files: str, root: str,
                   run_date: str | dt.date) -> DataFrame:
    """Runs the media lake for one day: lands stored responses (Parquet) and catalog files in the
    raw zone, writes the trusted tables from there and the star schema from those.

    Each zone reads only what the one before it wrote. Running a day again replaces
    that day. Returns how many rows of each table have each column filled.
    """
    day, trusted, refined = as_date(run_date), f"{root}/trusted", f"{root}/refined"
    land_raw_catalog_job(spark, catalog_files, f"{root}/raw_catalog", day)
    tables = {}
    for media_type, dataset, name in (("movie", "Movies", "movies"), ("tv", "Series", "series")):
        ingest_records_job(spark, responses, root, day, media_type)
        records = dated_path(root, "Raw", "TMDB", "JSON", dataset, run_date=day)
        tables["trusted", name] = trusted_records_job(spark, records, f"{trusted}/{name}", day, media_type).drop("ingest_date")
        landed = f"{root}/raw_catalog/layer=Raw/origin=Local/file_format=CSV/dataset={dataset}/ingest_date={day}"
        tables["trusted", f"catalog_{name}"] = trusted_catalog_job(spark, landed, f"{trusted}/catalog_{name}", dataset)
    star_tables = ("dim_show", "dim_actor", "fact_ratings")
    star_schema_job(spark, f"{trusted}/movies/ingest_date={day}", f"{trusted}/series/ingest_date={day}",
                    f"{trusted}/catalog_movies", *[f"{refined}/{name}" for name in star_tables])
    tables |= {("refined", name): spark.read.parquet(f"{refined}/{name}") for name in star_tables}
    return reduce(DataFrame.unionByName, [filled_columns(table, *place) for place, table in tables.items()])


def latest_titles(spark: SparkSession, table_root: str) -> DataFrame:
    """The trusted title table: the newest fetch of each title."""
    return read_newest(spark, table_root, TITLE_KEY, newest_first())


def current_sales(spark: SparkSession, table_root: str) -> DataFrame:
    """The trusted sales table: the newest load of each sale."""
    return read_newest(spark, table_root, ["sale_id"], [F.col("loaded_at").desc()])


def merge_latest_titles_job(spark: SparkSession, source: DataFrame, table_root: str) -> DataFrame:
    """Upserts fetched titles into the trusted title table keyed by (media_type, id);
    the newer ``fetched_at`` wins (then smaller page and position). Returns the table."""
    merge_newest(source, table_root, TITLE_KEY, newest_first())
    return latest_titles(spark, table_root).select(*TITLE_COLUMNS)


def merge_current_sales_job(spark: SparkSession, source: DataFrame, table_root: str) -> DataFrame:
    """Upserts loaded sale rows into the trusted sales table keyed by sale_id; the newer
    ``loaded_at`` wins. Returns the table."""
    merge_newest(source, table_root, ["sale_id"], [F.col("loaded_at").desc()])
    return current_sales(spark, table_root)


def sales_report_csv_export_job(spark: SparkSession, sales: DataFrame, sellers: DataFrame, target: str) -> DataFrame:
    """Writes the seller commission report as one CSV with a header in report order, and
    returns it read back as text. Amounts are plain decimals with two places.

    The report has one row per seller, so it is gathered into one task, sorted
    there and written as a single file.
    """
    columns = ("seller_id", "seller_name", "revenue", "commission")
    report = seller_commissions(sales, sellers).select(
        *[F.col(c).cast("string").alias(c) for c in columns],
        F.col("commission").alias("__commission"), F.col("seller_id").alias("__seller"))
    write_single_csv(report, target, [F.col("__commission").desc_nulls_last(), F.col("__seller").asc()], columns)
    return spark.read.schema("seller_id string, seller_name string, revenue string, commission string") \
        .option("header", True).option("escape", '"').csv(target)


def register_lake_tables(spark: SparkSession, tables: dict[str, tuple[str, str, bool]]) -> DataFrame:
    """Registers each ``name -> (path, format, partitioned)`` and returns (table_name, n_rows)."""
    out = None
    for name, (path, fmt, partitioned) in tables.items():
        options = {"header": "true", "sep": "|"} if fmt == "csv" else {}
        table = register_table(spark, name, path, fmt, partitioned, options)
        one = table.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        out = one if out is None else out.unionByName(one)
    return out


def ingest_movie_records_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    target = work_folder(spark, "ingest-movies")
    return ingest_records_job(spark, f"{folder.rstrip('/')}/api_titles.parquet", target, dt.date.today(), "movie")


def ingest_series_records_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    target = work_folder(spark, "ingest-series")
    return ingest_records_job(spark, f"{folder.rstrip('/')}/api_titles.parquet", target, dt.date.today(), "tv")


def api_titles_latest_merged_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    table = work_folder(spark, "trusted-titles")
    return session_timestamps(merge_latest_titles_job(spark, read_table(spark, folder, "api_titles"), table))


def sales_current_version_merged_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    table = work_folder(spark, "trusted-sales")
    return session_timestamps(merge_current_sales_job(spark, read_table(spark, folder, "sale_records"), table))


def sales_report_csv_export_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    target = work_folder(spark, "commission-report")
    return sales_report_csv_export_job(spark, read_table(spark, folder, "sale_records"),
                                       read_table(spark, folder, "sellers"), f"{target}/commissions")
