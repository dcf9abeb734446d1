"""Stored movie-API responses: newest fetch per title and flat ingest records.

``api_titles`` holds one row per discover result with its details and
credits already attached (``page``/``position`` give the fetch order). A
title may be fetched several times; movie and series ids are separate id
spaces that share values, so a title's key is ``(media_type, id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.common import session_timestamps
from quarry.functions.nested import NOT_AVAILABLE, has_all, lead_name
from quarry.functions.parse import iso_date
from quarry.operators.sets import newest_per_key
from quarry.sources.tables import read_table

DRAMA, ROMANCE = 18, 10749
MOVIE_FIRST_DAY, MOVIE_LAST_DAY = "1980-01-01", "1990-12-31"
BATCH_SIZE = 100

TITLE_COLUMNS = ["media_type", "id", "page", "position", "title", "name", "release_date", "first_air_date",
                 "original_language", "overview", "popularity", "vote_average", "vote_count", "runtime", "genre_ids",
                 "cast", "budget", "revenue", "collection", "fetched_at"]


TITLE_KEY = ["media_type", "id"]


def newest_first() -> list[Column]:
    """Fetch order from newest: latest fetched_at, then smallest page, then position."""
    return [F.col("fetched_at").desc(), F.col("page").asc(), F.col("position").asc()]


def api_titles_latest(api_titles: DataFrame) -> DataFrame:
    """One row per (media_type, id): the newest fetch, all columns copied.

    The rule is a merge: old and new fetches in any order or split give the
    same table, and an older fetch never replaces a newer one.
    """
    return newest_per_key(api_titles, ["media_type", "id"], newest_first()).select(*TITLE_COLUMNS)


API_TITLES_LATEST_SQL = """
SELECT media_type, id, page, position, title, name, release_date, first_air_date, original_language, overview,
       popularity, vote_average, vote_count, runtime, genre_ids, "cast", budget, revenue, collection, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY media_type, id
                                   ORDER BY fetched_at DESC, page, position) AS rn FROM api_titles)
WHERE rn = 1
"""


def drama_romance(titles: DataFrame) -> DataFrame:
    """Titles whose genre ids hold both Drama (18) and Romance (10749)."""
    return titles.filter(has_all("genre_ids", [DRAMA, ROMANCE]))


def _batch_numbers(records: DataFrame, size: int = BATCH_SIZE, pages_per_block: int = 1_000_000) -> DataFrame:
    """Adds ``batch``: rows ordered by (page, position) cut into consecutive groups of ``size``.

    A row's global number is its page's offset plus its rank within the page.
    Ranking touches one page at a time. Offsets are running sums of per-page
    counts, computed in two levels: within blocks of ``pages_per_block`` pages
    (a window partitioned by block) and across blocks (a window over the block
    totals, a table ``pages_per_block`` times smaller than the page counts).
    No window spans the record set.
    """
    ranked = records.withColumn("__in_page", F.row_number().over(
        Window.partitionBy("page").orderBy("position")) - 1)
    before = Window.unboundedPreceding
    per_page = records.groupBy("page").agg(F.count(F.lit(1)).alias("__n")) \
        .withColumn("__block", F.floor(F.col("page") / F.lit(pages_per_block)))
    within = per_page.select("page", "__block", F.coalesce(F.sum("__n").over(
        Window.partitionBy("__block").orderBy("page").rowsBetween(before, -1)), F.lit(0)).alias("__in_block"))
    blocks = per_page.groupBy("__block").agg(F.sum("__n").alias("__bn"))
    block_offsets = blocks.select("__block", F.coalesce(F.sum("__bn").over(
        Window.orderBy("__block").rowsBetween(before, -1)), F.lit(0)).alias("__block_offset"))
    offsets = within.join(block_offsets, "__block") \
        .select("page", (F.col("__block_offset") + F.col("__in_block")).alias("__offset"))
    numbered = ranked.join(offsets, "page")
    return numbered.withColumn("batch", F.floor((F.col("__offset") + F.col("__in_page")) / F.lit(size))
                               .cast("int")).drop("__in_page", "__offset")


def movie_rows(api_titles: DataFrame, first_day: str = MOVIE_FIRST_DAY, last_day: str = MOVIE_LAST_DAY) -> DataFrame:
    """Flat drama-and-romance movie records released in [first_day, last_day].
    Re-fetched and repeated results stay separate rows."""
    released = iso_date("release_date")
    movies = drama_romance(api_titles.filter(F.col("media_type") == "movie")) \
        .filter(released.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return movies.select("page", "position", "id", "title", "release_date", "original_language", "overview",
                         "popularity", "vote_average", "vote_count", F.col("runtime").alias("duration"),
                         lead_name("cast").alias("main_actor"))


def series_rows(api_titles: DataFrame) -> DataFrame:
    """Flat drama-and-romance series records, any air date."""
    series = drama_romance(api_titles.filter(F.col("media_type") == "tv"))
    return series.select("page", "position", "id", "name", "first_air_date", "original_language", "overview",
                         "popularity", "vote_average", "vote_count", lead_name("cast").alias("main_actor"))


def movie_records(api_titles: DataFrame, first_day: str = MOVIE_FIRST_DAY, last_day: str = MOVIE_LAST_DAY,
                  size: int = BATCH_SIZE) -> DataFrame:
    """Movie records numbered into JSON batches of ``size`` in (page, position) order."""
    flat = movie_rows(api_titles, first_day, last_day)
    return _batch_numbers(flat, size).select(*flat.columns, "batch")


def series_records(api_titles: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Series records in batches of ``size``, numbered separately from movies."""
    flat = series_rows(api_titles)
    return _batch_numbers(flat, size).select(*flat.columns, "batch")


# DuckDB expression for the lead actor of a cast list, used by the statements below.
LEAD_NAME_SQL = """CASE WHEN len("cast") = 0 THEN 'N/A'
     ELSE list_sort(list_transform("cast", lambda c: {'o': c.credit_order, 'n': c.name}))[1].n END"""

MOVIE_RECORDS_SQL = f"""
SELECT page, position, id, title, release_date, original_language, overview, popularity, vote_average, vote_count,
       runtime AS duration, {LEAD_NAME_SQL} AS main_actor,
       CAST((row_number() OVER (ORDER BY page, position) - 1) // 100 AS INTEGER) AS batch
FROM api_titles
WHERE media_type = 'movie' AND list_contains(genre_ids, 18) AND list_contains(genre_ids, 10749)
  AND TRY_CAST(release_date AS DATE) BETWEEN DATE '1980-01-01' AND DATE '1990-12-31'
"""

SERIES_RECORDS_SQL = f"""
SELECT page, position, id, name, first_air_date, original_language, overview, popularity, vote_average,
       vote_count, {LEAD_NAME_SQL} AS main_actor,
       CAST((row_number() OVER (ORDER BY page, position) - 1) // 100 AS INTEGER) AS batch
FROM api_titles
WHERE media_type = 'tv' AND list_contains(genre_ids, 18) AND list_contains(genre_ids, 10749)
"""


def listed_results(pages: DataFrame) -> DataFrame:
    """One row per result of stored discover pages (``media_type, page, results``); an empty page gives none."""
    return pages.select("media_type", "page", F.inline("results"))


def enriched_results(pages: DataFrame, details: DataFrame, credits: DataFrame) -> DataFrame:
    """Discover results with their separately stored details and credits.

    Movies and series have ids of their own, so both are looked up by media
    type and id; ``details`` and ``credits`` hold one row for each. Every listed
    result stays, repeated ids included. Without credits the lead actor is 'N/A'.
    """
    series = F.col("media_type") == "tv"
    named = details.select(*TITLE_KEY, F.when(series, F.col("name")).otherwise(F.col("title")).alias("title"),
                           F.when(series, F.col("first_air_date")).otherwise(F.col("release_date")).alias("release_date"),
                           "original_language", "overview", "popularity", "vote_average", "vote_count", "runtime")
    leads = credits.select(*TITLE_KEY, F.struct(lead_name("cast").alias("name")).alias("lead"))
    lead = F.when(F.col("lead").isNull(), F.lit(NOT_AVAILABLE)).otherwise(F.col("lead.name"))
    return listed_results(pages).join(named, TITLE_KEY, "left").join(leads, TITLE_KEY, "left").select(
        "media_type", "page", "position", "id", *named.columns[2:], lead.alias("main_actor"))


ENRICHED_RESULTS_SQL = f"""
WITH latest AS ({API_TITLES_LATEST_SQL}),
details AS (
  SELECT media_type, id, CASE WHEN media_type = 'tv' THEN name ELSE title END AS title,
         CASE WHEN media_type = 'tv' THEN first_air_date ELSE release_date END AS release_date,
         original_language, overview, popularity, vote_average, vote_count, runtime, {LEAD_NAME_SQL} AS main_actor
  FROM (SELECT * REPLACE (coalesce("cast", []) AS "cast") FROM latest))
SELECT r.media_type, r.page, r.position, r.id, d.* EXCLUDE (media_type, id)
FROM api_titles r LEFT JOIN details d ON r.media_type = d.media_type AND r.id = d.id
"""


def word_count(api_titles: DataFrame) -> DataFrame:
    """Occurrences of each space-separated token across all overviews.

    Lines are split at every single space, keeping case, accents, punctuation
    and empty tokens. Counting is a partial aggregation per task, so a very
    common token costs no more than a rare one.
    """
    from quarry.functions.text import space_tokens
    tokens = api_titles.filter(F.col("overview").isNotNull()) \
        .select(F.explode(space_tokens("overview")).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word
      FROM (SELECT unnest(regexp_split_to_array(overview, '\\r\\n|\\r|\\n')) AS line
            FROM api_titles WHERE overview IS NOT NULL))
GROUP BY word
"""


def api_titles_latest_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return session_timestamps(api_titles_latest(read_table(spark, folder, "api_titles")))


def movie_records_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return movie_records(read_table(spark, folder, "api_titles"))


def series_records_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return series_records(read_table(spark, folder, "api_titles"))


def word_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(read_table(spark, folder, "api_titles"))
