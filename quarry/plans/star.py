"""The refined zone: a star schema of shows, lead actors and rating measures.

Movie records take their runtime from the trusted catalog by exact title; on
a match the catalog wins even when its runtime is missing, and every matching
catalog row (one per credited artist) gives a row. Movies and series are then
conformed to one ``shows`` schema tagged by kind, from which the show and
actor dimensions (distinct rows) and the ratings fact (every row) are cut.

``star_shows_unique`` is the analysis input: one row per (kind, id), newest
fetch, one catalog runtime per title, so counts are not inflated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.nested import lead_name
from quarry.functions.parse import iso_date, whole_number
from quarry.operators.sets import union_tagged
from quarry.plans.catalog import trusted_movies
from quarry.plans.media import (LEAD_NAME_SQL, MOVIE_FIRST_DAY, MOVIE_LAST_DAY, api_titles_latest, drama_romance,
                                movie_rows, series_rows)
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

MOVIE_KIND, SERIES_KIND = "Filme", "Serie"
SHOW_COLUMNS = ["id", "title", "original_language", "overview", "main_actor", "popularity", "release_date",
                "vote_average", "vote_count", "runtime"]


def movie_runtime(movies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Movie records with the catalog runtime attached by exact title.

    The catalog is first reduced to (title, runtime, number of rows), so the
    join shuffles one row per distinct pair instead of every credit row; the
    matching rows are multiplied back after the join, which gives exactly one
    output row per (movie row, catalog row) pair. A movie with no match keeps
    its own duration.
    """
    runtimes = catalog.select(F.col("primary_title").alias("__title"),
                              whole_number("runtime_minutes", "int").alias("__runtime")) \
        .groupBy("__title", "__runtime").agg(F.count(F.lit(1)).alias("__copies"))
    joined = movies.join(runtimes, movies["title"] == runtimes["__title"], "left")
    repeated = joined.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("__copies", F.lit(1))
                                                                     .cast("int"))))
    runtime = F.when(F.col("__title").isNotNull(), F.col("__runtime")).otherwise(F.col("duration").cast("int"))
    return repeated.select("id", "title", "release_date", "original_language", "overview", "main_actor",
                           "popularity", "vote_average", "vote_count", runtime.alias("runtime"))


def shows_conformed(movies_with_runtime: DataFrame, series: DataFrame) -> DataFrame:
    """Movies and series in one schema, tagged 'Filme' or 'Serie'; all rows kept."""
    shows_series = series.select("id", F.col("name").alias("title"), "original_language", "overview", "main_actor",
                                 "popularity", F.col("first_air_date").alias("release_date"), "vote_average",
                                 "vote_count", F.lit(None).cast("int").alias("runtime"))
    parts = {MOVIE_KIND: movies_with_runtime.select(*SHOW_COLUMNS), SERIES_KIND: shows_series}
    return union_tagged(parts, "kind").select(*SHOW_COLUMNS, "kind")


def dim_show(shows: DataFrame) -> DataFrame:
    """Distinct descriptive rows; one id may keep several rows when details differ."""
    return shows.select("id", "title", "original_language", "overview", "release_date", "runtime", "kind").distinct()


def dim_actor(shows: DataFrame) -> DataFrame:
    """Distinct (show id, lead actor) pairs; 'N/A' is kept as a value."""
    return shows.select("id", F.col("main_actor").alias("actor_name")).distinct()


def fact_ratings(shows: DataFrame) -> DataFrame:
    """Popularity and vote measures of every conformed row, not deduplicated."""
    return shows.select("id", "popularity", "vote_average", "vote_count")


def shows_from_titles(api_titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """The conformed shows built from stored responses and the raw catalog."""
    movies = movie_runtime(movie_rows(api_titles), trusted_movies(catalog))
    return shows_conformed(movies, series_rows(api_titles))


def publish_star_schema(shows: DataFrame, dim_show_path: str, dim_actor_path: str, fact_path: str) -> DataFrame:
    """Publishes the three tables as Parquet, each replacing its previous version.

    The shared input is checkpointed once to the cluster's checkpoint folder,
    so the three writes read it once and a lost executor does not send them
    back to the sources. Returns each table's name and the row count read back
    from what was written.
    """
    checkpoint_root(shows.sparkSession)
    shared = shows.checkpoint(eager=True)
    outputs = [("dim_show", dim_show(shared), dim_show_path), ("dim_actor", dim_actor(shared), dim_actor_path),
               ("fact_ratings", fact_ratings(shared), fact_path)]
    for _, table, path in outputs:
        table.write.mode("overwrite").parquet(path)
    spark = shows.sparkSession
    counts = None
    for name, _, path in outputs:
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")) \
            .select(F.lit(name).alias("table_name"), "n_rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def star_schema_job(spark: SparkSession, movies_path: str, series_path: str, catalog_path: str,
                    dim_show_path: str, dim_actor_path: str, fact_path: str) -> DataFrame:
    """The refined-zone job: reads trusted movie records, series records and the trusted
    catalog (Parquet), and publishes dim_show, dim_actor and fact_ratings."""
    movies = spark.read.parquet(movies_path)
    series = spark.read.parquet(series_path)
    catalog = spark.read.parquet(catalog_path)
    shows = shows_conformed(movie_runtime(movies, catalog), series)
    return publish_star_schema(shows, dim_show_path, dim_actor_path, fact_path)


def shows_unique(api_titles: DataFrame, catalog: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per (kind, id) for analysis: newest fetch, drama and romance, movies of
    1980-1990, and one runtime per catalog title (the largest readable one).

    ``carry`` names further columns of the newest fetch to keep."""
    latest = drama_romance(api_titles_latest(api_titles))
    released = iso_date("release_date")
    movies = latest.filter((F.col("media_type") == "movie") & released.between(
        F.lit(MOVIE_FIRST_DAY).cast("date"), F.lit(MOVIE_LAST_DAY).cast("date")))
    runtimes = trusted_movies(catalog).groupBy(F.col("primary_title").alias("__title")) \
        .agg(F.max(whole_number("runtime_minutes", "int")).alias("__runtime"))
    movies = movies.join(runtimes, movies["title"] == runtimes["__title"], "left").select(
        F.lit(MOVIE_KIND).alias("kind"), "id", "title", "original_language", "overview",
        lead_name("cast").alias("main_actor"), "popularity", "release_date", "vote_average", "vote_count",
        F.when(F.col("__title").isNotNull(), F.col("__runtime")).otherwise(F.col("runtime").cast("int"))
        .alias("runtime"), *carry)
    series = latest.filter(F.col("media_type") == "tv").select(
        F.lit(SERIES_KIND).alias("kind"), "id", F.col("name").alias("title"), "original_language", "overview",
        lead_name("cast").alias("main_actor"), "popularity", F.col("first_air_date").alias("release_date"),
        "vote_average", "vote_count", F.lit(None).cast("int").alias("runtime"), *carry)
    return movies.unionByName(series)


_STAR_STAGES_SQL = f"""
WITH movies AS (
  SELECT page, position, id, title, release_date, original_language, overview, popularity, vote_average,
         vote_count, runtime AS duration, {LEAD_NAME_SQL} AS main_actor
  FROM api_titles
  WHERE media_type = 'movie' AND list_contains(genre_ids, 18) AND list_contains(genre_ids, 10749)
    AND TRY_CAST(release_date AS DATE) BETWEEN DATE '1980-01-01' AND DATE '1990-12-31'),
series AS (
  SELECT id, name, first_air_date, original_language, overview, popularity, vote_average, vote_count,
         {LEAD_NAME_SQL} AS main_actor
  FROM api_titles
  WHERE media_type = 'tv' AND list_contains(genre_ids, 18) AND list_contains(genre_ids, 10749)),
catalog AS (
  SELECT * FROM title_catalog
  WHERE source_file = 'movies.csv' AND TRY_CAST(release_year AS INTEGER) BETWEEN 1980 AND 1990
    AND regexp_matches(genres, '(^|[^A-Za-z0-9_])(Drama|Romance)([^A-Za-z0-9_]|$)')),
movie_runtime AS (
  SELECT m.id, m.title, m.release_date, m.original_language, m.overview, m.main_actor, m.popularity,
         m.vote_average, m.vote_count,
         CASE WHEN c.primary_title IS NOT NULL THEN TRY_CAST(c.runtime_minutes AS INTEGER)
              ELSE CAST(m.duration AS INTEGER) END AS runtime
  FROM movies m LEFT JOIN catalog c ON m.title = c.primary_title),
shows AS (
  SELECT id, title, original_language, overview, main_actor, popularity, release_date, vote_average, vote_count,
         runtime, 'Filme' AS kind FROM movie_runtime
  UNION ALL
  SELECT id, name, original_language, overview, main_actor, popularity, first_air_date, vote_average, vote_count,
         CAST(NULL AS INTEGER), 'Serie' FROM series)
"""

STAR_MOVIE_RUNTIME_SQL = _STAR_STAGES_SQL + "SELECT * FROM movie_runtime"
STAR_SHOWS_CONFORMED_SQL = _STAR_STAGES_SQL + "SELECT * FROM shows"
STAR_DIM_SHOW_SQL = _STAR_STAGES_SQL + \
    "SELECT DISTINCT id, title, original_language, overview, release_date, runtime, kind FROM shows"
STAR_DIM_ACTOR_SQL = _STAR_STAGES_SQL + "SELECT DISTINCT id, main_actor AS actor_name FROM shows"
STAR_FACT_RATINGS_SQL = _STAR_STAGES_SQL + "SELECT id, popularity, vote_average, vote_count FROM shows"

SHOWS_UNIQUE_STAGES_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY media_type, id
                                              ORDER BY fetched_at DESC, page, position) AS rn FROM api_titles)
  WHERE rn = 1 AND list_contains(genre_ids, 18) AND list_contains(genre_ids, 10749)),
runtimes AS (
  SELECT primary_title, max(TRY_CAST(runtime_minutes AS INTEGER)) AS runtime FROM title_catalog
  WHERE source_file = 'movies.csv' AND TRY_CAST(release_year AS INTEGER) BETWEEN 1980 AND 1990
    AND regexp_matches(genres, '(^|[^A-Za-z0-9_])(Drama|Romance)([^A-Za-z0-9_]|$)')
  GROUP BY primary_title),
uniq AS (
  SELECT 'Filme' AS kind, l.id, l.title, l.original_language, l.overview, {LEAD_NAME_SQL} AS main_actor,
         l.popularity, l.release_date, l.vote_average, l.vote_count,
         CASE WHEN r.primary_title IS NOT NULL THEN r.runtime ELSE CAST(l.runtime AS INTEGER) END AS runtime
  FROM latest l LEFT JOIN runtimes r ON l.title = r.primary_title
  WHERE l.media_type = 'movie'
    AND TRY_CAST(l.release_date AS DATE) BETWEEN DATE '1980-01-01' AND DATE '1990-12-31'
  UNION ALL
  SELECT 'Serie', id, name, original_language, overview, {LEAD_NAME_SQL}, popularity, first_air_date,
         vote_average, vote_count, CAST(NULL AS INTEGER)
  FROM latest WHERE media_type = 'tv')
"""

STAR_SHOWS_UNIQUE_SQL = SHOWS_UNIQUE_STAGES_SQL + "SELECT * FROM uniq"


def _api(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_titles")


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_catalog")


def star_movie_runtime_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return movie_runtime(movie_rows(_api(spark, folder)), trusted_movies(_catalog(spark, folder)))


def star_shows_conformed_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return shows_from_titles(_api(spark, folder), _catalog(spark, folder))


def _published(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Writes one star-schema table as Parquet in a fresh folder, replacing it, and reads it back."""
    from quarry.session import work_folder
    path = f"{work_folder(spark, 'star-' + name)}/{name}"
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def star_dim_show_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, dim_show(shows_from_titles(_api(spark, folder), _catalog(spark, folder))), "dim_show")


def star_dim_actor_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, dim_actor(shows_from_titles(_api(spark, folder), _catalog(spark, folder))),
                      "dim_actor")


def star_fact_ratings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, fact_ratings(shows_from_titles(_api(spark, folder), _catalog(spark, folder))),
                      "fact_ratings")


def star_shows_unique_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return shows_unique(_api(spark, folder), _catalog(spark, folder))


def star_schema_job_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the trusted inputs derived from the tables, then runs the refined-zone job,
    all in a fresh folder under the checkpoint root."""
    from quarry.session import work_folder
    out = work_folder(spark, "star-schema")
    api, catalog = _api(spark, folder), _catalog(spark, folder)
    movie_rows(api).write.mode("overwrite").parquet(f"{out}/trusted/movies")
    series_rows(api).write.mode("overwrite").parquet(f"{out}/trusted/series")
    trusted_movies(catalog).write.mode("overwrite").parquet(f"{out}/trusted/catalog_movies")
    return star_schema_job(spark, f"{out}/trusted/movies", f"{out}/trusted/series", f"{out}/trusted/catalog_movies",
                           f"{out}/refined/dim_show", f"{out}/refined/dim_actor", f"{out}/refined/fact_ratings")
