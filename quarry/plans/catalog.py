"""The pipe-delimited movie and series catalog: trusted-zone filters and title reports.

The catalog has one row per title and credited artist; every field is text
and ``\\N`` marks a missing value. A title is ``(source_file, title_ref)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import whole_number
from quarry.functions.text import has_any_word, match_text
from quarry.plans.media import api_titles_latest
from quarry.sources.tables import read_table

MOVIES_FILE, SERIES_FILE = "movies.csv", "series.csv"
GENRE_WORDS = ("Drama", "Romance")
MISSING = "\\N"

CATALOG_COLUMNS = ["title_ref", "source_file", "primary_title", "original_title", "release_year", "end_year",
                   "runtime_minutes", "genres", "rating_avg", "num_votes", "artist_gender", "character_name",
                   "artist_name", "artist_birth_year", "artist_death_year", "profession", "known_for_titles"]


def trusted_movies(catalog: DataFrame, words: Sequence[str] = GENRE_WORDS, first_year: int = 1980,
                   last_year: int = 1990) -> DataFrame:
    """Catalog movie rows of [first_year, last_year] whose genres name any listed whole word.

    Years that do not read as whole numbers are dropped without error; all
    columns stay unchanged text and repeated rows stay.
    """
    year = whole_number("release_year", "int")
    return catalog.filter((F.col("source_file") == MOVIES_FILE) & year.between(first_year, last_year)
                          & has_any_word("genres", words)).select(*CATALOG_COLUMNS)


def trusted_series(catalog: DataFrame, words: Sequence[str] = GENRE_WORDS) -> DataFrame:
    """Catalog series rows whose genres name any listed whole word; years are not looked at."""
    return catalog.filter((F.col("source_file") == SERIES_FILE) & has_any_word("genres", words)) \
        .select(*CATALOG_COLUMNS)


TRUSTED_MOVIES_SQL = """
SELECT * FROM title_catalog
WHERE source_file = 'movies.csv' AND TRY_CAST(release_year AS INTEGER) BETWEEN 1980 AND 1990
  AND regexp_matches(genres, '(^|[^A-Za-z0-9_])(Drama|Romance)([^A-Za-z0-9_]|$)')
"""

TRUSTED_SERIES_SQL = """
SELECT * FROM title_catalog
WHERE source_file = 'series.csv' AND regexp_matches(genres, '(^|[^A-Za-z0-9_])(Drama|Romance)([^A-Za-z0-9_]|$)')
"""


def catalog_genre_frequencies(catalog: DataFrame) -> DataFrame:
    """Distinct titles per (source_file, single genre), genre lists split at commas.

    Pieces are kept as written; NULL, blank and ``\\N`` give no genre. The
    distinct (title, genre) pairs are reduced per task before the shuffle.
    """
    pieces = catalog.select("source_file", "title_ref", F.explode(F.split("genres", ",")).alias("genre"))
    real = pieces.filter((F.trim("genre") != "") & (F.col("genre") != MISSING))
    return real.groupBy("source_file", "genre").agg(F.countDistinct("title_ref").alias("n_titles"))


CATALOG_GENRE_FREQUENCIES_SQL = """
SELECT source_file, genre, count(DISTINCT title_ref) AS n_titles
FROM (SELECT source_file, title_ref, unnest(string_split(genres, ',')) AS genre FROM title_catalog)
WHERE trim(genre) <> '' AND genre <> '\\N'
GROUP BY source_file, genre
"""


def api_catalog_title_match(api_titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each newest API movie with a title: how many catalog movie titles share its
    title exactly (``n_exact``) and after trimming and lower-casing (``n_loose``).

    The catalog is reduced to distinct titles per match key before the join,
    so a title with hundreds of credit rows is counted once and the join side
    stays one row per key.
    """
    movies = api_titles_latest(api_titles).filter((F.col("media_type") == "movie") & F.col("title").isNotNull()) \
        .select("id", "title")
    refs = catalog.filter(F.col("source_file") == MOVIES_FILE).select("title_ref", "primary_title")
    exact = refs.groupBy(F.col("primary_title").alias("__exact")).agg(F.countDistinct("title_ref").alias("n_exact"))
    loose = refs.groupBy(match_text("primary_title").alias("__loose")) \
        .agg(F.countDistinct("title_ref").alias("n_loose"))
    out = movies.join(exact, movies["title"] == exact["__exact"], "left") \
        .join(loose, match_text(movies["title"]) == loose["__loose"], "left")
    return out.select("id", "title", F.coalesce("n_exact", F.lit(0)).alias("n_exact"),
                      F.coalesce("n_loose", F.lit(0)).alias("n_loose"))


API_CATALOG_TITLE_MATCH_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY media_type, id
                                              ORDER BY fetched_at DESC, page, position) AS rn FROM api_titles)
  WHERE rn = 1 AND media_type = 'movie' AND title IS NOT NULL),
refs AS (SELECT DISTINCT title_ref, primary_title FROM title_catalog WHERE source_file = 'movies.csv')
SELECT m.id, m.title,
       (SELECT count(DISTINCT r.title_ref) FROM refs r WHERE r.primary_title = m.title) AS n_exact,
       (SELECT count(DISTINCT r.title_ref) FROM refs r
        WHERE lower(trim(r.primary_title)) = lower(trim(m.title))) AS n_loose
FROM latest m
"""


def artist_collaboration_components(catalog: DataFrame) -> DataFrame:
    """Connected groups of artists linked by shared titles; see ``quarry.operators.graph``."""
    from quarry.operators.graph import connected_components
    credits = catalog.filter(F.col("artist_name").isNotNull()).select("artist_name", "title_ref")
    return connected_components(credits, "artist_name", "title_ref") \
        .select(F.col("member").alias("artist_name"), F.col("component"), F.col("component_size"))


def catalog_runtime_by_genre(catalog: DataFrame, source_file: str = MOVIES_FILE) -> DataFrame:
    """Runtime statistics per single genre over distinct catalog titles.

    A title's runtime is the largest of its rows' readable runtimes; titles
    without one are left out. Genre pieces follow the rules of the genre
    frequencies. Titles are reduced before genres are exploded, so a title
    with hundreds of credit rows counts once.
    """
    rows = catalog.filter(F.col("source_file") == source_file)
    titles = rows.groupBy("title_ref").agg(F.max(whole_number("runtime_minutes", "int")).alias("runtime")) \
        .filter(F.col("runtime").isNotNull())
    genres = rows.select("title_ref", F.explode(F.split("genres", ",")).alias("genre")) \
        .filter((F.trim("genre") != "") & (F.col("genre") != MISSING)).distinct()
    return genres.join(titles, "title_ref").groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_titles"), F.avg("runtime").alias("mean_runtime"),
        F.min("runtime").alias("min_runtime"), F.max("runtime").alias("max_runtime"))


CATALOG_RUNTIME_BY_GENRE_SQL = """
WITH titles AS (SELECT title_ref, max(TRY_CAST(runtime_minutes AS INTEGER)) AS runtime FROM title_catalog
                WHERE source_file = 'movies.csv' GROUP BY title_ref),
genres AS (SELECT DISTINCT title_ref, genre
           FROM (SELECT title_ref, unnest(string_split(genres, ',')) AS genre FROM title_catalog
                 WHERE source_file = 'movies.csv')
           WHERE trim(genre) <> '' AND genre <> '\\N')
SELECT genre, count(*) AS n_titles, avg(runtime) AS mean_runtime, min(runtime) AS min_runtime,
       max(runtime) AS max_runtime
FROM genres JOIN titles USING (title_ref) WHERE runtime IS NOT NULL GROUP BY genre
"""


def trusted_movies_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return trusted_movies(read_table(spark, folder, "title_catalog"))


def trusted_series_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return trusted_series(read_table(spark, folder, "title_catalog"))


def catalog_genre_frequencies_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_genre_frequencies(read_table(spark, folder, "title_catalog"))


def api_catalog_title_match_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return api_catalog_title_match(read_table(spark, folder, "api_titles"), read_table(spark, folder, "title_catalog"))


def artist_collaboration_components_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return artist_collaboration_components(read_table(spark, folder, "title_catalog"))


def catalog_runtime_by_genre_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_runtime_by_genre(read_table(spark, folder, "title_catalog"))
