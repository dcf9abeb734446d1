"""Splitting the flat catalog into related tables.

The catalog repeats a title's fields in a row for each credited artist, and leaves
some of them out in some rows. Here every title, artist and credit gets one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import whole_number
from quarry.session import work_folder
from quarry.sources.tables import read_table

TITLE = ("source_file", "title_ref")
TITLE_FIELDS = ("primary_title", "original_title", "release_year", "end_year", "runtime_minutes", "genres", "rating_avg", "num_votes")
ARTIST = ("artist_name", "artist_birth_year")
ARTIST_FIELDS = ("artist_gender", "artist_death_year", "profession", "known_for_titles")


def given(column: str) -> Column:
    r"""The text as written, or NULL where it is missing: NULL, blank or ``\N``."""
    return F.when(~F.col(column).rlike(r"(?U)^\s*(\\N)?\s*$"), F.col(column))


def most_frequent(column: str) -> Column:
    """A group's most frequent text, NULL left out; of equally frequent ones the first in the order of code points."""
    return F.mode(column, True).alias(column)


def split_catalog(catalog: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Titles, artists and credits of the flat catalog.

    Each field of a title or artist takes its most frequent text over their rows, all
    fields in one aggregation, which fills the gaps of single rows. An artist is a
    name and a year of birth, a missing year being one of its own. A credit is a
    title, an artist and a character. Rows without an artist's name credit nobody.
    Repeated rows count for the most frequent text, but add no artist or credit.
    """
    rows = catalog.select(*TITLE, *[given(c).alias(c) for c in (*TITLE_FIELDS, *ARTIST, *ARTIST_FIELDS, "character_name")])
    credited = rows.filter(F.col("artist_name").isNotNull())
    return (rows.groupBy(*TITLE).agg(*map(most_frequent, TITLE_FIELDS)), credited.groupBy(*ARTIST).agg(*map(most_frequent, ARTIST_FIELDS)),
            credited.select(*TITLE, *ARTIST, "character_name").distinct())


def catalog_relational_job(catalog: DataFrame, root: str) -> DataFrame:
    """Writes ``titles``, ``artists`` and ``credits`` under ``root`` and returns the titles with their numbers of artists and credits."""
    spark = catalog.sparkSession
    for name, rows in zip(("titles", "artists", "credits"), split_catalog(catalog)):
        rows.write.mode("overwrite").parquet(f"{root}/{name}")
    counts = spark.read.parquet(f"{root}/credits").groupBy(*TITLE) \
        .agg(F.count_distinct(F.struct(*ARTIST)).alias("n_artists"), F.count(F.lit(1)).alias("n_credits"))
    return spark.read.parquet(f"{root}/titles").join(counts, [*TITLE], "left").select(
        *TITLE, "primary_title", whole_number("release_year").alias("release_year"), whole_number("runtime_minutes").alias("runtime_minutes"),
        "genres", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_artists", "n_credits")])


def _most_frequent_sql(column: str) -> str:
    return f"""{column}_of AS (SELECT source_file, title_ref, arg_min({column}, (-n, {column})) AS {column} FROM (
  SELECT source_file, title_ref, {column}, count(*) AS n FROM title_catalog
  WHERE trim({column}) NOT IN ('', '\\N') GROUP BY ALL) GROUP BY ALL)"""


CATALOG_TITLES_SQL = f"""
WITH {", ".join(map(_most_frequent_sql, ("primary_title", "release_year", "runtime_minutes", "genres")))},
     credits AS (SELECT DISTINCT source_file, title_ref, artist_name, CASE WHEN trim(artist_birth_year) NOT IN ('', '\\N') THEN artist_birth_year END AS y,
                        CASE WHEN trim(character_name) NOT IN ('', '\\N') THEN character_name END AS c
                 FROM title_catalog WHERE trim(artist_name) NOT IN ('', '\\N')),
     counts AS (SELECT source_file, title_ref, count(DISTINCT (artist_name, coalesce(y, ''))) AS n_artists, count(*) AS n_credits FROM credits GROUP BY ALL)
SELECT source_file, title_ref, primary_title, TRY_CAST(release_year AS INTEGER) AS release_year,
       TRY_CAST(runtime_minutes AS INTEGER) AS runtime_minutes, genres, coalesce(n_artists, 0) AS n_artists, coalesce(n_credits, 0) AS n_credits
FROM (SELECT DISTINCT source_file, title_ref FROM title_catalog)
LEFT JOIN primary_title_of USING (source_file, title_ref) LEFT JOIN release_year_of USING (source_file, title_ref)
LEFT JOIN runtime_minutes_of USING (source_file, title_ref) LEFT JOIN genres_of USING (source_file, title_ref)
LEFT JOIN counts USING (source_file, title_ref)
"""


def catalog_relational_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_relational_job(read_table(spark, folder, "title_catalog"), work_folder(spark, "catalog-tables"))
