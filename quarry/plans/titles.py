"""Following fetched titles over time, and linking them to the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.common import session_timestamps
from quarry.functions.parse import iso_date, whole_number
from quarry.functions.text import match_text
from quarry.plans.catalog_tables import CATALOG_TITLES_SQL, split_catalog
from quarry.plans.media import API_TITLES_LATEST_SQL, TITLE_KEY, api_titles_latest
from quarry.session import work_folder
from quarry.sources.tables import read_table


def shown_title() -> Column:
    """A movie's title or a series' name."""
    return F.when(F.col("media_type") == "movie", F.col("title")).otherwise(F.col("name"))


def title_audience_changes(api_titles: DataFrame) -> DataFrame:
    """How votes and popularity moved between each title's first and newest fetch, for titles fetched at two times at least.

    Both fetches come from one aggregation; of equally old ones the smaller page and position counts.
    """
    fetch = F.struct("fetched_at", shown_title().alias("title"), "vote_count", "popularity")
    first = F.min_by(fetch, F.struct("fetched_at", "page", "position"))
    last = F.max_by(fetch, F.struct("fetched_at", -F.col("page"), -F.col("position")))
    return api_titles.groupBy(*TITLE_KEY).agg(first.alias("a"), last.alias("b")).filter("a.fetched_at < b.fetched_at").select(
        *TITLE_KEY, "b.title", F.col("a.fetched_at").alias("first_fetched_at"), F.col("b.fetched_at").alias("last_fetched_at"),
        (F.col("b.vote_count") - F.col("a.vote_count")).alias("votes_gained"), (F.col("b.popularity") - F.col("a.popularity")).alias("popularity_change"))


TITLE_AUDIENCE_CHANGES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY media_type, id ORDER BY fetched_at, page, position) AS a,
                  row_number() OVER (PARTITION BY media_type, id ORDER BY fetched_at DESC, page, position) AS b FROM api_titles)
SELECT y.media_type, y.id, CASE WHEN y.media_type = 'movie' THEN y.title ELSE y.name END AS title, x.fetched_at AS first_fetched_at,
       y.fetched_at AS last_fetched_at, y.vote_count - x.vote_count AS votes_gained, y.popularity - x.popularity AS popularity_change
FROM r x JOIN r y ON x.media_type = y.media_type AND x.id = y.id AND x.a = 1 AND y.b = 1 AND x.fetched_at < y.fetched_at
"""


def title_links(latest: DataFrame, catalog_titles: DataFrame) -> DataFrame:
    """``media_type, id, title_ref, year_gap, n_candidates``: each fetched title's one title in the catalog.

    A candidate has the same text, apart from case and surrounding white space, and a
    release year at most one apart. The nearest year wins, then the smaller reference.
    The catalog's namesakes of a year are counted before the join, so a fetched title
    meets three rows at most, however common its name is.
    """
    kind = F.when(F.col("source_file") == "movies.csv", "movie").otherwise("tv")
    known = catalog_titles.select(kind.alias("media_type"), match_text("primary_title").alias("text"), whole_number("release_year").alias("year"), "title_ref") \
        .dropna().groupBy("media_type", "text", "year").agg(F.count(F.lit(1)).alias("n"), F.min("title_ref").alias("title_ref"))
    released = F.year(iso_date(F.when(F.col("media_type") == "movie", F.col("release_date")).otherwise(F.col("first_air_date"))))
    asked = latest.select(*TITLE_KEY, match_text(shown_title()).alias("text"), released.alias("released"))
    near = asked.withColumn("year", F.explode_outer(F.sequence(F.col("released") - 1, F.col("released") + 1))) \
        .join(known, ["media_type", "text", "year"], "left")
    gap = F.abs(F.col("year") - F.col("released"))
    best = F.min(F.when(F.col("n").isNotNull(), F.struct(gap.alias("gap"), "title_ref")))
    return near.groupBy(*TITLE_KEY).agg(best.alias("best"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_candidates")) \
        .select(*TITLE_KEY, "best.title_ref", F.col("best.gap").alias("year_gap"), "n_candidates")


def title_links_job(api_titles: DataFrame, catalog: DataFrame, target: str) -> DataFrame:
    """Writes the links of the newest fetch of every title to ``target`` and returns them."""
    titles, _, _ = split_catalog(catalog)
    title_links(api_titles_latest(api_titles), titles).write.mode("overwrite").parquet(target)
    return api_titles.sparkSession.read.parquet(target)


TITLE_LINKS_SQL = f"""
WITH c AS ({CATALOG_TITLES_SQL}), l AS ({API_TITLES_LATEST_SQL}),
     f AS (SELECT media_type, id, lower(trim(CASE WHEN media_type = 'movie' THEN title ELSE name END)) AS t,
                  year(TRY_CAST(CASE WHEN media_type = 'movie' THEN release_date ELSE first_air_date END AS DATE)) AS y FROM l)
SELECT f.media_type, f.id, arg_min(c.title_ref, (abs(c.release_year - f.y), c.title_ref)) AS title_ref,
       CAST(min(abs(c.release_year - f.y)) AS INTEGER) AS year_gap, count(c.title_ref) AS n_candidates
FROM f LEFT JOIN c ON lower(trim(c.primary_title)) = f.t AND abs(c.release_year - f.y) <= 1
                  AND c.source_file = CASE WHEN f.media_type = 'movie' THEN 'movies.csv' ELSE 'series.csv' END
GROUP BY f.media_type, f.id
"""


def title_audience_changes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return session_timestamps(title_audience_changes(read_table(spark, folder, "api_titles")))


def title_links_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return title_links_job(read_table(spark, folder, "api_titles"), read_table(spark, folder, "title_catalog"), f"{work_folder(spark, 'title-links')}/links")
