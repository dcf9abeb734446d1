"""The actor box-office table and its five reports.

The actor table is built from the newest fetch of each movie with known
revenue (> 0): one row per distinct cast name, with the number of distinct
movies naming the actor, their total and average gross, and the actor's
highest-grossing movie. Building it is one explode and two aggregations; a
prolific actor is combined per task before the shuffle.

``actors_report_job`` is the whole job over a quoted CSV of that table: it
reads the file with standard CSV quoting and writes the five reports as
formatted text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import top_k
from quarry.plans.media import api_titles_latest
from quarry.sources.tables import read_table

ACTOR_COLUMNS = ["actor", "total_gross", "n_movies", "avg_per_movie", "top_movie", "top_gross"]


def actor_table(api_titles: DataFrame) -> DataFrame:
    """actor, total_gross, n_movies, avg_per_movie, top_movie, top_gross."""
    movies = api_titles_latest(api_titles).filter((F.col("media_type") == "movie") & (F.col("revenue") > 0))
    credits = movies.select("id", "title", "revenue", F.explode("cast.name").alias("actor")) \
        .filter(F.col("actor").isNotNull()).dropDuplicates(["actor", "id"])
    best = F.struct(F.col("revenue"), (-F.col("id")).alias("neg_id"), F.col("title"))
    table = credits.groupBy("actor").agg(
        F.count(F.lit(1)).alias("n_movies"), F.sum("revenue").alias("total_gross"), F.max(best).alias("__top"))
    avg = F.round(F.col("total_gross").cast("decimal(20,0)") / F.col("n_movies").cast("decimal(20,0)"), 2)
    return table.select("actor", "total_gross", "n_movies", avg.cast("decimal(38,2)").alias("avg_per_movie"),
                        F.col("__top.title").alias("top_movie"), F.col("__top.revenue").alias("top_gross"))


def actor_most_movies(actors: DataFrame) -> DataFrame:
    """The actor with the most movies; ties to the name that sorts first."""
    rows = actors.filter(F.col("n_movies") > 0)
    return top_k(rows, [F.col("n_movies").desc(), F.col("actor").asc()], 1).select("actor", "n_movies")


def top_movie_mean_gross(actors: DataFrame) -> DataFrame:
    """Mean of each actor's top-movie gross (a movie topping several actors counts for
    each); 0 when there are no actors."""
    return actors.agg(F.coalesce(F.avg(F.col("top_gross").cast("double")), F.lit(0.0)).alias("mean_gross"))


def actor_best_average(actors: DataFrame) -> DataFrame:
    """The actor with the highest positive gross per movie; ties to the first name."""
    rows = actors.filter(F.col("avg_per_movie") > 0)
    return top_k(rows, [F.col("avg_per_movie").desc(), F.col("actor").asc()], 1).select("actor", "avg_per_movie")


def top_movie_frequencies(actors: DataFrame) -> DataFrame:
    """Actors per top movie, most first, then by title."""
    return actors.groupBy("top_movie").agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.col("n").desc(), F.col("top_movie").asc_nulls_first())


def actors_by_total_gross(actors: DataFrame) -> DataFrame:
    """Every actor by total gross, highest first; ties by name."""
    return actors.select("actor", "total_gross").orderBy(F.col("total_gross").desc(), F.col("actor").asc())


def write_actor_csv(actors: DataFrame, path: str) -> None:
    """Writes the actor table as quoted CSV with a header (standard quoting: a field
    holding a comma or quote is quoted, quotes doubled)."""
    actors.select(*ACTOR_COLUMNS).write.mode("overwrite") \
        .option("header", True).option("quote", '"').option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_actor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads the quoted actor CSV: quoted commas kept, surrounding spaces trimmed from
    numbers, which are typed on read."""
    schema = ("actor string, total_gross bigint, n_movies bigint, avg_per_movie decimal(38,2), top_movie string, "
              "top_gross bigint")
    return spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True) \
        .option("mode", "FAILFAST").csv(path)


def _write_lines(lines: DataFrame, path: str) -> None:
    """One formatted line per row, keeping the frame's order: a sorted frame is range
    partitioned, so its part files in name order hold the lines in order."""
    lines.write.mode("overwrite").text(path)


def actors_report_job(spark: SparkSession, source_csv: str, target: str) -> DataFrame:
    """Reads the quoted actor CSV and writes five text reports under ``target``:
    most movies, mean top gross, best average, top-movie frequencies and the
    ranking by total gross. Returns (report, n_lines) read back from the files."""
    actors = read_actor_csv(spark, source_csv)
    reports = {
        "most_movies": actor_most_movies(actors).select(
            F.format_string("%s has the most movies: %d", "actor", "n_movies").alias("value")),
        "mean_top_gross": top_movie_mean_gross(actors).select(
            F.format_string("Mean gross of the top movies: %.2f", "mean_gross").alias("value")),
        "best_average": actor_best_average(actors).select(
            F.format_string("%s has the best gross per movie: %s", "actor",
                            F.col("avg_per_movie").cast("string")).alias("value")),
        "top_movie_frequencies": top_movie_frequencies(actors).select(
            F.format_string("%s: %d actors", F.coalesce("top_movie", F.lit("")), "n").alias("value")),
        "by_total_gross": actors_by_total_gross(actors).select(
            F.format_string("%s - %d", "actor", "total_gross").alias("value")),
    }
    out = None
    for name, lines in reports.items():
        path = f"{target.rstrip('/')}/{name}"
        _write_lines(lines, path)
        counted = spark.read.text(path).agg(F.count(F.lit(1)).alias("n_lines")) \
            .select(F.lit(name).alias("report"), "n_lines")
        out = counted if out is None else out.unionByName(counted)
    return out


def _actors(spark: SparkSession, folder: str) -> DataFrame:
    return actor_table(read_table(spark, folder, "api_titles"))


def actor_most_movies_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return actor_most_movies(_actors(spark, folder))


def top_movie_mean_gross_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_movie_mean_gross(_actors(spark, folder))


def actor_best_average_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return actor_best_average(_actors(spark, folder))


def top_movie_frequencies_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_movie_frequencies(_actors(spark, folder))


def actors_by_total_gross_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return actors_by_total_gross(_actors(spark, folder))


_ACTORS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY media_type, id
                                              ORDER BY fetched_at DESC, page, position) AS rn FROM api_titles)
  WHERE rn = 1 AND media_type = 'movie' AND revenue > 0),
credits AS (SELECT DISTINCT actor, id, title, revenue
            FROM (SELECT id, title, revenue, unnest("cast").name AS actor FROM latest) WHERE actor IS NOT NULL),
actors AS (
  SELECT actor, count(*) AS n_movies, sum(revenue) AS total_gross,
         CAST(CAST((200 * CAST(sum(revenue) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,2)) * 0.01
              AS DECIMAL(38,2)) AS avg_per_movie,
         arg_max(title, (revenue, -id)) AS top_movie, max(revenue) AS top_gross
  FROM credits GROUP BY actor)
"""

ACTOR_MOST_MOVIES_SQL = _ACTORS_SQL + \
    "SELECT actor, n_movies FROM actors WHERE n_movies > 0 ORDER BY n_movies DESC, actor LIMIT 1"
TOP_MOVIE_MEAN_GROSS_SQL = _ACTORS_SQL + "SELECT coalesce(avg(top_gross), 0.0) AS mean_gross FROM actors"
ACTOR_BEST_AVERAGE_SQL = _ACTORS_SQL + \
    "SELECT actor, avg_per_movie FROM actors WHERE avg_per_movie > 0 ORDER BY avg_per_movie DESC, actor LIMIT 1"
TOP_MOVIE_FREQUENCIES_SQL = _ACTORS_SQL + "SELECT top_movie, count(*) AS n FROM actors GROUP BY top_movie"
ACTORS_BY_TOTAL_GROSS_SQL = _ACTORS_SQL + "SELECT actor, total_gross FROM actors"
