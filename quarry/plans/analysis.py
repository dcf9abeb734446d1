"""Questions over the drama-and-romance shows and the franchise dashboard measures.

Analyses read ``star_shows_unique`` (one row per kind and id), so a title
fetched twice or matched to several catalog rows counts once. Correlations
use covariance over standard deviations with ``try_divide``: a constant side
or fewer than two pairs gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import iso_date
from quarry.operators.relational import scalar, top_k
from quarry.plans.media import api_titles_latest
from quarry.plans.star import MOVIE_KIND, SERIES_KIND, SHOWS_UNIQUE_STAGES_SQL, shows_unique
from quarry.sources.tables import read_table

# Built price index: level 100 in 1960, rising 5 points a year, through 2024.
INDEX_FIRST_YEAR, INDEX_LAST_YEAR, INDEX_BASE, INDEX_STEP = 1960, 2024, 100, 5


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both sides are non-null; NULL with fewer than
    two pairs or a constant side."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xs, ys = F.when(both, xc.cast("double")), F.when(both, yc.cast("double"))
    denom = F.stddev_pop(xs) * F.stddev_pop(ys)
    return F.when((F.count(xs) >= 2) & (denom > 0), F.try_divide(F.covar_pop(xs, ys), denom))


def _release_year() -> Column:
    return F.year(iso_date("release_date"))


def media_long_movie_count(shows: DataFrame, minutes: int = 90, first_year: int = 1980,
                           last_year: int = 1990) -> DataFrame:
    """Movies longer than ``minutes`` released in [first_year, last_year]."""
    movies = shows.filter(F.col("kind") == MOVIE_KIND)
    cond = (F.col("runtime") > minutes) & _release_year().between(first_year, last_year)
    return movies.agg(F.count_if(cond).alias("n"))


def media_longest_movies(shows: DataFrame, first_year: int = 1980, last_year: int = 1990, k: int = 10) -> DataFrame:
    """The k longest movies of the year range; ties to the smaller id."""
    movies = shows.filter((F.col("kind") == MOVIE_KIND) & F.col("runtime").isNotNull()
                          & _release_year().between(first_year, last_year))
    return top_k(movies, [F.col("runtime").desc(), F.col("id").asc()], k).select("id", "title", "runtime")


def media_runtime_effect(shows: DataFrame) -> DataFrame:
    """Correlation of runtime with rating, and with revenue where revenue is known (> 0)."""
    movies = shows.filter((F.col("kind") == MOVIE_KIND) & F.col("runtime").isNotNull())
    known = F.when(F.col("revenue") > 0, F.col("revenue"))
    return movies.agg(F.count(F.lit(1)).alias("n"), pearson("runtime", "vote_average").alias("corr_rating"),
                      pearson(F.when(known.isNotNull(), F.col("runtime")), known).alias("corr_revenue"))


def media_peak_series_year(shows: DataFrame, first_year: int = 1970, last_year: int = 1979) -> DataFrame:
    """The year in range with the most series; ties to the earliest year."""
    series = shows.filter(F.col("kind") == SERIES_KIND).select(_release_year().alias("release_year")) \
        .filter(F.col("release_year").between(first_year, last_year))
    counts = series.groupBy("release_year").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("release_year").asc()], 1)


def media_releases_vs_audience(shows: DataFrame) -> DataFrame:
    """Series released per year with mean popularity and votes, and the correlation across
    years of the release count with mean popularity (the same on every row)."""
    series = shows.filter(F.col("kind") == SERIES_KIND).withColumn("release_year", _release_year()) \
        .filter(F.col("release_year").isNotNull())
    yearly = series.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("popularity").alias("mean_popularity"),
        F.avg(F.col("vote_count").cast("double")).alias("mean_votes"))
    corr = scalar(yearly, pearson("n", "mean_popularity"))
    return yearly.withColumn("corr", corr)


def franchise_movies(latest: DataFrame) -> DataFrame:
    """Newest movie fetches that belong to a franchise (a collection)."""
    return latest.filter((F.col("media_type") == "movie") & F.col("collection").isNotNull())


def franchise_budget_revenue(latest: DataFrame) -> DataFrame:
    """Budget beside revenue per franchise movie; 0 (unknown) becomes NULL."""
    return franchise_movies(latest).select(
        F.col("collection.id").alias("franchise_id"), F.col("collection.name").alias("franchise"), "id", "title",
        _release_year().alias("release_year"),
        F.when(F.col("budget") != 0, F.col("budget")).alias("budget"),
        F.when(F.col("revenue") != 0, F.col("revenue")).alias("revenue"))


def price_index(spark: SparkSession) -> DataFrame:
    """The built price index, one row per year: a 65-row table, safe to broadcast."""
    return spark.range(INDEX_FIRST_YEAR, INDEX_LAST_YEAR + 1).select(
        F.col("id").cast("int").alias("year"),
        (F.lit(INDEX_BASE) + F.lit(INDEX_STEP) * (F.col("id") - INDEX_FIRST_YEAR)).cast("double").alias("level"))


def franchise_inflation_adjusted(latest: DataFrame, target_year: int = 2024) -> DataFrame:
    """Budget and revenue restated at ``target_year`` prices; NULL outside the index."""
    rows = franchise_budget_revenue(latest)
    index = price_index(latest.sparkSession)
    target = scalar(index.filter(F.col("year") == target_year), F.max("level"))
    levels = F.broadcast(index.select(F.col("year").alias("release_year"), F.col("level").alias("__level")))
    joined = rows.join(levels, "release_year", "left")

    def real(amount: str) -> Column:
        return F.col(amount).cast("double") * target / F.col("__level")

    return joined.select("franchise_id", "franchise", "id", "title", "release_year", "budget", "revenue",
                         real("budget").alias("real_budget"), real("revenue").alias("real_revenue"))


def franchise_profit_ranking(latest: DataFrame, target_year: int = 2024) -> DataFrame:
    """Franchises by inflation-adjusted revenue minus budget, over movies with both known.

    Per franchise: movies counted, real budget and revenue summed, their
    difference; most profitable first, ties by franchise id.
    """
    rows = franchise_inflation_adjusted(latest, target_year) \
        .filter(F.col("real_budget").isNotNull() & F.col("real_revenue").isNotNull())
    totals = rows.groupBy("franchise_id").agg(
        F.max("franchise").alias("franchise"), F.count(F.lit(1)).alias("n_movies"),
        F.sum("real_budget").alias("real_budget"), F.sum("real_revenue").alias("real_revenue"))
    return totals.withColumn("real_profit", F.col("real_revenue") - F.col("real_budget")) \
        .orderBy(F.col("real_profit").desc(), F.col("franchise_id").asc())


def franchise_audience_share(latest: DataFrame) -> DataFrame:
    """Each franchise movie's share of its franchise's votes and popularity.

    Franchise totals are a grouped aggregate joined back, so one huge franchise
    does not land in a single window partition.
    """
    movies = franchise_movies(latest).select(F.col("collection.id").alias("franchise_id"),
                                             F.col("collection.name").alias("franchise"), "id", "title",
                                             "vote_count", "popularity")
    totals = movies.groupBy("franchise_id").agg(F.sum("vote_count").alias("__votes"),
                                                F.sum("popularity").alias("__pop"))
    joined = movies.join(totals, "franchise_id")
    return joined.select("franchise_id", "franchise", "id", "title",
                         F.try_divide(F.col("vote_count").cast("double"), F.col("__votes").cast("double"))
                         .alias("vote_share"),
                         F.try_divide(F.col("popularity"), F.col("__pop")).alias("popularity_share"))


def franchise_ratings(api_titles: DataFrame) -> DataFrame:
    """Mean rating per franchise movie over every fetch, named from the newest fetch.

    One aggregation: the newest fetch is picked with ``max_by`` on the fetch
    order, next to the count and the mean, so no window is needed.
    """
    movies = api_titles.filter((F.col("media_type") == "movie") & F.col("collection").isNotNull())
    order = F.struct(F.col("fetched_at"), -F.col("page"), -F.col("position"))
    return movies.groupBy(F.col("collection.id").alias("franchise_id"), "id").agg(
        F.max_by(F.struct(F.col("collection.name").alias("franchise"), F.col("title")), order).alias("__newest"),
        F.count(F.lit(1)).alias("n_fetches"), F.avg("vote_average").alias("rating")) \
        .select("franchise_id", "id", "__newest.franchise", "__newest.title", "n_fetches", "rating")


def runtime_rating_regression(latest: DataFrame) -> DataFrame:
    """Least-squares line vote_average = intercept + slope * runtime over newest movies with
    runtime > 0 and vote_count > 0, with n and r2. The fit is closed-form from
    aggregates, so it is one pass with partial aggregation on every task."""
    rows = latest.filter((F.col("media_type") == "movie") & (F.col("runtime") > 0) & (F.col("vote_count") > 0)
                         & F.col("vote_average").isNotNull())
    x, y = F.col("runtime").cast("double"), F.col("vote_average")
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
                     F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("cxy"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.try_divide(F.col("cxy"), F.col("vx")))
    return stats.select(
        "n", (F.col("my") - slope * F.col("mx")).alias("intercept"), slope.alias("slope"),
        F.when(ok & (F.col("vy") > 0), F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy")))
        .when(ok, F.lit(None).cast("double")).alias("r2"))


def _shows(spark: SparkSession, folder: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return shows_unique(read_table(spark, folder, "api_titles"), read_table(spark, folder, "title_catalog"), carry)


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return api_titles_latest(read_table(spark, folder, "api_titles"))


def media_long_movie_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return media_long_movie_count(_shows(spark, folder))


def media_longest_movies_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return media_longest_movies(_shows(spark, folder))


def media_runtime_effect_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return media_runtime_effect(_shows(spark, folder, ("revenue",)))


def media_peak_series_year_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return media_peak_series_year(_shows(spark, folder))


def media_releases_vs_audience_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return media_releases_vs_audience(_shows(spark, folder))


def franchise_budget_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return franchise_budget_revenue(_latest(spark, folder))


def franchise_inflation_adjusted_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return franchise_inflation_adjusted(_latest(spark, folder))


def franchise_profit_ranking_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return franchise_profit_ranking(_latest(spark, folder))


def franchise_audience_share_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return franchise_audience_share(_latest(spark, folder))


def franchise_ratings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return franchise_ratings(read_table(spark, folder, "api_titles"))


def runtime_rating_regression_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return runtime_rating_regression(_latest(spark, folder))


# DuckDB statements stating what the reports return, used to test the plans above.
_LATEST_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY media_type, id
                                                           ORDER BY fetched_at DESC, page, position) AS rn
                              FROM api_titles) WHERE rn = 1),
fm AS (SELECT * FROM latest WHERE media_type = 'movie' AND collection IS NOT NULL)
"""

MEDIA_LONG_MOVIE_COUNT_SQL = SHOWS_UNIQUE_STAGES_SQL + """
SELECT count(*) FILTER (WHERE runtime > 90 AND year(TRY_CAST(release_date AS DATE)) BETWEEN 1980 AND 1990) AS n
FROM uniq WHERE kind = 'Filme'"""
MEDIA_LONGEST_MOVIES_SQL = SHOWS_UNIQUE_STAGES_SQL + """
SELECT id, title, runtime FROM uniq
WHERE kind = 'Filme' AND runtime IS NOT NULL AND year(TRY_CAST(release_date AS DATE)) BETWEEN 1980 AND 1990
ORDER BY runtime DESC, id LIMIT 10"""
MEDIA_PEAK_SERIES_YEAR_SQL = SHOWS_UNIQUE_STAGES_SQL + """
SELECT CAST(year(TRY_CAST(release_date AS DATE)) AS INTEGER) AS release_year, count(*) AS n FROM uniq
WHERE kind = 'Serie' AND year(TRY_CAST(release_date AS DATE)) BETWEEN 1970 AND 1979
GROUP BY 1 ORDER BY n DESC, release_year LIMIT 1"""
MEDIA_RELEASES_VS_AUDIENCE_SQL = SHOWS_UNIQUE_STAGES_SQL + """,
yearly AS (SELECT CAST(year(TRY_CAST(release_date AS DATE)) AS INTEGER) AS release_year, count(*) AS n,
                  avg(popularity) AS mean_popularity, avg(CAST(vote_count AS DOUBLE)) AS mean_votes
           FROM uniq WHERE kind = 'Serie' AND TRY_CAST(release_date AS DATE) IS NOT NULL GROUP BY 1)
SELECT *, (SELECT CASE WHEN count(*) >= 2 AND stddev_pop(n) > 0 AND stddev_pop(mean_popularity) > 0
                       THEN corr(n, mean_popularity) END FROM yearly) AS corr
FROM yearly"""
FRANCHISE_BUDGET_REVENUE_SQL = _LATEST_SQL + """
SELECT collection.id AS franchise_id, collection.name AS franchise, id, title,
       CAST(year(TRY_CAST(release_date AS DATE)) AS INTEGER) AS release_year,
       nullif(budget, 0) AS budget, nullif(revenue, 0) AS revenue
FROM fm"""
FRANCHISE_INFLATION_ADJUSTED_SQL = _LATEST_SQL + """,
idx AS (SELECT y AS year, 100 + 5 * (y - 1960) AS level FROM range(1960, 2025) t(y)),
rows AS (SELECT collection.id AS franchise_id, collection.name AS franchise, id, title,
                CAST(year(TRY_CAST(release_date AS DATE)) AS INTEGER) AS release_year,
                nullif(budget, 0) AS budget, nullif(revenue, 0) AS revenue FROM fm)
SELECT r.*, r.budget * (SELECT level FROM idx WHERE year = 2024) / CAST(i.level AS DOUBLE) AS real_budget,
       r.revenue * (SELECT level FROM idx WHERE year = 2024) / CAST(i.level AS DOUBLE) AS real_revenue
FROM rows r LEFT JOIN idx i ON r.release_year = i.year"""
FRANCHISE_AUDIENCE_SHARE_SQL = _LATEST_SQL + """
SELECT collection.id AS franchise_id, collection.name AS franchise, id, title,
       CAST(vote_count AS DOUBLE) / nullif(sum(vote_count) OVER (PARTITION BY collection.id), 0) AS vote_share,
       popularity / nullif(sum(popularity) OVER (PARTITION BY collection.id), 0) AS popularity_share
FROM fm"""
FRANCHISE_RATINGS_SQL = """
SELECT collection.id AS franchise_id, id,
       arg_max(collection.name, (fetched_at, -page, -position)) AS franchise,
       arg_max(title, (fetched_at, -page, -position)) AS title,
       count(*) AS n_fetches, avg(vote_average) AS rating
FROM api_titles WHERE media_type = 'movie' AND collection IS NOT NULL
GROUP BY collection.id, id"""
RUNTIME_RATING_REGRESSION_SQL = _LATEST_SQL + """
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(runtime) > 0 THEN regr_intercept(vote_average, runtime) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(runtime) > 0 THEN regr_slope(vote_average, runtime) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(runtime) > 0 AND var_pop(vote_average) > 0
            THEN regr_r2(vote_average, runtime) END AS r2
FROM latest WHERE media_type = 'movie' AND runtime > 0 AND vote_count > 0 AND vote_average IS NOT NULL"""
FRANCHISE_PROFIT_RANKING_SQL = _LATEST_SQL + """,
idx AS (SELECT y AS year, 100 + 5 * (y - 1960) AS level FROM range(1960, 2025) t(y)),
rows AS (SELECT collection.id AS franchise_id, collection.name AS franchise,
                CAST(year(TRY_CAST(release_date AS DATE)) AS INTEGER) AS release_year,
                nullif(budget, 0) AS budget, nullif(revenue, 0) AS revenue FROM fm),
adj AS (SELECT r.franchise_id, r.franchise,
               r.budget * (SELECT level FROM idx WHERE year = 2024) / CAST(i.level AS DOUBLE) AS real_budget,
               r.revenue * (SELECT level FROM idx WHERE year = 2024) / CAST(i.level AS DOUBLE) AS real_revenue
        FROM rows r JOIN idx i ON r.release_year = i.year)
SELECT franchise_id, max(franchise) AS franchise, count(*) AS n_movies, sum(real_budget) AS real_budget,
       sum(real_revenue) AS real_revenue, sum(real_revenue) - sum(real_budget) AS real_profit
FROM adj WHERE real_budget IS NOT NULL AND real_revenue IS NOT NULL GROUP BY franchise_id"""
