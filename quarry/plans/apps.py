"""App-store listing: cleaning, quarantine and reports.

The listing is a scrape where every field is text. Reports build on three
stages, each a DataFrame derived from the one before:

* ``cleaned``: exact repeats dropped (the first line in file order is kept),
  installs parsed and unparseable rows dropped, other fields parsed leniently;
* ``relabelled``: categories holding under 1.7% of cleaned rows become 'Other';
* ``unique``: one row per app name, its most-reviewed row.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import english_date, lenient_decimal, lenient_double, remove_chars, whole_number
from quarry.operators.relational import best_row_per_key, collapse_rare, sample_by_hash, scalar, top_k
from quarry.operators.sets import first_of_copies
from quarry.sources.tables import read_table

# Rare categories: strictly below 17/1000 (1.7%) of cleaned rows.
RARE_NUMERATOR, RARE_DENOMINATOR = 17, 1000
OTHER = "Other"
MATURE = "Mature 17+"

CLEAN_COLUMNS = ["line_no", "app", "category", "rating", "reviews", "installs", "price", "content_rating",
                 "last_updated"]


def _installs(col: str = "installs"):
    return whole_number(remove_chars(col, "+,"), "bigint")


def apps_clean(listings: DataFrame) -> DataFrame:
    """The cleaned stage: one row per kept line with typed fields."""
    unique_lines = first_of_copies(listings, "line_no")
    parsed = unique_lines.select(
        "line_no", "app", "category",
        lenient_double("rating").alias("rating"),
        whole_number("reviews", "bigint").alias("reviews"),
        _installs().alias("installs"),
        lenient_decimal(remove_chars("price", "$"), 18, 2).alias("price"),
        "content_rating",
        english_date("last_updated").alias("last_updated"))
    return parsed.filter(F.col("installs").isNotNull())


def apps_rejected_rows(listings: DataFrame) -> DataFrame:
    """Lines the cleaning drops, with the reason: 'duplicate' when an equal line (all
    columns but line_no) comes earlier, else 'bad_installs'. Together with the
    cleaned stage the lines cover the listing exactly once."""
    others = [c for c in listings.columns if c != "line_no"]
    firsts = listings.groupBy(*others).agg(F.min("line_no").alias("__first")).select("__first")
    flagged = listings.select("line_no", "installs").join(firsts, F.col("line_no") == F.col("__first"), "left")
    reason = F.when(F.col("__first").isNull(), F.lit("duplicate")) \
        .when(_installs().isNull(), F.lit("bad_installs"))
    return flagged.select("line_no", reason.alias("reason"), "installs").filter(F.col("reason").isNotNull())


def apps_quarantine_job(listings: DataFrame, trusted_path: str, quarantine_path: str) -> DataFrame:
    """Writes the cleaned listing to ``trusted_path`` and the rejected lines, with their
    reasons, to the quarantine table at ``quarantine_path`` (both Parquet, replacing
    earlier output). Returns the quarantine table read back."""
    apps_clean(listings).write.mode("overwrite").parquet(trusted_path)
    apps_rejected_rows(listings).write.mode("overwrite").parquet(quarantine_path)
    return listings.sparkSession.read.parquet(quarantine_path)


def relabelled(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with rare categories relabelled 'Other'; every cleaned row counts in the total."""
    return collapse_rare(cleaned, "category", RARE_NUMERATOR, RARE_DENOMINATOR, OTHER, scalar(cleaned, F.count(F.lit(1))))


def unique_apps(cleaned: DataFrame) -> DataFrame:
    """The unique stage: per app name, the row with the most reviews
    (NULL reviews lose; ties to the smaller line number)."""
    return best_row_per_key(cleaned, ["app"],
                            [F.col("reviews").desc_nulls_last(), F.col("line_no").asc()])


def apps_top_installs(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """The k cleaned rows with the most installs; ties to the smaller line number."""
    return top_k(cleaned, [F.col("installs").desc(), F.col("line_no").asc()], k).select("line_no", "app", "installs")


def apps_category_share(cleaned: DataFrame) -> DataFrame:
    """Rows per category after folding rare ones into 'Other', with percentages."""
    rows = relabelled(cleaned)
    counts = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    total = scalar(counts, F.sum("n"))
    return counts.select("category", "n", (F.lit(100.0) * F.col("n") / total).alias("share")) \
        .orderBy(F.col("n").desc(), F.col("category").asc_nulls_last())


def apps_most_expensive(cleaned: DataFrame) -> DataFrame:
    """The whole relabelled row with the highest price; ties to the smaller line number."""
    rows = relabelled(cleaned).filter(F.col("price").isNotNull())
    return top_k(rows, [F.col("price").desc(), F.col("line_no").asc()], 1).select(*CLEAN_COLUMNS)


def apps_mature_count(cleaned: DataFrame, rating: str = MATURE) -> DataFrame:
    """Cleaned rows rated exactly ``rating``, before one row per app is chosen."""
    return cleaned.agg(F.count_if(F.col("content_rating") == F.lit(rating)).alias("n"))


def apps_top_reviews(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The k apps of the unique stage with the most reviews; ties by app name."""
    rows = unique_apps(cleaned).filter(F.col("reviews").isNotNull())
    return top_k(rows, [F.col("reviews").desc(), F.col("app").asc()], k).select("app", "reviews")


def apps_category_mean_reviews(cleaned: DataFrame) -> DataFrame:
    """Mean reviews per category over the unique stage, 'Other' included."""
    rows = unique_apps(relabelled(cleaned)).filter(F.col("reviews").isNotNull())
    return rows.groupBy("category").agg(F.avg("reviews").alias("mean_reviews")) \
        .orderBy(F.col("mean_reviews").desc(), F.col("category").asc_nulls_last())


def apps_oldest_update(cleaned: DataFrame) -> DataFrame:
    """The app of the unique stage with the earliest update date; ties by app name."""
    rows = unique_apps(cleaned).filter(F.col("last_updated").isNotNull())
    return top_k(rows, [F.col("last_updated").asc(), F.col("app").asc()], 1).select("app", "last_updated")


def apps_content_rating_counts(cleaned: DataFrame) -> DataFrame:
    """Apps of the unique stage per non-null content rating, most first."""
    rows = unique_apps(cleaned).filter(F.col("content_rating").isNotNull())
    return rows.groupBy("content_rating").agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.col("n").desc(), F.col("content_rating").asc())


def apps_reviews_vs_rating(cleaned: DataFrame) -> DataFrame:
    """Reviews in millions against rating, for unique-stage apps where both are numbers."""
    rows = unique_apps(cleaned).filter(F.col("reviews").isNotNull() & F.col("rating").isNotNull())
    return rows.select("app", (F.col("reviews").cast("double") / F.lit(1e6)).alias("reviews_millions"), "rating")


def sample_rows(listings: DataFrame, k: int = 5, seed: str = "42") -> DataFrame:
    """A seeded uniform pick of k listing lines, independent of partitioning."""
    return sample_by_hash(listings, "line_no", k, seed)


def app_rating_model(cleaned: DataFrame, test_percent: int = 20, reg_param: float = 1.0) -> DataFrame:
    """Learns an app's rating from category, reviews, installs, price and content rating.

    Rows with a rating are split by a hash of the line number (stable across
    runs and partitionings) into training and held-out rows. A ridge-regularized
    linear regression on one-hot category and content rating, log reviews, log
    installs and price is trained with Spark ML (its normal equations are summed
    across the training rows' partitions); the result is one row of held-out metrics next to the
    mean-rating baseline, so a reader can see whether the features carry signal.
    Regularization keeps the model from doing worse than the mean when they do not.
    """
    rows = cleaned.filter(F.col("rating").isNotNull()).select(
        "line_no", "rating",
        F.coalesce("category", F.lit("unknown")).alias("category"),
        F.coalesce("content_rating", F.lit("unknown")).alias("content_rating"),
        F.log1p(F.coalesce(F.col("reviews"), F.lit(0)).cast("double")).alias("log_reviews"),
        F.log1p(F.col("installs").cast("double")).alias("log_installs"),
        F.coalesce(F.col("price").cast("double"), F.lit(0.0)).alias("price"),
        (F.abs(F.xxhash64("line_no")) % 100 < test_percent).alias("held_out"))
    train = rows.filter(~F.col("held_out"))
    test = rows.filter(F.col("held_out"))
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in ("category", "content_rating")]
    encoder = OneHotEncoder(inputCols=["category_idx", "content_rating_idx"],
                            outputCols=["category_vec", "content_rating_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["category_vec", "content_rating_vec", "log_reviews", "log_installs",
                                           "price"], outputCol="features")
    prepared_train = train
    fitted = []
    for stage in [*indexers, encoder]:
        model = stage.fit(prepared_train)
        fitted.append(model)
        prepared_train = model.transform(prepared_train)
    prepared_train = assembler.transform(prepared_train)
    regressor = LinearRegression(featuresCol="features", labelCol="rating", regParam=reg_param, elasticNetParam=0.0,
                                 standardization=True)
    model = regressor.fit(prepared_train)
    prepared_test = test
    for m in fitted:
        prepared_test = m.transform(prepared_test)
    predictions = model.transform(assembler.transform(prepared_test))
    mean_rating = scalar(train, F.avg("rating"))
    evaluator = RegressionEvaluator(labelCol="rating", predictionCol="prediction", metricName="rmse")
    rmse = evaluator.evaluate(predictions) if not test.isEmpty() else None
    metrics = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("rating") - mean_rating, 2))).alias("baseline_rmse"))
    n_train = scalar(train, F.count(F.lit(1)))
    return metrics.select(F.lit("ridge_linear_regression").alias("model"), n_train.alias("n_train"), "n_test",
                          F.lit(rmse).cast("double").alias("rmse"), "baseline_rmse")


# DuckDB statements stating what each report returns, used to test the plans above.
APPS_CLEAN_SQL_STAGES = """
WITH firsts AS (
  SELECT min(line_no) AS line_no, app, category, rating, reviews, installs, price, content_rating, last_updated
  FROM app_listings
  GROUP BY app, category, rating, reviews, size, installs, app_type, price, content_rating, genres,
           last_updated, current_ver, android_ver),
clean AS (
  SELECT line_no, app, category,
         CASE WHEN isnan(TRY_CAST(rating AS DOUBLE)) OR isinf(TRY_CAST(rating AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(rating AS DOUBLE) END AS rating,
         TRY_CAST(reviews AS BIGINT) AS reviews,
         TRY_CAST(replace(replace(installs, '+', ''), ',', '') AS BIGINT) AS installs,
         TRY_CAST(replace(price, '$', '') AS DECIMAL(18,2)) AS price,
         content_rating,
         CAST(try_strptime(last_updated, '%B %-d, %Y') AS DATE) AS last_updated
  FROM firsts
  WHERE TRY_CAST(replace(replace(installs, '+', ''), ',', '') AS BIGINT) IS NOT NULL),
counts AS (SELECT category, count(*) AS n FROM clean GROUP BY category),
rel AS (
  SELECT c.* REPLACE (CASE WHEN c.category IS NOT NULL AND 1000 * k.n < 17 * (SELECT count(*) FROM clean) THEN 'Other'
                           ELSE c.category END AS category)
  FROM clean c JOIN counts k ON c.category IS NOT DISTINCT FROM k.category),
uniq AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY app ORDER BY reviews DESC NULLS LAST, line_no) AS rn FROM rel)
  WHERE rn = 1)
"""

APPS_CLEAN_SQL = APPS_CLEAN_SQL_STAGES + "SELECT * FROM clean"
APPS_TOP_INSTALLS_SQL = APPS_CLEAN_SQL_STAGES + \
    "SELECT line_no, app, installs FROM clean ORDER BY installs DESC, line_no LIMIT 5"
APPS_CATEGORY_SHARE_SQL = APPS_CLEAN_SQL_STAGES + """
SELECT category, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM rel) AS share
FROM rel GROUP BY category"""
APPS_MOST_EXPENSIVE_SQL = APPS_CLEAN_SQL_STAGES + \
    "SELECT * FROM rel WHERE price IS NOT NULL ORDER BY price DESC, line_no LIMIT 1"
APPS_MATURE_COUNT_SQL = APPS_CLEAN_SQL_STAGES + \
    "SELECT count(*) FILTER (WHERE content_rating = 'Mature 17+') AS n FROM clean"
APPS_TOP_REVIEWS_SQL = APPS_CLEAN_SQL_STAGES + \
    "SELECT app, reviews FROM uniq WHERE reviews IS NOT NULL ORDER BY reviews DESC, app LIMIT 10"
APPS_CATEGORY_MEAN_REVIEWS_SQL = APPS_CLEAN_SQL_STAGES + """
SELECT category, avg(reviews) AS mean_reviews FROM uniq WHERE reviews IS NOT NULL GROUP BY category"""
APPS_OLDEST_UPDATE_SQL = APPS_CLEAN_SQL_STAGES + """
SELECT app, last_updated FROM uniq WHERE last_updated IS NOT NULL ORDER BY last_updated, app LIMIT 1"""
APPS_CONTENT_RATING_COUNTS_SQL = APPS_CLEAN_SQL_STAGES + """
SELECT content_rating, count(*) AS n FROM uniq WHERE content_rating IS NOT NULL GROUP BY content_rating"""
APPS_REVIEWS_VS_RATING_SQL = APPS_CLEAN_SQL_STAGES + """
SELECT app, reviews / 1000000.0 AS reviews_millions, rating FROM uniq
WHERE reviews IS NOT NULL AND rating IS NOT NULL"""
APPS_REJECTED_ROWS_SQL = """
SELECT line_no, CASE WHEN line_no <> first THEN 'duplicate' ELSE 'bad_installs' END AS reason, installs
FROM (SELECT *, min(line_no) OVER (PARTITION BY app, category, rating, reviews, size, installs, app_type, price,
                                   content_rating, genres, last_updated, current_ver, android_ver) AS first
      FROM app_listings)
WHERE line_no <> first OR TRY_CAST(replace(replace(installs, '+', ''), ',', '') AS BIGINT) IS NULL
"""
SAMPLE_ROWS_SQL = """
SELECT * FROM app_listings ORDER BY sha1('42' || '|' || CAST(line_no AS VARCHAR)), line_no LIMIT 5
"""


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return apps_clean(read_table(spark, folder, "app_listings"))


def apps_clean_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned(spark, folder)


def apps_rejected_rows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.session import work_folder
    out = work_folder(spark, "apps-quarantine")
    return apps_quarantine_job(read_table(spark, folder, "app_listings"), f"{out}/trusted", f"{out}/quarantine")


def apps_top_installs_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return apps_top_installs(_cleaned(spark, folder))


def apps_category_share_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return apps_category_share(_cleaned(spark, folder))


def apps_most_expensive_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return apps_most_expensive(_cleaned(spark, folder))


def apps_mature_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return apps_mature_count(_cleaned(spark, folder))


def apps_top_reviews_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return apps_top_reviews(_cleaned(spark, folder))


def apps_category_mean_reviews_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return apps_category_mean_reviews(_cleaned(spark, folder))


def apps_oldest_update_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return apps_oldest_update(_cleaned(spark, folder))


def apps_content_rating_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return apps_content_rating_counts(_cleaned(spark, folder))


def apps_reviews_vs_rating_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return apps_reviews_vs_rating(_cleaned(spark, folder))


def sample_rows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return sample_rows(read_table(spark, folder, "app_listings"))


def app_rating_model_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return app_rating_model(_cleaned(spark, folder))
