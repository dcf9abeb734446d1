"""Baby-name frequency reports.

The names file is a CSV read as text: ``given_name``, ``sex``, ``total``
(registrations) and ``birth_year``. The classic job counts *rows* per name,
year and sex; ``names_total_registrations`` is the report that actually sums
the ``total`` column. Years are read as whole numbers, other text giving NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import whole_number
from quarry.operators.relational import best_row_per_key, scalar, top_k
from quarry.sources.files import read_csv
from quarry.sources.tables import read_table

NAME_COLUMNS = ["given_name", "sex", "total", "birth_year"]


def read_names_csv(spark: SparkSession, path: str) -> DataFrame:
    """The names CSV with its header, every column as text exactly as written."""
    return read_csv(spark, path)


def names_profile(names: DataFrame) -> DataFrame:
    """One row per column in file order: its name, its type and the row count."""
    n = names.agg(F.count(F.lit(1)).alias("n_rows"))
    columns = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"),
                                 F.lit(f.dataType.simpleString()).alias("column_type"))
                        for i, f in enumerate(names.schema.fields)])
    return n.select(F.inline(columns), "n_rows").orderBy("pos").drop("pos")


def names_by_year_sex(names: DataFrame) -> DataFrame:
    """Rows per (birth_year, sex) as written; the total column is not summed."""
    return names.groupBy(whole_number("birth_year", "int").alias("birth_year"), "sex") \
        .agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.col("birth_year").asc_nulls_last(), F.col("sex").asc_nulls_last())


def upper_names(names: DataFrame) -> DataFrame:
    """Names upper-cased (full Unicode, spaces kept), years as whole numbers."""
    return names.select(F.upper("given_name").alias("given_name"), "sex", "total",
                        whole_number("birth_year", "int").alias("birth_year"))


def names_latest_first(names: DataFrame) -> DataFrame:
    """Every row, names upper-cased, latest year first (NULL years last).

    Name, sex and total follow the year as sort keys: they keep the order
    reproducible and let the range partitioner split a very common year
    across several tasks instead of sending all its rows to one.
    """
    return upper_names(names).orderBy(F.col("birth_year").desc_nulls_last(), F.col("given_name").asc_nulls_last(),
                                      F.col("sex").asc_nulls_last(), F.col("total").asc_nulls_last())


def names_top_by_sex(names: DataFrame) -> DataFrame:
    """For 'F' and for 'M', the (upper-cased name, year) with the most rows; ties to the
    first name, then the earlier year."""
    rows = upper_names(names).filter(F.col("sex").isin("F", "M"))
    counts = rows.groupBy("sex", "given_name", "birth_year").agg(F.count(F.lit(1)).alias("n"))
    return best_row_per_key(counts, ["sex"], [F.col("n").desc(), F.col("given_name").asc(),
                                              F.col("birth_year").asc_nulls_last()]) \
        .select("sex", "given_name", "birth_year", "n")


def names_earliest_rows(names: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the smallest readable year; ties by name, sex and total."""
    rows = upper_names(names).filter(F.col("birth_year").isNotNull())
    return top_k(rows, [F.col("birth_year").asc(), F.col("given_name").asc_nulls_last(),
                        F.col("sex").asc_nulls_last(), F.col("total").asc_nulls_last()], k)


def names_total_registrations(names: DataFrame) -> DataFrame:
    """Registrations summed per trimmed upper-cased name, upper-cased sex and year."""
    rows = names.select(F.upper(F.trim("given_name")).alias("given_name"), F.upper("sex").alias("sex"),
                        whole_number("birth_year", "int").alias("birth_year"),
                        whole_number("total", "bigint").alias("total"))
    return rows.groupBy("given_name", "sex", "birth_year").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("registrations"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_frequent_names(names: DataFrame, support_percent: float = 1.0) -> DataFrame:
    """Names holding at least ``support_percent`` of all rows, with their share.

    Counting is a grouped aggregate with map-side combining, so its shuffle
    carries one row per distinct name per task; the shares are exact, which is
    within any stated error bound.
    """
    keyed = names.select(F.upper(F.trim("given_name")).alias("given_name"))
    counts = keyed.groupBy("given_name").agg(F.count(F.lit(1)).alias("__n"))
    total = scalar(names, F.count(F.lit(1)))
    share = F.lit(100.0) * F.col("__n") / total
    return counts.select("given_name", share.alias("est_share")).filter(F.col("est_share") >= support_percent)


def name_popularity_trend(names: DataFrame) -> DataFrame:
    """Registrations per trimmed, upper-cased name and decade of birth, with the name's
    percentage of its decade's registrations.

    Decade totals are a grouped aggregate joined back, not a window, so a decade
    holding most rows is not sent to a single task.
    """
    rows = names.select(F.upper(F.trim("given_name")).alias("given_name"),
                        (F.floor(whole_number("birth_year", "int") / 10) * 10).cast("int").alias("decade"),
                        whole_number("total", "bigint").alias("total")).filter(F.col("decade").isNotNull())
    per_name = rows.groupBy("given_name", "decade").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("registrations"),
        F.count(F.lit(1)).alias("n_rows"))
    per_decade = per_name.groupBy("decade").agg(F.sum("registrations").alias("__decade_total"))
    return per_name.join(per_decade, "decade").select(
        "given_name", "decade", "registrations", "n_rows",
        F.try_divide(F.lit(100.0) * F.col("registrations"), F.col("__decade_total").cast("double"))
        .alias("decade_share"))


NAME_POPULARITY_TREND_SQL = """
WITH r AS (SELECT upper(trim(given_name)) AS given_name,
                  CAST(floor(TRY_CAST(birth_year AS INTEGER) / 10) * 10 AS INTEGER) AS decade,
                  TRY_CAST(total AS BIGINT) AS total
           FROM name_counts WHERE TRY_CAST(birth_year AS INTEGER) IS NOT NULL),
n AS (SELECT given_name, decade, CAST(coalesce(sum(total), 0) AS BIGINT) AS registrations, count(*) AS n_rows
      FROM r GROUP BY ALL)
SELECT given_name, decade, registrations, n_rows,
       CASE WHEN sum(registrations) OVER (PARTITION BY decade) = 0 THEN NULL
            ELSE 100.0 * registrations / sum(registrations) OVER (PARTITION BY decade) END AS decade_share
FROM n
"""


def export_names(names: DataFrame, target: str) -> None:
    """Writes upper-cased names as JSON lines partitioned by sex, then birth_year as written,
    replacing any earlier export. NULL values go to the default partition.

    A rebalance on the partition columns lets adaptive execution size the
    write: small (sex, year) groups are coalesced into few files, and a very
    common one is split across several tasks instead of landing on one.
    """
    rows = names.select(F.upper("given_name").alias("given_name"), "total", "sex", "birth_year")
    rows.hint("rebalance", "sex", "birth_year").write.mode("overwrite") \
        .option("partitionOverwriteMode", "static").partitionBy("sex", "birth_year").option("ignoreNullFields", False).json(target)


def read_names_export(spark: SparkSession, target: str) -> DataFrame:
    """The export read back, partition values as text."""
    return spark.read.schema("given_name string, total string, sex string, birth_year string").json(target)


def names_export_job(spark: SparkSession, source_csv: str, target: str) -> DataFrame:
    """Reads the names CSV, writes the partitioned export and returns it read back."""
    export_names(read_names_csv(spark, source_csv), target)
    return read_names_export(spark, target)


def names_report_job(spark: SparkSession, source_csv: str, target: str) -> DataFrame:
    """The whole names job: loads the CSV, prints its schema and row count, writes the
    count, ranking and sample reports as JSON, and exports partitioned JSON.

    The source is read once and persisted for the several reports. Returns
    one row per written report with its row count read back.
    """
    names = read_names_csv(spark, source_csv).persist()
    try:
        names.printSchema()
        print(f"rows: {names.count()}")
        reports = {
            "profile": names_profile(names),
            "by_year_sex": names_by_year_sex(names),
            "top_by_sex": names_top_by_sex(names),
            "earliest_rows": names_earliest_rows(names),
        }
        for name, df in reports.items():
            df.repartition(1).write.mode("overwrite").option("ignoreNullFields", False) \
                .json(f"{target.rstrip('/')}/reports/{name}")
        export_names(names, f"{target.rstrip('/')}/export")
    finally:
        names.unpersist()
    out = None
    for name in [*reports, "export"]:
        if name == "export":
            written = read_names_export(spark, f"{target.rstrip('/')}/export")
        else:
            written = spark.read.json(f"{target.rstrip('/')}/reports/{name}")
        one = written.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("report"), "n_rows")
        out = one if out is None else out.unionByName(one)
    return out


def _names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_counts").select(*NAME_COLUMNS)


def names_profile_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return names_profile(_names(spark, folder))


def names_by_year_sex_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return names_by_year_sex(_names(spark, folder))


def names_latest_first_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return names_latest_first(_names(spark, folder))


def names_top_by_sex_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return names_top_by_sex(_names(spark, folder))


def names_earliest_rows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return names_earliest_rows(_names(spark, folder))


def names_total_registrations_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return names_total_registrations(_names(spark, folder))


def approx_frequent_names_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_frequent_names(_names(spark, folder))


NAMES_PROFILE_SQL = """
SELECT column_name, 'string' AS column_type, (SELECT count(*) FROM name_counts) AS n_rows
FROM (VALUES ('given_name'), ('sex'), ('total'), ('birth_year')) v(column_name)
"""
NAMES_BY_YEAR_SEX_SQL = """
SELECT TRY_CAST(birth_year AS INTEGER) AS birth_year, sex, count(*) AS n FROM name_counts GROUP BY ALL
"""
NAMES_LATEST_FIRST_SQL = """
SELECT upper(given_name) AS given_name, sex, total, TRY_CAST(birth_year AS INTEGER) AS birth_year FROM name_counts
"""
NAMES_TOP_BY_SEX_SQL = """
SELECT sex, given_name, birth_year, n FROM (
  SELECT *, row_number() OVER (PARTITION BY sex ORDER BY n DESC, given_name, birth_year NULLS LAST) AS rn
  FROM (SELECT sex, upper(given_name) AS given_name, TRY_CAST(birth_year AS INTEGER) AS birth_year, count(*) AS n
        FROM name_counts WHERE sex IN ('F', 'M') GROUP BY ALL))
WHERE rn = 1
"""
NAMES_EARLIEST_ROWS_SQL = """
SELECT upper(given_name) AS given_name, sex, total, TRY_CAST(birth_year AS INTEGER) AS birth_year
FROM name_counts WHERE TRY_CAST(birth_year AS INTEGER) IS NOT NULL
ORDER BY birth_year, given_name NULLS LAST, sex NULLS LAST, total NULLS LAST LIMIT 10
"""
NAMES_TOTAL_REGISTRATIONS_SQL = """
SELECT upper(trim(given_name)) AS given_name, upper(sex) AS sex, TRY_CAST(birth_year AS INTEGER) AS birth_year,
       CAST(coalesce(sum(TRY_CAST(total AS BIGINT)), 0) AS BIGINT) AS registrations, count(*) AS n_rows
FROM name_counts GROUP BY ALL
"""


def name_popularity_trend_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return name_popularity_trend(_names(spark, folder))
