"""Admissions summary answered directly over CSV files.

The admissions file holds monthly records as text: ``year``, ``month`` and
``total``. The summary counts one year's records and those whose total
exceeds a threshold, comparing numbers, not text (as text '4' > '30').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import whole_number
from quarry.sources.files import sql_over_csv, write_csv

ADMISSIONS_VIEW = "admissions"


def admissions_summary(admissions: DataFrame, year: int = 2016, threshold: int = 30) -> DataFrame:
    """total_rows: records of ``year``; high_count: those with total above ``threshold``;
    both 0 when the year has none."""
    rows = admissions.filter(whole_number("year", "int") == F.lit(year))
    return rows.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count_if(whole_number("total", "bigint") > F.lit(threshold)).alias("high_count"))


def admissions_summary_sql(year: int = 2016, threshold: int = 30, view: str = ADMISSIONS_VIEW) -> str:
    """The same summary as Spark SQL over a view of the CSV text."""
    return (f"SELECT count(*) AS total_rows, "
            f"count_if(try_cast(total AS BIGINT) > {int(threshold)}) AS high_count "
            f"FROM {view} WHERE try_cast(year AS INT) = {int(year)}")


def admissions_summary_job(spark: SparkSession, source_csv: str, export_path: str, year: int = 2016,
                           threshold: int = 30) -> DataFrame:
    """Answers the summary over the CSV files in place (no load step) and exports the
    one-row result as CSV with a header. Returns the exported result read back."""
    result = sql_over_csv(spark, source_csv, ADMISSIONS_VIEW, admissions_summary_sql(year, threshold))
    write_csv(result.coalesce(1), export_path)
    return spark.read.schema("total_rows bigint, high_count bigint").option("header", True).csv(export_path)
