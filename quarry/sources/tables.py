"""Loading the lake's Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Parquet keeps filter pushdown and column pruning."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
