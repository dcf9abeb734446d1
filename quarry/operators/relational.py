"""Row selection operators: best row per key, top-k, extremes and groups.

All of them are expressed so that Catalyst can plan them without a global
sort or a single-task stage:

* ``best_row_per_key`` filters ``row_number() == 1`` directly, which Spark
  plans as a partial ``WindowGroupLimit`` before the shuffle, so a hot key
  ships one row per map partition instead of all of its rows.
* ``top_k`` keeps ``limit`` right after ``orderBy``, which becomes
  ``TakeOrderedAndProject``: each task keeps its own k best rows and only
  those reach the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.common import as_col

_RANK = "__rank"


def best_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps, for each key, the first row under ``order``; ``order`` must break ties
    so the choice does not depend on partitioning."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (a top-k report; the limit is the feature)."""
    return df.orderBy(*order).limit(k)


def row_at_extreme(df: DataFrame, by: str, largest: bool, tie: Sequence[Column]) -> DataFrame:
    """The single row with the largest (or smallest) non-null ``by``; ties go to ``tie``."""
    primary = F.col(by).desc() if largest else F.col(by).asc()
    return top_k(df.filter(F.col(by).isNotNull()), [primary, *tie], 1)


def top_group(df: DataFrame, keys: Sequence[str], measure: Column, largest: bool = True,
              tie: Sequence[Column] | None = None, name: str = "measure") -> DataFrame:
    """The group with the best aggregate ``measure``; ties go to the smaller keys."""
    grouped = df.groupBy(*keys).agg(measure.alias(name))
    primary = F.col(name).desc_nulls_last() if largest else F.col(name).asc_nulls_last()
    tie = list(tie) if tie is not None else [F.col(k).asc_nulls_last() for k in keys]
    return top_k(grouped, [primary, *tie], 1)


def scalar(df: DataFrame, expr: Column) -> Column:
    """A lazily evaluated one-value subquery, e.g. a grand total to divide by.

    It is planned as a scalar subquery, not a cross join, and never passes
    through the Python driver.
    """
    return df.select(expr).scalar()


def share_of_total(df: DataFrame, key: str | Sequence[str], measure: Column, name: str = "n",
                   share_name: str = "share", scale: float = 100.0) -> DataFrame:
    """Per-group measure and its percentage of the grand total; rows without a key are left out of both."""
    keys = [key] if isinstance(key, str) else list(key)
    grouped = df.dropna(subset=keys).groupBy(*keys).agg(measure.alias(name))
    total = scalar(grouped, F.sum(name))
    return grouped.withColumn(
        share_name, F.try_divide(F.col(name).cast("double") * F.lit(scale), total.cast("double")))


def collapse_rare(df: DataFrame, col: str, numerator: int, denominator: int, label: str = "Other",
                  total: Column | None = None) -> DataFrame:
    """Relabels values whose share of rows is strictly below numerator/denominator.

    NULL is no value: it stays NULL, and its rows don't count in the total unless
    another ``total`` is given.

    The comparison is done in integers, ``denominator * n < numerator * total``,
    so a threshold like 1.7% has no floating-point edge. Counting is one
    partial aggregation; the per-value counts are small and joined back.
    """
    counts = df.dropna(subset=[col]).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    total = scalar(counts, F.sum("__n")) if total is None else total
    rare = counts.filter(F.lit(denominator) * F.col("__n") < F.lit(numerator) * total) \
        .select(F.col(col).alias("__rare_value"), F.lit(True).alias("__is_rare"))
    joined = df.join(rare, df[col] == rare["__rare_value"], "left")
    return joined.withColumn(col, F.when(F.col("__is_rare"), F.lit(label)).otherwise(F.col(col))) \
        .drop("__rare_value", "__is_rare")


def sample_by_hash(df: DataFrame, key: str, k: int, seed: str) -> DataFrame:
    """A seeded uniform pick of ``k`` rows that does not depend on partitioning.

    Each row's draw is the hex SHA-1 of ``seed|key``; the ``k`` smallest draws
    win. The pick is a top-k, so only ``k`` rows per task are kept.
    """
    draw = F.sha1(F.concat(F.lit(seed), F.lit("|"), as_col(key).cast("string")))
    return top_k(df.withColumn("__draw", draw), [F.col("__draw").asc(), as_col(key).asc()], k).drop("__draw")
