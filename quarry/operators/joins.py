"""Join operators beyond a plain equi-join.

Joins are left to Catalyst and adaptive execution: a side whose size is
known to be under the broadcast threshold (statically, or at run time from
shuffle statistics) is broadcast, otherwise both sides shuffle on the key and
skewed partitions are split. Plans hint a broadcast only for results with a
fixed bound, such as a one-row pick.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def join_chain(df: DataFrame, links: Sequence[tuple[DataFrame, str | Sequence[str]]],
               how: str = "inner") -> DataFrame:
    """Joins a foreign-key chain: each (dimension, key) pair in turn."""
    out = df
    for dim, on in links:
        out = out.join(dim, on, how)
    return out


def override_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_value: str, right_value: str, out: str) -> DataFrame:
    """Left join where, on a match, the right value wins even when it is NULL.

    This is not ``coalesce``: a matched right row with a NULL value yields
    NULL. Every matching right row gives an output row.
    """
    r = right.select(F.col(right_key).alias("__rk"), F.col(right_value).alias("__rv"),
                     F.lit(True).alias("__matched"))
    joined = left.join(r, left[left_key] == r["__rk"], "left")
    return joined.withColumn(out, F.when(F.col("__matched"), F.col("__rv")).otherwise(F.col(left_value))) \
        .drop("__rk", "__rv", "__matched")


def exists_in(left: DataFrame, right: DataFrame, on: Column | str | Sequence[str], negate: bool = False) -> DataFrame:
    """Rows of ``left`` with (or without) a match in ``right``; a semi or anti join that
    keeps ``left``'s columns in their order."""
    return left.join(right, on, "left_anti" if negate else "left_semi").select(*left.columns)
