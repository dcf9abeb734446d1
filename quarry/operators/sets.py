"""Set operations: tagged unions and de-duplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import best_row_per_key


def union_tagged(parts: Mapping[str, DataFrame], tag: str = "kind") -> DataFrame:
    """Aligns schemas by name, fills missing columns with NULL, tags each part's
    origin and keeps duplicates (UNION ALL)."""
    out = None
    for label, df in parts.items():
        tagged = df.withColumn(tag, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_tagged needs at least one part")
    return out


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates removed; NULLs compare equal. Idempotent."""
    return df.distinct()


def first_of_copies(df: DataFrame, order_col: str) -> DataFrame:
    """Rows equal in every column but ``order_col`` count once, keeping the smallest
    ``order_col`` (file order). One partial aggregation, skew-safe."""
    others = [c for c in df.columns if c != order_col]
    return df.groupBy(*others).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def newest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """One row per key: the newest under ``newest_first``, which must break ties.

    This is the merge rule of an upsert: applying it to old rows plus new rows
    gives the same table in any order or split, and re-applying changes nothing.
    """
    return best_row_per_key(df, keys, newest_first)
