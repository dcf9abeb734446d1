"""Small shared helpers for column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_col(col: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def typed_null(type_name: str) -> Column:
    """A NULL literal of a given type, for conforming schemas."""
    return F.lit(None).cast(type_name)


def session_timestamps(df: DataFrame) -> DataFrame:
    """Presents naive timestamp columns as Spark TIMESTAMP in the session time zone.

    The lake stores timestamps without a zone (they load as TIMESTAMP_NTZ);
    reports expose them as TIMESTAMP. The wall-clock value is unchanged: it is
    read in the session zone and shown back in it.
    """
    return df.select(*[F.col(f"`{c}`").cast("timestamp").alias(c) if t == "timestamp_ntz" else F.col(f"`{c}`")
                       for c, t in df.dtypes])
