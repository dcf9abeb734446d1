"""Expressions over nested API records: arrays of structs and JSON text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.common import as_col

NOT_AVAILABLE = "N/A"


def lead_name(cast: Column | str, default: str = NOT_AVAILABLE) -> Column:
    """Name of the cast element with the smallest credit_order.

    An empty cast gives ``default``; a lead whose name is NULL gives NULL.
    """
    c = as_col(cast)
    ordered = F.transform(c, lambda e: F.struct(e["credit_order"].alias("o"), e["name"].alias("n")))
    return F.when(F.size(c) == 0, F.lit(default)).otherwise(F.array_min(ordered)["n"])


def first_field_or_default(arr: Column | str, field: str, default: str = NOT_AVAILABLE) -> Column:
    """A field of the array's first element, or ``default`` for an empty array."""
    a = as_col(arr)
    return F.when(F.size(a) > 0, F.get(a, 0)[field]).otherwise(F.lit(default))


def has_all(arr: Column | str, values: Iterable) -> Column:
    """True when the array holds every listed value."""
    a = as_col(arr)
    cond = None
    for v in values:
        term = F.array_contains(a, F.lit(v))
        cond = term if cond is None else cond & term
    return cond if cond is not None else F.lit(True)


def to_json_keep_nulls(struct_col: Column) -> Column:
    """JSON text of a struct, keeping NULL fields, non-ASCII text and microseconds as they are."""
    return F.to_json(struct_col, {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                                  "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})


def parse_json(col: Column | str, schema: str) -> Column:
    """Parses JSON text into a struct of the given DDL schema; bad text gives NULLs."""
    return F.from_json(as_col(col), schema)
