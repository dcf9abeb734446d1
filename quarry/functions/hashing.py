"""Pseudonymization by hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.common import as_col


def sha1_hex(col: Column | str) -> Column:
    """Lower-case hex SHA-1 of the value's UTF-8 text; NULL stays NULL.

    Unsalted: equal inputs give equal digests, so the result pseudonymizes
    but does not anonymize.
    """
    return F.sha1(as_col(col).cast("string"))
