"""Lenient and strict parsing of text columns.

Raw zones hold text. These helpers turn it into numbers and dates without
aborting a job on one bad value: ``try_cast`` and ``try_to_date`` give NULL
where a strict cast would raise under ANSI mode. All are built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.common import as_col

# Full English month name, day without padding, four-digit year: 'January 7, 2018'.
ENGLISH_LONG_DATE = "MMMM d, yyyy"


def whole_number(col: Column | str, type_name: str = "int") -> Column:
    """Text read as a whole number of ``type_name``; anything else becomes NULL."""
    return as_col(col).try_cast(type_name)


def strict_number(col: Column | str, type_name: str) -> Column:
    """Text cast to a number; under ANSI mode a bad value fails the job."""
    return as_col(col).cast(type_name)


def lenient_double(col: Column | str) -> Column:
    """Text read as a double; 'NaN', infinities and other text become NULL."""
    value = as_col(col).try_cast("double")
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(None).cast("double")) \
        .otherwise(value)


def lenient_decimal(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Text read as an exact decimal; anything else becomes NULL."""
    return as_col(col).try_cast(f"decimal({precision},{scale})")


def remove_chars(col: Column | str, chars: str) -> Column:
    """Deletes every listed character, e.g. '+' and ',' from '10,000+'."""
    return F.translate(as_col(col), chars, "")


def iso_date(col: Column | str) -> Column:
    """ISO 'yyyy-MM-dd' text as a date; empty or unreadable text becomes NULL."""
    return F.try_to_date(as_col(col), "yyyy-MM-dd")


def english_date(col: Column | str, fmt: str = ENGLISH_LONG_DATE) -> Column:
    """Dates written as 'January 7, 2018'; other text becomes NULL."""
    return F.try_to_date(as_col(col), fmt)
