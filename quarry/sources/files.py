"""Readers and writers for text files: CSV, JSON arrays, JSON lines and plain text.

CSV is read as text unless a schema is given, so a bad value never aborts a
scan; typing happens afterwards with ``try_cast``. Writers keep values exact:
no trimming of surrounding spaces, quotes doubled, NULL as an empty field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.nested import to_json_keep_nulls

# Options that write CSV text unchanged, and those that read it back. An empty field is NULL and a quoted
# empty one is empty text; the reader needs a NULL mark that no field holds to tell them apart.
_EXACT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
EXACT_CSV = _EXACT | {"nullValue": "", "emptyValue": '""'}
READ_EXACT_CSV = _EXACT | {"nullValue": "\u0000", "emptyValue": ""}


def read_csv(spark: SparkSession, path: str, header: bool = True, sep: str = ",", infer: bool = False,
             schema: str | None = None, line_breaks: bool = False) -> DataFrame:
    """A delimited file with a header; text columns unless ``infer`` or a ``schema``.

    ``line_breaks`` allows them inside quoted fields; each file is then read by one task.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("multiLine", line_breaks) \
        .options(**READ_EXACT_CSV)
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def read_quoted_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Standard CSV with quoted fields (a comma inside quotes stays in the field),
    surrounding spaces trimmed, any line ending (CR, LF or CRLF)."""
    return spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True).csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True, mode: str = "overwrite") -> None:
    """Writes CSV keeping every value exact."""
    df.write.mode(mode).option("header", header).option("sep", sep).options(**EXACT_CSV).csv(path)


def write_single_csv(df: DataFrame, path: str, order: Sequence[Column], columns: Sequence[str] | None = None,
                     header: bool = True) -> None:
    """One CSV file in the given order, for report-sized results (one row per seller, say):
    the finished rows are gathered into one task and sorted there, then ``columns`` are written."""
    one = df.repartition(1).sortWithinPartitions(*order)
    if columns:
        one = one.select(*columns)
    one.write.mode("overwrite").option("header", header).options(**EXACT_CSV).csv(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def write_text_lines(lines: DataFrame, path: str, order: Sequence[Column] | None = None,
                     column: str = "value") -> None:
    """One text line per row from ``column``. With ``order``, rows are range-partitioned
    and sorted, so the part files read in name order give the lines in that order;
    no single task has to hold the whole output."""
    out = lines.orderBy(*order) if order else lines
    out.select(column).write.mode("overwrite").text(path)


def write_json_arrays(records: DataFrame, path: str, group: str, order: Sequence[str]) -> None:
    """Writes one JSON array file per value of ``group`` (a bounded batch of records),
    in ``order`` within the file, under ``path/<group>=<value>/``. NULL fields and
    non-ASCII text are kept as they are.

    Each batch is gathered into one row (bounded by the batch size), so a
    batch becomes exactly one file whatever the input partitioning. All earlier
    batches under ``path`` are replaced.
    """
    fields = [c for c in records.columns if c != group]
    keyed = records.select(group, F.struct(*[F.col(c) for c in order]).alias("__k"),
                           to_json_keep_nulls(F.struct(*fields)).alias("__json"))
    arrays = keyed.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("__k", "__json"))).alias("__items"))
    text = arrays.select(group, F.concat(F.lit("["), F.array_join(F.transform("__items", lambda i: i["__json"]), ","),
                                         F.lit("]")).alias("value"))
    text.repartition(group).write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy(group).text(path)


def read_json_arrays(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reads files that each hold one JSON array, one row per element, with an explicit
    schema (partition columns in the schema are taken from the directory names)."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def sql_over_csv(spark: SparkSession, path: str, view: str, sql: str, sep: str = ",") -> DataFrame:
    """Answers SQL directly over CSV files, with no load step: the files are
    registered as a temporary view over a CSV scan and queried in place."""
    read_csv(spark, path, sep=sep).createOrReplaceTempView(view)
    return spark.sql(sql)
