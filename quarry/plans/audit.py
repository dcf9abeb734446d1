"""Checking that ids in one table have a row in another."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# Child table, column, parent table. The column has the same name in both.
REFERENCES = (("sale_records", "seller_id", "sellers"), ("dependents", "seller_id", "sellers"),
              ("sale_records", "product_id", "stock_products"), ("books", "author_id", "authors"),
              ("books", "publisher_id", "publishers"), ("publishers", "address_id", "addresses"))


def broken_references(tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str]] = REFERENCES) -> DataFrame:
    """For each reference, the child's rows, those without an id, those whose id the parent lacks, and the number of such ids.

    Each table is read once, whatever the number of its references: a row gives one
    entry for each reference that it is a child or a parent of. Entries are counted
    by reference and id, so an id in very many rows leaves each task once, and an id
    without a parent's entry is broken. A parent's repeated id counts once. A
    reference without any rows has a row of zeros.
    """

    def entries(name: str) -> DataFrame:
        found = [F.struct(F.lit(i).alias("reference"), F.col(column).cast("string").alias("id"), F.lit(name == child).alias("is_child"))
                 for i, (child, column, parent) in enumerate(references) if name in (child, parent)]
        return tables[name].select(F.inline(F.array(*found)))

    names = dict.fromkeys(n for child, _, parent in references for n in (child, parent))
    by_id = reduce(DataFrame.unionAll, map(entries, names)).groupBy("reference", "id") \
        .agg(F.count_if("is_child").alias("n"), F.bool_or(~F.col("is_child")).alias("known"))
    broken = F.col("id").isNotNull() & ~F.col("known")
    counts = by_id.groupBy("reference").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("n_null"),
        F.sum(F.when(broken, F.col("n"))).alias("n_broken"), F.count_if(broken).alias("n_broken_ids"))
    listed = F.inline(F.array(*[F.struct(F.lit(i).alias("reference"), F.lit(child).alias("child_table"), F.lit(column).alias("column_name"),
                                         F.lit(parent).alias("parent_table")) for i, (child, column, parent) in enumerate(references)]))
    one = next(iter(tables.values())).sparkSession.range(1)
    return one.select(listed).join(counts, "reference", "left").drop("reference") \
        .na.fill(0, ["n_rows", "n_null", "n_broken", "n_broken_ids"])


BROKEN_REFERENCES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{child}' AS child_table, '{column}' AS column_name, '{parent}' AS parent_table, count(*) AS n_rows,
       count(*) - count(c.{column}) AS n_null, count(c.{column}) FILTER (p.id IS NULL) AS n_broken,
       count(DISTINCT c.{column}) FILTER (p.id IS NULL) AS n_broken_ids
FROM {child} c LEFT JOIN (SELECT DISTINCT {column} AS id FROM {parent}) p ON p.id = c.{column}""" for child, column, parent in REFERENCES)


def broken_references_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The references among the store's and the publishing tables."""
    names = {n for child, _, parent in REFERENCES for n in (child, parent)}
    return broken_references({n: read_table(spark, folder, n) for n in names})
