"""Trusted sales, status history, star schema, baskets, cohorts, forecasts, references and catalog tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from decimal import Decimal

import pytest

from quarry.plans import audit, catalog_tables, release, titles
from tests.oracle import assert_matches_sql

SALES = ("sale_id long, seller_id long, customer_id long, customer_name string, product_id long, product_name string, channel string, "
         "state string, sold_on date, quantity int, unit_price decimal(18,2), status string, deleted string, loaded_at timestamp")


def at(day: int, month: int = 1) -> dt.datetime:
    return dt.datetime(2018, month, day)


def sale(sale_id, loaded_at=at(1), status="Concluído", customer=1, product=1, sold_on=dt.date(2018, 1, 5), quantity=1, channel="Matriz",
         price="2.50", deleted="0", names=("Ana", "Lamp"), seller=1):
    return (sale_id, seller, customer, names[0], product, names[1], channel, "Acre", sold_on, quantity, price and Decimal(price), status, deleted, loaded_at)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize(("query", "sql"), [
    (audit.broken_references_from_tables, audit.BROKEN_REFERENCES_SQL),
    (catalog_tables.catalog_relational_from_tables, catalog_tables.CATALOG_TITLES_SQL),
    (release.store_release_from_tables, release.STORE_RELEASE_SQL),
    (titles.title_audience_changes_from_tables, titles.TITLE_AUDIENCE_CHANGES_SQL),
    (titles.title_links_from_tables, titles.TITLE_LINKS_SQL)])
def test_matches_sql(spark, data_root, tables, query, sql):
    assert assert_matches_sql(query(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", sql) > 0


def exchanged(df) -> list[set[str]]:
    """The columns of each exchange between tasks in the plan of a query that hasn't run yet."""
    def nodes(node):
        yield node
        for i in range(node.children().size()):
            yield from nodes(node.children().apply(i))
    plan = df._jdf.queryExecution().executedPlan().executedPlan()
    return [set(re.findall(r"(\w+)#", node.output().mkString(" "))) for node in nodes(plan) if node.nodeName() == "Exchange"]


def test_references_of_small_and_empty_tables(spark):
    tables = {"a": spark.createDataFrame([(1, 5), (None, 5), (3, None), (3, 6)], "x long, y long"),
              "b": spark.createDataFrame([(1,), (1,), (2,), (None,)], "x long"), "c": spark.createDataFrame([], "y long")}
    got = audit.broken_references(tables, [("a", "x", "b"), ("a", "y", "c"), ("c", "y", "a")]).collect()
    assert sorted(map(tuple, got)) == [("a", "x", "b", 4, 1, 2, 1), ("a", "y", "c", 4, 1, 3, 2), ("c", "y", "a", 0, 0, 0, 0)]


def test_catalog_gaps_are_filled_by_the_most_frequent_text(spark, scratch):
    columns = ["source_file", "title_ref", *catalog_tables.TITLE_FIELDS, *catalog_tables.ARTIST, *catalog_tables.ARTIST_FIELDS, "character_name"]
    row = lambda **given: tuple({"source_file": "movies.csv", "title_ref": "tt1", "artist_name": "Ana", **given}.get(c) for c in columns)
    rows = [row(genres="Drama", release_year="\\N", artist_birth_year="1950"), row(genres="Drama", release_year=" ", artist_birth_year="\\N"),
            row(genres="Comedy", release_year="1988"), row(genres="Comedy", release_year="1988"), row(genres="\\N", character_name="Eva"),
            row(title_ref="tt2", artist_name="\\N", runtime_minutes="ninety")]
    catalog = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    got = catalog_tables.catalog_relational_job(catalog, scratch).orderBy("title_ref").collect()
    assert list(map(tuple, got)) == [("movies.csv", "tt1", None, 1988, None, "Comedy", 2, 3), ("movies.csv", "tt2", None, None, None, None, 0, 0)]
    assert spark.read.parquet(f"{scratch}/artists").count() == 2


def test_release_holds_no_person(spark, scratch):
    """The people are made up for the test."""
    sales = spark.createDataFrame([sale(1, customer=7000000001, seller=2, names=("Ana Lima", "Lamp"))], SALES)
    sellers = spark.createDataFrame([(2, "Rui Sá", "Acre")], "seller_id long, seller_name string, state string")
    dependents = spark.createDataFrame([(3, "Bia Sá", dt.date(2001, 2, 3), 2)], "dependent_id long, dependent_name string, born_on date, seller_id long")
    (row,) = release.store_release_job(sales, sellers, dependents, "caju", scratch).collect()
    assert (row.customer_key, row.seller_state, row.n_dependents) == ("4e9d569d2618f9c704c35c650939b0d659e1ac16", "Acre", 1)
    for name in ("sales", "sellers", "dependents"):
        text = str(spark.read.parquet(f"{scratch}/{name}").collect())
        assert not any(private in text for private in ("Ana", "Rui", "Bia", "7000000001", "date(2001"))
    assert spark.read.parquet(f"{scratch}/dependents").columns == ["dependent_key", "birth_year", "seller_key"]
