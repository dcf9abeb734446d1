"""Each operator example on a few hand-made rows, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from quarry.plans import toolkit

DAY, TIME, DONE = dt.date(2018, 1, 5), dt.datetime(2018, 1, 6), "Concluído"
TABLES = {
    "sale_records": ("sale_id long, seller_id long, customer_id long, product_id long, channel string, state string, sold_on date, quantity int, "
                     "unit_price decimal(18,2), status string, loaded_at timestamp", [
                         (1, 1, 1, 1, "Matriz", "Acre", DAY, 2, D("10.10"), DONE, TIME),
                         (2, 1, 1, 2, "Ecommerce", "Acre", DAY, 11, None, DONE, TIME),
                         (3, 2, 1, 1, "Matriz", None, dt.date(2017, 12, 31), 1, D("3.00"), "Cancelado", TIME),
                         (4, 9, 2, 1, None, "Bahia", DAY, -1, D("5.00"), DONE, TIME),
                         (5, 2, 2, 2, "Matriz", "Acre", DAY, 20, D("1.01"), DONE, TIME)]),
    "sellers": ("seller_id long, seller_name string", [(1, "Ana"), (2, "Rui"), (3, "Eva")]),
    "dependents": ("dependent_id long, dependent_name string, seller_id long", [(7, "Bia", 1), (8, "Leo", 1), (9, "Ivo", 5)]),
    "books": ("book_id long, title string, author_id long, publisher_id long, price decimal(18,2), edition int", [
        (1, "Sea", 1, 1, D("1234.50"), 1), (1, "Sea", 1, 1, D("1234.50"), 2), (2, "Sky", 1, 2, None, 1), (3, "Sun", None, None, D("9.00"), 1), (4, "Ice", 2, 1, D("2.00"), 3)]),
    "publishers": ("publisher_id long, publisher_name string, address_id long", [(1, "North", 5), (2, "South", None)]),
    "addresses": ("address_id long, state string, city string", [(5, "PARANÁ", "Curitiba")]),
    "name_counts": ("given_name string, sex string, total string, birth_year string", [("ana é", "F", "1", "1990"), (None, "M", "2", "n/a")]),
    "stock_products": ("product_id long, stock_qty long", [(1, -4), (2, 7)]),
    "app_listings": ("line_no long, installs string, last_updated string", [(1, "10,000+", "January 7, 2018"), (2, "Free", "1.0.19"), (3, None, "May 31, 2017")]),
    "api_titles": ("media_type string, page int, position int, id long, title string, release_date string, original_language string, overview string, "
                   "popularity double, vote_average double, vote_count long, runtime long, genre_ids array<long>, "
                   "`cast` array<struct<name: string, character: string, credit_order: int>>, collection struct<id: long, name: string>", [
                       ("movie", 1, 0, 5, "Água", "1985-02-03", "pt", None, 1.5, 7.0, 10, None, [18, 10749], [("Zoe", "x", 2), ("Ana", "y", 1)], (3, "Mar")),
                       ("movie", 1, 1, 6, "Fogo", "2001-02-03", "pt", "", 1.5, 7.0, 10, 90, [18], [], None),
                       ("tv", 1, 0, 5, None, None, "pt", "", 1.5, 7.0, 10, None, [10749, 35, 18], [(None, "z", 1)], None)]),
}


@pytest.fixture(scope="module")
def few(spark):
    folder = tempfile.mkdtemp(prefix="quarry-few-rows-")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1) \
            .write.parquet(f"{folder}/{name}.parquet")
    return folder


SORTED = [  # the order of the rows counts
    (toolkit.sink_text_report, [("1: 20.20",), ("2: 20.20",), ("9: -5.00",)]),
    (toolkit.top_k, [(1, D("20.20")), (5, D("20.20")), (4, D("-5.00")), (2, None)]),
    (toolkit.row_at_extreme, [(1, "Sea", 1, 1, D("1234.50"), 1)]),
]
ANY_ORDER = [
    (toolkit.project_rename, [(1, 1, 1, 1, 2, D("10.10")), (2, 1, 1, 2, 11, None), (3, 2, 1, 1, 1, D("3.00")), (4, 9, 2, 1, -1, D("5.00")), (5, 2, 2, 2, 20, D("1.01"))]),
    (toolkit.project_derived, [(1, D("20.20"), "store", None), (2, None, "store", None), (3, D("3.00"), "store", None), (4, D("-5.00"), "store", None),
                               (5, D("20.20"), "store", None)]),
    (toolkit.filter_all_tags, [("movie", 1, 0, 5, [18, 10749]), ("tv", 1, 0, 5, [10749, 35, 18])]),
    (toolkit.case_when, [(1, 2, "bulk"), (2, 11, "bulk"), (3, 1, "single"), (4, -1, "return"), (5, 20, "bulk")]),
    (toolkit.join_inner, [(1, 1, "Ana"), (1, 2, "Ana"), (2, 3, "Rui"), (2, 5, "Rui")]),
    (toolkit.join_chain, [(5, 1, 1, 1, "North", "PARANÁ", "Curitiba"), (5, 1, 1, 2, "North", "PARANÁ", "Curitiba"), (5, 1, 4, 3, "North", "PARANÁ", "Curitiba")]),
    (toolkit.join_left, [(1, "Ana", 7, "Bia"), (1, "Ana", 8, "Leo"), (2, "Rui", None, None), (3, "Eva", None, None)]),
    (toolkit.agg_count, [(5,)]),
    (toolkit.agg_count_nonnull, [(1, 1), (2, 2), (9, 1)]),
    (toolkit.agg_frequencies, [("Ecommerce", "Acre", 1), ("Matriz", "Acre", 2), ("Matriz", None, 1), (None, "Bahia", 1)]),
    (toolkit.agg_sum, [(1, D("15.20")), (2, D("20.20"))]),
    (toolkit.agg_mean, [("Acre", 11.0), ("Bahia", -1.0), (None, 1.0)]),
    (toolkit.agg_nested, [(3,)]),
    (toolkit.best_row_per_key, [(1, 1, D("20.20")), (2, 5, D("20.20"))]),
    (toolkit.share_of_total, [("Acre", 3, 75.0), ("Bahia", 1, 25.0)]),
    (toolkit.collapse_rare, [(1, "Matriz"), (2, "Ecommerce"), (3, "Matriz"), (4, None), (5, "Matriz")]),
    (toolkit.str_upper, [("ANA É",), (None,)]),
    (toolkit.str_remove_pattern, [(1, "10000"), (2, "Free"), (3, None)]),
    (toolkit.str_substring, [(1, "2018"), (2, "2018"), (3, "2017"), (4, "2018"), (5, "2018")]),
    (toolkit.str_format, [("Sea (1): 1,234.50",), ("Sea (2): 1,234.50",), ("Sky (1): null",), ("Sun (1): 9.00",), ("Ice (3): 2.00",)]),
    (toolkit.cast_strict, [(1, -4), (2, 7)]),
    (toolkit.math_round, [(1, D("1.52")), (2, None), (3, D("0.23")), (4, D("-0.38")), (5, D("1.52"))]),
    (toolkit.date_parse, [(1, dt.date(2018, 1, 7)), (2, None), (3, dt.date(2017, 5, 31))]),
    (toolkit.date_format_parts, [*[(i, "2018/01/05", 2018, 1, 5) for i in (1, 2, 4, 5)], (3, "2017/12/31", 2017, 12, 31)]),
    (toolkit.array_first_or_default, [("movie", 1, 0, "Zoe"), ("movie", 1, 1, "N/A"), ("tv", 1, 0, None)]),
    (toolkit.json_extract, [("movie", 1, 0, 3, "Mar")]),
]


@pytest.mark.parametrize(("query", "want"), SORTED, ids=[q.__name__ for q, _ in SORTED])
def test_sorted_rows(spark, few, query, want):
    assert list(map(tuple, query(spark, few).collect())) == want


@pytest.mark.parametrize(("query", "want"), ANY_ORDER, ids=[q.__name__ for q, _ in ANY_ORDER])
def test_rows(spark, few, query, want):
    assert sorted(map(tuple, query(spark, few).collect()), key=str) == sorted(want, key=str)


def test_comparisons_drop_rows_that_are_unknown(spark, few):
    """A NULL channel is neither 'Matriz' nor another one."""
    assert sorted(r.sale_id for r in toolkit.filter_compare(spark, few).collect()) == [2, 5]


def test_sorting_puts_null_last(spark, few):
    assert [r.sale_id for r in toolkit.sort_rows(spark, few).collect()] == [5, 2, 1, 4, 3]


def test_json_keeps_nulls_and_accents(spark, few):
    (row,) = toolkit.json_serialize(spark, few).collect()
    assert (row.page, row.position) == (1, 0) and '"Água"' in row.json and ":null" in row.json


def test_names_with_quotes_commas_and_empty_text_come_back(spark, scratch):
    from quarry.plans.names import names_export_job
    from quarry.sources.files import write_csv
    rows = [('x, y "q", z', "F", "1", "1990"), ("", "M", "2", "1991"), (None, "M", "3", "1991"), (' "A"', "M", None, "1991")]
    write_csv(spark.createDataFrame(rows, TABLES["name_counts"][0]), f"{scratch}/names")
    got = names_export_job(spark, f"{scratch}/names", f"{scratch}/export").collect()
    want = [(n and n.upper(), total, sex, year) for n, sex, total, year in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
