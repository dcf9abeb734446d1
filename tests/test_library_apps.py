"""Book and app-store reports against DuckDB SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quarry.plans import apps, library
from tests.oracle import assert_matches_sql

CASES = [
    (library.books_published_after_from_tables, library.BOOKS_PUBLISHED_AFTER_SQL),
    (library.books_most_expensive_from_tables, library.BOOKS_MOST_EXPENSIVE_SQL),
    (library.publishers_most_books_from_tables, library.PUBLISHERS_MOST_BOOKS_SQL),
    (library.author_book_counts_from_tables, library.AUTHOR_BOOK_COUNTS_SQL),
    (library.authors_outside_states_from_tables, library.AUTHORS_OUTSIDE_STATES_SQL),
    (library.authors_most_published_from_tables, library.AUTHORS_MOST_PUBLISHED_SQL),
    (library.authors_without_books_from_tables, library.AUTHORS_WITHOUT_BOOKS_SQL),
    (library.author_publication_span_from_tables, library.AUTHOR_PUBLICATION_SPAN_SQL),
    (apps.apps_clean_from_tables, apps.APPS_CLEAN_SQL),
    (apps.apps_rejected_rows_from_tables, apps.APPS_REJECTED_ROWS_SQL),
    (apps.apps_top_installs_from_tables, apps.APPS_TOP_INSTALLS_SQL),
    (apps.apps_category_share_from_tables, apps.APPS_CATEGORY_SHARE_SQL),
    (apps.apps_most_expensive_from_tables, apps.APPS_MOST_EXPENSIVE_SQL),
    (apps.apps_mature_count_from_tables, apps.APPS_MATURE_COUNT_SQL),
    (apps.apps_top_reviews_from_tables, apps.APPS_TOP_REVIEWS_SQL),
    (apps.apps_category_mean_reviews_from_tables, apps.APPS_CATEGORY_MEAN_REVIEWS_SQL),
    (apps.apps_oldest_update_from_tables, apps.APPS_OLDEST_UPDATE_SQL),
    (apps.apps_content_rating_counts_from_tables, apps.APPS_CONTENT_RATING_COUNTS_SQL),
    (apps.apps_reviews_vs_rating_from_tables, apps.APPS_REVIEWS_VS_RATING_SQL),
    (apps.sample_rows_from_tables, apps.SAMPLE_ROWS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder_name, query, sql):
    folder = f"{data_root}/{folder_name}"
    assert_matches_sql(query(spark, folder), folder, sql) >= 0


LISTING = ("line_no bigint, app string, category string, rating string, reviews string, size string, "
           "installs string, app_type string, price string, content_rating string, genres string, "
           "last_updated string, current_ver string, android_ver string")


def _listing(line_no, app="a", category="C", rating="4.1", reviews="10", installs="1,000+", price="0",
             content="Everyone", updated="January 7, 2018"):
    return (line_no, app, category, rating, reviews, "1M", installs, "Free", price, content, "g", updated,
            "1.0", "4.0")


def test_cleaning_parses_and_quarantines(spark):
    rows = [_listing(1, installs="1,000+", price="$4.99"), _listing(2, installs="1,000+", price="$4.99"),
            _listing(3, app="b", installs="Free", price="Everyone", rating="NaN", updated="1.0.19"),
            _listing(4, app="c", installs=None)]
    listings = spark.createDataFrame(rows, LISTING)
    cleaned = apps.apps_clean(listings).collect()
    assert [(r.line_no, r.installs, r.price, r.last_updated) for r in cleaned] == \
        [(1, 1000, Decimal("4.99"), dt.date(2018, 1, 7))]
    rejected = {r.line_no: r.reason for r in apps.apps_rejected_rows(listings).collect()}
    assert rejected == {2: "duplicate", 3: "bad_installs", 4: "bad_installs"}


def test_rare_threshold_is_strict(spark):
    rows = [_listing(i, app=f"x{i}", category="BIG") for i in range(967)]
    rows += [_listing(1000 + i, app=f"y{i}", category="SIXTEEN") for i in range(16)]
    rows += [_listing(2000 + i, app=f"z{i}", category="SEVENTEEN") for i in range(17)]
    cleaned = apps.apps_clean(spark.createDataFrame(rows, LISTING))
    shares = {r.category: r.n for r in apps.apps_category_share(cleaned).collect()}
    assert shares == {"BIG": 967, "Other": 16, "SEVENTEEN": 17}


def test_one_row_per_app_prefers_reviews(spark):
    rows = [_listing(1, app="a", reviews=None), _listing(2, app="a", reviews="5", installs="5+"),
            _listing(3, app="a", reviews="5", installs="10+")]
    cleaned = apps.apps_clean(spark.createDataFrame(rows, LISTING))
    assert [(r.app, r.reviews) for r in apps.apps_top_reviews(cleaned).collect()] == [("a", 5)]
    unique = apps.unique_apps(cleaned).collect()
    assert [r.line_no for r in unique] == [2]


def test_sample_is_independent_of_partitioning(spark, odd):
    from quarry.sources.tables import read_table
    listings = read_table(spark, odd, "app_listings")
    one = [r.line_no for r in apps.sample_rows(listings.repartition(1)).collect()]
    many = [r.line_no for r in apps.sample_rows(listings.repartition(7)).collect()]
    assert one == many and len(one) == 5


def test_author_counts_sorted_with_zero(spark, odd):
    rows = library.author_book_counts_from_tables(spark, odd).collect()
    assert any(r.n_books == 0 for r in rows)
    keys = [((r.author_name is None), r.author_name or "", r.author_id) for r in rows]
    assert keys == sorted(keys)
