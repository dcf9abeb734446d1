"""Operator examples and reader/writer round trips over the tables, on regular and messy data."""

from __future__ import annotations

import inspect

import pytest

from quarry.plans import toolkit
from tests.oracle import assert_matches_sql

CASES = [
    (toolkit.scan_csv, toolkit.SCAN_CSV_SQL),
    (toolkit.scan_csv_delimited, toolkit.SCAN_CSV_DELIMITED_SQL),
    (toolkit.scan_csv_quoted, toolkit.SCAN_CSV_QUOTED_SQL),
    (toolkit.scan_json_multiline, toolkit.SCAN_JSON_MULTILINE_SQL),
    (toolkit.scan_parquet, toolkit.SCAN_PARQUET_SQL),
    (toolkit.scan_text, toolkit.SCAN_TEXT_SQL),
    (toolkit.sql_over_csv_counts, toolkit.SQL_OVER_CSV_COUNTS_SQL),
    (toolkit.sink_parquet, toolkit.SINK_PARQUET_SQL),
    (toolkit.sink_parquet_dated, toolkit.SINK_PARQUET_DATED_SQL),
    (toolkit.filter_range, toolkit.FILTER_RANGE_SQL),
    (toolkit.filter_membership, toolkit.FILTER_MEMBERSHIP_SQL),
    (toolkit.filter_nulls, toolkit.FILTER_NULLS_SQL),
    (toolkit.join_anti, toolkit.JOIN_ANTI_SQL),
    (toolkit.join_existence, toolkit.JOIN_EXISTENCE_SQL),
    (toolkit.agg_conditional, toolkit.AGG_CONDITIONAL_SQL),
    (toolkit.agg_having, toolkit.AGG_HAVING_SQL),
    (toolkit.top_group, toolkit.TOP_GROUP_SQL),
]

ALL = [f for name, f in inspect.getmembers(toolkit, inspect.isfunction)
       if f.__module__ == toolkit.__name__ and not name.startswith("_")
       and list(inspect.signature(f).parameters) == ["spark", "folder"]]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_round_trips_and_filters_match_duckdb(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), odd, sql) >= 0


@pytest.mark.parametrize("query", ALL, ids=[f.__name__ for f in ALL])
def test_every_operator_runs_on_messy_tables(spark, odd, query):
    df = query(spark, odd)
    assert df.count() >= 0 and len(df.columns) > 0
