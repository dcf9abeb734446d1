"""Sales reports against DuckDB SQL over the same tables, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.plans import sales
from tests.oracle import assert_matches_sql, duckdb_rows

SALE_COLUMNS = ("sale_id bigint, seller_id bigint, customer_id bigint, customer_name string, product_id bigint, "
                "product_name string, channel string, state string, sold_on date, quantity int, "
                "unit_price decimal(18,2), status string, deleted string, loaded_at timestamp_ntz")

CASES = [
    (sales.seller_commissions_from_tables, sales.SELLER_COMMISSIONS_SQL),
    (sales.seller_most_sales_from_tables, sales.SELLER_MOST_SALES_SQL),
    (sales.product_best_selling_from_tables, sales.PRODUCT_BEST_SELLING_SQL),
    (sales.customer_top_spender_from_tables, sales.CUSTOMER_TOP_SPENDER_SQL),
    (sales.lowest_seller_dependents_from_tables, sales.LOWEST_SELLER_DEPENDENTS_SQL),
    (sales.products_least_sold_from_tables, sales.PRODUCTS_LEAST_SOLD_SQL),
    (sales.state_average_spend_from_tables, sales.STATE_AVERAGE_SPEND_SQL),
    (sales.sales_soft_deleted_from_tables, sales.SALES_SOFT_DELETED_SQL),
    (sales.state_product_average_quantity_from_tables, sales.STATE_PRODUCT_AVERAGE_QUANTITY_SQL),
    (sales.sales_channel_share_from_tables, sales.SALES_CHANNEL_SHARE_SQL),
    (sales.sales_exact_dedupe_from_tables, sales.SALES_EXACT_DEDUPE_SQL),
    (sales.sales_current_version_from_tables, sales.SALES_CURRENT_VERSION_SQL),
    (sales.mask_columns_from_tables, sales.MASK_COLUMNS_SQL),
    (sales.seller_monthly_revenue_from_tables, sales.SELLER_MONTHLY_REVENUE_SQL),
    (sales.late_load_share_by_state_from_tables, sales.LATE_LOAD_SHARE_BY_STATE_SQL),
    (sales.seller_return_rate_from_tables, sales.SELLER_RETURN_RATE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder_name, query, sql):
    folder = f"{data_root}/{folder_name}"
    assert_matches_sql(query(spark, folder), folder, sql) >= 0


def test_commissions_sorted(spark, sf001):
    rows = sales.seller_commissions_from_tables(spark, sf001).collect()
    keys = [(-(r.commission if r.commission is not None else Decimal("-1e30")), r.seller_id) for r in rows]
    assert keys == sorted(keys)


def _sale(spark, rows):
    return spark.createDataFrame(rows, SALE_COLUMNS)


def _row(sale_id, seller_id, qty, price, status="Concluído", channel="Ecommerce", product_id=1,
         customer_id=1, state="SP", deleted="0", sold_on=dt.date(2016, 1, 1), loaded=dt.datetime(2016, 1, 2)):
    return (sale_id, seller_id, customer_id, "c", product_id, "p", channel, state, sold_on, qty,
            None if price is None else Decimal(price), status, deleted, loaded)


def test_commission_rounds_half_up_and_keeps_namesakes(spark):
    rows = [_row(1, 10, 1, "100.50"), _row(2, 11, 1, "100.50"), _row(3, 11, 1, None)]
    sellers_df = spark.createDataFrame(
        [(10, "Ana", Decimal("1.00")), (11, "Ana", Decimal("2.00"))],
        "seller_id bigint, seller_name string, commission_pct decimal(5,2)")
    out = {r.seller_id: r for r in sales.seller_commissions(_sale(spark, rows), sellers_df).collect()}
    assert out[10].commission == Decimal("1.01")
    assert out[11].commission == Decimal("2.01")
    assert len(out) == 2


def test_status_is_exact(spark):
    rows = [_row(1, 10, 3, "1.00", status="Cancelado"), _row(2, 10, 1, "1.00", status="concluido"),
            _row(3, 11, 1, "1.00"), _row(4, 11, 1, "1.00", status="Concluído ")]
    sellers_df = spark.createDataFrame([(10, "A"), (11, "B")], "seller_id bigint, seller_name string")
    assert sales.seller_most_sales(sellers_df, _sale(spark, rows)).first().seller_id == 11
    assert sales.seller_most_sales(sellers_df, _sale(spark, rows), status=None).first().seller_id == 10


def test_stock_rows_multiply_units(spark):
    stock = spark.createDataFrame([(1,), (1,), (2,)], "product_id bigint")
    rows = [_row(1, 10, 5, "1.00", product_id=1), _row(2, 10, 7, "1.00", product_id=3)]
    best = sales.product_best_selling(_sale(spark, rows), stock).collect()
    assert [(r.product_id, r.units) for r in best] == [(1, 10)]


def test_boundary_days_are_inclusive(spark):
    stock = spark.createDataFrame([(1,), (2,)], "product_id bigint")
    rows = [_row(1, 10, 5, "1.00", product_id=1, sold_on=dt.date(2014, 2, 3)),
            _row(2, 10, 4, "1.00", product_id=2, sold_on=dt.date(2018, 2, 2)),
            _row(3, 10, 9, "1.00", product_id=2, sold_on=dt.date(2018, 2, 3))]
    best = sales.product_best_selling(_sale(spark, rows), stock).first()
    assert (best.product_id, best.units) == (1, 5)


def test_mask_known_digest(spark):
    df = _sale(spark, [_row(1, 10, 1, "1.00")]).withColumn("customer_name", F.lit("abc"))
    assert sales.mask_columns(df).first().customer_name == "a9993e364706816aba3e25717850c26c9cd0d89d"


def test_channel_shares_add_to_100(spark, odd):
    total = sum(r.share for r in sales.sales_channel_share_from_tables(spark, odd).collect())
    assert abs(total - 100.0) < 1e-9


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.state: r.est_customers for r in sales.approx_distinct_customers_by_state_from_tables(spark, folder)
           .collect()}
    exact = dict(duckdb_rows(folder, "SELECT state, count(DISTINCT customer_id) FROM sale_records "
                                     "WHERE status = 'Concluído' GROUP BY state"))
    assert got.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, odd):
    got = sales.approx_price_quantiles_by_channel_from_tables(spark, odd).collect()
    prices = {}
    for channel, price in duckdb_rows(odd, "SELECT channel, unit_price FROM sale_records "
                                           "WHERE unit_price IS NOT NULL"):
        prices.setdefault(channel, []).append(price)
    assert {r.channel for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.channel])
        n = len(values)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
