"""Retail store reports over loaded sale rows.

A completed sale has ``status`` exactly 'Concluído' (case, accents and
trailing spaces matter). Revenue is ``quantity * unit_price`` summed as an
exact decimal; a NULL price adds nothing. Every sale row counts, repeated and
re-sent rows included, unless a report says otherwise.

Plans aggregate before they join: sale rows are reduced to one row per
seller, customer or product (a partial aggregation on each map task, so a hot
product holding a tenth of the rows costs no more than any other) and only
then meet the small dimension tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.common import session_timestamps
from quarry.functions.hashing import sha1_hex
from quarry.operators.relational import scalar, top_k
from quarry.sources.tables import read_table

COMPLETED = "Concluído"
DEFAULT_CHANNELS = ("Ecommerce", "Matriz")


def _amount():
    return F.col("quantity") * F.col("unit_price")


def _exact_sum(expr) -> F.Column:
    """Exact decimal sum where NULL terms add nothing and an all-NULL group gives 0."""
    return F.coalesce(F.sum(expr), F.lit(0)).cast("decimal(38,2)")


def completed(sales: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Rows whose status equals ``status`` exactly."""
    return sales.filter(F.col("status") == F.lit(status))


def revenue_by(sales: DataFrame, key: str, status: str = COMPLETED, name: str = "revenue") -> DataFrame:
    """Completed revenue per key, one partial plus one final aggregation."""
    return completed(sales, status).groupBy(key).agg(_exact_sum(_amount()).alias(name))


def seller_commissions(sales: DataFrame, sellers: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Completed revenue per seller and its commission, highest commission first.

    commission = revenue * commission_pct / 100, rounded half up to cents; NULL
    when the rate is NULL. Sellers are kept apart by id, so namesakes do not merge.
    """
    revenue = revenue_by(sales, "seller_id", status)
    rates = sellers.select("seller_id", "seller_name", "commission_pct")
    joined = revenue.join(rates, "seller_id")
    commission = F.round(F.col("revenue") * F.col("commission_pct") / F.lit(100), 2).cast("decimal(38,2)")
    return joined.select("seller_id", "seller_name", "revenue", commission.alias("commission")) \
        .orderBy(F.col("commission").desc_nulls_last(), F.col("seller_id").asc())


SELLER_COMMISSIONS_SQL = """
SELECT s.seller_id, s.seller_name, CAST(r.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(round(r.revenue * s.commission_pct * 0.01, 2) AS DECIMAL(38,2)) AS commission
FROM (SELECT seller_id, coalesce(sum(quantity * unit_price), 0) AS revenue
      FROM sale_records WHERE status = 'Concluído' GROUP BY seller_id) r
JOIN sellers s USING (seller_id)
ORDER BY commission DESC NULLS LAST, seller_id
"""


def seller_most_sales(sellers: DataFrame, sales: DataFrame, status: str | None = COMPLETED) -> DataFrame:
    """The seller with the most sale rows of ``status`` (0 for none); ties to the smaller id.

    With ``status=None`` every row with a non-null status counts.
    """
    rows = sales.filter(F.col("status").isNotNull()) if status is None else completed(sales, status)
    counts = rows.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = sellers.select("seller_id", "seller_name").join(counts, "seller_id", "left") \
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    return top_k(ranked, [F.col("n").desc(), F.col("seller_id").asc()], 1).select("seller_id", "seller_name")


SELLER_MOST_SALES_SQL = """
SELECT s.seller_id, s.seller_name
FROM sellers s LEFT JOIN (SELECT seller_id, count(*) AS n FROM sale_records
                          WHERE status = 'Concluído' GROUP BY seller_id) c USING (seller_id)
ORDER BY coalesce(c.n, 0) DESC, s.seller_id LIMIT 1
"""


def _stock_rows(stock: DataFrame) -> DataFrame:
    """Stock rows per product: an inner join with stock multiplies a sale by this."""
    return stock.groupBy("product_id").agg(F.count(F.lit(1)).alias("__stock_rows"))


def product_best_selling(sales: DataFrame, stock: DataFrame, lo: str = "2014-02-03", hi: str = "2018-02-02",
                         status: str = COMPLETED) -> DataFrame:
    """The stocked product with the most completed units in [lo, hi].

    Each sale pairs with every stock row of its product, so units are summed
    per product first and multiplied by the product's stock row count, which
    gives the same total as the row-level join without multiplying rows.
    """
    rows = completed(sales, status).filter(F.col("sold_on").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    units = rows.groupBy("product_id").agg(F.sum("quantity").alias("__units"))
    paired = units.join(_stock_rows(stock), "product_id") \
        .select("product_id", (F.col("__units") * F.col("__stock_rows")).cast("bigint").alias("units"))
    return top_k(paired, [F.col("units").desc(), F.col("product_id").asc()], 1)


PRODUCT_BEST_SELLING_SQL = """
SELECT s.product_id, CAST(sum(s.quantity) AS BIGINT) AS units
FROM sale_records s JOIN stock_products p USING (product_id)
WHERE s.status = 'Concluído' AND s.sold_on BETWEEN DATE '2014-02-03' AND DATE '2018-02-02'
GROUP BY s.product_id ORDER BY units DESC, s.product_id LIMIT 1
"""


def customer_top_spender(sales: DataFrame, status: str = COMPLETED) -> DataFrame:
    """The customer with the highest completed spending; ties to the smaller id."""
    spend = revenue_by(sales, "customer_id", status, name="spend")
    return top_k(spend, [F.col("spend").desc(), F.col("customer_id").asc()], 1)


CUSTOMER_TOP_SPENDER_SQL = """
SELECT customer_id, CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS spend
FROM sale_records WHERE status = 'Concluído' GROUP BY customer_id
ORDER BY spend DESC, customer_id LIMIT 1
"""


def lowest_seller_dependents(sales: DataFrame, dependents: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Dependents of the seller with the lowest positive completed revenue.

    The chosen seller is a one-row result, so its join with dependents is a
    broadcast of a bounded side.
    """
    revenue = revenue_by(sales, "seller_id", status).filter(F.col("revenue") > 0)
    lowest = top_k(revenue, [F.col("revenue").asc(), F.col("seller_id").asc()], 1)
    return dependents.join(F.broadcast(lowest), "seller_id") \
        .select(F.col("dependent_id"), F.col("dependent_name"), F.col("born_on"), F.col("revenue"))


LOWEST_SELLER_DEPENDENTS_SQL = """
WITH r AS (SELECT seller_id, coalesce(sum(quantity * unit_price), 0) AS revenue
           FROM sale_records WHERE status = 'Concluído' GROUP BY seller_id),
     low AS (SELECT * FROM r WHERE revenue > 0 ORDER BY revenue, seller_id LIMIT 1)
SELECT d.dependent_id, d.dependent_name, d.born_on, CAST(low.revenue AS DECIMAL(38,2)) AS revenue
FROM dependents d JOIN low USING (seller_id)
"""


def products_least_sold(sales: DataFrame, stock: DataFrame, channels: Sequence[str] = DEFAULT_CHANNELS,
                        k: int = 10, status: str = COMPLETED) -> DataFrame:
    """The k stocked (product, channel) pairs with the fewest completed units."""
    rows = completed(sales, status).filter(F.col("channel").isin(list(channels)))
    units = rows.groupBy("product_id", "channel").agg(F.sum("quantity").alias("__units"))
    paired = units.join(_stock_rows(stock), "product_id") \
        .select("product_id", "channel", (F.col("__units") * F.col("__stock_rows")).cast("bigint").alias("units"))
    return top_k(paired, [F.col("units").asc(), F.col("product_id").asc(), F.col("channel").asc()], k)


PRODUCTS_LEAST_SOLD_SQL = """
SELECT s.product_id, s.channel, CAST(sum(s.quantity) AS BIGINT) AS units
FROM sale_records s JOIN stock_products p USING (product_id)
WHERE s.status = 'Concluído' AND s.channel IN ('Ecommerce', 'Matriz')
GROUP BY s.product_id, s.channel ORDER BY units, s.product_id, s.channel LIMIT 10
"""


def state_average_spend(sales: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Exact mean completed sale amount per state, rounded half up to cents.

    The mean is rounded once, from whole cents and the row count by integer
    division, so neither binary floating point nor an earlier rounding is involved.
    """
    rows = completed(sales, status).filter(F.col("unit_price").isNotNull())
    sums = rows.groupBy("state").agg(F.sum(_amount()).cast("decimal(30,2)").alias("__sum"),
                                     F.count(F.lit(1)).cast("decimal(20,0)").alias("__n"))
    rounded = F.expr("(2 * cast(abs(__sum) * 100 as decimal(34,0)) + __n) div (2 * __n)")
    mean = (F.when(F.col("__sum") < 0, -rounded).otherwise(rounded).cast("decimal(20,0)") / 100).cast("decimal(38,2)")
    return sums.select("state", mean.alias("avg_spend")) \
        .orderBy(F.col("avg_spend").desc(), F.col("state").asc_nulls_last())


STATE_AVERAGE_SPEND_SQL = """
WITH t AS (SELECT state, CAST(sum(quantity * unit_price) * 100 AS HUGEINT) AS cents, count(*) AS n
           FROM sale_records WHERE status = 'Concluído' AND unit_price IS NOT NULL GROUP BY state)
SELECT state, CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38,2)) * 0.01
                   AS DECIMAL(38,2)) AS avg_spend
FROM t ORDER BY avg_spend DESC
"""


def sales_soft_deleted(sales: DataFrame) -> DataFrame:
    """Ascending distinct ids of sales with a deleted flag other than '0' (NULL flags are out)."""
    return sales.filter(F.col("deleted").isNotNull() & (F.col("deleted") != F.lit("0"))) \
        .select("sale_id").distinct().orderBy("sale_id")


SALES_SOFT_DELETED_SQL = """
SELECT DISTINCT sale_id FROM sale_records WHERE deleted IS NOT NULL AND deleted <> '0' ORDER BY sale_id
"""


def state_product_average_quantity(sales: DataFrame, stock: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Mean completed quantity per (state, product name) over sale and stock-row pairs.

    Pairs are weighted by the product's stock row count, so sums and counts
    are reduced before the join; the mean is rounded half up to 4 places.
    """
    rows = completed(sales, status)
    partial = rows.groupBy("state", "product_name", "product_id") \
        .agg(F.sum("quantity").alias("__q"), F.count(F.lit(1)).alias("__c"))
    paired = partial.join(_stock_rows(stock), "product_id")
    sums = paired.groupBy("state", "product_name").agg(
        F.sum(F.col("__q") * F.col("__stock_rows")).cast("decimal(20,0)").alias("__sum"),
        F.sum(F.col("__c") * F.col("__stock_rows")).cast("decimal(20,0)").alias("__n"))
    mean = F.round(F.col("__sum") / F.col("__n"), 4).cast("decimal(38,4)")
    return sums.select("state", "product_name", mean.alias("avg_quantity")) \
        .orderBy(F.col("state").asc_nulls_last(), F.col("product_name").asc_nulls_last())


STATE_PRODUCT_AVERAGE_QUANTITY_SQL = """
WITH t AS (SELECT s.state, s.product_name, CAST(sum(s.quantity) AS HUGEINT) * 10000 AS q, count(*) AS n
           FROM sale_records s JOIN stock_products p USING (product_id)
           WHERE s.status = 'Concluído' GROUP BY s.state, s.product_name)
SELECT state, product_name,
       CAST(CAST(sign(q) * ((2 * abs(q) + n) // (2 * n)) AS DECIMAL(38,4)) * 0.0001 AS DECIMAL(38,4))
           AS avg_quantity
FROM t ORDER BY state, product_name
"""


def sales_channel_share(sales: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Completed revenue per channel and its percentage of all completed revenue."""
    rows = completed(sales, status).filter(F.col("channel").isNotNull())
    revenue = rows.groupBy("channel").agg(_exact_sum(_amount()).alias("revenue"))
    total = scalar(revenue, F.sum("revenue"))
    share = F.when(total == 0, F.lit(None).cast("double")) \
        .otherwise(F.lit(100.0) * F.col("revenue").cast("double") / total.cast("double"))
    return revenue.select("channel", "revenue", share.alias("share")).orderBy(F.col("revenue").desc(), "channel")


SALES_CHANNEL_SHARE_SQL = """
WITH r AS (SELECT channel, CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS revenue
           FROM sale_records WHERE status = 'Concluído' AND channel IS NOT NULL GROUP BY channel)
SELECT channel, revenue,
       CASE WHEN (SELECT sum(revenue) FROM r) = 0 THEN NULL
            ELSE 100.0 * CAST(revenue AS DOUBLE) / CAST((SELECT sum(revenue) FROM r) AS DOUBLE) END AS share
FROM r
"""


def sales_exact_dedupe(sales: DataFrame) -> DataFrame:
    """Distinct sale rows over all columns, NULLs equal; distinct versions stay."""
    return sales.distinct()


SALES_EXACT_DEDUPE_SQL = "SELECT DISTINCT * FROM sale_records"


def sales_current_version(sales: DataFrame) -> DataFrame:
    """One row per sale: the newest by ``loaded_at`` (equal (sale_id, loaded_at) rows are copies).

    This is the merge rule of the trusted sales table; see
    ``quarry.sources.lake.merge_newest`` for the persisted upsert.
    """
    from quarry.operators.sets import newest_per_key
    return newest_per_key(sales, ["sale_id"], [F.col("loaded_at").desc()])


SALES_CURRENT_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn FROM sale_records)
WHERE rn = 1
"""


def mask_columns(df: DataFrame, columns: Sequence[str] = ("customer_name",)) -> DataFrame:
    """Replaces each listed column with the lower-case hex SHA-1 of its UTF-8 text."""
    return df.withColumns({c: sha1_hex(c) for c in columns})


MASK_COLUMNS_SQL = """
SELECT * REPLACE (CASE WHEN customer_name IS NULL THEN NULL ELSE sha1(customer_name) END AS customer_name)
FROM sale_records
"""


def approx_distinct_customers_by_state(sales: DataFrame, status: str = COMPLETED,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per state.

    Each task keeps a fixed-size sketch per state, so memory does not grow
    with the number of customers; ``rsd`` = 1% keeps estimates well inside 5%.
    """
    return completed(sales, status).groupBy("state") \
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_customers"))


def approx_price_quantiles_by_channel(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile unit price per channel.

    ``percentile_approx`` merges bounded per-task summaries; with accuracy
    10,000 a returned value's rank is within n/10,000 of the exact rank, and
    the values are prices present in the data.
    """
    rows = sales.filter(F.col("unit_price").isNotNull())
    q = F.percentile_approx("unit_price", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select("channel", "n", *[F.col("__q")[i].cast("decimal(18,2)").alias(name)
                                        for i, name in enumerate(("p50", "p90", "p99"))])


def seller_monthly_revenue(sales: DataFrame, sellers: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Completed revenue and commission per seller and calendar month of the sale day.

    Aggregated per (seller, month) before the join with sellers, so the join
    carries one row per seller-month; commission rounds half up to cents.
    """
    monthly = completed(sales, status).groupBy("seller_id", F.trunc("sold_on", "month").alias("month")) \
        .agg(_exact_sum(_amount()).alias("revenue"))
    rates = sellers.select("seller_id", "seller_name", "commission_pct")
    commission = F.round(F.col("revenue") * F.col("commission_pct") / F.lit(100), 2).cast("decimal(38,2)")
    return monthly.join(rates, "seller_id").select("seller_id", "seller_name", "month", "revenue",
                                                   commission.alias("commission")) \
        .orderBy("seller_id", "month")


SELLER_MONTHLY_REVENUE_SQL = """
SELECT s.seller_id, s.seller_name, r.month, CAST(r.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(round(r.revenue * s.commission_pct * 0.01, 2) AS DECIMAL(38,2)) AS commission
FROM (SELECT seller_id, CAST(date_trunc('month', sold_on) AS DATE) AS month,
             coalesce(sum(quantity * unit_price), 0) AS revenue
      FROM sale_records WHERE status = 'Concluído' GROUP BY ALL) r
JOIN sellers s USING (seller_id)
"""


def late_load_share_by_state(sales: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Per state as written: sale rows, rows loaded after their day plus ``lateness_days``
    (at or after midnight starting day sold_on + lateness + 1), and the late percentage."""
    deadline = F.to_timestamp(F.date_add(F.col("sold_on"), lateness_days + 1)).cast("timestamp_ntz")
    counts = sales.groupBy("state").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.count_if(F.col("loaded_at") >= deadline).alias("n_late"))
    return counts.withColumn("late_share", F.lit(100.0) * F.col("n_late") / F.col("n_rows")) \
        .orderBy(F.col("late_share").desc(), F.col("state").asc_nulls_last())


LATE_LOAD_SHARE_BY_STATE_SQL = """
SELECT state, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at >= CAST(sold_on + INTERVAL 3 DAY AS TIMESTAMP)) AS n_late,
       100.0 * count(*) FILTER (WHERE loaded_at >= CAST(sold_on + INTERVAL 3 DAY AS TIMESTAMP)) / count(*)
         AS late_share
FROM sale_records GROUP BY state
"""


def seller_return_rate(sales: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Per seller, completed rows and how many are returns (quantity zero or below).

    units_sold sums positive quantities, units_returned the negated others;
    return_share is the percentage of the seller's rows that are returns.
    """
    q = F.col("quantity")
    counts = completed(sales, status).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(q <= 0).alias("n_returns"),
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum(F.when(q <= 0, -q)), F.lit(0)).cast("bigint").alias("units_returned"))
    return counts.withColumn("return_share", F.lit(100.0) * F.col("n_returns") / F.col("n_rows")) \
        .orderBy(F.col("return_share").desc(), F.col("seller_id").asc())


SELLER_RETURN_RATE_SQL = """
SELECT seller_id, count(*) AS n_rows, count(*) FILTER (WHERE quantity <= 0) AS n_returns,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(-quantity) FILTER (WHERE quantity <= 0), 0) AS BIGINT) AS units_returned,
       100.0 * count(*) FILTER (WHERE quantity <= 0) / count(*) AS return_share
FROM sale_records WHERE status = 'Concluído' GROUP BY seller_id
"""


# -- table-level entry points: each reads its tables from a folder ----------

def seller_commissions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return seller_commissions(read_table(spark, folder, "sale_records"), read_table(spark, folder, "sellers"))


def seller_most_sales_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return seller_most_sales(read_table(spark, folder, "sellers"), read_table(spark, folder, "sale_records"))


def product_best_selling_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return product_best_selling(read_table(spark, folder, "sale_records"),
                                read_table(spark, folder, "stock_products"))


def customer_top_spender_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return customer_top_spender(read_table(spark, folder, "sale_records"))


def lowest_seller_dependents_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return lowest_seller_dependents(read_table(spark, folder, "sale_records"),
                                    read_table(spark, folder, "dependents"))


def products_least_sold_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return products_least_sold(read_table(spark, folder, "sale_records"), read_table(spark, folder, "stock_products"))


def state_average_spend_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return state_average_spend(read_table(spark, folder, "sale_records"))


def sales_soft_deleted_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return sales_soft_deleted(read_table(spark, folder, "sale_records"))


def state_product_average_quantity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return state_product_average_quantity(read_table(spark, folder, "sale_records"),
                                          read_table(spark, folder, "stock_products"))


def sales_channel_share_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return sales_channel_share(read_table(spark, folder, "sale_records"))


def sales_exact_dedupe_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return session_timestamps(sales_exact_dedupe(read_table(spark, folder, "sale_records")))


def sales_current_version_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return session_timestamps(sales_current_version(read_table(spark, folder, "sale_records")))


def mask_columns_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return session_timestamps(mask_columns(read_table(spark, folder, "sale_records"), ["customer_name"]))


def approx_distinct_customers_by_state_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_customers_by_state(read_table(spark, folder, "sale_records"))


def approx_price_quantiles_by_channel_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles_by_channel(read_table(spark, folder, "sale_records"))


def seller_monthly_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return seller_monthly_revenue(read_table(spark, folder, "sale_records"), read_table(spark, folder, "sellers"))


def late_load_share_by_state_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return late_load_share_by_state(read_table(spark, folder, "sale_records"))


def seller_return_rate_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return seller_return_rate(read_table(spark, folder, "sale_records"))


def seller_dependents_profile(sellers: DataFrame, dependents: DataFrame, sale_rows: DataFrame,
                              reference_date: str = "2024-12-31") -> DataFrame:
    """Each seller's dependents by sex, their mean age in complete years, and the seller's completed revenue.

    Both sides are reduced to one row per seller before they meet, so neither
    multiplies the other. Dependents without a birth date, or born later than
    ``reference_date``, count but have no age.
    """
    day, sex = F.lit(reference_date).cast("date"), F.col("sex")
    age = F.when(F.col("born_on") <= day, F.floor(
        ((F.year(day) * 10000 + F.month(day) * 100 + F.day(day))
         - (F.year("born_on") * 10000 + F.month("born_on") * 100 + F.day("born_on"))) / 10000))
    family = dependents.groupBy("seller_id").agg(
        F.count_if(sex == "F").alias("n_female"), F.count_if(sex == "M").alias("n_male"),
        F.count_if(F.coalesce(~sex.isin("F", "M"), F.lit(True))).alias("n_other"), F.avg(age).alias("mean_age"))
    revenue = completed(sale_rows).groupBy("seller_id").agg(_exact_sum(_amount()).alias("revenue"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return sellers.select("seller_id", "seller_name").join(family, "seller_id", "left").join(revenue, "seller_id", "left") \
        .select("seller_id", "seller_name", *[zero(F.col(c)).alias(c) for c in ("n_female", "n_male", "n_other")],
                "mean_age", zero(F.col("revenue")).cast("decimal(38,2)").alias("revenue"))


SELLER_DEPENDENTS_PROFILE_SQL = """
SELECT s.seller_id, s.seller_name, coalesce(n_female, 0) AS n_female, coalesce(n_male, 0) AS n_male,
       coalesce(n_other, 0) AS n_other, mean_age, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM sellers s
LEFT JOIN (SELECT seller_id, count(*) FILTER (WHERE sex = 'F') AS n_female, count(*) FILTER (WHERE sex = 'M') AS n_male,
                  count(*) FILTER (WHERE sex IS NULL OR sex NOT IN ('F', 'M')) AS n_other,
                  avg(date_sub('year', born_on, DATE '2024-12-31')) FILTER (WHERE born_on <= DATE '2024-12-31') AS mean_age
           FROM dependents GROUP BY seller_id) d ON s.seller_id = d.seller_id
LEFT JOIN (SELECT seller_id, sum(quantity * unit_price) AS revenue FROM sale_records WHERE status = 'Concluído'
           GROUP BY seller_id) r ON s.seller_id = r.seller_id
"""


def seller_dependents_profile_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return seller_dependents_profile(*[read_table(spark, folder, t) for t in ("sellers", "dependents", "sale_records")])
