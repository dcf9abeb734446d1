"""Publishing the store's tables without personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.sales import SALES_CURRENT_VERSION_SQL, sales_current_version
from quarry.session import work_folder
from quarry.sources.tables import read_table

PEOPLE = ("customer", "seller", "dependent")


def person_key(id_column: str, secret: str) -> Column:
    """A key in place of a person's id: the same in all tables, and another one for another secret. NULL stays NULL."""
    return F.sha1(F.concat(F.lit(f"{secret}:"), F.col(id_column).cast("string")))


def without_person(table: DataFrame, secret: str) -> DataFrame:
    """The table without people's names, with keys for their ids and the year for a date of birth; other columns stay."""
    columns = []
    for name in table.columns:
        person, _, kind = name.rpartition("_")
        if name == "born_on":
            columns.append(F.year(name).alias("birth_year"))
        elif person in PEOPLE and kind == "id":
            columns.append(person_key(name, secret).alias(f"{person}_key"))
        elif not (person in PEOPLE and kind == "name"):
            columns.append(F.col(name))
    return table.select(*columns)


def store_release_job(sales: DataFrame, sellers: DataFrame, dependents: DataFrame, secret: str, root: str) -> DataFrame:
    """Writes ``sales`` (newest versions), ``sellers`` and ``dependents`` under ``root`` without personal data.

    Returns the released sales with their seller's state and number of dependents,
    joined by key as a reader of the release would. The secret is stored nowhere.
    """
    spark, out = sales.sparkSession, {}
    for name, table in (("sales", sales_current_version(sales)), ("sellers", sellers), ("dependents", dependents)):
        without_person(table, secret).write.mode("overwrite").parquet(f"{root}/{name}")
        out[name] = spark.read.parquet(f"{root}/{name}")
    states = out["sellers"].select("seller_key", F.col("state").alias("seller_state"))
    counts = out["dependents"].groupBy("seller_key").agg(F.count(F.lit(1)).alias("n_dependents"))
    return out["sales"].join(states, "seller_key", "left").join(counts, "seller_key", "left").select(
        "sale_id", "customer_key", "seller_key", "product_id", "channel", "state", "sold_on", "quantity", "unit_price", "status",
        "seller_state", F.coalesce("n_dependents", F.lit(0)).alias("n_dependents"))


# The released sales for the secret 'caju'.
STORE_RELEASE_SQL = f"""
SELECT s.sale_id, sha1('caju:' || s.customer_id) AS customer_key, sha1('caju:' || s.seller_id) AS seller_key, s.product_id, s.channel, s.state,
       s.sold_on, s.quantity, s.unit_price, s.status, e.state AS seller_state, coalesce(d.n, 0) AS n_dependents
FROM ({SALES_CURRENT_VERSION_SQL}) s LEFT JOIN sellers e ON e.seller_id = s.seller_id
LEFT JOIN (SELECT seller_id, count(*) AS n FROM dependents GROUP BY seller_id) d ON d.seller_id = s.seller_id
"""


def store_release_from_tables(spark: SparkSession, folder: str, secret: str = "caju") -> DataFrame:
    tables = [read_table(spark, folder, name) for name in ("sale_records", "sellers", "dependents")]
    return store_release_job(*tables, secret, work_folder(spark, "store-release"))
