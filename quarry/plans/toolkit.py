"""Each operator applied to the lake tables as a small, runnable query.

These are executable examples of the operators the reports are built from.
Readers and writers are shown as exact round trips: a table is written with
the library's writer into a fresh folder under the checkpoint root and read
back with the matching reader, so the result equals the table it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import (english_date, first_field_or_default, has_all, has_any_word, lenient_decimal,
                              parse_json, remove_chars, space_tokens, strict_number, strip_chars,
                              to_json_keep_nulls, typed_null, whole_number)
from quarry.operators import joins, relational
from quarry.plans import names as names_plan
from quarry.plans.catalog import CATALOG_COLUMNS
from quarry.plans.media import movie_rows
from quarry.plans.sales import COMPLETED
from quarry.session import work_folder
from quarry.sources.files import (read_csv, read_json_arrays, read_quoted_csv, read_text, sql_over_csv, write_csv,
                                  write_json_arrays, write_text_lines)
from quarry.sources.lake import read_dated_snapshot, write_dated_snapshot
from quarry.sources.tables import read_table


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_records")


def _amount():
    return F.col("quantity") * F.col("unit_price")


# -- readers and writers, as round trips --------------------------------------

def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The names table written as CSV with a header and read back as text columns."""
    path = f"{work_folder(spark, 'scan-csv')}/names"
    write_csv(read_table(spark, folder, "name_counts").select(*names_plan.NAME_COLUMNS), path)
    return read_csv(spark, path)


def scan_csv_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog written pipe-delimited and read back with the same separator."""
    path = f"{work_folder(spark, 'scan-pipe')}/catalog"
    write_csv(read_table(spark, folder, "title_catalog").select(*CATALOG_COLUMNS), path, sep="|")
    return read_csv(spark, path, sep="|")


def scan_csv_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """Book rows (titles with commas and quotes) as quoted CSV, read back typed."""
    path = f"{work_folder(spark, 'scan-quoted')}/books"
    books = read_table(spark, folder, "books")
    write_csv(books, path)
    return read_quoted_csv(spark, path, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in books.schema))


def scan_json_multiline(spark: SparkSession, folder: str) -> DataFrame:
    """API titles as JSON array files (one per media type and page, at most 20 results),
    read back with a schema."""
    titles = read_table(spark, folder, "api_titles")
    path = f"{work_folder(spark, 'scan-json')}/titles"
    files = titles.withColumn("file", F.concat_ws("-", "media_type", F.col("page").cast("string")))
    write_json_arrays(files, path, "file", ["page", "position"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in titles.schema)
    return read_json_arrays(spark, path, schema).select(*titles.columns)


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The sale rows straight from Parquet."""
    return _sales(spark, folder)


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """API overviews written as text lines and read back one row per line."""
    path = f"{work_folder(spark, 'scan-text')}/overviews"
    overviews = read_table(spark, folder, "api_titles").filter(F.col("overview").isNotNull()) \
        .select(F.col("overview").alias("value"))
    write_text_lines(overviews, path)
    return read_text(spark, path)


def sql_over_csv_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per sex answered with SQL directly over the names CSV."""
    path = f"{work_folder(spark, 'sql-csv')}/names"
    write_csv(read_table(spark, folder, "name_counts").select(*names_plan.NAME_COLUMNS), path)
    return sql_over_csv(spark, path, "names_csv", "SELECT sex, count(*) AS n FROM names_csv GROUP BY sex")


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers written as Parquet (replacing any earlier output) and read back."""
    path = f"{work_folder(spark, 'sink-parquet')}/sellers"
    read_table(spark, folder, "sellers").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sink_parquet_dated(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows stored as a dated snapshot twice for one day; the day holds them once."""
    path = f"{work_folder(spark, 'sink-dated')}/sales"
    for _ in range(2):
        write_dated_snapshot(_sales(spark, folder), path, "2024-07-01")
    return read_dated_snapshot(spark, path, "2024-07-01").drop("ingest_date")


def sink_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """One formatted line per seller, in revenue order, as a text file read back."""
    revenue = _sales(spark, folder).filter(F.col("status") == COMPLETED).groupBy("seller_id") \
        .agg(F.sum(_amount()).alias("revenue"))
    lines = revenue.select(F.format_string("%d: %s", "seller_id", F.col("revenue").cast("string")).alias("value"),
                           "revenue", "seller_id")
    path = f"{work_folder(spark, 'sink-text')}/report"
    write_text_lines(lines, path, [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()])
    return read_text(spark, path)


# -- projections and filters --------------------------------------------------

def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Sale columns renamed to the store system's short names."""
    return _sales(spark, folder).withColumnsRenamed(
        {"sale_id": "cdven", "seller_id": "cdvdd", "customer_id": "cdcli", "product_id": "cdpro",
         "quantity": "qtd", "unit_price": "vrunt"}).select("cdven", "cdvdd", "cdcli", "cdpro", "qtd", "vrunt")


def project_derived(spark: SparkSession, folder: str) -> DataFrame:
    """Sale amount, a constant origin and a typed NULL added to each row."""
    return _sales(spark, folder).select("sale_id", _amount().alias("amount"), F.lit("store").alias("origin"),
                                        typed_null("int").alias("runtime"))


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Completed sales of more than 10 units, or any sale outside the 'Matriz' channel."""
    s = _sales(spark, folder)
    return s.filter(((F.col("status") == COMPLETED) & (F.col("quantity") > 10)) | (F.col("channel") != "Matriz"))


def filter_range(spark: SparkSession, folder: str) -> DataFrame:
    """Sales from 2014-02-03 to 2018-02-02 inclusive."""
    return _sales(spark, folder).filter(F.col("sold_on").between(F.lit("2014-02-03").cast("date"),
                                                                 F.lit("2018-02-02").cast("date")))


def filter_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Sales outside two channels; NOT IN also drops NULL channels."""
    return _sales(spark, folder).filter(~F.col("channel").isin("Ecommerce", "Matriz"))


def filter_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with a price and a state."""
    return _sales(spark, folder).dropna(subset=["unit_price", "state"])


def filter_parseable(spark: SparkSession, folder: str) -> DataFrame:
    """Name rows whose year reads as a whole number (other fields unchecked)."""
    return read_table(spark, folder, "name_counts").filter(whole_number("birth_year").isNotNull())


def filter_any_word(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose genres name Drama or Romance as whole words."""
    return read_table(spark, folder, "title_catalog").filter(has_any_word("genres", ["Drama", "Romance"]))


def filter_all_tags(spark: SparkSession, folder: str) -> DataFrame:
    """API titles tagged with both Drama (18) and Romance (10749)."""
    return read_table(spark, folder, "api_titles").filter(has_all("genre_ids", [18, 10749])) \
        .select("media_type", "page", "position", "id", "genre_ids")


def case_when(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale labelled as a return, a single unit or a bulk sale."""
    q = F.col("quantity")
    band = F.when(q <= 0, "return").when(q == 1, "single").otherwise("bulk")
    return _sales(spark, folder).select("sale_id", "quantity", band.alias("band"))


# -- joins ---------------------------------------------------------------------

def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows with their seller's name; sales of unknown sellers drop out."""
    sellers = read_table(spark, folder, "sellers").select("seller_id", "seller_name")
    return _sales(spark, folder).select("sale_id", "seller_id").join(sellers, "seller_id")


def join_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Books with their publisher's state and city through two foreign keys."""
    books = read_table(spark, folder, "books").select("book_id", "edition", "publisher_id")
    pubs = read_table(spark, folder, "publishers").select("publisher_id", "publisher_name", "address_id")
    addrs = read_table(spark, folder, "addresses").select("address_id", "state", "city")
    return join_chain_links(books, pubs, addrs)


def join_chain_links(books: DataFrame, publishers: DataFrame, addresses: DataFrame) -> DataFrame:
    return joins.join_chain(books, [(publishers, "publisher_id"), (addresses, "address_id")])


def join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every seller with its dependents; sellers without any keep one row of NULLs."""
    deps = read_table(spark, folder, "dependents").select("seller_id", "dependent_id", "dependent_name")
    return read_table(spark, folder, "sellers").select("seller_id", "seller_name").join(deps, "seller_id", "left")


def join_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Products sold but never stocked."""
    stock = read_table(spark, folder, "stock_products").select("product_id")
    return joins.exists_in(_sales(spark, folder).select("product_id").distinct(), stock, "product_id", negate=True)


def join_existence(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows of stocked products, without multiplying by stock rows (a semi-join)."""
    stock = read_table(spark, folder, "stock_products").select("product_id")
    return joins.exists_in(_sales(spark, folder), stock, "product_id")


# -- aggregates and orderings -------------------------------------------------

def agg_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of sale rows."""
    return _sales(spark, folder).agg(F.count(F.lit(1)).alias("n"))


def agg_count_nonnull(spark: SparkSession, folder: str) -> DataFrame:
    """Priced sale rows per seller (NULL prices are not counted)."""
    return _sales(spark, folder).groupBy("seller_id").agg(F.count("unit_price").alias("n_priced"))


def agg_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows per (channel, state) as written."""
    return _sales(spark, folder).groupBy("channel", "state").count()


def agg_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Exact revenue per product over completed sales."""
    return _sales(spark, folder).filter(F.col("status") == COMPLETED).groupBy("product_id") \
        .agg(F.sum(_amount()).alias("revenue"))


def agg_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean quantity per state."""
    return _sales(spark, folder).groupBy("state").agg(F.avg("quantity").alias("mean_quantity"))


def agg_conditional(spark: SparkSession, folder: str) -> DataFrame:
    """Completed and cancelled rows per seller in one pass."""
    return _sales(spark, folder).groupBy("seller_id").agg(
        F.count_if(F.col("status") == COMPLETED).alias("n_completed"),
        F.count_if(F.col("status") == "Cancelado").alias("n_cancelled"))


def agg_having(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with more than five completed sale rows."""
    return _sales(spark, folder).filter(F.col("status") == COMPLETED).groupBy("customer_id") \
        .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 5)


def agg_nested(spark: SparkSession, folder: str) -> DataFrame:
    """The largest number of book rows of any author id."""
    counts = read_table(spark, folder, "books").filter(F.col("author_id").isNotNull()).groupBy("author_id").count()
    return counts.agg(F.max("count").alias("max_n"))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Book rows with exact repeats removed."""
    return read_table(spark, folder, "books").distinct()


def row_at_extreme(spark: SparkSession, folder: str) -> DataFrame:
    """The single most expensive book row; ties to the smaller id, then edition."""
    return row_at_extreme_of(read_table(spark, folder, "books"))


def row_at_extreme_of(books: DataFrame) -> DataFrame:
    return relational.row_at_extreme(books, "price", True, [F.col("book_id").asc(), F.col("edition").asc()])


def best_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's largest completed sale row; ties to the smaller sale id."""
    rows = _sales(spark, folder).filter(F.col("status") == COMPLETED).withColumn("amount", _amount())
    return best_row_per_key_of(rows)


def best_row_per_key_of(rows: DataFrame) -> DataFrame:
    return relational.best_row_per_key(rows, ["customer_id"], [F.col("amount").desc_nulls_last(), F.col("sale_id").asc(),
                                                    F.col("loaded_at").desc()]) \
        .select("customer_id", "sale_id", "amount")


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's percentage of all sale rows that have a state."""
    return relational.share_of_total(_sales(spark, folder), "state", F.count(F.lit(1)))


def collapse_rare(spark: SparkSession, folder: str) -> DataFrame:
    """Channels holding under 5% of sale rows relabelled 'Other'."""
    return relational.collapse_rare(_sales(spark, folder).select("sale_id", "channel"), "channel", 5, 100)


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows by state ascending, then quantity descending, NULLs last."""
    return _sales(spark, folder).orderBy(F.col("state").asc_nulls_last(), F.col("quantity").desc_nulls_last(),
                                         F.col("sale_id").asc(), F.col("loaded_at").asc())


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest completed sale rows by amount."""
    rows = _sales(spark, folder).filter(F.col("status") == COMPLETED).withColumn("amount", _amount())
    return rows.orderBy(F.col("amount").desc_nulls_last(), F.col("sale_id").asc(), F.col("loaded_at").asc()) \
        .limit(10).select("sale_id", "amount")


def top_group(spark: SparkSession, folder: str) -> DataFrame:
    """The state with the highest completed revenue (the revenue itself is not output)."""
    rows = _sales(spark, folder).filter(F.col("status") == COMPLETED)
    return relational.top_group(rows, ["state"], F.sum(_amount())).select("state")


# -- column functions -----------------------------------------------------------

def str_upper(spark: SparkSession, folder: str) -> DataFrame:
    """Given names upper-cased."""
    return read_table(spark, folder, "name_counts").select(F.upper("given_name").alias("given_name"))


def str_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Seller names with surrounding spaces removed."""
    return read_table(spark, folder, "sellers").select("seller_id", strip_chars("seller_name").alias("seller_name"))


def str_remove_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Install counts with '+' and ',' removed."""
    return read_table(spark, folder, "app_listings").select("line_no", remove_chars("installs", "+,")
                                                            .alias("installs"))


def str_substring(spark: SparkSession, folder: str) -> DataFrame:
    """The year of each sale day as the first four characters of its text."""
    return _sales(spark, folder).select("sale_id", F.substring(F.col("sold_on").cast("string"), 1, 4).alias("year"))


def str_split_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated token of each overview."""
    return read_table(spark, folder, "api_titles").filter(F.col("overview").isNotNull()) \
        .select("media_type", "page", "position", F.explode(space_tokens("overview")).alias("token"))


def str_format(spark: SparkSession, folder: str) -> DataFrame:
    """Book lines formatted with a template and a thousands-separated price."""
    return read_table(spark, folder, "books").select(
        F.format_string("%s (%d): %s", "title", "edition", F.format_number(F.col("price").cast("double"), 2))
        .alias("line"))


def cast_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Stock quantities cast strictly; a bad value would fail the job."""
    return read_table(spark, folder, "stock_products").select(
        "product_id", strict_number(F.col("stock_qty").cast("string"), "bigint").alias("stock_qty"))


def cast_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Listing prices and reviews read leniently; bad text becomes NULL."""
    return read_table(spark, folder, "app_listings").select(
        "line_no", lenient_decimal(remove_chars("price", "$")).alias("price"),
        whole_number("reviews", "bigint").alias("reviews"))


def math_round(spark: SparkSession, folder: str) -> DataFrame:
    """Sale amounts at a 7.5% rate, rounded half up to cents."""
    return _sales(spark, folder).select("sale_id", F.round(_amount() * F.lit(0.075).cast("decimal(4,3)"), 2)
                                        .alias("fee"))


def date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Listing update dates parsed from 'January 7, 2018'."""
    return read_table(spark, folder, "app_listings").select("line_no", english_date("last_updated")
                                                            .alias("last_updated"))


def date_format_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale day as text and as year, month and day parts."""
    d = F.col("sold_on")
    return _sales(spark, folder).select("sale_id", F.date_format(d, "yyyy/MM/dd").alias("path_date"),
                                        F.year(d).alias("year"), F.month(d).alias("month"),
                                        F.dayofmonth(d).alias("day"))


def array_first_or_default(spark: SparkSession, folder: str) -> DataFrame:
    """The first credited name of each title, or 'N/A' for an empty cast."""
    return read_table(spark, folder, "api_titles").select(
        "media_type", "page", "position", first_field_or_default("cast", "name").alias("first_name"))


def json_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Collections serialized to JSON text and parsed back into fields."""
    titles = read_table(spark, folder, "api_titles").filter(F.col("collection").isNotNull())
    parsed = titles.select("media_type", "page", "position",
                           parse_json(to_json_keep_nulls(F.col("collection")), "id bigint, name string").alias("c"))
    return parsed.select("media_type", "page", "position", F.col("c.id").alias("collection_id"),
                         F.col("c.name").alias("collection_name"))


def json_serialize(spark: SparkSession, folder: str) -> DataFrame:
    """Flat movie records as JSON text, keeping NULLs and non-ASCII text."""
    rows = movie_rows(read_table(spark, folder, "api_titles"))
    return rows.select("page", "position", to_json_keep_nulls(F.struct(*rows.columns)).alias("json"))


# DuckDB statements of what the round trips and simple operators return.
SCAN_CSV_SQL = "SELECT given_name, sex, total, birth_year FROM name_counts"
SCAN_CSV_DELIMITED_SQL = ("SELECT " + ", ".join(CATALOG_COLUMNS) + " FROM title_catalog")
SCAN_CSV_QUOTED_SQL = "SELECT * FROM books"
SCAN_JSON_MULTILINE_SQL = "SELECT * FROM api_titles"
SCAN_PARQUET_SQL = "SELECT * FROM sale_records"
SCAN_TEXT_SQL = "SELECT overview AS value FROM api_titles WHERE overview IS NOT NULL"
SQL_OVER_CSV_COUNTS_SQL = "SELECT sex, count(*) AS n FROM name_counts GROUP BY sex"
SINK_PARQUET_SQL = "SELECT * FROM sellers"
SINK_PARQUET_DATED_SQL = "SELECT * FROM sale_records"
FILTER_RANGE_SQL = "SELECT * FROM sale_records WHERE sold_on BETWEEN DATE '2014-02-03' AND DATE '2018-02-02'"
FILTER_MEMBERSHIP_SQL = "SELECT * FROM sale_records WHERE channel NOT IN ('Ecommerce', 'Matriz')"
FILTER_NULLS_SQL = "SELECT * FROM sale_records WHERE unit_price IS NOT NULL AND state IS NOT NULL"
JOIN_ANTI_SQL = """
SELECT DISTINCT product_id FROM sale_records s
WHERE NOT EXISTS (SELECT 1 FROM stock_products p WHERE p.product_id = s.product_id)"""
JOIN_EXISTENCE_SQL = """
SELECT * FROM sale_records s WHERE EXISTS (SELECT 1 FROM stock_products p WHERE p.product_id = s.product_id)"""
AGG_CONDITIONAL_SQL = """
SELECT seller_id, count(*) FILTER (WHERE status = 'Concluído') AS n_completed,
       count(*) FILTER (WHERE status = 'Cancelado') AS n_cancelled
FROM sale_records GROUP BY seller_id"""
AGG_HAVING_SQL = """
SELECT customer_id, count(*) AS n FROM sale_records WHERE status = 'Concluído' GROUP BY customer_id HAVING count(*) > 5"""
TOP_GROUP_SQL = """
SELECT state FROM sale_records WHERE status = 'Concluído' GROUP BY state
ORDER BY sum(quantity * unit_price) DESC NULLS LAST, state NULLS LAST LIMIT 1"""
