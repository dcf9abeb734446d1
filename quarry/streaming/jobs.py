"""Structured Streaming jobs over files arriving in a source folder.

Each job reads the folder as a stream with a checkpoint and writes every
micro-batch through ``foreachBatch`` into a sink keyed by the batch id. A
batch replayed after a crash (Spark re-runs the last uncommitted batch with
the same id and the same files) overwrites exactly what its first attempt
wrote, so no row is lost or applied twice across stops and restarts.

* ``run_titles_upsert``: newest fetch per title, merged into the table that batch merges fill, too.
* ``run_seller_revenue``: running completed revenue per seller.
* ``run_daily_units``: daily completed units with a lateness rule decided
  per row, so the totals do not depend on arrival order; each day is emitted
  once the load clock passes its deadline and again when its totals change, and
  late rows go to their own table.

The last two write each batch's own sums as plain Parquet, and readers add them up.
So a batch costs what its rows cost, and Spark keeps no state between batches. A new
checkpoint would read all rows again, so it needs a new table; the jobs raise an error
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.media import TITLE_KEY, newest_first
from quarry.plans.sales import COMPLETED
from quarry.operators.relational import scalar
from quarry.operators.sets import newest_per_key
from quarry.plans.zones import latest_titles
from quarry.sources.lake import merge_newest, path_exists

REVENUE_SUMS = "seller_id bigint, revenue decimal(38,2), n_rows bigint, batch bigint"
DAILY_SUMS = "sold_on date, units bigint, n_on_time bigint, n_late bigint, max_loaded_at timestamp_ntz, batch bigint"


def _source(spark: SparkSession, source_dir: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _check_totals(spark: SparkSession, checkpoint: str, root: str) -> None:
    if path_exists(spark, root) and not path_exists(spark, f"{checkpoint}/metadata"):
        raise ValueError(f"{root} holds totals of another checkpoint; a new one would count its rows again")


def _read_sums(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batches' sums; none before the first batch."""
    return spark.read.schema(schema).parquet(root) if path_exists(spark, root) else spark.createDataFrame([], schema)


def _run(stream_writer) -> None:
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_titles_upsert(spark: SparkSession, source_dir: str, schema: str, table_root: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Consumes title records and keeps the newest fetch of each (media_type, id).

    Each micro-batch writes its own newest rows under a name made of the
    checkpoint's id and the batch's, so a replayed batch replaces only itself and
    never meets another stream's or a batch job's merge. A late, older fetch never
    replaces a newer one. Returns the current table.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]
        merge_newest(batch, table_root, TITLE_KEY, newest_first(), f"{stream}-{batch_id}")

    _run(_source(spark, source_dir, schema, max_files).writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint))
    return latest_titles(spark, table_root)


def run_seller_revenue(spark: SparkSession, source_dir: str, schema: str, table_root: str, checkpoint: str,
                       max_files: int | None = None, status: str = COMPLETED) -> DataFrame:
    """Keeps the completed revenue and row count per seller while sale rows stream in, and returns them."""
    _check_totals(spark, checkpoint, table_root)

    def add(batch: DataFrame, batch_id: int) -> None:
        revenue = F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).cast("decimal(38,2)")
        batch.groupBy("seller_id").agg(revenue.alias("revenue"), F.count(F.lit(1)).alias("n_rows")) \
            .write.mode("overwrite").parquet(f"{table_root}/batch={batch_id}")

    _run(_source(spark, source_dir, schema, max_files).filter(F.col("status") == F.lit(status)).writeStream.foreachBatch(add)
         .option("checkpointLocation", checkpoint))
    return seller_revenue(spark, table_root)


def seller_revenue(spark: SparkSession, table_root: str) -> DataFrame:
    """The totals of all batches so far."""
    return _read_sums(spark, table_root, REVENUE_SUMS).groupBy("seller_id") \
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("n_rows").alias("n_rows"))


def on_time(lateness_days: int = 2):
    """A row is on time when it was loaded before midnight starting day sold_on + lateness + 1."""
    deadline = F.to_timestamp(F.date_add(F.col("sold_on"), lateness_days + 1))
    return F.col("loaded_at") < deadline.cast("timestamp_ntz")


def run_daily_units(spark: SparkSession, source_dir: str, schema: str, out_root: str, checkpoint: str,
                    max_files: int | None = None, lateness_days: int = 2, status: str = COMPLETED) -> None:
    """Streams completed sale rows into a per-day totals table and a late-rows table.

    Whether a row is late is decided from its own sale day and load time, so
    totals do not depend on the order rows arrive in. Each batch writes its
    per-day sums under ``daily/batch=<id>``, its late rows under
    ``late/batch_id=<id>`` and the closed days that it closed or changed under
    ``closed/batch_id=<id>``. Rows of any status move the load clock. A replayed
    batch rewrites exactly these outputs, so nothing is counted twice.
    """
    daily_root = f"{out_root}/daily"
    _check_totals(spark, checkpoint, daily_root)
    counts = F.col("status").eqNullSafe(F.lit(status))
    rows = _source(spark, source_dir, schema, max_files).withColumns(
        {"on_time": counts & on_time(lateness_days), "late": counts & ~on_time(lateness_days)})

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        try:
            batch.groupBy("sold_on").agg(
                F.coalesce(F.sum(F.when(F.col("on_time"), F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"),
                F.count_if("on_time").alias("n_on_time"), F.count_if("late").alias("n_late"),
                F.max("loaded_at").alias("max_loaded_at")).write.mode("overwrite").parquet(f"{daily_root}/batch={batch_id}")
            batch.filter("late").drop("on_time", "late").write.mode("overwrite") \
                .parquet(f"{out_root}/late/batch_id={batch_id}")
            sums = _read_sums(session, daily_root, DAILY_SUMS)
            before, now = (_closed_days(_add_days(sums.filter(F.col("batch") < end)), lateness_days) for end in (batch_id, batch_id + 1))
            now.exceptAll(before).write.mode("overwrite").parquet(f"{out_root}/closed/batch_id={batch_id}")
        finally:
            batch.unpersist()

    _run(rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint))


def _deadline(lateness_days: int):
    return F.to_timestamp(F.date_add(F.col("sold_on"), lateness_days + 1)).cast("timestamp_ntz")


def _add_days(sums: DataFrame) -> DataFrame:
    """Each day's totals over the given batches."""
    return sums.groupBy("sold_on").agg(*[F.sum(c).alias(c) for c in ("units", "n_on_time", "n_late")], F.max("max_loaded_at").alias("max_loaded_at"))


def _closed_days(daily: DataFrame, lateness_days: int) -> DataFrame:
    """The days whose deadline the load clock has passed, with their totals. The clock is the latest load time seen."""
    clock = scalar(daily, F.max("max_loaded_at"))
    return daily.filter((_deadline(lateness_days) <= clock) & (F.col("n_on_time") + F.col("n_late") > 0)) \
        .select("sold_on", "units", "n_on_time", "n_late")


def closed_days(spark: SparkSession, out_root: str) -> DataFrame:
    """The days emitted as closed, each with its latest totals and the batch that emitted them."""
    return newest_per_key(spark.read.parquet(f"{out_root}/closed"), ["sold_on"], [F.col("batch_id").desc()])


def daily_units(spark: SparkSession, out_root: str, lateness_days: int = 2) -> DataFrame:
    """The latest per-day totals, with ``closed`` true once the load clock (the latest
    load time seen) has passed the day's lateness deadline."""
    daily = _add_days(_read_sums(spark, f"{out_root}/daily", DAILY_SUMS))
    clock = scalar(daily, F.max("max_loaded_at"))
    return daily.filter("n_on_time + n_late > 0").select("sold_on", "units", "n_on_time", "n_late", (_deadline(lateness_days) <= clock)
                        .alias("closed"))


def late_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows that arrived after their day's lateness deadline."""
    return spark.read.parquet(f"{out_root}/late")
