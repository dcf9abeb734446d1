"""Lake zones: the raw landing area, dated snapshots, upserted tables and table names.

Layout conventions:

* raw files land under ``<root>/<layer>/<origin>/<format>/<dataset>/ingest_date=<yyyy-mm-dd>``;
* dated snapshots are Parquet partitioned by ``ingest_date``; a rerun of one
  date replaces that partition only;
* an upserted table is a set of merges ``<root>/merge=<name>``, each with the
  newest row per key of one batch. A merge writes its own rows only; readers
  take the newest row per key over all merges;
* a table of totals is a set of sums ``<root>/batch=<n>``, one for each batch of a
  stream; readers add them up.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sets import newest_per_key
from quarry.sources.files import EXACT_CSV, READ_EXACT_CSV

RAW_LAYER = "Raw"
UNNAMED_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # where Spark looks for rows whose partition value is NULL
ZONE_COLUMNS = ["layer", "origin", "file_format", "dataset", "ingest_date"]


def as_date(run_date: str | dt.date) -> dt.date:
    return run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)


def land_raw_zone(spark: SparkSession, source: str, root: str, run_date: str | dt.date,
                  datasets: Mapping[str, str], origin: str = "Local", file_format: str = "CSV",
                  sep: str = "|") -> None:
    """Lands delimited text files untouched in the raw zone.

    Every field stays text exactly as written (no trimming, case change or
    cast; a ``\\N`` marker stays two characters). ``datasets`` maps a source
    name to its dataset; a source is a file of that name or a folder of part
    files. Each row keeps its source's name (else that of its file).
    ``run_date``'s files of every dataset are replaced; other dates stay unchanged.
    A line is a row, so a line break inside a quoted field ends the row.
    """
    day = as_date(run_date)
    known = F.filter(F.split("_metadata.file_path", "/"), lambda part: part.isin(*datasets))
    raw = spark.read.option("header", True).option("sep", sep).option("recursiveFileLookup", True) \
        .options(**READ_EXACT_CSV).csv(source) \
        .withColumn("source_file_name", F.coalesce(F.get(known, F.size(known) - 1), F.col("_metadata.file_name")))
    mapping = F.create_map(*[x for k, v in datasets.items() for x in (F.lit(k), F.lit(v))])
    landed = raw.withColumn("dataset", mapping[F.col("source_file_name")])
    # One write for each dataset, so that one without rows today replaces an earlier run's, too.
    for dataset in [*dict.fromkeys(datasets.values()), None]:
        folder = f"{root}/layer={RAW_LAYER}/origin={origin}/file_format={file_format}" \
                 f"/dataset={dataset or UNNAMED_PARTITION}/ingest_date={day}"
        landed.filter(F.col("dataset").eqNullSafe(F.lit(dataset))).drop("dataset").write.mode("overwrite") \
            .option("header", True).option("sep", sep).options(**EXACT_CSV).csv(folder)


def read_raw_zone(spark: SparkSession, root: str, columns: Sequence[str], sep: str = "|") -> DataFrame:
    """The raw zone read back: the landed text columns plus the zone columns."""
    schema = ", ".join([f"`{c}` string" for c in [*columns, "source_file_name"]]
                       + ["layer string", "origin string", "file_format string", "dataset string",
                          "ingest_date date"])
    return spark.read.schema(schema).option("header", True).option("sep", sep).options(**READ_EXACT_CSV).csv(root)


def write_dated_snapshot(df: DataFrame, root: str, run_date: str | dt.date) -> None:
    """Writes one day's rows as Parquet under ``ingest_date=<run_date>``, replacing only that day."""
    day = as_date(run_date)
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/ingest_date={day}")


def read_dated_snapshot(spark: SparkSession, root: str, run_date: str | dt.date | None = None) -> DataFrame:
    """A dated snapshot table; with ``run_date``, only that day (partition pruning)."""
    df = spark.read.parquet(root)
    return df if run_date is None else df.filter(F.col("ingest_date") == F.lit(as_date(run_date)))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def merge_newest(updates: DataFrame, root: str, keys: Sequence[str], newest_first: Sequence[Column],
                 name: str | None = None) -> None:
    """Merges ``updates`` into the upserted table at ``root``: one row per key, the newest wins.

    Only the updates are written, in a folder of their own. Merging the same
    rows again, or in any order or split, gives the same table. With a ``name``,
    a repeated merge replaces its first attempt. To compact a table, merge its
    current rows into a new root.
    """
    newest_per_key(updates, keys, newest_first).write.mode("overwrite") \
        .parquet(f"{root.rstrip('/')}/merge={name or uuid.uuid4().hex}")


def read_newest(spark: SparkSession, root: str, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """The current rows of an upserted table: the newest per key over all merges."""
    return newest_per_key(spark.read.parquet(root).drop("merge"), keys, newest_first)


def register_table(spark: SparkSession, name: str, path: str, file_format: str = "parquet",
                   partitioned: bool = False, options: Mapping[str, str] | None = None) -> DataFrame:
    """Makes a lake directory queryable by name, discovering its partitions.

    The table is external: it points at ``path`` and dropping it never removes
    files. An existing external table of that name is re-pointed; a managed
    table of that name is left alone and an error is raised. A partitioned
    table registered over existing files is empty until its partitions are
    recovered, so that step is part of registration.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists as a managed table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source=file_format, **dict(options or {}))
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
