"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text: the SHA-256 digest of the
text with A-Z lower-cased, and the id of the document that stays for it. It is
bucketed and sorted by digest. A load of documents is grouped by digest first,
so a text with many copies crosses the network once per task; the groups then
meet the index in a sort-merge anti-join, and only unseen digests are appended.
The index itself is never shuffled or rewritten.

Of equal texts in one load, the largest id stays. A text that an earlier load
brought stays there, and every other copy in a later load is dropped; the
kept document itself stays when it is loaded again, so a load can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import keep_rows
from quarry.llm.text import lower_ascii
from quarry.session import work_folder
from quarry.sources.tables import read_table


FOLDER = "buckets-"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased, in UTF-8; NULL counts as empty."""
    return F.unhex(F.sha2(lower_ascii(text).cast("binary"), 256))


def open_index(spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None) -> str:
    """Registers the index stored at ``path``, creating it when there is none, and returns its table name.

    ``buckets`` is fixed when the index is created (default: the session's
    shuffle partitions) and kept in its folder's name. An existing index keeps
    its number; asking for another one is an error.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    stored = [int(f.getPath().getName().removeprefix(FOLDER)) for f in files.globStatus(folder.suffix(f"/{FOLDER}*")) or []]
    if stored and buckets not in (None, *stored):
        raise ValueError(f"the index at {path} has {stored[0]} buckets, not {buckets}")
    buckets = stored[0] if stored else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    files.mkdirs(folder.suffix(f"/{FOLDER}{buckets}"))
    table = f"text_digests_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {table} (digest BINARY, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}/{FOLDER}{buckets}'")
    return table


def add_documents(documents: DataFrame, index: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Adds a load to the index and tells, for each of its rows, which document stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input
    row; ``group_size`` counts the load's rows with that text. A NULL text is an
    empty text. NULL ids lose against any other id; rows that repeat the kept id
    and text are all marked as kept. An empty load gives an empty result. Other
    columns are not read.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "digests")
    documents.select(F.col(id_column).alias("doc_id"), text_digest(F.col(text_column)).alias("digest")) \
        .write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    unseen = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    unseen.select("digest", "keep_id").write.insertInto(index)
    spark.catalog.refreshTable(index)

    # Written, so that both sides of the last join are plain shuffles, which
    # adaptive execution can split where one text holds many of the rows.
    groups.drop("keep_id").join(spark.table(index).hint("merge"), "digest").write.parquet(f"{folder}/groups")
    return rows.join(spark.read.parquet(f"{folder}/groups"), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(documents: DataFrame, index: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The load's rows that stay, with all their columns: one for each text that the index had not seen."""
    stays = add_documents(documents, index, id_column, text_column).filter("kept") \
        .select("doc_id", F.unhex("text_sha256").alias("key")).distinct()
    return keep_rows(documents, id_column, text_digest(F.col(text_column)), stays)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text of the ``documents`` table, by a new index."""
    index = open_index(spark, f"{work_folder(spark, 'digest-index')}/index")
    return add_documents(read_table(spark, folder, "documents"), index)
