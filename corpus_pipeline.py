"""From raw documents to training text: five stages, each over all that the one before kept.

Every stage takes (spark, docs, folder), where folder holds the lake's Parquet
tables, and returns a DataFrame. ``run`` writes each result as Parquet in the
session's shared work folder and reads it again, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontaminate import drop_contaminated
from quarry.llm.exact_dedup import drop_exact_copies, open_index
from quarry.llm.quality import quality_scores
from quarry.llm.simhash import drop_near_duplicates
from quarry.llm.transducer import encode_texts
from quarry.llm.vocabulary import default_model, read_vocabulary
from quarry.session import work_folder
from quarry.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are more likely good than not, learned from the quality labels."""
    scored = quality_scores(docs, docs, read_table(spark, folder, "labels"))
    return scored.filter("score >= 0.5").select("row.*")


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, that with the largest id, against a new index."""
    return drop_exact_copies(docs, open_index(spark, f"{work_folder(spark, 'digest-index')}/index"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their piece ids as ``ids``, in place of a column of that name."""
    others = [c for c in docs.columns if c != "ids"]
    return encode_texts(docs, read_vocabulary(default_model()), keep=tuple(others)).select("row.*", "ids")


STAGES = [("quality classifier", keep_good_quality), ("exact dedup", keep_one_of_equal),
          ("SimHash near-dedup", keep_one_of_similar), ("benchmark decontamination", keep_uncontaminated),
          ("SentencePiece encoding", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded documents that all stages kept of the ``documents`` table."""
    docs, work = read_table(spark, folder, "documents"), work_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
