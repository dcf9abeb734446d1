"""Removing passages that an earlier document has too.

Every window of consecutive words is an edge of a De Bruijn graph whose nodes
are the window's first and last words but one. Passages that documents share
are paths which several of them walk. The graph is never stored edge by edge:

1. A window's anchor is its smallest hashed run of fewer words, so equal windows
   have equal anchors, and neighbouring windows mostly share one. Each document
   emits its anchors only, and those of a single document are dropped.
2. The windows around one shared anchor are an unbranched piece of path. Equal
   pieces of all documents compact into one row by grouping, however many copies
   there are. Only where paths part, so that an anchor has different pieces, are
   those rows opened into windows, to find the first document of each.
3. Each repeated span knows its coordinates in the first document that has it.
   The words found there are digested, and a span is removed from a later
   document only if the words at its own coordinates have the same 128-bit digest.

Hashes of 64 bits thus propose what is equal, and the source texts decide.
"""

from __future__ import annotations

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.rows import map_texts
from quarry.session import work_folder
from quarry.sources.tables import read_table

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2 ** 64)
LAST = 2 ** 63 - 1
KEY = ("doc", "digest")
SOURCE = ("source_doc", "source_digest", "source_start", "source_stop")


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of each number over all of its bits."""
    for shift in (32, 29, 32):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of the base, from 0 on, modulo 2^64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words, given the words' hashes: a polynomial, from prefix sums."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.add.accumulate(words * powers(FACTOR, len(words)))))
    return mix((sums[size:] - sums[:-size]) * powers(INVERSE, max(len(words) - size + 1, 0)))


def pieces(words: np.ndarray, size: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a text's windows: each piece's first window, and its anchor's hash; pieces follow on one another."""
    if len(words) < size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    least = sliding_window_view(hash_runs(words, anchor), size - anchor + 1).min(axis=1)
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return starts, least[starts].view(np.int64)


def row_key(id_column: str, text_column: str) -> list[Column]:
    """What tells rows apart where ids repeat; a NULL id counts as the largest."""
    return [F.coalesce(F.col(id_column), F.lit(LAST)).alias("doc"), F.xxhash64(text_column).alias("digest")]


def digest_words(words: list[bytes], start: int, stop: int) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words[start:stop]))


def digest_sources(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """The digest (``proof``) of the words at every different source of ``spans``, read from ``texts``."""
    places = spans.select(*SOURCE).distinct().groupBy(F.col("source_doc").alias("doc"), F.col("source_digest").alias("digest")) \
        .agg(F.collect_list(F.struct("source_start", "source_stop")).alias("places"))

    def digest(batch: list[bytes], places: list[list[dict]]) -> list:
        split = map(bytes.split, batch)
        return [[[p | {"proof": digest_words(words, *p.values())} for p in wanted] for words, wanted in zip(split, places)]]

    found = map_texts(texts.join(places, [*KEY]), F.col("text"), digest,
                      "proofs array<struct<source_start: bigint, source_stop: bigint, proof: binary>>", KEY, F.col("places"))
    return found.select(F.col("row.doc").alias("source_doc"), F.col("row.digest").alias("source_digest"), F.inline("proofs")).distinct()


def repeated_words(texts: DataFrame, size: int, anchor: int) -> DataFrame:
    """The ranges of words (``start, stop``) of ``texts`` (``doc, digest, text``) that lie in windows whose hashes
    a text with a smaller ``doc`` has too, and the digest of that text's words (``proof``). Ranges may overlap."""
    spark = texts.sparkSession
    folder = work_folder(spark, "shared-passages")

    def find_anchors(batch: list[bytes]) -> list:
        return [[np.unique(pieces(hash_words(t.split()), size, anchor)[1]) for t in batch]]

    map_texts(texts, F.col("text"), find_anchors, "anchors array<bigint>", KEY) \
        .select("row.*", F.explode("anchors").alias("anchor")).write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last")) \
        .filter("first < last").select("anchor")
    wanted = anchors.join(shared, "anchor").groupBy(*KEY).agg(F.collect_set("anchor").alias("wanted"))

    def open_pieces(batch: list[bytes], wanted: list[list[int]]) -> list:
        found = []
        for text, anchors in zip(batch, wanted):
            words = hash_words(text.split())
            starts, hashes = pieces(words, size, anchor)
            stops, windows = np.append(starts[1:], len(words) - size + 1), hash_runs(words, size).view(np.int64)
            chosen = np.flatnonzero(np.isin(hashes, anchors))
            found.append([{"start": int(starts[i]), "anchor": int(hashes[i]), "windows": windows[starts[i]:stops[i]]}
                          for i in chosen])
        return [found]

    map_texts(texts.join(wanted, [*KEY]), F.col("text"), open_pieces,
              "pieces array<struct<start: bigint, anchor: bigint, windows: array<bigint>>>", KEY, F.col("wanted")) \
        .select("row.*", F.inline("pieces"))\
        .withColumns({"piece": F.xxhash64("windows"), "size": F.size("windows")}).write.parquet(f"{folder}/pieces")
    places = spark.read.parquet(f"{folder}/pieces")

    # One row for each different piece. Where an anchor has only one, all its windows were first in the same document.
    first = F.min(F.struct(*KEY, "start")).alias("source")
    places.groupBy("anchor", "piece").agg(first, F.max("doc").alias("last"), F.max("size").alias("size")) \
        .write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    forks = paths.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    straight = paths.join(forks, "anchor", "left_anti").select(
        "anchor", "piece", "source", F.lit(0).alias("low"), (F.col("size") - 1).alias("high"))

    # Other pieces are opened, as each of their windows may have been first elsewhere.
    opened = places.join(forks, "anchor").groupBy("anchor", "piece") \
        .agg(first, F.max("doc").alias("last"), F.first("windows").alias("windows")) \
        .select("anchor", "piece", "last", "source", F.posexplode("windows").alias("at", "window")) \
        .withColumn("source", F.col("source").withField("start", F.col("source.start") + F.col("at")))
    opened.write.parquet(f"{folder}/windows")
    opened = spark.read.parquet(f"{folder}/windows")
    owners = opened.groupBy("anchor", "window").agg(F.min("source").alias("source"))
    # Neighbouring windows that follow on one another in the same source go together again.
    begin = F.col("source").withField("start", F.col("source.start") - F.col("at"))
    run = F.col("at") - F.row_number().over(Window.partitionBy("anchor", "piece", "begin").orderBy("at"))
    parted = opened.drop("source").join(owners, ["anchor", "window"]).filter("source.doc < last") \
        .withColumn("begin", begin).withColumn("run", run).groupBy("anchor", "piece", "begin", "run") \
        .agg(F.min("source").alias("source"), F.min("at").alias("low"), F.max("at").alias("high")).drop("begin", "run")
    source = F.col("source")
    straight.unionByName(parted).select(
        "anchor", "piece", "low", "high", source["doc"].alias("source_doc"), source["digest"].alias("source_digest"),
        source["start"].alias("source_start"), (source["start"] + F.col("high") - F.col("low") + size).alias("source_stop")) \
        .write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")
    proven = spans.join(digest_sources(texts, spans), [*SOURCE])
    return places.drop("windows", "size").join(proven, ["anchor", "piece"]).filter("source_doc < doc").select(
        *KEY, (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + size).alias("stop"), "proof")


def cut_words(text: bytes, ranges: list[dict] | None) -> tuple[int, int, bytes]:
    """The text's number of words, how many of them lie in a range whose digest they have, and the others joined by a space."""
    words = text.split()
    edges = np.zeros(len(words) + 1, np.int64)
    for r in ranges or []:
        if digest_words(words, r["start"], r["stop"]) == r["proof"]:
            edges[r["start"]] += 1
            edges[r["stop"]] -= 1
    stay = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    return len(words), len(words) - len(stay), b" ".join(words if len(stay) == len(words) else [words[i] for i in stay])


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 50,
                   anchor: int = 20, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Each document without the words in any window of ``size`` words that a document with a smaller id has too.

    Returns ``row`` (the kept columns), ``n_words``, ``n_removed`` and ``kept``
    (the words that stay, joined by one space). Words are separated by the space
    and the bytes 09 to 0D. Windows are judged on the input, not on what is left
    of it. NULL and empty texts have no words. Rows with the same id don't remove
    each other's words, nor do rows without an id, which count as the last. An
    empty table gives an empty result. ``anchor`` is at most ``size``.
    """
    texts = documents.select(*row_key(id_column, text_column), F.col(text_column).alias("text"))
    ranges = repeated_words(texts, size, anchor).groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "stop", "proof")).alias("ranges"))
    rows = documents.select(F.struct(*keep).alias("row"), *row_key(id_column, text_column),
                            F.col(text_column).alias("text")).join(ranges, [*KEY], "left")
    return map_texts(rows, F.col("text"), lambda texts, ranges: list(zip(*map(cut_words, texts, ranges), strict=True)),
                     "n_words bigint, n_removed bigint, kept binary", ("row",), F.col("ranges")) \
        .select("row.row", "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of ``documents`` is new, and a digest of that part."""
    found = remove_repeats(read_table(spark, folder, "documents"), keep=("doc_id",))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
