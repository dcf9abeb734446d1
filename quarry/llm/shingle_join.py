"""Groups of documents that share most of their word shingles: an exact Jaccard similarity join.

A document's set are its distinct shingles. Two documents are linked when the
shingles in both are at least a given percentage of those in either.

1. Linked documents share most of their shingles, so they share several of those
   with the smallest hashes. Every document emits these few; where too few of them
   are in other documents, it has no partner and is done. Equal sets count once.
   Having several in common, a document can leave out all but one of them, and
   leaves out the most frequent, such as those of a passage that many share.
2. Each shingle's documents elect the one most of whose shingles are shared, which
   is mostly the text that the others are edited copies of. All documents with the
   same elected one form a family, and linked documents meet in a family at least.
3. In a family, T-occurrence searches find a document's partners: those on at least
   T of the inverted lists of its shingles. As in DivideSkip, short lists are merged,
   and only documents found often enough there are looked up in the long ones by
   binary search. What the elected document links needs no search among itself.

A family has no bound, so it is searched in blocks, and no task holds more than two
of them. Shingles are equal when their 64-bit hashes are, sets when the hashes of
all their shingles are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.rows import map_texts
from quarry.llm.substrings import hash_runs, hash_words, row_key
from quarry.llm.text import LOWER
from quarry.operators.graph import connected_components
from quarry.session import work_folder
from quarry.sources.tables import read_table

# One in so many of a set's shingles are kept beyond the number that a linked set may lack.
SPARE = 5
# Shingles are counted by buckets of their hashes to tell the most frequent ones.
BUCKETS = 1 << 14
# DivideSkip's weight of a binary search against merging: higher means fewer long lists.
SEARCH_COST = 0.01


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The sorted hashes of the text's distinct shingles of ``width`` words; a shorter text is one shingle."""
    words = text.translate(LOWER).split()
    return np.unique(hash_runs(hash_words(words), min(width, len(words))).view(np.int64)) if words else np.empty(0, np.int64)


def least_overlap(size, percent: int):
    """How many shingles a set of this size shares with any linked one, which is also that one's least size."""
    return -(-size * percent // 100)


def least_shared(size, percent: int):
    """How many of its smallest hashes a set shares with any linked one, given what ``smallest`` keeps."""
    return np.maximum(least_overlap(size, percent) // SPARE, 1)


def smallest(hashes: np.ndarray, percent: int) -> np.ndarray:
    """As many of the smallest hashes as a linked set may lack, and some to spare.

    Of two linked sets, take the one whose last kept hash is smaller: the other
    keeps all that they share up to there, which are as many as were to spare at least.
    """
    n = len(hashes)
    return hashes[:n - least_overlap(n, percent) + max(n // SPARE, 1)]


def split_shared(kept: list[np.ndarray], nodes: np.ndarray) -> list[list[np.ndarray]]:
    """For each text, those of its hashes that no other text of the batch has, those that another one has,
    and those of the latter that it compares with other batches on behalf of all.

    A very common shingle so leaves a batch once. Texts with equal sets count once.
    """
    first = np.zeros(len(nodes), bool)
    first[np.unique(nodes, return_index=True)[1]] = True
    kept = [k if f else k[:0] for k, f in zip(kept, first)]
    hashes, cut = np.concatenate([*kept, np.empty(0, np.int64)]), np.cumsum(list(map(len, kept)))[:-1]
    _, lead, place, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    met, leads = times[place] > 1, np.zeros(len(hashes), bool)
    leads[lead] = True
    return [[h[c] for h, c in zip(np.split(hashes, cut), np.split(chosen, cut))] for chosen in (~met, met, met & leads)]


class InvertedLists:
    """The inverted lists of some sets' shingles, to find the sets that are similar to a given one."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets], np.int64)
        hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        self.shingles, place, self.lengths = np.unique(hashes, return_inverse=True, return_counts=True)
        # All lists after one another, each in ascending order, as list number * sets + set number.
        self.entries = np.sort(place * len(sets) + owner)
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)))

    def similar(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of the sets that are linked with this one."""
        at = np.minimum(np.searchsorted(self.shingles, hashes), len(self.shingles) - 1)
        at = at[self.shingles[at] == hashes]
        need = least_overlap(len(hashes), self.percent)
        if len(at) < need:
            return np.empty(0, np.int64)
        at = at[np.argsort(self.lengths[at], kind="stable")]
        long = min(int(need / (SEARCH_COST * log2(self.lengths[at[-1]] + 1) + 1)), need - 1)
        short, long = at[:len(at) - long], at[len(at) - long:]
        sizes = self.lengths[short]
        merged = np.arange(sizes.sum()) + np.repeat(self.starts[short] - np.cumsum(sizes) + sizes, sizes)
        found, times = np.unique(self.entries[merged] % len(self.sizes), return_counts=True)
        enough = times >= need - len(long)
        found, times = found[enough], times[enough]
        probes = long[:, None] * len(self.sizes) + found
        hit = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
        times = times + (self.entries[hit] == probes).sum(axis=0)
        return found[100 * times >= self.percent * (len(hashes) + self.sizes[found] - times)]


class Groups:
    """Union-find over the numbers of a block; a group is named by its smallest one."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        """Whether the two were apart until now."""
        a, b = sorted((self.root(a), self.root(b)))
        self.parent[b] = a
        return a != b


def read_sets(block: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """A block's nodes and their sets."""
    sets = block["hashes"].combine_chunks()
    ends = sets.offsets.to_numpy()
    return block["node"].to_numpy(), np.split(sets.values.to_numpy()[ends[0]:ends[-1]], (ends - ends[0])[1:-1])


def link_block(block: pa.Table, percent: int) -> Iterator[tuple[int, int, bool]]:
    """Links that connect what is linked within a block of a family, where the elected document is in every block.

    Documents apart from the elected one are ``open``: they have yet to be compared with other blocks.
    """
    (nodes, sets), elected = read_sets(block), block["elected"][0].as_py()
    lists, groups, lead = InvertedLists(sets, percent), Groups(len(nodes)), int(np.flatnonzero(nodes == elected)[0])
    for i in [lead, *range(len(nodes))]:
        if i == lead or groups.root(i) != groups.root(lead):
            yield from ((int(nodes[i]), int(nodes[j]), False) for j in lists.similar(sets[i]).tolist() if groups.join(i, j))
    if block["blocks"][0].as_py() > 1:
        yield from ((int(nodes[i]), elected, True) for i in range(len(nodes)) if groups.root(i) != groups.root(lead))


def link_open(block: pa.Table, percent: int) -> Iterator[tuple[int, int, bool]]:
    """Links between a block's open documents and another block's documents."""
    nodes, sets = read_sets(block)
    asks = block["asks"].to_numpy()
    targets = np.flatnonzero(~asks)
    if len(targets):
        lists, groups = InvertedLists([sets[i] for i in targets], percent), Groups(len(nodes))
        for i in np.flatnonzero(asks).tolist():
            yield from ((int(nodes[i]), int(nodes[j]), False) for j in targets[lists.similar(sets[i])].tolist()
                        if nodes[i] != nodes[j] and groups.join(i, j))


def apply_to_blocks(rows: DataFrame, keys: list[str], link, percent: int) -> DataFrame:
    """``a, b, open`` of each block of ``rows``."""

    def run(block: pa.Table) -> pa.Table:
        found = list(link(block, percent))
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_()))], ["a", "b", "open"])

    return rows.groupBy(*keys).applyInArrow(run, "a bigint, b bigint, open boolean")


def link_families(families: DataFrame, sets: DataFrame, percent: int, at_once: int) -> DataFrame:
    """Links ``a, b`` that connect all linked sets (``node, hashes``) that share a family (``elected, node``)."""
    spark, folder = sets.sparkSession, work_folder(sets.sparkSession, "families")
    block = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    count_blocks = lambda members: F.ceil(F.count(F.lit(1)) / at_once).cast("int").alias(members)

    blocks = families.groupBy("elected").agg(count_blocks("blocks"), F.count(F.lit(1)).alias("size")).filter("size > 1").drop("size")
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    members = families.join(blocks, "elected")
    leads = blocks.select("elected", F.col("elected").alias("node"), "blocks", every("blocks").alias("block"))
    dealt = members.filter("node <> elected").select("elected", "node", "blocks", block("blocks").alias("block")).unionByName(leads)
    apply_to_blocks(dealt.join(sets, "node"), ["elected", "block"], link_block, percent).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    open_ones = links.filter("open").select(F.col("b").alias("elected"), F.col("a").alias("node"))
    askers = open_ones.groupBy("elected").agg(count_blocks("ask_blocks"))
    asking = open_ones.join(blocks, "elected").join(askers, "elected") \
        .select("elected", "node", F.lit(True).alias("asks"), block("ask_blocks").alias("ask_block"), every("blocks").alias("block"))
    asked = members.join(askers, "elected") \
        .select("elected", "node", F.lit(False).alias("asks"), every("ask_blocks").alias("ask_block"), block("blocks").alias("block"))
    across = apply_to_blocks(asking.unionByName(asked).join(sets, "node"), ["elected", "block", "ask_block"], link_open, percent)
    return links.filter("NOT open").unionByName(across).select("a", "b")


def similar_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                   percent: int = 80, at_once: int = 1_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, the row's own included.

    One row per input row. Words are separated by the space and the bytes 09 to
    0D, A-Z lower-cased. Texts shorter than ``width`` words are one shingle.
    NULL and empty texts have none and are linked with nothing, so their own id
    is returned. A NULL id takes part in links and is never the smallest unless
    all are NULL; repeated rows are in one group; an empty table gives an empty
    result. Other columns are not read. Families are searched in blocks of
    ``at_once`` documents.
    """
    spark, folder = documents.sparkSession, work_folder(documents.sparkSession, "shingles")
    texts = documents.select(F.col(id_column).alias("doc_id"), *row_key(id_column, text_column), F.col(text_column).alias("text"))

    def read(batch: list[bytes]) -> list:
        sets = [shingle_set(t, width) for t in batch]
        nodes = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
        return [[len(s) for s in sets], nodes, *split_shared([smallest(s, percent) for s in sets], nodes)]

    map_texts(texts, F.col("text"), read, "n bigint, node bigint, alone array<bigint>, met array<bigint>, leads array<bigint>",
              ("doc_id", "doc", "digest"), at_once=2_000) \
        .select("row.*", "n", "node", "alone", "met", "leads").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    nodes = rows.groupBy("node").agg(F.min("n").alias("n"), F.min(F.struct("doc", "digest")).alias("text"), F.min("doc_id").alias("smallest"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    # Which of the smallest hashes are in several sets.
    of_hash, each = Window.partitionBy("hash"), lambda column: rows.select("node", F.explode(column).alias("hash"))
    across = each("alone").withColumn("alone", F.lit(True)).unionByName(each("leads").withColumn("alone", F.lit(False))) \
        .withColumn("shared", F.min("node").over(of_hash) < F.max("node").over(of_hash)).filter("alone AND shared")
    across.select("node", "hash").unionByName(each("met")).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared").withColumn("bucket", F.pmod("hash", F.lit(BUCKETS)))

    # A set with enough of them leaves out all but one of as many as it shares with any linked set, the most frequent first.
    # As all sets agree on that order, the least frequent one that two linked sets share stays in both.
    counts = shared.groupBy("bucket").agg(F.count(F.lit(1)).alias("times"))
    need = F.greatest(F.floor(F.ceil(F.col("n") * percent / 100) / SPARE), F.lit(1)).cast("int")
    found = shared.join(F.broadcast(counts), "bucket").groupBy("node").agg(F.collect_set(F.struct("times", "hash")).alias("found"))
    found.join(nodes, "node").filter(F.size("found") >= need).select(
        "node", "text", (F.size("found") / F.col("n")).alias("share"),
        F.slice(F.sort_array("found"), F.lit(1), F.size("found") - need + 1)["hash"].alias("hashes")).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    # Written, so that adaptive execution can split the join where one shingle has very many documents.
    listed = candidates.select("node", "share", F.explode("hashes").alias("hash"))
    listed.groupBy("hash").agg(F.max(F.struct("share", "node")).alias("best"), F.count(F.lit(1)).alias("size")) \
        .filter("size > 1").select("hash", F.col("best.node").alias("elected")).write.parquet(f"{folder}/elected")
    listed.select("node", "hash").join(spark.read.parquet(f"{folder}/elected"), "hash").select("elected", "node").distinct() \
        .write.parquet(f"{folder}/families")

    wanted = texts.join(candidates.select("node", "text.*"), ["doc", "digest"]).groupBy("node").agg(F.first("text").alias("text"))
    map_texts(wanted, F.col("text"), lambda batch: [[shingle_set(t, width) for t in batch]], "hashes array<bigint>", ("node",)) \
        .select("row.node", "hashes").write.parquet(f"{folder}/sets")
    link_families(spark.read.parquet(f"{folder}/families"), spark.read.parquet(f"{folder}/sets"), percent, at_once) \
        .write.parquet(f"{folder}/links")

    # Every link joins the group named for its second end, to which that end itself belongs.
    links = spark.read.parquet(f"{folder}/links")
    members = links.unionAll(links.select("b", "b")).toDF("a", "b")
    joined = connected_components(members, "a", "b").select(F.col("member").alias("node"), "component")
    nodes.filter("n > 0").join(joined, "node", "left") \
        .select("node", "smallest", F.coalesce("component", "node").alias("component")).write.parquet(f"{folder}/components")
    parts = spark.read.parquet(f"{folder}/components")
    parts.groupBy("component").agg(F.min("smallest").alias("component_id")).write.parquet(f"{folder}/least")
    parts.join(spark.read.parquet(f"{folder}/least"), "component").select("node", "component_id").write.parquet(f"{folder}/groups")
    return rows.join(spark.read.parquet(f"{folder}/groups"), "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The number of shingles and the group of every document of ``documents``."""
    return similar_groups(read_table(spark, folder, "documents"))
