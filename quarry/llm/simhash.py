"""Near-duplicate groups by SimHash, searched by a generalised pigeonhole rule.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Documents whose fingerprints differ in few bits
are linked, and linked documents form a group.

The bits are dealt into partitions, correlated bits together. When the
partitions' thresholds t satisfy sum(t + 1) = distance + 1, two linked
fingerprints differ in at most t bits in one of the partitions at least. So
every fingerprint looks up all keys within t bits of its own in each partition,
and candidates are then compared as a whole. Dynamic programming picks the
thresholds with the fewest expected candidates.

Copies share a fingerprint and are searched once. Where very many different
fingerprints share a key, their pairs would grow with the square of their
number; there, fingerprints are linked through the points around them instead:
two lie within 2r bits of each other exactly when some point lies within r
bits of both.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import keep_rows, map_texts
from quarry.llm.text import LOWER
from quarry.operators.graph import connected_components
from quarry.session import work_folder
from quarry.sources.tables import read_table

BITS = 64
# What looking up one key costs, in comparisons of two fingerprints.
PROBE_COST = 50
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, width: int) -> int:
    """The SimHash, as a signed number, of the text's shingles of ``width`` words; zero without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(width, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    stops, ones = ends[size - 1:].tolist(), np.zeros(BITS, np.uint64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[part], stops[part])],
                          np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(ones * np.uint64(2) > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, text_column: str, width: int, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """``row`` (the kept columns) and ``fingerprint``, one pass without a shuffle."""
    return map_texts(documents, F.col(text_column), lambda texts: [[fingerprint(t, width) for t in texts]],
                     "fingerprint bigint", keep)


def bit_correlation(prints: DataFrame) -> np.ndarray:
    """How strongly each two bits go together over all fingerprints; tasks send one 64 x 64 table each."""

    def products(batches):
        total = np.zeros((BITS + 1, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy())
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total[:BITS] += bits.T @ bits
            total[BITS] += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], names=["i", "n"])

    sums = prints.select("fingerprint").mapInArrow(products, "i bigint, n double").groupBy("i").agg(F.sum("n")).collect()
    total = np.zeros((BITS + 1) * BITS)
    for i, n in sums:
        total[i] = n
    both, n = total[:-BITS].reshape(BITS, BITS), max(total[-1], 1)
    mean = both.diagonal() / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return np.abs(both / n - np.outer(mean, mean)) / np.outer(spread, spread)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deals the bits into partitions of nearly equal size, each grown by the bit closest to those it has."""
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = (BITS - sum(map(len, groups))) // (parts - k)
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: correlation[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def keys_within(bits: int, distance: int) -> int:
    """How many keys of so many bits lie within the distance of a given one."""
    return sum(comb(bits, d) for d in range(distance + 1))


def choose_thresholds(pairs: list[float], widths: list[int], rows: int, distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds with sum(t + 1) = distance + 1, and their cost; -1 leaves a partition out.

    ``pairs`` is the number of equal pairs of keys in each partition, the
    expected candidates of one lookup by every row.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for equal, width in zip(pairs, widths):
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, min(distance - used, width - 1) + 1):
                more = cost + keys_within(width, t) * (PROBE_COST * rows + equal)
                if used + t + 1 not in step or more < step[used + t + 1][0]:
                    step[used + t + 1] = more, [*chosen, t]
        best = step
    return best[distance + 1]


def key_of(value: Column, bits: list[int]) -> Column:
    """The chosen bits of the fingerprint, the others cleared."""
    return value.bitwiseAND(F.lit(signed(bits)))


def signed(bits) -> int:
    """The number with these bits set, as a signed 64-bit one."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def changed(value: Column, bits: list[int], distance: int) -> Column:
    """All values that differ from the given one in up to ``distance`` of the bits, itself included, as an array."""
    masks = [signed(c) for d in range(distance + 1) for c in combinations(bits, d)]
    return F.transform(F.from_json(F.lit(str(masks)), "array<bigint>"), lambda mask: value.bitwiseXOR(mask))


def link_fingerprints(prints: DataFrame, distance: int, parts: int | None = None, crowd: int = 2_000) -> DataFrame:
    """Links ``a, b`` between ids of ``prints`` (``id, fingerprint``, all different) that connect
    exactly those fingerprints which chains of steps of ``distance`` bits connect.

    ``parts`` is the number of partitions; by default the cheapest for the
    number of fingerprints. Keys with more than ``crowd`` fingerprints are
    linked through the points around them.
    """
    rows = prints.count()
    if parts is None:
        spread = lambda m: [rows * rows / 2 ** (BITS / m)] * m
        parts = min((4, 3, 2), key=lambda m: choose_thresholds(spread(m), [BITS // m] * m, rows, distance)[0])
    groups = group_bits(bit_correlation(prints), parts)
    keys = prints.select("id", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), key_of(F.col("fingerprint"), bits).alias("key"))
        for i, bits in enumerate(groups)])).alias("k")).select("id", "fingerprint", "k.*")
    folder = work_folder(prints.sparkSession, "fingerprint-keys")
    keys.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/sizes")
    sizes = prints.sparkSession.read.parquet(f"{folder}/sizes")
    pairs = dict(sizes.groupBy("part").agg(F.sum(F.col("n").cast("double") ** 2)).collect())
    _, thresholds = choose_thresholds([pairs.get(i, 0.0) for i in range(parts)], list(map(len, groups)), rows, distance)

    lookups = None
    for i, (bits, t) in enumerate(zip(groups, thresholds)):
        if t >= 0:
            near = F.explode(changed(key_of(F.col("fingerprint"), bits), bits, t))
            part = prints.select(F.col("id").alias("a"), F.col("fingerprint").alias("f"), F.lit(i).alias("part"),
                                 near.alias("key"))
            lookups = part if lookups is None else lookups.unionAll(part)
    crowded = sizes.filter(F.col("n") > crowd).select("part", "key")
    if crowded.isEmpty():
        sparse = keys
        around = None
    else:
        sparse = keys.join(crowded, ["part", "key"], "left_anti")
        around = lookups.join(crowded, ["part", "key"], "left_semi").select("a", "f").distinct()
    differ = F.bit_count(F.col("f").bitwiseXOR(F.col("fingerprint")))
    links = lookups.join(sparse.hint("merge"), ["part", "key"]).filter((F.col("a") > F.col("id")) & (differ <= distance)) \
        .select("a", F.col("id").alias("b"))
    return links if around is None else links.unionAll(link_through_points(around, distance))


def link_through_points(prints: DataFrame, distance: int) -> DataFrame:
    """Links among ``a, f`` (id and fingerprint): each point links all that lie within half the distance
    of it to the smallest of them. An odd distance takes a neighbour's side as well."""
    reach, odd = divmod(distance, 2)
    points = prints.select("a", F.explode(changed(F.col("f"), list(range(BITS)), reach)).alias("point"))
    far = points
    if odd:
        far = points.select("a", F.explode(changed(F.col("point"), list(range(BITS)), 1)).alias("point")).distinct()
    hubs = points.groupBy("point").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n"))
    if not odd:
        hubs = hubs.filter("n > 1")
    # A merge join, as Spark's estimate leaves out how many points each fingerprint has, and would broadcast them all.
    return far.join(hubs.hint("merge"), "point").filter("a <> b").select("a", "b").distinct()


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 4,
                          distance: int = 4, parts: int | None = None, crowd: int = 2_000) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed number), ``component_id``, the smallest id of the row's group,
    and ``group``, one of the group's fingerprints, which names it even where ids are repeated.

    One row per input row. NULL and empty texts have the fingerprint zero and
    are linked like any other. A NULL id takes part in links and is never a
    group's smallest id unless all are NULL; repeated rows are in one group; an
    empty table gives an empty result. Other columns are not read.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "fingerprints")
    fingerprints(documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), "text", width,
                 ("doc_id",)).select("row.doc_id", "fingerprint").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    # Fingerprints stand for themselves as ids: they are unique even where ids are NULL or repeated.
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).write.parquet(f"{folder}/distinct")
    prints = spark.read.parquet(f"{folder}/distinct").withColumn("id", F.col("fingerprint"))

    link_fingerprints(prints.select("id", "fingerprint"), distance, parts, crowd).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    # Every link joins the group named for its second end, to which that end itself belongs.
    members = links.select("a", "b").unionAll(links.select("b", "b")).toDF("a", "b")
    joined = connected_components(members, "a", "b").select(F.col("member").alias("fingerprint"), "component")
    group = F.coalesce("component", "fingerprint")
    # Written, so that adaptive execution can split the join where one group has very many fingerprints.
    prints.join(joined, "fingerprint", "left").select("fingerprint", "smallest", group.alias("g")).write.parquet(f"{folder}/parts")
    parts_of = spark.read.parquet(f"{folder}/parts")
    parts_of.groupBy("g").agg(F.min("smallest").alias("component_id")).write.parquet(f"{folder}/least")
    parts_of.join(spark.read.parquet(f"{folder}/least"), "g").select("fingerprint", "component_id", F.col("g").alias("group")).write.parquet(f"{folder}/groups")
    return rows.join(spark.read.parquet(f"{folder}/groups"), "fingerprint") \
        .select("doc_id", "fingerprint", "component_id", "group")


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 4,
                         distance: int = 4) -> DataFrame:
    """One document of each group, that with the smallest id, with all its columns."""
    stays = near_duplicate_groups(documents, id_column, text_column, width, distance) \
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # Of several rows with that id, the one with the smallest fingerprint stays.
    one = stays.groupBy("group").agg(F.min("fingerprint").alias("key"), F.min("doc_id").alias("doc_id"))
    kept = keep_rows(fingerprints(documents, text_column, width), f"row.{id_column}", F.col("fingerprint"), one)
    return kept.select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of ``documents``."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
