"""How the sources of a language differ in their words: an audit of a corpus's make-up.

A group is the documents of one language and source. For each group and each term of
its language, the term's smoothed share is a whole number of billionths, so all
results are exact. Two reports come from these shares: how far every two sources of a
language are apart, summed over all terms, and the terms that a source has most
beyond its language as a whole.

The first never pairs groups by joining terms. Terms are dealt into parts and groups
into blocks, and a task sums up the differences of two blocks over one part.

The second finds the leading terms by dominance. A term is dominated by another one
that the group has at least as often, that the language has at most as often, and that
comes earlier by its bytes: whatever the totals, it then ranks behind it. So tasks keep
only terms with fewer than k others that dominate them, these skybands are merged
likewise, and only what is left is ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.rows import map_texts
from quarry.llm.text import LOWER
from quarry.session import work_folder
from quarry.sources.tables import read_table

# Lower-cases A-Z and turns every ASCII character that is no letter into a space, so that split() finds the terms.
LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in LOWER)
WHOLE, SMOOTHING = 1_000_000_000, 5
CHUNK = 256


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share in billionths, rounded down, plus one; exact for all counts that fit a long."""
    raised = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    below = (total + SMOOTHING * terms).cast("decimal(19,0)")
    return F.call_function("div", raised, below) + 1


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: a term's occurrences in a group, and the group's documents that have it."""

    def count(texts: list[bytes], groups: list[dict]) -> list:
        found: dict[tuple, tuple[Counter, Counter]] = {}
        for text, group in zip(texts, groups):
            n, docs = found.setdefault((group["lang"], group["source"]), (Counter(), Counter()))
            terms = Counter(text.translate(LETTERS).split())
            n.update(terms)
            docs.update(terms.keys())
        rows = [{"lang": lang, "source": source, "term": t, "n": k, "docs": docs[t]}
                for (lang, source), (n, docs) in found.items() for t, k in n.items()]
        return [[rows, *[[]] * (len(texts) - 1)]]

    return map_texts(documents, F.col("text"), count, "found array<struct<lang: string, source: string, term: binary, n: bigint, docs: bigint>>",
                     ("lang",), F.struct("lang", "source"), 5_000).select(F.inline("found")) \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def skyband(n: np.ndarray, everywhere: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Which items fewer than k others dominate, with a larger or equal ``n``, a smaller or equal ``everywhere`` and an earlier ``place``.

    Items come after all that dominate them, and k of these are in the skyband
    themselves if there are k at all, so each is compared with those kept so far only.
    """
    order, kept = np.lexsort((place, everywhere, -n)), np.empty(0, np.int64)
    for start in range(0, len(order), CHUNK):
        items = order[start:start + CHUNK]
        before = np.concatenate((kept, items))
        dominates = (everywhere[before] <= everywhere[items, None]) & (place[before] < place[items, None])
        dominates[:, len(kept):] &= np.tri(len(items), k=-1, dtype=bool)
        kept = np.concatenate((kept, items[dominates.sum(axis=1) < k]))
    return kept


def keep_skybands(rows: DataFrame, k: int, at_once: int = 100_000) -> DataFrame:
    """Of each partition's ``rows`` (``lang, source, term, n, everywhere``), each group's terms that fewer than k of its others there dominate."""

    def reduce(table: pa.Table) -> pa.Table:
        """The skybands of all groups in the table."""
        table = table.sort_by([("lang", "ascending"), ("source", "ascending"), ("term", "ascending")])
        lang, source = (table[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "source"))
        edges = np.flatnonzero(np.diff(lang, prepend=-1, append=-1) | np.diff(source, prepend=-1, append=-1))
        n, everywhere = table["n"].to_numpy(), table["everywhere"].to_numpy()
        return table.take(np.concatenate([a + skyband(n[a:b], everywhere[a:b], np.arange(b - a), k) for a, b in zip(edges, edges[1:])]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, waiting, size = [], [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= at_once:
                kept, waiting, size = reduce(pa.Table.from_batches([*kept, *waiting])).to_batches(), [], 0
        if kept or size:
            yield from reduce(pa.Table.from_batches([*kept, *waiting])).to_batches()

    return rows.mapInArrow(run, rows.schema)


def sum_differences(block: pa.Table) -> pa.Table:
    """For every two groups of a block, the sum of their shares' differences over the terms that the block has, and these terms' number.

    A row without a term gives a group's number and its share of a term that it lacks.
    """
    named, lacks = block["term"].is_valid().to_numpy(), block["share"].to_numpy()
    groups = block["group"].to_numpy()
    ids, first = np.unique(groups[~named], return_index=True)
    lacking = lacks[~named][first]
    terms, place = np.unique(block["term"].filter(pa.array(named)).to_numpy(), return_inverse=True)
    table = np.repeat(lacking[:, None], len(terms), axis=1)
    table[np.searchsorted(ids, groups[named]), place] = lacks[named]
    low, high = block["low"][0].as_py(), block["high"][0].as_py()
    side = block["side"].filter(pa.array(~named)).to_numpy()[first]
    a, b, value = [], [], []
    for i in np.flatnonzero(side == low):
        others = np.flatnonzero((side == high) & (ids > ids[i]) if low == high else side == high)
        a.append(np.full(len(others), ids[i]))
        b.append(ids[others])
        value.append(np.abs(table[others] - table[i]).sum(axis=1))
    join = lambda parts: np.concatenate([*parts, np.empty(0, np.int64)])
    return pa.table({"lang": pa.array([block["lang"][0].as_py()] * sum(map(len, a)), pa.string()), "a": join(a), "b": join(b),
                     "value": join(value), "seen": np.full(sum(map(len, a)), len(terms))})


def source_distances(groups: DataFrame, shares: DataFrame, at_once: int = 250, cells: int = 250_000) -> DataFrame:
    """``lang, a, b, value``: how far every two groups of a language are apart, by their numbers.

    ``groups`` has ``lang, group`` (numbered from 0 in each language), ``groups``
    (their number), ``terms`` (the language's) and ``lacking`` (the share of a term
    that the group lacks), ``shares`` has ``lang, group, term`` (a number), ``share``.
    A task gets at most twice ``at_once`` groups, and about ``cells`` shares.
    """
    facts = groups.select("lang", "group", F.ceil(F.col("groups") / at_once).cast("int").alias("sides"), F.ceil(
        F.col("terms") * F.least("groups", F.lit(2 * at_once)) / cells).cast("int").alias("parts"), "lacking")
    side, parts = F.floor(F.col("group") / at_once).cast("int"), F.greatest("parts", F.lit(1))
    known = shares.join(facts.drop("lacking"), ["lang", "group"]).withColumn("part", F.pmod("term", parts).cast("int"))
    blank = facts.select("lang", "group", F.lit(None).cast("bigint").alias("term"), F.col("lacking").alias("share"), "sides", "parts",
                         F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    rows = known.unionByName(blank).withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1))) \
        .select("lang", "group", "term", "share", "part", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    sums = rows.groupBy("lang", "part", "low", "high") \
        .applyInArrow(sum_differences, "lang string, a bigint, b bigint, value bigint, seen bigint") \
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    # Terms that neither block has differ by the same amount each.
    of = lambda name: groups.select("lang", F.col("group").alias(name), F.col("lacking").alias(f"of_{name}"), *(["terms"] if name == "a" else []))
    unseen = F.abs(F.col("of_a") - F.col("of_b")) * (F.col("terms") - F.col("seen"))
    return sums.join(of("a"), ["lang", "a"]).join(of("b"), ["lang", "b"]).select("lang", "a", "b", (F.col("value") + unseen).alias("value"))


def source_divergence(documents: DataFrame, least_documents: int = 30, leading: int = 50, at_once: int = 250) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each group of ``documents`` (``text, lang, source``).

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased; a language
    keeps those in ``least_documents`` of its documents at least. Part ``pair`` has
    each other source of the language with its distance, part ``term`` the
    ``leading`` terms whose share in the group exceeds that in the language the
    most. Ranks start at 1 and go by value, then by the item's bytes.

    NULL in any column counts as empty text. Groups without terms are compared like
    any other; in a language that keeps no terms all distances are 0. Repeated
    documents count each time; an empty table gives an empty result.
    """
    spark, folder = documents.sparkSession, work_folder(documents.sparkSession, "source-terms")
    texts = documents.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])

    def keep(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = keep(count_terms(texts), "counts")
    terms = keep(counts.groupBy("lang", "term").agg(F.sum("n").alias("everywhere"), F.sum("docs").alias("docs"))
                 .filter(F.col("docs") >= least_documents).select("lang", "term", "everywhere", F.monotonically_increasing_id().alias("id")), "terms")
    used = keep(counts.drop("docs").join(terms, ["lang", "term"]), "used")

    # One row a language and one a group from here on.
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("everywhere").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_lang = Window.partitionBy("lang")
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left") \
        .na.fill(0, ["total", "terms", "lang_total"]).select(
            "*", (F.row_number().over(by_lang.orderBy("source")) - 1).cast("bigint").alias("group"), F.count(F.lit(1)).over(by_lang).alias("groups"))
    groups = keep(groups.withColumn("lacking", F.when(F.col("terms") > 0, share(F.lit(0).cast("bigint"), F.col("total"), F.col("terms")))
                                    .otherwise(F.lit(0)).cast("bigint")), "groups")

    of_group = groups.select("lang", "source", "group", "total", "terms", "lang_total")
    shares = used.join(of_group, ["lang", "source"]).select("lang", "group", F.col("id").alias("term"),
                                                            share(F.col("n"), F.col("total"), F.col("terms")).alias("share"))
    apart = keep(source_distances(groups, shares, at_once), "distances")
    both = apart.unionByName(apart.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    name = lambda number, column: groups.select("lang", F.col("group").alias(number), F.col("source").alias(column))
    pairs = both.join(name("a", "source"), ["lang", "a"]).join(name("b", "item"), ["lang", "b"]) \
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    bands = keep_skybands(used.select("lang", "source", "term", "n", "everywhere"), leading)
    merged = keep_skybands(bands.repartition("lang", "source"), leading).join(of_group, ["lang", "source"])
    beyond = share(F.col("n"), F.col("total"), F.col("terms")) - share(F.col("everywhere"), F.col("lang_total"), F.col("terms"))
    leaders = merged.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), beyond.alias("value")) \
        .filter("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(leaders.withColumn("rank", rank).filter(F.col("rank") <= leading))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language in ``documents`` differ in their words."""
    return source_divergence(read_table(spark, folder, "documents"))
