"""Benchmark decontamination: finding test passages in training documents.

Test texts are normalised and cut into windows of consecutive words. The
windows go to every task as a hash set; each document's windows are hashed and
looked up there, and a hit counts only after its words have been compared.
Documents are scanned where they lie, without a shuffle.

The broadcast is bounded: long test texts are cut into passages that overlap, and a
test set with more than ``words_at_once`` words is split into blocks. The documents are
then scanned once per block, carrying along what earlier scans found.
"""

from __future__ import annotations

import re
from itertools import accumulate, repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import map_texts
from quarry.llm.text import LOWER
from quarry.session import work_folder
from quarry.sources.tables import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Lower-cases A-Z and turns every byte outside WORD into a space, so that split() finds the words.
SPACED = bytes(c if WORD.fullmatch(bytes([c])) else 32 for c in LOWER)
FIELDS = "n_words bigint, hits array<struct<start: bigint, stop: bigint>>, items array<string>"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TestWindows:
    """The distinct windows of some test texts, by length: their sorted hashes, where each begins in ``text``
    (all texts' word numbers), and the numbers of the items that have it."""

    def __init__(self, items: list[tuple[str, bytes]], width: int):
        self.words: dict[bytes, int] = {}
        numbers = [np.array([self.words.setdefault(w, len(self.words)) for w in text.translate(SPACED).split()], np.int32) for _, text in items]
        self.items, item = np.unique([name for name, _ in items] or [""], return_inverse=True)
        self.text = np.concatenate([*numbers, np.empty(0, np.int32)])
        first = list(accumulate(map(len, numbers), initial=0))
        sizes = np.array([min(width, len(n)) for n in numbers])
        self.by_size = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            chosen = np.flatnonzero(sizes == size)
            starts = np.concatenate([np.arange(first[i], first[i + 1] - size + 1) for i in chosen])
            owner = np.repeat(item[chosen], [len(numbers[i]) - size + 1 for i in chosen])
            hashes = hash_windows([self.text[starts + k] for k in range(size)])
            order = np.lexsort((owner, hashes))
            starts, owner, hashes = starts[order], owner[order], hashes[order]
            # Neighbours with equal hashes and words are one window; an item counts once for each.
            new = np.ones(len(starts), bool)
            new[1:] = hashes[1:] != hashes[:-1]
            for k in range(size):
                new[1:] |= self.text[starts[1:] + k] != self.text[starts[:-1] + k]
            kept = new.copy()
            kept[1:] |= owner[1:] != owner[:-1]
            windows = np.flatnonzero(new[kept])
            self.by_size[size] = hashes[new], starts[new], np.append(windows, kept.sum()), owner[kept].astype(np.int32)

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The text's number of words, its hit words as merged [start, stop) ranges, and the items found."""
        words = text.translate(SPACED).split()
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.concatenate(([0], np.cumsum(ids < 0)))
        hit, items = np.zeros(len(ids) + 1, np.int64), set()
        for size, (hashes, begins, owners, owner) in self.by_size.items():
            starts = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(ids) >= size else np.empty(0, np.int64)
            hashed = hash_windows([ids[starts + k] for k in range(size)])
            at, end = np.searchsorted(hashes, hashed), np.searchsorted(hashes, hashed, "right")
            while (some := at < end).any():
                starts, at, end = starts[some], at[some], end[some]
                same = (self.text[begins[at][:, None] + np.arange(size)] == ids[starts[:, None] + np.arange(size)]).all(axis=1)
                np.add.at(hit, starts[same], 1)
                np.add.at(hit, starts[same] + size, -1)
                for k in np.unique(at[same]).tolist():
                    items.update(self.items[owner[owners[k]:owners[k + 1]]].tolist())
                at = at + 1
        edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(hit) > 0, [0])).astype(np.int8)))
        return len(ids), [tuple(x) for x in edges.reshape(-1, 2).tolist()], items


def hash_windows(columns) -> np.ndarray:
    """A 64-bit hash for each window, given the windows' first words, second words and so on."""
    out = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        out = (out ^ (column.astype(np.uint64) + np.uint64(1))) * MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching [start, stop) ranges as one."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def cut_long(text: bytes, width: int, most: int) -> list[bytes]:
    """The text's words in passages of ``most`` at most, which share all but one word of a window with the next."""
    words, most = text.translate(SPACED).split(), max(most, width)
    return [b" ".join(words[i:i + most]) for i in range(0, max(len(words) - width + 1, 1), most - width + 1)]


def find_test_passages(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", width: int = 10,
                       words_at_once: int = 2_000_000, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Each document with the test passages that it holds.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A window is ``width`` consecutive words of one test item (``item_id, text``);
    a shorter item is one window. Returns ``row`` (the kept columns),
    ``n_words``, ``hits`` (ranges of words inside an occurring window) and
    ``items`` (sorted ids, as text, of the items with such a window; NULL ids as
    empty text). NULL and empty texts have no words, and an item without words
    has no window. With an empty test set nothing is hit.
    """
    spark = documents.sparkSession
    tests = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    passages = map_texts(tests, F.col("text"), lambda texts: [[cut_long(t, width, words_at_once // 4) for t in texts]], "passages array<binary>", ("item",))
    tests = passages.select("row.item", F.explode("passages").alias("text"))
    # A word has a byte at least and a separator beside it.
    words = tests.agg(F.sum((F.octet_length("text") + 1) / 2)).first()[0] or 0
    blocks = int(words // words_at_once) + 1
    found = None
    for block in range(blocks):
        items = [tuple(x) for x in tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]
        windows = spark.sparkContext.broadcast(TestWindows([(i, bytes(t)) for i, t in items], width))

        def scan(texts: list[bytes], earlier=None, windows=windows) -> tuple[list, list, list]:
            """What the block's windows find, together with what earlier blocks found."""
            rows = [windows.value.find(t) for t in texts]
            if earlier:
                rows = [(n, merge_ranges([*hits, *((h["start"], h["stop"]) for h in e["hits"])]), items.union(e["items"]))
                        for (n, hits, items), e in zip(rows, earlier)]
            return ([n for n, _, _ in rows], [[{"start": a, "stop": b} for a, b in hits] for _, hits, _ in rows],
                    [sorted(items) for _, _, items in rows])

        if found is None:
            found = map_texts(documents, F.col(text_column), scan, FIELDS, (*keep, *carried(blocks, text_column)))
        else:
            found = map_texts(found, F.col(f"row.{CARRIED}"), scan, FIELDS, ("row",), F.struct("hits", "items")) \
                .select("row.row", "n_words", "hits", "items")
        if blocks > 1:
            found.write.parquet(path := f"{work_folder(spark, 'test-passages')}/block")
            found = spark.read.parquet(path)
    return found.withColumn("row", F.col("row").dropFields(CARRIED)) if blocks > 1 else found


CARRIED = "__scanned_text"


def carried(blocks: int, text_column: str) -> list:
    """What the kept columns need beside them for another scan."""
    return [F.col(text_column).alias(CARRIED)] if blocks > 1 else []


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      width: int = 10) -> DataFrame:
    """The documents without any test passage, with all their columns."""
    return find_test_passages(documents, benchmark, text_column, width).filter(F.size("hits") == 0).select("row.*")


def cut_passages(text: bytes, hits: list[tuple[int, int]]) -> bytes:
    """The text without the given ranges of words and what stands between a range's words."""
    places = [m.span() for m in WORD.finditer(text.translate(LOWER))]
    out, last = [], 0
    for start, stop in hits:
        out.append(text[last:places[start][0]])
        last = places[stop - 1][1]
    return b"".join([*out, text[last:]])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of ``documents`` is taken from ``benchmark``, and from how many of its items."""
    found = find_test_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                               keep=("doc_id",))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, x: total + x["stop"] - x["start"])
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
