"""Document probabilities from a lattice of subwords below the words of a corpus.

A word can be cut into vocabulary pieces in many ways. A forward recursion over the
lattice of pieces sums all of them, so a word's spelling has its marginal probability,
whatever the word. The vocabulary's own scores weight the pieces, corrected once by how
often the lattices of all words learned from use each piece.

A word that the corpus has is one more arc across its lattice, which carries the word's
share of all tokens less a small discount. What the discounts free is the weight of the
spelled ways. A document's probability is the product over its words and its end, the
marginal one over all ways to cut the text.

Every different word is weighed once. The most frequent words go to all tasks;
a document's other words meet their probabilities in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import exp, inf, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import map_texts
from quarry.llm.text import LOWER
from quarry.llm.vocabulary import SPACE, UNIGRAM, Vocabulary, default_model, read_vocabulary
from quarry.session import work_folder
from quarry.sources.tables import read_table

HASH = np.uint64(0x100000001B3)
CELLS = 1 << 16
LONG = 1_000  # words of more bytes are gone through one by one
LN10 = float(np.log(10))
END = b"\n"  # stands for a text's end among its words, where it can't occur


@dataclass(frozen=True)
class Pieces:
    """Log-weights of pieces, in order of length and hash, to look substrings up.

    Words are written with a space before them, so a piece that begins with one
    starts a word. Starting pieces have weights of sum one; so have the others,
    together with ``end``, the weight of a word's end.
    """

    texts: list[bytes]
    hashes: dict[int, np.ndarray]
    first: dict[int, int]
    weights: np.ndarray
    end: float

    def with_counts(self, counts: np.ndarray, words: float) -> Pieces:
        """The same pieces weighted by how often each was used in so many words."""
        starts, counts = np.array([t[:1] == b" " for t in self.texts]), counts + 0.01
        others = counts[~starts].sum() + words + 1
        weights = np.log(counts / np.where(starts, counts[starts].sum(), others))
        return Pieces(self.texts, self.hashes, self.first, weights, float(np.log((words + 1) / others)))


def hash_text(text: bytes) -> int:
    value = 0
    for byte in text:
        value = (value * int(HASH) + byte + 1) % 2 ** 64
    return value


def first_pieces(vocabulary: Vocabulary) -> Pieces:
    """The vocabulary's pieces within words, and all single bytes, weighted by their scores.

    Scores of a unigram model are log-probabilities. Those of a merge table are
    ranks, which stand for frequencies that fall with the rank.
    """
    unigram = vocabulary.kind == UNIGRAM
    shares = {bytes([b]): 1e-6 for b in range(256)}
    for piece, i in vocabulary.normal.items():
        if SPACE not in piece[1:]:
            score = vocabulary.scores[i]
            shares[piece.replace(SPACE, " ").encode()] = float(np.exp(score)) if unigram else 1 / (10 - min(score, 0))
    texts = sorted(shares, key=lambda t: (len(t), hash_text(t)))
    hashes: dict[int, list[int]] = {}
    for t in texts:
        hashes.setdefault(len(t), []).append(hash_text(t))
    first = {n: sum(len(h) for m, h in hashes.items() if m < n) for n in hashes}
    arrays = {n: np.array(h, np.uint64) for n, h in hashes.items()}
    counts = np.array([shares[t] for t in texts])
    return Pieces(texts, arrays, first, np.zeros(len(texts)), 0.0).with_counts(1e4 * counts / counts.sum(), 4e3)


def lattices(words: list[bytes], pieces: Pieces) -> Iterator[tuple[np.ndarray, np.ndarray, dict]]:
    """The words in groups of similar length: their places in the list, their lengths, and for each length
    of piece the piece that starts at each byte (-1: none)."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    order = np.argsort(sizes, kind="stable")
    at = 0
    while at < len(order):
        stop = at + 1
        while stop < len(order) and sizes[order[stop]] * (stop + 1 - at) <= CELLS and sizes[order[stop]] <= LONG:
            stop += 1
        rows, longest = order[at:stop], int(sizes[order[stop - 1]])
        text = np.frombuffer(b"".join((b" " + words[i]).ljust(longest, b"\0") for i in rows), np.uint8)
        text = text.reshape(len(rows), longest).astype(np.uint64) + np.uint64(1)
        found, hashes = {}, np.zeros((len(rows), longest), np.uint64)
        for n in range(1, min(longest, max(pieces.hashes)) + 1):
            hashes = hashes[:, :longest - n + 1] * HASH + text[:, n - 1:]
            if n in pieces.hashes:
                known = pieces.hashes[n]
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[place] == hashes
                if hit.any():
                    found[n] = np.where(hit, place + pieces.first[n], -1)
        yield rows, sizes[rows], found
        at = stop


def arcs(found: dict, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces in a single word start and end, their log-weights and the pieces, by their ends."""
    at = {n: np.flatnonzero(piece[0] >= 0) for n, piece in found.items()}
    starts = np.concatenate(list(at.values()))
    ends = np.concatenate([a + n for n, a in at.items()])
    pieces = np.concatenate([found[n][0, a] for n, a in at.items()])
    order = np.argsort(ends, kind="stable")
    return starts[order], ends[order], weights[pieces[order]], pieces[order]


def sum_ways(starts: np.ndarray, ends: np.ndarray, weights: np.ndarray, longest: int) -> np.ndarray:
    """The log-weight of all ways from 0 to each place, given arcs by their ends."""
    total = [-inf] * (longest + 1)
    total[0] = 0.0
    for i in range(0, len(ends), CELLS):
        part = slice(i, i + CELLS)
        for start, end, weight in zip(starts[part].tolist(), ends[part].tolist(), weights[part].tolist()):
            low, high = total[start] + weight, total[end]
            if low > high:
                low, high = high, low
            total[end] = high + log1p(exp(low - high)) if high > -inf else high
    return np.array(total)


def forward(found: dict, weights: np.ndarray, rows: int, longest: int) -> np.ndarray:
    """The log-weight of all ways to cut each word up to each of its bytes."""
    if longest > LONG:
        return sum_ways(*arcs(found, weights)[:3], longest)[None]
    total = np.full((rows, longest + 1), -np.inf)
    total[:, 0] = 0
    for i in range(1, longest + 1):
        for n, piece in found.items():
            if n <= i:
                ids = piece[:, i - n]
                total[:, i] = np.logaddexp(total[:, i], np.where(ids >= 0, total[:, i - n] + weights[ids], -np.inf))
    return total


def spell(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """The log-probability of each word's spelling, over all ways to cut it into pieces."""
    out = np.zeros(len(words))
    for rows, sizes, found in lattices(words, pieces):
        total = forward(found, pieces.weights, len(rows), int(sizes.max()))
        out[rows] = total[np.arange(len(rows)), sizes] + pieces.end
    return out


def expected_counts(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """How often each piece is used in the words, every way to cut a word counting by its probability."""
    counts = np.zeros(len(pieces.texts))
    for rows, sizes, found in lattices(words, pieces):
        longest, row = int(sizes.max()), np.arange(len(rows))
        total = forward(found, pieces.weights, len(rows), longest)
        if longest > LONG:
            # The ways to the end are those from 0 of the reversed word.
            starts, ends, weights, used = arcs(found, pieces.weights)
            back = np.argsort(-starts, kind="stable")
            rest = sum_ways((longest - ends)[back], (longest - starts)[back], weights[back], longest)[::-1]
            counts += np.bincount(used, np.exp(total[0, starts] + weights + rest[ends] - total[0, -1]), len(counts))
            continue
        rest = np.full((len(rows), longest + 1), -np.inf)
        rest[row, sizes] = -total[row, sizes]
        for i in range(longest - 1, -1, -1):
            for n, piece in found.items():
                if i + n <= longest:
                    ids = piece[:, i]
                    through = np.where(ids >= 0, pieces.weights[ids] + rest[:, i + n], -np.inf)
                    used = through > -np.inf
                    counts += np.bincount(ids[used], np.exp(through[used] + total[used, i]), len(counts))
                    rest[:, i] = np.logaddexp(rest[:, i], through)
    return counts


def add_tables(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of the ``size`` numbers that ``count`` makes of each task's rows."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = count(batches)
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(table[at])], names=["i", "n"])

    sums = rows.mapInArrow(send, "i bigint, n double").groupBy("i").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(size)
    table[sums["i"].to_numpy(np.int64)] = sums["n"].to_numpy(float)
    return table


def learn_pieces(words: DataFrame, pieces: Pieces) -> Pieces:
    """Weights by the pieces' use in the lattices of ``words`` (``word``, each once); without words, the given ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(len(pieces.texts) + 1)
        for batch in batches:
            counts[:-1] += expected_counts(batch.column(0).to_pylist(), pieces)
            counts[-1] += batch.num_rows
        return counts

    *counts, n = add_tables(words.select("word"), count, len(pieces.texts) + 1)
    return pieces.with_counts(np.array(counts), n) if n else pieces


def log_add(share: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The logarithm of a sum, given one part (0 or more) and the logarithm of the other, which may be too small for a float."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(share), rest)


def tokens_of(text: bytes) -> Counter:
    """The text's words with their counts, and its end."""
    counts = Counter(text.translate(LOWER).split())
    counts[END] = 1
    return counts


def count_words(documents: DataFrame, learns: Column) -> DataFrame:
    """``word, count, seen``: every different word, its count in the documents to learn from, and in all.

    Each batch of texts is counted together before its words leave the task.
    """

    def count(texts: list[bytes], learns: list[bool]) -> list:
        learned, others = Counter(), Counter()
        for text, learn in zip(texts, learns):
            (learned if learn else others).update(tokens_of(text))
        seen, rest = learned + others, [[]] * (len(texts) - 1)
        return [[[*seen], *rest], [[learned[w] for w in seen], *rest], [[*seen.values()], *rest]]

    counted = map_texts(documents, F.col("text"), count, "word array<binary>, count array<bigint>, seen array<bigint>",
                        ("doc_id",), learns, 5_000)
    return counted.select(F.inline(F.arrays_zip("word", "count", "seen"))).groupBy("word") \
        .agg(F.sum("count").alias("count"), F.sum("seen").alias("seen"))


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """Words that were seen more often than some number of times, which is chosen so that there are ``most`` at most."""
    level = F.floor(F.log2("seen") * 8)
    levels = words.filter("seen > 1").groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("level")).collect()
    fits = [r.level for r, n in zip(levels, np.cumsum([r.n for r in levels])) if n <= most]
    return words.filter(level >= (fits[-1] if fits else inf))


def document_scores(documents: DataFrame, learns: Column, vocabulary: Vocabulary, id_column: str = "doc_id",
                    text_column: str = "text", frequent: int = 200_000) -> DataFrame:
    """The log10 probability of each document's words and its end, as ``score``.

    Learns from the documents for which ``learns`` (an expression over the id,
    named ``doc_id``) is true. Also returns ``doc_id, n_tokens, n_known`` (tokens
    seen in learning), ``train_tokens`` and ``base_score``, the same by single
    words with one added to each count. Words are separated by the space and the
    bytes 09 to 0D, A-Z lower-cased. NULL and empty texts have only an end; one
    row per input row; an empty table gives an empty result; with nothing to
    learn from, the spelling alone counts. ``frequent`` bounds the words sent to
    all tasks.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "word-scores")
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    count_words(texts, F.coalesce(learns, F.lit(False))).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    known = counts.filter("count > 0")
    total, distinct, once, twice = (x or 0 for x in known.agg(
        F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first())
    pieces = learn_pieces(known, first_pieces(vocabulary))
    discount = (once + 1) / (once + 2 * twice + 2)
    free = np.log(discount * distinct / total) if total else 0.0

    def weigh(words: list[bytes], n: list[int]) -> list:
        """The logarithm of each word's probability, from its count and its spelling."""
        return [log_add(np.maximum(np.array(n, float) - discount, 0) / max(total, 1), free + spell(words, pieces))]

    map_texts(counts, F.col("word"), weigh, "weight double", ("word", "count", "seen"), F.col("count"), 10_000) \
        .select("row.*", "weight").write.parquet(f"{folder}/weights")
    weights = spark.read.parquet(f"{folder}/weights")
    table = most_frequent(weights, frequent).toPandas()
    places = spark.sparkContext.broadcast({bytes(w): i for i, w in enumerate(table["word"])})
    arrays = spark.sparkContext.broadcast((table["count"].to_numpy(float), table["weight"].to_numpy(float)))

    def score(texts: list[bytes]) -> list:
        rows, (counted, weighed), place = [], arrays.value, places.value
        for text in texts:
            words = tokens_of(text)
            at = np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))
            n = np.fromiter(words.values(), float, len(words))
            rare = [{"word": w, "n": k} for (w, k), i in zip(words.items(), at.tolist()) if i < 0]
            size, at, n = int(n.sum()), at[at >= 0], n[at >= 0]
            seen = counted[at]
            rows.append((size, int(n[seen > 0].sum()), float(n @ np.log(seen + 1) - size * np.log(total + distinct + 1)),
                         float(n @ weighed[at]), rare))
        return list(zip(*rows, strict=True))

    scored = map_texts(texts, F.col("text"), score, "n_tokens bigint, n_known bigint, base double, score double, "
                       "rare array<struct<word: binary, n: bigint>>", ("doc_id",))
    # Written before the join, so that a row keeps its number when a lost task runs again.
    scored.select("row.doc_id", F.monotonically_increasing_id().alias("number"), "n_tokens", "n_known", "base", "score", "rare") \
        .write.parquet(f"{folder}/documents")
    scored = spark.read.parquet(f"{folder}/documents")
    sums = scored.select("number", F.inline("rare")).join(weights.drop("seen"), "word").groupBy("number").agg(
        F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.col("n") * F.log(F.col("count") + 1.0)).alias("more_base"),
        F.sum(F.col("n") * F.col("weight")).alias("more_score"))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return scored.drop("rare").join(sums, "number", "left").select(
        "doc_id", "n_tokens", plus("n_known", "known").alias("n_known"), F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (plus("base", "more_base") / LN10).alias("base_score"), (plus("score", "more_score") / LN10).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document of ``documents``; a seventh of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = document_scores(read_table(spark, folder, "documents"), ~held_out, read_vocabulary(default_model()))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
