"""SentencePiece encoding as a shortest path through a weighted transducer.

The transducer has three parts. The normaliser writes spaces as a visible sign
and puts one in front. The vocabulary turns runs of characters into pieces, each
at a cost. Byte fallback turns a character without a piece into its UTF-8 bytes.
A text's encoding is its cheapest way through, where the costs of a path add up
and the smaller of two paths wins (the tropical semiring).

In a unigram model a piece costs what its score says. A merge table (BPE) has no
such costs, but neighbours: two pieces can follow one another only when merging
their joined text gives just these two. Other neighbours cost infinitely much,
and exactly one way through is left: the encoding that merging would give.

The vocabulary is compiled into an automaton once. Composing it with a word gives
the arcs between the word's characters, and one pass over these, in order, keeps
the cheapest way to each character.

No piece runs from one word into the next, so texts are encoded word by word, and
words that occur again are not encoded again. Most vocabularies have no piece of
letters and punctuation either; with these, the two are encoded apart.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from heapq import merge
from itertools import chain
from math import inf
from operator import itemgetter

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import map_texts
from quarry.llm.vocabulary import BPE, SPACE, Vocabulary, default_model, read_vocabulary
from quarry.sources.tables import read_table

WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words cut between Latin letters and other characters, and the places where that happens.
LATIN = "A-Za-z\u00c0-\u024f"
WORD_PART = re.compile(f"{SPACE}*(?:[{LATIN}]+|[^{LATIN}{SPACE}]+)|{SPACE}+")
PART_BORDER = re.compile(f"[{LATIN}][^{LATIN}{SPACE}]|[^{LATIN}{SPACE}][{LATIN}]")
REMEMBERED = 400_000
# How much worse an unknown character is than the worst piece.
UNKNOWN_PENALTY = 10.0


def normalise(text: str, vocabulary: Vocabulary) -> str:
    """The text as the pieces see it."""
    if vocabulary.squeeze_spaces:
        text = re.sub(" +", " ", text.strip(" "))
    text = text.replace(" ", SPACE)
    return SPACE + text if text and vocabulary.dummy_prefix else text


class Remembered(dict):
    """The results of a function by its argument, each computed when first asked for."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self[key] = self.function(key)
        return value


class Transducer:
    """Encodes and decodes texts with a vocabulary that has byte fallback and no character map."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.character_map or vocabulary.user_defined or not vocabulary.byte_ids:
            raise ValueError("the model needs byte fallback, no character map and no pieces of its own making")
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in vocabulary.normal):
            raise ValueError("a piece runs from one word into the next")
        if any(vocabulary.scores[i] > 0 for i in vocabulary.normal.values()):
            raise ValueError("a piece has a negative cost")
        self.vocabulary = vocabulary
        self.word = WORD if any(map(PART_BORDER.search, vocabulary.normal)) else WORD_PART
        self.costs = {p: -vocabulary.scores[i] for p, i in vocabulary.normal.items()}
        self.arcs = ahocorasick.Automaton()
        for piece in self.costs:
            self.arcs.add_word(piece, piece)
        self.arcs.make_automaton()
        self.characters = {p for p in self.costs if len(p) == 1}
        self.unknown_cost = max(self.costs.values(), default=0) + UNKNOWN_PENALTY
        self.merges = lru_cache(100_000)(self._merges)
        self.follows = lru_cache(1_000_000)(self._follows)
        self.cost = lru_cache(1_000_000)(self._neighbour_cost) if vocabulary.kind == BPE else self._piece_cost
        self.words = Remembered(self.encode_word)
        self.bytes = {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        self.output = {i: p.replace(SPACE, " ").encode() for p, i in vocabulary.normal.items()} | self.bytes

    def __reduce__(self):
        return compiled, (self.vocabulary,)

    def _merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How merging forms the piece from its characters: each merge's cost, and the first and last part after it.

        The cheapest neighbours merge first, the leftmost of equals. None if merging does not lead to the piece.
        """
        parts, steps = list(piece), [(0.0, piece[0], piece[-1])]
        while len(parts) > 1:
            cost, i = min((self.costs.get(a + b, inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if cost == inf:
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            steps.append((cost, parts[0], parts[-1]))
        return steps

    def _follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves the two side by side: nothing merges across their border while each of them forms."""
        left, right = self.merges(before), self.merges(piece)
        i = j = 0
        while True:
            across = self.costs.get(left[i][2] + right[j][1], inf)
            next_left = left[i + 1][0] if i + 1 < len(left) else inf
            next_right = right[j + 1][0] if j + 1 < len(right) else inf
            if across < next_left and across <= next_right and across < inf:
                return False
            if next_left == next_right == inf:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _neighbour_cost(self, before: str, piece: str) -> float:
        return 0.0 if self.merges(piece) and (not before or self._follows(before, piece)) else inf

    def _piece_cost(self, before: str, piece: str) -> float:
        return self.costs.get(piece, self.unknown_cost)

    def compose(self, word: str) -> Iterable[tuple[int, str]]:
        """The transducer's arcs that fit the word: each piece in it with its last character's place, in the order of
        these places and the longest first. A character without a piece has an arc of its own, for its bytes."""
        if not self.arcs:
            return enumerate(word)
        if self.characters.issuperset(word):
            return self.arcs.iter(word)
        unknown = ((i, c) for i, c in enumerate(word) if c not in self.characters)
        return merge(self.arcs.iter(word), unknown, key=itemgetter(0))

    def path(self, word: str) -> list[str]:
        """The pieces of the word's cheapest way through; a character without a piece stands for itself."""
        best, back = [0.0] + [inf] * len(word), [""] * (len(word) + 1)
        cost = self.cost
        for last, piece in self.compose(word):
            end = last + 1
            # No cost is negative, so an arc that starts no cheaper than the best way to its end can't improve on that.
            if best[end] and best[start := end - len(piece)] < best[end]:
                total = best[start] + cost(back[start], piece)
                if total < best[end]:
                    best[end], back[end] = total, piece
        pieces, end = [], len(word)
        while end:
            pieces.append(back[end])
            end -= len(back[end])
        return pieces[::-1]

    def encode_word(self, word: str) -> tuple[int, ...]:
        normal, by_byte, pieces = self.vocabulary.normal, self.vocabulary.byte_ids, self.path(word)
        ids = (*map(normal.get, pieces),)
        if None in ids:
            ids = tuple(i for p in pieces for i in ([normal[p]] if p in normal else [by_byte[b] for b in p.encode()]))
        return ids

    def encode(self, text: str) -> list[int]:
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        words = self.word.findall(normalise(text, self.vocabulary))
        return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.output.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.vocabulary.dummy_prefix and text[:1] == " " else text


@lru_cache(2)
def compiled(vocabulary: Vocabulary) -> Transducer:
    """The vocabulary's transducer, which a Python worker keeps from one task to the next."""
    return Transducer(vocabulary)


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text",
                 keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """``row`` (the kept columns), ``ids``, the text's pieces, and ``exact``: whether decoding them gives the text back.

    NULL and empty texts have no pieces. Repeated rows are encoded alike; an
    empty table gives an empty result.
    """
    transducer = Transducer(vocabulary)

    def encode(texts: list[bytes]) -> list:
        ids = [transducer.encode(t.decode()) for t in texts]
        return [[np.array(i, np.int32) for i in ids], [transducer.decode(i) == t.decode() for i, t in zip(ids, texts)]]

    return map_texts(documents, F.col(text_column), encode, "ids array<int>, exact boolean", keep, at_once=100)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids", keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """``row`` (the kept columns) and ``decoded``, the text of the ids; NULL ids give an empty text."""
    transducer = Transducer(vocabulary)
    decode = lambda _, ids: [[transducer.decode(i or []) for i in ids]]
    return map_texts(encoded, F.lit(""), decode, "decoded string", keep, F.col(ids_column), 100)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` as piece ids of the default model."""
    encoded = encode_texts(read_table(spark, folder, "documents"), read_vocabulary(default_model()), keep=("doc_id",))
    return encoded.select("row.doc_id", F.size("ids").alias("n_tokens"), "exact", "ids")
