"""Counting a text's tokens under a vocabulary, without building them.

An Aho-Corasick automaton reports every vocabulary piece that ends at each
character, longest first. A dynamic program carries only the best way up to
there: its number of pieces and what the next step needs to know of it.

In a unigram model that is its score. As in SentencePiece, the longest of equally
good last pieces wins, and a character without a piece of its own costs more than
any piece. In a merge table (BPE) it is the last piece: only neighbours that
merging leaves side by side can follow one another, so one way leads to each
character. Either way, a character without a piece counts by its UTF-8 bytes.

No piece runs from one word into the next, so each word is counted by itself,
and words that occur again are not counted again.
"""

from __future__ import annotations

from math import inf

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import map_texts
from quarry.llm.transducer import REMEMBERED, UNKNOWN_PENALTY, Transducer, normalise
from quarry.llm.vocabulary import BPE, Vocabulary, default_model, read_vocabulary
from quarry.sources.tables import read_table


class TokenCounter:
    """Counts the tokens of a text's encoding."""

    def __init__(self, vocabulary: Vocabulary):
        self.transducer = Transducer(vocabulary)
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for piece, i in vocabulary.normal.items():
            self.automaton.add_word(piece, (piece, len(piece), vocabulary.scores[i]))
        self.automaton.make_automaton()
        self.unknown = min((vocabulary.scores[i] for i in vocabulary.normal.values()), default=0.0) - UNKNOWN_PENALTY
        self.words: dict[str, int] = {}

    def __reduce__(self):
        return TokenCounter, (self.vocabulary,)

    def matches(self, word: str) -> list[list[tuple[str, int, float]]]:
        """The pieces that end before each place in the word, with their lengths and scores."""
        found: list[list[tuple[str, int, float]]] = [[] for _ in range(len(word) + 1)]
        for last, match in self.automaton.iter(word):
            found[last + 1].append(match)
        return found

    def count_merged(self, word: str) -> int:
        normal, merges, follows = self.vocabulary.normal, self.transducer.merges, self.transducer.follows
        before, pieces = [""] * (len(word) + 1), [0] * (len(word) + 1)
        for end, matches in enumerate(self.matches(word)[1:], 1):
            for piece, length, _ in (*matches, (word[end - 1], 1, 0.0)):
                start = end - length
                if merges(piece) and (not start or follows(before[start], piece)):
                    before[end] = piece
                    pieces[end] = pieces[start] + (1 if piece in normal else len(piece.encode()))
                    break
        return pieces[-1]

    def count_scored(self, word: str) -> int:
        best, pieces = [0.0] + [-inf] * len(word), [0] * (len(word) + 1)
        for end, matches in enumerate(self.matches(word)[1:], 1):
            for _, length, score in matches:
                if best[end - length] + score > best[end]:
                    best[end], pieces[end] = best[end - length] + score, pieces[end - length] + 1
            if all(length > 1 for _, length, _ in matches) and best[end - 1] + self.unknown > best[end]:
                best[end] = best[end - 1] + self.unknown
                pieces[end] = pieces[end - 1] + len(word[end - 1].encode())
        return pieces[-1]

    def count_word(self, word: str) -> int:
        n = self.count_merged(word) if self.vocabulary.kind == BPE else self.count_scored(word)
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        self.words[word] = n
        return n

    def count(self, text: str) -> int:
        words = self.words
        return sum(words.get(w) or self.count_word(w) for w in self.transducer.word.findall(normalise(text, self.vocabulary)))


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text",
                 keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """``row`` (the kept columns) and ``n_tokens``, one pass without a shuffle.

    NULL and empty texts have no tokens. Repeated rows count alike; an empty
    table gives an empty result.
    """
    counter = TokenCounter(vocabulary)
    return map_texts(documents, F.col(text_column), lambda texts: [[counter.count(t.decode()) for t in texts]],
                     "n_tokens bigint", keep)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document of ``documents``, as the default model encodes it."""
    counted = count_tokens(read_table(spark, folder, "documents"), read_vocabulary(default_model()), keep=("doc_id",))
    return counted.select("row.doc_id", "n_tokens")
