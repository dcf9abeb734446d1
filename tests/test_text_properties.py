"""Text functions against plain-Python versions on generated strings (accents, digits, punctuation)."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions import has_any_word, space_tokens, whole_number

ALPHABET = "DramRoncedlíé_9 ,-\n"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=16),
                           st.sampled_from(["Drama", "Romance", "Comedy,Drama", "Melodrama", "drama", "Drama_x",
                                            "Romanceé", "1Drama", " 1980 ", "-5", "0012", "1.5", ""])),
                 min_size=1, max_size=40)


def _python_has_word(text, words=("Drama", "Romance")):
    if text is None:
        return None
    return any(re.search(rf"(?<![^\W]){w}(?![^\W])", text) for w in words)


def _python_tokens(text):
    if text is None:
        return []
    return [tok for line in re.split(r"\r\n|\r|\n", text) for tok in line.split(" ")]


def _python_whole_number(text):
    if text is None:
        return None
    stripped = text.strip()
    if re.fullmatch(r"[+-]?\d+", stripped) is None:
        return None
    value = int(stripped)
    return value if -2**31 <= value < 2**31 else None


@settings(max_examples=8, deadline=None)
@given(texts)
def test_text_functions_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", has_any_word("t", ["Drama", "Romance"]).alias("word"),
                     space_tokens("t").alias("tokens"), whole_number("t").alias("n")).orderBy("i").collect()
    for row, value in zip(rows, values):
        assert row.word == _python_has_word(value), value
        assert (row.tokens or []) == _python_tokens(value), value
        assert row.n == _python_whole_number(value), value


def test_word_count_is_python_counter(spark):
    from collections import Counter

    from quarry.plans.media import word_count
    # Made-up overviews with doubled spaces, accents and a line break.
    values = ["A casa  é azul.", "Casa casa.", "", None, "linha um\nlinha  dois", "é"]
    got = {r.word: r.n for r in word_count(spark.createDataFrame([(v,) for v in values], "overview string"))
           .collect()}
    assert got == dict(Counter(tok for v in values for tok in _python_tokens(v)))
