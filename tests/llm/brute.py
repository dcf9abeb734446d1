"""Plain-Python versions of what the operators compute, and small tables to compare them on."""

from __future__ import annotations

import random
import re
import string

SPACE = re.compile("[ \t\n\x0b\x0c\r]+")
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def lower(text: str | None) -> str:
    """Lower-cases A-Z only; None is empty."""
    return (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


def table(spark, texts, schema: str = DOCUMENTS):
    """A documents table from (id, text) pairs."""
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts], schema)


def groups(items, linked) -> dict:
    """Each item's smallest connected item, by union-find over all pairs."""
    parent = {x: x for x in items}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    order = sorted(parent)
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            if linked(a, b) and root(a) != root(b):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {x: root(x) for x in order}


def random_texts(seed: int, rows: int, length: int = 60, vocabulary: int = 40) -> list[str]:
    """Invented texts, some of them edited copies of earlier ones."""
    rng = random.Random(seed)
    made: list[str] = []
    for _ in range(rows):
        if made and rng.random() < 0.4:
            text = rng.choice(made).split(" ")
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = f"w{rng.randrange(vocabulary)}"
        else:
            text = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.randint(1, length))]
        made.append(" ".join(text))
    return made
