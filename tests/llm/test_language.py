from __future__ import annotations

import random
from time import monotonic

import pytest

from quarry.llm import language

# Frequent words, to make up texts in three languages.
WORDS = {"de": "der die und nicht ist das ein auch wird über für", "en": "the and not is that with this which would of for",
         "fr": "le les et pas est une avec dans cette où être"}
PAGES = "page_id bigint, url string, html string, lang string"


def made_up(lang, rng, size):
    return " ".join(rng.choices(WORDS[lang].split(), k=size))


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(1)
    rows = [(i, made_up(lang, rng, 30), lang) for i, lang in enumerate(list(WORDS) * 20)] + [(99, None, "en"), (99, "x", None)]
    return language.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))


def test_pages(spark, languages):
    rng = random.Random(2)
    pages = []
    for i in range(120):
        lang = list(WORDS)[i % 3]
        declared = lang if i % 10 else "en"
        pages.append((i, f"https://{lang}{i % 2}.example.{lang}/p?x=1", f'<html lang="{declared}"><script>the and the</script>'
                      f"<p>{made_up(lang, rng, 12)}</p></html>", lang))
    pages += [(200, "https://fr0.example.fr/", "", "fr"), (201, "http://new.example.de", None, "de"),
              (202, None, f"<p>{made_up('fr', rng, 2000)}", "fr"), (202, None, f"<p>{made_up('fr', rng, 2000)}", "fr")]
    got = language.page_languages(spark.createDataFrame(pages, PAGES), languages).collect()
    assert len(got) == len(pages) and all(0 < r.probability <= 1 for r in got)
    assert [r.row.page_id for r in got if r.lang != r.row.lang] == []


def test_no_evidence_and_empty_tables(spark, languages):
    pages = spark.createDataFrame([(1, None, None, None)], PAGES)
    assert language.page_languages(pages, languages).first().lang in WORDS
    assert language.page_languages(pages.limit(0), languages).count() == 0
    nothing = language.learn_languages(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert language.page_languages(pages, nothing).first().lang is None


def test_every_language_is_told_apart(spark):
    """Also where there are very many; each has words of its own here."""
    text = lambda i: f"{chr(0x4E00 + i)}a " * 20
    rows = [(i, text(i), f"l{i:03}") for i in range(130)]
    found = language.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert found.names == [lang for _, _, lang in rows]
    assert all(found.likelihood(text(i).encode(), 1.0).argmax() == i for i in range(130))


@pytest.mark.parametrize("part", [b"<!--", b"<script ", b"<html lang", b"<html lang= ", b"</script  ", b"<", b" ", b"<html lang=" + b" " * 5_000])
def test_malformed_pages_take_time_in_proportion(part):
    page, begun = b"<html><script>" + part * (1_000_000 // len(part)), monotonic()
    language.page_text(page[14:]), language.page_text(page), language.DECLARED.search(page[14:])
    assert monotonic() - begun < 3


def test_visible_text():
    assert language.page_text(b"a<!-- never closed <b>c") == b"a "
    assert language.page_text(b"<p>a<b class=x<i>b") == b" a  b"
    assert language.page_text(b"<a href='x'>A &amp; B</a><!-- c --><style>p{}</style>").split() == [b"A", b"&", b"B"]
