"""The language of web pages, by fusing several kinds of evidence with Bayes' rule.

- The page's text has a likelihood in each language, from counts of three-byte
  sequences in documents whose language is known.
- The language that the markup declares counts by how often such declarations
  agree with the texts, over all pages.
- Pages of one host mostly share a language. A host's prior comes from its other
  pages, smoothed by the prior of its address suffix, which is smoothed by that
  of all pages. All three are grouped sums.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import map_texts, sample_by_hash
from quarry.llm.text import LOWER
from quarry.session import work_folder
from quarry.sources.tables import read_table

BUCKETS = 1 << 16
# Each pattern goes through a page once, however malformed: a comment or script without an end
# runs to the end of the page, a tag to the next one, and white space is not tried twice.
HIDDEN = re.compile(rb"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*+>|\Z)|<[^<>]*+>?", re.S | re.I)
DECLARED = re.compile(rb"<html\b[^<>]*?\blang\s*+=\s*+[\"']?+\s*+([a-z]+)", re.I)
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def page_text(html: bytes) -> bytes:
    """What a reader sees of the page, roughly."""
    return unescape(HIDDEN.sub(b" ", html).decode(errors="replace")).encode()


def sequences(text: bytes) -> np.ndarray:
    """The buckets of the text's three-byte sequences; A-Z lower-cased, white space as single spaces."""
    codes = np.frombuffer(b" " + b" ".join(text.translate(LOWER).split()) + b" ", np.uint8).astype(np.uint32)
    return ((codes[:-2] * 65536 + codes[1:-1] * 256 + codes[2:]) * np.uint32(2654435761)) >> np.uint32(16)


@dataclass(frozen=True)
class Languages:
    """Languages and, for each, the log-probability of every bucket of sequences."""

    names: list[str]
    weights: np.ndarray

    def likelihood(self, text: bytes, trust: float) -> np.ndarray:
        """Log-likelihoods, the best one being zero. Neighbouring sequences overlap, so each counts only by ``trust``."""
        total = self.weights[:, sequences(text)].sum(axis=1) * trust
        return total - total.max(initial=-np.inf)


def learn_languages(documents: DataFrame, rows: int = 20_000) -> Languages:
    """Fits the sequences of about ``rows`` documents (``doc_id, text, lang``) at most, the choice being by a hash
    of their ids; all of their languages are told apart."""
    sample = sample_by_hash(documents.filter("lang IS NOT NULL"), "doc_id", rows).select("doc_id", "text", "lang")

    def count(texts: list[bytes], names: list[str]) -> list:
        sums: dict[str, np.ndarray] = {}
        for text, name in zip(texts, names):
            sums[name] = sums.get(name, 0) + np.bincount(sequences(text), minlength=BUCKETS)
        pairs = [{"lang": k, "bucket": int(b), "n": int(v[b])} for k, v in sums.items() for b in np.flatnonzero(v)]
        return [[pairs, *[[]] * (len(texts) - 1)]]

    counts = map_texts(sample, F.col("text"), count, "n array<struct<lang: string, bucket: int, n: bigint>>", ("doc_id",),
                       F.col("lang")).select(F.inline("n")).groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts.lang.unique())
    table = np.full((len(names), BUCKETS), 0.1)
    table[np.searchsorted(names, counts.lang.to_numpy(str)), counts.bucket.to_numpy(int)] += counts.n.to_numpy(float)
    return Languages(names, np.log(table / table.sum(axis=1, keepdims=True)))


def add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def scale(a: Column, factor: Column) -> Column:
    return F.transform(a, lambda x: x * factor)


def total(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda s, x: s + x)


def shares(weights: Column) -> Column:
    """Probabilities from log-weights."""
    most = F.array_max(weights)
    raised = F.transform(weights, lambda x: F.exp(x - most))
    return scale(raised, 1 / total(raised))


def sum_arrays(column: str, size: int) -> list[Column]:
    return [F.sum(F.col(column)[i]).alias(f"s{i}") for i in range(size)]


def page_languages(pages: DataFrame, languages: Languages, keep: tuple[str, ...] = ("*",), trust: float = 0.2,
                   smoothing: float = 5.0) -> DataFrame:
    """``row`` (the kept columns), ``lang``, the page's likeliest language, and its ``probability``.

    Reads ``url`` and ``html``. A page without text is judged by its declaration,
    host and suffix; one without any evidence gets the most frequent language.
    NULL counts as empty; pages without a host share one. Ties go to the first
    language by name. Without languages to choose from, ``lang`` is NULL; an empty
    table gives an empty result. ``smoothing`` is how many pages the broader
    prior counts for.
    """
    size, folder = len(languages.names), work_folder(pages.sparkSession, "page-languages")
    if not size:
        return pages.select(F.struct(*keep).alias("row"), F.lit(None).cast("string").alias("lang"),
                            F.lit(None).cast("double").alias("probability"))

    def read(html: list[bytes]) -> list:
        found = [DECLARED.search(h) for h in html]
        return [[m[1].decode().lower() if m else "" for m in found],
                [languages.likelihood(page_text(h), trust) for h in html]]

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1))
    rows = pages.select(F.struct(*keep).alias("kept"), host.alias("host"), "html")
    scored = map_texts(rows, F.col("html"), read, "declared string, text array<double>", ("kept", "host"))
    known = F.when(F.col("declared").isin(languages.names), F.col("declared")).otherwise(F.lit(""))
    scored.select("row.*", known.alias("declared"), "text").write.parquet(f"{folder}/texts")
    scored = pages.sparkSession.read.parquet(f"{folder}/texts")

    # How often a text in one language comes with a declaration of another, or with none that is known.
    agree = {r.declared: list(r)[1:] for r in scored.withColumn("text", shares(F.col("text"))).groupBy("declared")
             .agg(*sum_arrays("text", size)).collect()}
    table = np.array([agree.get(d, [0.0] * size) for d in ["", *languages.names]]) + 0.5
    table = np.log(table / table.sum(axis=0))
    declared = F.create_map(*[x for d, w in zip(["", *languages.names], table.tolist())
                              for x in (F.lit(d), F.array(*map(F.lit, w)))])[F.col("declared")]
    scored = scored.select("kept", "host", F.regexp_extract("host", r"([^.]*)$", 1).alias("suffix"),
                           add(F.col("text"), declared).alias("evidence")).withColumn("own", shares(F.col("evidence")))

    summed = F.array(*[f"s{i}" for i in range(size)])
    hosts = scored.groupBy("host", "suffix").agg(*sum_arrays("own", size)).select("host", "suffix", summed.alias("of_host"))
    hosts.write.parquet(f"{folder}/hosts")
    hosts = pages.sparkSession.read.parquet(f"{folder}/hosts")
    suffixes = hosts.groupBy("suffix").agg(*sum_arrays("of_host", size)).select("suffix", summed.alias("of_suffix"))
    everywhere = np.array(hosts.agg(*sum_arrays("of_host", size)).first(), float)
    everywhere = np.nan_to_num(everywhere) + 1
    smooth = lambda sums, prior: scale(add(sums, scale(prior, F.lit(smoothing))), 1 / (total(sums) + smoothing))
    overall = F.array(*map(F.lit, (everywhere / everywhere.sum()).tolist()))
    priors = hosts.join(suffixes, "suffix").select("host", "of_host", smooth(F.col("of_suffix"), overall).alias("of_suffix"))
    # A page does not vouch for itself.
    others = F.zip_with("of_host", "own", lambda a, b: F.greatest(a - b, F.lit(0.0)))
    joined = scored.join(priors, "host").withColumn("prior", smooth(others, F.col("of_suffix")))
    final = joined.select(F.col("kept").alias("row"), shares(F.zip_with("evidence", "prior", lambda e, p: e + F.log(p))).alias("p"))
    best = F.array_max("p")
    names = F.array(*map(F.lit, languages.names))
    return final.select("row", names[(F.array_position("p", best) - 1).cast("int")].alias("lang"), best.alias("probability"))


def document_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page of ``pages``, learned from ``documents``."""
    languages = learn_languages(read_table(spark, folder, "documents"))
    return page_languages(read_table(spark, folder, "pages"), languages, ("page_id",)).select("row.page_id", "lang", "probability")
