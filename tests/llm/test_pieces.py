from __future__ import annotations

import pickle
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_file

from quarry.llm import token_counts, transducer
from quarry.llm.vocabulary import UNIGRAM, default_model, read_vocabulary
from tests.llm.brute import random_texts, table

TEXTS = ["", " ", "  two  spaces  ", "Hello, world!", "The quick brown fox\njumps\tover 13 lazy dogs.", "Ünïcödé straße 日本語 текст",
         "emoji 😀 and \x00 control", "▁ visible sign", "aaaaaaaaaaaaaaaaaaaaa", "<s> no control </s>", "thonerstion ereaing achlichkeit",
         "$$$ %%% &&&### ***", "x" * 3000, "a b c", *random_texts(3, 10)]


def invented(n):
    rng = random.Random(n)
    parts = ["th", "er", "ation", "ou", "é", "ing", "ß", "que", " ", "  ", ".", "\n", "The", "St", "日", "##", "1"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    """The default model's pieces as a unigram model. The library adds scores in single precision, so none is extreme."""
    model = model_file.ModelProto()
    with open(default_model(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = UNIGRAM
    for piece in model.pieces:
        piece.score = max(piece.score, -40_000)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_merge_model_matches_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    vocabulary = read_vocabulary(default_model())
    mine, counter = transducer.Transducer(vocabulary), token_counts.TokenCounter(vocabulary)
    for text in [*TEXTS, *invented(300)]:
        ids = mine.encode(text)
        assert ids == library.encode(text), text
        assert counter.count(text) == len(ids), text
        assert mine.decode(ids) == text.replace("▁", " ")


def test_unigram_model_matches_the_library(unigram_file):
    library = sentencepiece.SentencePieceProcessor(model_file=unigram_file)
    vocabulary = read_vocabulary(unigram_file)
    mine, counter = transducer.Transducer(vocabulary), token_counts.TokenCounter(vocabulary)
    for text in [*TEXTS, *invented(300)]:
        assert mine.encode(text) == library.encode(text), text
        assert counter.count(text) == len(library.encode(text)), text


def test_tables(spark):
    vocabulary = read_vocabulary(default_model())
    documents = table(spark, [*enumerate(TEXTS), (1, None), (1, None), (None, "x")]).withColumnRenamed("lang", "ids")
    encoded = transducer.encode_texts(documents, vocabulary)
    rows = encoded.collect()
    assert len(rows) == documents.count() and all(r.exact == ("▁" not in (r.row.text or "")) for r in rows)
    decoded = transducer.decode_ids(encoded, vocabulary).collect()
    assert all(r.decoded == (r.row.row.text or "").replace("▁", " ") for r in decoded)
    counted = token_counts.count_tokens(documents, vocabulary).collect()
    assert all((r.n_tokens == 0) == (not r.row.text) for r in counted)
    assert transducer.encode_texts(table(spark, []), vocabulary).count() == 0
    assert token_counts.count_tokens(table(spark, []), vocabulary).count() == 0


def all_ways(word, mine):
    """Every way to write the word with pieces, and with single characters that have none."""
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in mine.costs or end == 1 and word[0] not in mine.costs:
            yield from ([word[:end], *rest] for rest in all_ways(word[end:], mine))


def test_the_path_is_the_cheapest_of_all(unigram_file):
    for file in (default_model(), unigram_file):
        mine = transducer.Transducer(read_vocabulary(file))
        for word in ("▁the", "▁station", "ereading", "▁▁x日é", "日\x01", "▁Queue"):
            cost = lambda way: sum(map(mine.cost, ["", *way], way))
            ways = [*all_ways(word, mine)]
            cheapest = min(map(cost, ways))
            assert cost(mine.path(word)) == pytest.approx(cheapest) and cheapest < float("inf")
            if file == default_model():
                assert [w for w in ways if cost(w) == cheapest] == [mine.path(word)]


def test_workers_compile_a_vocabulary_once():
    mine = transducer.Transducer(read_vocabulary(default_model()))
    assert pickle.loads(pickle.dumps(mine)) is pickle.loads(pickle.dumps(mine))
