from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.brute import DOCUMENTS, table


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(["river", "stone", "quiet", "morning", "letter", "window", "walks"]) + rng.choice("aeiou")
                               for _ in range(n)) + "."
    junk = lambda: "$$ 00 ## " * rng.randint(20, 60)
    texts = [(i, prose(150) if i % 2 else junk()) for i in range(80)]
    exam = prose(40)
    near = texts[3][1].split()
    near[70] = "changed"
    texts += [(100, texts[1][1].upper()), (101, " ".join(near)), (103, f"{prose(80)} {exam} {prose(30)}"), (105, texts[5][1]), (105, texts[5][1])]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(80)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("e1", exam), ("e2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, scratch)
    assert kept.columns == [*table(spark, []).columns, "ids"]
    want = {i for i in range(1, 80, 2)} - {1, 5} | {100, 105}
    ids = sorted(r.doc_id for r in kept.collect())
    assert ids == sorted(want)


def test_stages_accept_empty_tables_and_more_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.createDataFrame([], f"{DOCUMENTS}, row string, score double, ids string, k int")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
