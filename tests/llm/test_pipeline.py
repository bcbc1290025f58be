"""The corpus pipeline from end to end over a small folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_all_stages_take_effect(spark, scratch):
    rnd = random.Random(12)
    words = ["".join(rnd.choices("abcdefghij", k=rnd.randrange(3, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rnd.choices(words, k=n))
    texts = [prose(60) for _ in range(300)]
    for i in range(0, 300, 6):
        texts[i] += " vileword"  # stands for an insult
    passage, question = prose(55), prose(20)
    texts[1], texts[2] = texts[3], f"{prose(30)}\n{passage}\n{prose(30)}"
    texts[4], texts[5] = f"{prose(30)}\n{passage}\n{prose(30)}", f"{question} {prose(10)}"
    rows = [(i, t, "en", "web" if i % 3 else "books", len(t)) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")

    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(kept) == {i for i in range(300) if i % 6 and i not in (3, 5)}
    assert passage in kept[2] and passage not in kept[4]
    assert all(kept[i] == texts[i] for i in kept if i != 4)
