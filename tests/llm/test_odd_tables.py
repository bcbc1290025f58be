"""Every corpus operator on empty tables, null values, repeated rows and columns with clashing names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bidlake.llm import (
    article, chat, contamination, language_model, mixing, neighbours, passages, simhash, toxicity, url_rules,
)

CLASHING = [
    "node", "bucket", "name", "row", "part", "_id", "_cut", "n", "run", "within", "offset", "starts", "fingerprint",
    "component_id", "group_id", "score", "host", "rule", "toxic", "item_id", "a.b",
]
WORDS = [f"word{i}" for i in range(400)]


def odd_documents(spark):
    """Made-up texts: null, blank, repeated and very long ones, and rows without an id, language or source."""
    rng = random.Random(3)
    prose = " ".join(rng.choices(WORDS, k=60))
    texts = [None, "", " \n\t", "one", prose, prose, " ".join(rng.choices(WORDS, k=40_000)), "é漢\U0001f600 " * 30]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[4], (None, prose, "en", "s", 1), (None, None, None, None, None), (20, prose, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.select("*", *[F.lit(7).alias(c) for c in CLASHING])


def benchmark(spark):
    rows = [("i1", " ".join(WORDS[:20])), (None, None), ("i2", ""), ("i1", " ".join(WORDS[:20]))]
    return spark.createDataFrame(rows, "item_id string, text string").withColumn("doc_id", F.lit(1))


def labels(spark):
    rows = [(0, 1, 0), (1, 1, 0), (2, 0, 0), (3, 1, 0), (4, 1, 1), (5, None, None), (None, 1, 1), (4, 1, 1), (6, 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int").withColumn("text", F.lit("t"))


STAGES = {
    "toxicity": lambda spark, docs: toxicity.without_toxic(docs, labels(spark)),
    "near duplicates": lambda spark, docs: simhash.one_per_group(docs),
    "passages": lambda spark, docs: passages.without_repeats(docs),
    "contamination": lambda spark, docs: contamination.without_contaminated(docs, benchmark(spark)),
    "mix": lambda spark, docs: mixing.mixed(docs).drop("mix_position"),
}


@pytest.mark.parametrize("name", STAGES)
def test_stages_keep_columns_and_rows_without_a_reason_to_go(spark, name):
    docs = odd_documents(spark)
    kept = STAGES[name](spark, docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    if name in ("passages", "contamination", "mix"):
        assert len(rows) == docs.count()
    assert {r.doc_id for r in rows} >= ({0, 3, 6, 7} if name != "toxicity" else {0})
    assert STAGES[name](spark, docs.limit(0)).count() == 0


def test_stages_accept_empty_labels_and_benchmarks(spark):
    docs = odd_documents(spark)
    assert toxicity.without_toxic(docs, labels(spark).limit(0)).count() == docs.count()
    assert contamination.without_contaminated(docs, benchmark(spark).limit(0)).count() == docs.count()


def test_passages_and_clusters_too_common_for_one_task(spark, monkeypatch):
    docs = odd_documents(spark)
    near = [(100 + i, " ".join(WORDS[:80] + [f"end{i}"]), "en", "s", 1) for i in range(12)]
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars").unionByName(
        spark.createDataFrame(near * 2, "doc_id long, text string, lang string, source string, n_chars long")
    )
    plain = sorted(map(str, passages.repeats_by_document(docs).collect()))
    monkeypatch.setattr(passages, "HOT_COPIES", 2)
    assert sorted(map(str, passages.repeats_by_document(docs).collect())) == plain and len(plain) >= 14


def test_language_model_on_odd_documents(spark):
    docs = odd_documents(spark)
    assert language_model.scored(docs, language_model.train(docs)).count() == docs.count()
    none = docs.limit(0)
    assert language_model.scored(none, language_model.train(none)).count() == 0


def test_vectors_without_direction_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [None, 1.0]), (None, [1.0, 1.0]), (6, [1.0, 0.1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("*", F.lit(1).alias("rank"), F.lit(1).alias("bucket"))
    queries = vectors.where("vec_id IN (0, 2, 3)")
    found = [(r.query_id, r["rank"], r.vec_id) for r in neighbours.nearest_vectors(vectors, queries).orderBy("rank").collect()]
    assert found[:2] == [(0, 1, 1), (0, 2, 6)] and {q for q, _, _ in found} == {0}
    assert neighbours.nearest_vectors(vectors.limit(0), queries.limit(0)).count() == 0


def test_pages_and_chats_with_nulls(spark):
    pages = spark.createDataFrame([(1, None, None), (None, "no scheme", ""), (2, "http://", "<p")], "page_id long, url string, html string")
    pages = pages.select("*", *[F.lit(7).alias(c) for c in ("host_suffix", "action", "a.b")])
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, action string")
    assert {r.verdict for r in url_rules.judge_urls(pages, rules).collect()} == {"allow"}
    assert url_rules.judge_urls(pages, rules.limit(0)).count() == 3
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert [r[0] for r in pages.select(article.extracted(F.col("html"))).collect()][:2] == ["", ""]
    turns = spark.createDataFrame([(1, None, None, None), (1, None, None, None)], "conv_id long, turn long, role string, text string")
    turns = turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"), F.lit(1).alias("formatted"))
    assert chat.format_conversations(turns).first().n_turns == 2
    assert chat.format_conversations(turns.limit(0)).count() == 0
