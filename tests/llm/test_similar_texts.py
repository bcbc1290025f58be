"""Contamination, near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from bidlake.llm import contamination, passages, simhash

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdeéß", k=5)) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


def test_contamination_matches_a_window_by_window_search(spark, documents):
    long, short = prose(40), "Three odd Words"
    texts = [prose(50) + ". " + long[20:160].upper() + " " + prose(20), f"so {short}, yes", prose(30), None, "", "...", long, long]
    items = [(1, long), (1, long), (2, short), (3, None), (4, "!!"), (None, "not listed at all")]
    found = contamination.contamination_report(
        documents(texts), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row in found:
        words, hit, ids = split(texts[row.doc_id]), set(), set()
        for item, text in items:
            own = split(text)
            n = min(13, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1 if n else 0):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids.add(str(item))
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(ids))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    blocks = contamination.contamination(
        F.col("text"), spark.createDataFrame(items, "item_id long, text string"), block_chars=50
    )
    split_up = documents(texts).select("doc_id", blocks.alias("f")).collect()
    assert [(r.doc_id, r.f["n_hit"]) for r in split_up] == [(r.doc_id, r.n_hit) for r in found]


def test_simhash_groups_match_all_pairs(documents):
    base = prose(400).split()
    texts = [None, "", " \n", "One", "one", "two words"] + [prose(60) for _ in range(40)]
    for i in range(90):
        near = list(base)
        near[i * 4] = "changed"
        texts.append(" ".join(near))
    def print_of(text):
        words = (text or "").lower().split()
        n = min(3, len(words))
        h = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), seed=42) for i in range(len(words) - n + 1)] if n else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [print_of(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    for block_rows in (8192, 16):
        found = simhash.near_duplicates(documents(texts), block_rows=block_rows).collect()
        assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == dict(enumerate(zip(prints, group)))
    kept = simhash.one_per_group(documents(texts))
    assert {r.doc_id for r in kept.collect()} == set(group)
    assert simhash.near_duplicates(documents([None]).limit(0)).count() == 0


def test_repeated_passages_are_cut_once_and_clean_texts_stay(documents):
    shared, line = prose(55), prose(80)
    edited = line.split()
    edited[40] = "edited"
    clean = prose(200)
    texts = [
        f"{prose(30)} {shared} {prose(30)}", f"{prose(44)} {shared}", clean, None, "", "short",
        f"{prose(5)}\n{line}\n{prose(5)}", f"{prose(7)}\n{' '.join(edited)}\n{prose(3)}", "short",
    ]
    found = {r.doc_id: r for r in passages.repeats_by_document(documents(texts)).collect()}
    assert set(found) == {0, 1, 6, 7}
    assert not found[0].cut and found[1].shared_with == [0] and not found[6].cut and 6 in found[7].shared_with
    cleaned = {r.doc_id: r for r in passages.without_repeats(documents(texts)).collect()}
    assert len(cleaned) == len(texts)
    assert [cleaned[i].text for i in (0, 2, 3, 4, 5, 6, 8)] == [texts[i] for i in (0, 2, 3, 4, 5, 6, 8)]
    assert "edited" not in cleaned[7].text and cleaned[7].n_chars == len(cleaned[7].text)
    assert len(cleaned[1].text.split()) < 44 + 30


def test_lines_copied_word_for_word_are_cut_whole(documents):
    lines = [prose(25) for _ in range(8)] + [prose(45)]
    texts = ["\n".join(f"{prose(6)}\n{line}" for line in lines), *(f"{prose(9)}\n{line}\n{prose(4)}" for line in lines)]
    cleaned = {r.doc_id: r.text for r in passages.without_repeats(documents(texts)).collect()}
    assert cleaned[0] == texts[0]
    assert [len(cleaned[i].split()) for i in range(1, 10)] == [13] * 9


def test_wrapped_paragraph_with_one_edit_is_cut_whole(documents):
    paragraph = prose(60).split()
    edited = [*paragraph[:30], "edited", *paragraph[31:]]
    wrap = lambda words: "\n".join(" ".join(words[i : i + 12]) for i in range(0, len(words), 12))
    texts = [f"{prose(9)}\n\n{wrap(paragraph)}\n\n{prose(40)}", f"{prose(30)}\n \n{wrap(edited)}\n\n{prose(7)}"]
    cleaned = {r.doc_id: r.text for r in passages.without_repeats(documents(texts)).collect()}
    assert cleaned[0] == texts[0] and len(cleaned[1].split()) == 37


def test_one_row_of_each_group_stays(spark):
    text, other = "one two three four five", "six seven eight nine ten"
    rows = [
        (1, text), (1, text), (2, text), (None, text), (3, other), (3, "a different text of this id"), (None, "of nobody"),
        (None, "of nobody"), (4, None), (5, ""), (None, None), (6, other),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id AS id", "7 AS row")
    kept = simhash.one_per_group(table)
    assert kept.columns == table.columns
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == [
        (0, "of nobody"), (1, text), (3, "a different text of this id"), (4, None),
    ]
