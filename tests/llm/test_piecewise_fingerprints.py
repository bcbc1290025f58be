"""Document fingerprints: edit distance against the plain table, and likeness after edits."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidlake.llm.piecewise import edit_distance, fingerprint, fingerprint_likeness, likeness, text_fingerprint


@given(st.lists(st.sampled_from("abc"), max_size=70), st.lists(st.sampled_from("abc"), max_size=70))
def test_edit_distance_matches_the_table_of_distances(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    assert edit_distance(a, b) == row[-1]


def words(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choices("abcdefghijklmnop", k=rnd.randrange(2, 9))) for _ in range(n)]


def test_likeness_follows_the_share_of_text_that_stays():
    for n in (100, 1_000, 20_000):
        text, other = words(1, n), words(2, n)
        own = text_fingerprint(" ".join(text))
        assert fingerprint_likeness(own, text_fingerprint(" ".join(text))) == 1
        assert fingerprint_likeness(own, text_fingerprint(" ".join(other))) < 0.15
        one_word = text[: n // 2] + ["changed"] + text[n // 2 :]
        assert fingerprint_likeness(own, text_fingerprint(" ".join(one_word))) > 0.9
        for half in (text[: n // 2] + other[n // 2 :], other[: n // 2] + text[n // 2 :]):
            assert 0.3 < fingerprint_likeness(own, text_fingerprint(" ".join(half))) < 0.7


def test_odd_texts():
    texts = ["", None, " ", "a", "ab", "a" * 100_000, "ab" * 50_000, "\n" * 3, "你好" * 9, "line of text\n" * 4_000]
    prints = [text_fingerprint(t) for t in texts]
    assert prints[0] == prints[1] and len(set(prints)) == len(texts) - 1
    for p in prints:
        assert fingerprint_likeness(p, p) == 1 and fingerprint_likeness(p, None) == 0
        assert all(0 <= fingerprint_likeness(p, q) <= 1 and fingerprint_likeness(p, q) == fingerprint_likeness(q, p) for q in prints)


def test_columns(documents):
    rows = documents(["one text", None, "one text", ""]).select("doc_id", fingerprint(F.col("text")).alias("f"))
    got = {r["doc_id"]: r["f"] for r in rows.collect()}
    assert got[0] == got[2] == text_fingerprint("one text") and got[1] == got[3] == text_fingerprint("")
    assert [r[0] for r in rows.select(likeness(F.col("f"), F.lit(got[0]))).collect()] == [1, 0, 1, 0]
