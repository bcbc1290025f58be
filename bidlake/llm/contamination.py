"""Find benchmark passages inside training documents by winnowing.

Words are lower-cased (A-Z) runs of letters, digits and non-ASCII characters.
A benchmark item is a set of windows of 13 consecutive words; an item of fewer
words, but not none, is one window.  A document word is hit when it lies in an
occurrence of any window.

Every text keeps the minimum hash of each run of nine 5-word n-grams as its
fingerprints, so a shared 13-word span always leaves a shared fingerprint.
Documents whose fingerprints meet the benchmark's are then compared window by
window.  Windows of short items carry no such guarantee and are looked up by
their own length.

The benchmark is joined on the map side, in blocks of bounded size, so the
documents are read once, stay where they are, and no shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.llm.text import ALPHANUMERIC, ngrams, winnowed, words

WINDOW_WORDS = 13
GRAM_WORDS = 5
# Characters of benchmark text that one task holds at a time.
BLOCK_CHARS = 50_000_000

_FOUND = "n_words long, hit array<int>, items array<string>"


def _fingerprints(word_hashes: np.ndarray) -> np.ndarray:
    grams = ngrams(word_hashes, GRAM_WORDS)
    return grams[winnowed(grams, WINDOW_WORDS - GRAM_WORDS + 1)]


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """For each value, whether the ordered array holds it."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _index(items: list[tuple[str | None, str]]) -> dict:
    """Fingerprints of long items, and by window length the window hashes with their items."""
    prints, windows = [], {}
    for name, text in items:
        hashes = words(text, ALPHANUMERIC)[0]
        if not len(hashes):
            continue
        length = min(WINDOW_WORDS, len(hashes))
        if length == WINDOW_WORDS:
            prints.append(_fingerprints(hashes))
        own = np.unique(ngrams(hashes, length))
        windows.setdefault(length, []).append((own, np.full(len(own), name, object)))
    by_length = {}
    for length, parts in windows.items():
        hashes, names = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        by_length[length] = (hashes[order], names[order])
    return {"prints": np.unique(np.concatenate(prints)) if prints else np.zeros(0, np.uint64), "windows": by_length}


def _search(text: str | None, index: dict) -> tuple[int, np.ndarray, list[str]]:
    hashes = words(text, ALPHANUMERIC)[0]
    hit, found = np.zeros(len(hashes) + 1, np.int64), set()
    for length, (known, names) in index["windows"].items():
        if length == WINDOW_WORDS and not _member(_fingerprints(hashes), index["prints"]).any():
            continue
        own = ngrams(hashes, length)
        starts = np.flatnonzero(_member(own, known))
        np.add.at(hit, starts, 1)
        np.add.at(hit, starts + length, -1)
        for value in np.unique(own[starts]):
            found.update(names[np.searchsorted(known, value) : np.searchsorted(known, value, "right")])
    found.discard(None)
    return len(hashes), np.flatnonzero(np.cumsum(hit[:-1]) > 0), sorted(found)


def _searcher(index: Broadcast):
    @F.pandas_udf(_FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_search(t, index.value) for t in texts], columns=["n_words", "hit", "items"])

    return search


def contamination(text: Column, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Column:
    """struct(n_words long, n_hit long, items array<string>) for a text column.

    `items` lists the item_ids with an occurring window, as sorted text, each
    once.  `benchmark` has item_id and text; rows without text have no windows,
    rows without an id mark words as hit but are not listed, and rows that share
    an id are one item.  A null or wordless text has zero words and no hits.

    The benchmark is dealt into blocks of about `block_chars` characters by a
    hash of its text; each is held by the tasks in turn.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull()).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        parts.append(_searcher(spark.sparkContext.broadcast(_index([tuple(r) for r in rows])))(text))
    found = F.array(*parts)
    return F.struct(
        F.element_at(found, 1)["n_words"].alias("n_words"),
        F.size(F.array_distinct(F.flatten(found["hit"]))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(found["items"]))).alias("items"),
    )


def is_contaminated(found: Column) -> Column:
    """At least one word in twenty is hit."""
    return (found["n_hit"] > 0) & (found["n_hit"] * 20 >= found["n_words"])


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, item_ids (sorted text) and contaminated.

    Every document row gives one row, repeated rows included.
    """
    rows = documents.select("doc_id", contamination(F.col("text"), benchmark).alias("found"))
    return rows.select(
        "doc_id", "found.n_words", "found.n_hit", F.col("found.items").alias("item_ids"),
        is_contaminated(F.col("found")).alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return documents.where(~is_contaminated(contamination(documents["text"], benchmark)))
