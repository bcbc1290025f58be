"""Cut passages that other documents repeat.

Two searches find them.

Paragraphs that are nearly the same: each one of at least 25 words gets a MinHash
signature over its 5-word shingles, cut into 6 bands of 3 values.  That finds a pair
with a Jaccard similarity of 0.8 with a chance of 98.6 %.  Paragraphs that collide in a
band are compared exactly; those with a similarity of at least 0.8 are linked, and
linked paragraphs form clusters.  Equal paragraphs are one cluster from the start.
A line of at least 25 words is a paragraph.  So are consecutive lines that are short
enough to be wrapped text, up to an empty or a longer line.

Passages that are the same but fill no line of their own: winnowing picks anchor
words by content, at least one in every 13 places, and the 25 words from an anchor
are looked up in all other documents.  Every repeated passage of 50 words holds at
least two such runs.  Up to 12 words at either end of a passage may stay.

Of each cluster or run the document with the smallest doc_id keeps its copy.
Words are the lower-cased (A-Z) runs between white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.llm.linking import grouped, links_in_buckets
from bidlake.llm.text import SPACED, WORD_BASE, mixed_bits, ngrams, range_hashes, winnowed, words
from bidlake.operators.joins import join_splitting_hot_keys
from bidlake.plans.storage import WorkTables

SHINGLE_WORDS = 5
SIMILARITY = 0.8
LEAST_WORDS = 25
ANCHOR_PLACES = 13
# Lines of up to so many bytes count as wrapped, however many words they hold.
WRAPPED_BYTES = 120
BANDS, BAND_VALUES = 6, 3
BLOCK_ROWS = 1_024
BROADCAST_BUCKETS = 1_000_000
# The copies of a passage found more often than this are not gathered in one task.
HOT_COPIES = 100_000

_FACTORS = np.random.default_rng(17).integers(1, 1 << 63, BANDS * BAND_VALUES, np.uint64) | np.uint64(1)


def _frame(parts: list[tuple], columns: list[str]) -> pd.DataFrame:
    """Rows of all texts of a batch; each part is (doc_id, array, array, ...)."""
    sizes = [len(p[1]) for p in parts]
    values = [np.repeat(np.array([p[0] for p in parts], np.int64), sizes)] if parts else [np.zeros(0, np.int64)]
    for i in range(1, len(columns)):
        values.append(np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64))
    return pd.DataFrame(dict(zip(columns, values)))


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")


def _runs(documents: DataFrame) -> DataFrame:
    """(doc_id, start, stop, run): the anchored runs of 25 words, start and stop in bytes."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes, starts, ends = words(text, SPACED)
                if len(hashes) < LEAST_WORDS:
                    continue
                anchors = winnowed(ngrams(hashes, SHINGLE_WORDS), ANCHOR_PLACES)
                anchors = anchors[anchors <= len(hashes) - LEAST_WORDS]
                own = ngrams(hashes, LEAST_WORDS)[anchors].view(np.int64)
                parts.append((doc_id, starts[anchors], ends[anchors + LEAST_WORDS - 1], own))
            yield _frame(parts, ["doc_id", "start", "stop", "run"])

    return _texts(documents).mapInPandas(find, "doc_id long, start int, stop int, run long")


def _blocks(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, end byte, shingle hashes, bounds) of all paragraphs with enough words.

    Paragraph i has the shingles from bounds[i] to bounds[i + 1].
    """
    hashes, starts, ends = words(text, SPACED)
    raw = np.frombuffer(text.encode("utf-8"), np.uint8)
    breaks = np.flatnonzero(raw == 10)
    first = np.concatenate(([0], np.searchsorted(starts, breaks)))
    last = np.append(first[1:], len(starts))
    size, width = last - first, np.diff(breaks, prepend=-1, append=len(raw)) - 1
    wrapped = (size > 0) & ((size < LEAST_WORDS) | (width <= WRAPPED_BYTES))
    edges = np.flatnonzero(np.diff(wrapped, prepend=False, append=False))
    top, bottom = edges[::2], edges[1::2] - 1
    joined = top < bottom
    first, last = np.append(first, first[top[joined]]), np.append(last, last[bottom[joined]])
    long = last - first >= LEAST_WORDS
    first, last = first[long], last[long]
    counts = last - first - SHINGLE_WORDS + 1
    bounds = np.concatenate(([0], np.cumsum(counts)))
    at = np.repeat(first - bounds[:-1], counts) + np.arange(bounds[-1])
    shingles = ngrams(hashes, SHINGLE_WORDS)[at] if len(first) else np.zeros(0, np.uint64)
    return starts[first], ends[last - 1], shingles, bounds


def _content(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash of all shingles of a paragraph, in order: equal paragraphs share it."""
    return range_hashes(shingles, bounds[:-1], bounds[1:], WORD_BASE).view(np.int64)


def _bands(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(band, paragraph): one hash of the MinHash values of every band and paragraph."""
    least = np.minimum.reduceat(shingles * _FACTORS[:, None], bounds[:-1], axis=1).reshape(BANDS, BAND_VALUES, -1)
    key = np.arange(BANDS, dtype=np.uint64)[:, None]
    for value in range(BAND_VALUES):
        key = mixed_bits(key ^ least[:, value])
    return key.view(np.int64)


def _paragraphs(documents: DataFrame) -> DataFrame:
    """(doc_id, start, stop, node, band0, ...): every paragraph; equal ones share the node."""
    columns = ["doc_id", "start", "stop", "node", *(f"band{i}" for i in range(BANDS))]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                start, stop, shingles, bounds = _blocks(text)
                if len(start):
                    parts.append((doc_id, start, stop, _content(shingles, bounds), *_bands(shingles, bounds)))
            yield _frame(parts, columns)

    types = ["long", "int", "int", "long"] + ["long"] * BANDS
    return _texts(documents).mapInPandas(find, ", ".join(f"{c} {t}" for c, t in zip(columns, types)))


def _shingles(documents: DataFrame) -> DataFrame:
    """(node, shingles): the shingle hashes of every paragraph."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {}
            for text in batch["text"]:
                _, _, shingles, bounds = _blocks(text)
                short = shingles.astype(np.uint32).view(np.int32)
                if len(short):
                    rows.update(zip(_content(shingles, bounds).tolist(), np.split(short, bounds[1:-1])))
            yield pd.DataFrame({
                "node": pd.Series(list(rows), dtype="int64"), "shingles": pd.Series(list(rows.values()), dtype=object)
            })

    return _texts(documents).mapInPandas(find, "node long, shingles array<int>")


def _similar(rows: pd.DataFrame, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs in each bucket whose shingle sets have the wanted Jaccard similarity."""
    sets = [np.unique(s) for s in rows["shingles"]]
    for a, b in zip(bounds[:-1], bounds[1:]):
        sizes = np.array([len(s) for s in sets[a:b]])
        known, at = np.unique(np.concatenate(sets[a:b]), return_inverse=True)
        holds = np.zeros((b - a, len(known)), np.float32)
        holds[np.repeat(np.arange(b - a), sizes), at] = 1
        common = holds @ holds.T
        left, right = np.nonzero(np.triu(common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-3, 1))
        yield a + left, a + right


def _clusters(paragraphs: DataFrame, documents: DataFrame, work: WorkTables) -> DataFrame:
    """(node, group_id) for paragraphs that are similar to a different one."""
    keys = paragraphs.select("node", F.explode(F.array(*(f"band{i}" for i in range(BANDS)))).alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = work.store(shared.select("bucket"))
    small = shared.count() <= BROADCAST_BUCKETS
    members = work.store(keys.join(F.broadcast(shared) if small else shared, "bucket").distinct())
    # Similar paragraphs meet in most bands: of buckets with the same members one is enough.
    alike = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sum")
    )
    chosen = alike.groupBy("n", "sum").agg(F.min("bucket").alias("bucket")).select("bucket")
    compared = work.store(members.join(chosen, "bucket"))
    work.remove(members)
    work.remove(shared)
    texts = _shingles(documents).join(compared.select("node").distinct(), "node").dropDuplicates(["node"])
    links = links_in_buckets(compared.join(texts, "node"), _similar, BLOCK_ROWS)
    work.remove(compared)
    return grouped(links)


def _repeated_runs(documents: DataFrame, work: WorkTables) -> DataFrame:
    """(doc_id, start, stop, kept_in): runs of words that fill no line of their own."""
    runs = work.store(_runs(documents))
    common = runs.groupBy("run").agg(
        F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("copies")
    )
    common = common.where("kept_in < last").drop("last")
    found = join_splitting_hot_keys(runs, common, "run", "copies", HOT_COPIES)
    found = work.store(found.select("doc_id", "start", "stop", "kept_in"))
    work.remove(runs)
    return found


def _similar_paragraphs(documents: DataFrame, work: WorkTables) -> DataFrame:
    """(doc_id, start, stop, kept_in): paragraphs that are equal or nearly so."""
    paragraphs = work.store(_paragraphs(documents))
    # Equal paragraphs are counted first, so a cluster has one row for each different text.
    texts = paragraphs.groupBy("node").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("copies")
    ).join(_clusters(paragraphs, documents, work), "node", "left")
    # A text that resembles no other is a cluster of its own copies.
    texts = texts.where("group_id IS NOT NULL OR first < last").withColumn("group_id", F.coalesce("group_id", "node"))
    texts = work.store(texts)
    kept = texts.groupBy("group_id").agg(
        F.min("first").alias("kept_in"), F.max("last").alias("until"), F.count(F.lit(1)).alias("texts")
    )
    kept = kept.where("kept_in < until").drop("until")
    owners = join_splitting_hot_keys(texts, kept, "group_id", "texts", HOT_COPIES).select("node", "kept_in", "copies")
    found = join_splitting_hot_keys(paragraphs, owners, "node", "copies", HOT_COPIES)
    found = work.store(found.select("doc_id", "start", "stop", "kept_in"))
    work.remove(paragraphs)
    work.remove(texts)
    return found


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, start, stop, kept_in): text that another document has as well.

    start and stop are bytes of the UTF-8 text; spans may overlap.  kept_in is the
    document that keeps its copy, so rows with kept_in = doc_id show what was
    copied, all others what is to be cut.  Null texts, texts below 25 words and
    repeats within one document give no rows; nor do rows without a doc_id.

    The searches run one after the other, and each stores only what it finds.
    """
    work = WorkTables(documents.sparkSession, "passages")
    return _repeated_runs(documents, work).unionByName(_similar_paragraphs(documents, work))


def repeats_by_document(documents: DataFrame) -> DataFrame:
    """Per document that shares a passage: doc_id, cut (spans to remove) and shared_with.

    shared_with lists the documents that keep the copies, itself included if it
    keeps one.
    """
    spans = repeated_passages(documents)
    cut = F.when(F.col("kept_in") != F.col("doc_id"), F.struct("start", "stop"))
    return spans.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(cut)).alias("cut"), F.array_sort(F.collect_set("kept_in")).alias("shared_with")
    )


def _without(text: str | None, spans) -> str | None:
    if text is None or spans is None or not len(spans):
        return text
    raw, kept, at = text.encode("utf-8"), [], 0
    for span in spans:
        if span["start"] > at:
            kept.append(raw[at : span["start"]])
        at = max(at, span["stop"])
    return b"".join([*kept, raw[at:]]).decode("utf-8")


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from their texts, all columns kept.

    n_chars, where present, is counted anew for texts that changed.  A document that
    only repeats others stays with what is left of its text, which may be ''.
    """

    @F.pandas_udf("string")
    def trimmed(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) for t, s in zip(texts, spans)], dtype=object)

    cuts = repeats_by_document(documents).where(F.size("cut") > 0).select("doc_id", "cut")
    # Whole rows travel as one column, so no name of theirs can clash.
    columns = documents.columns
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    rows = rows.join(cuts, F.col("row.doc_id") == F.col("doc_id"), "left")
    rows = rows.withColumn("left", F.when(F.col("cut").isNotNull(), trimmed("row.text", "cut")))
    changed = {"text": F.col("left")}
    if "n_chars" in columns:
        changed["n_chars"] = F.length("left").cast(documents.schema["n_chars"].dataType)
    return rows.select(*[
        F.when(F.col("cut").isNotNull(), changed[c]).otherwise(F.col(f"row.`{c}`")).alias(c) if c in changed
        else F.col(f"row.`{c}`").alias(c)
        for c in columns
    ])
