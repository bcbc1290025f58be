"""Near-duplicate documents by SimHash, with pigeonring filtering of candidates.

A fingerprint has 64 bits: bit i is set when more than half of the text's
3-word shingles (repeats included) have it set in their XXH64 hash.  Texts whose
fingerprints differ in at most 3 bits are linked, and linked texts form groups.

Candidates come from the pigeonring principle.  The bits lie on a ring of m
segments.  If two fingerprints differ in at most d bits in all, there is a
segment from which every run of l segments differs in at most l * d / m bits.
With 7 segments and d = 3 the first two segments of such a run are equal and the
next two differ in at most one bit, so one of these is equal as well.  Three equal
segments (27 or 28 bits) therefore make a bucket; longer runs are checked against
their budgets before the full distance.

Equal fingerprints are one node, so thousands of copies cost one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.llm.linking import grouped, links_in_buckets
from bidlake.plans.storage import WorkTables

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 7
BLOCK_ROWS = 8_192
# Bit sums of this many shingles are taken at a time.
_CHUNK = 65_536


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of one text; 0 for a null or wordless one."""
    parts = (text or "").encode("utf-8").lower().split()
    if not parts:
        return 0
    joined, size = b" ".join(parts), min(shingle_words, len(parts))
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.concatenate(([0], ends[:-1]))[: len(parts) - size + 1].tolist()
    stops = (ends[size - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = np.ascontiguousarray(hashes[at : at + _CHUNK]).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _segment_masks(segments: int) -> list[int]:
    bounds = [round(i * 64 / segments) for i in range(segments + 1)]
    return [((1 << (b - a)) - 1) << a for a, b in zip(bounds, bounds[1:])]


def _bucket_masks(segments: int, max_bits: int) -> list[tuple[int, int]]:
    """(first segment, bits) of every bucket key: bits that are equal in some chain.

    A chain starts with segments that have no budget.  The ones after them share a
    budget of one bit, so leaving out each of these in turn finds the equal rest.
    """
    masks, lengths = _segment_masks(segments), range(1, segments + 1)
    equal = max(l for l in lengths if l * max_bits < segments)
    one_apart = max(l for l in lengths if l * max_bits < 2 * segments)
    keys = []
    for start in range(segments):
        chain = [masks[(start + i) % segments] for i in range(one_apart)]
        keys += [(start, sum(chain) - left_out) for left_out in chain[equal:] or [0]]
    return keys


def _in_chain(differing: np.ndarray, start: np.ndarray, masks: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether every run of segments from `start` keeps within its share of the budget."""
    inside, so_far = np.ones(len(differing), bool), np.zeros(len(differing), np.int64)
    for length in range(1, len(masks) + 1):
        mask = masks[(start + length - 1) % len(masks)]
        so_far += np.bitwise_count(differing & mask)
        inside &= so_far * len(masks) <= length * max_bits
    return inside


def _comparison(masks: list[int], max_bits: int):
    masks = np.array(masks, np.uint64)

    def close(bits, start, left, right):
        differing = bits[left] ^ bits[right]
        within = _in_chain(differing, start[left], masks, max_bits)
        return left[within], right[within]

    def compare(rows: pd.DataFrame, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bits = rows["fingerprint"].to_numpy().view(np.uint64)
        start = rows["segment"].to_numpy()
        sizes = np.diff(bounds)
        # Small buckets: all of them at once, row i against row i + distance.
        end = np.repeat(bounds[1:], sizes)
        left = np.flatnonzero(np.repeat(sizes <= 64, sizes))
        for distance in range(1, 64):
            left = left[left + distance < end[left]]
            if not len(left):
                break
            yield close(bits, start, left, left + distance)
        # Large buckets: a few rows at a time against the rest of theirs.
        for a, b in zip(bounds[:-1][sizes > 64], bounds[1:][sizes > 64]):
            step = max(1, 1_000_000 // (b - a))
            for at in range(a, b, step):
                few = bits[at : min(at + step, b), None] ^ bits[None, at:b]
                x, y = np.nonzero(np.bitwise_count(few) <= max_bits)
                yield close(bits, start, at + x, at + y)

    return compare


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
    segments: int = SEGMENTS, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(doc_id, fingerprint long, component_id): one row per document row.

    component_id is the smallest doc_id reachable over links of at most
    `max_bits` differing bits; a document without links is its own component.
    Null and wordless texts have fingerprint 0 and link like any other.  A row without a
    doc_id has the component of the documents with its fingerprint, or NULL if there is none.
    `segments` must exceed `max_bits`.
    """
    own = documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
    own = own.checkpoint(eager=True)
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint(eager=True)
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    keys = [
        F.struct(
            F.lit(start).alias("segment"),
            F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(bits)))).alias("bucket"),
        )
        for i, (start, bits) in enumerate(_bucket_masks(segments, max_bits))
    ]
    members = distinct.where("node IS NOT NULL").select("node", "fingerprint", F.explode(F.array(*keys)).alias("s")).select(
        "node", "fingerprint", "s.segment", "s.bucket"
    )
    links = links_in_buckets(members, _comparison(_segment_masks(segments), max_bits), block_rows)
    groups = grouped(links)
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("group_id", "node").alias("component_id")
    )
    return own.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates of an earlier one, with all their columns.

    The document with the smallest doc_id of each group stays.  Rows that share a doc_id
    are one document, which goes if one of its texts repeats an earlier document; else
    the row with the smallest text stays.  Rows without a doc_id come last: they go if
    any document has their fingerprint, and of those with the same one a single row stays.
    """
    found = near_duplicates(documents, shingle_words, max_bits)
    ids = found.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("goes"), F.count(F.lit(1)).alias("rows")
    ).where("goes OR rows > 1")
    ids = WorkTables(documents.sparkSession, "groups").store(ids.select(F.col("doc_id").alias("id"), "goes"))
    own = documents["doc_id"]
    single = documents.where(own.isNotNull()).join(ids, own == ids["id"], "left_anti")

    # Whole rows travel as one column, so no name of theirs can clash.
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    smallest = F.min_by("row", F.coalesce("row.text", F.lit(""))).alias("row")
    repeated = documents.join(ids.where("NOT goes"), own == ids["id"], "left_semi").select(row).groupBy("row.doc_id").agg(smallest)
    known = found.where("doc_id IS NOT NULL").select("fingerprint").distinct()
    nameless = documents.where(own.isNull()).select(row).withColumn("fingerprint", fingerprint(F.col("row.text"), shingle_words))
    nameless = nameless.join(known, "fingerprint", "left_anti").groupBy("fingerprint").agg(smallest)
    return single.unionByName(repeated.select("row.*")).unionByName(nameless.select("row.*"))
