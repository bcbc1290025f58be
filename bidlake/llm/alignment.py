"""Align the tokens of two tokenizers over the same text.

Both tokenizers cut the same bytes, so a text becomes two ascending lists of token
ends.  Where both lists have an end, the tokens before it form a group.  The common
ends are found by galloping: every end of the shorter list is looked for in the longer
one from the last place onwards, in steps that double, and then by binary search within
the last step.  The ranks found on the way also tell which tokens overlap: between the
ranks of a token's start and of its end lie the tokens of the other list that it shares
bytes with.

Over a corpus, the number of documents in which two tokens overlap tells which token of
the one vocabulary stands for a token of the other, as is needed to carry embeddings or
logits from one model to another.
"""

from __future__ import annotations

import functools
import json
import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.operators.joins import broadcast_if_small, join_splitting_hot_keys
from bidlake.plans.storage import WorkTables

# How byte-level tokenizers cut a text into words before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The word pattern needs a stack as deep as a run of white space is long.
_LONG_BLANK = re.compile(r"\s{10000}")
# Token pairs that are sent to every task; beyond that they are joined by shuffle.
BROADCAST_PAIRS = 3_000_000
HOT_LINKS = 5_000_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary in the JSON format of the `tokenizers` library."""

    def __init__(self, model: bytes):
        spec = json.loads(model)
        letters, added = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
        ranks = {
            bytes(letters[c] for c in token): number
            for token, number in spec["model"]["vocab"].items() if token not in added
        }
        self.token_bytes = [b""] * (max(spec["model"]["vocab"].values()) + 1)
        for token, number in ranks.items():
            self.token_bytes[number] = token
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        merged = [ranks[bytes(letters[c] for part in pair for c in part)] for pair in pairs]
        if merged != sorted(merged):
            raise ValueError("token numbers must follow the order of the merges")
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary must hold every single byte, so that it can write any text")
        self._model, self._slow = model, None
        self._fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if not _LONG_BLANK.search(text):
            return self._fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        if self._slow is None:
            from tokenizers import Tokenizer

            self._slow = Tokenizer.from_buffer(self._model)
            self._slow.encode_special_tokens = True
        return np.array(self._slow.encode(text, add_special_tokens=False).ids)


class PieceTokenizer:
    """A SentencePiece model, which sets a space before every text."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(self._model.vocab_size())
        self.token_bytes = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(number) else piece.replace("▁", " ").encode("utf-8")
            for number, piece in zip(numbers, self._model.id_to_piece(list(numbers)))
        ]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


@functools.lru_cache(maxsize=2)
def _tokenizers(byte_level: bytes, pieces: bytes):
    """Both tokenizers, with the length of their tokens and the tokens' numbers as text."""
    both = ByteLevelTokenizer(byte_level), PieceTokenizer(pieces)
    sizes = [np.array([len(token) for token in t.token_bytes]) for t in both]
    names = [
        np.array([[f"{i}{mark}" for i in range(len(t.token_bytes))] for mark in marks], dtype=object)
        for t, marks in zip(both, (",|", ",;"))
    ]
    return both, sizes, names


def _gallop(values: list, value: int, low: int) -> int:
    """The first place from `low` on that holds at least `value`; values[low] holds less, the last one more."""
    step = 1
    while low + step < len(values) and values[low + step] < value:
        low, step = low + step, step * 2
    return bisect_left(values, value, low + 1, min(low + step, len(values)))


def galloping_ranks(short: list[int], long: list[int]) -> list[int]:
    """For every value of `short`, how many of `long` are smaller.  Both ascend."""
    long, low = [*long, math.inf, math.inf], 0
    # Most ends lie at the last place found or the one after it.
    return [
        (low := low if long[low] >= value else low + 1 if long[low + 1] >= value else _gallop(long, value, low + 1))
        for value in short
    ]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(is_common_a, is_common_b, a, b) for the token ends of one text, cut in two ways.

    is_common marks the ends that both lists have; a[i] and b[i] are the places of two
    tokens that share bytes.
    """
    swapped = len(ends_a) > len(ends_b)
    short, long = (ends_b, ends_a) if swapped else (ends_a, ends_b)
    last = np.array(galloping_ranks(short.tolist(), long.tolist()), np.int64)
    in_short, in_long = long[last] == short, np.zeros(len(long), bool)
    in_long[last[in_short]] = True
    first = np.concatenate(([0], (last + in_short)[:-1]))
    counts = last - first + 1
    one = np.repeat(np.arange(len(short)), counts)
    other = np.arange(len(one)) - np.repeat(np.cumsum(counts) - counts - first, counts)
    return (in_long, in_short, other, one) if swapped else (in_short, in_long, one, other)


def _written(ids: list[np.ndarray], common: list[np.ndarray], names: list[np.ndarray]) -> str:
    """The groups as `a1,a2|b1;a3|b2,b3`."""
    group = [np.cumsum(c) - c for c in common]
    tokens = np.empty(len(ids[0]) + len(ids[1]), object)
    before_a = np.searchsorted(group[1], group[0])
    before_b = np.searchsorted(group[0], group[1], "right")
    for own, ends, text, before in zip(ids, common, names, (before_a, before_b)):
        tokens[np.arange(len(own)) + before] = text[ends.astype(np.int8), own]
    return "".join(tokens.tolist())[:-1]


_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def _aligned(text: str | None, byte_level: bytes, pieces: bytes) -> tuple:
    tokenizers, sizes, names = _tokenizers(byte_level, pieces)
    other = tokenizers[1].encode(text) if text else []
    if not text or b"".join([tokenizers[1].token_bytes[i] for i in other]) != b" " + text.encode("utf-8"):
        return 0, 0, 0, 0, "", [], []
    ids = [tokenizers[0].encode(" " + text), np.array(other)]
    common_a, common_b, a, b = overlaps(*(np.cumsum(s[own]) for s, own in zip(sizes, ids)))
    linked, times = np.unique(ids[0][a] << 32 | ids[1][b], return_counts=True)
    groups = _written(ids, [common_a, common_b], names)
    return len(ids[0]), len(ids[1]), int(common_a.sum()), len(a), groups, linked, times.astype(np.int32)


def align_tokens(documents: DataFrame, byte_level: str, pieces: str, digest: bool = False) -> DataFrame:
    """The token groups of every document, and how usual its token pairs are in the corpus.

    `documents` has doc_id and text; `byte_level` and `pieces` are paths of a byte-level
    BPE vocabulary (JSON) and of a SentencePiece model, read where this is called.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links (pairs of tokens that share
    bytes), n_best (links whose pair is in more documents than any other of its first
    token, ties included), count_sum (over all links, the documents that hold the pair
    linked) and groups, such as `a1,a2|b1;a3|b2,b3`.  With `digest` it is the SHA-256 of
    the groups instead, which keeps the stored tables small.

    Control tokens are never used: their names inside a text are ordinary text.  A text
    that is null or empty, or that the SentencePiece model can't give back byte by byte,
    has no tokens: zeros and ''.  Repeated rows are documents of their own.
    """
    with open(byte_level, "rb") as a, open(pieces, "rb") as b:
        models = a.read(), b.read()

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split(" ")[0] for c in _COLUMNS.split(", ")]
        for batch in batches:
            for at in range(0, len(batch), 500):
                few = batch.iloc[at : at + 500]
                found = pd.DataFrame([_aligned(t, *models) for t in few["text"]], columns=columns)
                yield pd.concat([few[["row", "doc_id"]].reset_index(drop=True), found], axis=1)

    work = WorkTables(documents.sparkSession, "token-alignment")
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    aligned = rows.mapInPandas(align, f"row long, doc_id long, {_COLUMNS}")
    if digest:
        aligned = aligned.withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
    aligned = work.store(aligned)

    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    counts = work.store(counts.withColumn("a", F.shiftright("pair", 32)))
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    usual = counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("is_best"))

    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    usual, is_small = broadcast_if_small(usual, BROADCAST_PAIRS)
    counted = links.join(usual, "pair") if is_small else join_splitting_hot_keys(
        links, usual.withColumn("weight", F.col("documents")), "pair", "weight", HOT_LINKS
    )
    sums = counted.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    none = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups",
    )
