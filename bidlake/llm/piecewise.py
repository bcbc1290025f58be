"""Fingerprints of whole documents by context-triggered piecewise hashing.

A rolling hash over the last 7 bytes decides where a text is cut, so the cuts move with
the content: after an edit they fall into step again, and only the pieces that were
touched, and the next one, change.  At block size b one place in b is a cut on average, and every cut of a
larger block size is one of all smaller sizes too.  A fingerprint holds a short hash of
every piece, at the smallest block size that gives at most 64 pieces and at the next two.
(Where a text repeats itself so much that this leaves it fewer than 16 pieces, a smaller
size is taken, and all that follows the 63rd cut is one piece.)

Two fingerprints are compared at the smallest block size that they share, by the edit
distance between their lists of pieces.  Texts whose sizes differ so much that they
share no block size have a likeness of 0.

A fingerprint reads like `8:hW0dzk...:k2Pq...:9aXw...`: the exponent of its smallest
block size, then the pieces of each size, two characters for each piece.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlake.llm.text import mixed_bits

WINDOW = 7
MOST_PIECES, FEWEST_PIECES = 64, 16
SIZES = 3
_LETTERS = string.ascii_letters + string.digits + "+/"
_PAIRS = [a + b for a in _LETTERS for b in _LETTERS]
# Odd factors, one for each place in the window.
_PLACES = np.random.default_rng(29).integers(1 << 30, 1 << 31, WINDOW, np.uint32) * np.uint32(2) + np.uint32(1)


def _rolling(raw: np.ndarray) -> np.ndarray:
    """Per byte a hash of it and the ones before it in the window."""
    out = raw * _PLACES[0]
    for back in range(1, min(WINDOW, len(raw))):
        out[back:] += raw[:-back] * _PLACES[back]
    return out


def text_fingerprint(text: str | None) -> str:
    """The fingerprint of one text; equal texts have equal ones, a null text that of ''."""
    raw = np.frombuffer((text or "").encode("utf-8"), np.uint8).astype(np.uint32)
    if not len(raw):
        return ":".join(["0"] + [""] * SIZES)
    rolling = _rolling(raw)
    # Block size 2**e cuts behind every byte whose hash is below 2**(32 - e).
    cuts, size = np.arange(len(raw) - 1), 0
    finer = []
    while len(cuts) >= MOST_PIECES:
        finer.append(cuts)
        cuts, size = cuts[rolling[cuts] < 1 << 31 - size], size + 1
    while finer and len(cuts) < FEWEST_PIECES:  # a text that repeats itself has all its cuts at a few sizes
        cuts, size = finer.pop(), size - 1
    sums = np.cumsum(rolling.astype(np.uint64) ** 2)
    parts = [str(size)]
    for level in range(size, size + SIZES):
        own = cuts[rolling[cuts] < 1 << 32 - level] if level else cuts
        # What follows the last allowed cut is one piece.
        ends = sums[np.append(own[: MOST_PIECES - 1], len(raw) - 1)]
        ends[1:] -= ends[:-1].copy()
        parts.append("".join([_PAIRS[piece] for piece in (mixed_bits(ends) >> np.uint64(52)).tolist()]))
    return ":".join(parts)


def edit_distance(a: list, b: list) -> int:
    """Fewest insertions, deletions and replacements between two lists.

    A column of the table of distances is two integers: where it rises and where it
    falls from one row to the next (Myers' bit-parallel method).
    """
    if not a:
        return len(b)
    places: dict = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    rises, falls, distance = every, 0, len(a)
    for item in b:
        equal = places.get(item, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | (every & ~(diagonal | rises)), rises & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = (up << 1 | 1) & every, down << 1 & every
        rises, falls = down | (every & ~(equal | falls | up)), up & (equal | falls)
    return distance


def _by_size(fingerprint: str) -> dict[int, list[str]]:
    """The pieces of a fingerprint at each of its block sizes."""
    first, *lists = fingerprint.split(":")
    return {size: [p[i : i + 2] for i in range(0, len(p), 2)] for size, p in enumerate(lists, int(first))}


def fingerprint_likeness(a: str | None, b: str | None) -> float:
    """Share of pieces in common, from 0 to 1, at the smallest block size that both have."""
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    left, right = _by_size(a), _by_size(b)
    size = max(min(left), min(right))
    if size not in left or size not in right:
        return 0.0
    return 1 - edit_distance(left[size], right[size]) / max(len(left[size]), len(right[size]), 1)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t) for t in texts], dtype=object)

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """The likeness of two fingerprint columns; 0 where one is null."""

    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_likeness(x, y) for x, y in zip(left, right)], dtype="float64")

    return of(a, b)
