"""Words, word n-grams and their 64-bit hashes, for one text at a time, in numpy.

All hashing works on whole arrays: a text costs a fixed number of numpy calls
however many words it has.  Equal word sequences always get equal hashes; two
different ones collide with a chance of about 2**-64.
"""

from __future__ import annotations

import numpy as np

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_powers_of: dict[int, np.ndarray] = {}


def _letters(keep) -> np.ndarray:
    """Per byte value: the lower-cased byte if `keep` accepts it, else 0 (a separator)."""
    table = np.zeros(256, np.uint8)
    for value in range(1, 256):
        lower = value + 32 if 65 <= value <= 90 else value
        if keep(lower):
            table[value] = lower
    return table


# Words of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC = _letters(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
# Words between ASCII white space.
SPACED = _letters(lambda b: b != 32 and not 9 <= b <= 13)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64, kept for the next text."""
    known = _powers_of.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, 4096), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 1 << 20:
            _powers_of[int(base)] = known
    return known[:n]


def mixed_bits(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """A position-independent hash of values[start:end] for every range."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    return mixed_bits((sums[ends] - sums[starts]) * _powers(inverse, len(values) + 1)[starts])


def words(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first byte, end byte) of every word of the text's UTF-8 form; null has none."""
    raw = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    kept = letters[raw]
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = kept != 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    return range_hashes(kept.astype(np.uint64), starts, ends, _BYTE_BASE), starts, ends


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive words (empty for fewer than n words)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    at = np.arange(count)
    return range_hashes(hashes, at, at + n, WORD_BASE)


def _sliding(values: np.ndarray, width: int, smaller_or_larger) -> np.ndarray:
    """Minimum or maximum of every `width` consecutive values, by doubling."""
    span = 1
    while span * 2 <= width:
        values = smaller_or_larger(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return smaller_or_larger(values[:-rest], values[rest:]) if rest else values


def winnowed(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the minimum of some window of `width` n-grams.

    Two texts that share `width` consecutive n-grams share a chosen position in
    them.  Equal minima are all chosen.  Fewer n-grams form one window.
    """
    if len(grams) <= width:
        return np.flatnonzero(grams == grams.min()) if len(grams) else np.zeros(0, np.int64)
    padded = np.zeros(len(grams) + width - 1, np.uint64)
    padded[width - 1 : len(grams)] = _sliding(grams, width, np.minimum)
    return np.flatnonzero(grams == _sliding(padded, width, np.maximum))
