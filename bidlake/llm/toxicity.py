"""Toxicity of whole texts by a factorization machine over hashed terms.

The terms of a text are its distinct words and the first 4, 5 and 6 letters of
longer ones, which stand for word stems.  They are hashed into a fixed number of
buckets.  A factorization machine scores a text by a weight for each bucket plus
an interaction for each two buckets, the product of their factors, so an insult
next to the mention of a group can weigh more than both alone.

The machine sees every bucket that depends on the label, by a test of independence over
all labelled texts.  Some terms tell only beside others: a group is mentioned as often
in clean texts as in toxic ones, but not next to an insult.  So the test is made again
among the texts that hold a warning, a term much more usual in toxic texts, and what
depends on the label there is seen as well.  The machine is then fitted to a bounded
sample of the labelled texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
STEM_LETTERS = (4, 5, 6)
# Least G statistic (one degree of freedom) of a bucket that the machine sees.
LEAST_EVIDENCE = 15.0
# A telling term is a warning if toxic texts hold it so many times as often as clean ones.
WARNING = 2.0
# Most labelled texts that the machine is fitted to.
SAMPLE_ROWS = 20_000
FACTORS = 4
# Each step learns from so many texts.
STEPS = 400
STEP_TEXTS = 500
RATE = 0.05
BROADCAST_LABELS = 5_000_000
# Longer pieces of text, which hardly come again, are not remembered.
LONGEST_KNOWN = 40

_WORD = re.compile(r"[^\W\d_]+")


def _buckets(word: str) -> list[int]:
    stems = [zlib.crc32((word[:n] + "*").encode()) % BUCKETS for n in STEM_LETTERS if len(word) > n]
    return [zlib.crc32(word.encode()) % BUCKETS, *stems]


class _Terms(dict):
    """The places that `position` (bucket -> place, or -1) keeps for the terms of a text.

    No word holds a space, full stop or comma, so the places are looked up for each piece
    of text between those, and words are only searched for in pieces that are new.
    """

    def __init__(self, position: np.ndarray) -> None:
        self.position = position.tolist()

    def __missing__(self, piece: str) -> tuple[int, ...]:
        position = self.position
        kept = tuple([p for word in _WORD.findall(piece) for b in _buckets(word) if (p := position[b]) >= 0])
        if len(piece) <= LONGEST_KNOWN:
            self[piece] = kept
        return kept

    def of(self, text: str | None) -> np.ndarray:
        if len(self) > 1_000_000:
            self.clear()
        pieces = set((text or "").lower().replace(".", " ").replace(",", " ").split())
        found = set().union(*map(self.__getitem__, pieces))
        return np.fromiter(found, np.int64, len(found))


@dataclass
class FactorizationMachine:
    """position: place of each bucket in weights and factors, or -1."""

    position: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        """Chance that a text with these terms is toxic."""
        own = self.factors[terms]
        pairs = 0.5 * ((own.sum(axis=0) ** 2).sum() - (own**2).sum())
        return float(_sigmoid(self.bias + self.weights[terms].sum() + pairs))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class _Part:
    """Some texts, with one line per (text, term); `order` and `at_term` regroup the lines by term."""

    labels: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    order: np.ndarray
    used: np.ndarray
    at_term: np.ndarray

    @classmethod
    def of(cls, examples: list[tuple[int, np.ndarray]]) -> _Part:
        terms = np.concatenate([t for _, t in examples])
        order = np.argsort(terms, kind="stable").astype(np.int32)
        used, at_term = np.unique(terms[order], return_index=True)
        return cls(np.array([y for y, _ in examples], float), terms, np.array([len(t) for _, t in examples]),
                   order, used, at_term)

    def slopes(self, bias: float, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Slopes of the summed log loss: of the bias, and of the weights of the used terms."""
        at_text, own = np.cumsum(self.lengths) - self.lengths, weights[self.terms]
        sums = np.add.reduceat(own, at_text)
        squares = np.add.reduceat((own[:, 1:] ** 2).sum(axis=1), at_text)
        error = _sigmoid(bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)) - self.labels
        sums[:, 0] = 1
        own[:, 0] = 0
        slope = (np.repeat(sums, self.lengths, axis=0) - own) * np.repeat(error, self.lengths)[:, None]
        return error.sum(), np.add.reduceat(slope[self.order], self.at_term)


def fit(examples: list[tuple[int, np.ndarray]], position: np.ndarray, size: int) -> FactorizationMachine:
    """Minimise the regularised log loss over (label, terms) examples, in random order, with Adam."""
    rate = np.clip(np.mean([y for y, _ in examples]) if examples else 0.0, 1e-3, 1 - 1e-3)
    bias, weights = float(np.log(rate / (1 - rate))), np.zeros((size, FACTORS + 1))
    told = [(y, t) for y, t in examples if len(t)]
    if not told:
        return FactorizationMachine(position, bias, weights[:, 0], weights[:, 1:])
    parts = [_Part.of(told[at : at + STEP_TEXTS]) for at in range(0, len(told), STEP_TEXTS)]
    used = np.unique(np.concatenate([p.used for p in parts]))
    # Texts without a telling term only hold the bias down.
    untold, untold_toxic = len(examples) - len(told), sum(y for y, t in examples if not len(t))
    weights[used, 1:] = np.random.default_rng(7).normal(0, 0.05, (len(used), FACTORS))
    moments, bias_moments = np.zeros((2, *weights.shape)), np.zeros(2)
    texts = len(examples) / len(parts)
    for step in range(1, STEPS + 1):
        part, rate = parts[step % len(parts)], RATE * (1 - (step - 1) / STEPS)
        error, slope = part.slopes(bias, weights)
        gradient = 1e-4 * weights
        gradient[part.used] += slope / texts
        error += (untold * _sigmoid(bias) - untold_toxic) / len(parts)
        weights -= _adam(moments, gradient, step, rate)
        bias -= float(_adam(bias_moments, error / texts, step, rate))
    return FactorizationMachine(position, bias, weights[:, 0], weights[:, 1:])


def _adam(moments: np.ndarray, gradient, step: int, rate: float):
    """The next step down, from running means of the gradient and its square."""
    moments[0] = 0.9 * moments[0] + 0.1 * gradient
    moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
    return rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)


def _evidence(labelled: DataFrame, warnings: np.ndarray | None = None) -> DataFrame:
    """(bucket, evidence, lean) of the buckets whose presence depends on the label.

    evidence is the G statistic, lean how many times as often toxic texts hold the bucket.
    With `warnings` (a flag per bucket) only texts that hold one of those are counted.
    """

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros((2, BUCKETS), np.int64), np.zeros(2, np.int64)
        terms = _Terms(np.arange(BUCKETS))
        for part in parts:
            for label, text in zip(part["toxic"], part["text"]):
                own = terms.of(text)
                if warnings is None or warnings[own].any():
                    seen[label, own] += 1
                    rows[label] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({
            "bucket": np.append(used, -1), "clean": np.append(seen[0, used], rows[0]),
            "toxic": np.append(seen[1, used], rows[1]),
        })

    counts = labelled.mapInPandas(count, "bucket int, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    ).checkpoint(eager=True)
    total = counts.where("bucket = -1").first()
    all_clean, all_toxic = (total["clean"], total["toxic"]) if total else (0, 0)
    # Without texts of both labels nothing depends on them.
    rows = F.lit(max(all_clean + all_toxic, 1))

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    present = F.col("clean") + F.col("toxic")
    evidence = 2 * sum(
        part(seen, present * of / rows) + part(of - seen, (rows - present) * of / rows)
        for seen, of in ((F.col("clean"), F.lit(all_clean)), (F.col("toxic"), F.lit(all_toxic)))
    )
    lean = (F.col("toxic") / max(all_toxic, 1)) / ((F.col("clean") + 0.5) / max(all_clean, 1))
    return counts.where("bucket >= 0").select("bucket", evidence.alias("evidence"), lean.alias("lean")).where(
        F.col("evidence") >= LEAST_EVIDENCE
    )


def _telling_buckets(labelled: DataFrame) -> np.ndarray:
    """Buckets that depend on the label, alone or beside a warning."""
    alone = _evidence(labelled).toPandas()  # at most BUCKETS rows
    warnings = np.zeros(BUCKETS, bool)
    warnings[alone["bucket"][alone["lean"] >= WARNING]] = True
    beside = _evidence(labelled, warnings).toPandas() if warnings.any() else alone
    return np.union1d(alone["bucket"], beside["bucket"]).astype(np.int64)


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Learn from the labelled documents: labels has doc_id and toxic (0, 1 or null).

    Terms are counted over every labelled text; the machine itself is fitted to
    at most `sample_rows` of them, chosen by a hash of doc_id.  Without labels of
    both kinds every text gets the same score.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    small = labels.count() <= BROADCAST_LABELS
    texts = documents.select("doc_id", "text")
    kept = _telling_buckets(texts.join(F.broadcast(labels) if small else labels, "doc_id").select("toxic", "text"))
    position = np.full(BUCKETS, -1, np.int64)
    position[kept] = np.arange(len(kept))

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        kept = _Terms(position)
        return pd.Series([np.sort(kept.of(t)).astype(np.int32).tobytes() for t in texts], dtype=object)

    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", terms("text").alias("terms"))
    # Rows that share a doc_id count as one example, which keeps the sample bounded.
    rows = rows.groupBy("doc_id", "toxic").agg(F.min("terms").alias("terms")).orderBy(F.xxhash64("doc_id"), "doc_id")
    examples = [(r["toxic"], np.frombuffer(r["terms"], np.int32)) for r in rows.toLocalIterator()]
    return fit(examples, position, len(kept))


def toxicity(text: Column, machine: FactorizationMachine) -> Column:
    """Chance between 0 and 1 that a text is toxic; null and empty texts get the base rate."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        terms = _Terms(machine.position)
        return pd.Series([machine.score(terms.of(t)) for t in texts], dtype="float64")

    return score(text)


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents scored below the threshold, with all their columns."""
    return documents.where(toxicity(documents["text"], train(documents, labels)) < threshold)
