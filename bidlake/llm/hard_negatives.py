"""Mine hard negatives for contrastive training, by slot-decomposed selection.

An anchor has a few positives: its highest scoring rows of the same label.  A hard
negative for one of them is a row of another label that scores nearly as high: between
a lower and an upper share of the positive's own score.  The windows of an anchor's
positives overlap, so they are not searched one by one.  Their upper limits cut the
scores into disjoint slots.  Every task keeps the best k rows of each slot, tasks are
merged slot by slot, and a window takes the best k of all slots from its own limit
downwards.  No anchor ever has more than slots * k rows per task.

The score is the inner product of the vectors after scaling and rounding down, so it
is an integer and the same on every machine.  All anchors meet all rows, in blocks: a
block of anchors and a part of the rows are in memory together, never more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlake.plans.storage import WorkTables

SCALE = 256
# Shares of a positive's score, in percent, between which a negative is hard.
LOWEST, HIGHEST = 50, 95
ANCHOR_ROWS = 20_000
PART_ROWS = 100_000
LEAST_PARTS = 24
# Scores that a task holds at a time.
SCORES = 4_000_000


def _usable(vectors: DataFrame) -> DataFrame:
    """One row for each vec_id that has a label and a vector of finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    best = F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding"))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(best.alias("row")).select("vec_id", "row.*")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The scaled vectors as rows; shorter ones end in zeros."""
    sizes = vectors.map(len).to_numpy(np.int64)
    out = np.zeros((len(vectors), width))
    if sizes.sum():
        out[np.arange(width) < sizes[:, None]] = np.concatenate(vectors.to_numpy())
    return np.floor(SCALE * out)


def _best(scores: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k largest wanted scores of every row; ties go to the earlier column."""
    left, rows, found = np.where(wanted & np.isfinite(scores), scores, -np.inf), np.arange(len(scores)), []
    for _ in range(k):
        at = left.argmax(axis=1)
        there = left[rows, at] > -np.inf
        if not there.any():
            break
        found.append((rows[there], at[there]))
        left[rows[there], at[there]] = -np.inf
    row, column = zip(*found) if found else ([np.zeros(0, int)], [np.zeros(0, int)])
    return np.concatenate(row), np.concatenate(column)


def _scored(anchors: DataFrame, vectors: DataFrame, n_anchors: int, n_vectors: int, choose) -> DataFrame:
    """(anchor_id, slot, vec_id, score) of what `choose` takes from every block.

    `choose(scores, anchors, rows)` yields (slot, row numbers, column numbers).
    """
    blocks, parts = max(1, -(-n_anchors // ANCHOR_ROWS)), max(LEAST_PARTS, -(-n_vectors // PART_ROWS))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("block", dealt(blocks)).select("*", every(parts).alias("part"))
    right = vectors.withColumn("part", dealt(parts)).select("*", every(blocks).alias("block"))

    def compare(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(rows):
            rows = rows.sort_values("vec_id", ignore_index=True)
            width = max(asking["embedding"].map(len).max(), rows["embedding"].map(len).max())
            known, ids = _matrix(rows["embedding"], width).T, rows["vec_id"].to_numpy()
            step = max(1, SCORES // len(rows))
            for at in range(0, len(asking), step):
                few = asking.iloc[at : at + step]
                with np.errstate(over="ignore", invalid="ignore"):
                    scores = _matrix(few["embedding"], width) @ known
                for slot, row, column in choose(scores, few, rows):
                    out.append(pd.DataFrame({
                        "anchor_id": few["vec_id"].to_numpy()[row], "slot": slot, "vec_id": ids[column],
                        "score": scores[row, column].astype(np.int64),
                    }))
        return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "slot": [], "vec_id": [], "score": []})

    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(
        compare, "anchor_id long, slot int, vec_id long, score long"
    )


def _first(rows: DataFrame, by: list[str], k: int) -> DataFrame:
    """The k best rows of each group, with their rank from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, k: int = 3) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have vec_id, label and embedding (an array of numbers).  The positives
    of an anchor are its first `positives` other rows of its label.  For each of them the
    first k rows of other labels come back whose score lies between LOWEST and HIGHEST
    percent of the positive's, limits included.  Higher scores come first, ties go to the
    smaller vec_id.  A positive without such rows, or with a negative score, has none.

    Rows take no part if vec_id, label or vector is null or a component is null or not
    finite.  Of rows with the same vec_id the one with the smallest label, then the
    smallest vector, counts.  Shorter vectors count as if they ended in zeros.  Scores are
    exact below 2**53; a score that is no finite number is left out.
    """
    work = WorkTables(vectors.sparkSession, "hard-negatives")
    known, asking = work.store(_usable(vectors)), work.store(_usable(anchors))
    sizes = asking.count(), known.count()

    def alike(scores, few, rows):
        own = few["label"].to_numpy()[:, None] == rows["label"].to_numpy()
        yield 0, *_best(scores, own & (few["vec_id"].to_numpy()[:, None] != rows["vec_id"].to_numpy()), positives)

    found = _first(_scored(asking, known, *sizes, alike), ["anchor_id"], positives)
    lowest, highest = F.ceil(F.col("score") * LOWEST / 100), F.floor(F.col("score") * HIGHEST / 100)
    windows = work.store(found.select(
        "anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"), lowest.alias("lowest"), highest.alias("highest"),
    ))
    limits = windows.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list("highest"), asc=False).alias("tops"), F.min("lowest").alias("bottom")
    )

    def in_slots(scores, few, rows):
        other = few["label"].to_numpy()[:, None] != rows["label"].to_numpy()
        # Missing positives have slots without room.
        edges = np.full((len(few), positives + 1), np.inf)
        for i, (tops, bottom) in enumerate(zip(few["tops"], few["bottom"])):
            edges[i, : len(tops)] = tops
            edges[i, len(tops) :] = bottom - 1
        for slot in range(positives):
            inside = (scores <= edges[:, slot, None]) & (scores > edges[:, slot + 1, None])
            yield slot, *_best(scores, inside & other, k)

    asking = asking.join(limits, asking["vec_id"] == limits["anchor_id"]).drop("anchor_id")
    slots = _first(_scored(asking, known, *sizes, in_slots), ["anchor_id", "slot"], k).drop("rank")
    reached = slots.join(windows, "anchor_id").where(
        (F.col("slot") >= F.col("window")) & F.col("score").between(F.col("lowest"), F.col("highest"))
    )
    return _first(reached, ["anchor_id", "window"], k).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
