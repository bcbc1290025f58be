"""Interleave document sources so that every stretch of the corpus holds its target weights.

Each source is cut into blocks of equally many documents.  With weight w, block
k of a source is released when k / w blocks of the mix have gone by and is due
after (k + 1) / w.  Taking the released block with the earliest deadline meets
every deadline (Pfair scheduling), so a source is never a whole block ahead of
or behind its share.

Every document appears exactly once.  When a source is used up, the others share
its place in proportion to their weights, and a new schedule of releases and
deadlines starts from there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# About how many blocks the whole corpus is cut into, and the smallest block.
BLOCKS = 10_000
LEAST_BLOCK_DOCUMENTS = 10
# Documents numbered by one task at a time.
GROUP_ROWS = 10_000
# Weights are whole shares of this total.
_SHARES = 1_000_000


def schedule(blocks: list[int], weights: list[float]) -> list[list[int]]:
    """Per source, the slots of its blocks; the slots of all sources are 0, 1, 2, ...

    A weight of zero counts as the smallest share, so its source is not lost.
    """
    left = np.array(blocks, np.int64)
    whole = np.array(weights, float)
    shares = np.maximum(1, np.round(_SHARES * whole / max(whole.sum(), 1e-300))).astype(np.int64)
    slots: list[list[int]] = [[] for _ in blocks]
    slot = 0
    while left.any():
        active = np.flatnonzero(left)
        share, remaining = shares[active], left[active]
        total, done, time = share.sum(), np.zeros(len(active), np.int64), 0
        while (done < remaining).all():
            time += 1
            released = share * time > done * total
            due = np.where(released, (done + 1) / share, np.inf)
            chosen = int(due.argmin())
            done[chosen] += 1
            slots[active[chosen]].append(slot)
            slot += 1
        left[active] -= done
    return slots


def mixed(
    documents: DataFrame, weights: dict[str, float] | None = None, balance: float = 0.5,
    blocks: int = BLOCKS, group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """`documents` with mix_position (long), the place of each in the mix.

    `weights` maps sources to target weights; a source it does not name gets the
    smallest weight named.  Without it a source of n documents weighs
    n ** balance: 1 keeps the corpus as it is, 0 gives every source the same.
    Documents without a source form a source of their own.  Positions are
    unique and start at 0; an existing mix_position column is replaced.
    The schedule has one entry for each block, about `blocks` in all however
    large the corpus is, plus one for each source.
    """
    rows = documents.drop("mix_position")
    fields = rows.columns
    # A text that is never null: '' for no source, else the source after a mark.
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    counts = {r[0]: r[1] for r in rows.groupBy(name.alias("name")).count().collect()}
    total = sum(counts.values())
    size = max(LEAST_BLOCK_DOCUMENTS, -(-total // blocks))
    names = sorted(counts)
    if weights:
        least = min(weights.values())
        targets = [weights.get(n[1:], least) if n else least for n in names]
    else:
        targets = [counts[n] ** balance for n in names]
    slots = schedule([-(-counts[n] // size) for n in names], targets)
    # What stands before each slot: all blocks are full but the last of a source.
    sizes = np.zeros(sum(map(len, slots)), np.int64)
    for n, own in zip(names, slots):
        sizes[own] = size
        sizes[own[-1]] = counts[n] - size * (len(own) - 1)
    before = np.concatenate(([0], np.cumsum(sizes)))
    places = rows.sparkSession.createDataFrame(
        [(n, [int(before[s]) for s in own]) for n, own in zip(names, slots)], "name string, starts array<long>"
    )

    groups = max(1, -(-total // group_rows))
    keyed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in fields]).alias("row"), name.alias("name"),
        F.xxhash64("doc_id").alias("shuffled"), F.col("doc_id").alias("tie"),
    ).withColumn("part", F.pmod("shuffled", F.lit(groups)))
    parts = rows.select(name.alias("name"), F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("part"))
    offsets = parts.groupBy("name", "part").count().select(
        "name", "part",
        (F.sum("count").over(Window.partitionBy("name").orderBy("part")) - F.col("count")).alias("offset"),
    )
    within = F.row_number().over(Window.partitionBy("name", "part").orderBy("shuffled", "tie")) - 1
    numbered = keyed.withColumn("within", within).join(offsets, ["name", "part"]).join(F.broadcast(places), "name")
    number = F.col("offset") + F.col("within")
    position = F.get("starts", F.floor(number / size).cast("int")) + number % size
    return numbered.select("row.*", position.alias("mix_position"))
