"""Nearest vectors by cosine, with multiprobe p-stable hashing.

Vectors are scaled to length 1, so the largest cosine is the smallest Euclidean
distance.  Each of several tables projects them on a few random Gaussian (2-stable)
directions and cuts every projection into cells; a bucket is one cell per direction.

A query visits buckets in the order of their estimated success.  A neighbour with
cosine c projects to a normal value around c times the query's own with variance
1 - c * c, which gives every bucket its chance of holding the neighbour.  Probing
stops when the visited buckets of all tables together hold it with the wanted
chance.  Candidates are compared exactly, and the tables' results are merged.

The cosine c that near neighbours have is measured on a bounded sample.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES = 3
DIRECTIONS = 4
CELL_WIDTH = 1.25
# Cells of a projection; the outermost ones are open.
CELLS = 5
CHANCE = 0.98
# Vectors that a task compares at a time.
BLOCK_ROWS = 20_000
SAMPLE_ROWS = 2_000


def _projections(dimensions: int) -> np.ndarray:
    return np.random.default_rng(11).normal(size=(TABLES, DIRECTIONS, dimensions))


def _bounds() -> np.ndarray:
    """Upper and lower cell bounds, shifted per table and direction."""
    shift = np.random.default_rng(13).uniform(-0.5, 0.5, (TABLES, DIRECTIONS, 1))
    inner = (np.arange(1, CELLS) - CELLS / 2 + shift) * CELL_WIDTH
    edge = np.full((TABLES, DIRECTIONS, 1), np.inf)
    return np.concatenate((-edge, inner, edge), axis=2)


def _buckets(unit: np.ndarray) -> np.ndarray:
    """Bucket number per vector and table."""
    values = np.einsum("tmd,nd->ntm", _projections(unit.shape[1]), unit)
    cells = (values[..., None] >= _bounds()[None, :, :, 1:-1]).sum(axis=3)
    return cells @ (CELLS ** np.arange(DIRECTIONS))


def _success(unit: np.ndarray, cosine: float) -> np.ndarray:
    """Chance per query, table and bucket that a neighbour at this cosine lies there."""
    values = np.einsum("tmd,nd->ntm", _projections(unit.shape[1]), unit)
    spread = math.sqrt(max(1e-6, 1 - cosine * cosine))
    z = (_bounds()[None] - cosine * values[..., None]) / spread
    below = 0.5 * (1 + np.vectorize(math.erf)(np.clip(z, -9, 9) / math.sqrt(2)))
    cell = np.diff(below, axis=3)
    chance = cell[:, :, 0]
    for m in range(1, DIRECTIONS):
        chance = (cell[:, :, m, :, None] * chance[:, :, None, :]).reshape(*chance.shape[:2], -1)
    return chance


def _probes(unit: np.ndarray, cosine: float, filled: np.ndarray, least: int) -> list[np.ndarray]:
    """Per query the (table * buckets + bucket) numbers to visit.

    filled: vectors in each table's buckets; `least` of them are visited at least.
    """
    wanted = 1 - (1 - CHANCE) ** (1 / TABLES)
    chance = _success(unit, cosine)
    order = np.argsort(-chance, axis=2, kind="stable")
    so_far = np.cumsum(np.take_along_axis(chance, order, 2), axis=2)
    sizes = np.take_along_axis(np.broadcast_to(filled, chance.shape), order, 2)
    visited = np.cumsum(sizes, axis=2) - sizes
    needed = ((so_far - np.take_along_axis(chance, order, 2) < wanted) | (visited < least)) & (sizes > 0)
    at = order + np.arange(TABLES)[None, :, None] * chance.shape[2]
    return [own[need] for own, need in zip(at, needed)]


def _usual_cosine(sample: np.ndarray, k: int) -> float:
    """A cosine that nine in ten k-th neighbours within the sample exceed."""
    if len(sample) <= k + 1:
        return 0.0
    near = sample[:500] @ sample.T
    return float(np.clip(np.quantile(-np.partition(-near, k, axis=1)[:, k], 0.1), 0.0, 0.99))


def _nearest(group: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest vectors of one block for every query that visits it."""
    asks = group["asks"].to_numpy()
    ids, unit = group["vec_id"].to_numpy(), np.stack(group["unit"].to_numpy())
    known, vectors = ids[~asks], unit[~asks]
    out = []
    if len(known):
        for at in range(0, int(asks.sum()), 512):
            queries = ids[asks][at : at + 512]
            score = unit[asks][at : at + 512] @ vectors.T
            score[queries[:, None] == known[None, :]] = -np.inf
            keep = min(k, len(known))
            # Everything at least as near as the k-th, so that ties are all kept.
            cut = -np.partition(-score, keep - 1, axis=1)[:, keep - 1 : keep]
            q, c = np.nonzero((score >= cut) & np.isfinite(score))
            part = pd.DataFrame({"query_id": queries[q], "vec_id": known[c], "score": score[q, c]})
            part = part.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            out.append(part.groupby("query_id").head(k))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each query.

    Both tables have vec_id and embedding (array of numbers, all of one length).
    A vector that is null, zero, or holds null or non-finite components takes no
    part.  A query never finds rows with its own vec_id.  Ties go to the smaller
    vec_id; repeated rows count once.  Each query compares at least 50 * k vectors
    in every table, so on small data the result is exact.
    """
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate(embedding, F.lit(0.0), lambda total, x: total + x * x))
    unit = F.transform(embedding, lambda x: x / length)
    valid = lambda rows: rows.where(finite & (F.size("embedding") > 0)).where(length > 0).select(
        "vec_id", unit.alias("unit")
    ).dropDuplicates(["vec_id"])
    known, asked = valid(vectors), valid(queries)
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    result = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], result)
    cosine = _usual_cosine(np.array([r["unit"] for r in sample]), k)
    per_table = CELLS**DIRECTIONS

    @F.pandas_udf("array<int>")
    def buckets(units: pd.Series) -> pd.Series:
        own = _buckets(np.stack(units.to_numpy())) + np.arange(TABLES) * per_table
        return pd.Series(list(own.astype(np.int32)), dtype=object)

    indexed = known.select("vec_id", "unit", F.explode(buckets("unit")).alias("bucket"))
    filled = np.zeros(TABLES * per_table, np.int64)
    for bucket, n in indexed.groupBy("bucket").count().collect():  # at most TABLES * CELLS ** DIRECTIONS rows
        filled[bucket] = n
    blocks = np.maximum(1, -(-filled // BLOCK_ROWS))
    least = 50 * k

    @F.pandas_udf("array<int>")
    def probes(units: pd.Series) -> pd.Series:
        visited = []
        for at in range(0, len(units), 256):
            part = np.stack(units.iloc[at : at + 256].to_numpy())
            visited += _probes(part, cosine, filled.reshape(TABLES, per_table), least)
        return pd.Series([v.astype(np.int32) for v in visited], dtype=object)

    # The queries are dealt into blocks as well, and every two blocks of a bucket meet in a group of their own.
    query_blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    in_blocks = F.element_at(F.lit(blocks.tolist()), F.col("bucket") + 1).cast("int")
    candidates = indexed.select(
        F.lit(False).alias("asks"), "vec_id", "unit", "bucket",
        F.pmod(F.xxhash64("vec_id"), in_blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
    )
    visits = asked.select("vec_id", "unit", F.explode(probes("unit")).alias("bucket")).select(
        F.lit(True).alias("asks"), "vec_id", "unit", "bucket",
        F.explode(F.sequence(F.lit(0), in_blocks - 1)).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block"),
    )
    found = candidates.unionByName(visits).groupBy("bucket", "block", "query_block").applyInPandas(
        lambda group: _nearest(group, k), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
