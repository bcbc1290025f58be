"""Link similar rows that share a bucket, and group what is linked.

Rows of one bucket are compared inside a task, never written out as pairs: a
task returns a star per group it finds, so the links grow with the rows and not
with the square of a bucket.  A bucket larger than `block_rows` is dealt into
blocks, and every two blocks meet in a task of their own, so no task holds a
whole hot bucket and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.operators.identity import connected_components
from bidlake.plans.storage import WorkTables

# Rows that one task aims to hold at a time.
TASK_ROWS = 100_000


def merged(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union-find over arrays: per node the smallest node it reaches.

    `labels` holds the grouping so far; left[i] and right[i] are newly linked.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]


def links_in_buckets(
    members: DataFrame, compare: Callable[[pd.DataFrame, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]],
    block_rows: int,
) -> DataFrame:
    """(src, dst): links that connect, in every bucket, what `compare` finds similar.

    `members` has a `bucket` (long), a node (long) and any columns `compare`
    reads.  `compare(rows, bounds)` gets rows sorted by bucket and the bounds of
    the buckets, and yields arrays of linked row positions.
    """
    work = WorkTables(members.sparkSession, "links")
    stored = work.store(members)
    sizes = work.store(stored.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    total = sizes.agg(F.sum("n"), F.max("n")).first()
    tasks = max(1, -(-(total[0] or 0) // TASK_ROWS))
    rows = stored.join(sizes, "bucket")
    if (total[1] or 0) > block_rows:
        blocks = F.ceil(F.col("n") / block_rows).cast("int")
        own = F.pmod(F.xxhash64("node"), blocks).cast("int")
        other = F.explode(F.sequence(F.lit(0), blocks - 1))
        rows = rows.withColumns({"own": own}).select("*", other.alias("other")).withColumn(
            "bucket", F.when(F.col("n") > block_rows, F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
            .otherwise(F.col("bucket")),
        ).drop("own", "other")
    rows = rows.drop("n").withColumn("task", F.pmod(F.xxhash64("bucket"), F.lit(tasks)))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("bucket", kind="stable", ignore_index=True)
        bucket = group["bucket"].to_numpy()
        bounds = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
        nodes, at = np.unique(group["node"].to_numpy(), return_inverse=True)
        labels = np.arange(len(nodes))
        for left, right in compare(group, bounds):
            labels = merged(labels, at[left], at[right])
        linked = labels != np.arange(len(nodes))
        return pd.DataFrame({"src": nodes[linked], "dst": nodes[labels[linked]]})

    links = work.store(rows.groupBy("task").applyInPandas(link, "src long, dst long").distinct())
    work.remove(stored)
    work.remove(sizes)
    return links


def grouped(links: DataFrame) -> DataFrame:
    """(node, group_id) for every linked node: the smallest node it reaches."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    if links.isEmpty():
        return links.select(F.col("src").alias("node"), F.col("dst").alias("group_id"))
    return connected_components(both.select(F.col("src").alias("node")).distinct(), both)
