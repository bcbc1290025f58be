"""The chance to win an auction by bid price."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.functions import metrics as M
from bidlake.operators.joins import bounded_broadcast

_POOLED = "bidprice double, bids bigint, won bigint, block double, block_bids bigint, block_won bigint"


def _pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool neighbouring prices until the share of won bids rises from block to block.

    Rows come in price order.  Each gets the lowest price of its block and the block's sums.
    """
    parts, blocks = [], []
    for part in batches:
        parts.append(part)
        for bids, won in zip(part["bids"].tolist(), part["won"].tolist()):
            size = 1
            while blocks and blocks[-1][2] * bids >= won * blocks[-1][1]:
                lower = blocks.pop()
                size, bids, won = size + lower[0], bids + lower[1], won + lower[2]
            blocks.append((size, bids, won))
    if blocks:
        rows = pd.concat(parts, ignore_index=True)
        sizes, bids, won = np.array(blocks, dtype="int64").T
        lowest = rows["bidprice"].to_numpy()[np.cumsum(sizes) - sizes]
        yield rows.assign(
            block=np.repeat(lowest, sizes), block_bids=np.repeat(bids, sizes), block_won=np.repeat(won, sizes)
        )


def win_rate_curve(log: DataFrame) -> DataFrame:
    """(bidprice, bids, won, win_chance): the least-squares curve of won bids that never falls with the price.

    A bid is won if iswin = 1.  Repeated rows count; bids without a price (NaN or NULL) are left out.

    Bids are counted per price before any of them is moved.  Every task then pools the prices
    of one range, and one last pass pools the blocks of all ranges: pooling in parts
    gives the same curve.  That pass stays small, since the win rates of its blocks rise
    within each range: n bids leave fewer than n ** (2 / 3) different rates in a range, and
    commonly a few dozen.
    """
    priced = log.where(M.is_bid() & F.col("bidprice").isNotNull() & ~F.isnan("bidprice"))
    prices = priced.groupBy("bidprice").agg(
        F.count(F.lit(1)).alias("bids"), F.count_if(F.col("iswin") == 1).alias("won")
    )
    # Stored, so that a range computed again after a loss can't end at another price.
    ranges = prices.repartitionByRange("bidprice").sortWithinPartitions("bidprice")
    pooled = ranges.mapInPandas(_pool, _POOLED).checkpoint(eager=True)
    blocks = pooled.where(F.col("bidprice") == F.col("block")).select(
        "bidprice", F.col("block_bids").alias("bids"), F.col("block_won").alias("won")
    )
    curve = blocks.repartition(1).sortWithinPartitions("bidprice").mapInPandas(_pool, _POOLED)
    chances = curve.select(F.col("bidprice").alias("block"), (F.col("block_won") / F.col("block_bids")).alias("win_chance"))
    return pooled.join(bounded_broadcast(chances), "block").select("bidprice", "bids", "won", "win_chance")


# Equivalent SQL (DuckDB): the highest, over all starts, of the lowest mean from there to any later end.
WIN_RATE_CURVE_SQL = """
WITH prices AS (
  SELECT bidprice + 0.0 AS bidprice, count(*) AS bids, count_if(iswin = 1) AS won FROM bid_log
  WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0 AND NOT isnan(bidprice) GROUP BY 1),
sums AS (SELECT *, sum(bids) OVER (ORDER BY bidprice) AS b, sum(won) OVER (ORDER BY bidprice) AS w FROM prices),
means AS (
  SELECT s.bidprice AS start, e.bidprice AS bidprice,
    min((e.w - s.w + s.won) / (e.b - s.b + s.bids)) OVER (PARTITION BY s.bidprice ORDER BY e.bidprice DESC) AS lowest
  FROM sums s JOIN sums e ON e.bidprice >= s.bidprice)
SELECT bidprice, bids, CAST(won AS BIGINT) AS won, win_chance
FROM prices JOIN (SELECT bidprice, max(lowest) AS win_chance FROM means GROUP BY 1) USING (bidprice)
"""
