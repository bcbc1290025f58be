"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every task.  App
# dictionaries hold thousands of ids; beyond this bound a lookup is joined by
# shuffle instead, with adaptive execution splitting skewed partitions.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(
    lookup: DataFrame, max_rows: int | None = None, known_bound: int | None = None
) -> tuple[DataFrame, bool]:
    """(lookup, broadcast?): the lookup marked for broadcast when known to be small.

    `known_bound` is an upper bound on the rows established without running
    the lookup (for example from file-listing metadata).  Otherwise the lookup
    is counted first.  Nothing is cached: a cached table would still be used
    after its files have changed.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    if known_bound is not None and known_bound <= max_rows:
        return F.broadcast(lookup), True
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup), True
    return lookup, False


def bounded_broadcast(
    lookup: DataFrame, max_rows: int | None = None, known_bound: int | None = None
) -> DataFrame:
    """Mark a lookup side for broadcast only when its row count is known to be small.

    See :func:`broadcast_if_small`; a lookup that may be too large is returned
    unmarked and joined by shuffle.
    """
    return broadcast_if_small(lookup, max_rows, known_bound)[0]


def join_splitting_hot_keys(
    big: DataFrame, lookup: DataFrame, key: str, weight: str, hot_above: int, rows_at_most: int | None = None
) -> DataFrame:
    """Inner many-to-one join of `big` with `lookup` that never shuffles a hot key.

    `lookup` has one row per key and a `weight` column counting the key's rows
    in `big`.  Keys heavier than `hot_above` (at most rows / hot_above of them)
    are joined by broadcast, so their rows stay where they are; all other keys
    are joined by shuffle, where no key is larger than `hot_above` rows.  When
    no key is hot this is a plain join; if even the hot keys are too many to
    broadcast, the whole join is shuffled and adaptive execution splits the
    skewed partitions instead.

    The lookup is checkpointed, so counting its hot keys and joining share one
    computation.  Neither is needed where `rows_at_most`, a bound on the rows of
    `big`, shows that no key can be hot.
    """
    if rows_at_most is not None and rows_at_most <= hot_above:
        return big.join(lookup.drop(weight), key)
    lookup = lookup.checkpoint(eager=True)
    is_hot = F.col(weight) > hot_above
    hot_keys = lookup.where(is_hot).count()
    if hot_keys == 0 or hot_keys > BROADCAST_MAX_ROWS:
        return big.join(lookup.drop(weight), key)
    hot = F.broadcast(lookup.where(is_hot).drop(weight))
    cold = lookup.where(~is_hot).drop(weight)
    hot_rows = big.join(hot, key)
    cold_rows = big.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key)
    return hot_rows.unionByName(cold_rows)
