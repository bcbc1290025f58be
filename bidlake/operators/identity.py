"""Device identity groups: connected components of co-occurring device ids.

Every non-empty device id (imei, mac, idfa, openudid, androidid; the same text
in two columns is one id) is a node, and ids seen on the same event are
linked.  Groups are the connected components, named by their smallest id.

An event links its ids to its smallest id (a star, at most four edges per
event), never all pairs.  Components are then found with the alternating
large-star / small-star edge rewriting of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014), which converges in O(log^2 n) rounds.
Each round is a few aggregations and joins with no per-node lists, so a hub id
(a placeholder shared by many devices) only yields many small rows.  The
many-to-one joins on a node or group send keys with more than HOT_KEY_ROWS
rows through a broadcast join, so a hub's rows are never shuffled into one
task; adaptive skew handling covers the rest.
Every round's edges are stored as a table in the shared work folder, so a lost
executor repeats one round only and the next round is planned by their real size.

Ids are first numbered with 64-bit integers in id order (a range-partitioned
sort), so the rounds aggregate and join on longs with hash-based operators,
and the smallest number of a group is its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.operators.apps import filter_app_identified
from bidlake.operators.joins import join_splitting_hot_keys
from bidlake.operators.profiles import event_tags
from bidlake.plans.storage import WorkTables
from bidlake.schema import DEVICE_ID_COLUMNS

# Nodes with more edges than this (or groups with more members) are joined by
# broadcast instead of shuffle, so a hub id never lands whole in one task.
HOT_KEY_ROWS = 5_000_000

# A device has at most five ids, so an id beside more than this many others is
# a placeholder that many devices send.
MAX_PERSONAL_NEIGHBOURS = 10


def row_device_ids(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per event: `_ids`, its distinct non-empty device ids, and `_root`, the smallest."""
    ids = F.array_distinct(F.filter(
        F.array(*[F.col(c) for c in DEVICE_ID_COLUMNS]),
        lambda x: x.isNotNull() & (x != ""),
    ))
    return log.select(*(keep or []), ids.alias("_ids")).withColumn("_root", F.array_min("_ids"))


def _numbered(ids: DataFrame) -> DataFrame:
    """The ids with a `node` number in id order, checkpointed so that every reader sees the same."""
    return ids.orderBy("device_id").select(
        F.monotonically_increasing_id().alias("node"), *ids.columns
    ).checkpoint(eager=True)


def device_edges(log: DataFrame, hot_above: int = HOT_KEY_ROWS) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) over numbered ids.

    nodes: (node, device_id), every id once, numbered in id order; edges:
    undirected star edges (each event's ids to its smallest id) as numbers,
    stored in both directions.  The numbering is checkpointed, so every
    round and the final mapping see the same numbers.
    """
    rows = row_device_ids(log).where(F.size("_ids") > 1)
    nodes = _numbered(row_device_ids(log).select(F.explode("_ids").alias("device_id")).distinct())
    star = rows.select(F.explode("_ids").alias("_id"), "_root").where(F.col("_id") != F.col("_root")).distinct()
    by_id = nodes.select(F.col("device_id").alias("_id"), F.col("node").alias("src"))
    # A placeholder id may be the smallest id of very many events.
    roots = star.groupBy("_root").agg(F.count(F.lit(1)).alias("_w"))
    by_root = nodes.select(F.col("device_id").alias("_root"), F.col("node").alias("dst")).join(roots, "_root")
    numbered = join_splitting_hot_keys(star.join(by_id, "_id"), by_root, "_root", "_w", hot_above).select("src", "dst")
    both = numbered.unionByName(numbered.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return nodes, both.distinct()


def _symmetric(edges: DataFrame) -> DataFrame:
    flipped = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.unionByName(flipped).where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame, hot_above: int, n_edges: int) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbourhood id."""
    larger = edges.where(F.col("dst") > F.col("src"))
    mins = edges.groupBy("src").agg(
        F.least(F.min("dst"), F.col("src")).alias("m"), F.count_if(F.col("dst") > F.col("src")).alias("_w")
    )
    out = join_splitting_hot_keys(larger, mins, "src", "_w", hot_above, n_edges).select(
        F.col("dst").alias("src"), F.col("m").alias("dst")
    )
    return _symmetric(out)


def _small_star(edges: DataFrame, hot_above: int, n_edges: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smaller = edges.where(F.col("dst") < F.col("src"))
    mins = smaller.groupBy("src").agg(F.min("dst").alias("m"), F.count(F.lit(1)).alias("_w"))
    out = join_splitting_hot_keys(smaller, mins, "src", "_w", hot_above, n_edges).select(
        F.col("dst").alias("src"), F.col("m").alias("dst")
    )
    own = mins.select("src", F.col("m").alias("dst"))
    return _symmetric(out.unionByName(own))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node links at most one smaller node and that node is a root.

    Per node, its number of smaller neighbours and the smallest of them: a node
    is settled when it has none, or one that has none itself.  The members of a
    group name the same parent, so parents are made distinct before the join.
    """
    parents = edges.where(F.col("dst") < F.col("src")).groupBy("src").agg(
        F.count(F.lit(1)).alias("_parents"), F.min("dst").alias("_parent")
    )
    several = parents.where(F.col("_parents") > 1).select("src")
    chained = parents.select(F.col("_parent").alias("src")).distinct().join(parents.select("src"), "src")
    return several.unionByName(chained).isEmpty()


def connected_components(
    nodes: DataFrame, edges: DataFrame, hot_above: int = HOT_KEY_ROWS
) -> DataFrame:
    """(node, group_id): the smallest node of each node's component.

    `nodes` has a `node` column; `edges` holds (src, dst) pairs of nodes in
    both directions.  Nodes with more than `hot_above` edges are joined by
    broadcast (see :func:`bidlake.operators.joins.join_splitting_hot_keys`).
    """
    work = WorkTables(edges.sparkSession, "components")
    current = work.store(edges)
    while True:
        # Neither step makes more edges than it gets, so their number bounds both joins.
        n_edges = current.count()
        stars = work.store(_small_star(_large_star(current, hot_above, n_edges), hot_above, n_edges))
        work.remove(current)
        current = stars
        if _is_star_forest(current):
            break
    parent = current.where(F.col("dst") < F.col("src")).select(
        F.col("src").alias("node"), F.col("dst").alias("group_id")
    )
    return nodes.select("node").join(parent, "node", "left").select(
        "node", F.coalesce("group_id", "node").alias("group_id")
    )


def device_identity_graph(log: DataFrame, hot_above: int = HOT_KEY_ROWS) -> DataFrame:
    """(device_id, group_id, group_size) for every device id in the log."""
    nodes, edges = device_edges(log, hot_above)
    return _named_groups(nodes, edges, hot_above)


def _named_groups(nodes: DataFrame, edges: DataFrame, hot_above: int) -> DataFrame:
    """(device_id, group_id, group_size) of numbered nodes, groups named by their smallest id."""
    groups = connected_components(nodes, edges, hot_above=hot_above)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    names = nodes.select(F.col("node").alias("group_id"), F.col("device_id").alias("_group_name"))
    per_group = sizes.join(names, "group_id").withColumn("_w", F.col("group_size"))
    members = groups.join(nodes, "node")
    return join_splitting_hot_keys(members, per_group, "group_id", "_w", hot_above).select(
        "device_id", F.col("_group_name").alias("group_id"), "group_size"
    )


def person_identity_groups(
    log: DataFrame, max_neighbours: int = MAX_PERSONAL_NEIGHBOURS, hot_above: int = HOT_KEY_ROWS
) -> DataFrame:
    """Identity groups that placeholder ids do not hold together.

    An id seen beside more than `max_neighbours` other ids belongs to many
    devices.  Such ids are reported as shared, without a group, and the groups
    are the components that the links between all other ids form.

    An event has at most five ids, so its pairs are few.  A link is kept when
    it is found from both of its ends after the shared ids have gone, which
    needs one join with the neighbour counts and no list per id.
    """
    ids = row_device_ids(log).select("_ids").distinct()
    one = ids.select(F.explode("_ids").alias("device_id"), "_ids")
    pairs = one.select("device_id", F.explode("_ids").alias("other")).distinct()
    counted = pairs.groupBy("device_id").agg((F.count(F.lit(1)) - 1).alias("neighbours"))
    nodes = _numbered(counted.withColumn("shared", F.col("neighbours") > max_neighbours))

    ends = nodes.select("device_id", "shared", F.col("neighbours").alias("_w"))
    links = join_splitting_hot_keys(
        pairs.where(F.col("device_id") != F.col("other")), ends, "device_id", "_w", hot_above
    ).where(~F.col("shared"))
    kept = (
        links.groupBy(F.least("device_id", "other").alias("a"), F.greatest("device_id", "other").alias("b"))
        .agg(F.count(F.lit(1)).alias("found")).where(F.col("found") == 2)
    )
    personal = nodes.where(~F.col("shared"))
    edges = kept.join(personal.select(F.col("device_id").alias("a"), F.col("node").alias("src")), "a").join(
        personal.select(F.col("device_id").alias("b"), F.col("node").alias("dst")), "b"
    )
    groups = _named_groups(personal.select("node", "device_id"), _symmetric(edges.select("src", "dst")), hot_above)
    return nodes.join(groups, "device_id", "left").select(
        "device_id", "neighbours", "shared", "group_id", "group_size"
    )


def unified_user_tags(log: DataFrame, groups: DataFrame) -> DataFrame:
    """Four-family tag counts per identity group.

    Events (with an app id or name and a device id) are counted per (smallest
    id, tag) first; only those counts are joined to the id's group, so the
    join sees one row per id and tag rather than one per event.
    """
    rows = row_device_ids(filter_app_identified(log), keep=list(log.columns)).where(
        F.size("_ids") > 0
    )
    per_root = event_tags(rows, "_root").groupBy("_root", "tag").agg(F.count(F.lit(1)).alias("n"))
    node_group = groups.select(F.col("device_id").alias("_root"), "group_id")
    return (
        per_root.join(node_group, "_root")
        .groupBy("group_id", "tag")
        .agg(F.sum("n").alias("n"))
    )
