"""Device identity groups against a brute-force union-find."""

from __future__ import annotations

import random

from builders import make_log
from bidlake.operators.identity import device_identity_graph, unified_user_tags
from bidlake.plans.storage import WorkTables
from bidlake.schema import DEVICE_ID_COLUMNS


def union_find_groups(rows: list[dict]) -> dict[str, tuple[str, int]]:
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in rows:
        ids = [row.get(c) for c in DEVICE_ID_COLUMNS if row.get(c)]
        for i in ids:
            parent.setdefault(i, i)
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


def check(spark, rows, hot_above=None):
    log = make_log(spark, rows)
    graph = device_identity_graph(log) if hot_above is None else device_identity_graph(log, hot_above)
    got = {r.device_id: (r.group_id, r.group_size) for r in graph.collect()}
    assert got == union_find_groups(rows)


def test_chain_hub_and_isolated_ids(spark):
    rows = [{"imei": f"i{k:02d}", "mac": f"i{k + 1:02d}"} for k in range(30)]  # a long chain
    rows += [{"mac": "02:00:00:00:00:00", "idfa": f"d{k}"} for k in range(40)]  # a placeholder hub
    rows += [{"openudid": "lonely"}, {"androidid": "x1", "imei": "x1"}, {}]  # same text twice, no ids
    rows += [{"imei": "", "mac": None, "idfa": "solo2"}]
    check(spark, rows)


def test_random_graphs(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(300):
        row = {c: f"n{rnd.randrange(150)}" for c in DEVICE_ID_COLUMNS if rnd.random() < 0.35}
        rows.append(row)
    check(spark, rows)
    check(spark, rows, hot_above=3)


def test_unified_tags_count_each_event_once_per_family(spark):
    rows = [
        {"appid": "a", "imei": "p", "mac": "q", "adspacetype": 1, "adspacetypename": "banner", "adplatformproviderid": 1},
        {"appid": "a", "mac": "q", "adspacetype": 2, "adspacetypename": "video", "adplatformproviderid": 7},
        {"appid": "a", "idfa": "z", "adspacetype": 1, "adspacetypename": "banner", "adplatformproviderid": 1},
        {"appid": "", "appname": "", "imei": "p"},  # no app: not counted
        {"appid": "a"},  # no device id: not counted
    ]
    log = make_log(spark, rows)
    got = sorted(tuple(r) for r in unified_user_tags(log, device_identity_graph(log)).collect())
    assert got == sorted([
        ("p", "LC01", 1), ("p", "LC02", 1), ("p", "LNbanner", 1), ("p", "LNvideo", 1),
        ("p", "CN1", 1), ("p", "CN7", 1), ("p", "D00010001", 1), ("p", "D00010004", 1),
        ("z", "LC01", 1), ("z", "LNbanner", 1), ("z", "CN1", 1), ("z", "D00010001", 1),
    ])


def test_real_log_matches_union_find(spark, sf001):
    import duckdb

    cols = ", ".join(DEVICE_ID_COLUMNS)
    raw = duckdb.sql(f"SELECT {cols} FROM read_parquet('{sf001}/bid_log.parquet')").fetchall()
    rows = [dict(zip(DEVICE_ID_COLUMNS, r)) for r in raw]
    from bidlake.plans import reports

    got = {r.device_id: (r.group_id, r.group_size) for r in reports.device_identity_graph(spark, sf001).collect()}
    assert got == union_find_groups(rows)


def test_unified_tags_on_real_log_match_brute_force(spark, sf001):
    import duckdb

    from bidlake.plans import reports

    cols = DEVICE_ID_COLUMNS + ["appid", "appname", "adspacetype", "adspacetypename", "adplatformproviderid"]
    raw = duckdb.sql(
        f"SELECT {', '.join(cols)} FROM read_parquet('{sf001}/bid_log.parquet')"
    ).fetchall()
    rows = [dict(zip(cols, r)) for r in raw]
    groups = union_find_groups(rows)
    want: dict[tuple[str, str], int] = {}
    for row in rows:
        if not (row["appid"] or row["appname"]):
            continue
        ids = [row[c] for c in DEVICE_ID_COLUMNS if row[c]]
        if not ids:
            continue
        group = groups[ids[0]][0]
        code = row["adspacetype"]
        provider = row["adplatformproviderid"]
        tags = [
            "LC" + ("0" if code < 10 else "") + str(code),
            "LN" + row["adspacetypename"],
            "CN" + str(provider),
            {1: "D00010001", 2: "D00010002", 3: "D00010003"}.get(provider, "D00010004"),
        ]
        for tag in tags:
            want[(group, tag)] = want.get((group, tag), 0) + 1
    got = {(r.group_id, r.tag): r.n for r in reports.unified_user_tags(spark, sf001).collect()}
    assert got == want


def test_hub_holding_a_third_of_rows_with_skew_splitting_forced(spark):
    """A placeholder id on a third of all events, with skew-join splitting forced on."""
    rows = [{"mac": "02:00:00:00:00:00", "imei": f"h{k:04d}"} for k in range(400)]
    rows += [{"imei": f"c{k:04d}", "idfa": f"c{k + 1:04d}"} for k in range(400)]
    rows += [{"openudid": f"s{k:04d}"} for k in range(400)]
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        check(spark, rows)
        check(spark, rows, hot_above=20)  # the hub and its group go through broadcast joins
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_long_chain_is_planned_by_real_sizes(spark, monkeypatch):
    """Spark's size estimate of the edges follows their number, however many rounds came before."""
    estimates = []
    store = WorkTables.store

    def noted(self, df):
        table = store(self, df)
        plan = table._jdf.queryExecution().optimizedPlan()
        estimates.append(int(plan.stats().sizeInBytes()))
        return table

    monkeypatch.setattr(WorkTables, "store", noted)
    check(spark, [{"imei": f"{k * 7919 % 4000:05d}", "mac": f"{(k + 1) * 7919 % 4000:05d}"} for k in range(3999)])
    assert len(estimates) > 4 and max(estimates) < 10_000_000
