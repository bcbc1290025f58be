"""Estimated reports stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from bidlake.plans import reports as R


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_reach_estimates(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    for exact_job, approx_job, keys in [
        (R.city_user_reach, R.approx_city_user_reach, ["provincename", "cityname"]),
        (R.app_user_reach, R.approx_app_user_reach, ["appid"]),
    ]:
        exact = {tuple(r[k] for k in keys): (r.events, r.users) for r in exact_job(spark, data_dir).collect()}
        approx = {tuple(r[k] for k in keys): (r.events, r.users_est) for r in approx_job(spark, data_dir).collect()}
        assert exact.keys() == approx.keys()
        for key, (events, users) in exact.items():
            est_events, est = approx[key]
            assert est_events == events
            if users < 100:
                assert est == users, key
            else:
                assert abs(est - users) <= 0.05 * users, key


def test_reach_estimate_exact_for_small_and_close_for_large(spark):
    from pyspark.sql import functions as F

    from bidlake.operators.reach import approx_user_reach

    sizes = [1, 2, 7, 50, 99, 100, 250, 5000, 40000]
    df = spark.range(0, sum(sizes)).select(F.col("id"))
    bounds = []
    start = 0
    for i, n in enumerate(sizes):
        bounds.append((start, start + n, i))
        start += n
    group = F.lit(None)
    for lo, hi, i in bounds:
        group = F.when((F.col("id") >= lo) & (F.col("id") < hi), F.lit(i)).otherwise(group)
    log = df.select(group.alias("g"), F.concat(F.lit("dev"), F.col("id")).alias("imei"))
    for c in ["mac", "idfa", "androidid", "openudid"]:
        log = log.withColumn(c, F.lit(""))
    got = {r.g: r.users_est for r in approx_user_reach(log, ["g"]).collect()}
    for i, n in enumerate(sizes):
        if n < 100:
            assert got[i] == n
        else:
            assert abs(got[i] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_app_ids(spark, data_root, folder):
    import duckdb

    data_dir = f"{data_root}/{folder}"
    counts = dict(duckdb.sql(
        f"SELECT appid, count(*) FROM read_parquet('{data_dir}/bid_log.parquet') GROUP BY appid"
    ).fetchall())
    total = sum(counts.values())
    got = {r.appid: r.events_est for r in R.approx_top_apps(spark, data_dir).collect()}
    for appid, n in counts.items():
        if n > 0.01 * total:
            assert appid in got
        if n < 0.009 * total:
            assert appid not in got
    for appid, est in got.items():
        assert abs(est - counts[appid]) <= 0.001 * total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_winprice_quantiles_within_rank_bound(spark, data_root, folder):
    import duckdb

    data_dir = f"{data_root}/{folder}"
    won = duckdb.sql(
        f"SELECT provincename, winprice / 1000.0 FROM read_parquet('{data_dir}/bid_log.parquet') "
        "WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1"
    ).fetchall()
    values: dict[str, list[float]] = {}
    for province, price in won:
        values.setdefault(province, []).append(price)
    got = {r.provincename: r for r in R.winprice_quantiles(spark, data_dir).collect()}
    assert got.keys() == values.keys()
    for province, vs in values.items():
        vs.sort()
        row = got[province]
        assert row.wins == len(vs)
        slack = max(1, math.floor(0.01 * len(vs)))
        for q, est in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = math.ceil(q * len(vs))
            positions = [i + 1 for i, v in enumerate(vs) if v == est]
            assert positions, (province, q, est)
            assert min(abs(p - target) for p in positions) <= slack, (province, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_from_daily_sketches(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {(r.provincename, r.cityname): (r.events, r.users) for r in R.city_user_reach(spark, data_dir).collect()}
    merged = {(r.provincename, r.cityname): (r.events, r.users_est)
              for r in R.city_user_reach_from_daily_sketches(spark, data_dir).collect()}
    assert merged.keys() == exact.keys()
    for key, (events, users) in exact.items():
        got_events, est = merged[key]
        assert got_events == events
        assert est == users if users < 100 else abs(est - users) <= 0.05 * users
