"""Versioned stores: the app name store and the mergeable metric store."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from builders import golden_log, make_dict_lines
from compare import multiset_diff
from bidlake.operators.kpi import geo_kpi_report
from bidlake.plans import stores
from bidlake.plans.storage import latest_snapshot
from bidlake.sources.app_dict import parse_app_dict


def test_dictionary_load_replaces_and_keeps(spark, scratch):
    root = os.path.join(scratch, "store")
    stores.seed_app_store(spark, root, spark.createDataFrame([("a", "x"), ("b", "y")], "appid string, appname string"))
    entries = parse_app_dict(make_dict_lines(spark, ["a:z", "c:w"]))
    stores.load_app_dict(spark, root, entries)
    first = sorted(tuple(r) for r in stores.read_app_store(spark, root).collect())
    assert first == [("a", "z"), ("b", "y"), ("c", "w")]
    stores.load_app_dict(spark, root, entries)
    assert sorted(tuple(r) for r in stores.read_app_store(spark, root).collect()) == first


def test_incomplete_version_is_invisible(spark, scratch):
    root = os.path.join(scratch, "store")
    stores.seed_app_store(spark, root, spark.createDataFrame([("a", "x")], "appid string, appname string"))
    # A later version whose write never finished: data present, no commit marker.
    spark.createDataFrame([("a", "broken")], "appid string, appname string").write.parquet(f"{root}/v=1/data")
    assert latest_snapshot(spark, root).endswith("v=0")
    assert [tuple(r) for r in stores.read_app_store(spark, root).collect()] == [("a", "x")]
    stores.load_app_dict(spark, root, parse_app_dict(make_dict_lines(spark, ["b:y"])))
    assert latest_snapshot(spark, root).endswith("v=2")


def test_metric_merge_equals_full_report_and_is_idempotent(spark, scratch):
    log = golden_log(spark)
    root = os.path.join(scratch, "kpi")
    in_b = F.col("provincename") == "B"
    stores.merge_kpi_batch(spark, root, log.where(~in_b), "day1")
    stores.merge_kpi_batch(spark, root, log.where(in_b), "day2")
    assert stores.merge_kpi_batch(spark, root, log.where(in_b), "day2") is None
    got = [tuple(r) for r in stores.read_kpi_report(spark, root).collect()]
    want = [tuple(r) for r in geo_kpi_report(log).collect()]
    extra, missing = multiset_diff(got, want)
    assert not extra and not missing


def test_null_city_merges_with_null_city(spark, scratch):
    log = golden_log(spark).withColumn("cityname", F.lit(None).cast("string"))
    root = os.path.join(scratch, "kpi")
    stores.merge_kpi_batch(spark, root, log.where(F.col("requestmode") == 1), "a")
    stores.merge_kpi_batch(spark, root, log.where(F.col("requestmode") != 1), "b")
    got = stores.read_kpi_report(spark, root).orderBy("provincename").collect()
    assert [(r.provincename, r.cityname, r.raw_requests) for r in got] == [("A", None, 3), ("B", None, 1)]
