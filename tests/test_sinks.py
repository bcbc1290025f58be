"""Round trips through every writer."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import types as T

from bidlake.sinks.writers import (
    read_json_partitioned, write_jdbc, write_json_partitioned, write_report_text, write_tsv,
)


@pytest.fixture()
def counts(spark):
    return spark.createDataFrame(
        [("P1", "C1", 3), ("P1", "C2 ", 2), ("P2", "C1", 1), ("P2", "", 4)],
        "provincename string, cityname string, pcsum bigint",
    )


def test_json_export_tells_empty_from_missing_names(spark, counts, scratch):
    dst = os.path.join(scratch, "json")
    rows = counts.unionByName(spark.createDataFrame([("P2", None, 7)], counts.schema))
    write_json_partitioned(rows, dst)
    assert os.path.isdir(os.path.join(dst, "provincename=P1", "cityname=C1"))
    back = read_json_partitioned(spark, dst, T.StructType([T.StructField("pcsum", T.LongType())]))
    assert set(map(tuple, back.collect())) == set(map(tuple, rows.collect()))
    with pytest.raises(Exception):
        write_json_partitioned(rows, dst)


def test_tsv_export_and_refusal_to_overwrite(spark, counts, scratch):
    dst = os.path.join(scratch, "tsv")
    write_tsv(counts, dst)
    lines = sorted(r.value for r in spark.read.text(dst).collect())
    assert lines == sorted(["P1\tC1\t3", "P1\tC2 \t2", "P2\tC1\t1", "P2\t\t4"])
    with pytest.raises(Exception):
        write_tsv(counts, dst)


def test_report_text_prints_doubles_and_null_names(spark, scratch):
    df = spark.createDataFrame([("Maps", 2, 1, 1), (None, 0, 0, 0)],
                               "appname string, r bigint, v bigint, a bigint")
    dst = os.path.join(scratch, "report")
    write_report_text(df, dst, "appname", ["r", "v", "a"])
    lines = sorted(r.value for r in spark.read.text(dst).collect())
    assert lines == ["(Maps,List(2.0,1.0,1.0))", "(null,List(0.0,0.0,0.0))"]
    with pytest.raises(Exception):
        write_report_text(df, dst, "appname", ["r", "v", "a"])


def test_jdbc_export_replaces_the_table(spark, counts):
    # Derby runs embedded in the Spark JVM with an in-memory database: no server.
    url = f"jdbc:derby:memory:reports{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    types = "provincename VARCHAR(100), cityname VARCHAR(100)"
    write_jdbc(counts.limit(1), url, "CITY_COUNTS", props, types)
    write_jdbc(counts, url, "CITY_COUNTS", props, types)
    back = spark.read.jdbc(url, "CITY_COUNTS", properties=props)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in counts.collect())
