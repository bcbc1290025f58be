"""The command-line jobs, driven end to end on small made-up inputs."""

from __future__ import annotations

import bz2
import os

import pytest

from builders import log_line
from bidlake import cli


@pytest.fixture()
def landing(scratch):
    folder = os.path.join(scratch, "landing", "dt=2026-05-04", "hr=10")
    os.makedirs(folder)
    lines = [
        log_line({"provincename": "P", "cityname": "C", "requestmode": 1, "processnode": 2, "appid": "a1"}),
        log_line({"provincename": "P", "cityname": "D", "requestmode": 1, "processnode": 1, "appid": "a2"}),
        "short,line",
    ]
    with bz2.open(os.path.join(folder, "x.log.bz2"), "wt", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    with open(os.path.join(scratch, "dict.txt"), "w", encoding="utf-8") as out:
        out.write("a1:One\na2:Two\na1:Uno\n")
    return os.path.join(scratch, "landing")


def test_ingest_then_exports(spark, scratch, landing):
    typed = os.path.join(scratch, "typed")
    assert cli.main(["ingest", "--text", landing, typed]) == 0
    assert spark.read.parquet(typed).count() == 2
    with pytest.raises(FileExistsError):
        cli.main(["ingest", "--text", landing, typed])

    assert cli.main(["city-count-json", typed, os.path.join(scratch, "json")]) == 0
    assert os.path.isdir(os.path.join(scratch, "json", "provincename=P", "cityname=D"))

    tsv = os.path.join(scratch, "tsv")
    assert cli.main(["city-count-text", "--text", landing, tsv]) == 0
    assert sorted(r.value for r in spark.read.text(tsv).collect()) == ["P\tC\t1", "P\tD\t1"]

    report = os.path.join(scratch, "funnel")
    assert cli.main(["app-funnel-dict", "--text", landing, os.path.join(scratch, "dict.txt"), report]) == 0
    lines = sorted(r.value for r in spark.read.text(report).collect())
    assert lines == ["(Two,List(1.0,0.0,0.0))", "(Uno,List(1.0,1.0,0.0))"]


def test_store_load_and_store_funnel(spark, scratch, landing):
    store = os.path.join(scratch, "store")
    assert cli.main(["load-app-dict", "--text", os.path.join(scratch, "dict.txt"), store]) == 0
    report = os.path.join(scratch, "funnel")
    assert cli.main(["app-funnel-store", "--text", landing, store, report]) == 0
    assert sorted(r.value for r in spark.read.text(report).collect()) == [
        "(Two,List(1.0,0.0,0.0))", "(Uno,List(1.0,1.0,0.0))",
    ]


def test_report_prints_rows(capsys, data_root):
    assert cli.main(["report", "city_ordinal", f"{data_root}/sf0.001", "--limit", "3"]) == 0
    printed = capsys.readouterr().out.strip().splitlines()
    assert len(printed) == 3 and printed[0].startswith("(")


def test_stream_once_publishes_the_report(spark, scratch, landing):
    from bidlake.plans.storage import read_snapshot

    out = os.path.join(scratch, "city_kpi")
    args = ["stream", "city-kpi", landing, os.path.join(scratch, "ck"), out, "--once"]
    assert cli.main(args) == 0
    rows = sorted((r.cityname, r.raw_requests, r.valid_requests) for r in read_snapshot(spark, out).collect())
    assert rows == [("C", 1, 1), ("D", 1, 0)]
    funnel = os.path.join(scratch, "funnel")
    args = ["stream", "app-funnel", landing, os.path.join(scratch, "ck2"), funnel, "--once",
            "--dictionary", os.path.join(scratch, "dict.txt")]
    assert cli.main(args) == 0
    assert sorted(tuple(r) for r in read_snapshot(spark, funnel).collect()) == [
        ("Two", 1, 0, 0), ("Uno", 1, 1, 0),
    ]
