"""Streaming jobs over small landed files, stopped and restarted."""

from __future__ import annotations

import bz2
import os

import pytest

from builders import log_line, make_dict_lines, make_lines
from compare import multiset_diff
from bidlake.operators.apps import app_funnel_dictionary
from bidlake.operators.kpi import geo_kpi_report
from bidlake.plans.ingest import read_ingested_log
from bidlake.plans.storage import read_snapshot
from bidlake.sources.app_dict import dict_last_wins, parse_app_dict
from bidlake.sources.raw_log import parse_log_lines
from bidlake.streaming import jobs

FILES = {
    "adlog/dt=2026-05-04/hr=10/a.log.bz2": (1, [("2026-05-04 10:05:00", "P", "C1"), ("2026-05-04 10:50:00", "P", "C2")]),
    "adlog/dt=2026-05-04/hr=14/b.log.bz2": (2, [("2026-05-04 14:10:00", "P", "C1"), ("bad date", "P", "C1")]),
    "adlog/dt=2026-05-04/hr=15/c.log.bz2": (3, [("2026-05-04 10:30:00", "P", "C1"), ("2026-05-04 13:30:00", "Q", "C3")]),
    "adlog/dt=2026-05-04/hr=16/d.log.bz2": (4, [("2026-05-04 16:00:00", "P", "C1")]),
}


def _land(landing: str, names: list[str]) -> list[tuple[str, int, str]]:
    written = []
    for name in names:
        order, events = FILES[name]
        lines = [
            log_line({"sessionid": f"{name}-{i}", "requestdate": t, "provincename": p, "cityname": c,
                      "requestmode": 1, "processnode": 1 + i % 3, "appid": f"a{i}", "appname": ""})
            for i, (t, p, c) in enumerate(events)
        ] + ["too,short"]
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with bz2.open(path, "wt", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + order * 60, 1_700_000_000 + order * 60))
        written += [(name, i + 1, v) for i, v in enumerate(lines)]
    return written


def _lines_df(spark, written):
    return spark.createDataFrame(written, "file_name string, line_no bigint, value string")


def _run(start, landing, checkpoint, out):
    query = start(landing, checkpoint, out)
    query.awaitTermination()


def _two_phases(spark, scratch, start):
    landing, checkpoint, out = (os.path.join(scratch, p) for p in ("landing", "ck", "out"))
    names = sorted(FILES, key=lambda n: FILES[n][0])
    written = _land(landing, names[:2])
    _run(start, landing, checkpoint, out)
    written += _land(landing, names[2:])
    _run(start, landing, checkpoint, out)
    return _lines_df(spark, written), out


def test_log_ingest_stream_is_exactly_once(spark, scratch):
    lines, out = _two_phases(spark, scratch, lambda l, c, o: jobs.start_log_ingest(
        spark, l, c, o, max_files=1, available_now=True))
    table = read_ingested_log(spark, out)
    expected = parse_log_lines(lines, keep=["file_name", "line_no"]).select(*table.columns)
    assert table.count() == expected.count() == 7
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0


def test_city_kpi_stream_equals_batch_report(spark, scratch):
    lines, out = _two_phases(spark, scratch, lambda l, c, o: jobs.start_city_kpi(
        spark, l, c, o, max_files=1, available_now=True))
    got = [tuple(r) for r in read_snapshot(spark, out).collect()]
    want = [tuple(r) for r in geo_kpi_report(parse_log_lines(lines)).collect()]
    extra, missing = multiset_diff(got, want)
    assert not extra and not missing


def test_app_funnel_stream_equals_batch_report(spark, scratch):
    dictionary = dict_last_wins(parse_app_dict(make_dict_lines(spark, ["a0:Zero", "a1:One"])))
    lines, out = _two_phases(spark, scratch, lambda l, c, o: jobs.start_app_funnel(
        spark, l, c, o, dictionary, max_files=1, available_now=True))
    got = [tuple(r) for r in read_snapshot(spark, out).collect()]
    want = [tuple(r) for r in app_funnel_dictionary(parse_log_lines(lines), dictionary).collect()]
    extra, missing = multiset_diff(got, want)
    assert not extra and not missing


def test_hourly_stream_counts_late_lines_in_their_hour(spark, scratch):
    _, out = _two_phases(spark, scratch, lambda l, c, o: jobs.start_hourly_requests(
        spark, l, c, o, max_files=1, available_now=True))
    got = sorted(tuple(r) for r in jobs.hourly_requests(spark, out).collect())
    assert got == sorted([
        ("2026-05-04 10", "P", "C1", 2), ("2026-05-04 10", "P", "C2", 1), ("2026-05-04 14", "P", "C1", 1),
        ("bad date", "P", "C1", 1), ("2026-05-04 13", "Q", "C3", 1), ("2026-05-04 16", "P", "C1", 1),
    ])


def test_watermarked_hours_close_and_drop_later_lines(spark, scratch):
    _, out = _two_phases(spark, scratch, lambda l, c, o: jobs.start_hourly_requests_watermark(
        spark, l, c, o, "2 hours", max_files=1, available_now=True))
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    # After file b the watermark is 12:10, closing hour 10; c's 10:30 line is
    # then too late and dropped, while 13:30 still counts.  Hour 16 is open.
    assert got == sorted([
        ("2026-05-04 10", "P", "C1", 1), ("2026-05-04 10", "P", "C2", 1),
        ("2026-05-04 13", "Q", "C3", 1),
    ])
    # Few rows are open at a time, so few parts hold them; the session keeps its own setting.
    assert len([n for n in os.listdir(os.path.join(scratch, "ck/state/0")) if n.isdigit()]) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


JOBS = {
    "log_ingest": jobs.start_log_ingest,
    "request_impressions": jobs.start_request_impressions,
    "user_visits": jobs.start_user_visits,
    "app_funnel": lambda spark, *folders, **how: jobs.start_app_funnel(
        spark, *folders, dict_last_wins(parse_app_dict(make_dict_lines(spark, ["a0:Zero"]))), **how),
    "hourly_requests": jobs.start_hourly_requests,
    "city_kpi": jobs.start_city_kpi,
}


@pytest.mark.parametrize("job", JOBS)
def test_many_small_files_take_one_micro_batch(spark, scratch, job):
    landing, checkpoint, out = (os.path.join(scratch, p) for p in ("landing", "ck", "out"))
    _land(landing, list(FILES))
    _run(lambda l, c, o: JOBS[job](spark, l, c, o, available_now=True), landing, checkpoint, out)
    # One record of the source for each micro-batch that read files.
    assert [n for n in os.listdir(f"{checkpoint}/sources/0") if not n.startswith(".")] == ["0"]


@pytest.mark.parametrize("job", JOBS)
def test_many_small_files_are_not_looked_up_by_a_task_each(spark, scratch, job):
    landing, checkpoint, out = (os.path.join(scratch, p) for p in ("landing", "ck", "out"))
    most = 2 * spark.sparkContext.defaultParallelism
    os.makedirs(landing)
    for i in range(most + 40):
        with open(f"{landing}/{i}.log", "w", encoding="utf-8") as file:
            file.write("too,short\n")
    query = JOBS[job](spark, landing, checkpoint, out, available_now=True)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) <= most


def test_two_ingest_streams_fill_one_table(spark, scratch):
    out, names, written = os.path.join(scratch, "out"), sorted(FILES), []
    for number, part in enumerate((names[:2], names[2:])):
        landing = os.path.join(scratch, f"landing{number}")
        written += _land(landing, part)
        _run(lambda l, c, o: jobs.start_log_ingest(spark, l, c, o, max_files=1, available_now=True),
             landing, os.path.join(scratch, f"ck{number}"), out)
    # A new checkpoint over files that the table already holds adds nothing.
    _run(lambda l, c, o: jobs.start_log_ingest(spark, l, c, o, max_files=1, available_now=True),
         os.path.join(scratch, "landing0"), os.path.join(scratch, "ck2"), out)
    table = read_ingested_log(spark, out)
    expected = parse_log_lines(_lines_df(spark, written), keep=["file_name", "line_no"]).select(*table.columns)
    assert table.count() == 7 and table.exceptAll(expected).count() == 0


def test_app_funnel_stream_keeps_its_dictionary_over_a_restart(spark, scratch):
    names = iter(["OLD", "NEW"])

    def start(landing, checkpoint, out):
        dictionary = dict_last_wins(parse_app_dict(make_dict_lines(spark, [f"a0:{next(names)}", "a1:One"])))
        return jobs.start_app_funnel(spark, landing, checkpoint, out, dictionary, max_files=1, available_now=True)

    _, out = _two_phases(spark, scratch, start)
    assert {r.appname for r in read_snapshot(spark, out).collect()} == {"OLD", "One"}


def test_requests_meet_impressions_whichever_lands_first(spark, scratch):
    event = lambda session, time, mode: log_line({
        "sessionid": session, "requestdate": f"2026-05-04 {time}", "requestmode": mode, "processnode": 1, "iseffective": 1})
    files = [
        (12, [event("a", "10:30:00", 2), event("b", "10:00:00", 1), event("b", "10:00:00", 1), event("c", "11:00:00", 1)]),
        (13, [event("a", "10:00:00", 1), event("b", "11:00:01", 2), event("a", "10:20:00", 2), event("", "10:00:00", 1)]),
        (60, [event("b", "10:00:00", 2), event("c", "12:00:00", 2), event("d", "11:59:59", 1), event("d", "12:00:00", 1)]),
    ]
    landing, checkpoint, out = (os.path.join(scratch, p) for p in ("landing", "ck", "out"))
    os.makedirs(landing)
    for hour, lines in files:
        path = os.path.join(landing, f"{hour}.log.bz2")
        with bz2.open(path, "wt", encoding="utf-8") as text:
            text.write("\n".join(lines) + "\n")
        at = 1_777_852_800 + hour * 3600  # hours after 2026-05-04 00:00 UTC
        os.utime(path, (at, at))
        _run(lambda l, c, o: jobs.start_request_impressions(spark, l, c, o, available_now=True), landing, checkpoint, out)
    got = sorted((r[0], r[1][11:], r[2] and r[2][11:]) for r in jobs.request_impressions(spark, out).collect())
    # The last file lands 60 hours after midnight, too late for events before noon.
    assert got == [("a", "10:00:00", "10:20:00"), ("b", "10:00:00", None), ("c", "11:00:00", "12:00:00"), ("d", "12:00:00", None)]


def test_late_lines_lengthen_and_join_visits(spark, scratch):
    event = lambda user, time, **more: log_line({"imei": user, "requestdate": f"2026-05-04 {time}"} | more)
    files = [
        (12, [event("a", "10:00:00"), event("a", "11:00:00"), event("b", "10:00:00"), event("", "10:00:00")]),
        # Exactly half an hour joins two visits, a second more does not; repeated lines count once.
        (13, [event("a", "10:30:00"), event("b", "10:30:01"), event("b", "10:30:01"), event("b", "10:00:00"), event("", "12:00:00", mac="c")]),
        (58, [event("c", "12:30:00"), event("a", "10:05:00"), event("b", "09:59:59"), event("d", "57:00:00")]),
        (60, [log_line({"imei": "d", "requestdate": "2026-05-06 12:00:00"}), event("a", "10:40:00")]),
        # A line may land exactly 48 hours after its event, but no later.
        (60, [event("c", "12:00:00", appid="x"), event("c", "11:59:59")]),
        (84, [log_line({"imei": "d", "requestdate": "2026-05-07 12:00:00"})]),
    ]
    landing, checkpoint, out = (os.path.join(scratch, p) for p in ("landing", "ck", "out"))
    os.makedirs(landing)
    seen = []
    for number, (hour, lines) in enumerate(files):
        path = os.path.join(landing, f"{number}.log.bz2")
        with bz2.open(path, "wt", encoding="utf-8") as text:
            text.write("\n".join(lines) + "\n")
        at = 1_777_852_800 + hour * 3600  # hours after 2026-05-04 00:00 UTC
        os.utime(path, (at, at))
        _run(lambda l, c, o: jobs.start_user_visits(spark, l, c, o, available_now=True), landing, checkpoint, out)
        seen.append(sorted((r[0], r[1][8:], r[2][8:], r[3]) for r in jobs.user_visits(spark, checkpoint, out).collect()))
    assert seen[0] == [("a", "04 10:00:00", "04 10:00:00", 1), ("a", "04 11:00:00", "04 11:00:00", 1), ("b", "04 10:00:00", "04 10:00:00", 1)]
    assert seen[1] == [
        ("a", "04 10:00:00", "04 11:00:00", 3), ("b", "04 10:00:00", "04 10:00:00", 1), ("b", "04 10:30:01", "04 10:30:01", 1),
        ("c", "04 12:00:00", "04 12:00:00", 1),
    ]
    assert seen[-1] == [
        ("a", "04 10:00:00", "04 11:00:00", 4), ("b", "04 10:00:00", "04 10:00:00", 1), ("b", "04 10:30:01", "04 10:30:01", 1),
        ("c", "04 12:00:00", "04 12:30:00", 3), ("d", "06 12:00:00", "06 12:00:00", 1), ("d", "07 12:00:00", "07 12:00:00", 1),
    ]
    # Visits that nothing can change are forgotten.
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    assert {r[0] for r in state.select("value.user_key").collect()} == {"d"}
