"""Raw line splitting, record filtering and typing."""

from __future__ import annotations

import pytest

from builders import log_line, make_dict_lines, make_lines
from bidlake.operators.quality import log_line_quality_report
from bidlake.schema import LOG_COLUMNS
from bidlake.sources.app_dict import dict_last_wins, parse_app_dict
from bidlake.sources.raw_log import parse_log_lines


def test_short_and_empty_lines_are_dropped_and_extra_fields_ignored(spark):
    full = log_line({"sessionid": "s1", "requestmode": 1, "winprice": 2.5, "mediatype": 4})
    lines = [
        full,
        "",
        ",".join([""] * 84),            # 84 fields
        "," * 84,                       # exactly 85 empty fields
        full + ",extra,fields",         # 87 fields
        "junk line",
    ]
    out = parse_log_lines(make_lines(spark, lines), keep=["line_no"]).orderBy("line_no").collect()
    assert [r.line_no for r in out] == [1, 4, 5]
    assert out[0].sessionid == "s1" and out[0].requestmode == 1 and out[0].winprice == 2.5
    assert out[0].mediatype == 4 and out[2].mediatype == 4
    empty = out[1]
    assert empty.sessionid == "" and empty.requestmode == 0 and empty.winprice == 0.0


def test_comma_inside_a_value_shifts_later_fields(spark):
    line = log_line({"appname": "a,b", "provincename": "P", "cityname": "C"})
    row = parse_log_lines(make_lines(spark, [line])).first()
    assert row.appname == "a"
    assert row.uuid == "b"
    assert row.cityname == "P"


def test_strings_are_verbatim(spark):
    line = log_line({"cityname": " 城市 ", "appname": "App "})
    row = parse_log_lines(make_lines(spark, [line])).first()
    assert row.cityname == " 城市 " and row.appname == "App "


def test_all_columns_in_layout_order(spark):
    out = parse_log_lines(make_lines(spark, [log_line({})]))
    assert out.columns == LOG_COLUMNS
    assert len(out.columns) == 85


def test_quality_report_counts(spark):
    full = log_line({})
    lines = ["", "", "short,line", full, full, full + ",x"]
    r = log_line_quality_report(make_lines(spark, lines)).first()
    assert (r.lines, r.empty_lines, r.short_lines, r.kept_lines, r.long_lines, r.repeated_lines) == (
        6, 2, 1, 3, 1, 2
    )
    assert r.lines == r.empty_lines + r.short_lines + r.kept_lines


def test_dictionary_parsing_rules(spark):
    lines = ["a:b:c", "a:", " A1:x", "a1:null", "b:其他", "a:y"]
    got = [tuple(r) for r in parse_app_dict(make_dict_lines(spark, lines)).orderBy("line_no").collect()]
    assert got == [(1, "a", "b"), (2, "a", ""), (3, " A1", "x"), (4, "a1", "null"), (5, "b", "其他"), (6, "a", "y")]


def test_dictionary_last_line_wins(spark):
    lines = ["a:x", "b:y", "a:y", "a:x", "c:", "c:null"]
    got = dict(tuple(r) for r in dict_last_wins(parse_app_dict(make_dict_lines(spark, lines))).collect())
    assert got == {"a": "x", "b": "y", "c": "null"}


def test_dictionary_line_without_colon_fails_naming_the_line(spark):
    entries = parse_app_dict(make_dict_lines(spark, ["a:b", "no colon here"]))
    with pytest.raises(Exception, match="line 2 has no colon"):
        entries.collect()
    with pytest.raises(Exception, match="no colon"):
        entries.select("appid").collect()


def test_repeats_with_nulls_nan_and_collision_prone_rows(spark):
    from builders import make_log
    from bidlake.operators.quality import distinct_log, duplicate_event_rows

    nan = float("nan")
    rows = [
        {"sessionid": "s", "appname": None, "bidfloor": nan},
        {"sessionid": "s", "appname": None, "bidfloor": nan},
        {"sessionid": "s", "cityname": None, "bidfloor": nan},  # NULL elsewhere: not a copy
        {"sessionid": "s", "bidfloor": 0.0},
        {"sessionid": "s", "bidfloor": -0.0},
        {"sessionid": "t"},
    ]
    log = make_log(spark, rows)
    dups = duplicate_event_rows(log).collect()
    assert {(r.appname, r.cityname, r.bidfloor == 0.0, r.copies) for r in dups} == {
        (None, "", False, 2), ("", "", True, 2),
    }
    assert distinct_log(log).count() == 4
    assert distinct_log(distinct_log(log)).count() == 4


def test_deduplicated_lines_fold_resends_and_repeats(spark):
    from bidlake.operators.quality import deduplicated_lines

    original = make_lines(spark, ["a", "b", "a"], "adlog/h1.log.bz2")
    resend = make_lines(spark, ["b", "a", "c"], "adlog/h1-resend.log.bz2")
    other = make_lines(spark, ["a"], "adlog/h2.log.bz2")
    got = sorted(
        (r.original_name, r.value, r.file_name, r.line_no)
        for r in deduplicated_lines(original.unionByName(resend).unionByName(other)).collect()
    )
    assert got == [
        ("adlog/h1.log.bz2", "a", "adlog/h1-resend.log.bz2", 2),
        ("adlog/h1.log.bz2", "b", "adlog/h1-resend.log.bz2", 1),
        ("adlog/h1.log.bz2", "c", "adlog/h1-resend.log.bz2", 3),
        ("adlog/h2.log.bz2", "a", "adlog/h2.log.bz2", 1),
    ]


def test_typed_log_reader_accepts_the_older_column_name(spark, scratch):
    import os

    from bidlake.sources.raw_log import read_typed_log

    old = spark.createDataFrame([("s", "116.4")], "sessionid string, long string")
    path = os.path.join(scratch, "old_log")
    old.write.parquet(path)
    assert read_typed_log(spark, path).columns == ["sessionid", "longitude"]
