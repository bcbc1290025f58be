"""Hand-derived results on the eight-event golden log."""

from __future__ import annotations

import pytest

from builders import GOLDEN_DICT, golden_log, make_dict_lines
from compare import multiset_diff
from bidlake.operators import apps, geo, kpi, profiles
from bidlake.sources.app_dict import dict_last_wins, parse_app_dict


@pytest.fixture(scope="module")
def log(spark):
    return golden_log(spark)


@pytest.fixture(scope="module")
def entries(spark):
    return parse_app_dict(make_dict_lines(spark, GOLDEN_DICT))


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(df, expected):
    extra, missing = multiset_diff(rows(df), expected)
    assert not extra and not missing, (extra, missing)


def test_city_counts(log):
    same(geo.geo_count(log), [("A", "x", 3), ("A", "y", 2), ("B", "x", 2), ("B", "z", 1)])


def test_raw_requests_omit_places_without_requests(log):
    same(geo.geo_raw_requests(log), [("A", "x", 3), ("A", "y", 1), ("B", "z", 1)])


def test_request_validity_keeps_zero_places(log):
    same(geo.geo_request_validity(log),
         [("A", "x", 3, 2), ("A", "y", 1, 1), ("B", "x", 0, 0), ("B", "z", 1, 1)])


def test_flagship_report(log):
    same(kpi.geo_kpi_report(log), [
        ("A", "x", 3, 2, 1, 2, 1, 0, 0, 0, 0, 2.5, 1.25),
        ("A", "y", 0, 0, 0, 0, 0, 1, 0, 0, 0, 0.0, 0.0),
        ("B", "x", 0, 0, 0, 0, 0, 1, 1, 1, 1, 0.0, 0.0),
        ("B", "z", 1, 1, 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
    ])


def test_app_funnel_from_dictionary(log, entries):
    same(apps.app_funnel_dictionary(log, dict_last_wins(entries)),
         [("Maps", 2, 1, 1), ("其他", 2, 2, 0), ("未知", 0, 0, 0), ("Chat", 0, 0, 0)])


def test_app_funnel_from_store(spark, log):
    store = spark.createDataFrame([("a1", "Maps"), ("a2", "null"), ("a3", "Idle")], "appid string, appname string")
    same(apps.app_funnel_store(log, store), [("Maps", 2, 1, 1), ("其他", 2, 2, 0), (None, 0, 0, 0)])


def test_app_request_validity(log, entries):
    same(apps.app_request_validity(log, entries), [
        ("a1", "", 1, 0), ("a1", "Maps", 2, 2), ("a9", "", 1, 1), ("a9", None, 0, 0),
        ("", "Chat", 0, 0), ("", "", 0, 0), ("a2", "未知", 1, 1),
    ])


def test_geo_app_summary(log, entries):
    same(apps.geo_app_summary(log, entries), [
        ("A", "x", 3, 2, "a1", "", "Maps"), ("A", "y", 1, 1, "a9", "", None),
        ("B", "x", 0, 0, "", "", None), ("B", "z", 1, 1, "a2", "其他", "null"),
        (None, None, None, None, None, None, "Idle"),
    ])


def test_user_tag_profile(log, entries):
    same(profiles.user_tag_profile(log, entries), [
        ("i1", "LC01->1", "LNbanner->1", "CN1->1", "", "A", "x", "D00010001->1", 1, 0),
        ("i1", "LC01->2", "LNbanner->2", "CN1->2", "Maps", "A", "x", "D00010001->2", 2, 2),
        ("d1", "LC12->1", "LNvideo->1", "CN5->1", "", "A", "y", "D00010004->1", 1, 1),
        ("m1", "LC123->1", "LNsplash->1", "CN2->1", "Chat", "B", "x", "D00010002->1", 0, 0),
        ("f1", "LC09->1", "LNbanner->1", "CN3->1", "null", "B", "z", "D00010003->1", 1, 1),
    ])


def test_user_adspace_tags(log):
    same(profiles.user_adspace_tags(log), [
        ("i1", "LC01->3", "LNbanner->3"), ("d1", "LC12->1", "LNvideo->1"),
        ("m1", "LC123->1", "LNsplash->1"), ("f1", "LC09->1", "LNbanner->1"),
    ])


def test_inner_join_fills_blank_names(log, entries):
    same(apps.join_app_inner(log, entries),
         [("a1", "Maps"), ("a1", "其他"), ("a1", "Maps"), ("a2", "其他")])


def test_city_ordinal(log):
    same(geo.city_ordinal(log), [("A", "x", 1), ("A", "y", 2), ("B", "x", 1), ("B", "z", 2)])


def test_province_city_ranking(log):
    got = {r.provincename: [tuple(c) for c in r.cities] for r in geo.province_city_ranking(log).collect()}
    assert got == {"A": [("x", 3), ("y", 2)], "B": [("x", 2), ("z", 1)]}


def test_blank_fill_keeps_rows_and_marks_unknown(log, entries):
    out = apps.enrich_appname_blank(log, dict_last_wins(entries))
    assert out.columns == log.columns
    assert sorted(r.appname for r in out.collect()) == sorted(
        ["Maps", "其他", "Maps", "未知", "其他", "Chat", "未知", "其他"]
    )


def test_store_fill_gives_null_for_missing_ids(spark, log):
    store = spark.createDataFrame([("a1", "Maps")], "appid string, appname string")
    names = sorted((r.appname is None, r.appname or "") for r in apps.enrich_appname_store(log, store).collect())
    assert names.count((True, "")) == 2  # a9 and the event without an id, both blank
