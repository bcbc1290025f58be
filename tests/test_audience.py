"""Weekly reach, groups without placeholder ids and validated loading."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from bidlake.operators.audience import ALL_EVENTS_SQL
from bidlake.operators.identity import person_identity_groups
from bidlake.operators.reach import add_daily_sketches, weekly_reach
from bidlake.plans import reports as R
from bidlake.plans.validation import load_validated
from bidlake.schema import DEVICE_ID_COLUMNS
from builders import log_line, make_lines, make_log
from compare import duck_rows
from test_identity import union_find_groups


def test_weekly_reach_is_close_to_exact_counts(spark, sf001):
    got = {(r.week, r.provincename, r.cityname): r for r in R.weekly_city_user_reach(spark, sf001).collect()}
    _, exact = duck_rows(sf001, f"""
        SELECT CASE WHEN day IS NOT NULL THEN strftime(day, '%G-W%V') END, provincename, cityname,
               count(*), count(DISTINCT usr) FROM ({ALL_EVENTS_SQL}) GROUP BY 1, 2, 3""")
    assert len(got) == len(exact)
    for week, province, city, events, users in exact:
        row = got[week, province, city]
        assert row.events == events
        assert abs(row.users_est - users) <= (1 if users < 100 else 0.05 * users)


def test_days_added_later_leave_other_days_and_replace_their_own(spark, scratch):
    def day(date, users):
        return make_log(spark, [{"requestdate": date, "imei": u, "provincename": "p"} for u in users])

    store = f"{scratch}/sketches"
    add_daily_sketches(day("2025-12-29 10:00:00", "ab"), store)
    add_daily_sketches(day("2026-01-01", "bc"), store)
    add_daily_sketches(day("2026-01-01", "bcd").unionByName(day("no date", "x")), store)
    got = {(r.week, r.events, r.users_est) for r in weekly_reach(spark, store).collect()}
    assert got == {("2026-W01", 5, 4.0), (None, 1, 1.0)}


def personal_groups(rows, limit=10):
    beside = defaultdict(set)
    for row in rows:
        ids = {row[c] for c in DEVICE_ID_COLUMNS if row.get(c)}
        for i in ids:
            beside[i] |= ids - {i}
    shared = {i for i, others in beside.items() if len(others) > limit}
    groups = union_find_groups([{c: i for c, i in row.items() if i not in shared} for row in rows])
    return {i: (len(o), i in shared, *groups.get(i, (None, None))) for i, o in beside.items()}


def test_person_groups_leave_out_shared_ids(spark):
    rng = random.Random(5)
    rows = [{"mac": "00", "imei": f"i{k}", "idfa": f"f{k // 2}"} for k in range(30)]  # "00" is a placeholder
    rows += [{c: rng.choice(["", None, f"x{rng.randrange(60)}"]) for c in DEVICE_ID_COLUMNS} for _ in range(90)]
    rows += [{"imei": "alone"}, {"imei": "same", "mac": "same"}, {}] + rows[:5]
    for hot_above in (5_000_000, 3):
        got = person_identity_groups(make_log(spark, rows), hot_above=hot_above).collect()
        assert {r[0]: tuple(r[1:]) for r in got} == personal_groups(rows)
        assert len(got) == len(personal_groups(rows))
    assert person_identity_groups(make_log(spark, rows[:0])).isEmpty()


def test_validated_load(spark, scratch):
    good = log_line({"requestdate": "2026-05-04 10:00:00", "sessionid": "s", "bidfloor": "NaN"})
    late = log_line({"requestdate": "2026-05-05 10:00:00", "sessionid": "t"}) + ",extra"
    bad = log_line({"requestdate": "2026-02-30 10:00:00", "requestmode": " 1", "adprice": "inf"})
    lines = make_lines(spark, [good, bad, good, "short,line", "", late], "a.log.bz2")
    again = make_lines(spark, [good, bad], "a-resend.log.bz2").withColumn(
        "file_mtime", F.expr("file_mtime + interval 1 hour")
    )
    other = make_lines(spark, [good], "b.log.bz2")
    rows = load_validated(lines.unionByName(again).unionByName(other), scratch).collect()
    got = {(r.file_name[:3], r.line_no): (r.outcome, r.bad_fields) for r in rows}
    damaged = ("damaged", ["requestdate", "adprice", "requestmode"])
    assert {k: (o, sorted(b)) for k, (o, b) in got.items()} == {
        ("a.l", 1): ("loaded", []), ("a.l", 2): ("damaged", sorted(damaged[1])), ("a.l", 3): ("repeat", []),
        ("a.l", 4): ("short", []), ("a.l", 5): ("short", []), ("a.l", 6): ("loaded", []),
        ("a-r", 1): ("repeat", []), ("a-r", 2): ("damaged", sorted(damaged[1])), ("b.l", 1): ("loaded", []),
    }

    def stored():
        events = spark.read.parquet(f"{scratch}/events").select("file_name", "line_no", "sessionid", "event_day")
        aside = spark.read.parquet(f"{scratch}/quarantine").select("file_name", "line_no", "value", "outcome")
        return sorted(map(str, events.collect())), sorted(map(str, aside.collect()))

    first = stored()
    assert [len(part) for part in first] == [3, 4]
    load_validated(lines.unionByName(again), scratch)
    assert stored() == first


def test_copies_that_arrive_in_a_later_load_are_repeats(spark, scratch):
    line = lambda name: log_line({"requestdate": "2026-05-04 10:00:00", "sessionid": name})
    lines = make_lines(spark, [line("a"), line("b"), line("a")], "a.log.bz2")
    again = make_lines(spark, [line("a"), line("b"), line("new")], "a-resend.log.bz2")
    outcomes = lambda loaded: [r.outcome for r in loaded.orderBy("file_name", "line_no").collect()]
    assert outcomes(load_validated(lines, scratch)) == ["loaded", "loaded", "repeat"]
    assert outcomes(load_validated(again, scratch)) == ["repeat", "repeat", "loaded"]
    assert outcomes(load_validated(lines, scratch)) == ["loaded", "loaded", "repeat"]
    assert sorted(r.sessionid for r in spark.read.parquet(f"{scratch}/events").collect()) == ["a", "b", "new"]
