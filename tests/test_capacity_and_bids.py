"""Open sessions, win rates and shared audiences against plain versions that try everything."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

from builders import make_log
from compare import duck_rows
from bidlake.operators.bidding import win_rate_curve
from bidlake.operators.capacity import peak_concurrent_sessions
from bidlake.operators.reach import app_audience_overlap
from bidlake.plans import reports as R

START = datetime(2026, 2, 27, 23, 59, 50)


def plain_peaks(events):
    """Count the open sessions of every single second."""
    times, apps = defaultdict(list), defaultdict(set)
    for session, app, time in events:
        times[session].append(time)
        apps[session].add(app)
    open_at, on_day = defaultdict(int), defaultdict(set)
    for session, seen in times.items():
        for app in apps[session]:
            for n in range(int((max(seen) - min(seen)).total_seconds()) + 1):
                now = min(seen) + timedelta(seconds=n)
                open_at[app, now] += 1
                on_day[app, now.date()].add(session)
    out = {}
    for (app, day), sessions in on_day.items():
        level, _, time = max((n, -t.timestamp(), t) for (a, t), n in open_at.items() if a == app and t.date() == day)
        out[app, day] = (len(sessions), level, str(time))
    return out


def test_open_sessions_of_every_second(spark):
    rnd = random.Random(4)
    events = [(f"s{rnd.randrange(25)}", rnd.choice(["", "a", "b"]), START + timedelta(seconds=rnd.randrange(20))) for _ in range(60)]
    # Open over a whole day without events, closed in the last second of a day, and alone.
    events += [("long", "c", START), ("long", "c", START + timedelta(days=2)), ("x", "d", datetime(2026, 2, 28, 23, 59, 59)),
               ("x", "d", START), ("y", "d", datetime(2026, 3, 1)), ("z", "e", START)]
    rows = [{"sessionid": s, "appid": a, "requestdate": str(t)} for s, a, t in events + events[:9]]
    rows += [{"sessionid": "long", "appid": "f", "requestdate": "2026-02-30 00:00:00"}, {"sessionid": "s1", "appid": "g", "requestdate": ""}]
    got = {(r.appid, r.day): (r.sessions, r.peak, r.peak_time) for r in peak_concurrent_sessions(make_log(spark, rows)).collect()}
    assert got == plain_peaks(events)


def plain_curve(prices):
    """The highest, over all starts, of the lowest mean from there to any later end."""
    order = sorted(prices)
    mean = lambda part: Fraction(sum(prices[p][1] for p in part), sum(prices[p][0] for p in part))
    return {
        p: max(min(mean(order[a : b + 1]) for b in range(i, len(order))) for a in range(i + 1)) for i, p in enumerate(order)
    }


def test_win_rates_pooled_in_any_number_of_ranges(spark):
    rnd = random.Random(8)
    bid = {"iseffective": 1, "isbilling": 1, "isbid": 1, "adorderid": 7}
    rows = []
    for _ in range(500):
        price = rnd.choice([-0.0, 0.0, *range(1, 40), 1e300, float("inf")])
        rows.append(bid | {"bidprice": float(price), "iswin": int(rnd.random() < min(price, 40) / 50)})
    prices = defaultdict(lambda: [0, 0])
    for r in rows:
        prices[r["bidprice"] + 0.0][0] += 1
        prices[r["bidprice"] + 0.0][1] += r["iswin"]
    odd = [bid | {"bidprice": float("nan"), "iswin": 1}, bid | {"bidprice": None}, {"bidprice": 3.0, "iswin": 1}]
    log = make_log(spark, rows + odd)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    for together in ("true", "false"):
        spark.conf.set(coalesce, together)
        try:
            got = {r.bidprice: r for r in win_rate_curve(log).collect()}
        finally:
            spark.conf.unset(coalesce)
        assert {p: [r.bids, r.won] for p, r in got.items()} == dict(prices)
        assert {p: r.win_chance for p, r in got.items()} == {p: float(c) for p, c in plain_curve(prices).items()}
    assert win_rate_curve(make_log(spark, odd)).isEmpty()


def test_small_audiences_are_exact(spark):
    rows = [{"appid": a, "imei": u} for a, users in {"a": "uvw", "b": "vwx", "": "u", "é": "yy"}.items() for u in users]
    rows += [{"appid": "none", "imei": None}] * 2 + [{"appid": "rare", "imei": "u"}]
    got = sorted(tuple(r) for r in app_audience_overlap(make_log(spark, rows), one_in=6).collect())
    assert got == [
        ("a", "b", 3, 3, 2), ("a", "none", 3, 0, 0), ("a", "é", 3, 1, 0), ("b", "none", 3, 0, 0), ("b", "é", 3, 1, 0), ("none", "é", 0, 1, 0),
    ]
    assert app_audience_overlap(make_log(spark, [])).isEmpty()


def test_audiences_are_close_to_exact_counts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    user = "coalesce(nullif(imei, ''), nullif(mac, ''), nullif(idfa, ''), nullif(androidid, ''), nullif(openudid, ''))"
    _, rows = duck_rows(folder, f"SELECT appid, list(DISTINCT {user}) FILTER ({user} IS NOT NULL) FROM bid_log "
                                "WHERE appid <> '' GROUP BY 1 HAVING count(*) * 1000 >= (SELECT count(*) FROM bid_log)")
    users = {app: set(ids or []) for app, ids in rows}
    got = R.app_audience_overlap(spark, folder).collect()
    assert len(got) == len(users) * (len(users) - 1) // 2 == len({(r.app_a, r.app_b) for r in got})
    for r in got:
        a, b = users[r.app_a], users[r.app_b]
        for estimate, exact, base in ((r.users_a_est, a, a), (r.users_b_est, b, b), (r.shared_est, a & b, a | b)):
            assert abs(estimate - len(exact)) <= (1 if len(base) < 100 else 0.05 * len(base))
