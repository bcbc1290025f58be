"""Repaired places and shifted lines against plain versions that try everything."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

from builders import log_line, make_lines, make_log
from bidlake.operators.places import repair_place_names
from bidlake.plans import reports
from bidlake.plans.shifted_lines import KEYWORDS, NAME, repair_shifted_lines
from bidlake.plans.validation import load_validated
from bidlake.schema import LOG_COLUMNS

DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def degrees(text, limit):
    if text is None or not DECIMAL.fullmatch(text) or not text.isascii() or abs(float(text)) > limit:
        return None
    return float(text)


def plain_places(rows):
    """(province, city) of every row, each compared with all places."""
    seen = defaultdict(list)
    located = []
    for province, city, longitude, lat in rows:
        x, y = degrees(longitude, 180), degrees(lat, 90)
        at = None if x is None or y is None else (x, y)
        names = tuple(n if n is None else n.strip(" ") for n in (province, city))
        located.append((names, at))
        if all(names) and at:
            seen[names].append(at)
    centres = {n: (math.fsum(a for a, _ in p) / len(p), math.fsum(b for _, b in p) / len(p)) for n, p in seen.items()}

    def distance(a, b):
        (x1, y1), (x2, y2) = (map(math.radians, p) for p in (a, b))
        return math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2

    out = []
    for names, at in located:
        if at and not all(names):
            fits = [n for n in centres if all(not own or own == other for own, other in zip(names, n))]
            names = min(fits, key=lambda n: (distance(at, centres[n]), n), default=names)
        out.append(names)
    return out


def check_places(spark, rows, **settings):
    columns = ["provincename", "cityname", "longitude", "lat"]
    log = make_log(spark, [dict(zip(columns, r), sessionid=str(i)) for i, r in enumerate(rows)])
    repaired = repair_place_names(log, **settings)
    assert repaired.columns == LOG_COLUMNS
    got = {int(r.sessionid): (r.provincename, r.cityname) for r in repaired.collect()}
    assert got == dict(enumerate(plain_places(rows)))


def test_places_around_the_globe(spark):
    rnd = random.Random(3)
    homes = [(f"p{i % 7}", f"c{i}", rnd.uniform(-180, 180), math.degrees(math.asin(rnd.uniform(-1, 1)))) for i in range(60)]
    homes += [("p0", "near", 10.0, 10.0), ("p1", "nearer", 10.001, 10.0), ("p2", "pole", 0.0, 90.0), ("p3", "edge", 179.9, 0.0)]
    rows = [(p, c, f"{x:.4f}", f"{y:.4f}") for p, c, x, y in homes for _ in range(2)]
    for _ in range(300):
        province, city, _, _ = rnd.choice(homes)
        keep = rnd.choice([("", ""), (province, ""), ("", city), (None, None), (" ", city), ("unheard", "")])
        rows.append((*keep, f"{rnd.uniform(-180, 180):.3f}", f"{rnd.uniform(-90, 90):.3f}"))
    rows += [("", "", "-179.95", "0"), ("", "", "10.0004", "10"), ("", "", "90", "-90")] * 5
    check_places(spark, rows)
    check_places(spark, rows, hot_above=3)


def test_odd_places(spark):
    rows = [
        (" A ", "x", "1", "1"), ("A", "x ", "3", "1"), ("B", "y", "2", "1"), ("C", "z", "2", "1"), ("D", "nowhere", "", ""),
        ("", "", "2", "1"), ("", "", "2.", "1"), ("", "", "+2", "1"), ("", "", "181", "1"), ("", "", "２", "1"), ("", "", None, "1"),
        (None, " ", "", ""), ("", "nowhere", "2", "1"), ("C", None, "2", "1"), ("\tA", "x", "1", "1"), ("A", "", "1", "1"),
    ]
    check_places(spark, rows)
    check_places(spark, rows[5:7])


def test_places_are_found_without_comparing_all_pairs(spark, sf001):
    plan = reports.repair_place_names(spark, sf001)._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def plain_reading(fields, damage_of):
    """The least damaged of all readings, each written out in full."""
    spare, best = len(fields) - 85, None
    for joined in range(spare + 1):
        for in_name in range(joined + 1):
            moved = fields[:NAME] + [",".join(fields[NAME : NAME + in_name + 1])]
            rest = fields[NAME + in_name + 1 :]
            between = KEYWORDS - NAME - 1
            moved += rest[:between] + [",".join(rest[between : between + joined - in_name + 1])]
            moved += rest[between + joined - in_name + 1 :][: 85 - KEYWORDS - 1]
            key = (damage_of(moved), joined, in_name)
            if best is None or key < best[0]:
                best = key, moved, spare - joined
    return best


def test_shifted_lines(spark, scratch):
    rnd = random.Random(9)
    values = {
        "sessionid": "s", "requestdate": "2026-05-04 10:00:00", "appname": "App", "client": 2, "requestmode": 1, "winprice": 12.5,
        "bidprice": 3.0, "keywords": "a", "callbackdate": "2026-05-04 11:00:00", "mediatype": 4, "longitude": "1.5", "provincename": "P",
        "iswin": 1, "ispid": 3, "networkmannername": "wifi", "adspacetypename": "banner", "device": "phone", "title": "t",
    }
    lines = [log_line(values), "too,short", log_line({}) + "," * 9]
    for _ in range(60):
        own = dict(values, appname=",".join(["App", "1", "", "x y"][: rnd.randrange(1, 5)]), keywords=",".join(["k", "7", ""][: rnd.randrange(1, 4)]))
        if rnd.random() < 0.3:
            own["client"] = "broken"
        if rnd.random() < 0.3:
            own["callbackdate"] = rnd.choice(["", "soon"])
        lines.append(log_line(own) + rnd.choice(["", "", ",extra", ",1,2"]))
    table = make_lines(spark, lines)
    got = {r.line_no: r for r in repair_shifted_lines(table).collect()}
    assert set(got) == {i for i, line in enumerate(lines, 1) if line.count(",") >= 84}

    # Damage is told by the loader, once for every reading of every line.
    readings = set()
    for line in lines:
        plain_reading(line.split(","), lambda f: readings.add(",".join(x.replace(",", ";") for x in f)) or 0) if line.count(",") >= 84 else None
    texts = sorted(readings)
    judged = load_validated(make_lines(spark, texts), scratch).collect()
    damage = {texts[r.line_no - 1]: len(r.bad_fields) for r in judged}
    late = LOG_COLUMNS.index("callbackdate")

    def damage_of(fields):
        text = ",".join(x.replace(",", ";") for x in fields)
        return damage[text] + (fields[late] not in ("", "2026-05-04 11:00:00"))

    for number, row in got.items():
        (least, joined, _), fields, surplus = plain_reading(lines[number - 1].split(","), damage_of)
        assert (row.damage, row.joined, row.surplus) == (least, joined, surplus)
        assert [row.appname, row.keywords, row.device, row.title] == [
            fields[LOG_COLUMNS.index(c)] for c in ("appname", "keywords", "device", "title")
        ]


def test_lines_with_85_fields_parse_as_before(spark, sf001):
    from bidlake.plans import tables
    from bidlake.sources.raw_log import field_count, parse_log_lines
    from pyspark.sql import functions as F

    lines = tables.log_lines(spark, sf001).where(field_count(F.col("value")) == 85)
    same = repair_shifted_lines(lines).select("file_name", "line_no", *LOG_COLUMNS)
    assert same.exceptAll(parse_log_lines(lines, ["file_name", "line_no"])).isEmpty()
