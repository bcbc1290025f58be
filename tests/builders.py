"""Builders for small made-up logs and dictionaries used by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlake.schema import LOG_FIELDS, LOG_SCHEMA

_DEFAULTS = {"string": "", "int": 0, "double": 0.0}


def make_log(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A typed log: listed columns as given, every other column '' or 0."""
    full = [tuple(r.get(n, _DEFAULTS[k]) for n, k in LOG_FIELDS) for r in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


def log_line(values: dict) -> str:
    """A raw 85-field line with the given fields set and the rest empty."""
    fields = []
    for name, kind in LOG_FIELDS:
        value = values.get(name, "")
        fields.append(value if isinstance(value, str) else repr(value) if kind == "double" else str(value))
    return ",".join(fields)


def make_lines(spark: SparkSession, lines: list[str], file_name: str = "f.log") -> DataFrame:
    rows = [(file_name, i + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string").selectExpr(
        "file_name", "timestamp'2026-05-05 00:00:00' AS file_mtime", "line_no", "value"
    )


def make_dict_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], "line_no bigint, value string")


# The eight-event golden log: each row separates an intended rule from a likely
# misreading (blank vs placeholder names, stage 4, bid-and-win, missing ids).
GOLDEN_COLUMNS = [
    "provincename", "cityname", "requestmode", "processnode", "iseffective", "isbilling", "isbid",
    "iswin", "adorderid", "winprice", "adpayment", "appid", "appname", "imei", "mac", "idfa",
    "androidid", "openudid", "adspacetype", "adspacetypename", "adplatformproviderid",
]
GOLDEN_ROWS = [
    ("A", "x", 1, 1, 0, 0, 0, 0, 0, 0.0, 0.0, "a1", "", "i1", "m9", "", "", "", 1, "banner", 1),
    ("A", "x", 1, 2, 1, 1, 1, 1, 7, 2000.0, 1000.0, "a1", "其他", "i1", "", "", "", "", 1, "banner", 1),
    ("A", "x", 1, 3, 1, 1, 0, 1, 7, 500.0, 250.0, "a1", "Maps", "i1", "", "", "", "", 1, "banner", 1),
    ("A", "y", 1, 4, 1, 1, 1, 0, 0, 900.0, 900.0, "a9", "", "", "", "", "d1", "o1", 12, "video", 5),
    ("A", "y", 2, 0, 1, 0, 0, 0, 0, 0.0, 0.0, "a9", "其他", "", "", "", "", "", 1, "banner", 1),
    ("B", "x", 3, 0, 1, 1, 0, 0, 0, 0.0, 0.0, "", "Chat", "", "m1", "", "", "", 123, "splash", 2),
    ("B", "x", 1, 0, 0, 0, 0, 0, 0, 0.0, 0.0, "", "", "i2", "", "", "", "", 1, "banner", 1),
    ("B", "z", 1, 2, 0, 0, 0, 0, 0, 0.0, 0.0, "a2", "其他", "", "", "f1", "", "", 9, "banner", 3),
]
GOLDEN_DICT = ["a1:Maps", "a2:null", "a3:Idle"]


def golden_log(spark: SparkSession) -> DataFrame:
    return make_log(spark, [dict(zip(GOLDEN_COLUMNS, row)) for row in GOLDEN_ROWS])
