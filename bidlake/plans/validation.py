"""Validated loading: each undamaged event once in a clean table, damaged lines set aside.

The target folder holds two tables:

* `events/event_day=<day>/` - loaded lines: file_name, line_no, line_digest (of the raw text)
  and the 85 typed columns;
* `quarantine/` - short and damaged lines, unchanged, with outcome and bad_fields.

Both are only ever added to, and a line already in its table is not added
again, so a stopped or repeated load can simply be run once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions.numbers import parse_double, parse_int
from bidlake.functions.times import event_day
from bidlake.operators.quality import event_time_utc
from bidlake.plans.storage import path_exists
from bidlake.schema import FIELD_COUNT, LOG_FIELDS
from bidlake.sources.raw_log import has_full_record, parse_log_lines

LINE_KEY = ["file_name", "line_no"]
_PARSERS = {"int": parse_int, "double": parse_double}


def is_damaged(text: Column, kind: str) -> Column:
    """True for a number field that holds text other than a number; a missing number is no damage."""
    return (text != "") & _PARSERS[kind](text).isNull()


def damaged_fields(fields: Column, count: int = FIELD_COUNT) -> Column:
    """Names of the unreadable ones among the first `count` fields of a split line, in column order.

    These are damaged numbers, and a request time that is no real date-time.
    """

    def damaged(fields: Column) -> Column:
        checks = []
        for position, (name, kind) in enumerate(LOG_FIELDS[:count]):
            text = F.get(fields, F.lit(position))
            if kind in _PARSERS:
                checks.append(F.when(is_damaged(text, kind), F.lit(name)))
            elif name == "requestdate":
                checks.append(F.when(event_time_utc(text).isNull(), F.lit(name)))
        return F.array_compact(F.array(*checks))

    # As the argument of a function the fields are computed once, not for every check.
    return F.get(F.transform(F.array(fields), damaged), F.lit(0))


def line_outcomes(lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The lines with `outcome` (short, damaged, repeat or loaded), `bad_fields` and `is_stored`.

    Of equal lines in a file and its re-sent copy, the first delivered is loaded, unless
    `stored`, the table of loaded lines so far, holds one of them: then that one counts,
    and is_stored is true for it.

    Lines are compared by the SHA-256 digest of their text.  Equal digests are combined in
    each task before they are shuffled, so a line repeated very often stays small.
    """
    full = has_full_record(F.col("value"))
    name = F.regexp_replace("file_name", r"-resend\.log\.bz2\z", ".log.bz2").alias("original")
    place = lambda is_new, landed: F.struct(
        F.lit(is_new).alias("is_new"), landed.alias("file_mtime"), "file_name", F.col("line_no").cast("long").alias("line_no")
    ).alias("at")
    landed = F.col("file_mtime").cast("timestamp")
    judged = lines.withColumn("line_digest", F.when(full, F.unhex(F.sha2("value", 256))))
    texts = judged.where(full).select(name, "line_digest", place(True, landed))
    if stored is not None:
        texts = texts.unionByName(stored.select(name, "line_digest", place(False, F.lit(None).cast("timestamp"))))
    first = texts.groupBy("original", "line_digest").agg(F.min("at").alias("at")).select(
        "at.file_name", "at.line_no", (~F.col("at.is_new")).alias("is_stored")
    )
    none = F.array().cast("array<string>")
    judged = judged.withColumn("bad_fields", F.when(full, damaged_fields(F.split("value", ",", -1))).otherwise(none))
    outcome = (
        F.when(~full, "short").when(F.size("bad_fields") > 0, "damaged")
        .when(F.col("is_stored").isNotNull(), "loaded").otherwise("repeat")
    )
    return judged.join(first, LINE_KEY, "left").withColumn("outcome", outcome)


def _stored(spark: SparkSession, table: str) -> DataFrame | None:
    return spark.read.parquet(table) if path_exists(spark, f"{table}/_SUCCESS") else None


def load_validated(lines: DataFrame, root: str) -> DataFrame:
    """Add the lines to the tables under `root` and return every line with its outcome.

    A line that was loaded before keeps its outcome, and copies of it that arrive later,
    also in a file delivered again under its '-resend' name, are repeats.
    """
    spark, events, quarantine = lines.sparkSession, f"{root}/events", f"{root}/quarantine"
    outcomes = line_outcomes(lines, _stored(spark, events)).checkpoint(eager=True)
    new = outcomes.where((F.col("outcome") == "loaded") & ~F.col("is_stored"))
    if not new.isEmpty():
        rows = parse_log_lines(new, [*LINE_KEY, "line_digest"]).withColumn("event_day", event_day())
        # Few files per day, and large days in several.
        rows.hint("rebalance", F.col("event_day")).write.mode("append").partitionBy("event_day").parquet(events)

    aside = outcomes.where(F.col("outcome").isin("short", "damaged")).select(*LINE_KEY, "value", "outcome", "bad_fields")
    known = _stored(spark, quarantine)
    if known is not None:
        aside = aside.join(known.select(*LINE_KEY), LINE_KEY, "left_anti")
    if not aside.isEmpty():
        aside.write.mode("append").parquet(quarantine)
    return outcomes.drop("line_digest", "is_stored")
