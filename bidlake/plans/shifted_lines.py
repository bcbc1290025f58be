"""Recover log lines in which a comma inside a value shifted all later fields.

Only two columns hold free text with commas: the app name and the keywords.  A line
with more than 85 fields may therefore be read in several ways, depending on how many
of its fields each of the two takes; what is left at the end is surplus.  The best
reading is the one whose numbers and times are readable.

Fields up to the app name never move.  Those between the two text columns move by what
the app name takes, those after the keywords by what both take.  Their damage is thus
counted once for every shift, and one pass over the shifts finds the best pair, so the
cost grows with the length of a line and not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.operators.quality import event_time_utc
from bidlake.plans.validation import LINE_KEY, damaged_fields, is_damaged
from bidlake.schema import FIELD_COUNT, LOG_COLUMNS, LOG_FIELDS
from bidlake.sources.raw_log import has_full_record, typed_log

NAME, KEYWORDS = LOG_COLUMNS.index("appname"), LOG_COLUMNS.index("keywords")
_KIND = dict(LOG_FIELDS)


def _bad_callback(text: Column) -> Column:
    return ((text != "") & event_time_utc(text).isNull()).cast("int")


def _damage_at(shift: Column, first: int, last: int) -> Column:
    """How many of the columns first to last - 1 are unreadable if their fields lie `shift` places later."""
    flags = [
        F.get(F.col(f"_bad_{_KIND[LOG_COLUMNS[i]]}"), shift + i) for i in range(first, last)
        if _KIND[LOG_COLUMNS[i]] != "string"
    ]
    if first <= LOG_COLUMNS.index("callbackdate") < last:
        flags.append(_bad_callback(F.get(F.col("_split"), shift + LOG_COLUMNS.index("callbackdate"))))
    return sum(flags[1:], flags[0])


def _best_reading() -> Column:
    """(damage, joined, in_name) of the moved fields: the least of all readings, in this order."""
    shifts = F.sequence(F.lit(0), F.size("_split") - FIELD_COUNT)
    between = F.transform(shifts, lambda s: _damage_at(s, NAME + 1, KEYWORDS))
    after = F.transform(shifts, lambda s: _damage_at(s, KEYWORDS + 1, FIELD_COUNT))

    def reading(damage: Column, joined: Column, in_name: Column) -> Column:
        return F.struct(damage.alias("damage"), joined.alias("joined"), in_name.alias("in_name"))

    def name_part(damage: Column, in_name: Column) -> Column:
        return F.struct(damage.alias("damage"), in_name.alias("in_name"))

    def step(state: Column, both: Column) -> Column:
        # The app name takes at most what both columns take together.
        name = F.least(state["name"], name_part(both["between"], both["shift"]))
        whole = reading(name["damage"] + both["after"], both["shift"], name["in_name"])
        return F.struct(name.alias("name"), F.least(state["best"], whole).alias("best"))

    most = F.lit(2**31 - 1)
    start = F.struct(name_part(most, most).alias("name"), reading(most, most, most).alias("best"))
    steps = F.arrays_zip(between.alias("between"), after.alias("after"), shifts.alias("shift"))
    return F.aggregate(steps, start, step, lambda state: state["best"])


def _joined(start: Column | int, count: Column) -> Column:
    """`count` neighbouring fields as one."""
    return F.array(F.array_join(F.slice("_split", F.lit(start) if isinstance(start, int) else start, count), ","))


def repair_shifted_lines(lines: DataFrame) -> DataFrame:
    """Every line with 85 or more fields as a typed row, each value in its own column.

    Returns file_name, line_no, joined (fields taken beyond one per column), surplus
    (fields left at the end), damage (unreadable fields, and 1 for a callbackdate that is
    neither empty nor a real time) and the 85 columns of the log.

    Of all readings the least damaged one counts; ties go to the one with the fewest
    joined fields, then to the one with the fewest in the app name.  A line of exactly 85
    fields has one reading, which is the usual one.  Repeated lines stay.
    """
    full = lines.where(has_full_record(F.col("value"))).select(*LINE_KEY, F.split("value", ",", -1).alias("_split"))
    size = F.size("_split")
    exact = full.where(size == FIELD_COUNT)
    callback = _bad_callback(F.get("_split", F.lit(LOG_COLUMNS.index("callbackdate"))))
    exact = exact.select(
        *LINE_KEY, F.lit(0).alias("joined"), F.lit(0).alias("surplus"),
        (F.size(damaged_fields(F.col("_split"))) + callback).alias("damage"), F.col("_split").alias("_fields"),
    )

    flags = {
        "_bad_int": F.transform("_split", lambda f: is_damaged(f, "int").cast("int")),
        "_bad_double": F.transform("_split", lambda f: is_damaged(f, "double").cast("int")),
    }
    moved = full.where(size > FIELD_COUNT).withColumns(flags).withColumn("best", _best_reading())
    in_name, joined = F.col("best.in_name"), F.col("best.joined")
    fields = F.concat(
        F.slice("_split", 1, NAME), _joined(NAME + 1, in_name + 1),
        F.slice("_split", in_name + NAME + 2, F.lit(KEYWORDS - NAME - 1)), _joined(in_name + KEYWORDS + 1, joined - in_name + 1),
        F.slice("_split", joined + KEYWORDS + 2, F.lit(FIELD_COUNT - KEYWORDS - 1)),
    )
    moved = moved.select(
        *LINE_KEY, joined.alias("joined"), (size - FIELD_COUNT - joined).alias("surplus"),
        (F.size(damaged_fields(F.slice("_split", 1, NAME), NAME)) + F.col("best.damage")).alias("damage"), fields.alias("_fields"),
    )
    return typed_log(exact.unionByName(moved), [*LINE_KEY, "joined", "surplus", "damage"])
