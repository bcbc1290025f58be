"""Days and weeks of event times, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_day(requestdate: str = "requestdate") -> Column:
    """The day in the first ten characters of an event time, or NULL if they are no real date."""
    text = F.substring(F.col(requestdate), 1, 10)
    well_formed = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~text.startswith("0000")
    return F.when(well_formed, text.try_cast("date"))


def day_of_epoch_second(seconds: Column) -> Column:
    """The UTC day that holds a second counted from 1970."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / F.lit(86_400)).cast("int"))


def iso_week(day: Column) -> Column:
    """The ISO 8601 week of a day, such as '2026-W01'; it carries the week's own year."""
    year = F.extract(F.lit("YEAROFWEEK"), day).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-W"), F.lpad(F.weekofyear(day).cast("string"), 2, "0"))
