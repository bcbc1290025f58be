"""How many ad sessions are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlake.functions.times import event_day
from bidlake.operators.quality import event_time_utc


def peak_concurrent_sessions(log: DataFrame) -> DataFrame:
    """(appid, day, sessions, peak, peak_time): the most sessions open in the same second, per app and day.

    A session is open from its first to its last event, both included, in every app that
    one of its events names, and on all days in between.  peak_time is the earliest second
    of the day with that many.  Rows without a readable time are left out.

    Openings and closings are counted per app and second, summed up within each day, and
    the sessions still open at midnight are carried from day to day.  So no task sorts more
    than the 86,400 seconds of a day or the days of an app, however busy the app is.
    """
    named = log.where(event_time_utc().isNotNull()).groupBy("sessionid", "appid").agg(
        F.min("requestdate").alias("first"), F.max("requestdate").alias("last")
    )
    session = Window.partitionBy("sessionid")
    # Times of this form sort like their text.
    spans = named.select("appid", F.min("first").over(session).alias("first"), F.max("last").over(session).alias("last"))
    ends = spans.select("appid", F.inline(F.array(
        F.struct(F.col("first").alias("second"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("last").alias("second"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )))
    seconds = ends.groupBy("appid", event_day("second").alias("day"), "second").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    change = F.col("opened") - F.col("closed")
    # A session still counts in the second in which it closes.
    so_far = Window.partitionBy("appid", "day").orderBy("second")
    level = F.sum(change).over(so_far) + F.col("closed")
    days = seconds.withColumn("level", level).groupBy("appid", "day").agg(
        F.sum("opened").alias("opened"), F.sum(change).alias("change"),
        F.min(F.struct((-F.col("level")).alias("below"), "second")).alias("top"),
    )
    by_day = Window.partitionBy("appid").orderBy("day")
    days = days.withColumn("left_open", F.sum("change").over(by_day)).withColumn("next_day", F.lead("day").over(by_day))
    until = F.when(F.col("left_open") > 0, F.date_sub("next_day", 1)).otherwise(F.col("day"))
    own = F.col("on") == F.col("day")
    on_days = days.withColumn("on", F.explode(F.sequence("day", until))).select(
        "appid", F.col("on").alias("day"),
        F.when(own, F.col("left_open") - F.col("change")).otherwise(F.col("left_open")).alias("carried"),
        F.when(own, F.col("opened")).otherwise(0).alias("opened"),
        F.when(own, -F.col("top.below")).otherwise(0).alias("rise"),
        "top.second",
    )
    midnight = F.concat(F.col("day").cast("string"), F.lit(" 00:00:00"))
    return on_days.select(
        "appid", "day", (F.col("carried") + F.col("opened")).alias("sessions"), (F.col("carried") + F.col("rise")).alias("peak"),
        F.when(F.col("rise") > 0, F.col("second")).otherwise(midnight).alias("peak_time"),
    )


# Equivalent SQL (DuckDB): the sessions open at midnight and at every opening are counted one by one.
PEAK_CONCURRENT_SESSIONS_SQL = """
WITH timed AS (
  SELECT * FROM bid_log
  WHERE regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_cast(requestdate AS TIMESTAMP) IS NOT NULL),
sessions AS (SELECT sessionid, min(requestdate) AS first, max(requestdate) AS last FROM timed GROUP BY 1),
spans AS (SELECT DISTINCT appid, sessionid, first, last FROM timed JOIN sessions USING (sessionid)),
days AS (
  SELECT *, unnest(generate_series(CAST(first[:10] AS DATE), CAST(last[:10] AS DATE), INTERVAL 1 DAY))::DATE AS day FROM spans),
moments AS (SELECT DISTINCT appid, day, greatest(first, strftime(day, '%Y-%m-%d 00:00:00')) AS moment FROM days),
levels AS (
  SELECT m.appid, m.day, moment, count(*) AS level
  FROM moments m JOIN spans s ON s.appid = m.appid AND moment BETWEEN first AND last GROUP BY ALL)
SELECT appid, day, sessions, peak, peak_time
FROM (SELECT appid, day, count(*) AS sessions FROM days GROUP BY ALL)
JOIN (SELECT appid, day, max(level) AS peak, arg_min(moment, (-level, moment)) AS peak_time FROM levels GROUP BY ALL) USING (appid, day)
"""
