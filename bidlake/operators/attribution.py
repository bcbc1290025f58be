"""Tie clicks to the impressions that earned them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlake.functions.tags import known_user
from bidlake.operators.quality import distinct_log, event_time_utc


def click_attribution(log: DataFrame) -> DataFrame:
    """One row per click, with the same user's latest impression of that order up to then.

    Clicks and impressions are effective events of an order with a readable time.  Clicks
    that are equal in every column are one re-sent click.  Among impressions of the same
    second the one with the smallest sessionid, then the smallest appid, counts.  The
    impression columns are NULL if there is none or the user is unknown.

    Clicks and impressions are first reduced to one row per user, order and second.  One
    sorted pass over those finds the impression for each second with clicks, so even a
    device id that a third of all events share has no more rows than the log has seconds.
    """
    counted = (F.col("iseffective") == 1) & (F.col("adorderid") != 0) & event_time_utc().isNotNull()
    events = log.where(counted)
    clicks = distinct_log(events.where(F.col("requestmode") == 3)).select(
        "sessionid", "adorderid", known_user().alias("user_key"), F.col("requestdate").alias("click_time")
    )
    own = F.when(F.col("requestmode") == 2, F.struct(
        F.col("requestdate").alias("impression_time"), F.col("sessionid").alias("impression_sessionid"),
        F.col("appid").alias("impression_appid"),
    ))
    # Times of this form sort like their text.
    seconds = (
        events.where(F.col("requestmode").isin(2, 3))
        .groupBy(known_user().alias("user_key"), "adorderid", F.col("requestdate").alias("click_time"))
        .agg(F.min(own).alias("own"), F.max(F.col("requestmode") == 3).alias("has_click"))
        .where(F.col("user_key").isNotNull())
    )
    so_far = Window.partitionBy("user_key", "adorderid").orderBy("click_time")
    latest = seconds.withColumn("impression", F.last("own", ignorenulls=True).over(so_far)).where("has_click")
    known = clicks.where(F.col("user_key").isNotNull()).join(
        latest.select("user_key", "adorderid", "click_time", "impression"), ["user_key", "adorderid", "click_time"], "left"
    )
    unknown = clicks.where(F.col("user_key").isNull()).withColumn("impression", F.lit(None).cast(known.schema["impression"].dataType))
    return known.unionByName(unknown).select("sessionid", "adorderid", "user_key", "click_time", "impression.*")


# Equivalent SQL (DuckDB): every click joined with all earlier impressions of its user and order.
CLICK_ATTRIBUTION_SQL = """
WITH events AS (
  SELECT *, coalesce(nullif(imei, ''), nullif(mac, ''), nullif(idfa, ''), nullif(androidid, ''), nullif(openudid, '')) AS user_key
  FROM bid_log
  WHERE iseffective = 1 AND adorderid <> 0
    AND regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_cast(requestdate AS TIMESTAMP) IS NOT NULL),
clicks AS (SELECT *, row_number() OVER () AS n FROM (SELECT DISTINCT * FROM events WHERE requestmode = 3)),
seen AS (SELECT * FROM events WHERE requestmode = 2)
SELECT sessionid, adorderid, user_key, click_time, impression_time, impression_sessionid, impression_appid FROM (
  SELECT c.n, c.sessionid, c.adorderid, c.user_key, c.requestdate AS click_time, i.requestdate AS impression_time,
    i.sessionid AS impression_sessionid, i.appid AS impression_appid,
    row_number() OVER (PARTITION BY c.n ORDER BY i.requestdate DESC NULLS LAST, i.sessionid, i.appid) AS place
  FROM clicks c LEFT JOIN seen i
    ON i.user_key = c.user_key AND i.adorderid = c.adorderid AND i.requestdate <= c.requestdate)
WHERE place = 1
"""
