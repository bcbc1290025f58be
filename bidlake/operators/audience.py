"""How users return, how sessions proceed and how often users see an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlake.functions import metrics as M
from bidlake.functions.tags import known_user
from bidlake.functions.times import day_of_epoch_second, event_day
from bidlake.operators.quality import distinct_log, event_time_utc


def user_retention(events: DataFrame) -> DataFrame:
    """Per day on which users were first seen: how many came back how many days later.

    A user's days are combined into one set before the shuffle, so a user with
    very many events costs no more than the days of the log.
    """
    seen = events.select(known_user().alias("user"), event_day().alias("day")).dropna()
    users = seen.groupBy("user").agg(F.min("day").alias("cohort_day"), F.collect_set("day").alias("days"))
    returns = (
        users.select("cohort_day", F.explode("days").alias("day"))
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    # Everyone in a cohort is seen on its first day, which is the largest count.
    return returns.withColumn("cohort_users", F.max("users").over(Window.partitionBy("cohort_day")))


def session_funnel(log: DataFrame) -> DataFrame:
    """Per day: sessions, those that reached a request, an impression and a click, and the mean time to click.

    A step counts from the time of the step before it.  Each session keeps its
    distinct impression and click seconds, combined before the shuffle, so even
    a session with very many events stays as small as the time it spans.
    """
    effective, mode = M.effective(), F.col("requestmode")
    timed = log.select(
        "sessionid", F.unix_seconds(event_time_utc()).alias("t"),
        (mode == 1).alias("is_request"),
        (effective & (mode == 2)).alias("is_impression"),
        (effective & (mode == 3)).alias("is_click"),
    ).where(F.col("t").isNotNull())
    sessions = timed.groupBy("sessionid").agg(
        F.min("t").alias("start"),
        F.min(F.when(F.col("is_request"), F.col("t"))).alias("request"),
        F.collect_set(F.when(F.col("is_impression"), F.col("t"))).alias("impressions"),
        F.collect_set(F.when(F.col("is_click"), F.col("t"))).alias("clicks"),
    )
    shown = sessions.withColumn(
        "impression", F.array_min(F.filter("impressions", lambda t: t >= F.col("request")))
    )
    steps = shown.withColumn("click", F.array_min(F.filter("clicks", lambda t: t >= F.col("impression"))))
    return steps.groupBy(day_of_epoch_second(F.col("start")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("request").alias("requested"),
        F.count("impression").alias("shown"),
        F.count("click").alias("clicked"),
        F.avg(F.col("click") - F.col("request")).alias("avg_seconds_to_click"),
    )


def ad_frequency(log: DataFrame) -> DataFrame:
    """Per ad order and number of exposures: users, those who clicked, and their clicks.

    Re-sent events count once.  Only the impressions of orders by known users
    are compared in full, as no other row can change the report.
    """
    is_exposure = M.effective() & F.col("requestmode").isin(2, 3)
    exposures = log.where((F.col("adorderid") != 0) & is_exposure & known_user().isNotNull())
    per_user = distinct_log(exposures).groupBy("adorderid", known_user().alias("user")).agg(
        F.count(F.lit(1)).alias("exposures"), F.count_if(F.col("requestmode") == 3).alias("clicks")
    )
    return per_user.groupBy("adorderid", "exposures").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("clicks") > 0).alias("clicking_users"),
        F.sum("clicks").alias("clicks"),
    )


# Equivalent SQL (DuckDB), used by the tests.
_USER = (
    "coalesce(nullif(imei, ''), nullif(mac, ''), nullif(idfa, ''), nullif(androidid, ''), nullif(openudid, ''))"
)
_DAY = (
    "CASE WHEN regexp_full_match(requestdate[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_cast(requestdate[1:10] AS DATE) END"
)
ALL_EVENTS_SQL = " UNION ALL ".join(
    f"SELECT {_DAY} AS day, provincename, cityname, {_USER} AS usr FROM {table}" for table in ("bid_log", "log_archive")
)
USER_RETENTION_SQL = f"""
WITH seen AS (SELECT DISTINCT usr, day FROM ({ALL_EVENTS_SQL}) WHERE usr IS NOT NULL AND day IS NOT NULL),
first AS (SELECT usr, min(day) AS cohort_day FROM seen GROUP BY usr),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM first GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, count(*) AS users,
       any_value(cohort_users) AS cohort_users
FROM seen JOIN first USING (usr) JOIN sizes USING (cohort_day) GROUP BY 1, 2
"""
SESSION_FUNNEL_SQL = """
WITH timed AS (
  SELECT sessionid, requestmode AS mode, iseffective = 1 AS eff, CASE
    WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END AS t
  FROM bid_log),
starts AS (
  SELECT sessionid, min(t) AS start, min(t) FILTER (mode = 1) AS request
  FROM timed WHERE t IS NOT NULL GROUP BY sessionid),
shown AS (
  SELECT sessionid, min(t) AS impression FROM timed JOIN starts USING (sessionid)
  WHERE eff AND mode = 2 AND t >= request GROUP BY sessionid),
clicked AS (
  SELECT sessionid, min(t) AS click FROM timed JOIN shown USING (sessionid)
  WHERE eff AND mode = 3 AND t >= impression GROUP BY sessionid)
SELECT CAST(start AS DATE) AS day, count(*) AS sessions, count(request) AS requested, count(impression) AS shown,
       count(click) AS clicked, avg(epoch(click) - epoch(request)) AS avg_seconds_to_click
FROM starts LEFT JOIN shown USING (sessionid) LEFT JOIN clicked USING (sessionid) GROUP BY 1
"""
AD_FREQUENCY_SQL = f"""
SELECT adorderid, exposures, count(*) AS users, CAST(count_if(clicks > 0) AS BIGINT) AS clicking_users,
       CAST(sum(clicks) AS BIGINT) AS clicks
FROM (SELECT adorderid, {_USER} AS usr, CAST(count_if(iseffective = 1 AND requestmode IN (2, 3)) AS BIGINT) AS exposures,
             count_if(iseffective = 1 AND requestmode = 3) AS clicks
      FROM (SELECT DISTINCT * FROM bid_log) WHERE adorderid <> 0 GROUP BY 1, 2)
WHERE usr IS NOT NULL AND exposures > 0 GROUP BY 1, 2
"""
