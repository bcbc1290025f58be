"""Audience reach, heavy hitters, price quantiles and per-province top lists.

Exact distinct counts shuffle one row per distinct (group, user).  The
estimated variants keep a fixed-size HyperLogLog sketch per group instead, so
their shuffle is one sketch per group and task whatever the audience size, and
sketches merge across days or batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.functions import metrics as M
from bidlake.functions import tags as TG
from bidlake.functions.tags import known_user
from bidlake.functions.times import event_day, iso_week
from bidlake.operators.joins import bounded_broadcast
from bidlake.plans.storage import read_all_snapshots, write_snapshot
from bidlake.schema import UNKNOWN

GEO = ["provincename", "cityname"]

# HyperLogLog precision: 2^14 registers give about 0.8% standard error, well
# inside a 5% bound; small audiences stay exact in the sketch's list mode.
HLL_LG_CONFIG_K = 14

# Theta sketches can be intersected: 2^13 entries give about 1.1% standard error, measured
# against the users of both sides together, and sets of up to that size are exact.
THETA_LG_ENTRIES = 13


def _known_user():
    key = TG.user_key()
    return F.when(key != UNKNOWN, key)


def user_reach(log: DataFrame, by: list[str]) -> DataFrame:
    """Events and distinct known users per group (exact)."""
    keyed = log.select(*by, _known_user().alias("_user"))
    per_user = keyed.groupBy(*by, "_user").agg(F.count(F.lit(1)).alias("_events"))
    return per_user.groupBy(*by).agg(
        F.sum("_events").alias("events"), F.count("_user").alias("users")
    )


def city_user_reach(log: DataFrame) -> DataFrame:
    return user_reach(log, GEO)


def app_user_reach(log: DataFrame) -> DataFrame:
    return user_reach(log.where(F.col("appid") != ""), ["appid"])


def approx_user_reach(log: DataFrame, by: list[str], lg_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Exact events and a sketch estimate of distinct known users per group."""
    keyed = log.select(*by, _known_user().alias("_user"))
    sketched = keyed.groupBy(*by).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg("_user", lg_k).alias("_sketch"),
    )
    return sketched.select(
        *by, "events", F.hll_sketch_estimate("_sketch").cast("double").alias("users_est")
    )


def approx_city_user_reach(log: DataFrame) -> DataFrame:
    return approx_user_reach(log, GEO)


def approx_app_user_reach(log: DataFrame) -> DataFrame:
    return approx_user_reach(log.where(F.col("appid") != ""), ["appid"])


def daily_user_sketches(log: DataFrame, by: list[str], lg_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """One HyperLogLog sketch of known users per event day and group.

    Sketches are small, fixed-size and mergeable: stored per day, they give
    the reach of any set of days without re-reading the events.
    """
    day = F.substring(F.col("requestdate"), 1, 10).alias("day")
    return log.select(day, *by, _known_user().alias("_user")).groupBy("day", *by).agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("_user", lg_k).alias("sketch")
    )


def reach_from_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Merge per-day sketches into reach over all their days."""
    merged = sketches.groupBy(*by).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("events").alias("events"),
        F.hll_union_agg("sketch").alias("_sketch"),
    )
    return merged.select(
        *by, "days", "events", F.hll_sketch_estimate("_sketch").cast("double").alias("users_est")
    )


def add_daily_sketches(events: DataFrame, store: str, by: list[str] = GEO) -> str:
    """Store one user sketch per event day and group of `events`; returns the new version's path.

    Each call adds a version and leaves the earlier ones as they are.  `events`
    holds whole days: a day that is stored again is read from its newest version.
    """
    sketches = events.groupBy(event_day().alias("day"), *by).agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg(known_user(), HLL_LG_CONFIG_K).alias("sketch")
    )
    return write_snapshot(sketches, store)


def weekly_reach(spark: SparkSession, store: str, by: list[str] = GEO) -> DataFrame:
    """Events and estimated known users per ISO week and group, from the stored sketches alone.

    Events without a valid day count in the week NULL.
    """
    stored = read_all_snapshots(spark, store)
    newest = stored.groupBy(F.col("day").alias("_day")).agg(F.max("v").alias("_v"))
    current = stored.join(
        bounded_broadcast(newest), F.col("day").eqNullSafe(F.col("_day")) & (F.col("v") == F.col("_v"))
    )
    return current.groupBy(iso_week(F.col("day")).alias("week"), *by).agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("users_est"),
    )


def heavy_app_ids(log: DataFrame, share: float = 0.01) -> DataFrame:
    """App ids carrying more than `share` of all events, with their counts.

    Counts per id are combined map-side; the total is a scalar subquery over
    those counts, evaluated once, so nothing is collected by hand.
    """
    per_id = log.groupBy("appid").agg(F.count(F.lit(1)).alias("_n"))
    total = per_id.agg(F.sum("_n")).scalar()
    return per_id.where(F.col("_n") > total * F.lit(share)).select(
        "appid", F.col("_n").cast("double").alias("events_est")
    )


def app_audience_overlap(log: DataFrame, one_in: int = 1000) -> DataFrame:
    """(app_a, app_b, users_a_est, users_b_est, shared_est) of every two large apps, app_a < app_b.

    A large app has an id and at least one in `one_in` of all rows, so there are at most that
    many.  Users without a device id are nobody's.  The log is reduced to one sketch of
    users per large app; pairs meet as sketches, never as users.
    """
    counts = log.groupBy("appid").count()
    total = counts.agg(F.sum("count")).scalar()
    large = counts.where((F.col("appid") != "") & (F.col("count") * one_in >= total)).select("appid")
    sketches = log.select("appid", known_user().alias("_user")).join(F.broadcast(large), "appid", "left_semi").groupBy(
        "appid"
    ).agg(F.theta_sketch_agg("_user", THETA_LG_ENTRIES).alias("_users")).checkpoint(eager=True)
    ids = sketches.agg(F.collect_list("appid").alias("_ids"))
    partners = F.explode(F.filter("_ids", lambda other: other > F.col("app_a"))).alias("app_b")
    pairs = sketches.select(F.col("appid").alias("app_a"), F.col("_users").alias("_a"), ids.scalar().alias("_ids")).select(
        "app_a", "_a", partners
    ).join(F.broadcast(sketches.select(F.col("appid").alias("app_b"), F.col("_users").alias("_b"))), "app_b")

    def users(sketch):
        return F.theta_sketch_estimate(sketch).cast("double")

    return pairs.select(
        "app_a", "app_b", users("_a").alias("users_a_est"), users("_b").alias("users_b_est"),
        users(F.theta_intersection("_a", "_b")).alias("shared_est"),
    )


def winprice_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of won prices (in currency units) per province.

    Quantiles come from a mergeable Greenwald-Khanna summary per province; with
    the default accuracy each returned value is an observed price whose rank is
    within 0.01% of the requested one.
    """
    won = log.where(M.is_win()).select("provincename", (F.col("winprice") / M.MONEY_SCALE).alias("_p"))
    q = F.percentile_approx("_p", [0.5, 0.9, 0.99], accuracy)
    return won.groupBy("provincename").agg(F.count(F.lit(1)).alias("wins"), q.alias("_q")).select(
        "provincename", "wins",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def top_apps_by_requests(log: DataFrame, k: int = 10) -> DataFrame:
    """Each province's k apps with most raw requests, rank 1..k (ties by app id)."""
    raw = log.where(F.col("appid") != "").groupBy("provincename", "appid").agg(
        M.request_funnel()[0]
    )
    order = Window.partitionBy("provincename").orderBy(F.col("raw_requests").desc(), F.col("appid"))
    return (
        raw.where(F.col("raw_requests") > 0)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("provincename", "rank", "appid", "raw_requests")
    )


# Equivalent SQL (DuckDB) for the exact reach and top-list jobs, used by the tests.
_KNOWN_USER_SQL = (
    "nullif(coalesce(nullif(imei, ''), nullif(mac, ''), nullif(idfa, ''), nullif(androidid, ''), "
    "nullif(openudid, ''), '未知'), '未知')"
)
CITY_USER_REACH_SQL = f"""
SELECT provincename, cityname, count(*) AS events, count(DISTINCT {_KNOWN_USER_SQL}) AS users
FROM bid_log GROUP BY provincename, cityname
"""
APP_USER_REACH_SQL = f"""
SELECT appid, count(*) AS events, count(DISTINCT {_KNOWN_USER_SQL}) AS users
FROM bid_log WHERE appid <> '' GROUP BY appid
"""
TOP_APPS_BY_REQUESTS_SQL = """
SELECT provincename, rank, appid, raw_requests FROM (
  SELECT provincename, appid, raw_requests,
         CAST(row_number() OVER (PARTITION BY provincename ORDER BY raw_requests DESC, appid) AS INTEGER)
           AS rank
  FROM (SELECT provincename, appid,
               CAST(count_if(requestmode = 1 AND processnode BETWEEN 1 AND 3) AS BIGINT) AS raw_requests
        FROM bid_log WHERE appid <> '' GROUP BY provincename, appid)
  WHERE raw_requests > 0)
WHERE rank <= 10
"""
