"""Per-user tag profiles.

Events are keyed by their user key (see :mod:`bidlake.functions.tags`); events
without any device id are dropped before anything is shuffled, so the
'unknown' key never becomes a hot group.  Every profile is a counting
aggregation with map-side combining, so a placeholder device id shared by many
devices is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.functions import metrics as M
from bidlake.functions import tags as TG
from bidlake.operators.apps import enrich_appname_other, filter_app_identified
from bidlake.schema import UNKNOWN

TAG_FAMILIES = {
    "adspace_type": TG.adspace_type_tag,
    "adspace_name": TG.adspace_name_tag,
    "channel": TG.channel_tag,
    "client": TG.client_tag,
}


def resolve_user_key(log: DataFrame) -> DataFrame:
    """The log with its user key as `logid`."""
    return log.withColumn("logid", TG.user_key())


def filter_known_user(keyed: DataFrame) -> DataFrame:
    return keyed.where(F.col("logid") != UNKNOWN)


def known_user_events(log: DataFrame) -> DataFrame:
    """Events with an app id or name and a device id, keyed by user."""
    return filter_known_user(resolve_user_key(filter_app_identified(log)))


def tag_counts(log: DataFrame, tag: Column) -> DataFrame:
    """(logid, tag, n): how many of a known user's events give each tag."""
    return (
        known_user_events(log)
        .groupBy("logid", tag.alias("tag"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def tag_adspace_type(log: DataFrame) -> DataFrame:
    return tag_counts(log, TG.adspace_type_tag())


def tag_adspace_name(log: DataFrame) -> DataFrame:
    return tag_counts(log, TG.adspace_name_tag())


def tag_channel(log: DataFrame) -> DataFrame:
    return tag_counts(log, TG.channel_tag())


def tag_client(log: DataFrame, source: str = "adplatformproviderid") -> DataFrame:
    return tag_counts(log, TG.client_tag(source))


def event_tags(events: DataFrame, key: str) -> DataFrame:
    """(key, tag) for each event and each of the four tag families."""
    tags = F.array(*[make() for make in TAG_FAMILIES.values()])
    return events.select(key, F.explode(tags).alias("tag"))


def user_tag_bag(log: DataFrame) -> DataFrame:
    """All four tag families in one (logid, tag, n) bag per known user."""
    return (
        event_tags(known_user_events(log), "logid")
        .groupBy("logid", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


PROFILE_KEYS = [
    "logid", "adspacetype", "adspacetypename", "newname", "adplatformproviderid",
    "provincename", "cityname",
]


def user_tag_profile(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Tag counts and request counts per user and context.

    Events (with an app id or name) get the placeholder-repaired app name
    `newname` from every dictionary entry of their id, a user key, and are
    grouped by user, slot type, slot name, repaired name, channel and place.
    Each tag column carries the group's size n as 'TAG->n'.
    """
    repaired = enrich_appname_other(filter_app_identified(log), entries)
    keyed = filter_known_user(resolve_user_key(repaired))
    grouped = keyed.groupBy(*PROFILE_KEYS).agg(
        F.count(F.lit(1)).alias("_n"), *M.request_validity()
    )
    n = F.col("_n")
    return grouped.select(
        "logid",
        TG.with_count(TG.adspace_type_tag(), n).alias("adspacetype"),
        TG.with_count(TG.adspace_name_tag(), n).alias("adspacetypename"),
        TG.with_count(TG.channel_tag(), n).alias("adplatformproviderid"),
        "newname",
        "provincename",
        "cityname",
        TG.with_count(TG.client_tag(), n).alias("clienttype"),
        "allreq",
        "validreq",
    )


def user_adspace_tags(log: DataFrame) -> DataFrame:
    """One slot-type and one slot-name tag per known user, with the user's event count.

    The pair is the user's smallest (LC, LN) tag pair, so the choice does not
    depend on event order.  Events are first counted per (user, LC, LN) by hash
    aggregation; the smallest pair is then taken over those few rows per user.
    """
    pairs = (
        known_user_events(log)
        .groupBy("logid", TG.adspace_type_tag().alias("lc"), TG.adspace_name_tag().alias("ln"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    per_user = pairs.groupBy("logid").agg(
        F.min(F.struct("lc", "ln")).alias("_p"), F.sum("_c").alias("_n")
    )
    return per_user.select(
        "logid",
        TG.with_count(F.col("_p.lc"), F.col("_n")).alias("adspacetype"),
        TG.with_count(F.col("_p.ln"), F.col("_n")).alias("adspacetypename"),
    )


def user_key_source_mix(log: DataFrame) -> DataFrame:
    """Events by the device-id column that supplies their user key ('none' if none)."""
    return log.groupBy(TG.user_key_source().alias("source")).agg(F.count(F.lit(1)).alias("events"))


# Equivalent SQL (DuckDB) for the profile jobs, used by the tests.
_USER_KEY_SQL = (
    "coalesce(nullif(imei, ''), nullif(mac, ''), nullif(idfa, ''), nullif(androidid, ''), "
    "nullif(openudid, ''), '未知')"
)
_LC_SQL = "'LC' || CASE WHEN adspacetype < 10 THEN '0' ELSE '' END || CAST(adspacetype AS VARCHAR)"
_LN_SQL = "'LN' || adspacetypename"
_CN_SQL = "'CN' || CAST(adplatformproviderid AS VARCHAR)"
_CLIENT_SQL = (
    "CASE adplatformproviderid WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' "
    "WHEN 3 THEN 'D00010003' ELSE 'D00010004' END"
)


def _known_users_sql(src: str) -> str:
    return (
        f"SELECT *, {_USER_KEY_SQL} AS logid FROM {src} "
        "WHERE coalesce(appid, '') <> '' OR coalesce(appname, '') <> ''"
    )


def _tag_sql(tag: str) -> str:
    return (
        f"SELECT logid, {tag} AS tag, count(*) AS n FROM ({_known_users_sql('bid_log')}) "
        "WHERE logid <> '未知' GROUP BY ALL"
    )


TAG_ADSPACE_TYPE_SQL = _tag_sql(_LC_SQL)
TAG_ADSPACE_NAME_SQL = _tag_sql(_LN_SQL)
TAG_CHANNEL_SQL = _tag_sql(_CN_SQL)
TAG_CLIENT_SQL = _tag_sql(_CLIENT_SQL)
USER_TAG_BAG_SQL = f"""
SELECT logid, tag, CAST(sum(n) AS BIGINT) AS n FROM (
  {TAG_ADSPACE_TYPE_SQL} UNION ALL {TAG_ADSPACE_NAME_SQL} UNION ALL
  {TAG_CHANNEL_SQL} UNION ALL {TAG_CLIENT_SQL}) GROUP BY logid, tag
"""
USER_ADSPACE_TAGS_SQL = f"""
SELECT logid, p.lc || '->' || CAST(n AS VARCHAR) AS adspacetype,
       p.ln || '->' || CAST(n AS VARCHAR) AS adspacetypename
FROM (SELECT logid, min(struct_pack(lc := {_LC_SQL}, ln := {_LN_SQL})) AS p, count(*) AS n
      FROM ({_known_users_sql('bid_log')}) WHERE logid <> '未知' GROUP BY logid)
"""
USER_KEY_SOURCE_MIX_SQL = """
SELECT CASE WHEN coalesce(imei, '') <> '' THEN 'imei' WHEN coalesce(mac, '') <> '' THEN 'mac'
            WHEN coalesce(idfa, '') <> '' THEN 'idfa' WHEN coalesce(androidid, '') <> '' THEN 'androidid'
            WHEN coalesce(openudid, '') <> '' THEN 'openudid' ELSE 'none' END AS source,
       count(*) AS events
FROM bid_log GROUP BY 1
"""


def user_tag_profile_sql(parsed_sql: str, entries_sql: str) -> str:
    return f"""
SELECT logid,
       {_LC_SQL} || '->' || CAST(n AS VARCHAR) AS adspacetype,
       {_LN_SQL} || '->' || CAST(n AS VARCHAR) AS adspacetypename,
       {_CN_SQL} || '->' || CAST(n AS VARCHAR) AS adplatformproviderid,
       newname, provincename, cityname,
       {_CLIENT_SQL} || '->' || CAST(n AS VARCHAR) AS clienttype,
       allreq, validreq
FROM (
  SELECT logid, adspacetype, adspacetypename, newname, adplatformproviderid, provincename, cityname,
         count(*) AS n,
         CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS allreq,
         CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS validreq
  FROM (SELECT l.*, {_USER_KEY_SQL} AS logid,
               CASE WHEN l.appname = '其他' THEN d.appname ELSE l.appname END AS newname
        FROM ({parsed_sql}) l LEFT JOIN ({entries_sql}) d ON l.appid = d.appid
        WHERE l.appid <> '' OR l.appname <> '')
  WHERE logid <> '未知'
  GROUP BY ALL)
"""
