"""App-name repair and per-app reports.

Logged app names are often blank, the placeholder '其他' ("other") or stale.
Three repairs exist, each with its own rule:

* blank names from the dictionary, '未知' ("unknown") for ids it lacks;
* blank names from the app name store, NULL for ids it lacks;
* the placeholder name from every dictionary entry of the id, so duplicate
  entries multiply events (kept for reports that always counted that way).

Row-level repairs join the log with the dictionary broadcast after a size
check.  Reports aggregate events to one row per (appid, appname) first and join
that small state, so neither the join nor a hot app id ever sees raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.functions import metrics as M
from bidlake.functions.metrics import METRICS_SQL
from bidlake.operators.joins import bounded_broadcast
from bidlake.schema import OTHER, UNKNOWN
from bidlake.sources.app_dict import DICT_LAST_WINS_SQL, PARSE_APP_DICT_SQL

GEO = ["provincename", "cityname"]


def _blank(c: str) -> Column:
    """'' or NULL."""
    return F.coalesce(F.col(c), F.lit("")) == ""


def filter_app_identified(log: DataFrame) -> DataFrame:
    """Events that carry an app id or an app name."""
    return log.where(~_blank("appid") | ~_blank("appname"))


def filter_has_appid(log: DataFrame) -> DataFrame:
    """Events that carry an app id."""
    return log.where(~_blank("appid"))


def _lookup(names: DataFrame) -> DataFrame:
    return bounded_broadcast(names.select("appid", F.col("appname").alias("_dict_name")))


def enrich_appname_blank(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Fill '' app names from a one-name-per-id dictionary; unknown ids give '未知'.

    Other names, NULL and '其他' included, are kept.  The row count never changes.
    """
    joined = log.join(_lookup(dictionary), "appid", "left")
    fixed = F.when(F.col("appname") == "", F.coalesce("_dict_name", F.lit(UNKNOWN))).otherwise(
        F.col("appname")
    )
    return joined.select(*[fixed.alias(c) if c == "appname" else F.col(c) for c in log.columns])


def enrich_appname_store(log: DataFrame, store: DataFrame) -> DataFrame:
    """Fill '' app names from the app name store; ids it lacks give NULL."""
    joined = log.join(_lookup(store), "appid", "left")
    fixed = F.when(F.col("appname") == "", F.col("_dict_name")).otherwise(F.col("appname"))
    return joined.select(*[fixed.alias(c) if c == "appname" else F.col(c) for c in log.columns])


def _new_name() -> Column:
    return F.when(F.col("appname") == OTHER, F.col("_dict_name")).otherwise(F.col("appname"))


def enrich_appname_other(log: DataFrame, entries: DataFrame) -> DataFrame:
    """All log columns plus `newname`: the placeholder name replaced from the dictionary.

    Every entry of the id pairs with the event (k entries give k rows, none one
    row with a NULL repair); names other than '其他' pass through unchanged.
    """
    joined = log.join(_lookup(entries), "appid", "left")
    return joined.select(*log.columns, _new_name().alias("newname"))


def join_app_inner(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Events paired with each dictionary entry of their id; '' names filled."""
    joined = log.join(_lookup(entries), "appid", "inner")
    name = F.when(F.col("appname") == "", F.col("_dict_name")).otherwise(F.col("appname"))
    return joined.select(F.col("appid").alias("aid"), name.alias("appname"))


def join_app_full(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Full outer join of per-event request flags with the dictionary entries.

    Written as a broadcast left join (every event with its matches, or alone)
    plus the entries whose id no event carries.  That is the same rows as a
    full outer join, but the log is never shuffled, so a hot app id costs
    nothing extra; the unmatched-entry check compares entries with the log's
    distinct ids only.
    """
    events = log.select(*GEO, "appid", "appname", *M.request_flags())
    matched = events.join(_lookup(entries), "appid", "left").select(
        *GEO, "appid", "appname", "allreq", "validreq", F.col("_dict_name").alias("apptype")
    )
    logged_ids = log.select("appid").distinct()
    orphans = entries.join(logged_ids, "appid", "left_anti").select(
        *[F.lit(None).cast("string").alias(c) for c in [*GEO, "appid", "appname"]],
        F.lit(None).cast("int").alias("allreq"),
        F.lit(None).cast("int").alias("validreq"),
        F.col("appname").alias("apptype"),
    )
    return matched.unionByName(orphans)


def geo_app_summary(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Per place: summed request flags and the smallest (appid, appname, apptype).

    Computes the same as grouping :func:`join_app_full` by place, but on
    aggregated state: events are summed per (place, appid, appname) first; an
    id's k dictionary entries multiply those sums by k, and the smallest triple
    takes the id's smallest entry name.  Entries whose id no event carries form
    one group with NULL place and NULL sums.
    """
    flags = log.select(*GEO, "appid", "appname", *M.request_flags())
    per_app = flags.groupBy(*GEO, "appid", "appname").agg(
        F.sum("allreq").alias("allreq"), F.sum("validreq").alias("validreq")
    )
    per_id = entries.groupBy("appid").agg(
        F.count(F.lit(1)).alias("_k"), F.min("appname").alias("_min_name")
    )
    joined = per_app.join(bounded_broadcast(per_id), "appid", "left")
    k = F.coalesce(F.col("_k"), F.lit(1))
    logged = joined.select(
        *GEO,
        (F.col("allreq") * k).alias("allreq"),
        (F.col("validreq") * k).alias("validreq"),
        F.struct("appid", "appname", F.col("_min_name").alias("apptype")).alias("_app"),
    )
    logged_ids = log.select("appid").distinct()
    orphans = entries.join(logged_ids, "appid", "left_anti").select(
        F.lit(None).cast("string").alias("provincename"),
        F.lit(None).cast("string").alias("cityname"),
        F.lit(None).cast("bigint").alias("allreq"),
        F.lit(None).cast("bigint").alias("validreq"),
        F.struct(
            F.lit(None).cast("string").alias("appid"),
            F.lit(None).cast("string").alias("appname"),
            F.col("appname").alias("apptype"),
        ).alias("_app"),
    )
    return (
        logged.unionByName(orphans)
        .groupBy(*GEO)
        .agg(F.sum("allreq").alias("allreq"), F.sum("validreq").alias("validreq"),
             F.min("_app").alias("_app"))
        .select(*GEO, "allreq", "validreq", "_app.appid", "_app.appname", "_app.apptype")
    )


def _funnel_state(log: DataFrame) -> DataFrame:
    """Request-funnel counts per (appid, appname): the small state that joins see."""
    return log.groupBy("appid", "appname").agg(*M.request_funnel())


def _sum_funnel(state: DataFrame, name: Column) -> DataFrame:
    return state.groupBy(name.alias("appname")).agg(
        *[F.sum(c).alias(c) for c in ["raw_requests", "valid_requests", "ad_requests"]]
    )


def app_funnel_dictionary(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Request funnel per repaired app name, blank names filled from the dictionary.

    Events need an app id or name; unknown ids with a blank name count as
    '未知'.  Ids that share a name merge into one row.
    """
    state = _funnel_state(filter_app_identified(log)).join(_lookup(dictionary), "appid", "left")
    name = F.when(F.col("appname") == "", F.coalesce("_dict_name", F.lit(UNKNOWN))).otherwise(
        F.col("appname")
    )
    return _sum_funnel(state, name)


def app_funnel_store(log: DataFrame, store: DataFrame) -> DataFrame:
    """Request funnel per repaired app name, blank names filled from the store.

    Events need an app id; ids missing from the store form one NULL-name row.
    """
    state = _funnel_state(filter_has_appid(log)).join(_lookup(store), "appid", "left")
    name = F.when(F.col("appname") == "", F.col("_dict_name")).otherwise(F.col("appname"))
    return _sum_funnel(state, name)


def app_request_validity(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Raw and valid requests per app id and placeholder-repaired name.

    Every dictionary entry of an id repeats its events (the established way
    this report counts).  A repaired name that is the text 'null' is shown as
    '未知'; a missing repair stays NULL.
    """
    state = log.groupBy("appid", "appname").agg(*M.request_validity())
    joined = state.join(_lookup(entries), "appid", "left")
    grouped = joined.groupBy("appid", _new_name().alias("newname")).agg(
        F.sum("allreq").alias("allreq"), F.sum("validreq").alias("validreq")
    )
    shown = F.when(F.col("newname") == "null", F.lit(UNKNOWN)).otherwise(F.col("newname"))
    return grouped.select("appid", shown.alias("appname"), "allreq", "validreq")


def app_kpi_report(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The eleven metrics per repaired app name (blank names from the dictionary).

    Metric state is aggregated per (appid, appname) before the dictionary join
    and re-aggregated per name, so the join sees one row per app and name.
    """
    state = filter_app_identified(log).groupBy("appid", "appname").agg(*M.mergeable_metrics())
    joined = state.join(_lookup(dictionary), "appid", "left")
    name = F.when(F.col("appname") == "", F.coalesce("_dict_name", F.lit(UNKNOWN))).otherwise(
        F.col("appname")
    )
    merged = joined.groupBy(name.alias("appname")).agg(*M.merge_state())
    return merged.select("appname", *M.finish_metrics())


def dictionary_misses(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Logged non-empty app ids that no dictionary entry has, with their counts."""
    per_id = filter_has_appid(log).groupBy("appid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("appname") == "").alias("blank_names"),
        F.count_if(F.col("appname").isNull()).alias("null_names"),
    )
    return per_id.join(entries.select("appid").distinct(), "appid", "left_anti")


def app_name_drift(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Logged names that differ from the dictionary's name for the same app id.

    One row per (appid, logged appname) where the dictionary knows the id, the
    logged name is a real name (not '', NULL or '其他') and differs from the
    dictionary's exact text; `events` counts its rows.  Catches stale names,
    case and white-space variants and names of other apps.  Events are counted
    per (appid, appname) before the dictionary join.
    """
    named = log.where(F.col("appname").isNotNull() & ~F.col("appname").isin("", OTHER))
    per_name = named.groupBy("appid", "appname").agg(F.count(F.lit(1)).alias("events"))
    return per_name.join(_lookup(dictionary), "appid", "inner").where(
        F.col("appname") != F.col("_dict_name")
    ).select("appid", "appname", F.col("_dict_name").alias("dictionary_name"), "events")


def dictionary_conflicts(entries: DataFrame) -> DataFrame:
    """Ids the dictionary gives two or more distinct names, with the final one."""
    return (
        entries.groupBy("appid")
        .agg(
            F.sort_array(F.collect_set("appname")).alias("names"),
            F.count(F.lit(1)).alias("lines"),
            F.max_by("appname", "line_no").alias("final_name"),
        )
        .where(F.size("names") >= 2)
    )


def dict_upsert(store: DataFrame, new_names: DataFrame) -> DataFrame:
    """Load one-name-per-id entries into the store: new names win, other keys stay."""
    kept = store.select("appid", "appname").join(new_names.select("appid"), "appid", "left_anti")
    return kept.unionByName(new_names.select("appid", "appname"))


# Equivalent SQL (DuckDB) for the app-name jobs, used by the tests.  `entries`
# and `last_wins` are the parsed dictionary and its one-name-per-id form.

_SHOWN = (
    "l.sessionid, l.adorderid, l.requestmode, l.requestdate, l.appid, {name} AS appname, "
    "l.cityname, l.iseffective, l.processnode, l.isbid, l.winprice, l.iswin"
)
ENRICH_APPNAME_BLANK_SQL = f"""
SELECT {_SHOWN.format(name="CASE WHEN l.appname = '' THEN coalesce(d.appname, '未知') ELSE l.appname END")}
FROM bid_log l LEFT JOIN ({DICT_LAST_WINS_SQL}) d ON l.appid = d.appid
"""
ENRICH_APPNAME_STORE_SQL = f"""
SELECT {_SHOWN.format(name="CASE WHEN l.appname = '' THEN d.appname ELSE l.appname END")}
FROM bid_log l LEFT JOIN app_store d ON l.appid = d.appid
"""
ENRICH_APPNAME_OTHER_SQL = f"""
SELECT {_SHOWN.format(name="l.appname")},
       CASE WHEN l.appname = '其他' THEN d.appname ELSE l.appname END AS newname
FROM bid_log l LEFT JOIN ({PARSE_APP_DICT_SQL}) d ON l.appid = d.appid
"""
JOIN_APP_INNER_SQL = f"""
SELECT l.appid AS aid, CASE WHEN l.appname = '' THEN d.appname ELSE l.appname END AS appname
FROM bid_log l JOIN ({PARSE_APP_DICT_SQL}) d ON l.appid = d.appid
"""
JOIN_APP_FULL_SQL = f"""
SELECT l.provincename, l.cityname, l.appid, l.appname,
       CASE WHEN l.appid IS NULL AND l.sessionid IS NULL THEN NULL
            WHEN l.requestmode = 1 AND l.processnode >= 1 THEN 1 ELSE 0 END AS allreq,
       CASE WHEN l.appid IS NULL AND l.sessionid IS NULL THEN NULL
            WHEN l.requestmode = 1 AND l.processnode >= 2 THEN 1 ELSE 0 END AS validreq,
       d.appname AS apptype
FROM bid_log l FULL OUTER JOIN ({PARSE_APP_DICT_SQL}) d ON l.appid = d.appid
"""
GEO_APP_SUMMARY_SQL = f"""
SELECT provincename, cityname, CAST(sum(allreq) AS BIGINT) AS allreq,
       CAST(sum(validreq) AS BIGINT) AS validreq,
       min(_app).appid AS appid, min(_app).appname AS appname, min(_app).apptype AS apptype
FROM (SELECT *, struct_pack(i := appid IS NOT NULL, appid := appid, n := appname IS NOT NULL,
                            appname := appname, t := apptype IS NOT NULL, apptype := apptype) AS _app
      FROM ({JOIN_APP_FULL_SQL}))
GROUP BY provincename, cityname
"""
DICTIONARY_MISSES_SQL = f"""
SELECT appid, count(*) AS events,
       CAST(sum(CASE WHEN appname = '' THEN 1 ELSE 0 END) AS BIGINT) AS blank_names,
       CAST(sum(CASE WHEN appname IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_names
FROM bid_log WHERE appid <> '' AND appid NOT IN (SELECT appid FROM ({PARSE_APP_DICT_SQL}))
GROUP BY appid
"""
DICTIONARY_CONFLICTS_SQL = f"""
SELECT appid, list_sort(list(DISTINCT appname)) AS names, count(*) AS lines,
       arg_max(appname, line_no) AS final_name
FROM ({PARSE_APP_DICT_SQL}) GROUP BY appid HAVING count(DISTINCT appname) >= 2
"""
APP_KPI_REPORT_SQL = f"""
SELECT appname, {METRICS_SQL} FROM (
  SELECT l.* REPLACE (CASE WHEN l.appname = '' THEN coalesce(d.appname, '未知') ELSE l.appname END
                      AS appname)
  FROM bid_log l LEFT JOIN ({DICT_LAST_WINS_SQL}) d ON l.appid = d.appid
  WHERE coalesce(l.appid, '') <> '' OR coalesce(l.appname, '') <> '')
GROUP BY appname
"""


def app_funnel_dictionary_sql(parsed_sql: str) -> str:
    return f"""
SELECT appname, raw_requests, valid_requests, ad_requests FROM (
  SELECT CASE WHEN l.appname = '' THEN coalesce(d.appname, '未知') ELSE l.appname END AS appname,
         {METRICS_SQL}
  FROM ({parsed_sql}) l LEFT JOIN ({DICT_LAST_WINS_SQL}) d ON l.appid = d.appid
  WHERE l.appid <> '' OR l.appname <> ''
  GROUP BY 1)
"""


def app_funnel_store_sql(parsed_sql: str) -> str:
    return f"""
SELECT appname, raw_requests, valid_requests, ad_requests FROM (
  SELECT CASE WHEN l.appname = '' THEN d.appname ELSE l.appname END AS appname, {METRICS_SQL}
  FROM ({parsed_sql}) l LEFT JOIN app_store d ON l.appid = d.appid
  WHERE l.appid <> ''
  GROUP BY 1)
"""


def app_request_validity_sql(parsed_sql: str) -> str:
    return f"""
SELECT appid, CASE WHEN newname = 'null' THEN '未知' ELSE newname END AS appname,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS allreq,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS validreq
FROM (SELECT l.*, CASE WHEN l.appname = '其他' THEN d.appname ELSE l.appname END AS newname
      FROM ({parsed_sql}) l LEFT JOIN ({PARSE_APP_DICT_SQL}) d ON l.appid = d.appid)
GROUP BY appid, newname
"""


APP_NAME_DRIFT_SQL = f"""
SELECT l.appid, l.appname, d.appname AS dictionary_name, count(*) AS events
FROM bid_log l JOIN ({DICT_LAST_WINS_SQL}) d ON l.appid = d.appid
WHERE l.appname IS NOT NULL AND l.appname NOT IN ('', '其他') AND l.appname <> d.appname
GROUP BY l.appid, l.appname, d.appname
"""
APP_DICT_LOAD_SQL = f"""
SELECT appid, appname FROM app_store WHERE appid NOT IN (SELECT appid FROM ({DICT_LAST_WINS_SQL}))
UNION ALL
SELECT appid, appname FROM ({DICT_LAST_WINS_SQL})
"""
