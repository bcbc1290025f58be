"""Metric reports over the typed log, by place, day, app, slot, channel or order.

Every report is one hash aggregation: the log is scanned for the grouping keys
and the dozen columns the metrics read (Parquet prunes the rest), partially
aggregated in each task, shuffled once on the keys and finished.  Hot keys (one
city or app holding a large share of events) are combined map-side, so no task
receives more than one partial row per key and input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.functions import metrics as M

GEO = ["provincename", "cityname"]


def kpi_report(log: DataFrame, by: list[str]) -> DataFrame:
    """The eleven metrics per distinct value of `by` (NULL is a value)."""
    return log.groupBy(*by).agg(*M.all_metrics())


def geo_kpi_report(log: DataFrame) -> DataFrame:
    """The flagship report: eleven metrics per province and city."""
    return kpi_report(log, GEO)


def kpi_request_funnel(log: DataFrame, by: list[str] = GEO) -> DataFrame:
    return log.groupBy(*by).agg(*M.request_funnel())


def kpi_bidding(log: DataFrame, by: list[str] = GEO) -> DataFrame:
    return log.groupBy(*by).agg(*M.bidding())


def kpi_ad_delivery(log: DataFrame, by: list[str] = GEO) -> DataFrame:
    return log.groupBy(*by).agg(*M.ad_delivery())


def kpi_media_delivery(log: DataFrame, by: list[str] = GEO) -> DataFrame:
    return log.groupBy(*by).agg(*M.media_delivery())


def kpi_spend(log: DataFrame, by: list[str] = GEO) -> DataFrame:
    return log.groupBy(*by).agg(*M.spend())


def event_day(requestdate: str = "requestdate"):
    """The event day: the first 10 characters of the request time text."""
    return F.substring(F.col(requestdate), 1, 10)


def daily_city_kpi(log: DataFrame) -> DataFrame:
    """The eleven metrics per event day, province and city."""
    return kpi_report(log.withColumn("day", event_day()), ["day", *GEO])


def event_hour(requestdate: str = "requestdate"):
    """The event hour: the first 13 characters of the request time, 'yyyy-MM-dd HH'."""
    return F.substring(F.col(requestdate), 1, 13)


def hourly_city_kpi(log: DataFrame) -> DataFrame:
    """The eleven metrics per event hour, province and city."""
    return kpi_report(log.withColumn("hour", event_hour()), ["hour", *GEO])


def kpi_state(log: DataFrame, by: list[str]) -> DataFrame:
    """Mergeable metric state (counts and undivided money totals) per key."""
    return log.groupBy(*by).agg(*M.mergeable_metrics())


def finish_kpi(state: DataFrame, by: list[str]) -> DataFrame:
    return state.select(*by, *M.finish_metrics())


def province_kpi_rollup(log: DataFrame) -> DataFrame:
    """City rows, a subtotal row per province and one grand-total row.

    The log is aggregated once to city state; the province and total levels
    roll up that small state, not the events, and money is divided at the end
    so every level equals a direct aggregation of its events.
    """
    city_state = kpi_state(log, GEO)
    rolled = city_state.rollup(*GEO).agg(
        *M.merge_state(), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "province").otherwise("all")
    )
    return rolled.select(level.alias("level"), *GEO, *M.finish_metrics())


def add_kpi_state(stored: DataFrame, batch: DataFrame, by: list[str]) -> DataFrame:
    """Add a batch's metric state to stored state; new keys are inserted.

    Keys match exactly with NULL matching NULL: the union is re-aggregated on
    the keys, which groups NULLs together, so no null-safe join is needed.
    """
    cols = [*by, *M.COUNT_METRICS, *M.STATE_TOTALS.values()]
    return stored.select(*cols).unionByName(batch.select(*cols)).groupBy(*by).agg(*M.merge_state())


# Equivalent SQL (DuckDB) for the reports above, used by the tests.
def _report_sql(keys: str, source: str = "bid_log", columns: str = "*") -> str:
    return (
        f"SELECT {columns} FROM (SELECT {keys}, {M.METRICS_SQL} FROM {source} GROUP BY {keys})"
    )


GEO_KPI_REPORT_SQL = _report_sql("provincename, cityname")
KPI_REQUEST_FUNNEL_SQL = _report_sql(
    "provincename, cityname", columns="provincename, cityname, raw_requests, valid_requests, ad_requests"
)
KPI_BIDDING_SQL = _report_sql("provincename, cityname", columns="provincename, cityname, bids, wins")
KPI_AD_DELIVERY_SQL = _report_sql(
    "provincename, cityname", columns="provincename, cityname, ad_impressions, ad_clicks"
)
KPI_MEDIA_DELIVERY_SQL = _report_sql(
    "provincename, cityname", columns="provincename, cityname, media_impressions, media_clicks"
)
KPI_SPEND_SQL = _report_sql("provincename, cityname", columns="provincename, cityname, ad_spend, ad_cost")
DAILY_CITY_KPI_SQL = _report_sql(
    "day, provincename, cityname", source="(SELECT *, substr(requestdate, 1, 10) AS day FROM bid_log)"
)
HOURLY_CITY_KPI_SQL = _report_sql(
    "hour, provincename, cityname", source="(SELECT *, substr(requestdate, 1, 13) AS hour FROM bid_log)"
)
ADSPACE_KPI_REPORT_SQL = _report_sql("adspacetype, adspacetypename")
PLATFORM_KPI_REPORT_SQL = _report_sql("adplatformproviderid")
ORDER_KPI_REPORT_SQL = _report_sql("adorderid")
PROVINCE_KPI_ROLLUP_SQL = f"""
SELECT CASE grouping(provincename, cityname) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END
         AS level,
       provincename, cityname, {M.METRICS_SQL}
FROM bid_log GROUP BY ROLLUP (provincename, cityname)
"""
KPI_REPORT_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY raw_requests DESC, provincename ASC NULLS FIRST,
                                         cityname ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM ({GEO_KPI_REPORT_SQL})
ORDER BY raw_requests DESC, provincename ASC NULLS FIRST, cityname ASC NULLS FIRST
LIMIT 100
"""


def parsed_report_sql(parsed_sql: str) -> str:
    """The flagship report over the parsed raw lines given as SQL."""
    return _report_sql("provincename, cityname", source=f"({parsed_sql})")
