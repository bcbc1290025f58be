"""Traffic by place: counts, request validity, city lists, ordinals and rankings.

Place names are compared exactly: case, white space and Unicode form matter,
'' is a name like any other and a NULL city is one group.  Every ranking first
aggregates events to one row per place, so the per-province steps (windows,
sorted lists) only ever see a province's distinct cities, never its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlake.functions import metrics as M

GEO = ["provincename", "cityname"]


def geo_count(log: DataFrame) -> DataFrame:
    """Events per province and city as `pcsum`."""
    return log.groupBy(*GEO).agg(F.count(F.lit(1)).alias("pcsum"))


def filter_raw_requests(log: DataFrame) -> DataFrame:
    """Request events that reached stage 1 or later, as (place, mode, stage)."""
    return log.where((F.col("requestmode") == 1) & (F.col("processnode") >= 1)).select(
        *GEO, "requestmode", "processnode"
    )


def geo_raw_requests(log: DataFrame) -> DataFrame:
    """Raw requests per place; places without requests are absent."""
    return filter_raw_requests(log).groupBy(*GEO).agg(F.count(F.lit(1)).alias("allreq"))


def geo_request_validity(log: DataFrame) -> DataFrame:
    """Raw and valid requests per place (stage 4 and above included); zeros kept."""
    return log.groupBy(*GEO).agg(*M.request_validity())


def geo_distinct(log: DataFrame) -> DataFrame:
    """The distinct province and city pairs."""
    return log.select(*GEO).distinct()


def city_ordinal(log: DataFrame) -> DataFrame:
    """Number each province's distinct cities 1, 2, ... in city-name order.

    The column is called `pcsum` for compatibility with older exports, but it
    is an ordinal.  Names order by code point and a NULL city comes first.
    """
    order = Window.partitionBy("provincename").orderBy(F.col("cityname").asc_nulls_first())
    return geo_distinct(log).withColumn("pcsum", F.row_number().over(order))


def province_city_ranking(log: DataFrame) -> DataFrame:
    """Each province's cities as a list of (cityname, pcsum), busiest first.

    Ties order by city name.  The list is built from the per-city counts, so its
    length is the province's number of cities.
    """
    ranked = F.sort_array(
        F.collect_list(F.struct((-F.col("pcsum")).alias("neg"), "cityname", "pcsum"))
    )
    return (
        geo_count(log)
        .groupBy("provincename")
        .agg(ranked.alias("_ranked"))
        .select(
            "provincename",
            F.transform("_ranked", lambda s: F.struct(
                s["cityname"].alias("cityname"), s["pcsum"].alias("pcsum")
            )).alias("cities"),
        )
    )


def top_cities_per_province(log: DataFrame, k: int = 3) -> DataFrame:
    """Each province's k busiest cities with rank 1..k (ties by city name).

    The `rank <= k` filter over `row_number` lets Spark cut every partition to
    its top k per province before the shuffle.
    """
    order = Window.partitionBy("provincename").orderBy(
        F.col("pcsum").desc(), F.col("cityname").asc_nulls_first()
    )
    return (
        geo_count(log)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("provincename", "rank", "cityname", "pcsum")
    )


def report_preview(report: DataFrame, n: int, order: list) -> DataFrame:
    """The first n rows of a report in a stated order, numbered from 1 as `rank`.

    The limit is a top-n over the ordering, so each partition keeps only its own
    n candidates before they are merged.
    """
    top = report.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", *report.columns
    )


def kpi_report_preview(report: DataFrame, n: int = 100) -> DataFrame:
    """The n places with most raw requests in a metrics report."""
    order = [
        F.col("raw_requests").desc(),
        F.col("provincename").asc_nulls_first(),
        F.col("cityname").asc_nulls_first(),
    ]
    return report_preview(report, n, order)


# Equivalent SQL (DuckDB) for the place reports over a relation `src` with the
# log's columns, used by the tests.
def geo_count_sql(src: str = "bid_log") -> str:
    return f"SELECT provincename, cityname, count(*) AS pcsum FROM {src} GROUP BY provincename, cityname"


def raw_requests_sql(src: str) -> str:
    return (
        f"SELECT provincename, cityname, count(*) AS allreq FROM {src} "
        "WHERE requestmode = 1 AND processnode >= 1 GROUP BY provincename, cityname"
    )


def province_city_ranking_sql(src: str) -> str:
    return f"""
SELECT provincename,
       list(struct_pack(cityname := cityname, pcsum := pcsum) ORDER BY pcsum DESC, cityname ASC)
         AS cities
FROM ({geo_count_sql(src)}) GROUP BY provincename
"""


GEO_COUNT_SQL = geo_count_sql()
GEO_DISTINCT_SQL = "SELECT DISTINCT provincename, cityname FROM bid_log"
CITY_ORDINAL_SQL = f"""
SELECT provincename, cityname,
       CAST(row_number() OVER (PARTITION BY provincename ORDER BY cityname ASC NULLS FIRST) AS INTEGER)
         AS pcsum
FROM ({GEO_DISTINCT_SQL})
"""
REQUEST_VALIDITY_BY_CITY_SQL = """
SELECT provincename, cityname,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS allreq,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS validreq
FROM bid_log GROUP BY provincename, cityname
"""
TOP_CITIES_PER_PROVINCE_SQL = f"""
SELECT provincename, rank, cityname, pcsum FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY provincename
                                    ORDER BY pcsum DESC, cityname ASC NULLS FIRST) AS INTEGER) AS rank
  FROM ({GEO_COUNT_SQL})) WHERE rank <= 3
"""
