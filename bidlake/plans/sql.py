"""Ad-hoc SQL over the log and the app dictionary.

The typed log, the dictionary entries and the one-name-per-id dictionary are
registered as temporary views, so analysts can write Spark SQL against them;
Catalyst plans that SQL exactly like the DataFrame jobs (pruning, pushdown,
broadcast joins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame under its keyword name and run `sql` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# Requests, valid requests and spend per app, with blank names filled from the
# dictionary: the kind of question the views are for.
APP_SPEND_SQL = """
SELECT l.appid,
       coalesce(nullif(l.appname, ''), d.appname, '未知') AS appname,
       count(*) AS events,
       count_if(l.requestmode = 1 AND l.processnode >= 1) AS allreq,
       count_if(l.requestmode = 1 AND l.processnode >= 2) AS validreq,
       sum(CASE WHEN l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1
                THEN l.winprice ELSE 0.0 END) / 1000 AS ad_spend
FROM log l LEFT JOIN apps d ON l.appid = d.appid
WHERE l.appid <> ''
GROUP BY l.appid, coalesce(nullif(l.appname, ''), d.appname, '未知')
"""
