"""Command-line entry points: `python -m bidlake <job> [arguments]`.

Jobs that convert or export take their input and output paths as arguments;
`report` runs any report of :mod:`bidlake.plans.reports` over a data folder and
prints it.  Raw inputs may be folders of delivered text files (`--text`) or
landed line tables.  The session is created with adaptive execution, so
shuffle partition counts, skewed joins and broadcast choices are re-planned
from runtime sizes.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.operators import apps, geo
from bidlake.plans import ingest, reports, stores
from bidlake.plans.storage import read_snapshot
from bidlake.sinks import writers
from bidlake.streaming import jobs
from bidlake.sources.app_dict import (
    dict_last_wins, parse_app_dict, read_app_dict_lines, read_app_dict_text,
)
from bidlake.sources.raw_log import parse_log_lines, read_log_lines, read_log_text, read_typed_log


STREAMS = {
    "log-ingest": jobs.start_log_ingest,
    "city-kpi": jobs.start_city_kpi,
    "hourly-requests": jobs.start_hourly_requests,
    "request-impressions": jobs.start_request_impressions,
    "hourly-requests-watermark": jobs.start_hourly_requests_watermark,
    "app-funnel": jobs.start_app_funnel,
}

# How many rows the printing jobs show, and in which order (a preview without
# an order would show arbitrary rows).
PREVIEW_ROWS = {
    "request_validity_by_city": 2000, "app_request_validity": 2000, "user_tag_profile": 2000,
    "city_ordinal": 100,
}
PREVIEW_ORDER = {
    "request_validity_by_city": ["provincename", "cityname"],
    "app_request_validity": ["appid", "appname"],
    "user_tag_profile": ["logid", "adspacetype", "adspacetypename", "adplatformproviderid", "newname",
                         "provincename", "cityname"],
    "city_ordinal": ["provincename", "pcsum"],
}


def session(app_name: str) -> SparkSession:
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def _lines(spark: SparkSession, path: str, text: bool, line_numbers: bool = False) -> DataFrame:
    if text:
        return read_log_text(spark, path, line_numbers)
    return read_log_lines(spark, path)


def _entries(spark: SparkSession, path: str, text: bool) -> DataFrame:
    return parse_app_dict(read_app_dict_text(spark, path) if text else read_app_dict_lines(spark, path))


def _print_rows(df: DataFrame, limit: int | None = None, order: list[str] | None = None) -> None:
    """Print rows from the driver, streaming them partition by partition."""
    rows = df.orderBy(*[F.col(c).asc_nulls_first() for c in order]) if order else df
    rows = rows.limit(limit) if limit else rows
    for row in rows.toLocalIterator():
        print(tuple(row))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bidlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("ingest", help="raw log lines -> typed log Parquet (fails if the target exists)")
    p.add_argument("source"), p.add_argument("target"), p.add_argument("--text", action="store_true")

    p = sub.add_parser("city-count-json", help="typed log -> events per city as partitioned JSON")
    p.add_argument("log"), p.add_argument("output")

    p = sub.add_parser("city-count-db", help="typed log -> events per city into a JDBC table")
    p.add_argument("log"), p.add_argument("url"), p.add_argument("table")
    p.add_argument("--user"), p.add_argument("--password"), p.add_argument("--driver")

    p = sub.add_parser("city-count-text", help="raw lines -> events per city as TAB-separated text")
    p.add_argument("lines"), p.add_argument("output"), p.add_argument("--text", action="store_true")

    p = sub.add_parser("app-funnel-dict", help="raw lines + dictionary -> funnel per app name as text")
    p.add_argument("lines"), p.add_argument("dictionary"), p.add_argument("output")
    p.add_argument("--text", action="store_true")

    p = sub.add_parser("app-funnel-store", help="raw lines + app name store -> funnel per app name as text")
    p.add_argument("lines"), p.add_argument("store"), p.add_argument("output")
    p.add_argument("--text", action="store_true")

    p = sub.add_parser("load-app-dict", help="dictionary -> new version of the app name store")
    p.add_argument("dictionary"), p.add_argument("store"), p.add_argument("--text", action="store_true")

    p = sub.add_parser("ingest-increment", help="append newly delivered files to the typed log table")
    p.add_argument("lines"), p.add_argument("table"), p.add_argument("--max-files", type=int)
    p.add_argument("--text", action="store_true")

    p = sub.add_parser("merge-kpi", help="merge a batch of the typed log into the per-city metric store")
    p.add_argument("log"), p.add_argument("store"), p.add_argument("batch_id")

    p = sub.add_parser("stream", help="run a streaming job over a landing folder of raw log files")
    p.add_argument("kind", choices=sorted(STREAMS)), p.add_argument("landing")
    p.add_argument("checkpoint"), p.add_argument("output")
    p.add_argument("--dictionary", help="app dictionary (for app-funnel)")
    p.add_argument("--max-files", type=int, help="files per micro-batch (else by size; hourly-requests-watermark: 100)")
    p.add_argument("--once", action="store_true", help="take what has landed, then stop")

    p = sub.add_parser("report", help="print a report over a data folder")
    p.add_argument("name"), p.add_argument("data_dir"), p.add_argument("--limit", type=int)

    args = parser.parse_args(argv)
    spark = session(f"bidlake-{args.job}")

    if args.job == "ingest":
        ingest.ingest_log_to_parquet(_lines(spark, args.source, args.text), args.target)
    elif args.job == "city-count-json":
        writers.write_json_partitioned(geo.geo_count(read_typed_log(spark, args.log)), args.output)
    elif args.job == "city-count-db":
        props = {k: v for k, v in [("user", args.user), ("password", args.password), ("driver", args.driver)] if v}
        writers.write_jdbc(geo.geo_count(read_typed_log(spark, args.log)), args.url, args.table, props)
    elif args.job == "city-count-text":
        writers.write_tsv(geo.geo_count(parse_log_lines(_lines(spark, args.lines, args.text))), args.output)
    elif args.job == "app-funnel-dict":
        report = apps.app_funnel_dictionary(
            parse_log_lines(_lines(spark, args.lines, args.text)),
            dict_last_wins(_entries(spark, args.dictionary, args.text)),
        )
        writers.write_report_text(report, args.output, "appname", reports.APP_FUNNEL_METRICS)
    elif args.job == "app-funnel-store":
        store = read_snapshot(spark, args.store)
        if store is None:
            raise SystemExit(f"no complete app name store under {args.store}")
        report = apps.app_funnel_store(parse_log_lines(_lines(spark, args.lines, args.text)), store)
        writers.write_report_text(report, args.output, "appname", reports.APP_FUNNEL_METRICS)
    elif args.job == "load-app-dict":
        print(stores.load_app_dict(spark, args.store, _entries(spark, args.dictionary, args.text)))
    elif args.job == "ingest-increment":
        if args.text:
            print(ingest.incremental_ingest_landing(spark, args.lines, args.table, args.max_files))
        else:
            print(ingest.incremental_ingest(read_log_lines(spark, args.lines), args.table, args.max_files))
    elif args.job == "merge-kpi":
        print(stores.merge_kpi_batch(spark, args.store, read_typed_log(spark, args.log), args.batch_id))
    elif args.job == "stream":
        extra = {}
        if args.kind == "app-funnel":
            if not args.dictionary:
                raise SystemExit("app-funnel needs --dictionary")
            extra["dictionary"] = dict_last_wins(_entries(spark, args.dictionary, text=True))
        elif args.kind == "hourly-requests-watermark" and not args.max_files:
            args.max_files = 100
        query = STREAMS[args.kind](
            spark, args.landing, args.checkpoint, args.output,
            max_files=args.max_files, available_now=args.once, **extra,
        )
        query.awaitTermination()
    elif args.job == "report":
        job = getattr(reports, args.name, None)
        if job is None or not callable(job):
            raise SystemExit(f"unknown report {args.name}")
        _print_rows(job(spark, args.data_dir), args.limit or PREVIEW_ROWS.get(args.name),
                    PREVIEW_ORDER.get(args.name))
    return 0


if __name__ == "__main__":
    sys.exit(main())
