"""Report jobs over a data folder.

Each function takes a SparkSession and the folder holding the tables (see
:mod:`bidlake.plans.tables`) and returns the report as a DataFrame.  Export jobs
also write it, to `dst` or a new folder below the shared work folder.  Reports named
after raw lines parse `log_lines` on the fly; the others read the typed
`bid_log`.  Row-level jobs that deliver whole log rows return the columns a
analyst looks at first; their operators return all 85 columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlake.operators import (
    apps, attribution, audience, bidding, capacity, geo, identity, kpi, places, profiles, quality, reach, traffic,
)
from bidlake.plans import tables
from bidlake.plans.ingest import ingest_log_to_parquet as convert_to_parquet
from bidlake.plans.ingest import ingest_until_done, read_ingested_log
from bidlake.plans.layout import files_to_read, write_clustered_log
from bidlake.plans.shifted_lines import repair_shifted_lines as recover_shifted_lines
from bidlake.plans.sql import APP_SPEND_SQL, sql_over_views
from bidlake.plans.storage import fresh_work_path
from bidlake.plans.validation import load_validated
from bidlake.schema import EVENT_PREVIEW_COLUMNS
from bidlake.sinks import writers
from bidlake.sources.app_dict import DICT_LAST_WINS_SQL, PARSE_APP_DICT_SQL
from bidlake.sources.app_dict import dict_last_wins as _last_wins
from bidlake.sources.raw_log import PARSED_LOG_SQL, parse_log_lines, parsed_log_sql

APP_FUNNEL_METRICS = ["raw_requests", "valid_requests", "ad_requests"]


# Metric reports over the typed log.

def geo_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.geo_kpi_report(tables.bid_log(spark, data_dir))


def kpi_request_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_request_funnel(tables.bid_log(spark, data_dir))


def kpi_bidding(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_bidding(tables.bid_log(spark, data_dir))


def kpi_ad_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_ad_delivery(tables.bid_log(spark, data_dir))


def kpi_media_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_media_delivery(tables.bid_log(spark, data_dir))


def kpi_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_spend(tables.bid_log(spark, data_dir))


def hourly_city_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.hourly_city_kpi(tables.bid_log(spark, data_dir))


def daily_city_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.daily_city_kpi(tables.bid_log(spark, data_dir))


def province_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.province_kpi_rollup(tables.bid_log(spark, data_dir))


def adspace_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_report(tables.bid_log(spark, data_dir), ["adspacetype", "adspacetypename"])


def platform_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_report(tables.bid_log(spark, data_dir), ["adplatformproviderid"])


def order_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_report(tables.bid_log(spark, data_dir), ["adorderid"])


def kpi_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.kpi_report_preview(geo_kpi_report(spark, data_dir), 100)


def app_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.app_kpi_report(tables.bid_log(spark, data_dir), tables.app_dictionary(spark, data_dir))


# Metric reports straight from raw lines.

def city_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.geo_kpi_report(tables.parsed_log(spark, data_dir))


def deduplicated_city_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven metrics per city from raw lines, each re-delivered line counted once."""
    lines = quality.deduplicated_lines(tables.log_lines(spark, data_dir))
    return kpi.geo_kpi_report(parse_log_lines(lines))


def raw_requests_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_raw_requests(tables.parsed_log(spark, data_dir))


def city_count_text_export(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Write raw lines per place as TAB-separated text to a new folder and return the counts."""
    counts = geo.geo_count(tables.parsed_log(spark, data_dir))
    writers.write_tsv(counts, dst or fresh_work_path(spark, "city_counts_text"))
    return counts


def province_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.province_city_ranking(tables.parsed_log(spark, data_dir))


# Places.

def city_count_json_export(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Write events per place as JSON lines to a new folder and return the counts."""
    counts = geo.geo_count(tables.bid_log(spark, data_dir))
    writers.write_json_partitioned(counts, dst or fresh_work_path(spark, "city_counts_json"))
    return counts


def city_count_db_export(
    spark: SparkSession, data_dir: str, url: str | None = None, table: str = "city_counts",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Events per place; replaces a database table with them when a JDBC address is given."""
    counts = geo.geo_count(tables.bid_log(spark, data_dir))
    if url:
        writers.write_jdbc(counts, url, table, properties)
    return counts


def geo_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_distinct(tables.bid_log(spark, data_dir))


def city_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.city_ordinal(tables.bid_log(spark, data_dir))


def request_validity_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_request_validity(tables.bid_log(spark, data_dir))


def top_cities_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.top_cities_per_province(tables.bid_log(spark, data_dir), 3)


# App dictionary and app-name repair.

def parse_app_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.app_dict_entries(spark, data_dir)


def dict_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _last_wins(tables.app_dict_entries(spark, data_dir))


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.dictionary_conflicts(tables.app_dict_entries(spark, data_dir))


def app_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.app_name_drift(tables.bid_log(spark, data_dir), tables.app_dictionary(spark, data_dir))


def dictionary_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.dictionary_misses(tables.bid_log(spark, data_dir), tables.app_dict_entries(spark, data_dir))


def enrich_appname_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = apps.enrich_appname_blank(
        tables.bid_log(spark, data_dir), tables.app_dictionary(spark, data_dir)
    )
    return enriched.select(*EVENT_PREVIEW_COLUMNS)


def enrich_appname_store(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = apps.enrich_appname_store(
        tables.bid_log(spark, data_dir), tables.app_store(spark, data_dir)
    )
    return enriched.select(*EVENT_PREVIEW_COLUMNS)


def enrich_appname_other(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = apps.enrich_appname_other(
        tables.bid_log(spark, data_dir), tables.app_dict_entries(spark, data_dir)
    )
    return enriched.select(*EVENT_PREVIEW_COLUMNS, "newname")


def join_app_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.join_app_inner(tables.bid_log(spark, data_dir), tables.app_dict_entries(spark, data_dir))


def join_app_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.join_app_full(tables.bid_log(spark, data_dir), tables.app_dict_entries(spark, data_dir))


def geo_app_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.geo_app_summary(tables.bid_log(spark, data_dir), tables.app_dict_entries(spark, data_dir))


def app_funnel_dictionary_report(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    report = apps.app_funnel_dictionary(
        tables.parsed_log(spark, data_dir), tables.app_dictionary(spark, data_dir)
    )
    writers.write_report_text(report, dst or fresh_work_path(spark, "app_funnel_dictionary"), "appname", APP_FUNNEL_METRICS)
    return report


def app_funnel_store_report(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    report = apps.app_funnel_store(tables.parsed_log(spark, data_dir), tables.app_store(spark, data_dir))
    writers.write_report_text(report, dst or fresh_work_path(spark, "app_funnel_store"), "appname", APP_FUNNEL_METRICS)
    return report


def app_request_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.app_request_validity(
        tables.parsed_log(spark, data_dir), tables.app_dict_entries(spark, data_dir)
    )


# User profiles and reach.

def user_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_tag_profile(
        tables.parsed_log(spark, data_dir), tables.app_dict_entries(spark, data_dir)
    )


def user_adspace_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_adspace_tags(tables.bid_log(spark, data_dir))


def tag_adspace_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.tag_adspace_type(tables.bid_log(spark, data_dir))


def tag_adspace_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.tag_adspace_name(tables.bid_log(spark, data_dir))


def tag_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.tag_channel(tables.bid_log(spark, data_dir))


def tag_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.tag_client(tables.bid_log(spark, data_dir))


def user_tag_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_tag_bag(tables.bid_log(spark, data_dir))


def user_key_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_key_source_mix(tables.bid_log(spark, data_dir))


def city_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.city_user_reach(tables.bid_log(spark, data_dir))


def app_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.app_user_reach(tables.bid_log(spark, data_dir))


def approx_city_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.approx_city_user_reach(tables.bid_log(spark, data_dir))


def approx_app_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.approx_app_user_reach(tables.bid_log(spark, data_dir))


def city_user_reach_from_daily_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users per place over the whole log, merged from per-day sketches."""
    geo_keys = ["provincename", "cityname"]
    sketches = reach.daily_user_sketches(tables.bid_log(spark, data_dir), geo_keys)
    return reach.reach_from_sketches(sketches, geo_keys)


def weekly_city_user_reach(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Known users per ISO week and place, archive included, merged from sketches stored per day."""
    store = store or fresh_work_path(spark, "daily_user_sketches")
    reach.add_daily_sketches(tables.all_events(spark, data_dir), store)
    return reach.weekly_reach(spark, store)


def user_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.user_retention(tables.all_events(spark, data_dir))


def session_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.session_funnel(tables.bid_log(spark, data_dir))


def ad_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.ad_frequency(tables.bid_log(spark, data_dir))


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.click_attribution(tables.bid_log(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.traffic_anomalies(tables.bid_log(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.peak_concurrent_sessions(tables.bid_log(spark, data_dir))


def win_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return bidding.win_rate_curve(tables.bid_log(spark, data_dir))


def app_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.app_audience_overlap(tables.bid_log(spark, data_dir))


def repair_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    repaired = places.repair_place_names(tables.bid_log(spark, data_dir))
    return repaired.select("sessionid", "requestdate", "appid", "longitude", "lat", "provincename", "cityname")


def approx_top_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.heavy_app_ids(tables.bid_log(spark, data_dir), 0.01)


def winprice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.winprice_quantiles(tables.bid_log(spark, data_dir))


def top_apps_by_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.top_apps_by_requests(tables.bid_log(spark, data_dir), 10)


def device_identity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.device_identity_graph(tables.bid_log(spark, data_dir))


def person_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.person_identity_groups(tables.bid_log(spark, data_dir))


def unified_user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    log = tables.bid_log(spark, data_dir)
    return identity.unified_user_tags(log, identity.device_identity_graph(log))


# Data quality.

def log_line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.log_line_quality_report(tables.log_lines(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.resent_files(tables.log_lines(spark, data_dir))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_line_report(tables.log_lines(spark, data_dir))


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_event_rows(tables.bid_log(spark, data_dir)).select(
        *EVENT_PREVIEW_COLUMNS, "copies"
    )


def distinct_bid_log(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Write the log without repeated rows as Parquet and return the written table."""
    target = dst or fresh_work_path(spark, "distinct_bid_log")
    quality.distinct_log(tables.bid_log(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*EVENT_PREVIEW_COLUMNS)


# Ingestion.

def ingest_log_to_parquet(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Convert the raw lines to the typed log in Parquet and return the written table."""
    target = dst or fresh_work_path(spark, "typed_log")
    convert_to_parquet(tables.log_lines(spark, data_dir), target)
    return spark.read.parquet(target).select(*EVENT_PREVIEW_COLUMNS)


def clustered_log_layout(spark: SparkSession, data_dir: str, dst: str | None = None, files: int = 64) -> DataFrame:
    """Write the log clustered by day, city and app, and return how many files each of their values needs."""
    target = dst or fresh_work_path(spark, "clustered_log")
    write_clustered_log(tables.bid_log(spark, data_dir), target, files)
    return files_to_read(spark, target)


def validated_log_load(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Load each undamaged event once, set damaged lines aside, and return every line's outcome."""
    outcomes = load_validated(tables.log_lines(spark, data_dir), dst or fresh_work_path(spark, "validated_log"))
    return outcomes.select("file_name", "line_no", "outcome", "bad_fields")


def repair_shifted_lines(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Write every full line with its values in the right columns, and return the written table."""
    target = dst or fresh_work_path(spark, "recovered_log")
    recover_shifted_lines(tables.log_lines(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(
        "file_name", "line_no", "joined", "surplus", "damage", "appname", "client", "requestmode", "processnode",
        "iswin", "winprice", "keywords", "channelid", "mediatype",
    )


def incremental_log_ingest(
    spark: SparkSession, data_dir: str, table_root: str | None = None, files_per_run: int | None = None
) -> DataFrame:
    """Ingest every delivered file into the typed log table, in one run or in runs of `files_per_run`."""
    root = table_root or fresh_work_path(spark, "ingested_log")
    ingest_until_done(tables.log_lines(spark, data_dir), root, files_per_run)
    return read_ingested_log(spark, root).select("file_name", "line_no", *EVENT_PREVIEW_COLUMNS)


def adhoc_sql_over_log(spark: SparkSession, data_dir: str, sql: str = APP_SPEND_SQL) -> DataFrame:
    """Run SQL over the views `log` (typed log), `app_dict` (entries) and `apps` (last wins)."""
    return sql_over_views(
        spark, sql,
        log=tables.bid_log(spark, data_dir),
        app_dict=tables.app_dict_entries(spark, data_dir),
        apps=tables.app_dictionary(spark, data_dir),
    )


# Equivalent SQL (DuckDB) for the jobs composed here, over the tables of a data
# folder registered as views under their names; used by the tests.
_PARSED = f"({PARSED_LOG_SQL})"
CITY_KPI_REPORT_SQL = kpi.parsed_report_sql(PARSED_LOG_SQL)
RAW_REQUESTS_BY_CITY_SQL = geo.raw_requests_sql(_PARSED)
CITY_COUNT_TEXT_EXPORT_SQL = geo.geo_count_sql(_PARSED)
PROVINCE_CITY_RANKING_SQL = geo.province_city_ranking_sql(_PARSED)
APP_FUNNEL_DICTIONARY_REPORT_SQL = apps.app_funnel_dictionary_sql(PARSED_LOG_SQL)
APP_FUNNEL_STORE_REPORT_SQL = apps.app_funnel_store_sql(PARSED_LOG_SQL)
APP_REQUEST_VALIDITY_SQL = apps.app_request_validity_sql(PARSED_LOG_SQL)
USER_TAG_PROFILE_SQL = profiles.user_tag_profile_sql(PARSED_LOG_SQL, PARSE_APP_DICT_SQL)
LATE_LINE_REPORT_SQL = quality.late_line_report_sql(PARSED_LOG_SQL)
DEDUPLICATED_CITY_KPI_REPORT_SQL = kpi.parsed_report_sql(
    parsed_log_sql(f"({quality.DEDUPLICATED_LINES_SQL})")
)
ADHOC_SQL_OVER_LOG_SQL = f"""
SELECT appid, appname, events, CAST(allreq AS BIGINT) AS allreq, CAST(validreq AS BIGINT) AS validreq,
       ad_spend
FROM (WITH log AS (SELECT * FROM bid_log), apps AS ({DICT_LAST_WINS_SQL}) {APP_SPEND_SQL})
"""
