"""Every exact report equals its equivalent DuckDB SQL on real and odd tables."""

from __future__ import annotations

import pytest

from compare import duck_rows, multiset_diff, spark_rows
from bidlake.operators import apps, attribution, audience, bidding, capacity, geo, kpi, profiles, quality, reach, traffic
from bidlake.plans import reports as R
from bidlake.sources import app_dict, raw_log

CASES = {
    "parse_app_dict": (R.parse_app_dict, app_dict.PARSE_APP_DICT_SQL),
    "dict_last_wins": (R.dict_last_wins, app_dict.DICT_LAST_WINS_SQL),
    "app_funnel_dictionary_report": (R.app_funnel_dictionary_report, R.APP_FUNNEL_DICTIONARY_REPORT_SQL),
    "app_funnel_store_report": (R.app_funnel_store_report, R.APP_FUNNEL_STORE_REPORT_SQL),
    "app_request_validity": (R.app_request_validity, R.APP_REQUEST_VALIDITY_SQL),
    "user_tag_profile": (R.user_tag_profile, R.USER_TAG_PROFILE_SQL),
    "enrich_appname_blank": (R.enrich_appname_blank, apps.ENRICH_APPNAME_BLANK_SQL),
    "enrich_appname_store": (R.enrich_appname_store, apps.ENRICH_APPNAME_STORE_SQL),
    "enrich_appname_other": (R.enrich_appname_other, apps.ENRICH_APPNAME_OTHER_SQL),
    "ingest_log_to_parquet": (R.ingest_log_to_parquet, raw_log.INGEST_LOG_TO_PARQUET_SQL),
    "city_count_json_export": (R.city_count_json_export, geo.GEO_COUNT_SQL),
    "city_count_text_export": (R.city_count_text_export, R.CITY_COUNT_TEXT_EXPORT_SQL),
    "city_ordinal": (R.city_ordinal, geo.CITY_ORDINAL_SQL),
    "raw_requests_by_city": (R.raw_requests_by_city, R.RAW_REQUESTS_BY_CITY_SQL),
    "request_validity_by_city": (R.request_validity_by_city, geo.REQUEST_VALIDITY_BY_CITY_SQL),
    "geo_kpi_report": (R.geo_kpi_report, kpi.GEO_KPI_REPORT_SQL),
    "city_kpi_report": (R.city_kpi_report, R.CITY_KPI_REPORT_SQL),
    "province_city_ranking": (R.province_city_ranking, R.PROVINCE_CITY_RANKING_SQL),
    "kpi_request_funnel": (R.kpi_request_funnel, kpi.KPI_REQUEST_FUNNEL_SQL),
    "kpi_bidding": (R.kpi_bidding, kpi.KPI_BIDDING_SQL),
    "kpi_ad_delivery": (R.kpi_ad_delivery, kpi.KPI_AD_DELIVERY_SQL),
    "kpi_media_delivery": (R.kpi_media_delivery, kpi.KPI_MEDIA_DELIVERY_SQL),
    "kpi_spend": (R.kpi_spend, kpi.KPI_SPEND_SQL),
    "geo_distinct": (R.geo_distinct, geo.GEO_DISTINCT_SQL),
    "join_app_inner": (R.join_app_inner, apps.JOIN_APP_INNER_SQL),
    "join_app_full": (R.join_app_full, apps.JOIN_APP_FULL_SQL),
    "geo_app_summary": (R.geo_app_summary, apps.GEO_APP_SUMMARY_SQL),
    "user_adspace_tags": (R.user_adspace_tags, profiles.USER_ADSPACE_TAGS_SQL),
    "dictionary_misses": (R.dictionary_misses, apps.DICTIONARY_MISSES_SQL),
    "dictionary_conflicts": (R.dictionary_conflicts, apps.DICTIONARY_CONFLICTS_SQL),
    "duplicate_event_rows": (R.duplicate_event_rows, quality.DUPLICATE_EVENT_ROWS_SQL),
    "distinct_bid_log": (R.distinct_bid_log, quality.DISTINCT_BID_LOG_SQL),
    "log_line_quality_report": (R.log_line_quality_report, quality.LOG_LINE_QUALITY_REPORT_SQL),
    "user_key_source_mix": (R.user_key_source_mix, profiles.USER_KEY_SOURCE_MIX_SQL),
    "top_cities_per_province": (R.top_cities_per_province, geo.TOP_CITIES_PER_PROVINCE_SQL),
    "incremental_log_ingest": (R.incremental_log_ingest, raw_log.INGESTED_LOG_SQL),
    "daily_city_kpi": (R.daily_city_kpi, kpi.DAILY_CITY_KPI_SQL),
    "province_kpi_rollup": (R.province_kpi_rollup, kpi.PROVINCE_KPI_ROLLUP_SQL),
    "user_tag_bag": (R.user_tag_bag, profiles.USER_TAG_BAG_SQL),
    "city_user_reach": (R.city_user_reach, reach.CITY_USER_REACH_SQL),
    "app_user_reach": (R.app_user_reach, reach.APP_USER_REACH_SQL),
    "top_apps_by_requests": (R.top_apps_by_requests, reach.TOP_APPS_BY_REQUESTS_SQL),
    "late_line_report": (R.late_line_report, R.LATE_LINE_REPORT_SQL),
    "tag_adspace_type": (R.tag_adspace_type, profiles.TAG_ADSPACE_TYPE_SQL),
    "tag_adspace_name": (R.tag_adspace_name, profiles.TAG_ADSPACE_NAME_SQL),
    "tag_channel": (R.tag_channel, profiles.TAG_CHANNEL_SQL),
    "tag_client": (R.tag_client, profiles.TAG_CLIENT_SQL),
    "kpi_report_preview": (R.kpi_report_preview, kpi.KPI_REPORT_PREVIEW_SQL),
    "app_kpi_report": (R.app_kpi_report, apps.APP_KPI_REPORT_SQL),
    "adspace_kpi_report": (R.adspace_kpi_report, kpi.ADSPACE_KPI_REPORT_SQL),
    "platform_kpi_report": (R.platform_kpi_report, kpi.PLATFORM_KPI_REPORT_SQL),
    "order_kpi_report": (R.order_kpi_report, kpi.ORDER_KPI_REPORT_SQL),
    "adhoc_sql_over_log": (R.adhoc_sql_over_log, R.ADHOC_SQL_OVER_LOG_SQL),
    "hourly_city_kpi": (R.hourly_city_kpi, kpi.HOURLY_CITY_KPI_SQL),
    "resent_files": (R.resent_files, quality.RESENT_FILES_SQL),
    "deduplicated_city_kpi_report": (R.deduplicated_city_kpi_report, R.DEDUPLICATED_CITY_KPI_REPORT_SQL),
    "app_name_drift": (R.app_name_drift, apps.APP_NAME_DRIFT_SQL),
    "user_retention_report": (R.user_retention_report, audience.USER_RETENTION_SQL),
    "session_funnel_report": (R.session_funnel_report, audience.SESSION_FUNNEL_SQL),
    "traffic_anomalies": (R.traffic_anomalies, traffic.TRAFFIC_ANOMALIES_SQL),
    "click_attribution": (R.click_attribution, attribution.CLICK_ATTRIBUTION_SQL),
    "peak_concurrent_sessions": (R.peak_concurrent_sessions, capacity.PEAK_CONCURRENT_SESSIONS_SQL),
    "win_rate_curve": (R.win_rate_curve, bidding.WIN_RATE_CURVE_SQL),
    "ad_frequency_report": (R.ad_frequency_report, audience.AD_FREQUENCY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    got_cols, got = spark_rows(job(spark, data_dir))
    want_cols, want = duck_rows(data_dir, sql)
    assert got_cols == want_cols
    extra, missing = multiset_diff(got, want)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
