"""Results do not depend on ANSI mode or on the session time zone."""

from __future__ import annotations

import pytest

from compare import duck_rows, multiset_diff, spark_rows
from test_oracles import CASES

SAMPLE = [
    "ingest_log_to_parquet", "city_kpi_report", "geo_kpi_report", "late_line_report", "resent_files",
    "user_tag_profile", "app_request_validity", "geo_app_summary", "log_line_quality_report",
    "duplicate_event_rows", "daily_city_kpi", "kpi_report_preview",
]


@pytest.mark.parametrize("setting, value", [
    ("spark.sql.ansi.enabled", "false"),
    ("spark.sql.session.timeZone", "Asia/Shanghai"),
])
def test_sampled_reports_unchanged(spark, data_root, setting, value):
    data_dir = f"{data_root}/odd"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        for name in SAMPLE:
            job, sql = CASES[name]
            cols, rows = spark_rows(job(spark, data_dir))
            want_cols, want = duck_rows(data_dir, sql)
            assert cols == want_cols, name
            extra, missing = multiset_diff(rows, want)
            assert not extra and not missing, name
    finally:
        spark.conf.set(setting, previous)
