"""Physical plan shapes that the jobs rely on for scale."""

from __future__ import annotations

import contextlib
import io
import re

from bidlake.plans import reports as R


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def exchanges(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M))


def no_python(text: str) -> bool:
    return not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", text)


def test_flagship_reads_only_used_columns_and_shuffles_once(spark, sf001):
    text = plan(R.geo_kpi_report(spark, sf001))
    assert exchanges(text) == 1
    read_schema = re.search(r"ReadSchema: struct<(.*)>", text).group(1)
    assert len(read_schema.split(",")) == 11
    assert "partial_count" in text or "HashAggregate" in text
    assert no_python(text)


def test_raw_line_reports_split_once_and_read_only_the_text(spark, sf001):
    text = plan(R.city_kpi_report(spark, sf001))
    assert len(re.findall(r"split\(value", text)) == 1
    assert "ReadSchema: struct<value:string>" in text
    assert exchanges(text) == 1
    assert no_python(text)


def test_dictionary_joins_are_broadcast(spark, sf001):
    for job in (R.enrich_appname_blank, R.enrich_appname_other, R.app_funnel_dictionary_report,
                R.app_request_validity, R.join_app_full):
        text = plan(job(spark, sf001))
        assert "BroadcastHashJoin" in text, job.__name__
        assert "SortMergeJoin" not in text or "FullOuter" not in text
        assert no_python(text)


def test_top_k_cuts_each_partition_before_the_shuffle(spark, sf001):
    for job in (R.top_cities_per_province, R.top_apps_by_requests):
        text = plan(job(spark, sf001))
        assert "WindowGroupLimit" in text, job.__name__


def test_preview_is_a_top_n_not_a_full_sort(spark, sf001):
    text = plan(R.kpi_report_preview(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_no_report_uses_python_evaluation(spark, sf001):
    for name in ["user_tag_profile", "user_tag_bag", "late_line_report", "log_line_quality_report",
                 "approx_city_user_reach", "winprice_quantiles", "province_kpi_rollup"]:
        assert no_python(plan(getattr(R, name)(spark, sf001))), name
