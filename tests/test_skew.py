"""Lookups too large to broadcast take the shuffled path, with skew splitting forced."""

from __future__ import annotations

import pytest

from compare import duck_rows, multiset_diff, spark_rows
from test_plans import plan
from bidlake.operators import apps, joins
from bidlake.plans import reports as R

FORCED = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    previous = {k: spark.conf.get(k, None) for k in FORCED}
    for k, v in FORCED.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("job, sql", [
    (R.enrich_appname_blank, apps.ENRICH_APPNAME_BLANK_SQL),
    (R.enrich_appname_other, apps.ENRICH_APPNAME_OTHER_SQL),
    (R.join_app_full, apps.JOIN_APP_FULL_SQL),
    (R.app_funnel_dictionary_report, R.APP_FUNNEL_DICTIONARY_REPORT_SQL),
    (R.app_kpi_report, apps.APP_KPI_REPORT_SQL),
    (R.duplicate_event_rows, None),
])
def test_shuffled_lookups_give_the_same_rows(spark, sf001, no_broadcast, job, sql):
    df = job(spark, sf001)
    assert "BroadcastHashJoin" not in plan(df)
    cols, rows = spark_rows(df)
    if sql is None:
        from bidlake.operators.quality import DUPLICATE_EVENT_ROWS_SQL as sql
    want_cols, want = duck_rows(sf001, sql)
    assert cols == want_cols
    extra, missing = multiset_diff(rows, want)
    assert not extra and not missing
