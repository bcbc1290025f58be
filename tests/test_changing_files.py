"""Reports of one session follow their files, and clocks have no second 60."""

from __future__ import annotations

import os

from builders import make_dict_lines, make_log
from bidlake.operators.quality import duplicate_event_rows, event_time_utc
from bidlake.operators.apps import enrich_appname_blank
from bidlake.sources.app_dict import dict_last_wins, parse_app_dict


def test_a_replaced_dictionary_and_a_grown_log_are_read_again(spark, scratch):
    log_dir, dict_dir = os.path.join(scratch, "log"), os.path.join(scratch, "dict")
    event = {"appid": "a1", "appname": "", "sessionid": "s"}
    make_log(spark, [event]).write.parquet(log_dir)
    for name, copies in (("Old", 0), ("New", 1)):
        make_dict_lines(spark, [f"a1:{name}"]).write.mode("overwrite").parquet(dict_dir)
        names = dict_last_wins(parse_app_dict(spark.read.parquet(dict_dir)))
        log = spark.read.parquet(log_dir)
        assert {r.appname for r in enrich_appname_blank(log, names).collect()} == {name}
        assert duplicate_event_rows(log).count() == copies
        make_log(spark, [event]).write.mode("append").parquet(log_dir)


def test_event_times_have_sixty_seconds(spark):
    times = spark.createDataFrame([("2026-05-04 10:59:59",), ("2026-05-04 10:59:60",)], "requestdate string")
    assert [r[0] is None for r in times.select(event_time_utc()).collect()] == [False, True]
