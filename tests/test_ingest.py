"""One-shot and restartable incremental ingestion."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from builders import log_line, make_lines
from bidlake.plans.ingest import (
    incremental_ingest, ingest_log_to_parquet, ingest_until_done, read_ingested_log,
)
from bidlake.sources.raw_log import parse_log_lines


def _delivery(spark):
    files = []
    for f in range(5):
        lines = [log_line({"sessionid": f"s{f}-{i}", "requestmode": i % 3}) for i in range(4)] + ["short"]
        files.append(make_lines(spark, lines, f"adlog/h{f}.log.bz2"))
    resend = make_lines(spark, [log_line({"sessionid": "s0-0"})], "adlog/h0-resend.log.bz2")
    out = files[0]
    for df in files[1:] + [resend]:
        out = out.unionByName(df)
    return out


def test_one_shot_refuses_existing_target(spark, scratch):
    lines = _delivery(spark)
    dst = os.path.join(scratch, "typed")
    ingest_log_to_parquet(lines, dst)
    assert spark.read.parquet(dst).count() == 21
    with pytest.raises(FileExistsError):
        ingest_log_to_parquet(lines, dst)


def test_runs_stop_and_resume_without_loss_or_repeats(spark, scratch):
    lines = _delivery(spark)
    root = os.path.join(scratch, "table")
    assert incremental_ingest(lines, root, max_files=2) is not None
    first = read_ingested_log(spark, root).count()
    assert first == 5  # the two earliest files: ties in landing time go by name
    # A run that stopped after writing its data but before its manifest.
    stray = parse_log_lines(lines.where(F.col("file_name") == "adlog/h4.log.bz2"), keep=["file_name", "line_no"])
    stray.write.parquet(f"{root}/data/batch=99999999999999999999-stopped")
    assert read_ingested_log(spark, root).count() == first
    ingest_until_done(lines, root, max_files=2)
    table = read_ingested_log(spark, root)
    assert table.count() == 21
    assert table.select("file_name", "line_no").distinct().count() == 21
    assert incremental_ingest(lines, root) is None
    expected = parse_log_lines(lines, keep=["file_name", "line_no"])
    assert table.exceptAll(expected.select(*table.columns)).count() == 0


def test_landing_runs_read_only_new_files(spark, scratch):
    import bz2

    from bidlake.plans.ingest import incremental_ingest_landing

    landing = os.path.join(scratch, "landing")

    def land(name, lines, mtime):
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with bz2.open(path, "wt", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        os.utime(path, (mtime, mtime))

    land("dt=1/a.log.bz2", [log_line({"sessionid": "a1"}), log_line({"sessionid": "a2"}), "x"], 1_000)
    land("dt=1/b.log.bz2", [log_line({"sessionid": "b1"})], 2_000)
    land("dt=2/c.log.bz2", [log_line({"sessionid": "c1"})], 3_000)
    root = os.path.join(scratch, "table")
    assert incremental_ingest_landing(spark, landing, root, max_files=2) is not None
    first = {(r.file_name, r.line_no, r.sessionid) for r in read_ingested_log(spark, root).collect()}
    assert first == {("dt=1/a.log.bz2", 1, "a1"), ("dt=1/a.log.bz2", 2, "a2"), ("dt=1/b.log.bz2", 1, "b1")}
    land("dt=2/d-resend.log.bz2", [log_line({"sessionid": "d1"})], 4_000)
    assert incremental_ingest_landing(spark, landing, root) is not None
    assert incremental_ingest_landing(spark, landing, root) is None
    names = sorted(r.file_name for r in read_ingested_log(spark, root).collect())
    assert names == ["dt=1/a.log.bz2", "dt=1/a.log.bz2", "dt=1/b.log.bz2", "dt=2/c.log.bz2", "dt=2/d-resend.log.bz2"]
