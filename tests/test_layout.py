"""The clustered log: nothing lost, even files, and few of them to read."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bidlake.plans import reports as R
from bidlake.plans import tables


@pytest.mark.parametrize("folder, files", [("sf0.01", 64), ("odd", 64), ("sf0.01", 10), ("sf0.001", 1)])
def test_reports_read_few_files(spark, data_root, scratch, folder, files):
    data_dir, target = f"{data_root}/{folder}", f"{scratch}/clustered"
    got = R.clustered_log_layout(spark, data_dir, target, files).collect()
    log, written = tables.bid_log(spark, data_dir), spark.read.parquet(target)
    assert written.columns == log.columns
    assert written.exceptAll(log).isEmpty() and log.exceptAll(written).isEmpty()

    # Compare every value with the range of every file.
    rows, held = Counter(), defaultdict(lambda: defaultdict(set))
    sizes = Counter()
    for file, day, city, app in written.select("_metadata.file_path", F.substring("requestdate", 1, 10), "cityname", "appid").collect():
        sizes[file] += 1
        for column, value in (("day", day), ("cityname", city), ("appid", app)):
            if value is not None:
                rows[column, value] += 1
                held[column][file].add(value)
    ranges = {c: [(min(v), max(v)) for v in by_file.values()] for c, by_file in held.items()}
    want = {(c, v): (n, sum(low <= v <= high for low, high in ranges[c]), files) for (c, v), n in rows.items()}
    assert {(r.column_name, r.value): (r.log_rows, r.files, r.all_files) for r in got} == want
    assert len(got) == len(want) and len(sizes) == files
    assert max(sizes.values()) <= 2 * sum(sizes.values()) / files
    if files == 64:
        for column in ranges:
            shares = [n / files for (c, _), (_, n, _) in want.items() if c == column]
            assert sum(shares) / len(shares) <= 0.5
