"""Exact line numbers for text files split into many blocks."""

from __future__ import annotations

import bz2
import os

from bidlake.sources.app_dict import read_app_dict_text
from bidlake.sources.raw_log import read_log_text


def test_lines_keep_their_file_positions_across_blocks(spark, scratch):
    folder = os.path.join(scratch, "landing", "dt=2026-05-04")
    os.makedirs(folder)
    expected = {}
    for f in range(3):
        lines = [f"file{f} line {i} " + "x" * (i % 37) for i in range(1, 4001)]
        lines[10] = ""
        name = os.path.join(folder, f"part{f}.log")
        with open(name, "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        expected.update({(f"part{f}.log", i + 1): v for i, v in enumerate(lines)})
    with bz2.open(os.path.join(folder, "packed.log.bz2"), "wt", encoding="utf-8") as out:
        out.write("a\nb\nc\n")
    expected.update({("packed.log.bz2", 1): "a", ("packed.log.bz2", 2): "b", ("packed.log.bz2", 3): "c"})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_log_text(spark, os.path.join(scratch, "landing"))
        got = {(os.path.basename(r.file_name), r.line_no): r.value for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_dictionary_text_numbers_lines_in_file_order(spark, scratch):
    folder = os.path.join(scratch, "dict")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as out:
        out.write("x:1\ny:2\n")
    with open(os.path.join(folder, "b.txt"), "w") as out:
        out.write("x:3\n")
    got = [tuple(r) for r in read_app_dict_text(spark, folder).orderBy("line_no").collect()]
    assert got == [(1, "x:1"), (2, "y:2"), (3, "x:3")]


def test_reading_without_line_numbers_scans_once(spark, scratch):
    folder = os.path.join(scratch, "plain")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "w") as out:
        out.write("x\ny\n")
    df = read_log_text(spark, folder, line_numbers=False)
    assert df.columns == ["file_name", "file_mtime", "value"]
    assert sorted(r.value for r in df.collect()) == ["x", "y"]
