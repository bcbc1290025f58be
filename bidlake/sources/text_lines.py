"""Exact per-file line numbers for text read by Spark.

A text file may be split into several blocks read by different tasks.  Each
line gets `line_no`, its 1-based position in its file, in two passes without
moving lines: a tiny aggregate counts the lines of every block, a window over
that block table (one row per block) turns counts into each block's first
line number, and the lines join back to their block's offset.  Within a block
Spark reads lines in order, and `monotonically_increasing_id` numbers a
task's rows consecutively, so a line's rank in its block is its id minus the
block's smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlake.operators.joins import bounded_broadcast


def with_block_metadata(text: DataFrame) -> DataFrame:
    """The text scan's lines with their file path and block start."""
    return text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        "value",
    )


def block_bound(text: DataFrame) -> int:
    """An upper bound on the blocks of a batch text scan, from planning metadata only.

    Blocks are whole files or pieces of large files; the pieces of a file fill
    at most one partition each plus one partial piece, so files + partitions
    bounds them.
    """
    return len(text.inputFiles()) + text.rdd.getNumPartitions()


def number_lines(lines: DataFrame, per_file: bool = True, blocks_at_most: int | None = None) -> DataFrame:
    """Add `line_no` to (file_path, block_start, ...) rows straight from a text scan.

    Numbers restart in every file, or run on across files in path order when
    `per_file` is False.  The window runs over the block table, one row per
    block, never over lines.  `blocks_at_most` (see :func:`block_bound`) lets
    the block table be broadcast without counting it first.
    """
    tagged = lines.withColumn("_row_id", F.monotonically_increasing_id())
    blocks = tagged.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row_id").alias("_first_id")
    )
    order = Window.partitionBy("file_path") if per_file else Window.partitionBy()
    earlier = order.orderBy("file_path", "block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "file_path", "block_start", "_first_id",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"),
    )
    lookup = bounded_broadcast(offsets, known_bound=blocks_at_most)
    numbered = tagged.join(lookup, ["file_path", "block_start"])
    line_no = F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1
    return numbered.withColumn("line_no", line_no.cast("bigint")).drop(
        "_row_id", "_first_id", "_offset"
    )


def relative_name(path_col: str, root_path: str):
    """The part of a file URI below a root folder (given by its path, scheme optional).

    File paths from a scan are URIs (`file:/...`, `hdfs://host/...`); the
    root's path part is matched after any scheme and authority.
    """
    root = root_path.rstrip("/")
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?\Q" + root + r"\E/(.*)$"
    below = F.regexp_extract(F.col(path_col), pattern, 1)
    return F.when(below != "", below).otherwise(F.col(path_col))
