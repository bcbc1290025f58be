"""The raw app dictionary: lines of `appid:appname`.

A line is split at colons and its first two pieces are the id and the name, so
`a:b:c` gives ('a', 'b') and `a:` gives ('a', '').  Nothing is trimmed or
case-folded.  A line without any colon is not a dictionary entry and fails the
job with an error naming the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.sources.text_lines import block_bound, number_lines, with_block_metadata

DICT_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])


def read_app_dict_lines(spark: SparkSession, path: str) -> DataFrame:
    """Dictionary lines landed as a table of (line_no, value)."""
    return spark.read.schema(DICT_LINES_SCHEMA).parquet(path)


def read_app_dict_text(spark: SparkSession, path: str) -> DataFrame:
    """Dictionary lines from text files, numbered in file order (files by path)."""
    text = spark.read.text(path)
    numbered = number_lines(with_block_metadata(text), per_file=False, blocks_at_most=block_bound(text))
    return numbered.select("line_no", "value")


def parse_app_dict(lines: DataFrame) -> DataFrame:
    """One (line_no, appid, appname) entry per line; repeats and duplicate ids kept."""
    pieces = F.split(F.col("value"), ":", -1)
    bad_line = F.raise_error(F.format_string(
        "app dictionary line %s has no colon: %s", F.col("line_no"), F.col("value")
    ))
    has_colon = F.col("value").contains(":")
    return lines.select(
        "line_no",
        F.when(has_colon, F.get(pieces, 0)).otherwise(bad_line).alias("appid"),
        F.when(has_colon, F.get(pieces, 1)).otherwise(bad_line).alias("appname"),
    )


def dict_last_wins(entries: DataFrame) -> DataFrame:
    """One name per app id: the name on the id's last line (highest line_no).

    An aggregation, not a driver-side map: each task keeps the latest line per
    id it has seen and the shuffle merges those, so a dictionary of any size
    and any number of duplicates reduces in one pass.
    """
    return entries.groupBy("appid").agg(F.max_by("appname", "line_no").alias("appname"))


# Equivalent SQL (DuckDB) over the `app_dict_lines` table, used by the tests.
PARSE_APP_DICT_SQL = """
SELECT line_no, string_split(value, ':')[1] AS appid, string_split(value, ':')[2] AS appname
FROM app_dict_lines
"""
DICT_LAST_WINS_SQL = f"""
SELECT appid, arg_max(appname, line_no) AS appname FROM ({PARSE_APP_DICT_SQL}) GROUP BY appid
"""
