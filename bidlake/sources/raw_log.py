"""Raw bid log lines and their conversion to the typed 85-column log.

A delivered log file holds one event per line: 85 comma-separated fields with
no header, quoting or escaping.  A comma inside a value therefore shifts every
later field; such lines keep their first 85 fields like any other.  Lines with
fewer than 85 fields are dropped.  Strings are kept verbatim and numbers are
parsed leniently (see :mod:`bidlake.functions.numbers`).

The conversion is one narrow projection over the text scan: no shuffle, and a
report that reads two fields computes only those two conversions.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.functions.numbers import ASCII_DIGITS, UNICODE_DIGITS, lenient_double, lenient_int
from bidlake.schema import FIELD_COUNT, LINES_SCHEMA, LOG_COLUMNS, LOG_FIELDS
from bidlake.sources.text_lines import block_bound, number_lines, with_block_metadata

_FIELDS = "_fields"


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines already landed as a table of (file_name, file_mtime, line_no, value)."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_log_text(spark: SparkSession, path: str, line_numbers: bool = True) -> DataFrame:
    """Raw lines straight from delivered text files (compressed or not).

    The codec follows the file extension, so `.bz2` files are decompressed (and
    split) by Hadoop.  Each line keeps its file and landing time and, unless
    `line_numbers` is False, its exact line number: the columns of a landed
    lines table.  Numbering needs a first pass that counts the lines of every
    block, so jobs that do not need positions skip it and scan the text once.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = with_block_metadata(text)
    if not line_numbers:
        return lines.select(F.col("file_path").alias("file_name"), "file_mtime", "value")
    return number_lines(lines, blocks_at_most=block_bound(text)).select(
        F.col("file_path").alias("file_name"), "file_mtime", "line_no", "value"
    )


def field_count(value: Column) -> Column:
    """Number of comma-separated fields in a line: one more than its commas.

    A comma is one byte in UTF-8 and never part of another character, so the
    byte lengths with and without commas differ by the number of commas.
    """
    return F.octet_length(value) - F.octet_length(F.replace(value, F.lit(","), F.lit(""))) + 1


def has_full_record(value: Column) -> Column:
    """True for lines with at least the 85 fields of a log record."""
    return field_count(value) >= FIELD_COUNT


def split_valid_records(lines: DataFrame) -> DataFrame:
    """Keep lines with 85 or more fields and split them, keeping empty fields.

    The length test counts commas instead of splitting, so the line is split
    only once, in the projection that follows.
    """
    return lines.where(has_full_record(F.col("value"))).withColumn(
        _FIELDS, F.split(F.col("value"), ",", -1)
    )


def _typed_field(position: int, kind: str) -> Column:
    text = F.get(F.col(_FIELDS), position)
    if kind == "int":
        return lenient_int(text)
    if kind == "double":
        return lenient_double(text)
    return text


def typed_log(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Name and type fields 0 to 84 of split records; fields beyond are ignored.

    `keep` lists input columns to carry along (for example file_name, line_no).
    """
    return records.select(*(keep or []), *_typed_fields(SparkContext._gateway))


@functools.cache
def _typed_fields(gateway) -> list[Column]:
    """The 85 expressions, built once for each JVM as that takes longer than many reports."""
    return [_typed_field(i, kind).alias(name) for i, (name, kind) in enumerate(LOG_FIELDS)]


def parse_log_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The parsed log: every line with 85 or more fields as one typed row."""
    return typed_log(split_valid_records(lines), keep)


def read_typed_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed log from Parquet; an older `long` column is read as `longitude`."""
    df = spark.read.parquet(path)
    if "long" in df.columns and "longitude" not in df.columns:
        df = df.withColumnRenamed("long", "longitude")
    return df


# Equivalent SQL (DuckDB) for the parsed log, used to test the conversion: the
# same split and number rules written as SQL over the `log_lines` table.
def _duck_int(text: str) -> str:
    ascii_text = f"translate({text}, '{UNICODE_DIGITS}', '{ASCII_DIGITS}')"
    return (
        f"coalesce(CASE WHEN regexp_full_match({ascii_text}, '[+-]?[0-9]+') "
        f"THEN try_cast({ascii_text} AS INTEGER) END, 0)"
    )


_DUCK_PAD = "||".join(f"chr({i})" for i in range(1, 33))


def _duck_double(text: str) -> str:
    t = f"trim({text}, {_DUCK_PAD})"
    hex_re = r"^([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?$"
    mantissa = f"CAST(('0x' || regexp_extract({t}, '{hex_re}', 2) || regexp_extract({t}, '{hex_re}', 3)) AS UBIGINT)"
    exponent = (
        f"CAST(regexp_extract({t}, '{hex_re}', 4) AS INTEGER) "
        f"- 4 * length(regexp_extract({t}, '{hex_re}', 3))"
    )
    sign = f"CASE WHEN regexp_extract({t}, '{hex_re}', 1) = '-' THEN -1.0 ELSE 1.0 END"
    return f"""(CASE
      WHEN regexp_full_match({t}, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE)
      WHEN regexp_full_match({t}, '[+]?Infinity') THEN CAST('inf' AS DOUBLE)
      WHEN {t} = '-Infinity' THEN CAST('-inf' AS DOUBLE)
      WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?')
        THEN CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE)
      WHEN regexp_full_match({t}, '[+-]?0[xX]([0-9a-fA-F]+[.]?[0-9a-fA-F]*|[.][0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?')
        THEN {sign} * CAST({mantissa} AS DOUBLE) * pow(2.0, {exponent})
      ELSE 0.0 END)"""


def _duck_field(position: int, kind: str) -> str:
    text = f"_f[{position + 1}]"
    if kind == "int":
        return _duck_int(text)
    if kind == "double":
        return _duck_double(text)
    return text


def parsed_log_sql(source: str = "log_lines") -> str:
    """The parsed log of a lines relation (file_name, file_mtime, line_no, value)."""
    return (
        "SELECT file_name, file_mtime, line_no, "
        + ", ".join(f"{_duck_field(i, k)} AS {n}" for i, (n, k) in enumerate(LOG_FIELDS))
        + f" FROM (SELECT file_name, file_mtime, line_no, string_split(value, ',') AS _f FROM {source})"
        + f" WHERE len(_f) >= {FIELD_COUNT}"
    )


PARSED_LOG_SQL = parsed_log_sql()

INGEST_LOG_TO_PARQUET_SQL = (
    "SELECT sessionid, adorderid, requestmode, requestdate, appid, appname, cityname, "
    "iseffective, processnode, isbid, winprice, iswin FROM (" + PARSED_LOG_SQL + ")"
)

INGESTED_LOG_SQL = (
    "SELECT file_name, line_no, sessionid, adorderid, requestmode, requestdate, appid, appname, "
    "cityname, iseffective, processnode, isbid, winprice, iswin FROM (" + PARSED_LOG_SQL + ")"
)
