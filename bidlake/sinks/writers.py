"""Writers for finished reports.

Each writer takes any DataFrame, so every report can go to every sink.  Text
writers format rows with built-in expressions on the executors; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GEO = ["provincename", "cityname"]


def write_json_partitioned(df: DataFrame, dst: str, by: list[str] = GEO) -> None:
    """Write JSON lines under key=value folders; fails if `dst` exists.

    Folder names cannot tell an empty key from a missing one, so every line also
    holds its exact keys in `key`.
    """
    keyed = df.withColumn("key", F.struct(*by))
    keyed.repartition(*by).write.mode("errorifexists").partitionBy(*by).json(dst)


def read_json_partitioned(
    spark: SparkSession, dst: str, value_schema: T.StructType, by: list[str] = GEO
) -> DataFrame:
    """Read a JSON export back with an explicit schema and its exact keys."""
    keys = T.StructType([T.StructField(k, T.StringType()) for k in by])
    schema = T.StructType([T.StructField("key", keys), *value_schema.fields])
    return spark.read.schema(schema).json(dst).select("key.*", *value_schema.fieldNames())


def write_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
    column_types: str | None = None,
) -> None:
    """Replace a database table with the report.

    Connection details are arguments only; nothing is stored.  `column_types`
    (for example 'provincename VARCHAR(200)') sets the created column types.
    """
    writer = df.write.mode("overwrite")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def write_tsv(df: DataFrame, dst: str) -> None:
    """One line per row, fields joined by TAB, no header or quoting.

    NULL fields are written as empty text so they never shift later columns.
    Fails if `dst` exists.
    """
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(dst)


def report_line(key: str, metrics: list[str]):
    """'(name,List(3.0,2.0,1.0))': a key and its metrics printed as doubles; NULL as null."""
    values = F.concat_ws(",", *[F.coalesce(F.col(m).cast("double").cast("string"), F.lit("null"))
                                for m in metrics])
    return F.format_string("(%s,List(%s))", F.coalesce(F.col(key), F.lit("null")), values)


def write_report_text(df: DataFrame, dst: str, key: str, metrics: list[str]) -> None:
    """Write one `(name,List(...))` line per row; fails if `dst` exists."""
    df.select(report_line(key, metrics).alias("value")).write.mode("errorifexists").text(dst)
