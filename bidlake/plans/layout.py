"""Write the log so that reports on one day, city or app read few of its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.operators.joins import bounded_broadcast

# What reports filter by, and thus what the files are split by, one after the other.
FILTERED_BY = {"day": "substring(requestdate, 1, 10)", "cityname": "cityname", "appid": "appid"}


def _with_place(log: DataFrame, within: list[str], value: str, place: str) -> DataFrame:
    """Add `place`, from 0 to below 1: the share of the rows in the same `within` that have a smaller value.

    Rows of one value are spread evenly over its share, so a frequent value can be split.
    """
    valued = log.withColumn("_value", F.expr(value))
    in_order = Window.partitionBy(*within).orderBy("_value")
    total = F.sum("count").over(Window.partitionBy(*within))
    shares = valued.groupBy(*within, "_value").count().select(
        *[F.col(c).alias(f"_{c}") for c in within], F.col("_value").alias("_of"),
        (F.col("count") / total).alias("_share"), ((F.sum("count").over(in_order) - F.col("count")) / total).alias("_below"),
    ).checkpoint(eager=True)  # counted once, however often the next cuts need it
    same = F.col("_value").eqNullSafe(F.col("_of"))
    for c in within:
        same = same & (F.col(c) == F.col(f"_{c}"))
    spread = F.pmod(F.xxhash64("_row", F.lit(place)), F.lit(1 << 20)) / (1 << 20)
    placed = valued.join(bounded_broadcast(shares), same).withColumn(place, F.col("_below") + F.col("_share") * spread)
    return placed.select(*log.columns, place)


def write_clustered_log(log: DataFrame, target: str, files: int) -> None:
    """Write every row of `log` unchanged to `files` Parquet files of about equal size.

    The log is cut into equal slices by day, each slice by city, and each of those by app.
    A file then holds a narrow range of all three, and readers skip it by the ranges that
    Parquet keeps.  The cuts come from counts per value; the rows themselves are shuffled
    once, to their files.  `log` must come straight from files: the number that spreads the
    rows of a frequent value is the same only if its rows are read again in the same order.
    """
    slices = max(1, round(files ** (1 / len(FILTERED_BY))))
    placed = log.withColumn("_row", F.monotonically_increasing_id())
    within, position = [], F.lit(0.0)
    for depth, (name, value) in enumerate(FILTERED_BY.items(), 1):
        placed = _with_place(placed, within, value, f"_by_{name}")
        if depth < len(FILTERED_BY):
            placed = placed.withColumn(f"_by_{name}", F.floor(F.col(f"_by_{name}") * slices))
            within.append(f"_by_{name}")
        position = position + F.col(f"_by_{name}") / slices ** min(depth, len(FILTERED_BY) - 1)
    number = F.least(F.floor(position * files), F.lit(files - 1)).cast("int")
    placed.repartitionById(files, number).select(*log.columns).write.mode("errorifexists").parquet(target)


def files_to_read(spark: SparkSession, target: str) -> DataFrame:
    """(column_name, value, log_rows, files, all_files): how many files a report on one value can't skip.

    A file can't be skipped if the value lies between its smallest and largest one.  NULL is
    no value.  Files are counted from what was written, in one sorted pass per column over
    its distinct values.
    """
    stored = spark.read.parquet(target).select(
        F.col("_metadata.file_path").alias("file"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.expr(v).alias("value")) for n, v in FILTERED_BY.items()])),
    )
    all_files = stored.agg(F.count_distinct("file")).scalar()
    counted = stored.where(F.col("value").isNotNull()).groupBy("file", "column_name", "value").count()
    ranges = counted.groupBy("file", "column_name").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    points = (
        counted.selectExpr("column_name", "value", "count AS log_rows", "0 AS starts", "0 AS ends")
        .union(ranges.selectExpr("column_name", "low", "0", "1", "0"))
        .union(ranges.selectExpr("column_name", "high", "0", "0", "1"))
    )
    values = points.groupBy("column_name", "value").agg(*[F.sum(c).alias(c) for c in ("log_rows", "starts", "ends")])
    in_order = Window.partitionBy("column_name").orderBy("value")
    # A range still includes the value at which it ends.
    open_ranges = F.sum(F.col("starts") - F.col("ends")).over(in_order) + F.col("ends")
    return values.select("column_name", "value", "log_rows", open_ranges.alias("files"), all_files.alias("all_files"))
