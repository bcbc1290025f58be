"""The tables of a data folder: `<folder>/<name>.parquet`.

* bid_log        - the typed 85-column log
* log_lines      - raw lines as delivered: file_name, file_mtime, line_no, value
* app_dict_lines - raw app dictionary lines: line_no, value
* app_store      - the app name store: appid, appname
* log_archive    - time, place and device ids of the events before bid_log
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlake.sources.app_dict import dict_last_wins, parse_app_dict, read_app_dict_lines
from bidlake.sources.raw_log import parse_log_lines, read_log_lines, read_typed_log


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def bid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed_log(spark, table_path(data_dir, "bid_log"))


def all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time, place and device ids of every event, archived or in the typed log."""
    archive = spark.read.parquet(table_path(data_dir, "log_archive")).drop("row_id")
    return bid_log(spark, data_dir).select(*archive.columns).unionByName(archive)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_lines(spark, table_path(data_dir, "log_lines"))


def parsed_log(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Every raw line with 85 or more fields, typed; repeats and re-sent files included."""
    return parse_log_lines(log_lines(spark, data_dir), keep)


def app_dict_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_app_dict(read_app_dict_lines(spark, table_path(data_dir, "app_dict_lines")))


def app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id, the last dictionary line winning."""
    return dict_last_wins(app_dict_entries(spark, data_dir))


def app_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "app_store"))
