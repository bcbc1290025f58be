"""Persistent keyed stores kept as versioned snapshots.

* the app name store: appid -> appname, loaded from the app dictionary;
* the metric report store: per-city mergeable metric state plus the ids of
  the batches already merged, so a batch applied twice counts once.

Every change writes a new version (see :mod:`bidlake.plans.storage`), so the
version being read is never overwritten and readers only see complete ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.operators.apps import dict_upsert
from bidlake.operators.kpi import GEO, add_kpi_state, finish_kpi, kpi_state
from bidlake.plans.storage import latest_snapshot, write_snapshot_parts
from bidlake.sources.app_dict import dict_last_wins

STORE_SCHEMA = T.StructType([
    T.StructField("appid", T.StringType(), False),
    T.StructField("appname", T.StringType(), False),
])
APPLIED_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType(), False)])


def read_app_store(spark: SparkSession, root: str) -> DataFrame:
    """The current app name store (empty if none was written yet)."""
    path = latest_snapshot(spark, root)
    if path is None:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.parquet(f"{path}/data")


def load_app_dict(spark: SparkSession, root: str, entries: DataFrame) -> str:
    """Load dictionary entries into the store: new names replace old, other keys stay.

    Duplicate ids in the entries resolve to their last line first.  Loading
    the same dictionary twice gives the same store.  Returns the new version.
    """
    updated = dict_upsert(read_app_store(spark, root), dict_last_wins(entries))
    return write_snapshot_parts(spark, root, {"data": updated})


def seed_app_store(spark: SparkSession, root: str, store: DataFrame) -> str:
    """Write an existing (appid, appname) table as a new store version."""
    return write_snapshot_parts(spark, root, {"data": store.select("appid", "appname")})


def read_kpi_store(spark: SparkSession, root: str) -> tuple[DataFrame | None, DataFrame]:
    """(state, applied batch ids) of the current metric store version."""
    path = latest_snapshot(spark, root)
    if path is None:
        return None, spark.createDataFrame([], APPLIED_SCHEMA)
    return spark.read.parquet(f"{path}/state"), spark.read.parquet(f"{path}/applied")


def merge_kpi_batch(spark: SparkSession, root: str, batch_log: DataFrame, batch_id: str) -> str | None:
    """Merge a batch of events into the per-city metric store.

    The batch is aggregated to per-city state and added to the stored state
    (NULL cities match NULL), new places are inserted, and a new version is
    written with the batch id recorded.  A batch id already recorded is a
    no-op (returns None).  The stored version stays readable until the new one
    is complete.
    """
    state, applied = read_kpi_store(spark, root)
    if not applied.where(F.col("batch_id") == batch_id).isEmpty():
        return None
    batch_state = kpi_state(batch_log, GEO)
    merged = batch_state if state is None else add_kpi_state(state, batch_state, GEO)
    new_applied = applied.unionByName(spark.createDataFrame([(batch_id,)], APPLIED_SCHEMA))
    return write_snapshot_parts(spark, root, {"state": merged, "applied": new_applied})


def read_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """The published per-city metrics report of the store."""
    state, _ = read_kpi_store(spark, root)
    if state is None:
        raise FileNotFoundError(f"no complete report version under {root}")
    return finish_kpi(state, GEO)
