"""Shared storage locations and versioned snapshots.

A snapshot store is a folder of versions `v=<n>`; a version holds one or more
parts (each a Parquet table) and is complete once its `_COMMITTED` marker is
written, after every part has been committed.  Writers always write a
new version, never the one being read, and readers take the newest complete
version, so a reader never sees a half-written table.  One writer per store is
assumed.

File-system calls go through Hadoop's FileSystem API, so stores work on any
cluster file system (HDFS, object stores) and not just local disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified_path(spark: SparkSession, path: str) -> str:
    """The absolute path part of a folder, as it appears inside Spark's file URIs."""
    fs, hpath = _fs(spark, path)
    return str(fs.makeQualified(hpath).toUri().getPath())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a pattern with wildcards."""
    fs, hpath = _fs(spark, pattern)
    return [str(status.getPath()) for status in fs.globStatus(hpath) or []]


def named_once(spark: SparkSession, folder: str) -> str:
    """The random name kept in `folder`, made up at the first call."""
    names = sorted(list_children(spark, folder))
    if not names:
        names = [uuid.uuid4().hex]
        _touch(spark, f"{folder}/{names[0]}")
    return names[0]


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where jobs keep work tables.

    It is `spark.checkpoint.dir`, or the folder set with `setCheckpointDir`.
    There is no local fallback: on a cluster a machine-local folder is lost
    with its executor.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    chosen = conf_dir or spark.sparkContext.getCheckpointDir()
    if not chosen:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return chosen.rstrip("/")


def fresh_work_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared work folder."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


class WorkTables:
    """Intermediate tables of one job, in a new folder of the shared work folder.

    A stored table survives lost executors and cuts the plan behind it.  Unlike a
    checkpoint it also carries its real size, so that plans built on it round after
    round keep sensible estimates, and it can be removed as soon as nothing reads it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._root, self._made = spark, fresh_work_path(spark, purpose), {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` and return the table read back."""
        path = f"{self._root}/{len(self._made)}"
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._made[id(table)] = (table, path)
        return table

    def remove(self, table: DataFrame) -> None:
        """Delete a table that this object stored; nothing may read it any more."""
        _, path = self._made[id(table)]
        fs, hpath = _fs(self._spark, path)
        fs.delete(hpath, True)


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_children(spark, root):
        if name.startswith("v=") and name[2:].isdigit():
            out.append(int(name[2:]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version under `root`, or None."""
    for version in reversed(_versions(spark, root)):
        path = f"{root.rstrip('/')}/v={version}"
        if path_exists(spark, f"{path}/{COMMIT_MARKER}"):
            return path
    return None


def _touch(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.create(hpath, False).close()


def next_version_path(spark: SparkSession, root: str) -> str:
    """The folder for the next version under `root`.

    The version number is one past every existing version, complete or not,
    so an interrupted write is never reused, overwritten or removed.
    """
    versions = _versions(spark, root)
    return f"{root.rstrip('/')}/v={(versions[-1] + 1) if versions else 0}"


def commit_version(spark: SparkSession, path: str) -> str:
    """Mark a fully written version folder complete, making it visible to readers."""
    _touch(spark, f"{path}/{COMMIT_MARKER}")
    return path


def write_snapshot_parts(spark: SparkSession, root: str, parts: dict[str, DataFrame]) -> str:
    """Write the parts as the next version under `root`; returns its path."""
    path = next_version_path(spark, root)
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    return commit_version(spark, path)


def read_snapshot(spark: SparkSession, root: str, part: str = "data") -> DataFrame | None:
    """A part of the newest complete version, or None when there is none."""
    path = latest_snapshot(spark, root)
    return spark.read.parquet(f"{path}/{part}") if path else None


def read_all_snapshots(spark: SparkSession, root: str, part: str = "data") -> DataFrame:
    """A part of every complete version, with the version number in column `v`."""
    root = root.rstrip("/")
    complete = [v for v in _versions(spark, root) if path_exists(spark, f"{root}/v={v}/{COMMIT_MARKER}")]
    return spark.read.option("basePath", root).parquet(*[f"{root}/v={v}/{part}" for v in complete])


def read_latest_rows(spark: SparkSession, root: str, key: list[str]) -> DataFrame:
    """One row per key from a store whose versions hold changed rows only: the newest one."""
    rows = read_all_snapshots(spark, root)
    values = [c for c in rows.columns if c not in (*key, "v")]
    newest = F.max_by(F.struct(*values), "v").alias("newest")
    return rows.groupBy(*key).agg(newest).select(*key, "newest.*")


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write `df` as the single part of the next version under `root`."""
    return write_snapshot_parts(df.sparkSession, root, {"data": df})
