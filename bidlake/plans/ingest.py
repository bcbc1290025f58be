"""Raw log ingestion: one-shot conversion and restartable incremental appends.

One-shot: raw lines -> typed log -> Parquet, one stage with no shuffle.

Incremental: delivered files are appended to a typed log table in runs that
may stop at any point.  The table is a folder with

* `data/batch=<id>/` - the parsed lines of the files of one batch, with
  file_name and line_no and the 85 typed columns;
* `manifest/batch=<id>/` - the file names of that batch, written only after
  the batch's data has been committed.

A batch is visible only once its manifest exists, so readers never see a
half-written file, and files named in the manifest are never ingested again.
A run that stops between the two writes leaves a batch without manifest; it
is ignored by readers and its files are taken again by the next run under a
new batch id.  A re-sent file arrives under a new name and is a new file.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlake.operators.joins import bounded_broadcast
from bidlake.plans.storage import list_children, path_exists, qualified_path
from bidlake.schema import LOG_COLUMNS
from bidlake.sources.raw_log import parse_log_lines
from bidlake.sources.text_lines import block_bound, number_lines, relative_name, with_block_metadata

LINE_KEY = ["file_name", "line_no"]
MANIFEST_SCHEMA = T.StructType([T.StructField("file_name", T.StringType(), False)])


def ingest_log_to_parquet(lines: DataFrame, dst: str) -> None:
    """Convert raw lines to the typed log and write it as Parquet.

    Lines with fewer than 85 fields are dropped.  Fails without writing if
    `dst` exists.
    """
    spark = lines.sparkSession
    if path_exists(spark, dst):
        raise FileExistsError(f"target already exists: {dst}")
    parse_log_lines(lines).write.mode("errorifexists").parquet(dst)


def _batch_ids(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        name[len("batch="):] for name in list_children(spark, folder) if name.startswith("batch=")
    )


def committed_batches(spark: SparkSession, table_root: str) -> list[str]:
    """Batch ids whose manifest is complete."""
    manifest = f"{table_root}/manifest"
    return [
        b for b in _batch_ids(spark, manifest)
        if path_exists(spark, f"{manifest}/batch={b}/_SUCCESS")
    ]


def ingested_files(spark: SparkSession, table_root: str) -> DataFrame:
    """The names of files fully ingested into the table."""
    batches = committed_batches(spark, table_root)
    if not batches:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    paths = [f"{table_root}/manifest/batch={b}" for b in batches]
    return spark.read.schema(MANIFEST_SCHEMA).parquet(*paths)


def read_ingested_log(spark: SparkSession, table_root: str) -> DataFrame:
    """The typed log table: only batches with a committed manifest."""
    batches = committed_batches(spark, table_root)
    if not batches:
        empty = parse_log_lines(
            spark.createDataFrame([], "file_name string, line_no bigint, value string"),
            keep=LINE_KEY,
        )
        return empty
    paths = [f"{table_root}/data/batch={b}" for b in batches]
    return spark.read.parquet(*paths).select(*LINE_KEY, *LOG_COLUMNS)


def new_batch_id() -> str:
    """Sortable, unique batch id: start time in microseconds plus a random suffix."""
    return f"{int(time.time() * 1_000_000):020d}-{uuid.uuid4().hex[:8]}"


def append_files(lines: DataFrame, file_names: DataFrame, table_root: str) -> str:
    """Parse the lines of the given files and commit them as one new batch."""
    spark = lines.sparkSession
    batch = new_batch_id()
    chosen = lines.join(bounded_broadcast(file_names), "file_name", "left_semi")
    parse_log_lines(chosen, keep=LINE_KEY).write.mode("errorifexists").parquet(
        f"{table_root}/data/batch={batch}"
    )
    file_names.select("file_name").write.mode("errorifexists").parquet(
        f"{table_root}/manifest/batch={batch}"
    )
    return batch


def incremental_ingest(lines: DataFrame, table_root: str, max_files: int | None = None) -> str | None:
    """One run: append every delivered file not yet ingested (or the first `max_files`).

    Pending files are the delivered names minus the manifest: an anti-join of
    two name lists, so the raw lines are read only for the files taken.
    Returns the batch id, or None when nothing was pending.
    """
    spark = lines.sparkSession
    delivered = lines.groupBy("file_name").agg(F.min("file_mtime").alias("file_mtime"))
    pending = delivered.join(ingested_files(spark, table_root), "file_name", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("file_mtime", "file_name").limit(max_files)
    pending = pending.select("file_name").checkpoint(eager=True)
    if pending.isEmpty():
        return None
    return append_files(lines, pending, table_root)


def ingest_until_done(lines: DataFrame, table_root: str, max_files: int | None = None) -> list[str]:
    """Run :func:`incremental_ingest` until no file is pending; returns the batch ids."""
    batches = []
    while (batch := incremental_ingest(lines, table_root, max_files)) is not None:
        batches.append(batch)
    return batches


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """(file_name, path, file_mtime) of every file below a landing folder.

    Spark's binary-file source lists the files; only their path and
    modification time are selected, so no file content is read.  file_name is
    the path below the landing folder.  Hidden files (names starting with '.'
    or '_') are skipped, as Spark skips them everywhere.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
        .select("path", F.col("modificationTime").alias("file_mtime"))
    )
    return listing.select(
        relative_name("path", qualified_path(spark, landing)).alias("file_name"), "path", "file_mtime"
    )


def incremental_ingest_landing(
    spark: SparkSession, landing: str, table_root: str, max_files: int | None = None
) -> str | None:
    """One run over a landing folder of delivered text files.

    Only the listing is compared with the manifest; the text of a file is read
    (and its lines numbered) only in the run that ingests it, so a run costs
    the new files, not everything ever delivered.  Pending files are taken
    oldest first.  Returns the batch id, or None when nothing was pending.
    """
    pending = landed_files(spark, landing).join(ingested_files(spark, table_root), "file_name", "left_anti")
    pending = pending.orderBy("file_mtime", "file_name")
    if max_files is not None:
        pending = pending.limit(max_files)
    pending = pending.checkpoint(eager=True)
    paths = [row.path for row in pending.select("path").toLocalIterator()]
    if not paths:
        return None
    text = spark.read.text(paths)
    numbered = number_lines(with_block_metadata(text), blocks_at_most=block_bound(text))
    lines = numbered.select(
        relative_name("file_path", qualified_path(spark, landing)).alias("file_name"),
        "file_mtime", "line_no", "value",
    )
    return append_files(lines, pending.select("file_name"), table_root)
