"""Continuous jobs over raw log files as they land.

Source: a landing folder that receives delivered log files (plain or
compressed text, any sub-folder layout).  Files are taken oldest first by
modification time; the file name of a line is its
path below the landing folder.  Every job keeps its progress (and aggregation
state) in its checkpoint folder, so a stopped job resumes where it left off
without losing or repeating a file.

Every micro-batch has fixed costs: each part of the state is loaded and saved again.
So unless `max_files` is given, a micro-batch takes files up to a size and not up to
a number, and the state has as many parts as the cluster can work on, not more.

Sinks publish complete results only:

* metric reports are published after each micro-batch as a new snapshot
  version of the complete report (see :mod:`bidlake.plans.storage`);
* results that grow with time are published as the rows that changed, one snapshot
  version per micro-batch, and a reader takes the newest row of each key;
* the typed log table gets one batch folder per micro-batch plus a manifest
  entry written after it (the layout of :mod:`bidlake.plans.ingest`), and a
  replayed micro-batch whose manifest exists is skipped;
* the watermarked hourly counts use Spark's file sink, whose own log makes
  appends exactly-once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bidlake.functions import metrics as M
from bidlake.functions.tags import known_user
from bidlake.operators.apps import filter_app_identified
from bidlake.operators.joins import bounded_broadcast
from bidlake.operators.kpi import GEO, finish_kpi
from bidlake.operators.quality import event_time_utc
from bidlake.plans.ingest import LINE_KEY, ingested_files
from bidlake.plans.storage import (
    latest_snapshot, matching_paths, named_once, qualified_path, read_all_snapshots, read_latest_rows, read_snapshot,
    write_snapshot,
)
from bidlake.schema import LOG_COLUMNS, UNKNOWN
from bidlake.sources.raw_log import PARSED_LOG_SQL, parse_log_lines
from bidlake.sources.text_lines import number_lines, relative_name, with_block_metadata


# A line is timely if its file lands within this time after its event.
LANDS_WITHIN = "48 HOURS"
# A visit goes on while its events are up to 30 minutes apart.  Times are whole seconds,
# so the half second only settles that exactly 30 minutes still belong to it.
IDLE_AFTER = "1800 seconds 500 milliseconds"
# Counts of the few hours that are still open are one small row per hour and city.
OPEN_HOURS_PARTS = 4


# The landed files that one micro-batch takes, in bytes as they are stored.
BATCH_BYTES = 64 << 20


def landed_lines(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Streaming raw lines with file_path (absolute), block_start, file_mtime and value.

    A micro-batch takes `max_files` files or, without that, files of BATCH_BYTES in all.

    Its files are looked up by two tasks for each core at most.  By default each file has
    its own task, which sends kilobytes to the driver.  A running stream looks this
    setting up in the session that it reads with, so the session keeps it.
    """
    lookups = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(lookups, min(int(spark.conf.get(lookups)), 2 * spark.sparkContext.defaultParallelism))
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return with_block_metadata(reader.load(landing))


def _parsed_stream(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    """Typed rows of the landed lines (reports need no file names or positions)."""
    return parse_log_lines(landed_lines(spark, landing, max_files).select("value"))


def _publish_each_batch(report_root: str, finish=None):
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(finish(batch) if finish else batch, report_root)
    return publish


def _begin(df: DataFrame, writer: DataStreamWriter, available_now: bool, state_parts: int | None = None) -> StreamingQuery:
    """Start a stream whose state has `state_parts` parts, or two for each core, but never more than shuffles have.

    A stream keeps the settings that its session has at the start, and the number of
    parts for as long as its checkpoint, so the session gets its own setting back.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf, parts = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(parts)
    try:
        conf.set(parts, min(int(before), state_parts or 2 * df.sparkSession.sparkContext.defaultParallelism))
        return writer.start()
    finally:
        conf.set(parts, before)


def _start(df: DataFrame, mode: str, checkpoint: str, sink, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _begin(df, writer, available_now)


def start_city_kpi(
    spark: SparkSession, landing: str, checkpoint: str, report_root: str,
    max_files: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Keep the eleven per-city metrics over every landed line.

    State holds one mergeable metric row per city; after each micro-batch the
    complete report is published as a new snapshot.
    """
    state = _parsed_stream(spark, landing, max_files).groupBy(*GEO).agg(*M.mergeable_metrics())
    sink = _publish_each_batch(report_root, lambda b: finish_kpi(b, GEO))
    return _start(state, "complete", checkpoint, sink, available_now)


def hour_of(requestdate: str = "requestdate"):
    """The event hour as text: the first 13 characters, 'yyyy-MM-dd HH'."""
    return F.substring(F.col(requestdate), 1, 13)


def _raw_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("requestmode") == 1) & (F.col("processnode") >= 1))


def start_hourly_requests(
    spark: SparkSession, landing: str, checkpoint: str, report_root: str,
    max_files: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Raw requests per event hour and city; a late line still counts in its own hour.

    No hour is ever closed, so state keeps one row per hour and city.  Each micro-batch
    publishes only the hours that changed; read them with :func:`hourly_requests`.
    """
    counts = (
        _raw_requests(_parsed_stream(spark, landing, max_files))
        .groupBy(hour_of().alias("hour"), *GEO)
        .agg(F.count(F.lit(1)).alias("raw_requests"))
    )
    return _start(counts, "update", checkpoint, _publish_each_batch(report_root), available_now)


def hourly_requests(spark: SparkSession, report_root: str) -> DataFrame:
    """The published counts of :func:`start_hourly_requests`."""
    return read_latest_rows(spark, report_root, ["hour", *GEO])


def _timely_stream(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    """Typed rows with `event_time` and `line`, of lines whose file landed up to LANDS_WITHIN after it.

    Files are read in the order they land, so a later line is never older than the
    latest event seen so far less LANDS_WITHIN.  With a second more than that as the
    watermark, no timely line comes too late and all state is bounded.  `line` is a
    digest of the whole text, equal for repeated lines.
    """
    lines = landed_lines(spark, landing, max_files).select("file_mtime", "value", F.sha2("value", 256).alias("line"))
    rows = parse_log_lines(lines, keep=["file_mtime", "line"]).withColumn("event_time", event_time_utc())
    delay = F.col("file_mtime") - F.col("event_time")
    return rows.where(delay.between(F.expr("INTERVAL 0 HOURS"), F.expr(f"INTERVAL {LANDS_WITHIN}"))).withWatermark(
        "event_time", f"{LANDS_WITHIN} 1 SECOND".lower()
    )


def start_request_impressions(
    spark: SparkSession, landing: str, checkpoint: str, report_root: str,
    max_files: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Match each ad request with the impression that follows in its session within an hour.

    The stream is joined with itself: a request and an impression meet when
    both are in state, whichever lands first, and are forgotten once no timely line can
    match them.  Every request is also published on its own, so one without an
    impression has a row too.  Read the result with :func:`request_impressions`.
    """
    key = ["sessionid", "request_time"]
    rows = _timely_stream(spark, landing, max_files).where(F.col("sessionid") != "")
    requests = _raw_requests(rows).select("sessionid", "event_time", F.col("requestdate").alias("request_time"))
    shown = rows.where(M.effective() & (F.col("requestmode") == 2)).select(
        F.col("sessionid").alias("shown_in"), F.col("event_time").alias("shown_at"), F.col("requestdate").alias("impression_time")
    )
    # Repeated lines are left out before they can multiply in the join.
    distinct = requests.dropDuplicatesWithinWatermark(key)
    shown = shown.dropDuplicatesWithinWatermark(["shown_in", "impression_time"])
    within = F.col("shown_at").between(F.col("event_time"), F.col("event_time") + F.expr("INTERVAL 1 HOUR"))
    matched = distinct.join(shown, (F.col("sessionid") == F.col("shown_in")) & within)
    found = matched.select(*key, "impression_time").unionByName(
        requests.select(*key, F.lit(None).cast("string").alias("impression_time"))
    )
    earliest = lambda batch: batch.groupBy(*key).agg(F.min("impression_time").alias("impression_time"))
    return _start(found, "append", checkpoint, _publish_each_batch(report_root, earliest), available_now)


def request_impressions(spark: SparkSession, report_root: str) -> DataFrame:
    """(sessionid, request_time, impression_time): the published matches, the earliest one per request."""
    rows = read_all_snapshots(spark, report_root)
    return rows.groupBy("sessionid", "request_time").agg(F.min("impression_time").alias("impression_time"))


def start_user_visits(
    spark: SparkSession, landing: str, checkpoint: str, output: str,
    max_files: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Group each user's events into visits that end after IDLE_AFTER without one.

    Open visits are state: a late line may lengthen one or join two.  A visit that no
    timely line can change any more is appended to the output and forgotten.  Lines
    without a device id are left out, and repeated lines count once.  Read the result
    with :func:`user_visits`.
    """
    rows = _timely_stream(spark, landing, max_files).withColumn("user_key", known_user()).where(F.col("user_key").isNotNull())
    visits = (
        rows.dropDuplicates(["event_time", "line"])
        .groupBy("user_key", F.session_window("event_time", IDLE_AFTER))
        .agg(F.min("requestdate").alias("visit_start"), F.max("requestdate").alias("visit_end"), F.count(F.lit(1)).alias("events"))
        .select("user_key", "visit_start", "visit_end", "events")
    )
    writer = (
        visits.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint).option("path", output)
    )
    return _begin(visits, writer, available_now)


def user_visits(spark: SparkSession, checkpoint: str, output: str) -> DataFrame:
    """(user_key, visit_start, visit_end, events): the visits of :func:`start_user_visits`, finished and open.

    Open visits are read from the stream's saved state, as of its last micro-batch.  While
    one is being finished, a visit that it closes may be seen both open and closed.
    """
    closed = spark.read.schema("user_key string, visit_start string, visit_end string, events bigint").parquet(output)
    operators = spark.read.format("state-metadata").load(checkpoint)
    visits = operators.where(F.col("operatorName").startswith("sessionWindow")).first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", visits).load(checkpoint)
    still_open = state.select("value.user_key", "value.min", "value.max", "value.count")
    return closed.union(still_open)


def start_hourly_requests_watermark(
    spark: SparkSession, landing: str, checkpoint: str, output: str,
    allowed_lateness: str = "2 hours", max_files: int = 1, available_now: bool = False,
) -> StreamingQuery:
    """Raw requests per event hour and city, each hour closed after `allowed_lateness`.

    The event time is the request time read as UTC.  Once the watermark (the
    latest event time seen minus the allowed lateness) passes an hour's end,
    the hour is appended to the output and its state dropped; lines that
    arrive for a closed hour are ignored.  State therefore stays bounded.

    The watermark moves between micro-batches, so larger ones let more late lines count:
    files are taken by number here.
    """
    parsed = _raw_requests(_parsed_stream(spark, landing, max_files)).withColumn(
        "event_time", event_time_utc()
    )
    counts = (
        parsed.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", allowed_lateness)
        .groupBy(F.window("event_time", "1 hour"), hour_of().alias("hour"), *GEO)
        .agg(F.count(F.lit(1)).alias("raw_requests"))
        .select("hour", *GEO, "raw_requests")
    )
    writer = (
        counts.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint).option("path", output)
    )
    return _begin(counts, writer, available_now, OPEN_HOURS_PARTS)


def start_app_funnel(
    spark: SparkSession, landing: str, checkpoint: str, report_root: str, dictionary: DataFrame,
    max_files: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Request funnel per app name, blank names filled from a fixed dictionary.

    `dictionary` holds one name per id.  It is saved beside the checkpoint at the
    first start and read from there at every later one, so the stream keeps the
    same names however the source changes, and is joined to each micro-batch's lines (broadcast after a size check),
    unknown ids giving '未知'.
    """
    parsed = filter_app_identified(_parsed_stream(spark, landing, max_files))
    saved = f"{checkpoint}/dictionary"
    if latest_snapshot(spark, saved) is None:
        write_snapshot(dictionary.select("appid", F.col("appname").alias("_dict_name")), saved)
    lookup = bounded_broadcast(read_snapshot(spark, saved))
    name = F.when(F.col("appname") == "", F.coalesce("_dict_name", F.lit(UNKNOWN))).otherwise(
        F.col("appname")
    )
    funnel = parsed.join(lookup, "appid", "left").groupBy(name.alias("appname")).agg(
        *M.request_funnel()
    )
    return _start(funnel, "complete", checkpoint, _publish_each_batch(report_root), available_now)


def _append_typed_batch(spark: SparkSession, landing_uri: str, table_root: str, max_files: int | None, stream: str):
    # Files that other streams or batch runs had committed when this one started;
    # its own files are tracked by its checkpoint.
    taken = ingested_files(spark, table_root).checkpoint(eager=True)

    def append(batch: DataFrame, batch_id: int) -> None:
        prefix = f"{stream}-{batch_id:020d}-"
        if matching_paths(spark, f"{table_root}/manifest/batch={prefix}*/_SUCCESS"):
            return  # a replay of a micro-batch that was already committed
        # Every attempt writes under its own name, so a replay never touches
        # the folders of an attempt that stopped half-way.
        batch_name = prefix + uuid.uuid4().hex[:8]
        blocks_at_most = max_files and max_files + batch.rdd.getNumPartitions()
        numbered = number_lines(batch, blocks_at_most=blocks_at_most).select(
            relative_name("file_path", landing_uri).alias("file_name"), "line_no", "value"
        ).join(taken, "file_name", "left_anti")
        typed = parse_log_lines(numbered, keep=LINE_KEY).select(*LINE_KEY, *LOG_COLUMNS)
        typed.write.mode("errorifexists").parquet(f"{table_root}/data/batch={batch_name}")
        files = batch.select(relative_name("file_path", landing_uri).alias("file_name")).distinct()
        files = files.join(taken, "file_name", "left_anti")
        files.write.mode("errorifexists").parquet(f"{table_root}/manifest/batch={batch_name}")
    return append


def start_log_ingest(
    spark: SparkSession, landing: str, checkpoint: str, table_root: str,
    max_files: int | None = None, available_now: bool = False,
) -> StreamingQuery:
    """Convert landed files into the typed log table, each line exactly once.

    Lines are numbered within their file, parsed with the fixed 85-field
    layout and appended as one batch folder per micro-batch; read the table
    with :func:`bidlake.plans.ingest.read_ingested_log`.  Several streams can fill
    one table: batches carry the name that a stream gets with its checkpoint,
    and files that the table already holds at the start are left out, by their
    path below the landing folder.
    """
    name = named_once(spark, f"{checkpoint}/stream-name")
    lines = landed_lines(spark, landing, max_files)
    sink = _append_typed_batch(spark, qualified_path(spark, landing), table_root, max_files, name)
    return _start(lines, "append", checkpoint, sink, available_now)


# Equivalent SQL (DuckDB) for the final result of the hourly stream over the
# `log_lines` table, used by the tests.
STREAM_HOURLY_REQUESTS_SQL = f"""
SELECT substr(requestdate, 1, 13) AS hour, provincename, cityname, count(*) AS raw_requests
FROM ({PARSED_LOG_SQL}) WHERE requestmode = 1 AND processnode >= 1
GROUP BY 1, 2, 3
"""

STREAM_REQUEST_IMPRESSIONS_SQL = f"""
WITH timely AS (
  SELECT *, CAST(requestdate AS TIMESTAMP) AS t FROM ({PARSED_LOG_SQL})
  WHERE regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_cast(requestdate AS TIMESTAMP) IS NOT NULL AND sessionid <> ''
    AND epoch_us(file_mtime) - epoch_us(try_cast(requestdate AS TIMESTAMP)) BETWEEN 0 AND 48 * 3600000000)
SELECT r.sessionid, r.requestdate AS request_time, min(i.requestdate) AS impression_time
FROM (SELECT DISTINCT sessionid, requestdate, t FROM timely WHERE requestmode = 1 AND processnode >= 1) r
LEFT JOIN (SELECT * FROM timely WHERE iseffective = 1 AND requestmode = 2) i
  ON i.sessionid = r.sessionid AND i.t BETWEEN r.t AND r.t + INTERVAL 1 HOUR
GROUP BY 1, 2
"""

STREAM_USER_VISITS_SQL = f"""
WITH timely AS (
  SELECT DISTINCT value, requestdate, CAST(requestdate AS TIMESTAMP) AS t,
    coalesce(nullif(imei, ''), nullif(mac, ''), nullif(idfa, ''), nullif(androidid, ''), nullif(openudid, '')) AS user_key
  FROM ({PARSED_LOG_SQL}) JOIN (SELECT file_name, line_no, value FROM log_lines) USING (file_name, line_no)
  WHERE regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_cast(requestdate AS TIMESTAMP) IS NOT NULL
    AND epoch_us(file_mtime) - epoch_us(try_cast(requestdate AS TIMESTAMP)) BETWEEN 0 AND 48 * 3600000000),
gaps AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_key ORDER BY t) > INTERVAL 1800 SECONDS, false) AS is_new
  FROM timely WHERE user_key IS NOT NULL),
numbered AS (
  SELECT *, count_if(is_new) OVER (PARTITION BY user_key ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM gaps)
SELECT user_key, min(requestdate) AS visit_start, max(requestdate) AS visit_end, count(*) AS events
FROM numbered GROUP BY user_key, visit
"""
