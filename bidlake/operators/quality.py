"""Data-quality reports over raw lines and the typed log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.operators.joins import bounded_broadcast
from bidlake.schema import EVENT_PREVIEW_COLUMNS, FIELD_COUNT, LOG_COLUMNS
from bidlake.sources.raw_log import field_count, parse_log_lines


def log_line_quality_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: empty, short, kept and over-long lines, and repeats.

    Lines are grouped once by their exact text, with copies combined in each
    task; what is reported follows from every distinct text and its count.
    """
    texts = lines.groupBy("file_name", "value").agg(F.count(F.lit(1)).alias("n"))
    fields = field_count(F.col("value"))
    shapes = {
        "empty_lines": F.col("value") == "",
        "short_lines": (F.col("value") != "") & (fields < FIELD_COUNT),
        "kept_lines": fields >= FIELD_COUNT,
        "long_lines": fields > FIELD_COUNT,
    }
    return texts.groupBy("file_name").agg(
        F.sum("n").alias("lines"),
        *[F.sum(F.when(shape, F.col("n")).otherwise(0)).alias(name) for name, shape in shapes.items()],
        F.sum(F.col("n") - 1).alias("repeated_lines"),
    )


def duplicate_event_rows(log: DataFrame) -> DataFrame:
    """Rows whose 85 values all repeat, once each with their number of copies.

    Grouping compares NULL with NULL and NaN with NaN as equal, which is the
    notion of a re-sent event.
    """
    return log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def distinct_log(log: DataFrame) -> DataFrame:
    """The log without exact repeated rows; rows differing anywhere all stay."""
    return log.select(*LOG_COLUMNS).distinct()


def original_file_name(file_name: str = "file_name"):
    """The name a re-sent file was first delivered under: '-resend' removed before the extension."""
    return F.regexp_replace(F.col(file_name), r"-resend(\.[^/]*)$", "$1")


def is_resend(file_name: str = "file_name"):
    return F.col(file_name).rlike(r"-resend\.[^/]*$")


def resent_files(lines: DataFrame) -> DataFrame:
    """Per re-sent file: its original, both line counts, lines that differ, and the delay.

    The delay is the landing-time difference in whole seconds, rounded down.

    Only the lines of re-sent files and of their originals are compared, by a
    join on (original name, line_no); the list of re-sent names is broadcast
    when its size allows.  `differing_lines`
    counts positions whose text differs or that exist in only one file, and is
    NULL when the original never arrived.
    """
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.min("file_mtime").alias("mtime")
    )
    resends = per_file.where(is_resend()).select(
        "file_name", original_file_name().alias("original_name"), "lines", "mtime"
    )
    originals = per_file.select(
        F.col("file_name").alias("original_name"),
        F.col("lines").alias("original_lines"),
        F.col("mtime").alias("original_mtime"),
    )
    names = resends.select("file_name", "original_name")
    copy = lines.join(bounded_broadcast(names), "file_name").select(
        "original_name", "line_no", F.col("value").alias("copy_value")
    )
    first = lines.join(
        bounded_broadcast(names.select(F.col("original_name").alias("file_name")).distinct()), "file_name"
    ).select(F.col("file_name").alias("original_name"), "line_no", F.col("value").alias("first_value"))
    differing = (
        copy.join(first, ["original_name", "line_no"], "full")
        .groupBy("original_name")
        .agg(F.count_if(~F.col("copy_value").eqNullSafe(F.col("first_value"))).alias("differing_lines"))
    )
    return (
        resends.join(originals, "original_name", "left")
        .join(differing, "original_name", "left")
        .select(
            "file_name", "original_name", "lines", "original_lines",
            F.when(F.col("original_lines").isNotNull(), F.coalesce("differing_lines", F.lit(0)))
            .cast("bigint").alias("differing_lines"),
            F.floor((F.unix_micros("mtime") - F.unix_micros("original_mtime")) / F.lit(1_000_000))
            .cast("bigint").alias("delay_seconds"),
        )
    )


def deduplicated_lines(lines: DataFrame) -> DataFrame:
    """Raw lines with re-deliveries removed: one line per (original file, exact text).

    A re-sent file folds into its original, and a line repeated inside a file
    counts once; lines with different text all stay.  Of equal lines the one
    with the smallest (file_name, line_no) is kept.
    """
    return (
        lines.withColumn("original_name", original_file_name())
        .groupBy("original_name", "value")
        .agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
        .select("original_name", "value", "_first.file_name", "_first.line_no")
    )


_EVENT_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def event_time_utc(requestdate: str | Column = "requestdate") -> Column:
    """The request time 'yyyy-MM-dd HH:mm:ss' read as UTC; NULL when malformed.

    The time zone is explicit, so the result does not depend on the session.
    """
    text = F.col(requestdate) if isinstance(requestdate, str) else requestdate

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    ts = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC")
    )
    return F.when(text.rlike(_EVENT_TIME_PATTERN), ts)


LATE_AFTER_SECONDS = 7200


def late_line_report(lines: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per delivered file: kept lines, unparsable times, late lines, worst lateness.

    Lateness is the file's landing time minus the event time, in whole seconds
    rounded down; a line is late when it is more than `late_after` seconds.
    """
    parsed = parse_log_lines(lines, keep=["file_name", "file_mtime"]).select(
        "file_name", "file_mtime", event_time_utc().alias("_event")
    )
    lateness_micros = F.unix_micros("file_mtime") - F.unix_micros("_event")
    lateness = F.floor(lateness_micros / F.lit(1_000_000))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("kept_lines"),
        F.count_if(F.col("_event").isNull()).alias("unparsable_lines"),
        F.count_if(lateness_micros > F.lit(late_after * 1_000_000)).alias("late_lines"),
        F.max(lateness).cast("bigint").alias("max_lateness_seconds"),
    )


# Equivalent SQL (DuckDB) for the quality jobs, used by the tests.
_ALL_COLUMNS = ", ".join(LOG_COLUMNS)
_SHOWN_COLUMNS = ", ".join(EVENT_PREVIEW_COLUMNS)
DUPLICATE_EVENT_ROWS_SQL = f"""
SELECT {_SHOWN_COLUMNS}, copies FROM (
  SELECT {_ALL_COLUMNS}, count(*) AS copies FROM bid_log GROUP BY ALL HAVING count(*) > 1)
"""
DISTINCT_BID_LOG_SQL = f"SELECT {_SHOWN_COLUMNS} FROM (SELECT DISTINCT {_ALL_COLUMNS} FROM bid_log)"
LOG_LINE_QUALITY_REPORT_SQL = """
SELECT file_name, count(*) AS lines,
       CAST(count_if(value = '') AS BIGINT) AS empty_lines,
       CAST(count_if(value <> '' AND len(string_split(value, ',')) < 85) AS BIGINT) AS short_lines,
       CAST(count_if(len(string_split(value, ',')) >= 85) AS BIGINT) AS kept_lines,
       CAST(count_if(len(string_split(value, ',')) > 85) AS BIGINT) AS long_lines,
       count(*) - count(DISTINCT value) AS repeated_lines
FROM log_lines GROUP BY file_name
"""


RESENT_FILES_SQL = r"""
WITH per_file AS (
  SELECT file_name, count(*) AS lines, min(file_mtime) AS mtime FROM log_lines GROUP BY file_name),
resends AS (
  SELECT file_name, regexp_replace(file_name, '-resend(\.[^/]*)$', '\1') AS original_name, lines, mtime
  FROM per_file WHERE regexp_matches(file_name, '-resend\.[^/]*$')),
pairs AS (
  SELECT r.original_name, c.line_no, c.value AS copy_value, NULL AS first_value
  FROM resends r JOIN log_lines c ON c.file_name = r.file_name),
diff AS (
  SELECT coalesce(a.original_name, b.original_name) AS original_name,
         sum(CASE WHEN a.copy_value IS NOT DISTINCT FROM b.first_value THEN 0 ELSE 1 END) AS d
  FROM pairs a FULL OUTER JOIN (
      SELECT r.original_name, o.line_no, o.value AS first_value
      FROM (SELECT DISTINCT original_name FROM resends) r
      JOIN log_lines o ON o.file_name = r.original_name) b
    ON a.original_name = b.original_name AND a.line_no = b.line_no
  GROUP BY 1)
SELECT r.file_name, r.original_name, r.lines, o.lines AS original_lines,
       CASE WHEN o.lines IS NULL THEN NULL ELSE CAST(coalesce(d.d, 0) AS BIGINT) END AS differing_lines,
       CAST(floor((epoch_us(r.mtime) - epoch_us(o.mtime)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM resends r LEFT JOIN per_file o ON o.file_name = r.original_name
LEFT JOIN diff d ON d.original_name = r.original_name
"""


def late_line_report_sql(parsed_sql: str) -> str:
    event = (
        "CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
        "THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END"
    )
    return f"""
SELECT file_name, count(*) AS kept_lines,
       CAST(count_if(ev IS NULL) AS BIGINT) AS unparsable_lines,
       CAST(count_if(epoch_us(file_mtime) - epoch_us(ev) > 7200000000) AS BIGINT) AS late_lines,
       CAST(max(floor((epoch_us(file_mtime) - epoch_us(ev)) / 1000000.0)) AS BIGINT)
         AS max_lateness_seconds
FROM (SELECT file_name, file_mtime, {event} AS ev FROM ({parsed_sql}))
GROUP BY file_name
"""


DEDUPLICATED_LINES_SQL = r"""
SELECT min(struct_pack(f := file_name, l := line_no)).f AS file_name, CAST(NULL AS TIMESTAMPTZ) AS file_mtime,
       min(struct_pack(f := file_name, l := line_no)).l AS line_no, value
FROM (SELECT *, regexp_replace(file_name, '-resend(\.[^/]*)$', '\1') AS original_name FROM log_lines)
GROUP BY original_name, value
"""
