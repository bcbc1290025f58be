"""Find hours in which a city's traffic is unusual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.operators.quality import event_time_utc

PLACE = ["provincename", "cityname"]
# Days before and after an hour's own day that tell its usual traffic.
REACH = 7
# An hour is unusual if it is off by more than so many spreads.
SPREADS = 5


def _median(values: Column) -> Column:
    """The middle value of an array, or the mean of the middle two."""
    ordered, last = F.sort_array(values), F.size(values) - 1
    return (F.get(ordered, F.floor(last / 2).cast("int")) + F.get(ordered, F.ceil(last / 2).cast("int"))) / 2


def traffic_anomalies(log: DataFrame) -> DataFrame:
    """(hour, provincename, cityname, events, usual, spread) of the unusual hours of every city.

    usual is the median of the city's events at the same hour of day on the other days of
    the log up to REACH days away, and spread the median of their distances from it.  Hours
    without events count as 0, so outages are found as well.  An hour is unusual if it is
    off by more than SPREADS times the spread, which counts as 1 at least.  Rows without a
    readable time are left out, repeats count, and a missing name is a name of its own.

    Events are counted before they are shuffled; after that a city has 24 rows, each with
    a count per day.
    """
    second = F.unix_seconds(event_time_utc())
    hours = log.select(*PLACE, F.floor(second / 3600).alias("n")).where(F.col("n").isNotNull())
    counts = hours.groupBy(*PLACE, F.floor(F.col("n") / 24).alias("day"), (F.col("n") % 24).alias("of_day")).count()
    # One row for each day of the log.
    days = F.lit(sorted(r[0] for r in hours.select(F.floor(F.col("n") / 24)).distinct().collect())).cast("array<bigint>")
    cities = counts.groupBy(*PLACE, "of_day").agg(F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias("seen"))
    events = lambda day: F.coalesce(F.try_element_at("seen", day), F.lit(0))
    near = F.filter(days, lambda d: (d != F.col("day")) & (F.abs(d - F.col("day")) <= REACH))
    checked = cities.select("*", F.explode(days).alias("day")).withColumn("others", F.transform(near, events))
    checked = checked.withColumn("usual", _median(F.col("others")))
    checked = checked.withColumn("spread", _median(F.transform("others", lambda n: F.abs(n - F.col("usual")))))
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).cast("string")
    return checked.withColumn("events", events(F.col("day"))).where(
        F.abs(F.col("events") - F.col("usual")) > SPREADS * F.greatest("spread", F.lit(1.0))
    ).select(F.concat(date, F.lit(" "), F.lpad(F.col("of_day").cast("string"), 2, "0")).alias("hour"), *PLACE, "events", "usual", "spread")


# Equivalent SQL (DuckDB): every hour of every city and day, joined with the same hour of the days around it.
TRAFFIC_ANOMALIES_SQL = f"""
WITH timed AS (
  SELECT provincename, cityname, CAST(requestdate[1:10] AS DATE) AS day, CAST(requestdate[12:13] AS INTEGER) AS of_day
  FROM bid_log
  WHERE regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_cast(requestdate AS TIMESTAMP) IS NOT NULL),
cells AS (
  SELECT c.*, d.day, h.of_day
  FROM (SELECT DISTINCT provincename, cityname FROM timed) c, (SELECT DISTINCT day FROM timed) d, range(24) h(of_day)),
hourly AS (
  SELECT c.provincename, c.cityname, c.day, c.of_day, coalesce(n.events, 0) AS events
  FROM cells c LEFT JOIN (SELECT provincename, cityname, day, of_day, count(*) AS events FROM timed GROUP BY ALL) n
    ON n.provincename IS NOT DISTINCT FROM c.provincename AND n.cityname IS NOT DISTINCT FROM c.cityname
    AND n.day = c.day AND n.of_day = c.of_day),
levels AS (
  SELECT a.provincename, a.cityname, a.day, a.of_day, a.events, list(b.events) AS others, median(b.events) AS usual
  FROM hourly a JOIN hourly b
    ON a.provincename IS NOT DISTINCT FROM b.provincename AND a.cityname IS NOT DISTINCT FROM b.cityname
    AND a.of_day = b.of_day AND a.day <> b.day AND abs(a.day - b.day) <= {REACH}
  GROUP BY ALL),
spreads AS (SELECT *, list_median(list_transform(others, lambda n: abs(n - usual))) AS spread FROM levels)
SELECT strftime(day, '%Y-%m-%d') || ' ' || lpad(CAST(of_day AS VARCHAR), 2, '0') AS hour, provincename, cityname, events, usual, spread
FROM spreads WHERE abs(events - usual) > {SPREADS} * greatest(spread, 1)
"""
