"""Repair place names: blank provinces and cities are filled from an event's coordinates.

The nearest place is found with a spatial index made of join keys.  Places and events
are points on the unit sphere, in cubic cells of several sizes; at size n the cube
around the sphere has 2**n cells to a side.

1. An event looks up its own cell at every size.  Any place in the smallest cell that
   holds one gives a distance within which the nearest place must lie.
2. At the smallest size whose cells are at least twice that distance wide, the ball of
   this radius touches at most eight cells.  The places in them are compared exactly.

Both steps are equi-joins, so neither side has to fit in memory and no event meets
places far away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlake.operators.joins import join_splitting_hot_keys
from bidlake.plans.storage import WorkTables

PLACE = ["provincename", "cityname"]
# Cells of the smallest size are about 4 km wide.
SMALLEST = 12
_CUBE = 2.5
HOT_COORDINATES = 1_000_000


def _degrees(name: str, limit: int) -> Column:
    """A coordinate written as a plain decimal within its limits, else NULL."""
    text = F.col(name)
    value = F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
    return F.when(F.abs(value) <= limit, value)


def _point(longitude: Column, latitude: Column) -> Column:
    """Coordinates on the unit sphere."""
    x, y = F.radians(longitude), F.radians(latitude)
    return F.array(F.cos(y) * F.cos(x), F.cos(y) * F.sin(x), F.sin(y))


def _cell(point: Column, size: Column, shift: Column | None = None) -> Column:
    """The cell that holds a point, moved by `shift` along each axis but not off the cube around the sphere."""
    if shift is not None:
        point = F.zip_with(point, shift, lambda v, s: F.least(F.greatest(v + s, F.lit(-1.0)), F.lit(1.0)))
    return F.transform(point, lambda v: F.floor((v + 1.25) / _CUBE * F.pow(F.lit(2.0), size)))


def _straight(a: Column, b: Column) -> Column:
    """Distance of two points through the sphere."""
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x))


def _great_circle(longitude_a: Column, latitude_a: Column, longitude_b: Column, latitude_b: Column) -> Column:
    """A measure that grows with the great-circle distance (the haversine of its angle)."""
    half = lambda a, b: F.pow(F.sin(F.radians((a - b) / 2)), F.lit(2.0))
    return half(latitude_a, latitude_b) + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * half(longitude_a, longitude_b)


def place_centres(log: DataFrame) -> DataFrame:
    """(provincename, cityname, centre_longitude, centre_latitude) of every named place with coordinates."""
    rows = log.select(*(F.trim(c).alias(c) for c in PLACE), _degrees("longitude", 180).alias("x"), _degrees("lat", 90).alias("y"))
    rows = rows.where((F.col("provincename") != "") & (F.col("cityname") != "") & F.col("x").isNotNull() & F.col("y").isNotNull())
    return rows.groupBy(*PLACE).agg(F.avg("x").alias("centre_longitude"), F.avg("y").alias("centre_latitude"))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """`points` with `nearest`, a (provincename, cityname) of `places`, for all that have one.

    points: id, x, y (degrees), and `named`, which is NULL or an array of the kind of name
    that the place must have ('provincename' or 'cityname') and the name.  Ties go to the
    smallest names.
    """
    sizes = F.explode(F.sequence(F.lit(0), F.lit(SMALLEST))).alias("size")
    named = F.explode(F.array(F.array(), *(F.array(F.lit(c), F.col(c)) for c in PLACE))).alias("named")
    places = places.select("*", _point(F.col("centre_longitude"), F.col("centre_latitude")).alias("centre"))
    places = places.select("*", named).select("*", sizes).withColumn("cell", _cell(F.col("centre"), F.col("size")))
    key = ["named", "size", "cell"]

    points = points.withColumn("named", F.coalesce("named", F.array().cast("array<string>"))).withColumn(
        "point", _point(F.col("x"), F.col("y"))
    )
    some = places.groupBy(*key).agg(F.min("centre").alias("centre"))
    found = points.select("*", sizes).withColumn("cell", _cell(F.col("point"), F.col("size"))).join(some, key)
    reach = found.groupBy("id", "x", "y", "named", "point").agg(
        F.min(_straight(F.col("point"), F.col("centre"))).alias("reach")
    )
    # A little more than the distance found, so that rounding can't hide a place.
    reach = reach.withColumn("reach", F.col("reach") * 1.000001 + 1e-9)
    size = F.floor(F.log2(_CUBE / (2 * F.col("reach")))).cast("int")
    corners = [F.array(*(F.col("reach") * s for s in (a, b, c))) for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]
    around = reach.withColumn("size", F.least(F.greatest(size, F.lit(0)), F.lit(SMALLEST)))
    cells = F.array_distinct(F.array(*(_cell(F.col("point"), F.col("size"), corner) for corner in corners)))
    near = around.withColumn("cell", F.explode(cells)).join(places, key)
    distance = _great_circle(F.col("x"), F.col("y"), F.col("centre_longitude"), F.col("centre_latitude"))
    return near.groupBy("id").agg(F.min(F.struct(distance.alias("distance"), *PLACE)).alias("nearest"))


def repair_place_names(log: DataFrame, hot_above: int = HOT_COORDINATES) -> DataFrame:
    """The log with trimmed place names, blank ones filled from the event's coordinates.

    Names lose the spaces at their ends and are blank if nothing is left.  An event with
    a blank name takes both names of the nearest place, by great-circle distance to the
    mean coordinates of the place's own events.  If one of its names isn't blank, only
    places with that name count.  Without usable coordinates or such a place its trimmed
    names stay, NULL as NULL.  Every row comes back once, repeats too.

    Only rows that can be filled are shuffled, and equal ones are looked up once.
    """
    columns, work = log.columns, WorkTables(log.sparkSession, "places")
    trimmed = log.withColumns({c: F.trim(c) for c in PLACE})
    blank = [F.coalesce(F.col(c), F.lit("")) == "" for c in PLACE]
    x, y = _degrees("longitude", 180), _degrees("lat", 90)
    fillable = (blank[0] | blank[1]) & F.coalesce(x.isNotNull() & y.isNotNull(), F.lit(False))
    named = (
        F.when(~blank[0], F.array(F.lit(PLACE[0]), F.col(PLACE[0])))
        .when(~blank[1], F.array(F.lit(PLACE[1]), F.col(PLACE[1])))
    )
    asked = F.struct("longitude", "lat", F.coalesce(named, F.array().cast("array<string>")).alias("named"))
    rows = trimmed.where(fillable).withColumn("asked", asked)
    points = work.store(rows.groupBy(asked.alias("id"), x.alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("rows")))
    points = points.withColumn("named", F.col("id.named"))
    places = work.store(place_centres(log))
    answers = points.select("id", "rows").join(nearest_places(points.drop("rows"), places), "id", "left")
    answers = answers.withColumnRenamed("id", "asked")
    filled = join_splitting_hot_keys(rows, answers, "asked", "rows", hot_above)
    names = {c: F.when(F.col("nearest").isNotNull(), F.col(f"nearest.{c}")).otherwise(F.col(c)) for c in PLACE}
    return trimmed.where(~fillable).unionByName(filled.withColumns(names).select(*columns))
