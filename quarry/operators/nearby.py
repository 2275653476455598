"""The nearest places on the globe, without comparing all pairs.

Places are put into cubic cells of space, so that neither the poles nor the date
line need a case of their own. Cells come in several sizes, each half the one
before. Every place searches around itself in the smallest cells that are sure
to hold its nearest ones: where places lie close together it looks at small
cells, elsewhere at large ones. So few places meet in any cell, however many
there are in a town.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
SMALLEST_CELL = 8.0  # metres; places a rounding step apart must still fall into neighbouring cells


def distance(longitude: Column, latitude: Column, other_longitude: Column, other_latitude: Column) -> Column:
    """Metres along the great circle between two points given in degrees."""
    east, north = F.radians(other_longitude - longitude), F.radians(other_latitude - latitude)
    bow = F.pow(F.sin(north / 2), 2) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * F.pow(F.sin(east / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(bow, F.lit(1.0))))


def _cell(longitude: Column, latitude: Column, size: Column) -> Column:
    """The cube with edges of ``size`` metres that holds a point."""
    east, north = F.radians(longitude), F.radians(latitude)
    axes = {"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)}
    return F.struct(*[F.floor(EARTH_RADIUS * value / size).cast("int").alias(axis) for axis, value in axes.items()])


def _around(cell: Column) -> Column:
    """A cell and the 26 that touch it."""
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    return F.array(*[F.struct(*[(cell[a] + step).alias(a) for a, step in zip("xyz", by, strict=True)]) for by in steps])


def nearest_places(places: DataFrame, count: int, reach: int) -> DataFrame:
    """Up to ``count`` nearest other places of each place, at most ``reach`` metres away.

    ``places`` has distinct points ``longitude`` and ``latitude`` in degrees.
    Returns both, ``neighbour`` (from 1), ``near_longitude``, ``near_latitude`` and
    ``distance_m``, rounded to whole metres. Ties go to the lower longitude, then
    latitude. A place with nothing in reach has no row. Points closer together
    than ``SMALLEST_CELL`` all meet each other.
    """
    sizes = [reach + 1.0]
    while sizes[-1] / 2 >= SMALLEST_CELL:
        sizes.append(sizes[-1] / 2)
    points = places.select("longitude", "latitude")
    levels = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), F.lit(s).alias("size")) for i, s in enumerate(sizes)]))
    celled = points.select("*", levels.alias("at")).select(
        "longitude", "latitude", "at.level", _cell(F.col("longitude"), F.col("latitude"), F.col("at.size")).alias("cell")
    )
    # A cell that holds enough places has the nearest ones of each within its diagonal, which is less than two edges.
    full = celled.groupBy("level", "cell").agg(F.count("*").alias("places")).filter(F.col("places") > count).drop("places")
    finest = celled.join(full, ["level", "cell"]).groupBy("longitude", "latitude").agg(F.max("level").alias("finest"))
    search = F.greatest(F.coalesce("finest", F.lit(0)) - 1, F.lit(0))
    size = F.element_at(F.array(*[F.lit(s) for s in sizes]), F.col("level") + 1)
    asking = points.join(finest, ["longitude", "latitude"], "left").withColumn("level", search)
    asking = asking.select("longitude", "latitude", "level", _cell(F.col("longitude"), F.col("latitude"), size).alias("centre"))
    # Places of one cell search the same surroundings. These are brought to the cell, so pairs of places are never shuffled.
    searched = asking.select("level", "centre").distinct().withColumn("cell", F.explode(_around(F.col("centre"))))
    around = searched.join(celled, ["level", "cell"]).select("level", "centre", F.col("longitude").alias("near_longitude"), F.col("latitude").alias("near_latitude"))
    # A fixed number of parts: by their few bytes Spark would give all places to one task, but each meets hundreds.
    parts = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = asking.repartition(parts, "level", "centre").join(around.hint("merge"), ["level", "centre"])
    met = met.filter((F.col("longitude") != F.col("near_longitude")) | (F.col("latitude") != F.col("near_latitude")))
    metres = F.round(distance(F.col("longitude"), F.col("latitude"), F.col("near_longitude"), F.col("near_latitude"))).cast("int")
    # The nearest ones are no farther than one edge of the searched cells.
    met = met.withColumn("distance_m", metres).filter(F.col("distance_m") <= F.least(F.lit(reach), size))
    nearest_first = Window.partitionBy("level", "centre", "longitude", "latitude").orderBy("distance_m", "near_longitude", "near_latitude")
    found = met.withColumn("neighbour", F.row_number().over(nearest_first)).filter(F.col("neighbour") <= count)
    return found.select("longitude", "latitude", "neighbour", "near_longitude", "near_latitude", "distance_m")
