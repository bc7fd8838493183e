"""Pairs of places within a radius on the globe, without comparing all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0  # metres


def great_circle(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Metres between two positions in degrees, on a sphere."""
    lat_a, lng_a, lat_b, lng_b = (F.radians(c) for c in (lat_a, lng_a, lat_b, lng_b))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lng_b - lng_a) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def close_pairs(places: DataFrame, key: str, lat: str, lng: str, radius: float, crowd: int = 2000) -> DataFrame:
    """(a, b, distance_m) for every two different keys with positions at most ``radius`` metres apart.

    a is the smaller key; of several positions the closest ones count. Rows with a null key or
    position have no pairs. Positions are points in space, filed in cubic cells of twice the
    radius: one side of a pair in its own cell, the other in every cell that its surroundings
    touch, so that a pair meets exactly once, also at the poles and the date line. A cell with
    more than ``crowd`` places is split: one side is dealt over several tasks and met by the
    other in each of them.
    """
    edge = 2.0 * radius
    la, lo = F.radians("_lat"), F.radians("_lng")
    spots = places.select(F.col(key).alias("_id"), F.col(lat).cast("double").alias("_lat"), F.col(lng).cast("double").alias("_lng")) \
        .where("_id is not null and _lat is not null and _lng is not null").distinct() \
        .withColumns({"_x": EARTH_RADIUS * F.cos(la) * F.cos(lo), "_y": EARTH_RADIUS * F.cos(la) * F.sin(lo),
                      "_z": EARTH_RADIUS * F.sin(la)})
    cell = ["_cx", "_cy", "_cz"]
    own = spots.select("_id", "_lat", "_lng", *[F.floor(F.col(f"_{a}") / edge).alias(f"_c{a}") for a in "xyz"])
    around = spots.select("_id", "_lat", "_lng", "_x", "_y", "_z")
    reach = radius * 1.0001  # a little more, as positions are rounded
    for a in "xyz":
        around = around.withColumn(f"_c{a}", F.explode(F.sequence(
            F.floor((F.col(f"_{a}") - reach) / edge), F.floor((F.col(f"_{a}") + reach) / edge))))
    shares = own.groupBy(*cell).count().where(F.col("count") > crowd) \
        .select(*cell, F.ceil(F.col("count") / crowd).cast("int").alias("_shares"))
    n = F.coalesce("_shares", F.lit(1))
    own = own.join(shares, cell, "left").withColumn("_share", F.pmod(F.xxhash64("_id", "_lat", "_lng"), n).cast("int"))
    around = around.join(shares, cell, "left").withColumn("_share", F.explode(F.sequence(F.lit(0), n - 1)))
    a, b = own.alias("a"), around.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*cell, "_share")]
    met = a.join(b, [*same, F.col("a._id") != F.col("b._id")]).where("a._id < b._id") \
        .select(F.col("a._id").alias("a"), F.col("b._id").alias("b"), great_circle(
            F.col("a._lat"), F.col("a._lng"), F.col("b._lat"), F.col("b._lng")).alias("distance_m"))
    return met.where(F.col("distance_m") <= radius).groupBy("a", "b").agg(F.min("distance_m").alias("distance_m"))
