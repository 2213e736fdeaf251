"""Zip-prefix geography: point validation and robust centroids.

Recorded points are many per zip and a sixth of them are exact repeats, so both jobs
first collapse identical points into (zip, lat, lng, weight) rows; means are then
weighted sums, which equal the means over the original rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import haversine_km
from marketlens.session import checkpoint_dir, materialize

# The country's bounding box, inclusive: latitude -34 to 6, longitude -74 to -34.
COUNTRY_BOX = (-34.0, 6.0, -74.0, -34.0)


def _outside(box: tuple[float, float, float, float]) -> F.Column:
    lat0, lat1, lng0, lng1 = box
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    inside = lat.between(lat0, lat1) & lng.between(lng0, lng1)
    return F.coalesce(~inside, F.lit(True))


def outside_points(geolocation: DataFrame, box: tuple[float, float, float, float] = COUNTRY_BOX) -> DataFrame:
    """Rows with a null coordinate or a coordinate outside the box, with their zip."""
    return geolocation.where(_outside(box))


def geo_point_validation(geolocation: DataFrame,
                         box: tuple[float, float, float, float] = COUNTRY_BOX) -> DataFrame:
    """Per zip prefix: points, points outside the box, and the centroid of those inside."""
    out = _outside(box)
    inside_lat = F.when(~out, F.col("geolocation_lat"))
    inside_lng = F.when(~out, F.col("geolocation_lng"))
    return (
        geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_points"),
            F.count_if(out).cast("bigint").alias("n_outside"),
            F.avg(inside_lat).alias("geo_lat"),
            F.avg(inside_lng).alias("geo_lng"),
        )
        .orderBy("zip_code_prefix")
    )


def zip_centroid_iterative_trim(geolocation: DataFrame, radius_km: float = 50.0,
                                max_rounds: int = 20) -> DataFrame:
    """Robust zip centroids: repeatedly keep the points within radius_km of the mean.

    Round 0 keeps every row and m0 is their mean. Round r keeps the rows within the
    radius of m(r-1) (great-circle distance) and m(r) is their mean. A zip stops when
    its kept set equals the previous round's, when nothing is kept, or after
    max_rounds. Each round is one join of the still-active points with their zip's
    current mean and one aggregate per zip; the working set and the zip states are
    checkpointed each round so the plan does not grow with the number of rounds, and
    zips that finish leave the working set.
    """
    spark = geolocation.sparkSession
    checkpoint_dir(spark)
    zip_col = F.col("geolocation_zip_code_prefix").alias("zip")
    points = (
        geolocation.groupBy(zip_col, F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
        .agg(F.count(F.lit(1)).alias("w"))
        .withColumn("kept", F.lit(True))
    )
    has = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    start = points.groupBy("zip").agg(
        F.sum("w").alias("n_points"),
        (F.sum(F.when(F.col("lat").isNotNull(), F.col("lat") * F.col("w")))
         / F.sum(F.when(F.col("lat").isNotNull(), F.col("w")))).alias("m_lat"),
        (F.sum(F.when(F.col("lng").isNotNull(), F.col("lng") * F.col("w")))
         / F.sum(F.when(F.col("lng").isNotNull(), F.col("w")))).alias("m_lng"),
    )
    sizes = materialize(start.select("zip", "n_points"))
    active = materialize(start.select("zip", "m_lat", "m_lng"))
    work = materialize(points)
    finished: list[DataFrame] = []
    for r in range(1, max_rounds + 1):
        j = work.join(active, "zip", "inner")
        dist = haversine_km(F.col("lat"), F.col("lng"), F.col("m_lat"), F.col("m_lng"))
        j = materialize(j.withColumn("keep", F.coalesce(has & (dist <= radius_km), F.lit(False))))
        kw = F.when(F.col("keep"), F.col("w"))
        state = j.groupBy("zip").agg(
            F.sum(kw).alias("n_kept"),
            (F.sum(F.when(F.col("keep"), F.col("lat") * F.col("w"))) / F.sum(kw)).alias("m_lat"),
            (F.sum(F.when(F.col("keep"), F.col("lng") * F.col("w"))) / F.sum(kw)).alias("m_lng"),
            F.max((F.col("keep") != F.col("kept")).cast("int")).alias("changed"),
        )
        n_kept = F.coalesce(F.col("n_kept"), F.lit(0))
        done = (n_kept == 0) | (F.col("changed") == 0) | F.lit(r == max_rounds)
        state = state.select(
            "zip",
            n_kept.alias("n_kept"),
            F.when(n_kept > 0, F.col("m_lat")).alias("m_lat"),
            F.when(n_kept > 0, F.col("m_lng")).alias("m_lng"),
            F.lit(r).alias("rounds"),
            done.alias("done"),
        )
        state = materialize(state)
        finished.append(state.where("done").drop("done"))
        active = state.where(~F.col("done")).select("zip", "m_lat", "m_lng")
        if active.isEmpty():
            break
        active = materialize(active)
        work = materialize(
            j.join(active.select("zip"), "zip", "left_semi").select("zip", "lat", "lng", "w", F.col("keep").alias("kept"))
        )
    result = finished[0]
    for f in finished[1:]:
        result = result.unionByName(f)
    return (
        result.join(sizes, "zip", "inner")
        .select(
            F.col("zip").alias("zip_code_prefix"),
            F.col("n_points").cast("bigint"),
            F.col("n_kept").cast("bigint"),
            F.col("rounds").cast("int"),
            F.col("m_lat").alias("geo_lat"),
            F.col("m_lng").alias("geo_lng"),
        )
        .orderBy("zip_code_prefix")
    )
