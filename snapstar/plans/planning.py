"""Network-planning jobs on the dock star: service areas and short-term
availability forecasts."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapstar.functions.geo import haversine_m
from snapstar.functions.paths import batch_instant
from snapstar.plans import stars
from snapstar.plans.inputs import accepted_bikes
from snapstar.sources.tables import read_table
from snapstar.sources.storage import materialize

POLL_MINUTES = 30


def dock_location_clusters(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Group the docks of the loaded dimension into service areas with
    k-means on a local flat projection of their positions.

    The number of areas is ``round(sqrt(n / 2))`` for n docks, at least 2, where n
    counts distinct places; docks that share one place make one area.
    Returns each dock with its area, the area's centre and size, and the
    dock's distance to that centre.
    """
    dim = stars.upsert_dock_dimension(read_table(spark, root, "dock_registry"), accepted_bikes(spark, root))
    positions = dim.select(
        "source_id", "common_name", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon")
    )
    docks = materialize(positions, "dock-positions")
    stats = docks.agg(F.count_distinct("lat", "lon").alias("n"), F.avg("lat").alias("lat0")).collect()[0]
    n, lat0 = int(stats["n"]), float(stats["lat0"] or 0.0)
    scale = math.cos(math.radians(lat0))
    features = VectorAssembler(inputCols=["y", "x"], outputCol="features").transform(
        docks.withColumns({"y": F.col("lat"), "x": F.col("lon") * F.lit(scale)})
    )
    if n < 2:
        areas = features.withColumn("area_id", F.lit(0))
    else:
        # Random starts among distinct places always give as many centres as asked for.
        kmeans = KMeans(k=max(2, round(math.sqrt(n / 2))), initMode="random", seed=seed, featuresCol="features", predictionCol="area_id")
        areas = kmeans.fit(features.dropDuplicates(["lat", "lon"])).transform(features)
    centres = areas.groupBy("area_id").agg(
        F.avg("lat").alias("area_lat"), F.avg("lon").alias("area_lon"), F.count(F.lit(1)).alias("area_docks")
    )
    return areas.join(centres, "area_id").select(
        "source_id",
        "common_name",
        "lat",
        "lon",
        F.col("area_id").cast("int").alias("area_id"),
        "area_lat",
        "area_lon",
        "area_docks",
        haversine_m("lat", "lon", "area_lat", "area_lon").alias("distance_to_centre_m"),
    )


def forecast_from_history(history: DataFrame, horizons: int = 4, poll_minutes: int = POLL_MINUTES) -> DataFrame:
    """Forecast bikes per dock for the next ``horizons`` polls.

    ``history`` has one row per dock and poll (``bike_point_id``, ``polled_at``,
    ``nb_bikes``). The forecast blends the last observed value with the
    dock's mean at the same time of day: weight ``0.5 ** h`` on the last
    value at horizon ``h``, the rest on the time-of-day mean (the last value
    alone when the dock has no history at that time of day).
    """

    def slot(ts: F.Column) -> F.Column:
        return (F.hour(ts) * 60 + F.minute(ts)).cast("int")

    known = history.where(F.col("nb_bikes").isNotNull())
    last = known.groupBy("bike_point_id").agg(
        F.max("polled_at").alias("last_polled_at"),
        F.max_by("nb_bikes", "polled_at").alias("last_bikes"),
        F.count(F.lit(1)).alias("n_history"),
    )
    profile = known.groupBy("bike_point_id", slot(F.col("polled_at")).alias("slot")).agg(
        F.avg("nb_bikes").alias("slot_mean")
    )
    ahead = last.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon")
    ).withColumn(
        "target_time", F.col("last_polled_at") + F.make_dt_interval(mins=F.col("horizon") * F.lit(poll_minutes))
    )
    joined = ahead.join(profile, [ahead.bike_point_id == profile.bike_point_id, slot(ahead.target_time) == profile.slot], "left")
    weight = F.pow(F.lit(0.5), F.col("horizon"))
    blended = F.when(
        F.col("slot_mean").isNull(), F.col("last_bikes").cast("double")
    ).otherwise(weight * F.col("last_bikes") + (F.lit(1.0) - weight) * F.col("slot_mean"))
    return joined.select(
        ahead.bike_point_id.alias("source_id"),
        "horizon",
        "target_time",
        blended.alias("forecast_bikes"),
        "last_bikes",
        "slot_mean",
        "n_history",
    )


def dock_availability_forecast(spark: SparkSession, root: str, horizons: int = 4) -> DataFrame:
    """Bikes forecast at each dock for the next polls after its last accepted poll."""
    ok = accepted_bikes(spark, root)
    history = ok.select("bike_point_id", batch_instant("batch_id").alias("polled_at"), "nb_bikes")
    return forecast_from_history(history, horizons)
