"""Station roster queries: nearby local stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ondine.functions import columns as C
from ondine.sources import tables as T


def within_radius(stations: DataFrame, lat: float, lon: float, km: float) -> DataFrame:
    """Stations with coordinates within ``km`` of a point, nearest first (haversine)."""
    located = stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    d = located.withColumn("distance_km", C.haversine_km(F.lit(lat), F.lit(lon), "lat", "lon"))
    near = d.filter(F.col("distance_km") <= km)
    # The roster is a few dozen rows: one ordered window over it is cheap.
    w = Window.orderBy("distance_km", "station_id")
    return near.withColumn("rank", F.row_number().over(w)).select("station_id", "distance_km", "rank")


def stations_within_radius(spark: SparkSession, root: str, lat: float | None = None,
                           lon: float | None = None, km: float = 400.0) -> DataFrame:
    """Local stations near a point; by default the first local station of the roster."""
    stations = T.read_stations(spark, root)
    if lat is None or lon is None:
        first = (stations.filter((F.col("station_group") == "local") & F.col("lat").isNotNull()
                                 & F.col("lon").isNotNull())
                 .orderBy("station_idx").select("lat", "lon").first())
        if first is None:
            return spark.createDataFrame([], "station_id string, distance_km double, rank int")
        lat, lon = first["lat"], first["lon"]
    return within_radius(stations, lat, lon, km)


NEAR_FIRST_LOCAL_SQL = """
WITH p AS (SELECT lat AS plat, lon AS plon FROM stations
           WHERE station_group = 'local' AND lat IS NOT NULL AND lon IS NOT NULL
           ORDER BY station_idx LIMIT 1),
d AS (SELECT station_id,
        2 * 6371.0088 * asin(least(1.0, sqrt(
          pow(sin(radians(lat - plat) / 2), 2)
          + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2))))
        AS distance_km
      FROM stations, p WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT station_id, distance_km,
       CAST(row_number() OVER (ORDER BY distance_km, station_id) AS INTEGER) AS rank
FROM d WHERE distance_km <= 400"""
