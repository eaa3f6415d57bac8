"""DuckDB reference SQL for the queries in ``zones`` that use the manually defined anchors."""

from meterline.plans.inputs_sql import (
    DURATION_TRIPS,
    FARE_TREND,
    FARE_TRIPS,
    nearest_anchor_sql,
)

ZONE_PAIR_EXPRS = f"{nearest_anchor_sql('pickup')} AS pickup_cluster, {nearest_anchor_sql('dropoff')} AS dropoff_cluster"
ZONED_TRIPS = f"(SELECT *, {ZONE_PAIR_EXPRS} FROM {DURATION_TRIPS})"

RAW_TRIP_ZONES = f"SELECT trip_id, {ZONE_PAIR_EXPRS} FROM yellow_trips"

ZONE_PICKUP_SUMMARY = f"""
SELECT zone_id, zone_name, count(*) AS trips,
       avg(pickup_latitude::DOUBLE) AS mean_latitude,
       avg(pickup_longitude::DOUBLE) AS mean_longitude,
       min(pickup_latitude)::DOUBLE AS min_latitude, max(pickup_latitude)::DOUBLE AS max_latitude,
       min(pickup_longitude)::DOUBLE AS min_longitude,
       max(pickup_longitude)::DOUBLE AS max_longitude
FROM {ZONED_TRIPS} JOIN zone_anchors ON zone_id = pickup_cluster GROUP BY ALL
"""

PICKUP_MAP = f"""
SELECT floor(pickup_latitude::FLOAT::DOUBLE * 500)::BIGINT AS lat_cell,
       floor(pickup_longitude::FLOAT::DOUBLE * 500)::BIGINT AS lon_cell, zone_id, count(*) AS trips
FROM (SELECT *, {nearest_anchor_sql("pickup")} AS zone_id FROM yellow_trips)
WHERE NOT isnan(pickup_latitude + pickup_longitude) AND pickup_latitude::FLOAT <> 0
GROUP BY ALL
"""

ZONE_PAIRS = f"""
SELECT pickup_cluster, dropoff_cluster, count(*) AS trips,
       avg(trip_distance::DOUBLE) AS mean_distance, avg(fare_amount) AS mean_fare,
       avg(duration_in_mins) AS mean_minutes, median(duration_in_mins) AS median_minutes
FROM {ZONED_TRIPS} GROUP BY ALL
"""

ZONE_FARE_TRENDS = f"""
SELECT zone_id, {FARE_TREND}
FROM (SELECT *, {nearest_anchor_sql("pickup")} AS zone_id FROM {FARE_TRIPS}) GROUP BY zone_id
"""
