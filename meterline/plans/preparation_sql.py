"""DuckDB reference SQL for the queries in ``preparation``."""

from meterline.plans.inputs_sql import (
    DURATION_RULES,
    DURATION_TRIPS,
    FARE_RULES,
    FARE_TRIPS,
    FIELDS,
    COORDINATE_COLUMNS,
    DURATION_SECONDS,
    duration_cleaning_sql,
)
from meterline.schema import NUMERIC_FIELDS

GREEN_TRIPS = """(
    SELECT * RENAME (lpep_pickup_datetime AS tpep_pickup_datetime,
                     lpep_dropoff_datetime AS tpep_dropoff_datetime)
    FROM green_trips)"""

REVENUE_BY_VENDOR = """
SELECT vendorid, payment_type, count(*) AS trips,
       sum(total_amount) FILTER (NOT isnan(total_amount)) AS total_sum,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM yellow_trips GROUP BY ALL
"""

_MODEL_TYPES = {
    **dict.fromkeys(NUMERIC_FIELDS, "DOUBLE"),
    **dict.fromkeys(COORDINATE_COLUMNS, "FLOAT"),
    "trip_distance": "FLOAT::DOUBLE",
}
TRIPS_IN_MODEL_TYPES = f"""
SELECT * REPLACE (try_cast(store_and_fwd_flag AS DOUBLE) AS store_and_fwd_flag,
                  {", ".join(f"{name}::{dtype} AS {name}" for name, dtype in _MODEL_TYPES.items())})
FROM yellow_trips
"""

TIME_FEATURES = f"""
SELECT trip_id, strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_text,
       hour(tpep_pickup_datetime)::INT AS pickup_hr,
       month(tpep_pickup_datetime)::INT AS pickup_month,
       dayname(tpep_pickup_datetime) AS pickup_day,
       {DURATION_SECONDS} AS trip_duration, trip_duration / 60 AS duration_in_mins,
       trip_distance / nullif(duration_in_mins / 60, 0) AS speed_mph
FROM yellow_trips
"""

CLEAN_DURATION_TRIPS = f"""
SELECT * REPLACE (strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime)
FROM {DURATION_TRIPS}
"""

CLEAN_FARE_TRIPS = f"SELECT * FROM {FARE_TRIPS}"


def _funnel_step_sql(flow: str, rules: dict[str, str], step: int) -> str:
    predicates = ["true", *rules.values()]
    return f"""
    SELECT '{flow}' AS flow, {step} AS step_no, '{list(rules)[step - 1]}' AS rule_name,
           count(*) FILTER ({" AND ".join(predicates[:step])}) AS rows_in,
           count(*) FILTER ({" AND ".join(predicates[: step + 1])}) AS rows_out,
           count(*) FILTER (({predicates[step]}) IS NOT TRUE) AS failing_rows
    FROM yellow_trips"""


CLEANING_FUNNEL = " UNION ALL ".join(
    _funnel_step_sql(flow, rules, step)
    for flow, rules in (("duration", DURATION_RULES), ("fare", FARE_RULES))
    for step in range(1, len(rules) + 1)
)

_FAILED_RULE_EXPRS = (
    f"if({predicate}, [], ['{name}'])" for name, predicate in DURATION_RULES.items()
)
REJECTED_TRIPS = f"""
SELECT trip_id, {" || ".join(_FAILED_RULE_EXPRS)} AS failed_rules
FROM yellow_trips WHERE trip_id NOT IN (SELECT trip_id FROM {DURATION_TRIPS})
"""

EARLIEST_TRIPS = f"""
SELECT row_number() OVER (ORDER BY tpep_pickup_datetime, trip_id)::INT AS place, trip_id, {FIELDS}
FROM {DURATION_TRIPS} QUALIFY place <= 3
"""

_BOTH_FLEETS = f"""(
    SELECT 'yellow' AS fleet, {FIELDS} FROM yellow_trips
    UNION ALL SELECT 'green', {FIELDS} FROM {GREEN_TRIPS})"""
FLEETS_BY_HOUR = f"""
SELECT fleet, pickup_hr, count(*) AS trips, avg(fare_amount) AS mean_fare,
       avg(trip_distance::DOUBLE) AS mean_distance, avg(duration_in_mins) AS mean_minutes
FROM {duration_cleaning_sql(_BOTH_FLEETS)} GROUP BY ALL
"""
