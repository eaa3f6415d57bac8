"""DuckDB reference SQL for the queries in ``profiles``."""

from collections.abc import Sequence

from meterline.plans.inputs_sql import (
    DURATION_TRIPS,
    FARE_INPUTS,
    FARE_TREND,
    FARE_TRIPS,
    DURATION_SECONDS,
    unpivot_sql,
)
from meterline.schema import NUMERIC_FIELDS, TRIP_FIELDS

MISSING_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows,
           count(*) FILTER ({name} IS NULL) AS null_rows,
           count(*) FILTER ({f"isnan({name}::DOUBLE)" if name in NUMERIC_FIELDS else "false"})
               AS nan_rows
    FROM yellow_trips""" for name in TRIP_FIELDS)

_UNPIVOTED_NUMERIC_FIELDS = f"""unnest({list(NUMERIC_FIELDS)}) names(column_name)
    LEFT JOIN {unpivot_sql(FARE_TRIPS, NUMERIC_FIELDS)} USING (column_name)"""

COLUMN_SUMMARIES = f"""
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min_value, max(v) AS max_value, NULL AS min_text, NULL AS max_text
FROM {_UNPIVOTED_NUMERIC_FIELDS} GROUP BY column_name
UNION ALL
SELECT 'store_and_fwd_flag', count(*), NULL, NULL, NULL, NULL,
       min(store_and_fwd_flag), max(store_and_fwd_flag)
FROM {FARE_TRIPS}
"""

COLUMN_QUARTILES = f"""
SELECT column_name, count(v) AS n, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
FROM {_UNPIVOTED_NUMERIC_FIELDS} GROUP BY ALL
"""

PASSENGER_SHARES = f"""
SELECT passenger_count::INT AS passenger_count, count(*) AS trips,
       round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS share_pct
FROM {FARE_TRIPS} GROUP BY 1
"""

TRIPS_BY_HOUR = (
    f"SELECT pickup_hr, count(*) AS trips FROM {DURATION_TRIPS} GROUP BY ALL"
)

FARE_BY_PASSENGERS = f"""
SELECT passenger_count::INT AS passenger_count, count(*) AS trips, avg(fare_amount) AS mean_fare
FROM {FARE_TRIPS} GROUP BY ALL
"""

DURATION_BY_WEEKDAY = f"""
SELECT pickup_day, count(*) AS trips, avg(duration_in_mins) AS mean_minutes,
       mean_minutes - 1.959964 * stddev_samp(duration_in_mins) / sqrt(trips) AS ci_low,
       mean_minutes + 1.959964 * stddev_samp(duration_in_mins) / sqrt(trips) AS ci_high
FROM {DURATION_TRIPS} GROUP BY pickup_day
"""

WEEKDAY_HOUR_PROFILE = f"""
SELECT pickup_day, pickup_hr, count(*) AS trips, avg(duration_in_mins) AS mean_minutes,
       median(speed_mph) AS median_speed_mph
FROM {DURATION_TRIPS} GROUP BY ALL
"""


def correlations_sql(table: str, columns: Sequence[str]) -> str:
    """Build a subquery with ``n`` and ``correlation`` for each ordered pair of columns."""
    names = list(columns)
    values = ", ".join(f"if(isnan({name}), NULL, {name}::DOUBLE)" for name in columns)
    return f"""(
    SELECT {names}[i] AS column_a, {names}[j] AS column_b, count(x) AS n,
           CASE WHEN min(x[i]) < max(x[i]) AND min(x[j]) < max(x[j]) THEN corr(x[i], x[j]) END
               AS correlation
    FROM (FROM generate_series(1, {len(names)}) a(i), generate_series(1, {len(names)}) b(j))
    LEFT JOIN (SELECT [{values}] AS x FROM {table}) ON x[i] + x[j] IS NOT NULL
    GROUP BY i, j)"""


FARE_CORRELATIONS = f"""
SELECT * EXCLUDE (n) FROM {correlations_sql(FARE_TRIPS, ["fare_amount", *FARE_INPUTS])}
"""

_TRIPS_WITH_DURATION = (
    f"(SELECT *, {DURATION_SECONDS} / 60 AS duration_in_mins FROM yellow_trips)"
)
_CHARGE_COLUMNS = (
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_distance",
    "duration_in_mins",
)
RAW_CHARGE_CORRELATIONS = (
    f"SELECT * FROM {correlations_sql(_TRIPS_WITH_DURATION, _CHARGE_COLUMNS)}"
)

FARE_DISTANCE_TREND = f"SELECT {FARE_TREND} FROM {FARE_TRIPS}"

PASSENGER_PREMIUMS = f"""
SELECT passenger_count::INT AS passenger_count, count(*) AS trips,
       avg(trip_distance::DOUBLE) AS mean_distance, avg(fare_amount) AS mean_fare,
       avg(residual) AS premium,
       premium - 1.959964 * stddev_samp(residual) / sqrt(count(*)) AS ci_low,
       premium + 1.959964 * stddev_samp(residual) / sqrt(count(*)) AS ci_high
FROM (SELECT *, fare_amount - coalesce(intercept + slope * trip_distance, avg(fare_amount) OVER ())
                    AS residual
      FROM {FARE_TRIPS}, ({FARE_DISTANCE_TREND}))
GROUP BY 1
"""
