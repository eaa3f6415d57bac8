"""DuckDB reference SQL for the linear model and mean baseline queries in ``fare_models``."""

from meterline.plans.inputs_sql import (
    FARE_INPUTS,
    FARE_TRIPS,
    coefficients,
    fare_cleaning_sql,
    linear_models_sql,
    linear_prediction_sql,
    metrics_sql,
    nearest_anchor_sql,
)
from meterline.plans.preparation_sql import GREEN_TRIPS
from meterline.plans.samples_sql import held_out

PREDICTION = linear_prediction_sql(FARE_INPUTS)
ALL_TRIPS_MODEL = linear_models_sql(FARE_TRIPS, "fare_amount", FARE_INPUTS)

_TRAIN = "(FROM trips WHERE split = 'train')"
_MODEL = linear_models_sql(_TRAIN, "fare_amount", FARE_INPUTS)


def _split_cte(test_divisor: int) -> str:
    return f"WITH trips AS MATERIALIZED (SELECT *, {held_out(test_divisor)} AS split FROM {FARE_TRIPS})"


_SCORED_CTE = f"""{_split_cte(5)}, scored AS (
    SELECT *, {PREDICTION}, round_even(prediction * 100, 0) / 100 AS rounded_fare
    FROM trips LEFT JOIN {_MODEL} ON true
)"""

TRAINING_FRAME = f"""
SELECT trip_id, fare_amount AS label,
       [{", ".join(f"{name}::DOUBLE" for name in FARE_INPUTS)}] AS features
FROM {FARE_TRIPS}
"""


def _z_score_sql(name: str) -> str:
    stddev_sql = f"if(count(DISTINCT {name}) > 1, stddev_pop({name}), 1)"
    mean_sql = f"avg({name}::DOUBLE)"
    return f"({name} - (SELECT {mean_sql} FROM {_TRAIN})) / (SELECT {stddev_sql} FROM {_TRAIN})"


STANDARDIZED_FEATURES = f"""{_split_cte(10)}
SELECT trip_id, split,
       CASE WHEN EXISTS {_TRAIN} THEN [{", ".join(map(_z_score_sql, FARE_INPUTS))}] END AS features
FROM trips
"""

LEAST_SQUARES_COEFFICIENTS = _split_cte(5) + coefficients(_MODEL, FARE_INPUTS)

LEAST_SQUARES_PREDICTIONS = f"""{_SCORED_CTE}
SELECT trip_id, fare_amount, prediction, rounded_fare FROM scored WHERE split = 'test'
"""

LEAST_SQUARES_SCORES = f"""{_SCORED_CTE}
SELECT split, count(*) AS trips, {metrics_sql("fare_amount", "mse", "rmse", "mae", "r2")},
       avg(prediction - fare_amount) FILTER (split = 'test') AS bias,
       avg((rounded_fare - fare_amount) ** 2) FILTER (split = 'test') AS rounded_mse,
       sqrt(rounded_mse) AS rounded_rmse
FROM scored GROUP BY split
"""

MEAN_MODEL_SCORES = f"""{_split_cte(5)}
SELECT train_rows, count(trip_id) AS test_rows, prediction,
       {metrics_sql("fare_amount", "mse", "rmse", "mae", "bias", "r2")}
FROM (SELECT count(*) AS train_rows, avg(fare_amount) AS prediction FROM {_TRAIN})
LEFT JOIN trips ON split = 'test' GROUP BY train_rows, prediction
"""

ERRORS_BY_SEGMENT = f"""{_SCORED_CTE}, segments AS (
    SELECT fare_amount, prediction, unnest(['pickup_zone', 'pickup_hr', 'ratecodeid']) AS dimension,
           unnest([{nearest_anchor_sql("pickup")}, hour(tpep_pickup_datetime), ratecodeid]) AS segment
    FROM scored WHERE split = 'test'
)
SELECT dimension, segment, count(*) AS trips, {metrics_sql("fare_amount", "rmse", "mae", "bias", "r2")}
FROM segments GROUP BY dimension, segment
"""

LARGEST_ERRORS = f"""
SELECT trip_id, row_number() OVER (ORDER BY abs(residual) DESC, trip_id)::INT AS place,
       fare_amount, prediction, residual
FROM (SELECT *, {PREDICTION}, fare_amount - prediction AS residual
      FROM {FARE_TRIPS}, {ALL_TRIPS_MODEL})
QUALIFY place <= 100
"""

_EARLIER_DAYS = """(
    FROM trips JOIN (SELECT DISTINCT pickup_date AS day FROM trips) ON pickup_date < day)"""
DAILY_BACKTEST = f"""
WITH trips AS (SELECT *, tpep_pickup_datetime::DATE AS pickup_date FROM {FARE_TRIPS})
SELECT pickup_date, train_rows, count(*) AS trips, {metrics_sql("fare_amount", "rmse", "mae", "bias")}
FROM (SELECT *, {PREDICTION} FROM trips
      JOIN {linear_models_sql(_EARLIER_DAYS, "fare_amount", FARE_INPUTS, model="day")}
        ON model = pickup_date)
WHERE train_rows >= 100 GROUP BY pickup_date, train_rows
"""

GREEN_CAB_SCORES = f"""
SELECT trip_type, count(*) AS trips, {metrics_sql("fare_amount", "rmse", "mae", "bias", "r2")}
FROM (SELECT *, {PREDICTION} FROM {fare_cleaning_sql(GREEN_TRIPS)} LEFT JOIN {ALL_TRIPS_MODEL} ON true)
GROUP BY trip_type
"""
