"""DuckDB reference SQL for the queries in ``duration_models``."""

from collections.abc import Sequence

from meterline.plans.inputs_sql import (
    TRIP_HASH,
    coefficients,
    linear_models_sql,
    linear_prediction_sql,
    metrics_sql,
)
from meterline.plans.samples_sql import WEIGHTED_SPLIT_EXPR
from meterline.plans.zones_sql import ZONED_TRIPS

_RECORDED_FEATURES = (
    *("passenger_count", "trip_distance", "ratecodeid", "payment_type", "fare_amount"),
    *("extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge"),
)
_ZONE_AND_HOUR_FEATURES = ("pickup_cluster", "dropoff_cluster", "pickup_hr")
_FEATURES = (*_RECORDED_FEATURES, *_ZONE_AND_HOUR_FEATURES, "speed_mph")

TRAINING_FRAME = f"""
SELECT trip_id, duration_in_mins AS label,
       {", ".join(f"{name}::DOUBLE AS {name}" for name in _RECORDED_FEATURES)},
       pickup_cluster, dropoff_cluster, pickup_hr, speed_mph
FROM {ZONED_TRIPS}
"""

_FRAME_CTE = f"""
WITH frame AS MATERIALIZED (SELECT *, {WEIGHTED_SPLIT_EXPR} AS split FROM ({TRAINING_FRAME}))"""
_TRAIN = "(FROM frame WHERE split = 'train')"


def _ridge_predictions_sql(features: Sequence[str]) -> str:
    return f"""(
    SELECT trip_id, label, {linear_prediction_sql(features)}
    FROM frame LEFT JOIN {linear_models_sql(_TRAIN, "label", features, "0.01")} ON true
    WHERE split = 'test')"""


def _scaled_feature_sql(name: str) -> str:
    stddev_sql = (
        f"SELECT stddev_samp({name}) FROM {_TRAIN} HAVING count(DISTINCT {name}) > 1"
    )
    return f"coalesce({name} / ({stddev_sql}), 0)"


SCALED_FEATURES = f"""{_FRAME_CTE}
SELECT trip_id, split, [{", ".join(map(_scaled_feature_sql, _FEATURES))}] AS features FROM frame
"""

RIDGE_COEFFICIENTS = _FRAME_CTE + coefficients(
    linear_models_sql(_TRAIN, "label", _FEATURES, "0.01"), _FEATURES
)

RIDGE_PREDICTIONS = f"{_FRAME_CTE} SELECT * FROM {_ridge_predictions_sql(_FEATURES)}"

FEATURE_SET_SCORES = _FRAME_CTE + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature_set, count(*) AS test_rows,
           {metrics_sql("label", "mse", "rmse", "mae", "bias", "r2")}
    FROM {_ridge_predictions_sql(features)}"""
    for name, features in (
        ("all", _FEATURES),
        ("no_speed", _FEATURES[:-1]),
        ("before_trip", ("passenger_count", *_ZONE_AND_HOUR_FEATURES)),
    )
)

_TRAINING_FOLDS = "(FROM trials, range(5) folds(left_out) WHERE fold <> left_out)"
PENALTY_SCORES = f"""{_FRAME_CTE}, penalties AS (
    SELECT unnest([0.001, 0.01, 0.1, 1, 10])::DOUBLE AS penalty
), trials AS (
    SELECT *, ('0x' || left({TRIP_HASH}, 8))::BIGINT % 5 AS fold FROM frame, penalties
), scored AS (
    SELECT penalty, label, {linear_prediction_sql(_FEATURES)}
    FROM trials
    JOIN {linear_models_sql(_TRAINING_FOLDS, "label", _FEATURES, "penalty", "[left_out, penalty]")}
      ON model = [fold, penalty]
)
SELECT penalty, count(prediction) AS scored_rows, {metrics_sql("label", "rmse", "mae")},
       scored_rows > 0 AND row_number() OVER (ORDER BY rmse, penalty) = 1 AS best
FROM penalties LEFT JOIN scored USING (penalty) GROUP BY penalty
"""
