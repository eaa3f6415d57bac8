"""Shared DuckDB SQL fragments for the ``*_sql`` modules.

Thresholds and formulas are defined here instead of imported from the library, so that a bug in one
implementation is not reproduced in the other. The SQL favours readability over performance.
"""

from collections.abc import Sequence

from meterline.schema import NUMERIC_FIELDS, TRIP_FIELDS

FIELDS = ", ".join(TRIP_FIELDS)
COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
FARE_INPUTS = ("passenger_count", "trip_distance", *COORDINATE_COLUMNS, "tip_amount")
DURATION_SECONDS = "date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)"
TRIP_HASH = "md5('42:' || trip_id)"

_SHARED_RULES = {
    "latitude": "pickup_latitude::FLOAT::DOUBLE BETWEEN 40.53 AND 40.88",
    "longitude": "pickup_longitude::FLOAT::DOUBLE BETWEEN -74.09 AND -73.72",
    "distance": "trip_distance::FLOAT >= 0.25 AND trip_distance::FLOAT < 31",
    "passengers": "passenger_count BETWEEN 1 AND 6",
}
_IS_COMPLETE = " AND ".join(
    f"NOT isnan({name}::DOUBLE)" if name in NUMERIC_FIELDS else f"{name} IS NOT NULL"
    for name in TRIP_FIELDS
)
DURATION_RULES = {
    **_SHARED_RULES,
    "total": "total_amount > 2.5 AND total_amount < 500",
    "moving": f"NOT isnan(trip_distance) AND trip_distance / nullif({DURATION_SECONDS}, 0) > 0",
    "complete": _IS_COMPLETE,
}
FARE_RULES = {
    "complete": _IS_COMPLETE,
    **{
        name: _SHARED_RULES[name]
        for name in ("latitude", "distance", "longitude", "passengers")
    },
    "total": "total_amount::FLOAT > 2.5 AND total_amount::FLOAT < 500",
}


def narrowed(*columns: str) -> str:
    """Build a select list of all columns, casting the given ones to float32."""
    return f"* REPLACE ({', '.join(f'{name}::FLOAT AS {name}' for name in columns)})"


def duration_cleaning_sql(table: str) -> str:
    """Build a subquery that filters ``table`` by the duration rules and adds time features."""
    return f"""(
    SELECT {narrowed(*COORDINATE_COLUMNS, "trip_distance")}
    FROM (SELECT *, hour(tpep_pickup_datetime)::INT AS pickup_hr,
                 {DURATION_SECONDS} / 60 AS duration_in_mins,
                 trip_distance / ({DURATION_SECONDS} / 60 / 60) AS speed_mph,
                 month(tpep_pickup_datetime)::INT AS pickup_month,
                 dayname(tpep_pickup_datetime) AS pickup_day
          FROM {table} WHERE {" AND ".join(DURATION_RULES.values())}))"""


def fare_cleaning_sql(table: str) -> str:
    """Build a subquery that filters ``table`` by the fare rules."""
    return f"""(
    SELECT {narrowed(*COORDINATE_COLUMNS, "trip_distance", "passenger_count", "total_amount")}
    FROM {table} WHERE {" AND ".join(FARE_RULES.values())})"""


DURATION_TRIPS = duration_cleaning_sql("yellow_trips")
FARE_TRIPS = fare_cleaning_sql("yellow_trips")


def unpivot_sql(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that unpivots ``columns`` into (``column_name``, ``v``) rows."""
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"(SELECT unnest({list(columns)}) AS column_name, unnest([{values}]) AS v FROM {table})"


def nearest_anchor_sql(endpoint: str) -> str:
    """Build a subquery for the ``zone_id`` of the anchor nearest to a row's pickup or dropoff."""
    latitude = f"{endpoint}_latitude::FLOAT::DOUBLE"
    longitude = f"{endpoint}_longitude::FLOAT::DOUBLE"
    squared_distance = f"({latitude} - latitude) ** 2 + ({longitude} - longitude) ** 2"
    return f"""(
    SELECT arg_min(zone_id, ({squared_distance}, zone_id))
    FROM zone_anchors WHERE NOT isnan({latitude} + {longitude}))"""


def metrics_sql(label: str, *metric_names: str) -> str:
    """Build a select list of the given metrics, comparing ``prediction`` with ``label``."""
    mse = f"avg((prediction - {label}) ** 2)"
    formulas = {
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs(prediction - {label}))",
        "bias": f"avg(prediction - {label})",
        "r2": f"CASE WHEN min({label}) < max({label}) THEN 1 - {mse} / var_pop({label}) END",
    }
    return ", ".join(f"{formulas[name]} AS {name}" for name in metric_names)


FARE_TREND = """count(*) AS trips,
    CASE WHEN count(DISTINCT trip_distance) > 1 THEN regr_slope(fare_amount, trip_distance) END
        AS slope,
    avg(fare_amount) - slope * avg(trip_distance::DOUBLE) AS intercept,
    CASE WHEN count(DISTINCT trip_distance) > 1 AND count(DISTINCT fare_amount) > 1
         THEN corr(fare_amount, trip_distance) ** 2 END AS r2"""


def linear_models_sql(
    train_table: str,
    label: str,
    features: Sequence[str],
    penalty: str = "0",
    model: str = "0",
) -> str:
    """Build a subquery that fits a linear regression for each ``model`` in ``train_table``.

    Each result row has the model's ``weights``, ``intercept`` and ``train_rows``. The normal
    equations are solved by Gauss-Jordan elimination, one pivot per recursive step.
    """
    num_features = len(features)
    values = ", ".join(f"{name}::DOUBLE" for name in (*features, label))
    return f"""(
    WITH RECURSIVE examples AS MATERIALIZED (
        SELECT {model} AS model, {penalty} AS ridge, [{values}] AS x FROM {train_table}
    ), equations AS MATERIALIZED (
        SELECT model, i, j, count(*) AS train_rows, avg(x[i]) AS mean_x, avg(x[-1]) AS mean_y,
               CASE WHEN min(x[i]) = max(x[i]) OR min(x[j]) = max(x[j]) THEN (i = j)::DOUBLE
                    WHEN i = j THEN var_pop(x[i]) * (1 + max(ridge) / stddev_pop(x[-1]))
                    ELSE covar_pop(x[i], x[j]) END AS v
        FROM examples, generate_series(1, {num_features}) a(i), generate_series(1, {num_features + 1}) b(j)
        GROUP BY model, i, j
    ), eliminated AS (
        SELECT 1 AS k, model, i, j, v FROM equations
        UNION ALL
        SELECT k + 1, model, i, j, CASE WHEN i = k THEN v / p ELSE v - beside * above / p END
        FROM (SELECT *, max(v) FILTER (i = k AND j = k) OVER (PARTITION BY model) AS p,
                     max(v) FILTER (j = k) OVER (PARTITION BY model, i) AS beside,
                     max(v) FILTER (i = k) OVER (PARTITION BY model, j) AS above
              FROM eliminated WHERE k <= {num_features})
    )
    SELECT model, train_rows, list(e.v ORDER BY i) AS weights,
           max(mean_y) - sum(e.v * mean_x) AS intercept
    FROM eliminated e JOIN equations USING (model, i, j)
    WHERE k = {num_features + 1} AND j = {num_features + 1} GROUP BY model, train_rows)"""


def linear_prediction_sql(features: Sequence[str]) -> str:
    """Build the ``prediction`` expression for rows joined to a ``linear_models_sql`` model."""
    terms = (
        f"weights[{index}] * {name}" for index, name in enumerate(features, start=1)
    )
    return f"intercept + {' + '.join(terms)} AS prediction"


def coefficients(models_table: str, features: Sequence[str]) -> str:
    """Build a query that unpivots a ``linear_models_sql`` model into one row per term."""
    return f"""
    SELECT unnest({["intercept", *features]}) AS term,
           unnest([intercept] || weights) AS weight, train_rows
    FROM {models_table}"""
