"""What the queries of ``files`` without fitted zones or trees return, in DuckDB SQL."""

from meterline.plans.charts_sql import CHART_COLUMNS, scatter_grid_sql, histogram_sql
from meterline.plans.inputs_sql import (
    FARE_INPUTS,
    FARE_TREND,
    duration_cleaning_sql,
    fare_cleaning_sql,
)
from meterline.plans.profiles_sql import correlations_sql
from meterline.schema import TRIP_FIELDS, TRIP_SCHEMA

_SPLIT_FIELDS = """list_transform(regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
                           lambda field: regexp_replace(field, '^"([^"]*)"$', '\\1'))"""
_HAS_HEADER = f"""file_path IN (
    SELECT file_path FROM trip_file_lines
    WHERE line_no = 1 AND lower(line_text) = '{",".join(TRIP_FIELDS)}')"""

# For each type of field, what its text looks like and DuckDB's name for the type.
_TYPES = {
    "int": ("[+-]?[0-9]+", "INT"),
    "bigint": ("[+-]?[0-9]+", "BIGINT"),
    "double": ("[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"),
    "timestamp_ntz": (
        "[0-9]{4}(-[0-9]{2}){2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}",
        "TIMESTAMP",
    ),
}


def _try_cast_sql(field: str, kind: str) -> str:
    if kind == "string":
        return f"nullif({field}, '')"
    pattern, name = _TYPES[kind]
    return f"try_cast(CASE WHEN regexp_full_match({field}, '{pattern}') THEN {field} END AS {name})"


def _finite_or_null_sql(value: str, kind: str) -> str:
    return (
        f"CASE WHEN isfinite({value}) THEN {value} END" if kind == "double" else value
    )


_PARSED_FIELDS = {
    field.name: _finite_or_null_sql(_try_cast_sql(f"fields[{no}]", kind), kind)
    for no, field in enumerate(TRIP_SCHEMA, start=1)
    for kind in [field.dataType.simpleString()]
}


def file_trips_sql(pattern: str) -> str:
    """The ``file_path`` and trip fields of the headed files whose names fit ``pattern``."""
    return f"""(
    SELECT file_path, {", ".join(f"{value} AS {name}" for name, value in _PARSED_FIELDS.items())}
    FROM (SELECT *, {_SPLIT_FIELDS} AS fields FROM trip_file_lines)
    WHERE split_part(file_path, '/', -1) GLOB '{pattern}' AND {_HAS_HEADER}
      AND line_no > 1 AND trim(line_text, ' ') <> '')"""


MONTH_TRIPS = f"SELECT * EXCLUDE (file_path) FROM {file_trips_sql('yellow_tripdata_2016_02*.csv')}"

RECONCILED_REVENUE = f"""
SELECT tpep_pickup_datetime::DATE AS pickup_date, vendorid, count(*) AS trips,
       count(*) FILTER (copy = 1) AS distinct_trips, sum(total_amount) AS total_sum,
       count(*) FILTER (abs(total_amount - (fare_amount + extra + mta_tax + tip_amount
           + tolls_amount + improvement_surcharge)) > 0.005) AS unbalanced_trips
FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(TRIP_FIELDS)}) AS copy
      FROM ({MONTH_TRIPS}))
GROUP BY ALL
"""

_TYPE_INFERENCE_CASES = (
    f"WHEN count({_try_cast_sql('field', kind)}) = filled THEN '{kind.removesuffix('_ntz')}'"
    for kind in _TYPES
)
FILE_SCHEMAS = f"""
WITH cells AS (
    SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1)::INT AS field_no
    FROM (SELECT file_path, line_no, {_SPLIT_FIELDS} AS fields FROM trip_file_lines WHERE line_text <> '')
)
SELECT file_path, field_no, column_name, count(field) AS filled,
       CASE WHEN filled = 0 THEN 'string' {" ".join(_TYPE_INFERENCE_CASES)} ELSE 'string' END AS inferred_type
FROM (SELECT file_path, field_no, field AS column_name FROM cells WHERE line_no = 1)
LEFT JOIN (SELECT file_path, field_no, field FROM cells WHERE line_no > 1 AND field <> '')
    USING (file_path, field_no)
GROUP BY file_path, field_no, column_name
"""

_PARSE_FAILURE_CHECKS = (
    f"(fields[{no}] <> '' AND {value} IS NULL)"
    for no, value in enumerate(_PARSED_FIELDS.values(), start=1)
)
_KIND_COUNTS = (
    f"CASE WHEN header_ok THEN count(*) FILTER (kind = '{kind}') END AS {kind}_lines"
    for kind in ("blank", "wrong_width", "unreadable", "good")
)
FILE_VALIDATION_RESULTS = f"""
SELECT file_path, header_ok, count(*) AS total_lines, {", ".join(_KIND_COUNTS)}
FROM (SELECT file_path, {_HAS_HEADER} AS header_ok,
             CASE WHEN line_no = 1 THEN 'header' WHEN trim(line_text, ' ') = '' THEN 'blank'
                  WHEN len(fields) <> 19 THEN 'wrong_width'
                  WHEN {" OR ".join(_PARSE_FAILURE_CHECKS)} THEN 'unreadable' ELSE 'good' END AS kind
      FROM (SELECT *, {_SPLIT_FIELDS} AS fields FROM trip_file_lines))
GROUP BY file_path, header_ok
"""

_PASSENGER_CHART = """
SELECT 'passengers' AS chart, passenger_count::INT::VARCHAR AS item, count(*) AS trips,
       100 * count(*) / sum(count(*)) OVER () AS measure
FROM clean GROUP BY passenger_count"""

DURATION_CHARTS = f"""
WITH raw AS MATERIALIZED {file_trips_sql("yellow_tripdata_2016_02*.csv")},
     clean AS MATERIALIZED {duration_cleaning_sql("raw")}
{_PASSENGER_CHART}
UNION ALL SELECT 'weekday', pickup_day, count(*), avg(duration_in_mins) FROM clean GROUP BY 2
UNION ALL SELECT 'hour', pickup_hr::VARCHAR, count(*), NULL FROM clean GROUP BY 2
UNION ALL SELECT 'histogram', bin::VARCHAR, trips, density
          FROM {histogram_sql("clean", ["duration_in_mins"])}
UNION ALL SELECT 'scatter', x_bin || ',' || y_bin, trips, NULL
          FROM {scatter_grid_sql("clean", "duration_in_mins", "trip_distance")}
"""

FARE_CHARTS = f"""
WITH raw AS MATERIALIZED {file_trips_sql("yellow_tripdata_2016_02.csv")},
     clean AS MATERIALIZED {fare_cleaning_sql("raw")}
{_PASSENGER_CHART}
UNION ALL SELECT 'mean_fare', passenger_count::INT::VARCHAR, count(*), avg(fare_amount)
          FROM clean GROUP BY 2
UNION ALL SELECT 'histogram', column_name || ',' || bin, trips, density
          FROM {histogram_sql("clean", CHART_COLUMNS)}
UNION ALL SELECT 'correlation', column_a || ',' || column_b, n, correlation
          FROM {correlations_sql("clean", ["fare_amount", *FARE_INPUTS])} WHERE n > 0
UNION ALL SELECT 'trend', unnest(['slope', 'intercept']), trips, unnest([slope, intercept])
          FROM (SELECT {FARE_TREND} FROM clean) WHERE trips > 0
"""
