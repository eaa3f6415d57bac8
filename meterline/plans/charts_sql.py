"""DuckDB reference SQL for the queries in ``charts``."""

from collections.abc import Sequence

from meterline.plans.inputs_sql import (
    DURATION_TRIPS,
    FARE_TRIPS,
    COORDINATE_COLUMNS,
    unpivot_sql,
)

CHART_COLUMNS = ("fare_amount", "passenger_count", "trip_distance", *COORDINATE_COLUMNS)


def histogram_sql(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that computes the histogram bins of each column."""
    return f"""(
    WITH numbers AS {unpivot_sql(table, columns)}, axes AS (
        SELECT column_name, count(*) AS n, min(v) AS low, max(v) AS high,
               2 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / pow(n, 1 / 3) AS w,
               least(50, CASE WHEN low = high THEN 1 WHEN w = 0 THEN floor(sqrt(n))
                              ELSE ceil((high - low) / w) END)::INT AS k
        FROM numbers GROUP BY column_name
    ), filled AS (
        SELECT column_name, if(low = high, 0, least(floor((v - low) * k / (high - low)), k - 1))
                   AS bin, count(*) AS found
        FROM numbers JOIN axes USING (column_name) GROUP BY ALL
    )
    SELECT column_name, bin::INT AS bin, low + bin * width AS bin_low,
           low + (bin + 1) * width AS bin_high, coalesce(found, 0) AS trips,
           trips / nullif(n * width, 0) AS density
    FROM (SELECT *, (high - low) / k AS width, unnest(range(k)) AS bin FROM axes)
    LEFT JOIN filled USING (column_name, bin))"""


def scatter_grid_sql(table: str, x: str, y: str) -> str:
    """Build a subquery that counts trips in each non-empty cell of a 50 by 50 grid."""
    return f"""(
    SELECT if(x1 = x0, 0, least(floor((x - x0) * 50 / (x1 - x0)), 49))::INT AS x_bin,
           if(y1 = y0, 0, least(floor((y - y0) * 50 / (y1 - y0)), 49))::INT AS y_bin,
           x0 + (x_bin + 0.5) * (x1 - x0) / 50 AS x_mid,
           y0 + (y_bin + 0.5) * (y1 - y0) / 50 AS y_mid, count(*) AS trips
    FROM (SELECT {x}::DOUBLE AS x, {y}::DOUBLE AS y, min(x) OVER () AS x0, max(x) OVER () AS x1,
                 min(y) OVER () AS y0, max(y) OVER () AS y1
          FROM {table})
    GROUP BY ALL)"""


DURATION_HISTOGRAM = f"""
SELECT * EXCLUDE (column_name) FROM {histogram_sql(DURATION_TRIPS, ["duration_in_mins"])}
"""

FEATURE_HISTOGRAMS = f"SELECT * FROM {histogram_sql(FARE_TRIPS, CHART_COLUMNS)}"

FARE_DENSITY = f"""
WITH fares AS (SELECT fare_amount AS v FROM {FARE_TRIPS}), axis AS (
    SELECT stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) - 3 * h AS low, max(v) + 3 * h AS high
    FROM fares HAVING min(v) < max(v)
), curve AS (
    SELECT point_no, x, avg(exp(-0.5 * ((x - v) / h) ** 2)) / (h * sqrt(2 * pi())) AS height
    FROM fares,
         (SELECT *, low + point_no * (high - low) / 199 AS x FROM axis, range(200) p(point_no))
    GROUP BY point_no, x, h
)
SELECT point_no::INT AS point_no, x, if(height < 1e-100, 0, height) AS density FROM curve
"""

DISTANCE_DURATION_GRID = f"""
SELECT * FROM {scatter_grid_sql(DURATION_TRIPS, "duration_in_mins", "trip_distance")}
"""

FARE_DISTANCE_GRID = (
    f"SELECT * FROM {scatter_grid_sql(FARE_TRIPS, 'trip_distance', 'fare_amount')}"
)
