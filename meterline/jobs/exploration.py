"""Exploratory analysis of raw CSV files: chart data for the duration and fare pipelines.

Each job writes one table per chart, plus a ``summary`` that unions the main charts in a common
schema: ``chart``, ``item``, ``trips`` (the item's sample size) and ``measure``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.jobs.output import JobOutput, ingest
from meterline.models.kmeans import fit_zones
from meterline.operators.cleaning import DURATION_CLEANING, FARE_CLEANING
from meterline.operators.correlation import correlation_matrix, fit_trend_lines
from meterline.operators.distributions import density_curves, histograms, scatter_grid
from meterline.operators.features import cast_columns
from meterline.operators.profiling import (
    describe_columns,
    group_mean_confidence_interval,
    group_summary,
    with_shares,
)
from meterline.operators.zones import summarize_pickups_by_zone, pickup_map
from meterline.schema import (
    FARE,
    FARE_FEATURES,
    MINUTES,
    PROFILED_FEATURES,
    TRIP_FIELDS,
)
from meterline.sources.trip_files import (
    MAIN_MONTH_FILES,
    MONTH_FILES,
    CsvOptions,
    Uploads,
    get_session,
)


def explore_durations(
    uploads: Uploads,
    folder: str,
    pattern: str = MONTH_FILES,
    options: CsvOptions = CsvOptions(),
) -> JobOutput:
    """Clean the files matching ``pattern`` and write duration chart data to ``folder``."""
    output = JobOutput(get_session(uploads), folder)
    trips, _ = ingest(uploads, pattern, options, DURATION_CLEANING, output)
    clustering = fit_zones(trips)
    centroids = clustering.to_table(output.spark)
    output.save_all(
        {
            "zone_footprints": lambda: summarize_pickups_by_zone(
                trips, clustering.zones
            ),
            "pickup_map": lambda: _with_zone_centroids(
                pickup_map(trips, clustering.zones), centroids
            ),
            "weekday": lambda: group_mean_confidence_interval(
                trips, ["pickup_day"], MINUTES, "mean_minutes"
            ),
            "hour": lambda: group_summary(trips, ["pickup_hr"]),
            "passengers": lambda: with_shares(
                group_summary(trips, ["passenger_count"])
            ),
            "histogram": lambda: histograms(trips, [MINUTES]),
            "density": lambda: density_curves(trips, [MINUTES]),
            "scatter": lambda: scatter_grid(trips, MINUTES, "trip_distance"),
        }
    )
    charts = [
        _to_chart_rows("weekday", output["weekday"], ["pickup_day"], "mean_minutes"),
        _to_chart_rows("hour", output["hour"], ["pickup_hr"]),
        _to_chart_rows(
            "passengers", output["passengers"], ["passenger_count"], "share_pct"
        ),
        _to_chart_rows("histogram", output["histogram"], ["bin"], "density"),
        _to_chart_rows("scatter", output["scatter"], ["x_bin", "y_bin"]),
    ]
    output.save("summary", reduce(DataFrame.union, charts))
    return output


def explore_fares(
    uploads: Uploads,
    folder: str,
    pattern: str = MAIN_MONTH_FILES,
    options: CsvOptions = CsvOptions(),
) -> JobOutput:
    """Clean the files matching ``pattern`` and write fare chart data to ``folder``."""
    output = JobOutput(get_session(uploads), folder)
    clean_df, _ = ingest(uploads, pattern, options, FARE_CLEANING, output)
    trips = cast_columns(clean_df, ["passenger_count"], "int")
    passenger_stats = group_summary(
        trips, ["passenger_count"], means={"mean_fare": FARE}
    )
    output.save_all(
        {
            "description": lambda: describe_columns(trips, TRIP_FIELDS),
            "passengers": lambda: with_shares(passenger_stats),
            "histogram": lambda: histograms(trips, [FARE, *PROFILED_FEATURES]),
            "density": lambda: density_curves(trips, [FARE, *PROFILED_FEATURES]),
            "correlation": lambda: correlation_matrix(trips, [FARE, *FARE_FEATURES]),
            "scatter": lambda: scatter_grid(trips, "trip_distance", FARE),
            "trend": lambda: fit_trend_lines(trips, "trip_distance", FARE),
        }
    )
    correlations = output["correlation"].withColumnRenamed("n", "trips")
    trend_terms = output["trend"].unpivot(
        "trips", ["slope", "intercept"], "term", "value"
    )
    charts = [
        _to_chart_rows(
            "passengers", output["passengers"], ["passenger_count"], "share_pct"
        ),
        _to_chart_rows(
            "mean_fare", output["passengers"], ["passenger_count"], "mean_fare"
        ),
        _to_chart_rows(
            "histogram", output["histogram"], ["column_name", "bin"], "density"
        ),
        _to_chart_rows(
            "correlation",
            correlations.filter("trips > 0"),
            ["column_a", "column_b"],
            "correlation",
        ),
        _to_chart_rows("trend", trend_terms.filter("trips > 0"), ["term"], "value"),
    ]
    output.save("summary", reduce(DataFrame.union, charts))
    return output


def _with_zone_centroids(cells: DataFrame, centroids: DataFrame) -> DataFrame:
    """Join zone centroids to pickup cells. A zone without pickups gets one row with a null cell."""
    centroid_coords = centroids.selectExpr(
        "zone_id", "latitude centre_latitude", "longitude centre_longitude"
    )
    empty_zones = centroid_coords.join(
        cells.select("zone_id").distinct(), "zone_id", "left_anti"
    )
    joined_df = cells.join(centroid_coords, "zone_id")
    return joined_df.unionByName(
        empty_zones.withColumn("trips", F.lit(0)), allowMissingColumns=True
    )


def _to_chart_rows(
    name: str, df: DataFrame, item_cols: list[str], measure_col: str | None = None
) -> DataFrame:
    value: Column = F.col(measure_col) if measure_col else F.lit(None)
    return df.select(
        F.lit(name).alias("chart"),
        F.concat_ws(",", *item_cols).alias("item"),
        "trips",
        value.cast("double").alias("measure"),
    )
