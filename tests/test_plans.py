"""Check the physical plans of row-wise queries for performance regressions."""

import re

import pytest

from meterline.plans import (
    duration_models,
    fare_models,
    files,
    preparation,
    samples,
    zones,
)
from tests.support import get_physical_plan, settings

ROW_WISE_QUERIES = [
    files.read_month_files,
    preparation.cast_trip_columns,
    preparation.trip_time_features,
    preparation.clean_duration_trips,
    preparation.clean_fare_trips,
    samples.sample_trips,
    samples.weighted_split,
    samples.holdout_split,
    zones.assign_zones,
    zones.zone_trips,
    duration_models.duration_training_frame,
    duration_models.scale_duration_features,
    fare_models.standardize_fare_features,
    fare_models.fare_least_squares_predictions,
]

# The JVM does not JIT-compile larger methods; it interprets them, which is many times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.mark.parametrize("query", ROW_WISE_QUERIES, ids=lambda query: query.__name__)
def test_single_codegen_stage_without_shuffle_or_python_udf(
    spark, sample_tables, query
):
    result = query(spark, sample_tables)
    assert not re.search("Exchange|Python|Arrow|Join", get_physical_plan(result))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        [method_size] = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(result, "codegen")
        )
    assert int(method_size) <= JIT_METHOD_SIZE_LIMIT


def test_unused_columns_are_pruned(spark, sample_tables):
    plan = get_physical_plan(zones.zone_pickup_map(spark, sample_tables), "formatted")
    assert "ReadSchema: struct<pickup_longitude:double,pickup_latitude:double>" in plan


@pytest.mark.parametrize(
    "query, pushed",
    [
        (preparation.clean_duration_trips, "LessThan(total_amount,500.0)"),
        (preparation.clean_duration_trips, "GreaterThan(passenger_count,0)"),
        (
            preparation.clean_duration_trips,
            "GreaterThanOrEqual(pickup_latitude,40.52999",
        ),
        (preparation.clean_fare_trips, "LessThanOrEqual(trip_distance,31.00000"),
        (preparation.clean_fare_trips, "LessThanOrEqual(total_amount,500.0000"),
        (files.read_month_files, "In(file_path"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_tables, query, pushed):
    plan = get_physical_plan(query(spark, sample_tables), "formatted")
    assert pushed in re.search("PushedFilters: .*", plan).group()
