from datetime import datetime

from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.functions.clock import truncate_to_hour
from meterline.operators.features import (
    normalize_time,
    cast_to_model_types,
    with_duration_seconds,
    with_time_features,
)
from tests.support import create_table_df, make_trip


def compute_trip_features(spark, **overrides):
    raw_df = create_table_df(spark, "yellow_trips", [make_trip(**overrides)])
    return with_duration_seconds(with_time_features(raw_df)).first()


def test_default_trip_features(spark):
    assert compute_trip_features(spark)[-6:] == (8, 15.0, 12.0, 2, "Monday", 900)


def test_null_pickup_time_gives_null_features(spark):
    assert compute_trip_features(spark, tpep_pickup_datetime=None)[-6:] == (None,) * 6


def test_zero_duration_gives_null_speed(spark):
    assert (
        compute_trip_features(
            spark, tpep_dropoff_datetime=datetime(2016, 2, 1, 8)
        ).speed_mph
        is None
    )


def test_duration_is_signed_and_does_not_wrap_at_24_hours(spark):
    assert (
        compute_trip_features(
            spark, tpep_dropoff_datetime=datetime(2016, 2, 3, 8)
        ).trip_duration
        == 172_800
    )
    assert (
        compute_trip_features(
            spark, tpep_dropoff_datetime=datetime(2016, 2, 1, 7)
        ).trip_duration
        == -3600
    )


def test_timestamps_are_truncated_to_seconds_before_subtracting(spark):
    row = compute_trip_features(
        spark,
        tpep_pickup_datetime=datetime(2016, 2, 1, 8, 0, 0, 900_000),
        tpep_dropoff_datetime=datetime(2016, 2, 1, 8, 0, 1, 100_000),
    )
    assert row.trip_duration == 1


def test_daylight_saving_in_session_timezone_has_no_effect(spark):
    row = compute_trip_features(
        spark,
        tpep_pickup_datetime=datetime(2016, 3, 13, 1, 50),
        tpep_dropoff_datetime=datetime(2016, 3, 13, 3, 10),
    )
    assert row.duration_in_mins == 80

    dst_gap_df = create_local_df(
        spark, [[datetime(2016, 3, 13, 2, 30, 5, 7)]], "time timestamp_ntz"
    )
    assert normalize_time(dst_gap_df, "time").first().time == "2016-03-13 02:30:05"
    assert dst_gap_df.select(truncate_to_hour(F.col("time"))).first()[0] == datetime(
        2016, 3, 13, 2
    )


def test_timestamp_strings_are_parsed_or_set_to_null(spark):
    raw_df = create_local_df(
        spark, [["13/03/2016 02:30"], ["soon"], [None]], "time string"
    )
    normalized_df = normalize_time(raw_df, "time", "dd/MM/yyyy HH:mm")
    assert [row.time for row in normalized_df.collect()] == [
        "2016-03-13 02:30:00",
        None,
        None,
    ]


def test_cast_to_model_types_downcasts_distance_and_nulls_non_numeric_strings(spark):
    trips = [
        make_trip(trip_distance=1.1, store_and_fwd_flag=flag)
        for flag in ("N", " 1 ", "", "1d")
    ]
    rows = cast_to_model_types(create_table_df(spark, "yellow_trips", trips)).collect()
    assert rows[0].trip_distance == 1.100000023841858
    assert [row.store_and_fwd_flag for row in rows] == [None, 1.0, None, None]
