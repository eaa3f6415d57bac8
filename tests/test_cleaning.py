import logging
from dataclasses import replace
from datetime import datetime
from math import nan

import pytest

from meterline.operators.cleaning import (
    DISTANCE_RULE,
    DURATION_CLEANING,
    FARE_CLEANING,
    LATITUDE_RULE,
    drop_incomplete,
    compute_cleaning_funnel,
    drop_missing_coordinates,
    filter_by_rules,
)
from meterline.plans.preparation import clean_duration_trips, clean_fare_trips
from tests.support import assert_rows_equal, create_table_df, numbered, make_trip

# (column, test values, passes fare cleaning, passes duration cleaning)
BOUNDARY_CASES = [
    ("pickup_latitude", [40.53, 40.88, 0.0, nan], False, False),
    ("pickup_latitude", [40.5301, 40.8799], True, True),
    ("pickup_longitude", [-74.09, -73.72], True, True),
    ("pickup_longitude", [-74.0901, -73.7199], False, False),
    ("dropoff_latitude", [0.0], True, True),
    ("trip_distance", [0.25, 30.99], True, True),
    ("trip_distance", [0.24, 31.0, 30.9999999, 1e300], False, False),
    ("passenger_count", [1, 6], True, True),
    ("passenger_count", [0, 7], False, False),
    ("total_amount", [2.51, 499.99], True, True),
    ("total_amount", [2.5, 500.0], False, False),
    ("total_amount", [499.99999], False, True),
    ("fare_amount", [-5.0], True, True),
    ("tip_amount", [None, nan], False, False),
    ("store_and_fwd_flag", [None], False, False),
    ("store_and_fwd_flag", [""], True, True),
    ("tpep_pickup_datetime", [None], False, False),
    (
        "tpep_dropoff_datetime",
        [datetime(2016, 2, 1, 8), datetime(2016, 2, 1, 7)],
        True,
        False,
    ),
    (
        "tpep_dropoff_datetime",
        [datetime(2016, 2, 1, 8, 0, 1), datetime(2016, 2, 3)],
        True,
        True,
    ),
]


def create_trips_df(spark, *trips):
    return create_table_df(spark, "yellow_trips", numbered(trips))


def ids(df) -> list[int]:
    return sorted(row.trip_id for row in df.select("trip_id").collect())


@pytest.mark.parametrize("flow, cleaning", [(0, FARE_CLEANING), (1, DURATION_CLEANING)])
def test_cleaning_accepts_or_rejects_boundary_values(spark, flow, cleaning):
    cases = [
        (name, value, valid_by_flow[flow])
        for name, values, *valid_by_flow in BOUNDARY_CASES
        for value in values
    ]
    raw_df = create_trips_df(
        spark, *(make_trip(**{name: value}) for name, value, _ in cases)
    )

    assert [cases[trip_id] for trip_id in ids(cleaning.clean(raw_df))] == [
        case for case in cases if case[2]
    ]
    assert ids(cleaning.rejected(raw_df)) == [
        trip_id for trip_id, case in enumerate(cases) if not case[2]
    ]
    assert cleaning.counts(raw_df) == (len(cases), sum(case[2] for case in cases))


def test_cleaning_is_idempotent(spark, odd_data):
    clean_df = clean_fare_trips(spark, odd_data)
    assert_rows_equal(FARE_CLEANING.clean(clean_df), clean_df.collect(), tolerance=0)


def test_rejected_trip_is_unchanged_and_lists_all_failed_rules(spark):
    invalid_trip = make_trip(pickup_latitude=40.123456789, trip_distance=nan)
    [row] = DURATION_CLEANING.rejected(
        create_trips_df(spark, make_trip(), invalid_trip)
    ).collect()
    assert row.pickup_latitude == 40.123456789
    assert row.failed_rules == ["latitude", "distance", "moving", "complete"]


def test_rules_can_be_replaced_and_added(spark):
    dropoff_rule = replace(LATITUDE_RULE, name="dropoff", column="dropoff_latitude")
    cleaning = FARE_CLEANING.with_rules(replace(DISTANCE_RULE, high=100), dropoff_rule)
    raw_df = create_trips_df(
        spark, make_trip(trip_distance=50.0), make_trip(dropoff_latitude=0.0)
    )
    assert ids(cleaning.clean(raw_df)) == [0]
    assert compute_cleaning_funnel(raw_df, cleaning).collect()[-1] == (
        "fare",
        7,
        "dropoff",
        2,
        1,
        1,
    )


def test_downcasting_in_one_flow_does_not_affect_the_next(spark):
    raw_df = create_trips_df(spark, make_trip(total_amount=499.99999))
    total_rule_df = compute_cleaning_funnel(
        raw_df, FARE_CLEANING, DURATION_CLEANING
    ).filter("rule_name = 'total'")
    assert_rows_equal(
        total_rule_df.select("flow", "failing_rows"), [("fare", 1), ("duration", 0)]
    )


def test_individual_filters_drop_invalid_rows(spark):
    raw_df = create_trips_df(
        spark,
        make_trip(),
        make_trip(pickup_latitude=0.0),
        make_trip(extra=nan),
        make_trip(vendorid=None),
    )
    assert ids(filter_by_rules(raw_df, LATITUDE_RULE)) == [0, 2, 3]
    assert ids(drop_missing_coordinates(raw_df)) == [0, 2, 3]
    assert ids(drop_incomplete(raw_df)) == [0, 1]
    assert ids(drop_incomplete(raw_df, ["extra"])) == [0, 1, 3]


@pytest.mark.parametrize("query", [clean_duration_trips, clean_fare_trips])
def test_row_counts_are_logged(spark, one_trip, caplog, query):
    with caplog.at_level(logging.INFO, "meterline"):
        query(spark, one_trip)
    assert "cleaning kept 1 of 1 trips" in caplog.text
