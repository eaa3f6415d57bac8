from datetime import datetime
from math import nan

import numpy as np

from meterline.plans.fare_models import quote_ride_requests
from meterline.plans.inputs_sql import DURATION_TRIPS
from meterline.plans.samples_sql import held_out
from meterline.schema import FARE, MINUTES, PICKUP_TIME
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_rows_equal, sql_to_pandas, make_trip, write_tables

SPLIT_TRIPS_SQL = f"SELECT *, {held_out(5)} AS split FROM {DURATION_TRIPS}"


def test_quotes_beat_mean_baseline_on_holdout_trips(spark, sample_tables):
    trips = sql_to_pandas(SPLIT_TRIPS_SQL, sample_tables).set_index("trip_id")
    train, test = (trips[trips.split == split_name] for split_name in ("train", "test"))
    quotes = (
        quote_ride_requests(spark, sample_tables).where("source = 'test'").toPandas()
    )
    quotes = quotes.set_index("ride_id")
    assert sorted(quotes.index) == sorted(test.index) and quotes.quotable.all()
    for quote_col, label_col, max_mae_ratio in (
        ("fare", FARE, 0.3),
        ("minutes", MINUTES, 0.5),
    ):
        baseline_mae = (test[label_col] - train[label_col].mean()).abs().mean()
        assert (
            quotes[quote_col] - test[label_col]
        ).abs().mean() < max_mae_ratio * baseline_mae


def test_requests_are_deduplicated_and_quotes_are_in_range_or_null(
    spark, odd_data, tmp_path
):
    holdout_trip = (
        sql_to_pandas(f"FROM ({SPLIT_TRIPS_SQL}) WHERE split = 'test'", odd_data)
        .iloc[0]
        .to_dict()
    )
    quotable = [
        holdout_trip | {"pickup_datetime": holdout_trip[PICKUP_TIME]},
        {"dropoff_latitude": 0.0, "dropoff_longitude": 0.0},
        {"dropoff_latitude": 40.75, "dropoff_longitude": -73.98},
        {"dropoff_latitude": 1e300},
    ]
    unquotable = [
        *({"passenger_count": 0}, {"passenger_count": 7}, {"pickup_datetime": None}),
        *(
            {"pickup_latitude": 40.53},
            {"dropoff_latitude": None},
            {"dropoff_longitude": nan},
        ),
    ]
    requests = [
        make_trip(request_id=request_id, pickup_datetime=datetime(2016, 3, 1, 9))
        | overrides
        for request_id, overrides in enumerate(quotable + unquotable)
    ]
    data_dir = write_tables(
        tmp_path,
        yellow_trips=generate_edge_case_tables()["yellow_trips"],
        ride_requests=requests * 2,
    )
    quotes = (
        quote_ride_requests(spark, data_dir).toPandas().set_index(["source", "ride_id"])
    )
    request_quotes = quotes.loc["request"].sort_index()
    estimates = request_quotes[["fare", "minutes"]].to_numpy()

    assert list(request_quotes.quotable) == [True] * len(quotable) + [False] * len(
        unquotable
    )
    assert (
        (estimates[request_quotes.quotable] > 0)
        & (estimates[request_quotes.quotable] < 200)
    ).all()
    assert np.isnan(estimates[~request_quotes.quotable]).all()
    assert list(request_quotes.loc[0]) == list(
        quotes.loc[("test", holdout_trip["trip_id"])]
    )


def test_quote_defaults_to_minimum_without_training_data(spark, one_trip):
    assert_rows_equal(quote_ride_requests(spark, one_trip), [("test", 0, True, 1, 1)])
