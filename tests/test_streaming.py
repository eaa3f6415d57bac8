"""Test that streaming results match batch results regardless of micro-batching and restarts."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meterline.functions.clock import truncate_to_hour
from meterline.models.linear import fit_linear
from meterline.operators.cleaning import DURATION_CLEANING, FARE_CLEANING
from meterline.operators.evaluation import regression_metrics
from meterline.operators.zones import Zones
from meterline.plans.inputs import (
    load_anchor_zones,
    load_duration_trips,
    load_fare_trips,
    raw_trips,
)
from meterline.schema import FARE, FARE_FEATURES, PICKUP_TIME
from meterline.sources.tables import read_table, stream_table
from meterline.streaming import cleaning, demand, fare_model, passenger_fares, quotes
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    create_table_df,
    make_message,
    fail_before_batch_write,
    make_trip,
    write_parquet,
)


@pytest.fixture
def feed(spark, tmp_path) -> Callable[..., str]:
    """Provide a function that restarts a job for each batch and returns its output directory.

    If ``stop_at`` is set, the second batch fails before writing to that table and is then retried.
    """

    def run_batches(
        table: str, start_job: Callable, batches=None, stop_at: str | None = None
    ) -> str:
        def run_job() -> None:
            queries = start_job(
                stream_table(spark, f"{tmp_path}/inbox", table), f"{tmp_path}/job"
            )
            for query in queries if isinstance(queries, list) else [queries]:
                query.awaitTermination()

        for batch_index, rows in enumerate(
            batches
            or [generate_edge_case_tables()[table][offset::3] for offset in range(3)]
        ):
            write_parquet(tmp_path / "inbox" / f"{batch_index}.parquet", table, rows)
            if stop_at and batch_index == 1:
                with fail_before_batch_write(stop_at), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    run_job()
            run_job()
        return f"{tmp_path}/job"

    return run_batches


def test_each_trip_is_written_to_either_clean_or_rejected_table(spark, odd_data, feed):
    output_dir = feed("yellow_trips", cleaning.start_cleaning)
    raw_df = raw_trips(spark, odd_data)
    clean_df = DURATION_CLEANING.clean(raw_df)
    rejected_df = DURATION_CLEANING.rejected(raw_df)
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/clean_trips"), clean_df.collect()
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/rejected_trips"), rejected_df.collect()
    )
    totals = (
        cleaning.read_daily_counts(spark, output_dir)
        .groupBy()
        .sum("clean_rows", "rejected_rows")
    )
    assert_rows_equal(totals, [(clean_df.count(), rejected_df.count())])


def test_late_trips_update_hourly_aggregates(spark, odd_data, feed):
    zones = load_anchor_zones(spark, odd_data)
    start_job = partial(demand.start_zone_demand, zones=zones)
    output_dir = feed("yellow_trips", start_job, stop_at="zone_demand")
    pickups = zones.tag(load_duration_trips(spark, odd_data), "pickup")
    hourly_groups = pickups.groupBy(truncate_to_hour(F.col(PICKUP_TIME)), "zone_id")
    expected = hourly_groups.agg(F.count("*"), F.sum(FARE))
    assert_rows_equal(demand.read_zone_demand(spark, output_dir), expected.collect())


def test_updates_regroup_or_retract_trips_in_aggregates(spark, feed):
    noon = datetime(2016, 3, 1, 12)
    evening = datetime(2016, 3, 1, 18)
    passenger_update = make_message(4, 1, evening, passenger_count=2, fare_amount=20.0)
    batches = [
        [
            make_message(1, 1, noon, fare_amount=1e300),
            make_message(2, 2, noon),
            make_message(3, 3, evening),
        ],
        [
            passenger_update,
            passenger_update,
            make_message(5, 2, noon, tip_amount=None),
            make_message(6, None, noon),
        ],
        [
            passenger_update,
            make_message(7, 3, None, passenger_count=5),
            make_message(8, 4, None, fare_amount=0.1),
        ],
    ]
    output_dir = feed(
        "meter_feed", passenger_fares.start_passenger_fares, batches, stop_at="tally"
    )
    fares = passenger_fares.read_passenger_fares(spark, output_dir)
    assert_rows_equal(fares, [(1, 2, 6.3, 2), (2, 1, 20, 2)])


def test_each_request_is_quoted_once(spark, feed):
    north = {"dropoff_latitude": 40.9}
    south = {"dropoff_latitude": 40.7}
    historical_trips = [
        make_trip(**north, fare_amount=10.0),
        make_trip(**north, fare_amount=20.0),
        make_trip(**south),
    ]
    history = quotes.ZoneHistory.of(
        DURATION_CLEANING.clean(
            create_table_df(spark, "yellow_trips", historical_trips)
        ),
        Zones((1, 2), ((40.7, -74.0), (40.9, -74.0))),
    )
    duplicate_request = make_trip(request_id=1, **north)
    batches = [
        [duplicate_request] * 50,
        [duplicate_request, make_trip(request_id=2, pickup_latitude=41.0, **north)],
        [duplicate_request, make_trip(request_id=3, dropoff_latitude=None)],
    ]
    output_dir = feed(
        "ride_requests", partial(quotes.start_quoting, history=history), batches
    )
    assert_rows_equal(
        quotes.read_quotes(spark, output_dir),
        [
            (1, 1, 2, 2, 15, 15),
            (2, 2, 2, 0, 42.5 / 3, 15),
            (3, 1, None, 0, 42.5 / 3, 15),
        ],
    )


def test_each_message_is_scored_once(spark, odd_data, feed):
    model = fit_linear(load_fare_trips(spark, odd_data), FARE, FARE_FEATURES)
    start_job = partial(fare_model.start_error_monitor, model=model)
    output_dir = feed("meter_feed", start_job, stop_at="hourly_errors")
    messages = FARE_CLEANING.clean(read_table(spark, odd_data, "meter_feed").distinct())
    scored_df = model.transform(messages).withColumn(
        "hour", truncate_to_hour(F.col("received_at"))
    )
    expected = regression_metrics(scored_df, FARE, ["hour"]).drop("mse", "r2")
    assert_rows_equal(
        fare_model.read_hourly_errors(spark, output_dir), expected.collect()
    )


def test_incrementally_refreshed_model_matches_batch_fit(spark, odd_data, feed):
    output_dir = feed("yellow_trips", fare_model.start_model_refresh, stop_at="weights")
    model = fit_linear(load_fare_trips(spark, odd_data), FARE, FARE_FEATURES)
    assert_rows_equal(
        fare_model.read_weights(spark, output_dir), model.coefficients(spark).collect()
    )
