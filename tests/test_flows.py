"""End-to-end tests for the jobs that build models and charts from raw CSV lines."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from meterline.jobs.duration import run_duration_job
from meterline.jobs.exploration import explore_durations, explore_fares
from meterline.jobs.fare import run_fare_job
from meterline.jobs.inspection import month_drift
from meterline.jobs.scoring import score_durations, score_fares
from meterline.plans import fare_models, files
from meterline.plans.files_sql import file_trips_sql
from meterline.plans.inputs import load_file_lines
from meterline.plans.inputs_sql import duration_cleaning_sql, fare_cleaning_sql
from meterline.schema import (
    DURATION_FEATURES,
    FARE,
    FARE_FEATURES,
    MINUTES,
    TRIP_FIELDS,
)
from tests.plain import compute_metrics, fit_predict_ridge
from tests.support import (
    CSV_HEADER,
    assert_rows_equal,
    make_csv_line,
    make_file_rows,
    find_nearest_centres,
    get_coordinates,
    sql_to_pandas,
    make_trip,
    write_tables,
)

MONTH_TRIPS_SQL = file_trips_sql("yellow_tripdata_2016_02*.csv")
MAIN_FILE_TRIPS_SQL = file_trips_sql("yellow_tripdata_2016_02.csv")
NEXT_MONTH_TRIPS_SQL = file_trips_sql("yellow_tripdata_2016_03*.csv")
SPLIT_HASH_SQL = (
    "md5('42:' || strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS draw"
)


def compute_regression_metrics(predicted, actual) -> list[float]:
    return compute_metrics(predicted, actual, "mse", "rmse", "mae", "r2")


def test_duration_job(spark, odd_data, tmp_path):
    output = run_duration_job(load_file_lines(spark, odd_data), str(tmp_path))
    [summary] = output["summary"].collect()

    trips = sql_to_pandas(
        f"SELECT *, {SPLIT_HASH_SQL} FROM {duration_cleaning_sql(MONTH_TRIPS_SQL)}",
        odd_data,
    )
    for endpoint in ("pickup", "dropoff"):
        trips[f"{endpoint}_cluster"] = find_nearest_centres(
            get_coordinates(trips, endpoint), np.array(summary.centres)
        )
    train = trips[trips.draw < "33333334"]
    test = trips[trips.draw >= "33333334"]
    predicted = fit_predict_ridge(train, test, MINUTES, DURATION_FEATURES, 0.01)
    raw_count = len(sql_to_pandas(f"FROM {MONTH_TRIPS_SQL}", odd_data))

    assert summary[:4] == (raw_count, len(trips), len(train), len(test))
    assert len(summary.centres) == output["zones"].count() == 15
    np.testing.assert_allclose(
        summary[5:], compute_regression_metrics(predicted, test[MINUTES]), rtol=1e-7
    )
    view_df = spark.table("yellow_taxi")
    assert (tuple(view_df.columns), view_df.count()) == (TRIP_FIELDS, raw_count)
    assert len(PipelineModel.load(output.path("models/ridge")).stages) == 3

    lines_df = load_file_lines(spark, odd_data)
    pattern = "yellow_tripdata_2016_02*.csv"
    daily_summary_df = score_durations(
        lines_df, f"{tmp_path}/scored", str(tmp_path), pattern
    )["summary"]
    trips["predicted"] = fit_predict_ridge(
        train, trips, MINUTES, DURATION_FEATURES, 0.01
    )
    expected = [
        (
            day,
            len(day_trips),
            summary.centres,
            day_trips[MINUTES].mean(),
            day_trips.predicted.mean(),
        )
        + tuple(compute_metrics(day_trips.predicted, day_trips[MINUTES], "rmse", "mae"))
        for day, day_trips in trips.groupby(trips.tpep_pickup_datetime.dt.date)
    ]
    assert_rows_equal(
        daily_summary_df.where("clean_rows > 0").drop("raw_rows"), expected
    )
    assert sum(row.raw_rows for row in daily_summary_df.collect()) == raw_count
    assert {row[4:] for row in daily_summary_df.where("clean_rows = 0").collect()} == {
        (None,) * 4
    }


def test_fare_job(spark, sample_tables, tmp_path):
    output = run_fare_job(load_file_lines(spark, sample_tables), str(tmp_path))
    summary = {row.model: row for row in output["summary"].collect()}

    trips = sql_to_pandas(
        f"SELECT *, {SPLIT_HASH_SQL} FROM {fare_cleaning_sql(MAIN_FILE_TRIPS_SQL)} ORDER BY draw",
        sample_tables,
    )
    n = len(trips)
    test_size = math.ceil(len(trips) / 5)
    boosting_test_size = math.ceil(len(trips) / 10)
    assert {model: row[1:3] for model, row in summary.items()} == {
        "least_squares": (n - test_size, test_size),
        "forest": (n - test_size, test_size),
        "boosting": (n - boosting_test_size, boosting_test_size),
        "mean": (n, n),
    }
    predicted = fit_predict_ridge(
        trips[test_size:], trips[:test_size], FARE, FARE_FEATURES, 0
    )
    np.testing.assert_allclose(
        summary["least_squares"][3:],
        compute_regression_metrics(predicted, trips[FARE][:test_size]),
    )
    assert summary["mean"][3:] == pytest.approx(
        compute_regression_metrics(trips[FARE].mean(), trips[FARE])
    )
    assert (
        max(summary["forest"].mae, summary["boosting"].mae) < 0.4 * summary["mean"].mae
    )

    rounded_df = output["least_squares_predictions"].select("rounded_fare")
    assert_rows_equal(rounded_df, zip(predicted.round(2)))
    assert output["least_squares_coefficients"].count() == 8

    clean_df = output["clean_trips"]
    for name, model in output.models.items():
        reloaded = type(model).load(output.path(f"models/{name}"))
        assert_rows_equal(
            reloaded.transform(clean_df),
            model.transform(clean_df).collect(),
            tolerance=0,
        )

    scorecard = {row[:2]: row for row in output["scorecard"].collect()}
    train = trips[test_size:]
    test_fares = trips[FARE][:test_size]
    train_metrics = compute_regression_metrics(
        fit_predict_ridge(train, train, FARE, FARE_FEATURES), train[FARE]
    )
    assert scorecard["least_squares", "train"][3:] == pytest.approx(
        [*train_metrics, None, None, None]
    )
    test_only_metrics = [
        *compute_metrics(predicted, test_fares, "bias"),
        *compute_metrics(predicted.round(2), test_fares, "mse", "rmse"),
    ]
    assert scorecard["least_squares", "test"][7:] == pytest.approx(test_only_metrics)
    assert len(scorecard) == 8 and scorecard["forest", "test"].rounded_mse is None

    scoring_output = score_fares(
        load_file_lines(spark, sample_tables), f"{tmp_path}/scored", str(tmp_path)
    )
    next_month_clean, next_month_raw = (
        sql_to_pandas(f"FROM {subquery}", sample_tables)
        for subquery in (fare_cleaning_sql(NEXT_MONTH_TRIPS_SQL), NEXT_MONTH_TRIPS_SQL)
    )
    expected = zip(
        fit_predict_ridge(train, next_month_clean, FARE, FARE_FEATURES),
        [trips[FARE].mean()] * len(next_month_clean),
    )
    assert_rows_equal(
        scoring_output["predictions"].select("least_squares_fare", "mean_fare"),
        [*expected, *[(None, None)] * (len(next_month_raw) - len(next_month_clean))],
    )
    mae_by_model = dict(scoring_output["summary"].select("model", "mae").collect())
    assert (
        max(mae_by_model["forest"], mae_by_model["boosting"])
        < 0.4 * mae_by_model["mean"]
    )


def test_job_rejects_non_empty_output_dir(spark, odd_data):
    with pytest.raises(FileExistsError, match="not empty"):
        run_duration_job(load_file_lines(spark, odd_data), odd_data)


def test_jobs_handle_empty_input(spark, no_trips):
    null_metrics = [None] * 4
    assert_rows_equal(
        files.duration_job(spark, no_trips), [(0, 0, 0, 0, [], *null_metrics)]
    )
    assert_rows_equal(
        files.fare_job(spark, no_trips).drop("model"), [(0, 0, *null_metrics)] * 4
    )


def test_duration_exploration_outputs_auxiliary_tables(spark, odd_data, tmp_path):
    output = explore_durations(load_file_lines(spark, odd_data), str(tmp_path))
    [(_, clean_count)] = output["row_counts"].collect()
    assert sum(row.trips for row in output["zone_footprints"].collect()) == clean_count
    zone_counts_df = (
        output["pickup_map"].groupBy("zone_id").sum("trips").toDF("zone_id", "trips")
    )
    assert zone_counts_df.count() == 15
    assert_rows_equal(
        zone_counts_df.where("trips > 0"),
        output["zone_footprints"].select(zone_counts_df.columns).collect(),
    )
    assert (
        output["weekday"]
        .where("ci_low < mean_minutes AND mean_minutes < ci_high")
        .count()
        == 6
    )
    assert output["density"].count() == 200
    assert sorted(
        row.file_path[0] for row in output["refused_files"].collect()
    ) == list("bcde")


def test_fare_exploration_outputs_auxiliary_tables(spark, odd_data, tmp_path):
    output = explore_fares(load_file_lines(spark, odd_data), str(tmp_path))
    [(_, clean_count)] = output["row_counts"].collect()
    assert [row.n for row in output["description"].collect()] == [clean_count] * 17
    assert output["density"].count() == 7 * 200
    assert sum(row.trips for row in output["scatter"].collect()) == clean_count


def test_month_drift_matches_ks_statistic(spark, sample_tables, no_trips):
    def load_month_trips(month):
        month_sql = file_trips_sql(f"yellow_tripdata_{month}*.csv")
        return sql_to_pandas(f"FROM {duration_cleaning_sql(month_sql)}", sample_tables)

    baseline = load_month_trips("2016_02")
    expected = []
    for month, trips in (
        (month, load_month_trips(month)) for month in ("2016_01", "2016_03")
    ):
        for column in (FARE, MINUTES, "pickup_hr", *FARE_FEATURES):
            values, baseline_values = (
                df[column].to_numpy(float) for df in (trips, baseline)
            )
            ks_distance = max(
                abs((values <= x).mean() - (baseline_values <= x).mean())
                for x in {*values, *baseline_values}
            )
            expected.append(
                (
                    month,
                    column,
                    len(values),
                    len(baseline_values),
                    values.mean(),
                    baseline_values.mean(),
                    ks_distance,
                )
            )
    assert_rows_equal(files.month_drift_report(spark, sample_tables), expected)
    assert files.month_drift_report(spark, no_trips).isEmpty()
    no_baseline_df = month_drift(load_file_lines(spark, sample_tables), "1999_01")
    assert_rows_equal(
        no_baseline_df.select("base_trips", "base_mean", "ks_distance"),
        [(0, None, None)] * 30,
    )


def test_scoring_returns_nulls_for_models_trained_on_empty_data(spark, tmp_path):
    file_rows = make_file_rows(
        {"yellow_tripdata_2016_03.csv": [CSV_HEADER, make_csv_line()]}
    )
    request = make_trip(
        request_id=1, pickup_datetime=make_trip()["tpep_pickup_datetime"]
    )
    data_dir = write_tables(
        tmp_path, trip_file_lines=file_rows, ride_requests=[request]
    )
    assert files.fare_scoring_job(spark, data_dir).first()[1:] == (
        2,
        True,
        12.5,
        *[None] * 4,
    )
    assert files.duration_scoring_job(spark, data_dir).first()[1:] == (
        1,
        1,
        [],
        15,
        *[None] * 3,
    )
    assert_rows_equal(
        fare_models.stored_quote_job(spark, data_dir),
        [("request", 1, True, None, None)],
    )
