"""Compare query results with reference implementations in pandas."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from meterline.plans import (
    duration_models,
    fare_models,
    preparation,
    profiles,
    samples,
    zones,
)
from tests import plain
from tests.plain import FARE_FEATURES, compute_metrics, fit_predict_ridge
from tests.support import assert_rows_equal, find_nearest_centres, get_coordinates

FARE, MINUTES = "fare_amount", "duration_in_mins"
PRE_TRIP_FEATURES = [
    "passenger_count",
    "pickup_cluster",
    "dropoff_cluster",
    "pickup_hr",
]
CHARGE_COLUMNS = [
    FARE,
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
]
FEATURES_WITHOUT_SPEED = [
    *PRE_TRIP_FEATURES,
    *CHARGE_COLUMNS,
    "trip_distance",
    "ratecodeid",
    "payment_type",
]


@pytest.fixture(scope="module")
def anchors(sample_tables):
    return pd.read_parquet(f"{sample_tables}/zone_anchors.parquet").sort_values(
        "zone_id"
    )


@pytest.fixture(scope="module")
def raw(sample_tables, anchors):
    trips = plain.load(sample_tables, "yellow_trips")
    centres = anchors[["latitude", "longitude"]].to_numpy()
    for endpoint in ("pickup", "dropoff"):
        points = get_coordinates(plain.narrowed(trips, plain.COORDINATES), endpoint)
        trips[f"{endpoint}_cluster"] = anchors.zone_id.to_numpy()[
            find_nearest_centres(points, centres)
        ]
    return trips


@pytest.fixture
def check(spark, sample_tables):
    return lambda query, expected: assert_rows_equal(
        query(spark, sample_tables), expected, 1e-6
    )


def with_linear_fare_predictions(train, test):
    return test.assign(prediction=fit_predict_ridge(train, test, FARE, FARE_FEATURES))


def test_null_and_nan_counts(spark, sample_tables, raw):
    rows = profiles.null_counts(spark, sample_tables).collect()
    source_df = pd.read_parquet(
        f"{sample_tables}/yellow_trips.parquet", dtype_backend="pyarrow"
    )
    null_counts = source_df.drop(columns="trip_id").isna().sum()
    assert set(rows) == {
        (c, len(raw), n, raw[c].isna().sum() - n) for c, n in null_counts.items()
    }


def test_summary_statistics_and_passenger_count_shares(check, raw):
    trips = plain.clean(raw, "fare")
    numeric_df = trips[raw.columns[1:20]].select_dtypes("number")
    flags = trips.store_and_fwd_flag
    rows = [
        (c, len(x), x.mean(), x.std(), x.min(), x.max(), None, None)
        for c, x in numeric_df.items()
    ]
    rows = [(*row[:4], float(row[4]), float(row[5]), *row[6:]) for row in rows]
    flag_summary = (flags.name, len(flags), *[None] * 4, flags.min(), flags.max())
    check(profiles.describe_clean_trips, [*rows, flag_summary])
    counts = trips.passenger_count.value_counts().items()
    check(
        profiles.passenger_count_shares,
        [(p, n, round(100 * n / len(trips), 1)) for p, n in counts],
    )


def test_correlations(check, raw):
    matrix = plain.clean(raw, "fare")[[FARE, *FARE_FEATURES]].corr()
    check(
        profiles.fare_correlation_matrix,
        [(*pair, r) for pair, r in matrix.stack().items()],
    )
    columns = [FARE, "tip_amount", "total_amount", "trip_distance", MINUTES]
    pairs = product(columns, columns)
    expected = [
        (a, b, len(raw[[a, b]].dropna()), raw[a].corr(raw[b])) for a, b in pairs
    ]
    check(profiles.raw_charge_correlations, expected)


def test_passenger_premium(check, raw):
    trips = plain.clean(raw, "fare")
    fitted_fares = np.polyval(
        np.polyfit(trips.trip_distance, trips[FARE], 1), trips.trip_distance
    )
    expected = []
    for count, group in trips.assign(extra_paid=trips[FARE] - fitted_fares).groupby(
        "passenger_count"
    ):
        means = group[["trip_distance", FARE, "extra_paid"]].mean()
        margin = 1.959964 * group.extra_paid.sem()
        expected.append(
            (count, len(group), *means, *(means.extra_paid + [-margin, margin]))
        )
    check(profiles.passenger_fare_premium, expected)


def test_target_leakage_check_and_penalty_search(check, raw):
    trips = plain.clean(raw, "duration")
    is_train = plain.compute_split_hashes(trips) < "33333334"
    all_features = [*FEATURES_WITHOUT_SPEED, "speed_mph"]
    expected = []
    for name, features in {
        "all": all_features,
        "no_speed": FEATURES_WITHOUT_SPEED,
        "before_trip": PRE_TRIP_FEATURES,
    }.items():
        predicted = fit_predict_ridge(
            trips[is_train], trips[~is_train], MINUTES, features, 0.01
        )
        metric_names = ("trips", "mse", "rmse", "mae", "bias", "r2")
        expected.append(
            (
                name,
                *compute_metrics(predicted, trips[~is_train][MINUTES], *metric_names),
            )
        )
    check(duration_models.duration_leak_check, expected)

    folds = plain.compute_split_hashes(trips).map(
        lambda digest: int(digest[:8], 16) % 5
    )
    scores = []
    for penalty in (0.001, 0.01, 0.1, 1.0, 10.0):
        predicted = pd.concat(
            fit_predict_ridge(
                trips[folds != fold],
                trips[folds == fold],
                MINUTES,
                all_features,
                penalty,
            )
            for fold in range(5)
        )
        scores.append(
            (
                penalty,
                *compute_metrics(predicted, trips[MINUTES], "trips", "rmse", "mae"),
            )
        )
    best = min(scores, key=lambda row: row[2])
    check(
        duration_models.duration_penalty_search, [(*row, row == best) for row in scores]
    )


def test_daily_backtest(check, raw):
    trips, expected = plain.clean(raw, "fare"), []
    for day, day_trips in trips.groupby("pickup_date"):
        if len(prior_trips := trips[trips.pickup_date < day]) >= 100:
            predicted = with_linear_fare_predictions(prior_trips, day_trips).prediction
            metrics = compute_metrics(
                predicted, day_trips[FARE], "trips", "rmse", "mae", "bias"
            )
            expected.append((day, len(prior_trips), *metrics))
    check(fare_models.fare_daily_backtest, expected)


def test_segment_errors_largest_errors_and_green_cab_scoring(check, raw, sample_tables):
    def compute_group_metrics(df, column):
        for value, group in df.groupby(column, dropna=False):
            metrics = compute_metrics(
                group.prediction, group[FARE], "trips", "rmse", "mae", "bias", "r2"
            )
            yield None if pd.isna(value) else int(value), *metrics

    trips = plain.clean(raw, "fare")
    test_df = with_linear_fare_predictions(
        *plain.train_test_split(trips.assign(pickup_zone=trips.pickup_cluster))
    )
    dimensions = ("pickup_zone", "pickup_hr", "ratecodeid")
    check(
        fare_models.fare_errors_by_segment,
        [(d, *row) for d in dimensions for row in compute_group_metrics(test_df, d)],
    )

    scored_df = with_linear_fare_predictions(trips, trips).eval(
        "residual = fare_amount - prediction"
    )
    top_errors = scored_df.assign(size=-scored_df.residual.abs()).sort_values(
        ["size", "trip_id"]
    )[:100]
    rows = zip(
        top_errors.trip_id,
        range(1, 101),
        top_errors[FARE],
        top_errors.prediction,
        top_errors.residual,
    )
    check(fare_models.largest_fare_errors, rows)

    green_trips = plain.clean(plain.load(sample_tables, "green_trips"), "fare")
    check(
        fare_models.green_fare_scoring,
        compute_group_metrics(
            with_linear_fare_predictions(trips, green_trips), "trip_type"
        ),
    )


def test_hourly_summary_by_fleet(check, raw, sample_tables):
    fleets = {"yellow": raw, "green": plain.load(sample_tables, "green_trips")}
    expected = [
        (fleet, hour, len(group), *group[[FARE, "trip_distance", MINUTES]].mean())
        for fleet, trips in fleets.items()
        for hour, group in plain.clean(trips, "duration").groupby("pickup_hr")
    ]
    check(preparation.combine_yellow_and_green, expected)


def test_zone_footprints_and_pickup_map(check, raw, anchors):
    zone_names = dict(zip(anchors.zone_id, anchors.zone_name))
    expected = []
    for zone, trips in plain.clean(raw, "duration").groupby("pickup_cluster"):
        lat, lon = get_coordinates(trips, "pickup").T
        extent = lat.min(), lat.max(), lon.min(), lon.max()
        expected.append(
            (zone, zone_names[zone], len(trips), lat.mean(), lon.mean(), *extent)
        )
    check(zones.zone_footprints, expected)

    pickups = plain.narrowed(raw, plain.COORDINATES).query("pickup_latitude != 0")
    cells = np.floor(pickups[["pickup_latitude", "pickup_longitude"]] * 500)
    counts = cells.assign(zone=pickups.pickup_cluster).value_counts()
    check(zones.zone_pickup_map, [(*cell, trips) for cell, trips in counts.items()])


@pytest.mark.parametrize(
    ("query", "flow", "chosen", "share", "spread"),
    [
        (samples.sample_trips, "duration", "true", 0.1, 1.5),
        (samples.weighted_split, "duration", "split = 'train'", 0.2, 2),
        (samples.holdout_split, "fare", "split = 'test'", 0.2, 2),
        (samples.holdout_split, "fare", "boosting_split = 'test'", 0.1, 2),
    ],
)
def test_samples_and_splits_are_unbiased_across_groups(
    spark, sample_tables, raw, query, flow, chosen, share, spread
):
    trips = plain.clean(raw, flow).assign(whole=0)
    ids = query(spark, sample_tables).where(chosen).toPandas().trip_id
    for column in ("whole", "pickup_date", "pickup_hr", "passenger_count"):
        for _, is_selected in trips.trip_id.isin(ids).groupby(trips[column]):
            size = len(is_selected)
            assert size < 100 or abs(
                is_selected.sum() - share * size
            ) <= spread * np.sqrt(size)


def test_sampled_profile_approximates_exact_profile(spark, sample_tables, raw):
    trips = plain.clean(raw, "duration")
    for row in samples.sampled_hourly_profile(spark, sample_tables).collect():
        minutes = trips[MINUTES][trips.pickup_hr == row.pickup_hr]
        assert (
            abs(row.estimated_trips - len(minutes)) <= 15 * np.sqrt(len(minutes)) + 30
        )
        if row.sampled:
            tail_fractions = (minutes < row.median_minutes).mean(), (
                minutes > row.median_minutes
            ).mean()
            assert max(tail_fractions) <= 0.5 + 2.5 / np.sqrt(row.sampled)


def test_feature_importance(spark, sample_tables, one_trip, raw):
    train, test = plain.train_test_split(plain.clean(raw, "fare"))

    def compute_rmse(features):
        return compute_metrics(
            fit_predict_ridge(train, test, FARE, features), test[FARE], "rmse"
        )[0]

    result = fare_models.fare_feature_importance(spark, sample_tables)
    expected = [
        (x, compute_rmse(FARE_FEATURES), compute_rmse(set(FARE_FEATURES) - {x}))
        for x in FARE_FEATURES
    ]
    assert_rows_equal(result.drop("forest_share"), expected)
    importances = dict(result.select("feature", "forest_share").collect())
    assert (
        sum(importances.values()) == pytest.approx(1)
        and importances["trip_distance"] > 0.8
    )
    assert fare_models.fare_feature_importance(spark, one_trip).isEmpty()


def test_saved_models_beat_mean_baseline_on_later_metered_trips(
    spark, sample_tables, raw
):
    quotes = fare_models.stored_quote_job(spark, sample_tables).toPandas()
    feed = plain.load(sample_tables, "meter_feed").drop_duplicates("message_id")
    request_ids = pd.read_parquet(f"{sample_tables}/ride_requests.parquet").request_id
    assert quotes.source.value_counts().to_dict() == {
        "meter": len(feed),
        "request": request_ids.nunique(),
    }
    assert ((quotes.fare > 0) == quotes.quotable).all()
    meter_quotes = quotes[quotes.source == "meter"].set_index("ride_id")
    later_trips = plain.clean(feed, "duration").join(meter_quotes, "message_id")
    historical_trips = plain.clean(raw, "duration")
    for quote_col, label_col, max_mae_ratio in (
        ("fare", FARE, 0.5),
        ("minutes", MINUTES, 0.75),
    ):
        baseline_mae = (
            (later_trips[label_col] - historical_trips[label_col].mean()).abs().mean()
        )
        assert (
            later_trips[quote_col] - later_trips[label_col]
        ).abs().mean() < max_mae_ratio * baseline_mae
