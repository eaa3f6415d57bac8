import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.operators.bootstrap import bootstrap_mean_interval
from meterline.operators.distributions import density_curves, histograms, scatter_grid
from meterline.plans.charts import duration_density_curve, feature_density_curves
from meterline.plans.inputs_sql import DURATION_TRIPS, FARE_TRIPS
from meterline.plans.profiles import weekday_duration_bootstrap
from meterline.schema import MINUTES, PROFILED_FEATURES
from tests.support import assert_rows_equal, sql_to_pandas


def column(spark, values):
    return create_local_df(spark, zip(values), "v double")


def assert_matches_kde(curve, values):
    values = np.asarray(values, float)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    density = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    assert list(curve.point_no) == list(range(200))
    np.testing.assert_allclose(curve.x, x, rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(curve.density, density, atol=0.001 * density.max())


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    histogram_df = histograms(column(spark, [*range(1, 11), None, np.nan]), ["v"])
    assert_rows_equal(
        histogram_df,
        [("v", 0, 1, 4, 3, 0.1), ("v", 1, 4, 7, 3, 0.1), ("v", 2, 7, 10, 4, 4 / 30)],
    )


def test_histogram_with_zero_iqr_includes_empty_bins(spark):
    bins = histograms(column(spark, [0] * 16 + [8]), ["v"]).collect()
    assert [row.trips for row in bins] == [16, 0, 0, 1]


def test_constant_column_has_one_bin_one_grid_cell_and_no_density_curve(spark):
    constant_df = column(spark, [0.1] * 7).repartition(3)
    assert_rows_equal(histograms(constant_df, ["v"]), [("v", 0, 0.1, 0.1, 7, None)])
    assert_rows_equal(scatter_grid(constant_df, "v", "v"), [(0, 0, 0.1, 0.1, 7)])
    assert density_curves(constant_df, ["v"]).isEmpty()


@pytest.mark.parametrize("exact", [True, False])
def test_density_matches_kde_with_extreme_outlier(spark, exact):
    values = np.append(np.random.default_rng(2).normal(40.75, 0.03, 20_000), 0.0)
    curve_df = density_curves(column(spark, values), ["v"], exact=exact)
    assert_matches_kde(curve_df.toPandas(), values)


def test_duration_density_matches_kde(spark, odd_data):
    minutes = sql_to_pandas(f"FROM {DURATION_TRIPS}", odd_data)[MINUTES]
    assert_matches_kde(duration_density_curve(spark, odd_data).toPandas(), minutes)


def test_feature_densities_match_kde(spark, odd_data):
    trips = sql_to_pandas(f"FROM {FARE_TRIPS}", odd_data)
    curves = feature_density_curves(spark, odd_data).toPandas()
    for name in PROFILED_FEATURES:
        assert_matches_kde(curves[curves.column_name == name], trips[name])


def assert_matches_bootstrap_bounds(interval, resample_means):
    lower_min, lower_max, upper_min, upper_max = np.quantile(
        resample_means, [0.005, 0.06, 0.94, 0.995]
    )
    assert lower_min - 1e-9 <= interval.ci_low <= lower_max + 1e-9
    assert upper_min - 1e-9 <= interval.ci_high <= upper_max + 1e-9


def test_bootstrap_of_small_groups_matches_exhaustive_resampling(spark):
    values = [1.0, 2.0, 4.0, 50.0]
    rows = [(None, value) for value in values] + [("single", 3.0)]
    df = create_local_df(spark, rows, "key string, v double")
    intervals = {
        row.key: row for row in bootstrap_mean_interval(df, ["key"], "v").collect()
    }
    assert intervals["single"] == ("single", 1, 3.0, None, None)
    assert_matches_bootstrap_bounds(
        intervals[None], np.mean(list(itertools.product(values, repeat=4)), axis=1)
    )


def test_sharded_bootstrap_matches_reference_and_is_deterministic(spark):
    rng = np.random.default_rng(4)
    values = np.append(rng.lognormal(size=2500), [3.0] * 1200 + [900.0])
    df = column(spark, values).withColumn("key", F.lit(1))
    [interval] = bootstrap_mean_interval(df, ["key"], "v").collect()
    assert (interval.trips, interval.mean) == (
        len(values),
        pytest.approx(values.mean()),
    )
    assert_matches_bootstrap_bounds(
        interval, [rng.choice(values, len(values)).mean() for _ in range(5000)]
    )
    assert_rows_equal(
        bootstrap_mean_interval(df.repartition(5), ["key"], "v"), [interval], 1e-12
    )


def test_weekday_bootstrap_matches_reference(spark, odd_data):
    rng = np.random.default_rng(5)
    minutes_by_day = sql_to_pandas(f"FROM {DURATION_TRIPS}", odd_data).groupby(
        "pickup_day"
    )[MINUTES]
    intervals = weekday_duration_bootstrap(spark, odd_data).collect()
    assert {
        row.pickup_day: row.trips for row in intervals
    } == minutes_by_day.size().to_dict()
    for interval in intervals:
        if interval.trips > 1:
            minutes = minutes_by_day.get_group(interval.pickup_day)
            assert_matches_bootstrap_bounds(
                interval, rng.choice(minutes, (20_000, len(minutes))).mean(1)
            )
