from math import nan

import numpy as np
import pytest

from meterline.execution import create_local_df
from meterline.models import kmeans
from meterline.operators.zones import MAX_ZONES, Zones
from meterline.plans import zones as queries
from meterline.plans.inputs_sql import DURATION_TRIPS
from tests.support import (
    assert_rows_equal,
    find_nearest_centres,
    get_coordinates,
    sql_to_pandas,
)


def create_dropoffs_df(spark, points):
    return create_local_df(
        spark, points, "dropoff_latitude double, dropoff_longitude double"
    )


def run_kmeans_iteration(points, centres):
    labels = find_nearest_centres(points, centres)
    return np.array(
        [
            points[labels == i].mean(0) if i in labels else centre
            for i, centre in enumerate(centres)
        ]
    )


def cost(points, centres) -> float:
    return ((points - centres[find_nearest_centres(points, centres)]) ** 2).sum()


def assert_near_optimal_clustering(points, centres, k):
    """Assert the centres are distinct, converged, and close in cost to the best farthest-first restart."""
    centres = np.array(centres)
    assert centres.tolist() == np.unique(centres, axis=0).tolist() and len(centres) == k
    assert cost(points, run_kmeans_iteration(points, centres)) >= 0.98 * cost(
        points, centres
    )
    for start_index in range(5):
        reference_centres = points[[start_index]]
        while len(reference_centres) < k:
            sq_distances = (
                (
                    points
                    - reference_centres[find_nearest_centres(points, reference_centres)]
                )
                ** 2
            ).sum(1)
            reference_centres = np.vstack(
                [reference_centres, points[sq_distances.argmax()]]
            )
        for _ in range(30):
            reference_centres = run_kmeans_iteration(points, reference_centres)
        assert cost(points, centres) <= 1.25 * cost(points, reference_centres)


@pytest.fixture(scope="module")
def trips(odd_data):
    return sql_to_pandas(f"FROM {DURATION_TRIPS} ORDER BY trip_id", odd_data)


def test_nearest_zone_breaks_ties_by_lowest_id_and_requires_coordinates(spark):
    zones = Zones((4, 9), ((0.0, 2.0), (0.0, 0.0)))
    dropoffs_df = create_dropoffs_df(
        spark, [(0, 1), (0, 0.9), (90, 180), (None, 1), (1, nan)]
    )
    zone_ids = [row.zone_id for row in zones.tag(dropoffs_df, "dropoff").collect()]
    assert zone_ids == [4, 9, 4, None, None]
    assert (
        Zones((), ()).tag(dropoffs_df, "dropoff").where("zone_id IS NOT NULL").isEmpty()
    )


def test_from_table_accepts_max_zones_and_rejects_more(spark):
    zones_df = spark.range(MAX_ZONES + 1).selectExpr(
        "id AS zone_id", "id AS latitude", "0 longitude"
    )
    zones = Zones.from_table(zones_df.where("zone_id > 0"))
    assert (
        zones.tag(create_dropoffs_df(spark, [(76.8, 3)]), "dropoff").first().zone_id
        == 77
    )
    with pytest.raises(ValueError, match="zones"):
        Zones.from_table(zones_df)


def test_fitted_zones_are_near_optimal_and_deterministic(spark, odd_data, trips):
    points = get_coordinates(trips, "dropoff")
    fitted = queries.fit_zones(spark, odd_data).toPandas()
    centres = fitted[["latitude", "longitude"]].to_numpy()
    assert_near_optimal_clustering(points, centres, 15)
    assert list(fitted.zone_id) == list(range(15))
    assert list(fitted.trips) == list(
        np.bincount(find_nearest_centres(points, centres))
    )
    assert fitted.cost.sum() == pytest.approx(cost(points, centres))
    assert_rows_equal(
        queries.fit_zones(spark, odd_data), fitted.itertuples(index=False), tolerance=0
    )


def test_zone_count_sweep_is_near_optimal_for_each_k(spark, odd_data, trips):
    points = get_coordinates(trips, "dropoff")
    fits = queries.zone_count_sweep(spark, odd_data).collect()
    assert [fit.k for fit in fits] == [5, 10, 15, 20, 25]
    for k, trip_count, centres, total_cost in fits:
        assert_near_optimal_clustering(points, centres, k)
        assert (trip_count, total_cost) == (
            len(points),
            pytest.approx(cost(points, np.array(centres))),
        )


def test_pickup_and_dropoff_clusters_use_the_same_model(spark, odd_data, trips):
    centres = (
        queries.fit_zones(spark, odd_data)
        .toPandas()[["latitude", "longitude"]]
        .to_numpy()
    )
    tagged = queries.zone_trips(spark, odd_data).orderBy("trip_id").toPandas()
    for endpoint in ("pickup", "dropoff"):
        expected = find_nearest_centres(get_coordinates(trips, endpoint), centres)
        assert list(tagged[f"{endpoint}_cluster"]) == list(expected)
        np.testing.assert_array_equal(
            list(tagged[f"{endpoint}_centre"]), centres[expected]
        )


def test_refine_zones_matches_reference_kmeans(spark, odd_data, trips):
    anchors = sql_to_pandas("FROM zone_anchors ORDER BY zone_id", odd_data)
    points = get_coordinates(trips, "dropoff")
    centres = anchors[["latitude", "longitude"]].to_numpy()
    for iterations in range(1, 21):
        previous_centres = centres
        centres = run_kmeans_iteration(points, centres)
        if np.linalg.norm(centres - previous_centres, axis=1).max() <= 1e-4:
            break
    counts = np.bincount(find_nearest_centres(points, centres), minlength=len(centres))
    expected = zip(anchors.zone_id, *centres.T, counts, [iterations] * len(centres))
    assert_rows_equal(queries.refine_zones(spark, odd_data), expected, 1e-12)


@pytest.mark.parametrize("distinct", [0, 1, 3, 4, 9])
def test_near_duplicate_points_get_separate_zones(spark, distinct):
    points = [(40.75 + i * 1e-7, -73.98) for i in range(distinct)] * 5
    fitted = kmeans.fit_zones(create_dropoffs_df(spark, points), k=4)
    assert (len(fitted.zones.ids), fitted.trips.sum()) == (
        min(distinct, 4),
        5 * distinct,
    )


def test_fit_zones_handles_wide_coordinate_range(spark):
    points = np.random.default_rng(6).uniform(-90, 90, (40_000, 2))
    fitted = kmeans.fit_zones(create_dropoffs_df(spark, points), k=4)
    np.testing.assert_allclose(np.abs(fitted.zones.centres), 45, atol=4)


def test_refine_zones_keeps_initial_centres_without_trips(spark, no_trips):
    expected = sql_to_pandas(
        "SELECT zone_id, latitude, longitude, 0, 1 FROM zone_anchors", no_trips
    )
    assert_rows_equal(
        queries.refine_zones(spark, no_trips), expected.itertuples(index=False)
    )


def test_fit_zones_is_near_optimal_and_deterministic_with_outliers(spark):
    rng = np.random.default_rng(7)
    dense_points = rng.normal([40.75, -73.98], 0.5, (2000, 2)).repeat(40, axis=0)
    points = np.vstack(
        [dense_points, rng.uniform([39.5, -75.2], [42, -72.7], (40_000, 2)), [[0, 0]]]
    )
    dropoffs_df = spark.createDataFrame(points).toDF(
        "dropoff_latitude", "dropoff_longitude"
    )
    first, second = (kmeans.fit_zones(dropoffs_df).zones.centres for _ in range(2))
    assert_near_optimal_clustering(points, first, 15)
    assert first == second


def test_infinite_dropoff_coordinates_are_excluded_and_logged(spark, caplog):
    points = [(np.inf, 1.0), (1.0, -np.inf), (1.0, -np.inf), (1.0, 1.0), (3e38, 2.0)]
    assert kmeans.fit_zones(create_dropoffs_df(spark, points)).zones.centres == (
        (1, 1),
        (3e38, 2),
    )
    assert "Left out 3 rows" in caplog.text
