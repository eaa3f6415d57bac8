"""Fit zones by k-means clustering of dropoff positions, using Euclidean distance in degrees.

Each iteration is one aggregation over all dropoffs. To reduce the number of iterations, centres are
initialized as in k-means|| (Bahmani et al., 2012): candidates are sampled over a few passes, with
probability proportional to their squared distance from earlier candidates, and are then clustered,
weighted by the number of dropoffs nearest to them. Sampling hashes the position, so it is
deterministic regardless of partitioning.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.execution import cached, run_concurrently, create_local_df
from meterline.functions.numeric import finite_or_null
from meterline.operators.cleaning import warn_dropped_rows
from meterline.operators.zones import Zones

ZONE_COUNT = 15
MAX_ITERATIONS = 20

_POSITION_COLUMNS = ("dropoff_latitude", "dropoff_longitude")
_SAMPLES_PER_ZONE = 16
# Stop sampling once the candidates' quantization error is at most this fraction of the zones' cost.
_COARSENESS = 0.1
_NUM_INITS = 4
# A fit has converged once another iteration would reduce the cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True, eq=False)
class Clustering:
    """Zones with their dropoff counts, mean positions and sums of squared distances."""

    zones: Zones
    trips: np.ndarray
    means: np.ndarray
    costs: np.ndarray

    @property
    def moves(self) -> np.ndarray:
        """Distance from each centre to the mean of its dropoffs."""
        return np.linalg.norm(
            self.means - np.reshape(self.zones.centres, (-1, 2)), axis=1
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per zone, readable by ``Zones.from_table``."""
        zones = zip(self.zones.ids, self.zones.centres, self.trips, self.costs)
        return create_local_df(
            spark,
            [(zone_id, *centre, trips, cost) for zone_id, centre, trips, cost in zones],
            "zone_id bigint, latitude double, longitude double, trips bigint, cost double",
        )


def fit_zones(trips: DataFrame, k: int = ZONE_COUNT, seed: int = 1) -> Clustering:
    """Fit ``k`` zones to the dropoffs; fewer only if there are fewer distinct positions."""
    return fit_zone_counts(trips, [k], seed)[k]


def fit_zone_counts(
    trips: DataFrame, k_values: Sequence[int], seed: int = 1
) -> dict[int, Clustering]:
    """Fit zones for several values of ``k``, reading the trips once."""
    with _cached_dropoffs(trips) as dropoffs:
        positions, weights = _sample_candidates(dropoffs, max(k_values), seed)

        def fit(k: int) -> Clustering:
            _, centres = _cluster_locally(positions, weights, k, seed)
            for _ in range(MAX_ITERATIONS):
                clustering = _assign_to_zones(dropoffs, Zones.numbered(centres))
                if (
                    clustering.trips @ clustering.moves**2
                    <= _CONVERGENCE_TOLERANCE * clustering.costs.sum()
                ):
                    break
                centres = clustering.means
            return clustering

        return run_concurrently(
            trips.sparkSession, {k: partial(fit, k) for k in k_values}
        )


def refine_zones(
    trips: DataFrame,
    initial_zones: Zones,
    tolerance: float = 1e-4,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[Clustering, int]:
    """Run Lloyd's algorithm from the given centres until none moves more than ``tolerance``.

    Zone IDs are preserved, and empty zones keep their centres. Also returns the iteration count.
    """
    with _cached_dropoffs(trips) as dropoffs:
        clustering, iterations, centres_moved = (
            _assign_to_zones(dropoffs, initial_zones),
            0,
            True,
        )
        while centres_moved and iterations < max_iterations:
            centres_moved = (clustering.moves > tolerance).any()
            clustering = _assign_to_zones(
                dropoffs,
                Zones(initial_zones.ids, tuple(map(tuple, clustering.means.tolist()))),
            )
            iterations += 1
        return clustering, iterations


@contextmanager
def _cached_dropoffs(trips: DataFrame) -> Iterator[DataFrame]:
    """Yield cached trip counts per finite dropoff position, and warn about dropped rows."""
    with cached(
        trips.groupBy(*_POSITION_COLUMNS).agg(F.count("*").alias("trips"))
    ) as position_counts:
        is_finite = finite_or_null(
            sum(F.col(name).cast("double") for name in _POSITION_COLUMNS)
        ).isNotNull()
        warn_dropped_rows(
            position_counts.agg(F.sum(F.when(~is_finite, F.col("trips")))).first()[0]
        )
        yield position_counts.filter(is_finite)


def _cluster_aggregates() -> list[Column]:
    """Return aggregate expressions for a cluster's trip count, mean position and total cost."""
    means = (
        F.expr(f"sum(trips * double({name})) / sum(trips)")
        for name in _POSITION_COLUMNS
    )
    return [F.sum("trips"), *means, F.expr("sum(trips * cost)")]


def _assign_to_zones(dropoffs: DataFrame, zones: Zones) -> Clustering:
    """Assign each position to its nearest centre and aggregate by zone, weighted by ``trips``."""
    assigned_df = zones.tag(dropoffs, "dropoff", cost="cost")
    totals_df = assigned_df.groupBy("zone_id").agg(*_cluster_aggregates())
    stats_by_zone = {row.zone_id: row[1:] for row in totals_df.collect()}
    stats = np.reshape(
        [
            stats_by_zone.get(zone_id, (0, *centre, 0.0))
            for zone_id, centre in zip(zones.ids, zones.centres)
        ],
        (-1, 4),
    )
    return Clustering(zones, stats[:, 0].astype(int), stats[:, 1:3], stats[:, 3])


def _sample_candidates(
    dropoffs: DataFrame, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidate centres and return the mean and count of the dropoffs nearest to each."""
    candidates = np.zeros((0, 2))
    costs_df = dropoffs.withColumn("cost", F.lit(1.0))
    # Each pass samples at least the highest-cost uncovered cluster, so k more passes cover all.
    for step in range(k + 1):
        position_hash = F.xxhash64(F.lit([seed, step]), *_POSITION_COLUMNS)
        uniform = (F.shiftrightunsigned(position_hash, 12) + 0.5) / 2**52
        # Taking the smallest exponential keys gives a weighted sample without replacement.
        sample_key = F.log(-F.log(uniform)) - F.log(F.col("trips") * F.col("cost"))
        ranked_df = costs_df.select(*_POSITION_COLUMNS, sample_key.alias("at")).orderBy(
            F.asc_nulls_last("at")
        )
        new_candidates = [
            row[:2]
            for row in ranked_df.take(_SAMPLES_PER_ZONE * k)
            if row.at is not None
        ]
        candidates = np.vstack([candidates, np.reshape(new_candidates, (-1, 2))])
        costs_df = dropoffs.withColumn("to", _nearest(candidates)).select(
            *dropoffs.columns, "to.*"
        )
        totals = sorted(
            costs_df.groupBy("candidate").agg(*_cluster_aggregates()).collect()
        )
        weights, *coordinates, costs = np.reshape(totals, (-1, 5)).T[1:]
        positions = np.transpose(coordinates)
        if (
            costs.sum()
            <= _COARSENESS * _cluster_locally(positions, weights, k, seed)[0]
        ):
            break
    return positions, weights


def _nearest(candidates: np.ndarray) -> Column:
    """Return each dropoff's nearest ``candidate`` and its ``cost`` (squared distance).

    Uses a UDF because there are too many candidates for Spark's code generation.
    """

    @F.arrow_udf("candidate int, cost double")
    def nearest_candidate(latitudes: pa.Array, longitudes: pa.Array) -> pa.Array:
        lats = np.asarray(latitudes, float)
        lons = np.asarray(longitudes, float)
        nearest = np.zeros(len(lats), np.int32)
        min_costs = np.full(len(lats), np.inf)
        for candidate_id, (lat, lon) in enumerate(candidates):
            costs = (lats - lat) ** 2 + (lons - lon) ** 2
            nearest[costs < min_costs] = candidate_id
            np.minimum(min_costs, costs, out=min_costs)
        return pa.StructArray.from_arrays([nearest, min_costs], ["candidate", "cost"])

    return nearest_candidate(*_POSITION_COLUMNS)


def _cluster_locally(
    positions: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ several times and return the cost and centres of the best run."""
    if len(positions) <= k:
        return 0.0, positions
    rng = np.random.default_rng(seed)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum((positions[:, [axis]] - centres[:, axis]) ** 2 for axis in (0, 1))

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = positions[:0], weights
        for _ in range(k):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(positions, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(2 * MAX_ITERATIONS):
            nearest = squared_distances(centres).argmin(axis=1)
            cluster_weights, *sums = (
                np.bincount(nearest, weights * values, k)
                for values in (1, *positions.T)
            )
            np.divide(
                np.transpose(sums),
                cluster_weights[:, None],
                out=centres,
                where=cluster_weights[:, None] > 0,
            )
        return centres

    runs = [run_kmeans() for _ in range(_NUM_INITS)]
    costs = [weights @ squared_distances(centres).min(axis=1) for centres in runs]
    return min(costs), runs[np.argmin(costs)]
