"""City zones: tagging trips with their nearest zone centre, and summarising trips by zone."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.execution import collect_bounded
from meterline.functions.numeric import array_literal, double_literal, quoted
from meterline.operators.cleaning import drop_missing_coordinates

# Centres are inlined in the query, so zone lookup needs neither a join nor a shuffle.
MAX_ZONES = 500

ZONE_PAIR = ("pickup_cluster", "dropoff_cluster")


@dataclass(frozen=True)
class Zones:
    """Zone ids in ascending order, and the (latitude, longitude) centre of each."""

    ids: tuple[int, ...]
    centres: tuple[tuple[float, float], ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> "Zones":
        """Build zones from a table with ``zone_id``, ``latitude`` and ``longitude`` columns."""
        zones_df = table.select("zone_id", "latitude", "longitude")
        rows = sorted(collect_bounded(zones_df, MAX_ZONES, "zones"))
        return cls(tuple(row[0] for row in rows), tuple(row[1:] for row in rows))

    @classmethod
    def numbered(cls, centres: Iterable[Sequence[float]]) -> "Zones":
        """Build zones from deduplicated centres, with ids from 0 in (latitude, longitude) order."""
        distinct = sorted(
            {(float(latitude), float(longitude)) for latitude, longitude in centres}
        )
        return cls(tuple(range(len(distinct))), tuple(distinct))

    def tag(
        self,
        trips: DataFrame,
        endpoint: str,
        output_col: str = "zone_id",
        cost: str | None = None,
    ) -> DataFrame:
        """Add the id of the zone nearest to each trip's ``endpoint`` ('pickup' or 'dropoff').

        Ties go to the lowest id, missing coordinates give null, and there is no distance limit.
        If ``cost`` is set, add a column of that name with the squared distance to the zone centre.
        """
        with_distances = self._with_distances(trips, endpoint)
        min_distance_sql = "nanvl(array_min(_distances), NULL)"
        zone_index = F.expr(f"int(array_position(_distances, {min_distance_sql}))")
        new_columns = {
            output_col: F.try_element_at(array_literal(self.ids, "bigint"), zone_index)
        }
        if cost:
            new_columns[cost] = F.expr(min_distance_sql)
        return with_distances.withColumns(new_columns).drop("_distances")

    def _with_distances(self, trips: DataFrame, endpoint: str) -> DataFrame:
        """Add ``_distances``: the squared distance to each centre, NaN for missing coordinates.

        Centres are passed as columns instead of literals so that every k-means iteration reuses
        the same generated code. Avoiding null checks keeps that code short.
        """
        indices = range(len(self.centres))
        centre_fields = [
            f"{double_literal(lat)} AS _north_{i}, {double_literal(lon)} AS _east_{i}"
            for i, (lat, lon) in enumerate(self.centres)
        ]
        with_centres = trips.selectExpr(
            "*",
            f"coalesce({endpoint}_latitude, double('NaN')) AS _north",
            f"coalesce({endpoint}_longitude, double('NaN')) AS _east",
            f"inline(array(struct({', '.join(centre_fields) or '0 AS _no_zones'})))",
        )
        terms = (
            f"pow(_north - _north_{i}, 2D) + pow(_east - _east_{i}, 2D)"
            for i in indices
        )
        distances_sql = f"array({', '.join(terms)})::array<double> AS _distances"
        return with_centres.selectExpr(*map(quoted, trips.columns), distances_sql)

    def centre_of(self, zone_id: Column) -> Column:
        """Look up a zone's centre as [latitude, longitude]."""
        zone_index = F.array_position(array_literal(self.ids, "bigint"), zone_id).cast(
            "int"
        )
        return F.try_element_at(self.all_centres(), zone_index)

    def all_centres(self) -> Column:
        """Return an array of all [latitude, longitude] centres, ordered by zone id."""
        return array_literal(self.centres, "array<double>")

    def transform(self, trips: DataFrame) -> DataFrame:
        """Add the nearest zone ids as ``pickup_cluster`` and ``dropoff_cluster``."""
        return self.tag(
            self.tag(trips, "pickup", ZONE_PAIR[0]), "dropoff", ZONE_PAIR[1]
        )


def summarize_pickups_by_zone(trips: DataFrame, zones: Zones) -> DataFrame:
    """Compute the pickup count, mean coordinates and bounding box for each zone with pickups."""
    coords = {
        axis: F.col(f"pickup_{axis}").cast("double")
        for axis in ("latitude", "longitude")
    }
    means = [F.avg(value).alias(f"mean_{axis}") for axis, value in coords.items()]
    bounds = [
        agg_func(value).alias(f"{name}_{axis}")
        for axis, value in coords.items()
        for name, agg_func in (("min", F.min), ("max", F.max))
    ]
    zoned = zones.tag(drop_missing_coordinates(trips), "pickup")
    return zoned.groupBy("zone_id").agg(F.count("*").alias("trips"), *means, *bounds)


def pickup_map(
    trips: DataFrame, zones: Zones, cells_per_degree: int = 500
) -> DataFrame:
    """Count pickups by grid cell and zone. A cell spanning several zones has one row per zone."""

    def to_cell(col_name: str) -> Column:
        return F.floor(F.col(col_name).cast("double") * cells_per_degree)

    cells = to_cell("pickup_latitude").alias("lat_cell"), to_cell(
        "pickup_longitude"
    ).alias("lon_cell")
    zoned = zones.tag(drop_missing_coordinates(trips), "pickup")
    return zoned.groupBy(*cells, "zone_id").agg(F.count("*").alias("trips"))
