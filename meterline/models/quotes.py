"""Fare and duration quotes, predicted from the fields known before a ride starts.

Both grow roughly as a power of the distance, scaled by time-of-day traffic. Each therefore uses a
log-linear model, which also keeps quotes positive and dampens outliers from faulty meters.
"""

from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.execution import with_optimizer_barrier, create_local_df
from meterline.models.linear import LinearModel, solve_linear
from meterline.operators.cleaning import (
    COMPLETENESS_RULE,
    LATITUDE_RULE,
    LONGITUDE_RULE,
    PASSENGER_COUNT_RULE,
    passes_all_rules,
)
from meterline.operators.features import cast_columns
from meterline.operators.moments import compute_moments
from meterline.schema import COORDINATES, FARE, MINUTES, PICKUP_TIME

RIDE_FIELDS = ("pickup_datetime", "passenger_count", *COORDINATES)
QUOTE_VALIDATION_RULES = (
    replace(COMPLETENESS_RULE, columns=RIDE_FIELDS),
    PASSENGER_COUNT_RULE,
    LATITUDE_RULE,
    LONGITUDE_RULE,
)

_LABELS = {"fare": FARE, "minutes": MINUTES}
# Minimum quote, in dollars or minutes. Lower training labels, e.g. voided fares, are clipped to it.
_MIN_QUOTE = 1.0
_PENALTY = 1e-4
_MILES_PER_DEGREE = 69.09

# Features are derived in steps, each from the columns of the steps before it.
_OFFSETS_IN_MILES = {
    "north": f"{_MILES_PER_DEGREE} * (dropoff_latitude - pickup_latitude)",
    "east": (
        f"{_MILES_PER_DEGREE} * (dropoff_longitude - pickup_longitude)"
        " * cos(radians(pickup_latitude))"
    ),
}
# A destination over 100 miles away is a GPS error and carries no information about the ride.
_INVALID_DESTINATION = {
    "lost": "(north * north + east * east <= 100 * 100) IS NOT TRUE"
}
_BASE_FEATURES = {
    # Adding 0.1 miles keeps the logarithm finite when pickup and dropoff are identical.
    "log_miles": "if(lost, 0, ln(sqrt(north * north + east * east) + 0.1))",
    "bearing": "if(lost, 0, atan2(east, north))",
    "clock": "(hour(pickup_datetime) + minute(pickup_datetime) / 60) * (pi() / 12)",
    "weekend": "if(weekday(pickup_datetime) >= 5, 1, 0)",
}
_FEATURES = {
    "party": "passenger_count",
    "on_weekend": "weekend",
    "no_destination": "int(lost)",
    "length": "log_miles",
    # Linear spline knots: the marginal price per mile may change at these distances.
    **{
        f"length_past_bend_{i}": f"greatest(log_miles - ln({miles}), 0)"
        for i, miles in enumerate((0.5, 1.5, 4, 9))
    },
    # Capture the directional bias of the street grid.
    "along_meridian": "cos(2 * bearing)",
    "along_diagonal": "sin(2 * bearing)",
    # Fourier terms for the daily traffic cycle, which differs at weekends.
    **{
        f"{prefix}_{trig_fn}_{harmonic}": f"{indicator} * {trig_fn}({harmonic} * clock)"
        for prefix, indicator in (("daily", 1), ("weekend", "weekend"))
        for trig_fn, harmonic in product(("sin", "cos"), (1, 2))
    },
}


@dataclass(frozen=True)
class QuoteModel:
    """Log-linear models for ``fare`` and ``minutes``, with each log label's training range."""

    models: dict[str, LinearModel]
    ranges: dict[str, tuple[float, float]]

    def transform(self, rides: DataFrame) -> DataFrame:
        """Add a ``quotable`` flag, plus ``fare`` and ``minutes`` (null if not quotable)."""
        downcast_df = cast_columns(rides, COORDINATES, "float")
        flagged_df = downcast_df.withColumn(
            "quotable",
            passes_all_rules(downcast_df, QUOTE_VALIDATION_RULES).eqNullSafe(True),
        )
        features_df = _with_ride_features(flagged_df)
        quotes = (self._quote(name).alias(name) for name in self.models)
        return features_df.select(*flagged_df.columns, *quotes)

    def save(self, path: str) -> None:
        ranges = [(name, *bounds) for name, bounds in self.ranges.items()]
        ranges_df = create_local_df(
            SparkSession.active(), ranges, "label string, low double, high double"
        )
        ranges_df.write.parquet(f"{path}/ranges")
        for name, model in self.models.items():
            model.save(f"{path}/{name}")

    @classmethod
    def load(cls, path: str) -> "QuoteModel":
        ranges = SparkSession.active().read.parquet(f"{path}/ranges").collect()
        models = {name: LinearModel.load(f"{path}/{name}") for name in _LABELS}
        return cls(models, {name: (low, high) for name, low, high in ranges})

    def _quote(self, label: str) -> Column:
        # With no training data there is no prediction or range, so the quote is _MIN_QUOTE.
        low, high = map(F.lit, self.ranges[label])
        estimate = F.exp(
            F.least(F.greatest(self.models[label].prediction(), low), high)
        )
        return F.when(F.col("quotable"), F.greatest(estimate, F.lit(_MIN_QUOTE)))


def to_ride_requests(trips: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Convert historical trips to the ride request schema, also selecting ``extra_cols``."""
    return trips.withColumnRenamed(PICKUP_TIME, "pickup_datetime").select(
        *extra_cols, *RIDE_FIELDS
    )


def fit_quotes(clean_trips: DataFrame) -> QuoteModel:
    """Fit the fare and duration models on historical trips in a single pass."""
    log_labels = (
        F.log(F.greatest(label, F.lit(_MIN_QUOTE))).alias(name)
        for name, label in _LABELS.items()
    )
    features_df = _with_ride_features(to_ride_requests(clean_trips, *log_labels))
    moments = compute_moments(features_df, [*_FEATURES, *_LABELS])
    label_moments = moments.select(*_LABELS)
    return QuoteModel(
        {
            name: solve_linear(moments, name, list(_FEATURES), _PENALTY)
            for name in _LABELS
        },
        dict(
            zip(_LABELS, zip(label_moments.lows.tolist(), label_moments.highs.tolist()))
        ),
    )


def _with_ride_features(rides: DataFrame) -> DataFrame:
    for step in (_OFFSETS_IN_MILES, _INVALID_DESTINATION, _BASE_FEATURES, _FEATURES):
        rides = rides.withColumns(
            {name: F.expr(sql_expr) for name, sql_expr in step.items()}
        )
    return with_optimizer_barrier(rides)
