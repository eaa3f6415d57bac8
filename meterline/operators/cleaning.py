"""Data quality rules for filtering out implausible trips.

Rules are declarative, so one definition drives the filter, the row count funnel and the
rejection reasons.
"""

import logging
import math
import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.functions.numeric import double_literal, is_not_null_or_nan, quoted
from meterline.operators.features import cast_columns, with_time_features
from meterline.schema import COORDINATES, TRIP_FIELDS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Range:
    """Requires a column to lie between two bounds. ``closed`` specifies which are inclusive."""

    name: str
    column: str
    low: float
    high: float
    closed: Literal["both", "low", "high", "neither"]

    def condition(self, df: DataFrame) -> str:
        # Spark sorts NaN above infinity, so the upper bound always rejects it.
        low_op = ">=" if self.closed in ("both", "low") else ">"
        high_op = "<=" if self.closed in ("both", "high") else "<"
        column = quoted(self.column)
        low = double_literal(self.low)
        high = double_literal(self.high)
        return f"{column} {low_op} {low} AND {column} {high_op} {high}"

    def widened(self) -> "Range":
        """Return a range containing every double that passes this rule after a cast to float32."""
        with np.errstate(over="ignore"):
            bounds = np.nextafter(
                np.float32([self.low, self.high]), np.float32([-np.inf, np.inf])
            )
        return Range(self.name, self.column, *bounds.tolist(), closed="both")


@dataclass(frozen=True)
class NotNull:
    """Requires that none of the columns is null or NaN."""

    name: str
    columns: tuple[str, ...]

    def condition(self, df: DataFrame) -> str:
        float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
        predicates = [f"{quoted(name)} IS NOT NULL" for name in self.columns]
        predicates += [
            f"NOT isnan({quoted(name)})" for name in self.columns if name in float_cols
        ]
        return " AND ".join(predicates)


Rule = Range | NotNull

# Bounds for a plausible city trip, in degrees, miles, passengers, dollars and miles per hour.
LATITUDE_RULE = Range("latitude", "pickup_latitude", 40.53, 40.88, closed="both")
LONGITUDE_RULE = Range("longitude", "pickup_longitude", -74.09, -73.72, closed="both")
DISTANCE_RULE = Range("distance", "trip_distance", 0.25, 31, closed="low")
PASSENGER_COUNT_RULE = Range("passengers", "passenger_count", 0, 7, closed="neither")
TOTAL_AMOUNT_RULE = Range("total", "total_amount", 2.5, 500, closed="neither")
POSITIVE_SPEED_RULE = Range("moving", "speed_mph", 0, math.inf, closed="high")
COMPLETENESS_RULE = NotNull("complete", TRIP_FIELDS)


def passes_all_rules(df: DataFrame, rules: Iterable[Rule]) -> Column:
    """Build a predicate that is true if a row passes every rule, and false or null otherwise."""
    return F.expr(" AND ".join(rule.condition(df) for rule in rules) or "true")


def filter_by_rules(df: DataFrame, *rules: Rule) -> DataFrame:
    """Return the rows that pass all the given rules."""
    return df.filter(passes_all_rules(df, rules))


def drop_incomplete(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return filter_by_rules(
        df, replace(COMPLETENESS_RULE, columns=tuple(columns or df.columns))
    )


def drop_non_finite(df: DataFrame) -> DataFrame:
    """Drop rows with a null, NaN or infinity in any column. All columns must be numeric.

    Clean trips can contain infinity: dropoff coordinates are unbounded and can overflow float32.
    """
    return df.filter(
        " AND ".join(f"abs(double({quoted(c)})) < double('inf')" for c in df.columns)
    )


def drop_missing_coordinates(df: DataFrame, prefix: str = "pickup") -> DataFrame:
    """Drop rows missing the ``prefix`` coordinates. Meters write latitude 0 without a GPS fix."""
    latitude = F.col(f"{prefix}_latitude")
    longitude = F.col(f"{prefix}_longitude")
    return df.filter(
        is_not_null_or_nan(latitude) & is_not_null_or_nan(longitude) & (latitude != 0)
    )


def warn_dropped_rows(dropped_count: int) -> None:
    """Log a warning if any rows were excluded from a model fit."""
    if dropped_count:
        log.warning("Left out %d rows with a missing or infinite value", dropped_count)


class RowCounts(NamedTuple):
    """Row counts before and after cleaning."""

    raw_rows: int
    clean_rows: int

    def report(self, flow: str) -> None:
        """Log the counts, at WARNING level (visible by default) if any trips were dropped."""
        level = logging.WARNING if self.clean_rows < self.raw_rows else logging.INFO
        log.log(
            level,
            "%s cleaning kept %d of %d trips",
            flow,
            self.clean_rows,
            self.raw_rows,
        )


@dataclass(frozen=True)
class Cleaning:
    """A cleaning pipeline for raw trips: derive features, downcast to float32, apply rules.

    The order matters. Speed is derived from the raw distance, while the rules compare the
    downcast values with unrounded bounds, so a latitude of exactly 40.53 is rejected.
    """

    name: str
    narrowed: tuple[str, ...]
    rules: tuple[Rule, ...]
    time_features: bool = False

    def with_rules(self, *rules: Rule) -> "Cleaning":
        """Return a copy in which each given rule replaces its same-named rule or is appended."""
        rules_by_name = {rule.name: rule for rule in (*self.rules, *rules)}
        return replace(self, rules=tuple(rules_by_name.values()))

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Derive and cast the columns that the rules need, without filtering any rows."""
        derived_df = with_time_features(raw_df) if self.time_features else raw_df
        return cast_columns(derived_df, self.narrowed, "float")

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the prepared rows that pass every rule.

        Predicates on a downcast double cannot be pushed down to the scan, so the source column is
        prefiltered with slightly wider bounds.
        """
        double_cols = {
            name
            for name, dtype in raw_df.dtypes
            if dtype == "double" and name in self.narrowed
        }
        range_rules = (
            rule
            for rule in self.rules
            if isinstance(rule, Range) and rule.column in double_cols
        )
        prefiltered_df = filter_by_rules(
            raw_df, *(rule.widened() for rule in range_rules)
        )
        return filter_by_rules(self.prepare(prefiltered_df), *self.rules)

    def judge(self, raw_df: DataFrame, flag_col: str) -> DataFrame:
        """Return all prepared rows, with ``flag_col`` indicating whether each passes every rule."""
        prepared_df = self.prepare(raw_df)
        return prepared_df.withColumn(
            flag_col, passes_all_rules(prepared_df, self.rules).eqNullSafe(True)
        )

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the rejected rows, unchanged, with the names of all the rules each one fails."""
        prepared_df = self.prepare(
            raw_df.withColumn("as_received", F.struct(*raw_df.columns))
        )
        failures = self.failures(prepared_df)
        failed_names = F.array(
            *(F.when(fails, name) for name, fails in failures.items())
        )
        return prepared_df.filter(reduce(operator.or_, failures.values())).select(
            "as_received.*", F.array_compact(failed_names).alias("failed_rules")
        )

    def failures(self, prepared_df: DataFrame) -> Mapping[str, Column]:
        """Map each rule name to a non-null boolean column that is true if the row fails it."""
        return {
            rule.name: F.expr(f"({rule.condition(prepared_df)}) IS NOT TRUE")
            for rule in self.rules
        }

    def counts(self, raw_df: DataFrame) -> RowCounts:
        """Count the rows before and after cleaning, in one pass."""
        prepared_df = self.prepare(raw_df)
        totals_df = prepared_df.agg(
            F.count("*"), F.count_if(passes_all_rules(prepared_df, self.rules))
        )
        return RowCounts(*totals_df.first())


DURATION_CLEANING = Cleaning(
    "duration",
    narrowed=(*COORDINATES, "trip_distance"),
    rules=(
        LATITUDE_RULE,
        LONGITUDE_RULE,
        DISTANCE_RULE,
        PASSENGER_COUNT_RULE,
        TOTAL_AMOUNT_RULE,
        POSITIVE_SPEED_RULE,
        COMPLETENESS_RULE,
    ),
    time_features=True,
)
FARE_CLEANING = Cleaning(
    "fare",
    narrowed=(*COORDINATES, "trip_distance", "passenger_count", "total_amount"),
    rules=(
        COMPLETENESS_RULE,
        LATITUDE_RULE,
        DISTANCE_RULE,
        LONGITUDE_RULE,
        PASSENGER_COUNT_RULE,
        TOTAL_AMOUNT_RULE,
    ),
)


def compute_cleaning_funnel(raw_df: DataFrame, *cleanings: Cleaning) -> DataFrame:
    """Count the input, output and total failing rows for each rule of each cleaning pipeline.

    A single pass counts the rows by their bitmask of failed rules; every metric is derived from
    that small aggregate.
    """
    flagged_df = raw_df.withColumn("as_received", F.struct(*raw_df.columns))
    mask_cols: list[str] = []
    for cleaning in cleanings:
        prepared_df = cleaning.prepare(flagged_df)
        failures = cleaning.failures(prepared_df).values()
        failure_mask = sum(
            fails.cast("long") * 2**i for i, fails in enumerate(failures)
        )
        mask_col = f"failed_{len(mask_cols)}"
        flagged_df = prepared_df.select(
            "as_received.*", "as_received", *mask_cols, failure_mask.alias(mask_col)
        )
        mask_cols.append(mask_col)
    combinations = flagged_df.groupBy(*mask_cols).count().collect()

    steps = []
    for cleaning, mask_col in zip(cleanings, mask_cols):
        counts = [(row[mask_col], row["count"]) for row in combinations]
        for i, rule in enumerate(cleaning.rules):
            rows_in = sum(n for mask, n in counts if mask % 2**i == 0)
            rows_out = sum(n for mask, n in counts if mask % 2 ** (i + 1) == 0)
            failing_rows = sum(n for mask, n in counts if mask & 2**i)
            steps.append(
                (cleaning.name, i + 1, rule.name, rows_in, rows_out, failing_rows)
            )
    return create_local_df(
        raw_df.sparkSession,
        steps,
        "flow string, step_no int, rule_name string, "
        "rows_in bigint, rows_out bigint, failing_rows bigint",
    )
