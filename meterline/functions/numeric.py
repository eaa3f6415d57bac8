"""Numeric helpers for missing values, rounding and binning."""

import json
import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Adding this offset makes log2(x) positive for every positive double.
_EXPONENT_OFFSET = 1100


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, possibly nested or empty, passing it to Spark in a single call."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null, relying on infinity times zero being NaN."""
    return nan_to_null(value + value * 0.0)


def is_not_null_or_nan(value: Column | str) -> Column:
    """Return true if the value is neither null nor NaN."""
    return F.isnotnull(nan_to_null(value))


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate function: return true if the group has at least two distinct values.

    Variance is unreliable here, as floating-point error can make it positive for a constant.
    """
    return F.min(value) < F.max(value)


def round_scaled(value: Column, digits: int = 2) -> Column:
    """Round like NumPy: scale in double precision, round half to even, then scale back."""
    return F.rint(value * 10.0**digits) / 10.0**digits


def equal_width_bin(
    value: Column, low: Column, high: Column, num_bins: Column
) -> Column:
    """Return the value's zero-based bin index. The last bin includes ``high``."""
    bin_index = F.least(F.floor((value - low) * num_bins / (high - low)), num_bins - 1)
    return F.when(high > low, bin_index).otherwise(0).cast("int")


def count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count elements below ``value`` in a sorted array of length ``size`` using binary search."""
    steps = [1 << power for power in range(size.bit_length(), -1, -1)]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(sorted_array, acc + step - 1) < value, acc + step
        ).otherwise(acc),
    )


def magnitude_bucket(value: Column, buckets_per_octave: int) -> Column:
    """Return a log-scale bucket ID, non-decreasing in ``value`` and independent of other rows."""
    biased_exponent = (
        F.least(F.log2(F.abs(value)), F.lit(_EXPONENT_OFFSET)) + _EXPONENT_OFFSET
    )
    return (F.signum(value) * biased_exponent * buckets_per_octave).cast("long")


def normal_quantile(confidence_level: float) -> float:
    """Return the two-sided critical z-value for ``confidence_level``."""
    return round(NormalDist().inv_cdf((1 + confidence_level) / 2), 6)
