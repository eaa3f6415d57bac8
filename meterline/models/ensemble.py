"""Feature binning and the fitted tree ensemble, shared by random forest and boosting."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.functions.numeric import array_literal
from meterline.models.scaling import Scaler
from meterline.models.trees import (
    BLOCK_SCHEMA,
    NO_SPLIT,
    Tree,
    pack_blocks,
    running_sums,
)
from meterline.operators.evaluation import PREDICTION
from meterline.operators.reshape import stack

NUM_BINS = 512

_SAVED_SCHEMA = (
    "features array<struct<name string, offset double, factor double>>, cuts array<array<double>>, "
    "trees array<struct<features array<smallint>, lasts array<int>, values array<double>>>, "
    "mean double, low double, high double, gains array<double>"
)


@dataclass(frozen=True, eq=False)
class Ensemble:
    """Scales and bins the features, and adds each tree's prediction to the mean training label.

    Predictions are clipped to ``[low, high]``, and are null if the model has no trees. A missing
    feature value is treated as the largest value. ``gains`` is the reduction in squared error from
    each feature's splits.
    """

    scaler: Scaler
    cuts: Sequence[np.ndarray] = ()
    trees: Sequence[Tree] = ()
    mean: float = 0.0
    low: float = -np.inf
    high: float = np.inf
    gains: Sequence[float] = ()

    def predictions_after(self, tree_counts: Sequence[int]) -> list[Column]:
        """Return staged predictions from the first n trees, for n in ascending ``tree_counts``."""
        if not self.trees:
            return [F.lit(None).cast("double")] * len(tree_counts)
        compute_sums = partial(running_sums, self.cuts, self.trees, tree_counts)

        @F.arrow_udf("array<double>")
        def tree_sums(*features: pa.Array) -> pa.Array:
            return compute_sums(*features)

        sums = tree_sums(*self.scaler.scaled().values())
        low, high = F.lit(self.low), F.lit(self.high)
        return [
            F.greatest(F.least(self.mean + sums[i], high), low)
            for i in range(len(tree_counts))
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTION, *self.predictions_after([len(self.trees)]))

    def feature_shares(self) -> dict[str, float]:
        """Return feature importances as fractions of total gain; all 0 if there are no splits."""
        total = sum(self.gains) or 1.0
        return {
            name: gain / total for name, gain in zip(self.scaler.offsets, self.gains)
        }

    def save(self, path: str) -> None:
        scaler = self.scaler
        features = [
            (name, offset, scaler.factors[name])
            for name, offset in scaler.offsets.items()
        ]
        trees = [
            (tree.features, tree.lasts.astype(np.int32), tree.values)
            for tree in self.trees
        ]
        row = (features, self.cuts, trees, self.mean, self.low, self.high, self.gains)
        create_local_df(SparkSession.active(), [row], _SAVED_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, path: str) -> "Ensemble":
        features, cuts, trees, *stats = SparkSession.active().read.parquet(path).first()
        names, offsets, factors = zip(*features)
        scaler = Scaler(dict(zip(names, offsets)), dict(zip(names, factors)))
        dtypes = [field.dtype for field in Tree()]
        trees = [Tree(*map(np.array, tree, dtypes)) for tree in trees]
        return cls(scaler, [np.array(values) for values in cuts], trees, *stats)


def find_split_thresholds(
    df: DataFrame, features: Sequence[str], num_bins: int
) -> list[np.ndarray]:
    """Compute candidate split thresholds for each feature from a quantile sketch of all rows.

    ``num_bins`` quantiles cover the dense regions. Half as many equal-width bins cover the tails,
    where a single quantile would span fares that are tens of dollars apart.
    """
    if not 2 <= num_bins <= NO_SPLIT // 2:
        raise ValueError(f"The number of bins must lie between 2 and {NO_SPLIT // 2}.")
    probabilities = array_literal(
        [step / num_bins for step in range(1, num_bins)], "double"
    )
    agg_exprs = (
        F.percentile_approx("value", probabilities, 8 * num_bins),
        F.min("value"),
        F.max("value"),
    )
    feature_stats = stack(df, features).groupBy("column_no").agg(*agg_exprs).collect()
    return [
        np.union1d(quantiles, np.linspace(low, high, num_bins // 2 + 1))[1:]
        for _, quantiles, low, high in sorted(feature_stats)
    ]


def to_binned_blocks(df: DataFrame, cuts: Sequence[np.ndarray]) -> DataFrame:
    """Pack (target, features) rows into binned blocks of 2 bytes per feature and 8 per target."""
    return df.mapInArrow(partial(pack_blocks, cuts), BLOCK_SCHEMA)


def histogram_shape(cuts: Sequence[np.ndarray]) -> tuple[int, int]:
    """Return the (features, bins) shape of one node's histogram."""
    return len(cuts), max(map(len, cuts)) + 1
