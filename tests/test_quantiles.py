import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.execution import create_local_df
from meterline.operators.profiling import group_summary_with_median
from meterline.operators.quantiles import (
    QUARTILES_AND_TAILS,
    column_quantiles,
    estimate_column_quantiles,
    quantiles_from_counts,
    value_counts,
)
from tests.support import assert_rows_equal

PROBABILITIES = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.999, "most": 1.0}


@pytest.mark.parametrize(
    "sortable", [1000, 30, 1], ids=["sorted", "banded", "banded twice"]
)
def test_grouped_quantiles_match_numpy(spark, sortable):
    rng = np.random.default_rng(1)
    groups = {
        "signed": rng.standard_cauchy(301),
        "hot value": np.append(rng.normal(size=100), np.zeros(200)),
        "packed": 1e9 + rng.random(20),
        "extreme": np.array([-1e300, -5e-324, 5e-324, 1e300]),
        "single": np.array([7.0]),
        None: np.array([1.0, 2.0]),
    }
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in (*values, None, np.nan)
    ]
    counts = value_counts(
        create_local_df(spark, rows, "key string, v double"), "v", ["key"]
    )
    expected = [
        (key, len(values), *np.quantile(values, list(PROBABILITIES.values())))
        for key, values in groups.items()
    ]
    assert_rows_equal(
        quantiles_from_counts(counts, PROBABILITIES, ["key"], sortable), expected, 1e-13
    )


def test_all_null_column_returns_row_with_null_quantiles(spark):
    df = spark.range(1, 11).withColumn("gap", F.lit(None).cast("double"))
    assert_rows_equal(
        column_quantiles(df, ["id", "gap"]),
        [("id", 10, 3.25, 5.5, 7.75), ("gap", 0, None, None, None)],
    )


def test_rows_with_null_median_column_count_in_other_aggregates(spark):
    rows = [(1, 1.0, 10.0), (1, 3.0, None), (1, None, 20.0), (None, 4.0, None)]
    df = create_local_df(spark, rows, "key int, a double, b double")
    summary = group_summary_with_median(df, ["key"], {"mean_a": "a"}, ("median_b", "b"))
    assert_rows_equal(summary, [(1, 3, 2.0, 15.0), (None, 1, 4.0, None)])


def test_approximate_quantiles_are_input_values_within_rank_tolerance(spark):
    df = spark.range(0, 400_000, numPartitions=6).selectExpr(
        "exp(randn(1) * 3) AS skewed", "if(id % 3 = 0, 5, nullif(id % 1000, 0)) AS tied"
    )
    pandas_df = df.toPandas()
    for row in estimate_column_quantiles(df, df.columns).collect():
        values = pandas_df[row.column_name].dropna().to_numpy()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, p in QUARTILES_AND_TAILS.items():
            assert row[name] in values
            assert np.mean(values < row[name]) <= p + 0.001
            assert np.mean(values <= row[name]) >= p - 0.001
