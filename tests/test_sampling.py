from hashlib import md5

import pytest
from pyspark.sql import functions as F

from meterline.operators.sampling import (
    lowest_hashes_mask,
    top_n_rows,
    holdout_rows,
    holdout_split,
    sample_rows,
    training_rows,
    weighted_split,
    with_sample_hash,
)


def ids(df) -> set[int]:
    return {row.id for row in df.collect()}


def get_lowest_hash_keys(n: int, sample_size: int) -> set[int]:
    return set(
        sorted(range(n), key=lambda key: md5(f"42:{key}".encode()).digest())[
            :sample_size
        ]
    )


@pytest.mark.parametrize(
    "n, held_out", [(0, 0), (1, 1), (35, 7), (36, 8), (30_000, 6000)]
)
def test_holdout_selects_exactly_the_lowest_hashes(spark, n, held_out):
    split_df = holdout_split(with_sample_hash(spark.range(n), "id"), 0.2)
    assert ids(holdout_rows(split_df)) == get_lowest_hash_keys(n, held_out)
    assert training_rows(split_df).count() == n - held_out


@pytest.mark.parametrize("wanted", [1, 12_345, 30_000])
def test_hash_threshold_is_found_without_sorting(spark, wanted):
    hashed_df = with_sample_hash(spark.range(30_000), "id")
    mask = lowest_hashes_mask(hashed_df, lambda n: wanted, sortable=1)
    assert ids(hashed_df.filter(mask)) == get_lowest_hash_keys(30_000, wanted)


def test_duplicate_keys_are_selected_together_unless_tie_break_is_set(spark):
    df = spark.range(100).withColumn("key", F.lit("same"))
    for tie_break, expected in (((), 100), (["id"], 20)):
        hashed_df = with_sample_hash(df, "key", tie_break=tie_break)
        for max_sort_rows in (1, 1000):
            mask = lowest_hashes_mask(hashed_df, lambda n: 20, max_sort_rows)
            assert hashed_df.filter(mask).count() == expected


@pytest.mark.parametrize("n, size", [(4, 0), (5, 0), (15, 2), (25, 2), (1000, 100)])
def test_sample_size_rounds_half_to_even(spark, n, size):
    assert sample_rows(spark.range(n), 0.1, "id").count() == size


@pytest.mark.parametrize("key", ["id", None])
def test_sample_depends_on_seed_but_not_on_partitioning_or_row_order(spark, key):
    sample = ids(sample_rows(spark.range(500), 0.1, key))
    assert sample == ids(sample_rows(spark.range(499, -1, -1).repartition(7), 0.1, key))
    assert sample != ids(sample_rows(spark.range(500), 0.1, key, seed=1))


def test_sample_is_independent_of_the_split(spark):
    sample_df = sample_rows(spark.range(20_000), 0.1, "id", exact=False)
    train_df = training_rows(weighted_split(with_sample_hash(sample_df, "id"), 0.2))
    assert train_df.count() == pytest.approx(400, abs=60)


@pytest.mark.parametrize("share", [0, 1])
def test_split_allows_empty_train_or_test_set(spark, share):
    split_df = weighted_split(with_sample_hash(spark.range(50), "id"), share)
    assert training_rows(split_df).count() == 50 * share


def test_split_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        weighted_split(with_sample_hash(spark.range(5), "id"), 20)


def test_top_n_rows_are_ranked_in_sort_order(spark):
    assert top_n_rows(spark.range(2), 3, F.desc("id")).collect() == [(1, 1), (2, 0)]
