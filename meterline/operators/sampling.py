"""Deterministic, hash-based samples and splits.

Every row gets a *sample hash*: the hex MD5 of a seed and the row's key. Hashes are uniform and,
unlike ``rand`` or ``randomSplit``, do not depend on partitioning, row order or task retries.
Samples, splits and folds are predicates on the hash, so none of them shuffles rows.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.execution import cached

SAMPLE_HASH = "draw"
SPLIT = "split"
SEED = 42

# The exact cutoff search extends the prefix by three hex digits per step, giving 4096 buckets.
_DIGITS_PER_STEP = 3
_MAX_SORT_HASHES = 20_000


def with_sample_hash(
    df: DataFrame,
    key: str | Column | None = "trip_id",
    seed: int | str = SEED,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add the sample hash column. If ``key`` is None, the whole row is hashed.

    Rows with equal keys have equal hashes and are sampled together. The ``tie_break`` columns
    order such rows, so that an exact-size sample can separate them.
    """
    key = F.to_json(F.struct(*df.columns)) if key is None else key
    sample_hash = F.md5(F.concat_ws(":", F.lit(str(seed)), key))
    if tie_break:
        sample_hash = F.concat(sample_hash, F.md5(F.concat_ws(":", *tie_break)))
    # Store as binary, which Spark caches without attempting compression.
    return df.withColumn(SAMPLE_HASH, sample_hash.cast("binary"))


def _hash_digits() -> Column:
    return F.col(SAMPLE_HASH).cast("string")


def bernoulli_mask(probability: float) -> Column:
    """Return a predicate that selects each row independently with the given probability."""
    if _to_exact_fraction(probability) == 1:
        return F.lit(True)
    return _hash_digits() < f"{math.ceil(_to_exact_fraction(probability) * 16**8):08x}"


def lowest_hashes_mask(
    drawn: DataFrame,
    sample_size: Callable[[int], int],
    sortable: int = _MAX_SORT_HASHES,
) -> Column:
    """Return a predicate that selects the ``sample_size(n)`` of ``n`` rows with the lowest hashes.

    Hashes are counted by prefix, repeatedly narrowing to the prefix that contains the cutoff.
    They are collected and sorted only once at most ``sortable`` candidates remain.
    """
    sample_hash = _hash_digits()
    counts = _count_by_hash_prefix(drawn, "")
    remaining = sample_size(sum(row_count for _, row_count in counts))
    if remaining == 0:
        return F.lit(False)

    parent_prefix = ""
    while True:
        for prefix, row_count in counts:
            if remaining <= row_count:
                break
            remaining -= row_count
        # The cutoff is among the hashes with this prefix. If no digits remain, they are all equal.
        if remaining == row_count or prefix == parent_prefix:
            return sample_hash.substr(1, len(prefix)) <= prefix
        if row_count <= sortable:
            candidates = (
                drawn.filter(sample_hash.startswith(prefix))
                .select(sample_hash)
                .collect()
            )
            return sample_hash <= sorted(candidates)[remaining - 1][0]
        parent_prefix, counts = prefix, _count_by_hash_prefix(drawn, prefix)


def _count_by_hash_prefix(drawn: DataFrame, prefix: str) -> list[tuple[str, int]]:
    child_prefix = F.substring(_hash_digits(), 1, len(prefix) + _DIGITS_PER_STEP)
    return sorted(
        drawn.filter(_hash_digits().startswith(prefix))
        .groupBy(child_prefix)
        .count()
        .collect()
    )


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert via the decimal string to avoid float error, so 0.2 of 35 rows is exactly 7."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not at {fraction}.")
    return Fraction(str(fraction))


def weighted_split(drawn: DataFrame, train_share: float = 0.2) -> DataFrame:
    """Add ``split``: 'train' with probability ``train_share``, else 'test'."""
    is_train = bernoulli_mask(train_share)
    return drawn.withColumn(SPLIT, F.when(is_train, "train").otherwise("test"))


def holdout_split(
    drawn: DataFrame, test_share: float = 0.2, column: str = SPLIT
) -> DataFrame:
    """Add ``column``: 'test' for exactly ``test_share`` of the rows, rounded up, else 'train'.

    Finding the cutoff scans the hashes at least twice, so cache ``drawn`` if it is expensive.
    """
    is_test = lowest_hashes_mask(
        drawn, lambda n: math.ceil(n * _to_exact_fraction(test_share))
    )
    return drawn.withColumn(column, F.when(is_test, "test").otherwise("train"))


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col(SPLIT) == "train")


def holdout_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(F.col(SPLIT) == "test")


def with_fold(drawn: DataFrame, num_folds: int = 5) -> DataFrame:
    """Add ``fold``, a cross-validation fold index from 0 to ``num_folds - 1``."""
    hash_value = F.conv(F.substring(_hash_digits(), 1, 8), 16, 10).cast("long")
    return drawn.withColumn("fold", (hash_value % num_folds).cast("int"))


def sample_rows(
    df: DataFrame,
    fraction: float = 0.1,
    key: str | Column | None = "trip_id",
    seed: int = SEED,
    exact: bool = True,
) -> DataFrame:
    """Sample rows without replacement, independently of any split made with the same seed.

    If ``exact``, the sample size is ``fraction`` of the row count, rounded half to even. Otherwise
    each row is selected with probability ``fraction``, which saves a pass.
    """
    hashed_df = with_sample_hash(df, key, f"sample:{seed}")
    if not exact:
        return hashed_df.filter(bernoulli_mask(fraction)).drop(SAMPLE_HASH)
    with cached(hashed_df.select(SAMPLE_HASH)) as hashes:
        is_sampled = lowest_hashes_mask(
            hashes, lambda n: round(n * _to_exact_fraction(fraction))
        )
    return hashed_df.filter(is_sampled).drop(SAMPLE_HASH)


def top_n_rows(df: DataFrame, n: int, *order_by: str | Column) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a leading 1-based row number ``place``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")
