"""Joins that avoid shuffling the large table where possible, and mitigate skew otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum keys to inline in an IN filter, which can be pushed down to skip Parquet row groups.
LISTED_KEYS = 200
# Maximum keys to broadcast: tens of megabytes of string keys or numeric IDs, respectively.
BROADCAST_KEYS = 250_000
BROADCAST_IDS = 2_000_000
_SALT_BUCKETS = 256


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on one or more keys using null-safe equality, so null keys match each other."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, spread_by: str, others: DataFrame | None = None
) -> DataFrame:
    """Keep rows whose key is in ``keys``, a single-column DataFrame that should be cheap to read.

    A small key set becomes an IN filter. If ``keys`` is too large to broadcast but ``others``
    (all remaining keys in ``df``) is small enough, a broadcast anti join on ``others`` is used.
    Otherwise this falls back to ``join_lookup``.
    """
    [key] = keys.columns
    if len(key_rows := keys.take(LISTED_KEYS + 1)) <= LISTED_KEYS:
        return df.filter(F.col(key).isin([value for (value,) in key_rows]))
    if others is not None and keys.count() > BROADCAST_KEYS >= others.count():
        return df.join(F.broadcast(others), key, "left_anti").select(df.columns)
    return join_lookup(df, keys, key, spread_by).select(df.columns)


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join ``df`` to a narrow lookup table that has unique keys and is cheap to read.

    A small lookup table is broadcast. Larger ones use a shuffle join, salted with a hash of the
    ``spread_by`` column to distribute skewed keys across tasks.
    """
    if lookup.count() <= BROADCAST_KEYS:
        return df.join(F.broadcast(lookup), key)
    salted_df = df.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(_SALT_BUCKETS)))
    salted_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return salted_df.join(salted_lookup, [key, "salt"]).drop("salt")


def split_by_ids(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (matched, unmatched) rows against the single-column DataFrame ``ids``."""
    [key] = ids.columns
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    matched_df, unmatched_df = (
        df.join(ids, key, how) for how in ("left_semi", "left_anti")
    )
    return matched_df.select(df.columns), unmatched_df.select(df.columns)
