"""Resolve trip versions from meter messages.

The current version of a trip is the one with the latest ``sent_at``. A null ``sent_at`` sorts as
earliest and ties go to the greater ``message_id``, so results are independent of arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.joins import split_by_ids

VERSION_COLUMNS = ("trip_id", "sent_at", "message_id")


def _version_order(prefix: str = "") -> Column:
    return F.struct(f"{prefix}sent_at", f"{prefix}message_id")


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest version of each trip, dropping rows with a null ``trip_id``.

    Partial aggregation reduces a trip's versions before the shuffle, however many there are.
    """
    latest = F.max_by(F.struct(*messages.columns), _version_order())
    by_trip = messages.filter(F.col("trip_id").isNotNull()).groupBy("trip_id")
    return by_trip.agg(latest.alias("latest")).select("latest.*")


def upsert_by_id_range(
    existing: DataFrame, updates: DataFrame, num_partitions: int
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, range-partitioning the result by ``trip_id``.

    Trips in ``updates`` are deduplicated to their latest version; all other existing rows are kept.
    Every row is shuffled once, so ``updates`` should have few versions of each trip.
    """
    valid_updates = updates.filter(F.col("trip_id").isNotNull()).withColumn(
        "offered", F.lit(True)
    )
    combined = existing.withColumn("offered", F.lit(False)).union(valid_updates)
    window = Window.partitionBy("trip_id").orderBy(
        F.desc("sent_at"), F.desc("message_id")
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    should_keep = (F.row_number().over(window) == 1) | ~F.max("offered").over(
        unbounded_window
    )
    flagged = combined.repartitionByRange(num_partitions, "trip_id").withColumn(
        "kept", should_keep
    )
    return flagged.filter("kept").select(existing.columns)


def find_newer_versions(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Return the updates that are newer than every version of the same trip in ``history``.

    ``updates`` must have one row per trip and is read more than once. The added ``replaced`` column
    holds the superseded ``history`` row as a struct, or null for a new trip.
    """
    matched_history, _ = split_by_ids(history, updates.select("trip_id"))
    current = get_latest_versions(matched_history).select(
        "trip_id", F.struct("*").alias("replaced")
    )
    joined = updates.join(current, "trip_id", "left")
    is_newer = F.col("replaced").isNull() | (
        _version_order() > _version_order("replaced.")
    )
    return joined.filter(is_newer).select(*updates.columns, "replaced")
