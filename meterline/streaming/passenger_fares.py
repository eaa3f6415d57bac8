"""Streaming mean fare and tip per passenger count, accounting for later meter corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.execution import cached
from meterline.operators.cleaning import FARE_CLEANING, passes_all_rules
from meterline.operators.versions import (
    VERSION_COLUMNS,
    get_latest_versions,
    find_newer_versions,
)
from meterline.sources.stored import BatchTable, CountLog
from meterline.sources.versioned import VersionTable
from meterline.streaming.common import for_each_batch

_CHARGE_SCHEMA = "passenger_count int, fare_amount double, tip_amount double"
_VERSION_SCHEMA = f"trip_id bigint, sent_at timestamp_ntz, message_id bigint, charge struct<{_CHARGE_SCHEMA}>"


def _charge_count_log(spark: SparkSession, folder: str) -> CountLog:
    table = BatchTable(spark, f"{folder}/tally", f"{_CHARGE_SCHEMA}, trips bigint")
    return CountLog(table, ["passenger_count", "fare_amount", "tip_amount"])


def start_passenger_fares(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Count each trip's latest version if it is clean, and retract the version it supersedes.

    The ``versions`` table holds each trip's current version. The ``tally`` table counts trips per
    passenger count, fare and tip. Integer counts make retractions exact, whereas running sums of
    amounts would accumulate rounding error. Each batch reads only the version blocks that contain
    its trips, and writes only changed rows.
    """
    spark = messages.sparkSession
    versions = VersionTable(spark, f"{folder}/versions", _VERSION_SCHEMA)
    charge_counts = _charge_count_log(spark, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(get_latest_versions(batch_df)) as incoming,
            cached(
                find_newer_versions(
                    incoming, versions.around(incoming, before=batch_id)
                )
            ) as changes,
        ):
            versions.append(changes.drop("replaced"), batch_id)
            charge_counts.update(batch_id, _count_deltas(changes))

    return for_each_batch(_to_versions(messages), upsert_batch, folder, interval)


def _to_versions(messages: DataFrame) -> DataFrame:
    """Select each message's version columns and ``charge``, which is null if validation fails."""
    prepared = FARE_CLEANING.prepare(messages)
    charge = F.struct("passenger_count", "fare_amount", "tip_amount").cast(
        f"struct<{_CHARGE_SCHEMA}>"
    )
    is_clean = passes_all_rules(prepared, FARE_CLEANING.rules)
    return prepared.select(*VERSION_COLUMNS, F.when(is_clean, charge).alias("charge"))


def _count_deltas(changes: DataFrame) -> DataFrame:
    """Return the net count change per charge: +1 per new version, -1 per superseded version."""
    added = changes.select("charge", F.lit(1).alias("trips"))
    by_charge = (
        added.union(changes.select("replaced.charge", F.lit(-1)))
        .dropna()
        .groupBy("charge")
    )
    return by_charge.agg(F.sum("trips").alias("trips")).select("charge.*", "trips")


def read_passenger_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Return trip count, mean fare and mean tip per passenger count as of the latest batch."""
    trip_count = F.sum("trips")
    by_passengers = _charge_count_log(spark, folder).read().groupBy("passenger_count")
    return by_passengers.agg(
        trip_count.alias("trips"),
        (F.sum(F.col("fare_amount") * F.col("trips")) / trip_count).alias("mean_fare"),
        (F.sum(F.col("tip_amount") * F.col("trips")) / trip_count).alias("mean_tip"),
    )
