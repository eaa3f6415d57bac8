"""Incremental, exactly-once ingestion of uploaded CSV files into a clean trip table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.execution import materialize_summary, create_local_df
from meterline.operators.cleaning import DURATION_CLEANING
from meterline.operators.features import trip_seconds, with_pickup_date
from meterline.operators.joins import filter_by_keys
from meterline.schema import FARE, PICKUP_TIME, TRIP_SCHEMA
from meterline.sources.stored import BatchTable
from meterline.sources.trip_files import ALL_FILES, TripFiles, Uploads

LEDGER_SCHEMA = "file_path string, status string, total_lines bigint, load_id string"


class TripArchive:
    """A table of clean trips partitioned by pickup date, with a ledger of source files.

    A load appends its trips under a new ``load_id``, then commits by recording its files in the
    ledger. Only committed loads are read, so an interrupted load can safely be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.trips_path = f"{folder}/trips"
        self.ledger = BatchTable(spark, f"{folder}/ledger", LEDGER_SCHEMA)

    def load(self, uploads: Uploads, pattern: str = ALL_FILES) -> None:
        """Load the files that match ``pattern`` and are not in the ledger yet.

        Files are identified by path, so a corrected version of a rejected file needs a new name.
        """
        files = TripFiles.open(uploads, pattern, known=self.files())
        if files.catalog.isEmpty():
            return
        files.report_refused(listed_in=self.ledger.path)
        load_id = f"load-{uuid.uuid4().hex}"
        # Rebalance to avoid small files while still splitting dates too large for one task.
        trips = _prepare_for_archive(files.trips("file_path"), load_id).hint(
            "rebalance", "pickup_date"
        )
        trips.write.partitionBy("pickup_date", "load_id").parquet(
            self.trips_path, mode="append"
        )

        ledger_entries = files.catalog.select(
            "file_path",
            F.when(F.col("header_ok"), "loaded").otherwise("refused").alias("status"),
            "total_lines",
            F.lit(load_id).alias("load_id"),
        )
        self.ledger.write(self.ledger.next_batch(), ledger_entries)

    def files(self) -> DataFrame:
        """Return every processed file with its ``status``: 'loaded' or 'refused'."""
        return self.ledger.read().drop("batch")

    def trips(self) -> DataFrame:
        """Return trips from all committed loads. Filtering on ``pickup_date`` prunes partitions."""
        empty_df = _prepare_for_archive(
            create_local_df(self.spark, [], f"file_path string, {TRIP_SCHEMA.toDDL()}")
        )
        if not self.ledger.next_batch():
            return empty_df.drop("load_id")
        stored_df = self.spark.read.schema(empty_df.schema).parquet(self.trips_path)
        committed_load_ids = materialize_summary(
            self.files().select("load_id").distinct()
        )
        return filter_by_keys(
            stored_df, committed_load_ids, spread_by=PICKUP_TIME
        ).drop("load_id")

    def daily_totals(self) -> DataFrame:
        """Aggregate trips, source files, fares and seconds by pickup date for reconciliation."""
        return (
            self.trips()
            .groupBy("pickup_date")
            .agg(
                F.count("*").alias("trips"),
                F.count_distinct("file_path").alias("source_files"),
                F.sum(FARE).alias("fare_sum"),
                F.sum(trip_seconds()).alias("seconds_sum"),
            )
        )


def _prepare_for_archive(raw_df: DataFrame, load_id: str = "") -> DataFrame:
    return with_pickup_date(DURATION_CLEANING.clean(raw_df)).withColumn(
        "load_id", F.lit(load_id)
    )
