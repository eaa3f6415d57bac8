"""Persistent trip table, updated by upserts from the meter feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.execution import run_concurrently
from meterline.operators.versions import get_latest_versions
from meterline.schema import FEED_SCHEMA
from meterline.sources.stored import BatchTable
from meterline.sources.versioned import VersionTable


class TripTable(VersionTable):
    """One row per trip, with the id and timestamps of the message that last updated it, if any."""

    def __init__(self, spark: SparkSession, folder: str, **layout: int):
        super().__init__(spark, folder, FEED_SCHEMA, **layout)
        self._quarantine = BatchTable(spark, f"{folder}/quarantine", FEED_SCHEMA)

    def create(self, trips: DataFrame) -> None:
        """Initialize the table from trips with unique ids. No-op if the table already exists."""
        if not self.is_started():
            self.start(trips.to(FEED_SCHEMA))

    def upsert(self, messages: DataFrame) -> None:
        """Upsert a batch of messages. Duplicates, replays and stale versions have no effect."""
        if not self.is_started():
            raise ValueError(
                f"There is no trip table in {self._folder}; create it first."
            )
        invalid_df = messages.filter(F.col("trip_id").isNull())
        steps = {
            "versions": lambda: self.append(get_latest_versions(messages)),
            "strays": lambda: self._quarantine.write(
                self._quarantine.next_batch(), invalid_df
            ),
        }
        run_concurrently(self._spark, steps)

    def quarantined(self) -> DataFrame:
        """Return the distinct messages quarantined for having a null ``trip_id``."""
        return self._quarantine.read().drop("batch").distinct()
