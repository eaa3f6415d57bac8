"""Streaming job that quotes ride requests from historical trips between the same zones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.execution import materialize_summary
from meterline.operators.features import cast_columns
from meterline.operators.profiling import group_summary
from meterline.operators.zones import ZONE_PAIR, Zones
from meterline.schema import COORDINATES, FARE, MINUTES
from meterline.streaming.common import append_to_parquet, deduplicate_stream

QUOTE_SCHEMA = (
    "request_id bigint, pickup_cluster bigint, dropoff_cluster bigint, "
    "history_trips bigint, fare double, minutes double"
)
_QUOTE_LABELS = {"fare": FARE, "minutes": MINUTES}


@dataclass(frozen=True)
class ZoneHistory:
    """Historical mean fare and duration in minutes, per zone pair and overall."""

    zones: Zones
    pairs: DataFrame
    overall: Row

    @classmethod
    def of(cls, clean_trips: DataFrame, zones: Zones) -> "ZoneHistory":
        """Aggregate the trips eagerly so that micro-batches do not have to rescan them."""
        pairs = materialize_summary(
            group_summary(zones.transform(clean_trips), ZONE_PAIR, means=_QUOTE_LABELS)
        )
        trip_count = F.col("trips")
        weighted_means = (
            (F.sum(trip_count * F.col(name)) / F.sum(trip_count)).alias(name)
            for name in _QUOTE_LABELS
        )
        return cls(zones, pairs, pairs.agg(*weighted_means).first())

    def quote(self, zoned_requests: DataFrame) -> DataFrame:
        """Join each request to its zone pair's means, falling back to the overall means.

        The broadcast size is bounded by the limit on the number of zones.
        """
        return zoned_requests.join(
            F.broadcast(self.pairs), list(ZONE_PAIR), "left"
        ).select(
            *zoned_requests.columns,
            F.coalesce("trips", F.lit(0)).alias("history_trips"),
            *(
                F.coalesce(name, F.lit(self.overall[name])).alias(name)
                for name in _QUOTE_LABELS
            ),
        )


def start_quoting(
    requests: DataFrame, folder: str, history: ZoneHistory, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate requests by ``request_id`` and append one quote for each to ``quotes``."""
    zoned_requests = history.zones.transform(
        cast_columns(requests, COORDINATES, "float")
    )
    unique_requests = deduplicate_stream(
        zoned_requests.select("request_id", *ZONE_PAIR), "request_id"
    )
    return append_to_parquet(history.quote(unique_requests), folder, "quotes", interval)


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return all quotes written so far."""
    return spark.read.schema(QUOTE_SCHEMA).parquet(f"{folder}/quotes")
