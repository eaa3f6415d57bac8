"""DuckDB reference SQL for the queries in ``samples``."""

from meterline.plans.inputs_sql import DURATION_TRIPS, FARE_TRIPS, FIELDS, TRIP_HASH

_SAMPLE_HASH = "md5('sample:42:' || trip_id)"

WEIGHTED_SPLIT_EXPR = f"if({TRIP_HASH} < '33333334', 'train', 'test')"


def held_out(denominator: int) -> str:
    """Build a split expression: 'test' for the lowest ``1/denominator`` of hashes, else 'train'."""
    hash_rank = f"row_number() OVER (ORDER BY {TRIP_HASH})"
    return f"if({hash_rank} <= ceil(count(*) OVER () / {denominator}), 'test', 'train')"


SAMPLED_TRIPS = f"""
SELECT trip_id, {FIELDS} FROM {DURATION_TRIPS}
QUALIFY row_number() OVER (ORDER BY {_SAMPLE_HASH}) <= round_even(count(*) OVER () / 10, 0)
"""

WEIGHTED_SPLIT = f"SELECT trip_id, {WEIGHTED_SPLIT_EXPR} AS split FROM {DURATION_TRIPS}"

HOLDOUT_SPLITS = f"""
SELECT trip_id, {held_out(5)} AS split, {held_out(10)} AS boosting_split FROM {FARE_TRIPS}
"""

SAMPLED_HOURS = f"""
SELECT pickup_hr::INT AS pickup_hr, count(trip_id) AS sampled, 10 * sampled AS estimated_trips,
       median(duration_in_mins) AS median_minutes
FROM range(24) hours(pickup_hr)
LEFT JOIN (FROM {DURATION_TRIPS} WHERE {_SAMPLE_HASH} < '1999999a') USING (pickup_hr)
GROUP BY 1
"""
