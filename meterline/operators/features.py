"""Per-trip features, type casts and model training datasets."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.clock import (
    TIME_FORMAT,
    day_name,
    elapsed_seconds,
    parse_time,
    format_time,
)
from meterline.functions.csv_fields import matches_type_syntax
from meterline.functions.numeric import quoted
from meterline.schema import (
    COORDINATES,
    DROPOFF_TIME,
    DURATION_FEATURES,
    FARE,
    FARE_FEATURES,
    MINUTES,
    PICKUP_TIME,
    RECORDED_DURATION_FEATURES,
    TRIP_FIELDS,
)


def cast_columns(df: DataFrame, columns: Iterable[str], numeric_type: str) -> DataFrame:
    """Cast columns to a numeric type. Strings that are not decimal numbers become null."""
    dtypes = dict(df.dtypes)

    def cast_column(name: str) -> Column:
        cast_expr = F.expr(f"try_cast({quoted(name)} AS {numeric_type})")
        if dtypes[name] == "string":
            return F.when(matches_type_syntax(F.trim(name), "double"), cast_expr)
        return cast_expr

    return df.withColumns({name: cast_column(name) for name in columns})


def cast_to_model_types(trips: DataFrame) -> DataFrame:
    """Cast non-timestamp trip fields to numbers; coordinates and distance get float32 precision."""
    excluded_columns = (PICKUP_TIME, DROPOFF_TIME, *COORDINATES)
    downcast_df = cast_columns(trips, (*COORDINATES, "trip_distance"), "float")
    return cast_columns(
        downcast_df,
        (name for name in TRIP_FIELDS if name not in excluded_columns),
        "double",
    )


def normalize_time(
    df: DataFrame, column: str, input_format: str = TIME_FORMAT
) -> DataFrame:
    """Format a timestamp column as a string with second precision.

    String input is parsed with ``input_format``; unparseable values become null.
    """
    timestamp = F.col(column)
    if dict(df.dtypes)[column] == "string":
        timestamp = parse_time(timestamp, input_format)
    return df.withColumn(column, format_time(timestamp))


def trip_seconds() -> Column:
    """Return dropoff minus pickup in whole seconds. The result can be negative or exceed a day."""
    return elapsed_seconds(F.col(PICKUP_TIME), F.col(DROPOFF_TIME))


def with_duration_seconds(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration``, in seconds."""
    return trips.withColumn("trip_duration", trip_seconds())


def with_time_features(trips: DataFrame) -> DataFrame:
    """Add trip minutes, speed, and pickup hour, month and weekday. Speed is null at 0 minutes."""
    pickup = F.col(PICKUP_TIME)
    minutes = trip_seconds() / 60
    return trips.withColumns(
        {
            "pickup_hr": F.hour(pickup),
            MINUTES: minutes,
            "speed_mph": F.try_divide("trip_distance", minutes / 60),
            "pickup_month": F.month(pickup),
            "pickup_day": day_name(pickup),
        }
    )


def with_pickup_date(trips: DataFrame) -> DataFrame:
    """Add ``pickup_date``."""
    return trips.withColumn("pickup_date", F.col(PICKUP_TIME).cast("date"))


def packed(columns: Iterable[str]) -> Column:
    """Combine the columns into a single array of doubles."""
    return F.array(*(F.expr(f"double({quoted(name)})") for name in columns))


def build_training_frame(
    df: DataFrame, label: str, features: Sequence[str], *passthrough: str
) -> DataFrame:
    """Select the ``passthrough`` columns, the target aliased as ``label``, and the features."""
    return df.select(*passthrough, F.col(label).alias("label"), *features)


def build_duration_frame(zoned_trips: DataFrame, *passthrough: str) -> DataFrame:
    """Select minutes as ``label`` and the 14 duration features from clean, zone-tagged trips."""
    upcast_df = cast_columns(zoned_trips, RECORDED_DURATION_FEATURES, "double")
    return build_training_frame(upcast_df, MINUTES, DURATION_FEATURES, *passthrough)


def build_fare_frame(clean_trips: DataFrame, *passthrough: str) -> DataFrame:
    """Select the ``passthrough`` columns, the fare and the seven fare features."""
    return clean_trips.select(*passthrough, FARE, *FARE_FEATURES)
