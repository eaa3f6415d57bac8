"""Reference pandas/NumPy cleaning, splitting and fitting that share no library code or SQL."""

import hashlib
import math

import numpy as np
import pandas as pd

COORDINATES = [
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
]
FARE_FEATURES = ["passenger_count", "trip_distance", *COORDINATES, "tip_amount"]


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a trips table and add duration, speed, pickup hour and pickup date columns."""
    trips = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    trips.columns = trips.columns.str.replace("lpep", "tpep")
    pickup_time = trips.tpep_pickup_datetime
    duration_minutes = (
        trips.tpep_dropoff_datetime - pickup_time
    ).dt.total_seconds() / 60
    return trips.assign(
        duration_in_mins=duration_minutes,
        speed_mph=trips.trip_distance / (duration_minutes / 60),
        pickup_hr=pickup_time.dt.hour,
        pickup_date=pickup_time.dt.date,
    )


def narrowed(trips: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    return trips.assign(
        **{name: trips[name].astype("float32").astype(float) for name in columns}
    )


def clean(trips: pd.DataFrame, pipeline: str) -> pd.DataFrame:
    """Return the trips that pass the 'fare' or 'duration' pipeline's cleaning rules."""
    df = narrowed(
        trips, [*COORDINATES, "trip_distance"] + ["total_amount"] * (pipeline == "fare")
    )
    nullable_columns = ["ehail_fee", "trip_type", "speed_mph", "trip_id", "sent_at"]
    return df[
        df.drop(columns=nullable_columns, errors="ignore").notna().all(axis=1)
        & df.pickup_latitude.between(40.53, 40.88)
        & df.pickup_longitude.between(-74.09, -73.72)
        & df.trip_distance.between(0.25, 31, "left")
        & df.total_amount.between(2.5, 500, "neither")
        & df.passenger_count.between(1, 6)
        & ((df.duration_in_mins > 0) | (pipeline == "fare"))
    ]


def compute_split_hashes(trips: pd.DataFrame) -> pd.Series:
    return trips.trip_id.map(
        lambda trip_id: hashlib.md5(f"42:{trip_id}".encode()).hexdigest()
    )


def train_test_split(trips: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return (train, test), holding out the 20% of trips with the lowest split hashes."""
    sorted_trips = trips.loc[compute_split_hashes(trips).sort_values().index]
    test_size = math.ceil(len(trips) / 5)
    return sorted_trips[test_size:], sorted_trips[:test_size]


def fit_predict_ridge(train, test, label, features, reg_param=0.0):
    x, y = train[list(features)].astype(float), train[label].to_numpy()
    x = x.loc[:, x.nunique() > 1]
    z, z_test = (
        (split[x.columns] - x.mean()) / x.std(ddof=0) for split in (train, test)
    )
    gram = z.T @ z / len(z) + reg_param / y.std() * np.eye(z.shape[1])
    return y.mean() + z_test @ np.linalg.solve(gram, z.T @ (y - y.mean()) / len(z))


def compute_metrics(predicted, actual, *metric_names: str) -> list:
    errors = np.asarray(predicted - actual)
    mse = np.mean(errors**2)
    metrics = {
        "trips": len(errors),
        "mse": mse,
        "rmse": math.sqrt(mse),
        "bias": errors.mean(),
    }
    metrics["mae"] = np.abs(errors).mean()
    metrics["r2"] = 1 - mse / np.var(actual) if np.ptp(actual) else None
    return [metrics[name] for name in metric_names]
