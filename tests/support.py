"""Helpers for building test data and asserting on results."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from meterline.execution import run_concurrently
from meterline.schema import TRIP_FIELDS
from meterline.sources.stored import BatchTable
from meterline.sources.tables import TABLE_SCHEMAS

CSV_HEADER = ",".join(TRIP_FIELDS)

# A synthetic trip that passes fare and duration cleaning: 15 minutes at 12 mph on a Monday morning.
DEFAULT_TRIP = {
    "vendorid": 1,
    "tpep_pickup_datetime": datetime(2016, 2, 1, 8, 0),
    "tpep_dropoff_datetime": datetime(2016, 2, 1, 8, 15),
    "passenger_count": 1,
    "trip_distance": 3.0,
    "pickup_longitude": -73.98,
    "pickup_latitude": 40.75,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "dropoff_longitude": -73.95,
    "dropoff_latitude": 40.78,
    "payment_type": 1,
    "fare_amount": 12.5,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 15.3,
}


def make_trip(**overrides) -> dict:
    """Return the default trip with the given fields overridden or added."""
    return DEFAULT_TRIP | overrides


def numbered(trips: Iterable[Mapping]) -> list[dict]:
    """Return the trips with sequential trip IDs starting at 0."""
    return [{"trip_id": trip_id, **trip} for trip_id, trip in enumerate(trips)]


def make_message(
    message_id: int, trip_id: int | None, sent_at: datetime | None, **overrides
) -> dict:
    """Build a meter message from the default trip and the given field overrides."""
    metadata = {"message_id": message_id, "received_at": datetime(2016, 3, 2)}
    return make_trip(**metadata, trip_id=trip_id, sent_at=sent_at, **overrides)


def make_csv_line(**overrides) -> str:
    """Format the default trip as a CSV line, applying the given field overrides."""
    trip = make_trip(**overrides)
    return ",".join(
        "" if trip[name] is None else str(trip[name]) for name in TRIP_FIELDS
    )


def make_file_rows(lines_by_path: Mapping[str, Sequence[str]]) -> list[dict]:
    """Flatten file contents into one row per line, with its file path and line number."""
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in lines_by_path.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the named table's schema. Missing fields are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_parquet(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file with the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every table to a data directory and return its path. Omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        write_parquet(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, ()),
        )
    return str(folder)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def fail_before_batch_write(table_name: str) -> AbstractContextManager:
    """Patch ``BatchTable.write`` to raise ``Stopped`` just before writing to the named table."""
    original_write = BatchTable.write

    def write_or_fail(self: BatchTable, batch: int, rows: DataFrame) -> None:
        if table_name in self.path.split("/"):
            rows.collect()
            raise Stopped
        original_write(self, batch, rows)

    return patch.object(BatchTable, "write", write_or_fail)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configs. Assumes they start at their default values."""
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            spark.conf.unset(key)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_coordinates(trips: pd.DataFrame, endpoint: str) -> np.ndarray:
    """Return the latitude and longitude of each trip's pickup or dropoff."""
    return trips[[f"{endpoint}_latitude", f"{endpoint}_longitude"]].to_numpy(float)


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre using a brute-force search."""
    return ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)


def _run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            # Copy the data into DuckDB: a direct scan relies on Parquet statistics, which omit NaN.
            connection.from_arrow(
                pq.read_table(f"{data_dir}/{table_name}.parquet")
            ).create(table_name)
        return connection.sql(sql).to_arrow_table()


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query on the tables in ``data_dir`` and return a pandas DataFrame."""
    return _run_duckdb_query(sql, data_dir).to_pandas()


def _sort_key(value) -> tuple:
    if isinstance(value, list | tuple):
        return (2, tuple(map(_sort_key, value)))
    if value is None or value != value:
        return (0, value is None)
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 10
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-7
) -> None:
    """Assert that rows match, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = sorted(actual.collect(), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    expected = _run_duckdb_query(sql, data_dir)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == schema.simpleString(), schema.simpleString()
    assert_rows_equal(actual, zip(*(column.to_pylist() for column in expected.columns)))


def assert_matches_sql_for_datasets(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    sql: str,
    data_dirs: Iterable[str],
) -> None:
    """Run ``assert_matches_sql`` on the data directories concurrently, each in its own session."""

    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark.newSession(), data_dir), sql, data_dir)
        except Exception as error:
            error.add_note(f"with the tables in {data_dir}")
            raise

    run_concurrently(
        spark, {data_dir: partial(check_dataset, data_dir) for data_dir in data_dirs}
    )
