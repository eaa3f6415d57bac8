"""Shared SparkSession and data directory fixtures."""

import os

import pytest

from meterline.session import build_session
from tests.odd_tables import ZONE_ANCHORS, generate_edge_case_tables
from tests.support import (
    CSV_HEADER,
    make_csv_line,
    make_file_rows,
    numbered,
    make_trip,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.retainedExecutions": "5",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Sample tables at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Edge-case tables with nulls, duplicates, hot keys and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def no_trips(tmp_path_factory) -> str:
    """Tables that are all empty except for the zone anchors."""
    return write_tables(tmp_path_factory.mktemp("none"), zone_anchors=ZONE_ANCHORS)


@pytest.fixture(scope="session")
def one_trip(tmp_path_factory) -> str:
    """A single trip, so every column is constant and a holdout split leaves no training data."""
    return write_tables(
        tmp_path_factory.mktemp("one"),
        yellow_trips=numbered([make_trip()]),
        trip_file_lines=make_file_rows(
            {"a/yellow_tripdata_2016_02.csv": [CSV_HEADER, make_csv_line()]}
        ),
        zone_anchors=ZONE_ANCHORS,
    )


@pytest.fixture(scope="session")
def all_data(sample_tables, odd_data, one_trip, no_trips) -> list[str]:
    """All of the data directories above."""
    return [sample_tables, odd_data, one_trip, no_trips]
