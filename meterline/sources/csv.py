"""Read and write trusted files with Spark's CSV source. For unvalidated uploads, see trip_files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterline.functions.clock import TIME_FORMAT
from meterline.functions.numeric import quoted
from meterline.schema import TRIP_FIELDS, TRIP_SCHEMA


def read_trip_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    infer_schema: bool = False,
    header: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Read files, directories or glob patterns into one DataFrame. Malformed fields become null.

    With the fixed trip schema, a mismatched header fails the read instead of being mapped by
    position. Schema inference takes column names and types from the files, at the cost of an
    extra pass.
    """
    reader = spark.read.options(
        header=header,
        sep=sep,
        escape='"',
        timestampNTZFormat=TIME_FORMAT,
        enforceSchema=False,
    )
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not infer_schema:
        return reader.csv(paths, schema=TRIP_SCHEMA)
    column_defs = (
        f"{quoted(name.lower())} {'timestamp_ntz' if dtype == 'timestamp' else dtype}"
        for name, dtype in reader.csv(
            paths, inferSchema=True, timestampFormat=TIME_FORMAT
        ).dtypes
    )
    return reader.csv(paths, schema=", ".join(column_defs))


def write_trip_csv(trips: DataFrame, output_dir: str) -> None:
    """Write the 19 trip fields to a new directory, as CSV with headers that both readers accept."""
    writer = trips.select(*TRIP_FIELDS).write.options(
        header=True,
        escape='"',
        timestampNTZFormat=TIME_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    writer.csv(output_dir)
