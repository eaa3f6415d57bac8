"""Data quality jobs that quarantine invalid input with rejection reasons for traceability."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.execution import cached
from meterline.jobs.output import JobOutput, open_trip_files
from meterline.operators.cleaning import DURATION_CLEANING, Cleaning
from meterline.operators.file_audit import BLANK, FAULTS, find_malformed_lines
from meterline.sources.trip_files import CsvOptions, Uploads, get_session


def validate_files(uploads: Uploads, folder: str, pattern: str = "*") -> JobOutput:
    """Validate the files matching ``pattern`` against the trip schema.

    Writes ``refused_files``, a ``quarantine`` of malformed lines from accepted files, and a
    ``summary`` of line counts by file and category to ``folder``. Rejected files have null counts.
    """
    output = JobOutput(get_session(uploads), folder)
    files = open_trip_files(uploads, pattern, CsvOptions(), output)
    with cached(
        find_malformed_lines(files.body_lines().select(files.lines.columns))
    ) as malformed_df:
        output.save("quarantine", malformed_df.filter(F.col("reason") != BLANK))
        output.save("summary", _count_lines(files.catalog, malformed_df))
    return output


def _count_lines(catalog: DataFrame, malformed_df: DataFrame) -> DataFrame:
    errors_by_file = malformed_df.groupBy("file_path").agg(
        *(F.count_if(F.col("reason") == reason).alias(reason) for reason in FAULTS)
    )
    counts = {reason: F.coalesce(reason, F.lit(0)) for reason in FAULTS}
    counts["good"] = F.col("total_lines") - 1 - reduce(operator.add, counts.values())
    return catalog.join(errors_by_file, "file_path", "left").select(
        *("file_path", "header_ok", "total_lines"),
        *(
            F.when(F.col("header_ok"), n).alias(f"{category}_lines")
            for category, n in counts.items()
        ),
    )


def quarantine_trips(
    raw_df: DataFrame, folder: str, cleaning: Cleaning = DURATION_CLEANING
) -> JobOutput:
    """Write valid trips to ``clean_trips`` and the rest, with reasons, to ``rejected_trips``."""
    output = JobOutput(raw_df.sparkSession, folder)
    output.save_all(
        {
            "clean_trips": lambda: cleaning.clean(raw_df),
            "rejected_trips": lambda: cleaning.rejected(raw_df),
        }
    )
    return output
