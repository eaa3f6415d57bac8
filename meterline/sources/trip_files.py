"""Reader for uploaded trip CSV files, which may have invalid headers and malformed lines.

Files are processed as a DataFrame with one row per line, so a large file is split across many
tasks and a corrupt file affects only its own rows.
"""

import logging
import re
from dataclasses import dataclass
from functools import reduce
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.execution import materialize_summary, with_optimizer_barrier
from meterline.functions.csv_fields import (
    compatible_type_mask,
    is_blank,
    narrowest_type,
    parse_field,
    split_fields,
    cast_field,
    extract_well_formed_fields,
)
from meterline.operators.joins import join_lookup, filter_by_keys
from meterline.schema import TRIP_FIELDS, TRIP_SCHEMA
from meterline.session import new_scratch_path
from meterline.sources import file_lines
from meterline.sources.stored import save_table

log = logging.getLogger(__name__)

FIELD_TYPES = tuple(field.dataType.simpleString() for field in TRIP_SCHEMA)
LINE_KEY = ("file_path", "line_no")

# File name globs, in order: any month, all uploads for one month, each garage's main file for that
# month, and all uploads for the following month.
ALL_FILES = "yellow_tripdata_*.csv"
MONTH_FILES = "yellow_tripdata_2016_02*.csv"
MAIN_MONTH_FILES = "yellow_tripdata_2016_02.csv"
NEXT_MONTH_FILES = "yellow_tripdata_2016_03*.csv"

# A DataFrame of file lines, or the path to a directory of files.
Uploads = DataFrame | str
Header = Literal["present", "absent", "per_file"]
Types = Literal["fixed", "inferred"]

_STANDARD_FIELD_INDICES = list(range(len(TRIP_FIELDS)))


@dataclass(frozen=True)
class CsvOptions:
    """CSV parsing options.

    With ``header="present"``, line 1 must list the trip fields in standard order. With ``absent``,
    every line is data in that order. With ``per_file``, line 1 is a header if it lists all field
    names in any order, and data if it lists none. Any other file is rejected entirely.

    With ``types="inferred"``, each column gets the narrowest type that fits all its values, at the
    cost of an extra pass. Where ``fixed`` would null out a value, the column falls back to string.
    """

    sep: str = ","
    header: Header = "present"
    types: Types = "fixed"

    def __post_init__(self):
        if len(self.sep) != 1 or self.sep in '"\r\n':
            raise ValueError(
                "The separator must be one character, and no quote or line end."
            )
        for value, literal_type in ((self.header, Header), (self.types, Types)):
            if value not in get_args(literal_type):
                raise ValueError(
                    f"{value!r} is none of {', '.join(get_args(literal_type))}."
                )


def _name_matches(pattern: str) -> Column:
    """Check whether the file name in ``file_path`` matches a glob with ``*`` and ``?``."""
    wildcards = {"*": "[^/]*", "?": "[^/]"}
    name_regex = "".join(wildcards.get(char, re.escape(char)) for char in pattern)
    return F.substring_index("file_path", "/", -1).rlike(rf"\A{name_regex}\z")


def _detect_layout(first_line: Column, options: CsvOptions) -> dict[str, Column]:
    """Detect a file's ``layout`` (null if rejected) and non-standard field indices (``places``)."""
    indices = F.lit(None)
    standard_indices = F.lit(_STANDARD_FIELD_INDICES)
    if options.header == "absent":
        layout = F.lit("headless")
    elif options.header == "present":
        layout = F.when(F.lower(first_line) == options.sep.join(TRIP_FIELDS), "headed")
    else:
        names = split_fields(F.lower(first_line), options.sep)
        expected = F.lit(list(TRIP_FIELDS))
        has_header = F.sort_array(names) == F.sort_array(expected)
        is_headerless = first_line.isNull() | ~F.arrays_overlap(names, expected)
        layout = F.when(has_header, "headed").when(is_headerless, "headless")
        indices = F.when(
            has_header,
            F.transform(expected, lambda name: F.array_position(names, name) - 1),
        )
    indices = F.coalesce(indices.cast("array<int>"), standard_indices)
    return {
        "layout": layout,
        "places": (
            F.nullif(indices, standard_indices) if options.sep == "," else indices
        ),
    }


def parse_lines(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``extra_cols`` and the 19 parsed trip fields. Missing or malformed fields are null."""
    fields = extract_well_formed_fields(F.col("line_text"), FIELD_TYPES).alias("fields")
    values = (
        cast_field(F.get("fields", index), dtype).alias(name)
        for index, (name, dtype) in enumerate(zip(TRIP_FIELDS, FIELD_TYPES))
    )
    return with_optimizer_barrier(
        with_optimizer_barrier(lines.select(*extra_cols, fields)).select(
            *extra_cols, *values
        )
    )


def cast_to_trip_schema(trips: DataFrame) -> DataFrame:
    """Cast columns with inferred types to the trip schema. Incompatible values become null."""
    actual_types, casts = dict(trips.dtypes), {}
    for name, dtype in zip(TRIP_FIELDS, FIELD_TYPES):
        if actual_types[name] != dtype:
            text = F.col(name).cast("string")
            normalized = (
                F.regexp_replace(text, r"\.0$", "")
                if actual_types[name] == "double"
                else text
            )
            casts[name] = parse_field(normalized, dtype)
    return trips.withColumns(casts)


@dataclass(frozen=True)
class TripFiles:
    """A set of CSV files.

    ``catalog`` is a materialized listing of the files, with ``header_ok``, ``total_lines``,
    ``layout`` and ``places``. ``lines`` holds their contents, along with those of the unselected
    files listed in ``other_files``.
    """

    lines: DataFrame
    catalog: DataFrame
    other_files: DataFrame
    options: CsvOptions

    @classmethod
    def open(
        cls,
        uploads: Uploads,
        pattern: str = "*",
        options: CsvOptions = CsvOptions(),
        known: DataFrame | None = None,
    ) -> "TripFiles":
        """Open the files matching ``pattern``, skipping any whose ``file_path`` is in ``known``."""
        if isinstance(uploads, str):
            lines, files = file_lines.read_file_lines(
                get_session(uploads), uploads, pattern, known
            )
        else:
            lines, files = file_lines.from_table(uploads, pattern)
        is_selected = _name_matches(pattern)
        if known is not None:
            known_paths = known.select(
                "file_path", F.lit(True).alias("seen")
            ).distinct()
            files = files.join(known_paths, "file_path", "left")
            is_selected = is_selected & F.isnull("seen")
        file_metadata = files.withColumns(
            _detect_layout(F.col("first_line"), options)
        ).select(
            "file_path",
            F.col("layout").isNotNull().alias("header_ok"),
            *("total_lines", "layout", "places", is_selected.alias("chosen")),
        )
        catalog = materialize_summary(file_metadata)
        other_files = catalog.filter("NOT chosen").select("file_path")
        return cls(lines, catalog.filter("chosen").drop("chosen"), other_files, options)

    def refused(self) -> DataFrame:
        """Return the paths of the files that failed header validation."""
        return self.catalog.filter("NOT header_ok").select("file_path")

    def report_refused(self, listed_in: str | None = None) -> None:
        """Log the number of rejected files, if any, and the table that lists them.

        If ``listed_in`` is not given, the list is written to a table in the shared scratch directory.
        """
        if not self.refused().isEmpty():
            if listed_in is None:
                listed_in = new_scratch_path(self.lines.sparkSession, "refused-files")
                save_table(self.refused(), listed_in)
            log.warning(
                "Refused %d files for their header; see %s",
                self.refused().count(),
                listed_in,
            )

    def body_lines(self) -> DataFrame:
        """Return the data lines of the accepted files, with their ``layout`` and ``places``."""
        accepted = self.catalog.filter("header_ok").select(
            "file_path", "layout", "places"
        )
        if self.options.header == "per_file":
            lines = join_lookup(self.lines, accepted, "file_path", spread_by="line_no")
        else:
            excluded = self.refused().union(self.other_files)
            lines = filter_by_keys(
                self.lines, accepted.select("file_path"), "line_no", excluded
            )
            lines = lines.withColumns(
                _detect_layout(F.lit(self.options.sep.join(TRIP_FIELDS)), self.options)
            )
        return lines.filter("line_no > 1 OR layout = 'headless'")

    def trips(self, *extra_cols: str) -> DataFrame:
        """Parse each non-blank data line into a typed row, with ``extra_cols`` first."""
        lines = self.body_lines().filter(~is_blank(F.col("line_text")))
        if self.options.sep != "," or self.options.types == "inferred":
            return self._parse_by_place(lines, extra_cols)
        parsed_dfs = [parse_lines(lines.filter("places IS NULL"), *extra_cols)]
        if not self.catalog.filter("places IS NOT NULL").isEmpty():
            parsed_dfs.append(
                self._parse_by_place(lines.filter("places IS NOT NULL"), extra_cols)
            )
        return reduce(DataFrame.union, parsed_dfs)

    def _parse_by_place(
        self, lines: DataFrame, extra_cols: tuple[str, ...]
    ) -> DataFrame:
        """Parse fields by index. Slower than ``parse_lines``, but supports any layout."""
        raw_fields = split_fields(F.col("line_text"), self.options.sep).alias("split")
        indices = F.coalesce("places", F.lit(_STANDARD_FIELD_INDICES))
        ordered_fields = F.transform(
            indices, lambda index: F.get("split", index)
        ).alias("fields")
        fields_df = with_optimizer_barrier(
            with_optimizer_barrier(
                lines.select(*extra_cols, "places", raw_fields)
            ).select(*extra_cols, ordered_fields)
        )
        dtypes = (
            _infer_types(fields_df) if self.options.types == "inferred" else FIELD_TYPES
        )
        values = (
            parse_field(F.get("fields", index), dtype)
            for index, dtype in enumerate(dtypes)
        )
        return with_optimizer_barrier(
            fields_df.select(*extra_cols, *values).toDF(*extra_cols, *TRIP_FIELDS)
        )


def _infer_types(fields_df: DataFrame) -> list[str]:
    exploded = fields_df.select(F.posexplode("fields").alias("at", "field")).filter(
        "field <> ''"
    )
    type_expr = narrowest_type(F.bit_and(compatible_type_mask(F.col("field"))))
    inferred_types = dict(exploded.groupBy("at").agg(type_expr).collect())
    return [
        inferred_types.get(index, "string").replace("timestamp", "timestamp_ntz")
        for index in _STANDARD_FIELD_INDICES
    ]


def get_session(uploads: Uploads) -> SparkSession:
    """Return the DataFrame's SparkSession, or the active session if ``uploads`` is a path."""
    return SparkSession.active() if isinstance(uploads, str) else uploads.sparkSession
