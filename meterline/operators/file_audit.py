"""Schema inference and malformed line detection for uploaded CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.csv_fields import (
    compatible_type_mask,
    is_blank,
    matches_fast_path,
    narrowest_type,
    split_fields,
    type_mask,
)
from meterline.schema import TRIP_FIELDS
from meterline.sources.trip_files import FIELD_TYPES, parse_lines

BLANK, WRONG_WIDTH, UNREADABLE = FAULTS = ("blank", "wrong_width", "unreadable")


def _fast_path_field_types(field: Column, field_index: Column) -> Column:
    """Return the compatible type mask for a field of a fast-path line, without pattern matching.

    Covers most fields; returns null for those that still need ``compatible_type_mask``.
    """

    def has_declared_type(type_name: str) -> Column:
        return field_index.isin(
            [i for i, field_type in enumerate(FIELD_TYPES) if field_type == type_name]
        )

    numeric_mask = F.when(field.contains("."), type_mask("double")).when(
        F.octet_length(field) <= 9, type_mask("int", "bigint", "double")
    )
    timestamp_mask = F.when(has_declared_type("timestamp_ntz"), type_mask("timestamp"))
    return timestamp_mask.when(~has_declared_type("string"), numeric_mask)


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return the non-empty field count and narrowest type for each column in each file's header.

    Uses every line, without sampling. Compatible type masks are intersected map-side, so only
    one row per file and column is shuffled.
    """
    text, field = F.col("line_text"), F.col("field")
    exploded_fields = F.posexplode(split_fields(text))
    headers = lines.filter((F.col("line_no") == 1) & (text != ""))
    header_columns = headers.select(
        "file_path", exploded_fields.alias("at", "column_name")
    )

    fast_path_mask = F.when(
        F.col("routine"), _fast_path_field_types(field, F.col("at"))
    )
    common_mask = F.bit_and(F.coalesce(fast_path_mask, compatible_type_mask(field)))
    field_stats = (
        lines.filter("line_no > 1")
        .withColumn("routine", matches_fast_path(text, FIELD_TYPES))
        .select("file_path", "routine", exploded_fields.alias("at", "field"))
        .filter(field != "")
        .groupBy("file_path", "at")
        .agg(F.count("*").alias("filled"), common_mask.alias("types"))
    )
    return header_columns.join(field_stats, ["file_path", "at"], "left").select(
        "file_path",
        (F.col("at") + 1).alias("field_no"),
        "column_name",
        F.coalesce("filled", F.lit(0)).alias("filled"),
        narrowest_type(F.col("types")).alias("inferred_type"),
    )


def find_malformed_lines(body_lines: DataFrame) -> DataFrame:
    """Return malformed trip lines, each with its first failed check as ``reason``."""
    text = F.col("line_text")
    parsed = parse_lines(
        body_lines.filter(~matches_fast_path(text, FIELD_TYPES)), *body_lines.columns
    )
    non_null_count = F.expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in TRIP_FIELDS)
    )
    reason = (
        F.when(is_blank(text), BLANK)
        .when(F.size(split_fields(text)) != len(TRIP_FIELDS), WRONG_WIDTH)
        .when(
            F.size(F.array_remove(split_fields(text), "")) > non_null_count, UNREADABLE
        )
    )
    return parsed.select(*body_lines.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
