"""Fuzz CSV parsing with randomly corrupted lines and compare to a pure-Python reference parser."""

import math
import random
import re
from datetime import datetime

import pytest

from meterline.operators.file_audit import find_malformed_lines, infer_schemas
from meterline.sources.trip_files import FIELD_TYPES, parse_lines
from tests.support import (
    CSV_HEADER,
    assert_rows_equal,
    make_csv_line,
    make_file_rows,
    create_table_df,
)

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def split(line: str) -> list[str]:
    fields = re.findall(r'(?:"((?:[^"]|"")*)"|([^,]*)),', line + ",")
    return [quoted or unquoted for quoted, unquoted in fields]


def read(field: str, kind: str):
    if kind in ("int", "bigint") and re.fullmatch("[+-]?[0-9]+", field):
        limit = 2**31 if kind == "int" else 2**63
        return int(field) if -limit <= int(field) < limit else None
    if (
        kind == "double"
        and re.fullmatch(DECIMAL_PATTERN, field)
        and math.isfinite(float(field))
    ):
        return float(field)
    if kind == "timestamp_ntz":
        try:
            timestamp = datetime.strptime(field, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return timestamp if str(timestamp) == field else None
    return field if kind == "string" and field else None


def classify_parse_error(line: str) -> str | None:
    if len(split(line)) != len(FIELD_TYPES):
        return "wrong_width"
    parse_failures = (
        field and read(field, kind) is None
        for field, kind in zip(split(line), FIELD_TYPES)
    )
    return "unreadable" if any(parse_failures) else None


def infer_field_type(field: str) -> str:
    matching_types = [
        kind
        for kind in ("int", "bigint", "timestamp_ntz")
        if read(field, kind) is not None
    ]
    if matching_types:
        return matching_types[0].removesuffix("_ntz")
    return "double" if re.fullmatch(DECIMAL_PATTERN, field) else "string"


@pytest.fixture(scope="module")
def lines() -> list[str]:
    """Generate synthetic corrupt CSV lines by randomly mutating valid ones."""
    rng = random.Random(12)
    quoted_line = make_csv_line(
        tpep_pickup_datetime='"2016-02-28 23:59:59"', store_and_fwd_flag='"N"'
    )
    replacements = [*'0123456789.,-+" eEdx:é', "", "", "9" * 10, "9" * 310]
    corrupted_lines = []
    for _ in range(3000):
        line = rng.choice([make_csv_line(), quoted_line])
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(line))
            line = (
                line[:offset]
                + rng.choice(replacements)
                + line[offset + rng.randint(0, 2) :]
            )
        corrupted_lines.append(line)
    return corrupted_lines


def split_and_pad_fields(line: str) -> list[str]:
    return (split(line) + [""] * len(FIELD_TYPES))[: len(FIELD_TYPES)]


def test_parsed_values_match_reference(spark, lines):
    parsed_df = parse_lines(
        create_table_df(spark, "trip_file_lines", make_file_rows({"f": lines})),
        "line_text",
    )
    expected = [
        (line, *map(read, split_and_pad_fields(line), FIELD_TYPES)) for line in lines
    ]
    assert_rows_equal(parsed_df, expected, tolerance=0)


def test_parse_errors_match_reference(spark, lines):
    malformed_df = find_malformed_lines(
        create_table_df(spark, "trip_file_lines", make_file_rows({"f": lines}))
    )
    expected = [
        (line, classify_parse_error(line))
        for line in lines
        if classify_parse_error(line)
    ]
    assert 0 < len(expected) < 0.9 * len(lines)
    assert_rows_equal(malformed_df.select("line_text", "reason"), expected)


def test_inferred_types_match_reference(spark, lines):
    files = {line: [CSV_HEADER, line] for line in lines}
    inferred_df = infer_schemas(
        create_table_df(spark, "trip_file_lines", make_file_rows(files))
    )
    expected = [
        (line, field_no, infer_field_type(field))
        for line in files
        for field_no, field in enumerate(split_and_pad_fields(line), start=1)
    ]
    assert_rows_equal(
        inferred_df.select("file_path", "field_no", "inferred_type"), expected
    )
