"""CSV field splitting and strict parsing.

Spark's CSV reader does not expose a line's field count, and accepts values such as ``NaN``, ``1d``
or a date without a time. Auditing uploads requires both the field count and strict parsing.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.numeric import finite_or_null

# The regex a field must fully match to be parsed as each type.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "string": r"[^,]*+",
}
# Fast path: the common subset of that syntax, where a field is empty or guaranteed to be in range.
# The numeric patterns omit groups and quotes because groups slow down matching.
_FAST_PATH_DATE = (
    r"20\d\d-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31|(?<=[02468][048]-|[13579][26]-)02-29)"
)
_FAST_PATH_TIMESTAMP = rf"{_FAST_PATH_DATE} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FAST_PATH_PATTERNS = {
    "int": r"\d{0,9}",
    "double": r"-?\d*(?!\d)\.?+\d*(?<![-.])",
    "timestamp_ntz": f'(?:{_FAST_PATH_TIMESTAMP}|"{_FAST_PATH_TIMESTAMP}")',
    "string": r'(?:[^,"]*|"[^,"]*")',
}
# Lines up to this length are too short to contain a number that overflows a double.
_FAST_PATH_MAX_LENGTH = 300

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'

# Candidate types for schema inference, narrowest first, mapped to their bitmask flags.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def matches_fast_path(line: Column, types: Sequence[str]) -> Column:
    """Run a cheap check that accepts most valid lines and never accepts a malformed one."""
    line_pattern = ",".join(_FAST_PATH_PATTERNS[data_type] for data_type in types)
    return (F.octet_length(line) <= _FAST_PATH_MAX_LENGTH) & line.rlike(
        rf"\A{line_pattern}\z"
    )


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split a line into an array of string fields, stripping enclosing double quotes."""
    sep_regex = re.escape(sep)
    # Match one field and its delimiter. A field is quoted only if it also ends in a closing quote.
    field_pattern = rf'\G(?:"(?={_QUOTED_TEXT}"{sep_regex}))?+((?<="){_QUOTED_TEXT}|[^{sep_regex}]*+)"?{sep_regex}'
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(sep)), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, sep_regex)
    )


def extract_well_formed_fields(line: Column, types: Sequence[str]) -> Column:
    """Return an array of one field per type, with empty strings for missing or malformed fields."""
    patterns, group_refs = [], []
    for position, data_type in enumerate(types):
        unquoted_pattern = _TYPE_PATTERNS[data_type]
        quoted_pattern = _QUOTED_TEXT if data_type == "string" else unquoted_pattern
        # Capture well-formed fields, quoted or not. Consume malformed ones without capturing.
        patterns.append(
            f'(?>"({quoted_pattern})",|({unquoted_pattern}),|"{_QUOTED_TEXT}",|[^,]*+,|)'
        )
        group_refs.append(f"${2 * position + 1}${2 * position + 2}")
    newline_delimited = F.regexp_replace(
        F.concat(line, F.lit(",")),
        rf"(?s)\A{''.join(patterns)}.*",
        "\n".join(group_refs),
    )
    fast_path_fields = F.split(F.replace(line, F.lit('"')), ",")
    return F.when(matches_fast_path(line, types), fast_path_fields).otherwise(
        F.split(newline_delimited, "\n")
    )


def matches_type_syntax(field: Column, data_type: str) -> Column:
    """Return true if the field matches the type's syntax, without checking its range."""
    return field.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a well-formed field, returning null if it is empty or out of range for the type."""
    value = F.when(field != "", field).try_cast(data_type)
    return finite_or_null(value) if data_type == "double" else value


def parse_field(field: Column, data_type: str) -> Column:
    """Validate and cast a field, returning null if it is missing, empty or invalid for the type."""
    if data_type == "string":
        return cast_field(field, data_type)
    return F.when(
        matches_type_syntax(field, data_type.removeprefix("big")),
        cast_field(field, data_type),
    )


def type_mask(*type_names: str) -> int:
    """Encode a set of types as a bitmask."""
    return sum(_TYPE_BITS[name] for name in type_names)


def compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the types that can represent the field."""

    def can_cast(data_type: str) -> Column:
        return field.try_cast(data_type).isNotNull()

    integer_mask = (
        F.when(can_cast("int"), type_mask("int", "bigint", "double"))
        .when(can_cast("bigint"), type_mask("bigint", "double"))
        .otherwise(type_mask("double"))
    )
    return (
        F.when(matches_type_syntax(field, "int"), integer_mask)
        .when(matches_type_syntax(field, "double"), type_mask("double"))
        .when(
            matches_type_syntax(field, "timestamp_ntz") & can_cast("timestamp_ntz"),
            type_mask("timestamp"),
        )
        .otherwise(type_mask())
    )


def narrowest_type(mask: Column) -> Column:
    """Return the name of the narrowest type in the bitmask, or ``string`` if it is empty."""
    candidates = (
        F.when(mask.bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    )
    return F.coalesce(*candidates, F.lit("string"))
