"""Validate variant values against a JSON schema using column expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
    "items",
}
_VALIDATION_KEYWORDS |= {
    "minItems",
    "maxItems",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

# Regexes matching the start of each type's canonical JSON text.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
    "integer": r"^[-\d]",
}


def schema_errors(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return an array with a ``<path>: <keyword>`` error for each keyword the variant violates.

    A missing value (SQL NULL, not JSON null) produces no errors. Unsupported schema keywords
    raise ``ValueError``, so that no constraint is silently ignored.
    """
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"Unsupported schema keywords at {path}: {', '.join(sorted(unsupported))}."
        )
    json_text = F.to_json(value)

    def cast_if_type(json_type: str, spark_type: str) -> Column:
        return F.when(
            json_text.rlike(_TYPE_PATTERNS[json_type]), value.try_cast(spark_type)
        )

    number = cast_if_type("number", "double")
    string = cast_if_type("string", "string")
    items = cast_if_type("array", "array<variant>")
    fields = cast_if_type("object", "map<string,variant>")
    properties = schema.get("properties", {})

    def has_type(json_types: str | list[str]) -> Column:
        matches = F.lit(False)
        for json_type in [json_types] if isinstance(json_types, str) else json_types:
            integer_check = number % 1 == 0 if json_type == "integer" else F.lit(True)
            matches |= json_text.rlike(_TYPE_PATTERNS[json_type]) & integer_check
        return matches

    def check_additional_properties(allowed: bool) -> Column:
        if not isinstance(allowed, bool):
            raise ValueError(f"additionalProperties at {path} must be true or false.")
        return F.lit(allowed) | F.forall(
            F.map_keys(fields), lambda key: key.isin(*properties)
        )

    validators = {
        "type": has_type,
        "enum": lambda options: json_text.isin(
            [F.to_json(F.parse_json(F.lit(json.dumps(option)))) for option in options]
        ),
        "minimum": lambda bound: number >= bound,
        "maximum": lambda bound: number <= bound,
        "minLength": lambda bound: F.length(string) >= bound,
        "maxLength": lambda bound: F.length(string) <= bound,
        "pattern": string.rlike,
        "minItems": lambda bound: F.array_size(items) >= bound,
        "maxItems": lambda bound: F.array_size(items) <= bound,
        "additionalProperties": check_additional_properties,
    }
    violations = [
        F.when(~validators[key](schema[key]), f"{path}: {key}")
        for key in validators
        if key in schema
    ]
    for name in schema.get("required", ()):
        violations.append(
            F.when(~F.map_contains_key(fields, name), f"{path}.{name}: required")
        )

    errors = [F.array_compact(F.array(*violations).cast("array<string>"))]
    for name, subschema in properties.items():
        errors.append(schema_errors(fields[name], subschema, f"{path}.{name}"))
    if "items" in schema:
        item_errors = F.transform(
            items, lambda item: schema_errors(item, schema["items"], f"{path}[]")
        )
        errors.append(F.coalesce(F.array_distinct(F.flatten(item_errors)), F.array()))
    return F.when(value.isNotNull(), F.concat(*errors)).otherwise(F.array())
