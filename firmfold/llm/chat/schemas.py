"""Validate JSON values by compiling each JSON Schema into a single Spark expression."""

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmfold.llm.expressions import let

Schema = Mapping[str, Any]

# Regexes that identify each JSON type from its canonical serialization.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": "^[-0-9]",
    "integer": r"^-?[0-9]+(\.0)?$",
    "boolean": "^[tf]",
    "null": "^n",
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
}
_STRUCTURAL_KEYWORDS = {"properties", "required", "additionalProperties", "items"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def find_violations(value: Column, schema: Schema, path: str = "arguments") -> Column:
    """Return a variant's schema violations as ``<keyword>:<path>`` strings.

    A missing value has no violations. Supports ``type``, ``enum``, ``minimum``, ``maximum``,
    ``minLength``, ``maxLength``, ``pattern``, ``properties``, ``required``, boolean
    ``additionalProperties`` and ``items``. Any other constraint keyword raises ``ValueError``
    rather than being ignored.
    """
    if (
        unsupported := set(schema)
        - _VALIDATION_KEYWORDS
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"The schema of {path} uses unsupported keywords: {sorted(unsupported)}"
        )
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(
            f"The schema of {path} must give additionalProperties as true or false"
        )

    def validate(instance: Column) -> Column:
        top_level = [
            F.when(fails, f"{keyword}:{path}")
            for keyword, fails in _check_keywords(instance, schema)
        ]
        violations = [
            F.array(*top_level).cast("array<string>"),
            *_find_nested_violations(instance, schema, path),
        ]
        return F.array_compact(F.flatten(F.array_compact(F.array(*violations))))

    return let(value, validate)


def _check_keywords(value: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    json_text = F.to_json(value)
    number = _strict_cast(value, "number", "double")
    string = _strict_cast(value, "string", "string")
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield "type", ~json_text.rlike("|".join(_TYPE_PATTERNS[name] for name in types))
    if "enum" in schema:
        options = [
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        ]
        yield "enum", value.isNotNull() & ~json_text.isin(options)
    if "minimum" in schema:
        yield "minimum", number < schema["minimum"]
    if "maximum" in schema:
        yield "maximum", number > schema["maximum"]
    if "minLength" in schema:
        yield "minLength", F.length(string) < schema["minLength"]
    if "maxLength" in schema:
        yield "maxLength", F.length(string) > schema["maxLength"]
    if "pattern" in schema:
        yield "pattern", ~string.rlike(schema["pattern"])
    if not schema.get("additionalProperties", True):
        names = F.map_keys(_members(value))
        allowed_names = list(schema.get("properties", ()))
        yield "additionalProperties", F.exists(
            names, lambda name: ~name.isin(allowed_names)
        )


def _find_nested_violations(
    value: Column, schema: Schema, path: str
) -> Iterator[Column]:
    for name in schema.get("required", ()):
        is_missing = ~F.map_contains_key(_members(value), name)
        yield F.array(F.when(is_missing, f"required:{path}.{name}"))
    for name, subschema in schema.get("properties", {}).items():
        yield find_violations(
            F.try_element_at(_members(value), F.lit(name)), subschema, f"{path}.{name}"
        )
    if "items" in schema:
        items = _strict_cast(value, "array", "array<variant>")
        violations = F.transform(
            items, lambda item: find_violations(item, schema["items"], f"{path}[]")
        )
        yield F.array_distinct(F.flatten(violations))


def _members(value: Column) -> Column:
    return _strict_cast(value, "object", "map<string, variant>")


def _strict_cast(value: Column, json_type: str, spark_type: str) -> Column:
    """Cast the value if it has the given JSON type, otherwise return null.

    A regular cast would coerce the string "1" to a number.
    """
    has_type = F.to_json(value).rlike(_TYPE_PATTERNS[json_type])
    return F.when(has_type, F.try_variant_get(value, "$", spark_type))
