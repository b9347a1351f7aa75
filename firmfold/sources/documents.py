"""Load settings, and load and save models, as JSON documents."""

import json
from collections.abc import Mapping
from dataclasses import asdict
from importlib.resources import files as package_files
from itertools import chain

from pyspark.sql import SparkSession

from firmfold.columns import COUNTRY, ID, NAME
from firmfold.conditions import level_from_sql, rules_from_sql
from firmfold.model import Model
from firmfold.settings import BlockingRule, Comparison, Level, Settings
from firmfold.storage import files

# Document keys with scalar values, mapped to their ``Settings`` fields.
_PLAIN_KEYS = {
    "probability_two_random_records_match": "prior",
    "em_convergence": "em_convergence",
    "max_iterations": "max_iterations",
    "training_sample": "training_sample",
    "retain_matching_columns": "retain_matching_columns",
    "retain_intermediate_calculation_columns": "retain_bayes_factors",
}

# Optional keys, mapped to their only supported value.
_FIXED_KEYS = {"link_type": "dedupe_only", "unique_id_column_name": ID}

_COMPARISON_NAMES = {NAME: "name", COUNTRY: "country"}


def settings_from_document(document: Mapping) -> Settings:
    """Build settings from a parsed JSON document, using defaults for missing keys."""
    allowed_keys = {
        "description",
        "blocking_rules",
        "comparisons",
        *_PLAIN_KEYS,
        *_FIXED_KEYS,
    }
    _validate_keys(document, allowed_keys)
    for key, supported in _FIXED_KEYS.items():
        if document.get(key, supported) != supported:
            raise ValueError(f"{key} must be {supported!r}, not {document[key]!r}")

    kwargs = {
        field: document[key] for key, field in _PLAIN_KEYS.items() if key in document
    }
    if "blocking_rules" in document:
        kwargs["blocking_rules"] = tuple(
            chain(*map(_parse_rules, document["blocking_rules"]))
        )
    if "comparisons" in document:
        kwargs["comparisons"] = tuple(map(_parse_comparison, document["comparisons"]))
    return Settings(**kwargs)


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Load settings from a JSON file on any file system accessible to the Spark session."""
    return settings_from_document(json.loads(files.read_text(spark, path)))


def bundled_settings(name: str) -> Settings:
    """Load the named settings from the package's ``presets`` directory."""
    text = (package_files("firmfold") / "presets" / f"{name}.json").read_text(
        encoding="utf-8"
    )
    return settings_from_document(json.loads(text))


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model as a new JSON file, so that later runs can score without training."""
    files.write_text(spark, path, json.dumps(asdict(model), indent=2))


def load_model(spark: SparkSession, path: str) -> Model:
    document = json.loads(files.read_text(spark, path))
    m, u = (
        {name: tuple(values) for name, values in document[key].items()} for key in "mu"
    )
    return Model(m, u, document["prior"])


def _parse_rules(entry: str | Mapping) -> list[BlockingRule]:
    """Parse blocking rules from an SQL join condition or a mapping of ``BlockingRule`` fields."""
    if isinstance(entry, str):
        return rules_from_sql(entry)
    _validate_keys(entry, {"keys", "max_edits", "condition", "overlap"})
    return [BlockingRule(**{**entry, "keys": tuple(entry.get("keys", ()))})]


def _parse_level(entry: Mapping, column: str) -> Level:
    """Parse a level with an ``sql_condition``, a ``measure`` and ``cutoff``, or neither."""
    allowed_keys = {
        "sql_condition",
        "measure",
        "cutoff",
        "label_for_charts",
        "m_probability",
    }
    _validate_keys(entry, allowed_keys)
    label = entry.get("label_for_charts")
    m = entry.get("m_probability")
    if "sql_condition" in entry:
        return level_from_sql(
            entry["sql_condition"], column, label or entry["sql_condition"], m
        )
    measure = entry.get("measure")
    cutoff = entry.get("cutoff", 1.0)
    return Level(
        label or (f"{measure} >= {cutoff}" if measure else "ELSE"), measure, cutoff, m=m
    )


def _parse_comparison(entry: Mapping) -> Comparison:
    _validate_keys(entry, {"name", "column_name", "comparison_levels"})
    if "column_name" not in entry:
        raise ValueError("Every comparison in the settings needs a column_name")
    column = entry["column_name"]
    levels = tuple(
        _parse_level(level, column) for level in entry.get("comparison_levels", ())
    )
    return Comparison(
        entry.get("name", _COMPARISON_NAMES.get(column, column)), column, levels
    )


def _validate_keys(entry: Mapping, allowed_keys: set[str]) -> None:
    if unknown_keys := sorted(set(entry) - allowed_keys):
        raise ValueError(f"Unknown keys in the settings: {', '.join(unknown_keys)}")
