"""Literal and identifier helpers for metadata-driven projections."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, lit, map_from_entries, when


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a nested Python value, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def map_literal(mapping: Mapping[Any, Any], key_type: str, value_type: str) -> Column:
    """Build a map literal from a dictionary with keys of any type."""
    entries = [{"key": key, "value": value} for key, value in mapping.items()]
    schema = f"array<struct<key: {key_type}, value: {value_type}>>"
    return map_from_entries(nested_literal(entries, schema))


def lookup_by_key(key_col: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up each row's key in `mapping`, returning null if it is not found."""
    return coalesce(*[when(key_col == key, value) for key, value in mapping.items()])


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def or_zero(name: str) -> Column:
    """Replace nulls in a numeric column with 0, preserving the column name."""
    return coalesce(name, lit(0)).alias(name)
