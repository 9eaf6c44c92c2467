"""Strict parsing of strings into typed values.

Spark's casts are lenient: they trim, and accept ``2025-3``, ``1d`` or ``NaN``. These parsers validate the format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"

# Candidate types for inference, in order of preference. Each has one bit in a type mask.
_INFERRED_TYPES = ("int", "bigint", "double", "date", "boolean")


def parse_day(text: Column) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format, returning null for anything else."""
    return when(text.rlike(_DATE), text.try_cast("date"))


def parse_value(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``, returning null if it is empty or invalid for that type."""
    if data_type == "date":
        return parse_day(text)
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return when(text.rlike(_INTEGER), text.try_cast(data_type))
    if data_type in ("float", "double"):
        return when(text.rlike(_DECIMAL), text.try_cast(data_type))
    if data_type == "boolean":
        return when(text.rlike(r"(?i)\A(true|false)\z"), text.try_cast(data_type))
    return when(text != "", text.try_cast(data_type))


def _type_bitmask(*type_names: str) -> int:
    return sum(1 << _INFERRED_TYPES.index(name) for name in type_names)


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types that can represent the text, or null for null or empty text.

    Aggregate with ``bit_and`` to find the types valid for a whole column, then choose one with ``narrowest_type``.
    """
    return (
        when(text.isNull() | (text == ""), lit(None))
        .when(
            parse_value(text, "int").isNotNull(),
            _type_bitmask("int", "bigint", "double"),
        )
        .when(
            parse_value(text, "bigint").isNotNull(), _type_bitmask("bigint", "double")
        )
        .when(text.rlike(_DECIMAL), _type_bitmask("double"))
        .when(parse_day(text).isNotNull(), _type_bitmask("date"))
        .when(parse_value(text, "boolean").isNotNull(), _type_bitmask("boolean"))
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a ``compatible_type_mask`` result, or ``string`` if there is none."""
    candidates = (
        when(type_mask.bitwiseAND(_type_bitmask(name)) != 0, name)
        for name in _INFERRED_TYPES
    )
    return coalesce(*candidates, lit("string"))
