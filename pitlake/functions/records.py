"""Strict parsing of CSV lines and JSON strings stored in a column."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    forall,
    from_json,
    instr,
    is_valid_utf8,
    json_array_length,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from pitlake.functions.values import parse_day

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Options for JSON written by Spark, which uses "NaN" and "Infinity" for floats that JSON cannot represent.
EXPORTED_JSON = {**STRICT_JSON, "allowNonNumericNumbers": "true"}

_CORRUPT_RECORD_COLUMN = "_unparsed"
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_REWRITTEN_NUMBER = r'\n(?:-?\d++\.|[0\[{"])'
# Marks a number while it is parsed as a string. U+FDD0 is a noncharacter, which Unicode reserves for internal use.
_NUMBER_MARKER = "﷐number﷐"


def csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of untrimmed fields. Quotes inside a quoted field are escaped by doubling."""

    def unquote(text: Column) -> Column:
        unescaped = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
        return when(text.rlike(rf"\A{_QUOTED_FIELD}\z"), unescaped).otherwise(text)

    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def is_single_json_value(text: Column) -> Column:
    """Check that the text is valid UTF-8 and contains one JSON value with no trailing content.

    Spark's JSON functions stop at the end of the first value and ignore the rest. Wrapping the text in brackets
    forces all of it to be parsed; the second check catches input that closes those brackets itself.
    """

    def count_elements(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    return (
        is_valid_utf8(text)
        & count_elements(",0]").eqNullSafe(2)
        & (~text.contains("]") | count_elements("]").eqNullSafe(1))
    )


def _parse_object(
    text: Column, fields: Mapping[str, str], options: Mapping[str, str] = STRICT_JSON
) -> Column:
    schema = ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in {**fields, _CORRUPT_RECORD_COLUMN: "string"}.items()
    )
    return from_json(
        text, schema, {**options, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )


def _schema(fields: Mapping[str, str]) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
    )


def _iter_leaf_fields(
    record: Column, schema: StructType
) -> Iterator[tuple[Column, StructField]]:
    for field in schema:
        value = record[field.name]
        yield from (
            _iter_leaf_fields(value, field.dataType)
            if isinstance(field.dataType, StructType)
            else [(value, field)]
        )


def _may_hold_altered_numbers(record: Column, fields: Mapping[str, str]) -> Column:
    """Check whether any string field starts like a Spark-serialised decimal, zero, array or object."""
    string_values = (
        value
        for value, field in _iter_leaf_fields(record, _schema(fields))
        if isinstance(field.dataType, StringType)
    )
    return concat_ws(
        "\n", lit(""), *(left(text, lit(10)) for text in string_values)
    ).rlike(_REWRITTEN_NUMBER)


def _protect_numbers(text: Column, fields: Mapping[str, str]) -> Column:
    """Replace floating-point literals outside numeric fields with marked strings for ``_restore_numbers``.

    Spark round-trips a number in a string field through a double, so ``1.10`` would become ``1.1``.
    """
    leaves = [field for _, field in _iter_leaf_fields(text, _schema(fields))]
    if not all(isinstance(leaf.dataType, AtomicType) for leaf in leaves):
        return text
    numeric_names = (
        leaf.name for leaf in leaves if isinstance(leaf.dataType, NumericType)
    )
    numeric_field_pattern = rf'"(?:{"|".join(["(?!)", *map(re.escape, numeric_names)])})"\s*+:\s*+{_JSON_NUMBER}'
    skip_pattern = (
        rf'[^"\d-]++|{numeric_field_pattern}|{_JSON_STRING}|(?!-0)-?\d++(?![.eE])'
    )
    return regexp_replace(
        text,
        rf"\G((?:{skip_pattern})*+)({_JSON_NUMBER})(?=\s*+[,\]}}])",
        f'$1"{_NUMBER_MARKER}$2"',
    )


def _restore_numbers(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        nested_fields = (
            _restore_numbers(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*nested_fields))
    if isinstance(data_type, StringType):
        restored = regexp_replace(value, f'"?{_NUMBER_MARKER}({_JSON_NUMBER})"?', "$1")
        return when(value.contains(_NUMBER_MARKER), restored).otherwise(value)
    return value


def _date_types_to_string(fields: Mapping[str, str]) -> dict[str, str]:
    return {
        name: "string" if data_type == "date" else data_type
        for name, data_type in fields.items()
    }


def _has_valid_dates(record: Column, fields: Mapping[str, str]) -> Column:
    is_valid = lit(True)
    for name, data_type in fields.items():
        if data_type == "date":
            is_valid &= record[name].isNull() | parse_day(record[name]).isNotNull()
    return is_valid


def is_json_object(text: Column) -> Column:
    """Check that the text is exactly one well-formed JSON object."""
    return (
        is_single_json_value(text)
        & _parse_object(text, {})[_CORRUPT_RECORD_COLUMN].isNull()
    )


def parse_record(
    text: Column, fields: Mapping[str, str], options: Mapping[str, str] = STRICT_JSON
) -> Column:
    """Parse a JSON object with the declared ``fields``, for ``record_matches_schema`` and ``record_values``."""
    parse_fields = _date_types_to_string(fields)
    lossless_record = _parse_object(
        _protect_numbers(text, fields), parse_fields, options
    )
    # Few records need the slower lossless parse. The one-element array only binds the fast parse to a variable.
    parsed = transform(
        array(_parse_object(text, parse_fields, options)),
        lambda record: when(
            _may_hold_altered_numbers(record, fields), lossless_record
        ).otherwise(record),
    )
    # If the only closing brace is the last character, the object cannot have trailing content.
    is_flat_object = (
        is_valid_utf8(text) & text.endswith("}") & (instr(text, "}") == length(text))
    )
    return when(is_flat_object | is_single_json_value(text), parsed[0])


def record_matches_schema(parsed: Column, fields: Mapping[str, str]) -> Column:
    """Check that the parsed text was exactly one object whose fields match their declared types."""
    return (
        parsed.isNotNull()
        & parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & _has_valid_dates(parsed, fields)
    )


def record_values(parsed: Column, fields: Mapping[str, str]) -> list[Column]:
    """Return a parsed record's declared fields as typed columns. Numbers in string fields keep their formatting."""
    return [
        (
            parse_day(parsed[name])
            if data_type == "date"
            else _restore_numbers(parsed[name], field.dataType)
        ).alias(name)
        for (name, data_type), field in zip(fields.items(), _schema(fields))
    ]


def parse_document(
    text: Column, fields: Mapping[str, str], options: Mapping[str, str] = STRICT_JSON
) -> Column:
    """Parse a JSON object or an array of objects into a struct with a ``records`` array."""
    json_array = when(text.rlike(r"\A\s*+\["), text).otherwise(
        concat(lit("["), text, lit("]"))
    )
    element_ddl = ", ".join(
        f"`{name}`: {data_type}"
        for name, data_type in _date_types_to_string(fields).items()
    )
    wrapped = concat(lit('{"records":'), _protect_numbers(json_array, fields), lit("}"))
    return when(
        is_single_json_value(text),
        _parse_object(wrapped, {"records": f"array<struct<{element_ddl}>>"}, options),
    )


def document_matches_schema(parsed: Column, fields: Mapping[str, str]) -> Column:
    """Check that a parsed document was well formed and every element is an object with the declared types."""
    all_records_valid = forall(
        parsed["records"],
        lambda record: record.isNotNull() & _has_valid_dates(record, fields),
    )
    return coalesce(
        parsed[_CORRUPT_RECORD_COLUMN].isNull() & all_records_valid, lit(False)
    )
