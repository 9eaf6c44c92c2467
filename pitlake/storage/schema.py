"""Schema enforcement: align a DataFrame with a target table's schema, or report every mismatch."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, NullType, StructType

from pitlake.errors import SchemaMismatchError

# Lossless widening conversions for each numeric type.
_TYPE_WIDENINGS = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


def align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Align ``df`` with ``target_schema`` by column name, ignoring case and order, including in nested structs.

    Missing columns become null and numeric types may be widened. Unknown or ambiguous columns and any other
    type change raise a ``SchemaMismatchError`` that lists every mismatch.
    """
    if df.schema.simpleString() == target_schema.simpleString():
        return df
    mismatches = list(_find_schema_mismatches(df.schema, target_schema, ""))
    if mismatches:
        raise SchemaMismatchError(
            "the rows do not fit the stored schema: " + "; ".join(mismatches)
        )
    return df.to(target_schema)


def _find_schema_mismatches(
    source_type: DataType, target_type: DataType, path: str
) -> Iterator[str]:
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        target_field_types = {
            field.name.lower(): field.dataType for field in target_type
        }
        name_counts = Counter(name.lower() for name in source_type.names)
        for field in source_type:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name.lower() not in target_field_types:
                yield f"unknown column {field_path}"
            elif name_counts[field.name.lower()] > 1:
                yield f"ambiguous column {field_path}"
            else:
                yield from _find_schema_mismatches(
                    field.dataType, target_field_types[field.name.lower()], field_path
                )
    elif isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        yield from _find_schema_mismatches(
            source_type.elementType, target_type.elementType, f"{path}.element"
        )
    elif isinstance(source_type, MapType) and isinstance(target_type, MapType):
        yield from _find_schema_mismatches(
            source_type.keyType, target_type.keyType, f"{path}.key"
        )
        yield from _find_schema_mismatches(
            source_type.valueType, target_type.valueType, f"{path}.value"
        )
    elif source_type not in (
        target_type,
        NullType(),
    ) and target_type.simpleString() not in _TYPE_WIDENINGS.get(
        source_type.simpleString(), ()
    ):
        yield f"column {path} is {source_type.simpleString()}, not {target_type.simpleString()}"
