"""Column selection, renaming and union helpers. Names are matched case-insensitively, as in Spark."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from pitlake.errors import SchemaMismatchError, SpecError


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise a ``SpecError`` listing any ``required`` columns that are missing from ``available``."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise SpecError(f"unknown columns: {', '.join(missing)}")


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, so that renames never chain. Unknown or colliding names raise ``SpecError``."""
    require_columns(df.columns, renames)
    renames_lower = {old.lower(): new for old, new in renames.items()}
    names = [renames_lower.get(name.lower(), name) for name in df.columns]
    if len({name.lower() for name in names}) < len(names):
        raise SpecError(f"renaming gives two columns the same name: {', '.join(names)}")
    return df.toDF(*names)


def nested_paths(
    schema: StructType, names: Iterable[str], *, with_structs: bool = False
) -> list[str]:
    """Return the SQL paths of the named columns, flattening structs. ``with_structs`` also lists each struct itself."""
    paths = []
    for name in names:
        data_type = schema[name].dataType
        if with_structs or not isinstance(data_type, StructType):
            paths.append(quoted(name))
        if isinstance(data_type, StructType):
            child_paths = nested_paths(
                data_type, data_type.names, with_structs=with_structs
            )
            paths += [f"{quoted(name)}.{path}" for path in child_paths]
    return paths


def is_key_non_null(key: Sequence[str]) -> Column:
    """Return a predicate that is true when every key column is non-null. An empty string is not null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key))


def drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop the rows that have a null in any key column."""
    return df.filter(is_key_non_null(key))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Differing column sets raise ``SchemaMismatchError``."""
    dfs = list(dfs)
    column_sets = [{name.lower() for name in df.columns} for df in dfs]
    mismatched = set.union(*column_sets) - set.intersection(*column_sets)
    if mismatched:
        raise SchemaMismatchError(
            f"not every table has the columns {', '.join(sorted(mismatched))}"
        )
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Union DataFrames by column name, adding a leading ``tag`` column that identifies each row's source."""
    return union_by_name(
        df.select(lit(label).alias(tag), "*") for label, df in dfs.items()
    )
