"""Normalising names and other text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    initcap,
    lit,
    regexp_replace,
    replace,
    split,
    trim,
    url_decode,
)


def title_case(text: Column | str) -> Column:
    """Capitalise each space-separated word and lowercase the rest: ``O'NEIL-GP x`` becomes ``O'neil-gp X``."""
    return initcap(text)


def join_fields(record: Column, *fields: str, separator: str = " ") -> Column:
    """Concatenate struct fields, skipping nulls. Return an empty string if all are null."""
    return concat_ws(separator, *(record[name] for name in fields))


def normalize_spaces(text: Column | str) -> Column:
    """Trim leading and trailing spaces and collapse consecutive spaces into one."""
    return regexp_replace(trim(text), " +", " ")


def split_lines(content: Column | str) -> Column:
    """Split text into lines, removing the LF or CRLF line endings."""
    return split(replace(content, lit("\r\n"), lit("\n")), "\n")


def is_filled(line: Column) -> Column:
    """Check whether a line contains any character other than a space."""
    return trim(line) != ""


def split_non_blank_lines(content: Column | str) -> Column:
    """Split text into lines, dropping those that are empty or contain only spaces."""
    return F.filter(split_lines(content), is_filled)


def percent_decode(text: Column) -> Column:
    """Percent-decode a URI path segment, treating plus signs as literals."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
