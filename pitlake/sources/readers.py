"""Strict CSV and JSON readers: a record that does not match the schema fails the job instead of producing nulls.

Spark only validates the columns a job uses, so a load must write every column to be fully validated.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    lit,
    raise_error,
    regexp_count,
    substr,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from pitlake.errors import SchemaMismatchError
from pitlake.functions import records
from pitlake.functions.text import is_filled
from pitlake.sources.spec import Format, ddl

# RFC 4180: quotes inside a field are doubled, and a quoted field may contain line breaks.
CSV_DIALECT = {"header": "true", "escape": '"', "multiLine": "true"}

Paths = str | list[str]


def read_declared(
    reader: DataFrameReader | DataStreamReader,
    file_format: Format,
    paths: Paths,
    fields: Mapping[str, str],
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Read or stream files with the declared ``fields``, plus string ``partition_cols`` from ``column=value`` folders.

    A CSV header must list the fields in order. In JSON, missing fields are null and undeclared fields are ignored.
    """
    partition_fields = dict.fromkeys(partition_cols, "string")
    if file_format is Format.CSV:
        reader = reader.schema(ddl({**fields, **partition_fields})).options(
            **CSV_DIALECT, mode="FAILFAST"
        )
        df = reader.csv(
            paths, enforceSchema=False, unescapedQuoteHandling="RAISE_ERROR"
        )
        return _fail_on_unclosed_quotes(
            df.select("*", "_metadata"), paths, list(fields)[-1]
        )
    is_document = file_format is Format.JSON_DOCUMENT
    text_df = reader.schema(ddl({"value": "string", **partition_fields})).text(
        paths, wholetext=is_document
    )
    passthrough_cols = [*partition_cols, "_metadata"]
    parsed_df = (_parse_json_documents if is_document else _parse_json_lines)(
        text_df, fields, passthrough_cols
    )
    return parsed_df.select(
        *records.record_values(col("record"), fields), *passthrough_cols
    )


def _raise_malformed_error(
    description: str, path_col: str = "_metadata.file_path"
) -> Column:
    return raise_error(
        concat(lit(f"malformed or mistyped {description}: "), col(path_col))
    )


def _parse_json_lines(
    lines: DataFrame, fields: Mapping[str, str], carried: Sequence[str]
) -> DataFrame:
    """Parse one ``record`` per line. Avoids Spark's JSON reader, which drops everything after a line's first value."""
    parsed, line = col("parsed"), col("value")
    return (
        lines.filter(is_filled(line))
        .select(
            records.parse_record(line, fields, records.EXPORTED_JSON).alias("parsed"),
            *carried,
        )
        .withColumn(
            "record",
            when(records.record_matches_schema(parsed, fields), parsed).otherwise(
                _raise_malformed_error("JSON line")
            ),
        )
    )


def _parse_json_documents(
    texts: DataFrame, fields: Mapping[str, str], carried: Sequence[str]
) -> DataFrame:
    """Parse one ``record`` per JSON object. Spark's ``multiLine`` reader drops everything after a file's first value."""
    document, text = col("document"), col("value")
    text = when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )
    valid_records = when(
        records.document_matches_schema(document, fields), document["records"]
    ).otherwise(_raise_malformed_error("JSON document"))
    documents_df = texts.select(
        records.parse_document(text, fields, records.EXPORTED_JSON).alias("document"),
        *carried,
    )
    return documents_df.select(explode(valid_records).alias("record"), *carried)


def _fail_on_unclosed_quotes(df: DataFrame, paths: Paths, last_field: str) -> DataFrame:
    """Fail on a CSV file with an unclosed quote, where Spark would parse the remaining rows as one final field.

    Such a file has an odd number of quotes. Streams cannot count per file, so they reject line breaks in that field.
    """
    if df.isStreaming:
        has_line_break = col(f"`{last_field}`").cast("string").rlike(r"[\r\n]")
        return df.filter(
            when(has_line_break, _raise_malformed_error("CSV quoting")).otherwise(True)
        )
    lines_df = df.sparkSession.read.text(paths, recursiveFileLookup=True).filter(
        col("value").contains('"')
    )
    counts_df = lines_df.groupBy("_metadata.file_path").agg(
        F.sum(regexp_count("value", lit('"'))).alias("quotes")
    )
    check_df = counts_df.filter(
        when(
            col("quotes") % 2 == 1, _raise_malformed_error("CSV quoting", "file_path")
        ).otherwise(False)
    )
    return df.union(
        check_df.select(*(lit(None).cast(field.dataType) for field in df.schema))
    )


def read_csv_by_header(
    spark: SparkSession,
    paths: Paths,
    fields: Mapping[str, str],
    optional_cols: Sequence[str] = (),
) -> DataFrame:
    """Read CSV, applying declared types by header name. Any column order is allowed if it is the same in all files.

    The header must include all ``fields``. Other columns are read as strings, and missing ``optional_cols`` are null.
    """
    first_row = (
        spark.read.text(paths)
        .filter(is_filled(col("value")) & expr("_metadata.file_block_start = 0"))
        .first()
    )
    canonical_names = {name.lower(): name for name in (*fields, *optional_cols)}
    header = [
        canonical_names.get(name.lower(), name)
        for name in (next(csv.reader([first_row.value])) if first_row else fields)
    ]
    missing_cols = [name for name in fields if name not in header]
    if missing_cols:
        raise SchemaMismatchError(
            f"the CSV header lacks the columns {', '.join(missing_cols)}"
        )
    df = read_declared(
        spark.read,
        Format.CSV,
        paths,
        {name: fields.get(name, "string") for name in header},
    )
    return df.withColumns(
        {name: lit(None).cast("string") for name in optional_cols if name not in header}
    )
