"""Parsing and schema inference for CSV extracts, which have a header and use NA for nulls."""

import csv
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwright.functions.parsing import (
    INTEGER,
    NUMBER,
    TIMESTAMP,
    parse_csv_fields,
    is_blank,
)
from deedwright.operators.lookup import lookup
from deedwright.runtime import materialize_with_stats

NULL_MARKER = "NA"
TEXT = "text"
# Ordered from narrowest to widest; a column gets the first type that parses all of its values.
_CANDIDATE_TYPES = {
    field_type.name: field_type for field_type in (INTEGER, NUMBER, TIMESTAMP)
}


class InferredColumn(NamedTuple):
    """The inferred type and value counts of one extract column, based on a full scan."""

    column_no: int
    column_name: str
    inferred_type: str
    null_count: int
    value_count: int


def read_header_names(lines: DataFrame) -> list[str]:
    """Return the column names from the first line of the first file."""
    [(header,)] = lines.agg(F.min_by("line_text", "line_id")).collect()
    return next(csv.reader([header or ""]))


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and each file's header from the numbered lines."""
    headers = (
        lines.groupBy("file_name")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id")
    )
    return lookup(
        lines.filter(~is_blank("line_text")),
        materialize_with_stats(headers),
        ["line_id"],
        "anti",
    )


def parse_text_fields(
    records: DataFrame, column_names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Split record lines by position into string columns. Empty, missing and NA fields are null."""
    return records.select(
        *keep, parse_csv_fields("line_text", column_names)
    ).selectExpr(
        *keep, *(f"nullif({name}, '{NULL_MARKER}') AS {name}" for name in column_names)
    )


def infer_columns(
    records: DataFrame, column_names: Sequence[str]
) -> list[InferredColumn]:
    """Infer column types in one full scan. A single unparseable value rules out a type."""
    fields = _positional_names(column_names)
    exploded_fields = F.posexplode(F.array(*fields)).alias("at", "value")
    values_df = parse_text_fields(records, fields).select(exploded_fields)
    parsed_counts_sql = ", ".join(
        f"'{name}', count({field_type.read_sql('value')})"
        for name, field_type in _CANDIDATE_TYPES.items()
    )
    profile_df = values_df.groupBy("at").agg(
        F.expr("count_if(value IS NULL)"),
        F.count("value"),
        F.expr(f"map({parsed_counts_sql})"),
    )
    counts_by_index = {index: counts for index, *counts in profile_df.collect()}
    columns = []
    for index, name in enumerate(column_names):
        null_count, value_count, parsed_counts = counts_by_index.get(index, (0, 0, {}))
        inferred_type = next(
            (
                candidate
                for candidate in _CANDIDATE_TYPES
                if value_count and parsed_counts[candidate] == value_count
            ),
            TEXT,
        )
        columns.append(
            InferredColumn(index + 1, name, inferred_type, null_count, value_count)
        )
    return columns


def parse_typed_records(
    records: DataFrame, columns: Sequence[InferredColumn]
) -> DataFrame:
    """Parse records into the inferred types. Empty or duplicate names get a column number suffix."""
    fields = _positional_names(columns)
    select_exprs, column_names = [], []
    for field, column in zip(fields, columns):
        field_type = _CANDIDATE_TYPES.get(column.inferred_type)
        select_exprs.append(field_type.read_sql(field) if field_type else field)
        name = column.column_name
        while not name or name.lower() in map(str.lower, column_names):
            name = f"{name or 'column'}_{column.column_no}"
        column_names.append(name)
    return (
        parse_text_fields(records, fields).selectExpr(*select_exprs).toDF(*column_names)
    )


def _positional_names(columns: Sequence) -> list[str]:
    return [f"field_{index}" for index in range(len(columns))]
