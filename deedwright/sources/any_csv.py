"""Read and write CSV files with a header, arbitrary columns and multiline quoted values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.parsing import CSV_DIALECT
from deedwright.sources.extract_csv import NULL_MARKER
from deedwright.sources.lines import (
    number_rows_in_file_order,
    take_leading_rows,
    with_file_metadata,
)

# Multiline CSV is not splittable, so each output file must be small enough for one task.
_RECORDS_PER_FILE = 1_000_000


def read_records(
    spark: SparkSession, source: str, needed: int | None = None
) -> tuple[list[str], DataFrame]:
    """Return the first file's column names and the records of all files as strings.

    Empty and NA values become null. Columns are positional and follow ``place``, a row number
    that increases across files in name order. If ``needed`` is set, reading stops soon after
    that many records are covered.
    """
    [(first_path,)] = (
        spark.read.format("binaryFile").load(source).agg(F.min("path")).collect()
    )
    if first_path is None:
        raise ValueError(f"There is no header line in {source}")
    # An explicit line separator stops the parser from normalizing line breaks inside values.
    uses_crlf = spark.read.text(first_path, lineSep="\n").first().value.endswith("\r")
    options = {
        **CSV_DIALECT,
        "multiLine": True,
        "lineSep": "\r\n" if uses_crlf else "\n",
    }
    first_file_df = spark.read.options(**options).csv(first_path)

    raw_df = with_file_metadata(
        spark.read.options(**options).schema(first_file_df.schema).csv(source)
    )
    if needed is None:
        numbered_df = number_rows_in_file_order(raw_df)
    else:
        numbered_df = take_leading_rows(
            raw_df,
            source,
            needed,
            lambda one_file, _: one_file.limit(needed + 1),
            F.lit(True),
        )
    # The join key ``place`` is unique, so this join has no skew.
    headers = numbered_df.groupBy("file_path").agg(F.min("place").alias("place"))
    value_columns = [
        F.nullif(name, F.lit(NULL_MARKER)).alias(name) for name in first_file_df.columns
    ]
    records = numbered_df.join(headers, "place", "anti").select("place", *value_columns)
    return [name or "" for name in first_file_df.first()], records


def write_records(records: DataFrame, column_names: Sequence[str], path: str) -> None:
    """Write the trailing columns as ``column_names``, sorted by ``place`` across the part files."""
    sorted_df = records.repartitionByRange("place").sortWithinPartitions("place")
    sorted_df.select(records.columns[-len(column_names) :]).toDF(
        *column_names
    ).write.options(**CSV_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE).csv(
        path,
        header=True,
        lineSep="\n",
        quoteAll=True,
        nullValue=NULL_MARKER,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
