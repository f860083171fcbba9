"""Parse the register's headerless 16-column CSV format, and read and write lossless exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.parsing import (
    CSV_DIALECT,
    NUMBER,
    TIMESTAMP,
    parse_csv_fields,
    field_count,
    is_blank,
)
from deedwright.functions.sales import is_complete, null_required_columns
from deedwright.schema import REQUIRED_COLUMNS, SALE_COLUMNS, SALE_SCHEMA
from deedwright.sources.lines import read_lines

_FIELD_TYPES = {field_type.spark_type: field_type for field_type in (NUMBER, TIMESTAMP)}
_MIN_COMPLETE_SALE_FIELDS = SALE_COLUMNS.index(REQUIRED_COLUMNS[-1]) + 1

_EXPORT_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV is not splittable, so each output file must be small enough for one task.
_ROWS_PER_EXPORT_FILE = 1_000_000


def read_register(spark: SparkSession, source: str) -> DataFrame:
    """Read a headerless CSV source as typed sale records."""
    return parse_sales(read_lines(spark, source))


def parse_sales(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each non-blank line into a sale. A malformed field becomes null; the rest are kept."""
    return _with_sale_columns(lines.filter(~is_blank("line_text")), keep)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse every line, flagging incomplete sales with a ``reason`` and their ``null_columns``."""
    parsed_df = _with_sale_columns(
        lines, [*lines.columns, "price AS price_text", "sale_date AS date_text"]
    )
    reason = (
        F.when(is_complete(), None)
        .when(is_blank("line_text"), "blank")
        .when(field_count("line_text") < _MIN_COMPLETE_SALE_FIELDS, "short")
        .when(F.expr("price IS NULL AND price_text IS NOT NULL"), "bad_price")
        .when(F.expr("sale_date IS NULL AND date_text IS NOT NULL"), "bad_date")
        .otherwise("missing_value")
    )
    validated_df = parsed_df.withColumns(
        {"reason": reason, "null_columns": null_required_columns()}
    )
    return validated_df.drop("price_text", "date_text")


def write_export(sales: DataFrame, path: str) -> None:
    """Write sales as CSV with a header. Only the difference between '' and null is lost."""
    sales.select(*SALE_COLUMNS).write.options(
        **_EXPORT_OPTIONS, quoteAll=True, maxRecordsPerFile=_ROWS_PER_EXPORT_FILE
    ).csv(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_export``, failing on any malformed record."""
    reader = spark.read.schema(SALE_SCHEMA).options(**_EXPORT_OPTIONS)
    return reader.csv(path, multiLine=True, mode="FAILFAST")


def _with_sale_columns(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    select_exprs = []
    for field in SALE_SCHEMA:
        field_type = _FIELD_TYPES.get(field.dataType.simpleString())
        select_exprs.append(
            f"{field_type.read_sql(field.name)} AS {field.name}"
            if field_type
            else field.name
        )
    return lines.select("*", parse_csv_fields("line_text", SALE_COLUMNS)).selectExpr(
        *keep, *select_exprs
    )
