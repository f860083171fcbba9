"""CSV ingestion, validation, subsetting and export."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.parsing import CSV_DIALECT, NUMBER
from deedwright.functions.sales import is_complete, is_usable
from deedwright.operators.lookup import filter_by_keys
from deedwright.operators.ordering import take_first_rows
from deedwright.runtime import (
    checkpoint,
    literal_table,
    materialize_with_stats,
    stash,
    new_work_dir,
)
from deedwright.schema import SALE_COLUMNS
from deedwright.sources import any_csv, extract_csv
from deedwright.sources.lines import (
    FILE_COLUMNS,
    list_files,
    ordered_writer,
    read_lines,
    read_numbered_lines,
)
from deedwright.sources.register_csv import (
    validate_lines,
    parse_sales,
    read_export,
    read_register,
    write_export,
)
from deedwright.sources.store import Store, replacing
from deedwright.sources.tables import read_sales, table_path

log = logging.getLogger(__name__)

REGISTER_HEAD_LINES = 200_000
EXTRACT_HEAD_RECORDS = 1_500_000


def load_register(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load headerless CSV into the typed ``sales`` table without dropping malformed records."""
    store = Store(spark, output)
    store.publish({"sales": read_register(spark, source)})
    return store.latest("sales")


def validate_register(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Split headerless CSV into complete ``sales`` and a ``quarantine`` table of rejected lines.

    Returns the quarantine table. Nothing is published unless the two tables' row counts sum to
    the input line count.
    """
    lines = read_numbered_lines(spark, source)
    # Parse once and partition by outcome, so each table reads only its own rows and columns.
    validated = validate_lines(lines).selectExpr(
        "* EXCEPT (line_text)",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "if(reason IS NULL, 'sales', 'quarantine') AS outcome",
    )
    staged = stash(validated, partition_by=["outcome"])
    columns = {
        "sales": SALE_COLUMNS,
        "quarantine": (*lines.columns, "reason", "null_columns"),
    }
    tables = {
        name: staged.filter(f"outcome = '{name}'").select(*columns[name])
        for name in columns
    }
    store = Store(spark, output)
    with store.new_version() as version_dir:
        row_counts = {}
        for name, df in tables.items():
            df.write.parquet(f"{version_dir}/{name}")
            row_counts[name] = (
                spark.read.schema(df.schema).parquet(f"{version_dir}/{name}").count()
            )
        line_count = lines.count()
        if sum(row_counts.values()) != line_count:
            raise RuntimeError(
                f"Read {line_count} lines from {source} but wrote {row_counts}"
            )
    log.info("Read %d lines and wrote %s", line_count, row_counts)
    return store.latest("quarantine")


def load_new_files(
    spark: SparkSession, source: str, output: str, through: str | None = None
) -> DataFrame:
    """Append usable sales from unprocessed files to ``sales`` and return the ``ledger``.

    Sales and ledger entries are committed atomically, so an interrupted run is safe to retry.
    Files are identified by full path. Files whose names sort after ``through`` are deferred to a
    later run.
    """
    store = Store(spark, output)
    candidate_files = list_files(spark, source)
    if through is not None:
        candidate_files = candidate_files.filter(F.col("file_name") <= through)
    if store.versions():
        candidate_files = candidate_files.join(
            store.appended("ledger"), "file_path", "anti"
        )
    new_files = materialize_with_stats(candidate_files.select("file_path"))
    log.info("%d files are new in %s", new_files.count, source)
    if new_files.count == 0 and store.versions():
        return store.appended("ledger")

    lines = filter_by_keys(read_lines(spark, source), new_files)
    with store.new_version() as version_dir:
        sales = parse_sales(lines, keep=FILE_COLUMNS).filter(is_usable())
        sales.write.parquet(f"{version_dir}/sales")
        loaded_sales = spark.read.schema(sales.schema).parquet(f"{version_dir}/sales")
        _ledger_entries(lines, loaded_sales).write.parquet(f"{version_dir}/ledger")
    return store.appended("ledger")


def cut_register(
    spark: SparkSession, source: str, output: str, count: int = REGISTER_HEAD_LINES
) -> DataFrame:
    """Copy the first ``count`` raw lines, in order, to the ``lines`` directory as text."""
    head = take_first_rows(
        read_numbered_lines(spark, source, needed=count), "line_id", count
    )
    head = checkpoint(head.select("row_no", "line_text"))
    with Store(spark, output).new_version() as version_dir:
        ordered_writer(head, "row_no").text(f"{version_dir}/lines")
    return head


def cut_extract(
    spark: SparkSession, source: str, output: str, count: int = EXTRACT_HEAD_RECORDS
) -> DataFrame:
    """Copy the first ``count`` sales from CSV files with headers to ``records``, in order."""
    records = extract_csv.filter_record_lines(
        read_numbered_lines(spark, source, needed=count)
    )
    numbered = take_first_rows(records, "line_id", count)
    head = checkpoint(
        extract_csv.parse_text_fields(numbered, SALE_COLUMNS, keep=["row_no"])
    )
    price_sql = NUMBER.read_sql("price")
    # Keep the original text of valid prices; Spark would write large ones in scientific notation.
    csv_records = head.withColumn(
        "price", F.expr(f"if({price_sql} IS NULL, NULL, price)")
    )
    with Store(spark, output).new_version() as version_dir:
        ordered_writer(csv_records, "row_no").options(**CSV_DIALECT).csv(
            f"{version_dir}/records",
            header=True,
            nullValue=extract_csv.NULL_MARKER,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return head.withColumn("price", F.expr(price_sql))


def cut_csv(
    spark: SparkSession, source: str, output: str, count: int = EXTRACT_HEAD_RECORDS
) -> DataFrame:
    """Copy the header and first ``count`` records of arbitrary CSV files to ``records``.

    Values are copied as text, and empty or NA values are written as NA. Returns the output read
    back from storage, with a 1-based ``row_no`` followed by the header's columns.
    """
    names, records = any_csv.read_records(spark, source, needed=count)
    store = Store(spark, output)
    with store.new_version() as version_dir:
        any_csv.write_records(
            take_first_rows(records, "place", count), names, f"{version_dir}/records"
        )
    names, written_records = any_csv.read_records(spark, store.path("records"))
    return (
        take_first_rows(written_records, "place", count)
        .drop("place")
        .toDF("row_no", *names)
    )


def load_extract(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load CSV with headers into typed ``records``; return the inferred ``columns`` metadata."""
    lines = read_numbered_lines(spark, source)
    names = extract_csv.read_header_names(lines)
    if not names:
        raise ValueError(f"There is no header line in {source}")
    records = extract_csv.filter_record_lines(lines)
    inferred_columns = extract_csv.infer_columns(records, names)
    column_metadata = literal_table(
        spark,
        inferred_columns,
        "column_no int, column_name string, inferred_type string,"
        " null_count bigint, value_count bigint",
    )
    typed_records = extract_csv.parse_typed_records(records, inferred_columns)
    Store(spark, output).publish({"records": typed_records, "columns": column_metadata})
    return column_metadata


def export_complete_sales(sales: DataFrame, output: str) -> DataFrame:
    """Export complete sales as CSV to ``<output>/sales``, then read back and return the export.

    An existing export is replaced only after the new files are fully written.
    """
    with replacing(sales.sparkSession, output, "sales") as staging_dir:
        write_export(sales.filter(is_complete()), staging_dir)
    return read_export(sales.sparkSession, f"{output.rstrip('/')}/sales")


def register_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived register lines as typed sales."""
    source = table_path(data_dir, "register_lines")
    return load_register(spark, source, new_work_dir(spark, "register"))


def register_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived register lines that fail validation, with their rejection reasons."""
    source = table_path(data_dir, "register_lines")
    return validate_register(spark, source, new_work_dir(spark, "validated-register"))


def register_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the oldest file first, then the remaining files, and return the ledger."""
    source = table_path(data_dir, "register_lines")
    output = new_work_dir(spark, "register-ledger")
    [(oldest_file,)] = list_files(spark, source).agg(F.min("file_name")).collect()
    load_new_files(spark, source, output, through=oldest_file)
    return load_new_files(spark, source, output).drop("file_path")


def register_head_subset(
    spark: SparkSession, data_dir: str, count: int = REGISTER_HEAD_LINES
) -> DataFrame:
    """Return the first ``count`` lines of the archived register, numbered from 1."""
    source = table_path(data_dir, "register_lines")
    return cut_register(spark, source, new_work_dir(spark, "register-head"), count)


def extract_head_subset(
    spark: SparkSession, data_dir: str, count: int = EXTRACT_HEAD_RECORDS
) -> DataFrame:
    """Return the first ``count`` records of the archived extracts, numbered from 1."""
    source = table_path(data_dir, "extract_lines")
    return cut_extract(spark, source, new_work_dir(spark, "extract-head"), count)


def extract_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, inferred type and null count of each column in the archived extracts."""
    return load_extract(
        spark, table_path(data_dir, "extract_lines"), new_work_dir(spark, "extract")
    )


def extract_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived extract records using their inferred schema."""
    output = new_work_dir(spark, "extract")
    load_extract(spark, table_path(data_dir, "extract_lines"), output)
    return Store(spark, output).latest("records")


def clean_sales_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete registered sales after a CSV round trip."""
    return export_complete_sales(
        read_sales(spark, data_dir), new_work_dir(spark, "export")
    )


def _ledger_entries(lines: DataFrame, loaded_sales: DataFrame) -> DataFrame:
    line_counts = lines.groupBy(*FILE_COLUMNS).agg(F.expr("count(*) AS line_count"))
    totals = loaded_sales.groupBy(*FILE_COLUMNS).agg(
        F.expr("count(*) AS loaded_count"),
        F.expr("sum(price) AS total_price"),
        F.expr("min(sale_date) AS first_sale"),
        F.expr("max(sale_date) AS last_sale"),
    )
    return line_counts.join(totals, FILE_COLUMNS, "left").fillna(
        0, ["loaded_count", "total_price"]
    )
