"""Line-based readers for raw text input.

A source is a text file, a directory or glob of text files, or a line archive: a path
ending in ``.parquet`` that stores the lines of such files with their ``line_id``.
"""

from collections.abc import Callable, Iterator
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.parsing import is_blank
from deedwright.operators.lookup import lookup
from deedwright.operators.ordering import with_cumulative_spans
from deedwright.runtime import materialize_with_stats, session_settings, stash
from deedwright.schema import LINE_SCHEMA

FILE_COLUMNS = ["file_path", "file_name"]
_SPLIT_KEYS = ["file_path", "split_start"]
_ESTIMATED_RECORD_BYTES = 256
# Spark's default. With a file open cost of zero, Spark cannot plan a scan of only a few bytes.
_SMALL_FILE_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "4m"}


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read ``FILE_COLUMNS`` and ``line_text`` for all lines, including blanks, in no set order."""
    if _is_archive(source):
        archive_df = _read_archive(spark, source)
        return archive_df.selectExpr("file_name AS file_path", "file_name", "line_text")
    return _read_text(spark, source).select(*FILE_COLUMNS, "line_text")


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """List the unique ``file_path`` and the ``file_name`` of each file in a source.

    Text files are listed without being read. Archived files use their name as the path.
    """
    if _is_archive(source):
        return read_lines(spark, source).select(*FILE_COLUMNS).distinct()
    return _list_file_sizes(spark, source).select(*FILE_COLUMNS)


def read_numbered_lines(
    spark: SparkSession, source: str, needed: int | None = None
) -> DataFrame:
    """Read lines with a ``line_id`` that increases across files in name order.

    If ``needed`` is set, reading of text files stops soon after the first ``needed`` records
    are covered.
    """
    if _is_archive(source):
        return _read_archive(spark, source)
    lines = _read_text(spark, source)
    if needed is None:
        numbered_df = number_rows_in_file_order(lines)
    else:
        numbered_df = take_leading_rows(
            lines, source, needed, _take_first_splits, ~is_blank("line_text")
        )
    return numbered_df.selectExpr("place AS line_id", "file_name", "line_text")


def with_file_metadata(scan_df: DataFrame) -> DataFrame:
    """Add ``FILE_COLUMNS`` and the ``split_start`` byte offset to each row of a file scan."""
    metadata_fields = [*FILE_COLUMNS, "file_block_start AS split_start"]
    return scan_df.selectExpr("*", *(f"_metadata.{field}" for field in metadata_fields))


def number_rows_in_file_order(df: DataFrame) -> DataFrame:
    """Add ``place``, a 1-based row number across files, to direct ``with_file_metadata`` output."""
    # The generated IDs depend on how the scan is split, so materialize them to keep them stable.
    positioned_df = stash(df.withColumn("position", F.monotonically_increasing_id()))
    split_stats = positioned_df.groupBy(*_SPLIT_KEYS).agg(
        F.expr("count(*) AS size"), F.expr("min(position) AS top")
    )
    split_offsets = with_cumulative_spans(
        split_stats, _SPLIT_KEYS, weight="size"
    ).selectExpr(*_SPLIT_KEYS, "span_start + 1 - top AS shift")
    joined_df = lookup(
        positioned_df, materialize_with_stats(split_offsets), _SPLIT_KEYS
    )
    return joined_df.selectExpr("position + shift AS place", *df.columns)


def take_leading_rows(
    df: DataFrame,
    source: str,
    needed: int,
    take_file_prefix: Callable[[DataFrame, float], DataFrame],
    is_record: Column,
) -> DataFrame:
    """Number enough leading rows to cover ``needed`` records, allowing for one header per file.

    Progressively larger prefixes are scanned, so cost scales with ``needed``, not source size.
    ``take_file_prefix`` limits one file to rows covering at least a given fraction of its bytes.
    """
    spark = df.sparkSession
    file_path = F.col("file_path")
    with session_settings(spark, _SMALL_FILE_SPLIT_SETTINGS):
        for last_path, fraction in _iter_growing_prefixes(
            spark, source, needed * _ESTIMATED_RECORD_BYTES
        ):
            prefix_df = df.filter(file_path < last_path).unionByName(
                take_file_prefix(df.filter(file_path == last_path), fraction)
            )
            record_count = F.count("*") - F.count_distinct(file_path)
            if prefix_df.filter(is_record).agg(record_count).first()[0] >= needed:
                return number_rows_in_file_order(prefix_df)
    return number_rows_in_file_order(df)


def ordered_writer(df: DataFrame, sort_column: str) -> DataFrameWriter:
    """Return a writer that sorts by ``sort_column`` across the part files and omits that column."""
    return (
        df.repartitionByRange(sort_column)
        .sortWithinPartitions(sort_column)
        .drop(sort_column)
        .write
    )


def _is_archive(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def _read_archive(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(source)


def _read_text(spark: SparkSession, source: str) -> DataFrame:
    return with_file_metadata(spark.read.text(source)).withColumnRenamed(
        "value", "line_text"
    )


def _list_file_sizes(spark: SparkSession, source: str) -> DataFrame:
    return with_file_metadata(spark.read.format("binaryFile").load(source)).select(
        *FILE_COLUMNS, "length"
    )


def _iter_growing_prefixes(
    spark: SparkSession, source: str, prefix_bytes: int
) -> Iterator[tuple[str, float]]:
    """Yield each prefix's last file and the fraction of it covered, growing about 4x per step."""
    file_spans = with_cumulative_spans(
        _list_file_sizes(spark, source), ["file_path"], weight="length"
    )
    while last_file := file_spans.filter(
        f"span_start <= {prefix_bytes} AND {prefix_bytes} < span_end"
    ).first():
        yield last_file.file_path, (
            prefix_bytes + 1 - last_file.span_start
        ) / last_file.length
        prefix_bytes = 4 * prefix_bytes + _ESTIMATED_RECORD_BYTES


def _take_first_splits(one_file: DataFrame, share: float) -> DataFrame:
    """Prune a file's later splits at the RDD level, since a filter would still scan them."""
    spark = one_file.sparkSession
    scan_rdd = one_file._jdf.rdd()
    partition_ids = spark._jvm.PythonUtils.toSeq(
        list(range(ceil(share * scan_rdd.getNumPartitions())))
    ).toSet()
    pruned_rdd = spark._jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
        scan_rdd, partition_ids
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(pruned_rdd, one_file._jdf.schema()), spark
    )
