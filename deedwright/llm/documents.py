"""Document keys and helpers for joining operator results back to the input DataFrame.

Intermediate results identify a document only by its key: the integer ``id`` and a ``tag`` that
hashes the text. Rows with the same id but different text therefore remain distinct, and duplicate
rows get the same result.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwright.operators.lookup import lookup
from deedwright.runtime import (
    Measured,
    materialize_with_stats,
    session_settings,
    unique_column_name,
)

DOC_KEY = ("id", "tag")
# Sentinel that makes documents with a null id sort last.
MISSING_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

OutputBuilder = Callable[[Column], Mapping[str, Column]]


def sanitise_text(text_col: str) -> Column:
    """Return the text column with nulls converted to empty strings and malformed UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def build_key_columns(id_col: str, text_col: str) -> dict[str, Column]:
    """Build the expressions for the ``DOC_KEY`` columns."""
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(MISSING_ID))
    return {"id": doc_id, "tag": F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))}


def select_keyed_texts(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the ``DOC_KEY`` and ``text`` columns for every row, with nulls replaced."""
    key_columns = [
        expr.alias(name) for name, expr in build_key_columns(id_col, text_col).items()
    ]
    return docs_df.select(*key_columns, sanitise_text(text_col).alias("text"))


def materialise(df: DataFrame) -> Measured:
    """Materialise the DataFrame with size statistics and clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # A DataFrame captures this setting at creation, so a new one is needed.
        return materialize_with_stats(df.select("*"))


def with_outputs(
    df: DataFrame, result: Column, build_outputs: OutputBuilder
) -> DataFrame:
    """Evaluate ``result`` once and add its derived columns, overwriting any with the same name."""
    temp_col = unique_column_name(df, "result")
    return (
        df.withColumn(temp_col, result)
        .withColumns(dict(build_outputs(F.col(temp_col))))
        .drop(temp_col)
    )


def join_results(
    df: DataFrame, join_keys: Mapping[str, Column], results: Measured, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``results`` as one struct column, returning the DataFrame and that column's name."""
    key_aliases = {key: unique_column_name(df, key) for key in join_keys}
    result_col = unique_column_name(df, "found")
    results_df = results.rows.select(
        *(F.col(key).alias(name) for key, name in key_aliases.items()),
        F.struct(*results.rows.drop(*join_keys).columns).alias(result_col),
    )
    keyed_df = df.withColumns(
        {key_aliases[key]: expr for key, expr in join_keys.items()}
    )
    joined_df = lookup(
        keyed_df,
        Measured(results_df, results.count, results.size),
        [*key_aliases.values()],
        how,
    )
    return joined_df.drop(*key_aliases.values()), result_col


def with_result_columns(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    results: Measured,
    build_outputs: OutputBuilder,
) -> DataFrame:
    """Add columns derived from each row's result struct, which is null for unmatched rows."""
    joined_df, result_col = join_results(df, join_keys, results)
    return joined_df.withColumns(dict(build_outputs(F.col(result_col)))).drop(
        result_col
    )


def apply_preserving_columns(
    df: DataFrame,
    output_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` and drop its ``output_cols``, preserving same-named input columns."""
    temp_names = {
        name: unique_column_name(df, name)
        for name in df.columns
        if name.lower() in output_cols
    }
    result_df = transform(df.withColumnsRenamed(temp_names)).drop(*output_cols)
    return result_df.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )
