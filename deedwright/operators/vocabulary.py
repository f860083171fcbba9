"""Category indices stored as a table, to support columns of any cardinality.

Each column's categories are indexed from 0 by descending frequency, with ties in code point order.
"""

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwright.operators.lookup import lookup
from deedwright.operators.ordering import with_cumulative_spans
from deedwright.runtime import Measured, checkpoint, materialize_with_stats, total_bytes

ENTRY_KEYS = ["column_name", "category"]


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``category``, dropping nulls."""
    pairs = ", ".join(f"'{name}', string({name})" for name in columns)
    unpivoted_df = df.selectExpr(
        *keep, f"stack({len(columns)}, {pairs}) AS (column_name, category)"
    )
    return unpivoted_df.filter("category IS NOT NULL")


def category_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Sum the ``weight`` of each category in ``columns`` in a single pass."""
    unpivoted_df = unpivot_categories(df, columns, [*keys, f"{weight} AS weight"])
    return unpivoted_df.groupBy(*keys, *ENTRY_KEYS).agg(F.expr("sum(weight) AS weight"))


def rank_categories(counts_df: DataFrame, count_column: str = "weight") -> DataFrame:
    """Add the ``category_index`` to a table of category counts."""
    sortable_df = counts_df.selectExpr("*", f"-{count_column} AS _rarity")
    ranked_df = with_cumulative_spans(
        sortable_df, ["_rarity", "category"], ["column_name"]
    )
    return ranked_df.selectExpr(*counts_df.columns, "int(span_start) AS category_index")


def extend_vocabulary(stored_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Upsert the category counts of new sales into a stored vocabulary.

    Existing categories keep their index, so fitted models stay valid, and new ones are appended.
    ``incoming_count`` is overwritten rather than incremented, which makes the upsert idempotent.
    """
    merged_df = checkpoint(
        stored_df.join(counts_df, ENTRY_KEYS, "full").selectExpr(
            *ENTRY_KEYS,
            "coalesce(held_count, 0) AS held_count",
            "coalesce(weight, incoming_count) AS incoming_count",
            "category_index",
        )
    )
    offsets_df = merged_df.groupBy("column_name").agg(
        F.expr("int(count(category_index)) AS taken")
    )
    new_df = merged_df.filter("category_index IS NULL").drop("category_index")
    ranked_new_df = lookup(
        rank_categories(new_df, "incoming_count"),
        materialize_with_stats(offsets_df),
        ["column_name"],
    )
    return merged_df.filter("category_index IS NOT NULL").unionByName(
        ranked_new_df.withColumn(
            "category_index", F.expr("taken + category_index")
        ).drop("taken")
    )


class Vocabulary:
    """Encodes rows using a lookup table of ``column_name``, ``category`` and ``category_index``."""

    def __init__(self, entries_df: DataFrame):
        self._entries = checkpoint(entries_df.select(*ENTRY_KEYS, "category_index"))
        sizes_df = self._entries.groupBy("column_name").agg(
            F.expr("count(*)"), total_bytes(self._entries.schema)
        )
        self._sizes = {
            column: (count, num_bytes)
            for column, count, num_bytes in sizes_df.collect()
        }

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary from the distinct values of ``columns`` in ``df``."""
        return cls(rank_categories(category_counts(df, columns)))

    def size(self, column: str) -> int:
        """Return the number of categories in a column."""
        return self._sizes.get(column, (0, 0))[0]

    def with_indices(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_index`` for each column; null where the value is null or unseen."""
        indexed_df = df
        for column in columns:
            entries_df = self._entries.filter(f"column_name = '{column}'").selectExpr(
                f"category AS {column}", f"category_index AS {column}_index"
            )
            indexed_df = lookup(
                indexed_df,
                Measured(entries_df, *self._sizes.get(column, (0, 0))),
                [column],
            )
        return indexed_df.select(
            *df.columns, *(f"{column}_index" for column in columns)
        )

    def with_one_hot(self, indexed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a one-hot ``<column>_vector`` and ``<column>_slot``, the index of its non-zero entry.

        L categories use L - 1 dimensions. The last category and unseen categories are encoded as
        all zeros, with a null slot.
        """
        level_columns, new_columns = {}, {}
        for column in columns:
            last_index = self.size(column) - 1
            new_columns[f"{column}_slot"] = F.expr(
                f"nullif({column}_index, {last_index})"
            )
            if last_index > 0:
                metadata = {"ml_attr": {"type": "nominal", "num_vals": last_index + 1}}
                level = F.expr(f"coalesce({column}_index, {last_index})")
                level_columns[column] = level.alias(
                    f"_{column}_level", metadata=metadata
                )
            else:
                new_columns[f"{column}_vector"] = array_to_vector(
                    F.expr("array_repeat(0D, 0)")
                )
        encoded_df = indexed_df.withColumns(new_columns).select(
            "*", *level_columns.values()
        )
        if not level_columns:
            return encoded_df
        input_columns = [f"_{column}_level" for column in level_columns]
        encoder = OneHotEncoder(
            inputCols=input_columns,
            outputCols=[f"{name}_vector" for name in level_columns],
        )
        return encoder.fit(encoded_df).transform(encoded_df).drop(*input_columns)

    def with_sparse_features(
        self,
        indexed_df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        drop_rarest: bool,
    ) -> DataFrame:
        """Add a sparse feature vector: ``width``, non-zero indices (``slots``) and ``slot_values``.

        The numeric columns come first, then one block of indicators per categorical column. With
        ``drop_rarest`` the last category of each block is omitted.
        """
        indices = [
            f"if({name} != 0, {index}, -1)" for index, name in enumerate(numeric)
        ]
        values = [f"double({name})" for name in numeric]
        width = len(numeric)
        for column in categorical:
            block_size = max(self.size(column) - drop_rarest, 0)
            indices.append(
                f"if({column}_index < {block_size}, {width} + {column}_index, -1)"
            )
            values.append(f"if({column}_index < {block_size}, 1D, 0D)")
            width += block_size
        return indexed_df.selectExpr(
            "*",
            f"{width} AS width",
            f"array_remove(array({', '.join(indices)}), -1) AS slots",
            f"array_remove(array({', '.join(values)}), 0D) AS slot_values",
        )
