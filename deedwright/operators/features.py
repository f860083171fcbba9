"""Convert labelled rows into weighted feature vectors for training classifiers.

Rows with the same label and predictors are aggregated into one *example* with a ``weight``. Prices
are mostly round numbers and the other predictors are categorical, so the example count grows far
more slowly than the row count, and each training pass reads only the examples.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from deedwright.operators.copies import split_weights, explode_chunks
from deedwright.operators.quantiles import histogram
from deedwright.operators.vocabulary import category_counts
from deedwright.runtime import (
    Measured,
    checkpoint,
    collect_bounded,
    estimate_fit_partitions,
    repartition_for_fit,
    materialize_with_stats,
    memoize,
    stash,
)

FEATURES_COLUMN = "features"

# The full model is sent to every task, so models above this size are rejected.
MAX_MODEL_BYTES_SETTING = "spark.deedwright.maxModelBytes"
MAX_MODEL_BYTES = 128 * 2**20
_NAME_BYTES = 256

# Above this many examples, fitting and scoring use plain columns instead of feature vectors.
VECTOR_EXAMPLES_SETTING = "spark.deedwright.vectorExamples"
VECTOR_EXAMPLES = 250_000

# MLlib does not allow an empty string as an indicator name, so every category is prefixed.
_PREFIX = "="

Categories = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Formula:
    """A model's label column and its numeric and categorical predictor columns."""

    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def predictors(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.predictors, self.label)


def check_model_size(spark: SparkSession, num_terms: int, classes: int) -> None:
    """Fail before fitting if the model's names and coefficients would exceed the size limit."""
    model_bytes = 8 * num_terms * classes + _NAME_BYTES * (num_terms + classes)
    if model_bytes > _max_model_bytes(spark):
        raise ValueError(
            f"A model of {num_terms} terms and {classes} classes takes {model_bytes} bytes,"
            f" which is more than {MAX_MODEL_BYTES_SETTING}"
        )


def collect_names(df: DataFrame, description: str) -> list[Row]:
    """Collect categories or classes, failing if they alone would exceed the model size limit."""
    max_rows = _max_model_bytes(df.sparkSession) // _NAME_BYTES
    return collect_bounded(
        df, max_rows, f"{description}, too many for {MAX_MODEL_BYTES_SETTING}"
    )


def aggregate_examples(
    df: DataFrame, formula: Formula, tag_cols: Sequence[str] = ()
) -> Measured:
    """Aggregate duplicate rows into materialized, weighted examples.

    ``tag_cols``, such as the fold, are additional grouping keys.
    """
    return materialize_with_stats(histogram(df, [*formula.columns, *tag_cols]), stash)


def sum_example_weights(examples_df: DataFrame, formula: Formula) -> DataFrame:
    """Materialize the total weight by label, categories and tags.

    Numeric columns are excluded, so their cardinality does not affect the size of the result.
    """
    key_cols = examples_df.drop(*formula.numeric, "weight").columns
    return materialize_with_stats(histogram(examples_df, key_cols, "weight")).rows


def learn_categories(
    examples_df: DataFrame, columns: Sequence[str], drop_rarest: bool = False
) -> dict[str, list[str]]:
    """Return each column's categories to encode, by descending frequency, then by code point."""
    if not columns:
        return {}
    counts_df = category_counts(examples_df, columns, weight="weight")
    count_rows = collect_names(counts_df, f"categories in {', '.join(columns)}")
    categories = {column: [] for column in columns}
    for row in sorted(count_rows, key=lambda row: (-row.weight, row.category)):
        categories[row.column_name].append(row.category)
    return {
        name: values[:-1] if drop_rarest else values
        for name, values in categories.items()
    }


@dataclass(frozen=True)
class Encoder:
    """Builds sparse vectors of the numeric columns, then a one-hot indicator per listed category.

    Nulls, unseen values and a dropped rarest category are encoded as all zeros.
    """

    formula: Formula
    categories: Categories
    pipeline: PipelineModel

    @classmethod
    def of(
        cls, examples_df: DataFrame, formula: Formula, categories: Categories
    ) -> "Encoder":
        """Build the MLlib encoding pipeline. Reads only the schema, without scanning any rows."""
        columns = [name for name in formula.categorical if categories[name]]
        key_cols, index_cols, vector_cols = (
            [f"_{name}_{stage}" for name in columns]
            for stage in ("key", "index", "vector")
        )
        stages = []
        if columns:
            key_exprs = [
                f"concat('{_PREFIX}', {name}) AS {key_col}"
                for name, key_col in zip(columns, key_cols)
            ]
            statement = f"SELECT *, {', '.join(key_exprs)} FROM __THIS__"
            stages.append(SQLTransformer(statement=statement))
            for name, key_col, index_col in zip(columns, key_cols, index_cols):
                labels = [_PREFIX + value for value in categories[name]]
                stages.append(
                    StringIndexerModel.from_labels(labels, key_col, index_col, "keep")
                )
            # Unlisted values get the last index, which dropLast encodes as all zeros.
            stages.append(
                OneHotEncoder(
                    inputCols=index_cols, outputCols=vector_cols, dropLast=True
                )
            )
        stages.append(
            VectorAssembler(
                inputCols=[*formula.numeric, *vector_cols], outputCol=FEATURES_COLUMN
            )
        )
        return cls(formula, categories, Pipeline(stages=stages).fit(examples_df))

    @classmethod
    def learn(
        cls, examples_df: DataFrame, formula: Formula, drop_rarest: bool = False
    ) -> "Encoder":
        """Fit an encoder on the categories that occur in the examples."""
        categories = learn_categories(examples_df, formula.categorical, drop_rarest)
        return cls.of(examples_df, formula, categories)

    @property
    def terms(self) -> list[tuple[str, str | None]]:
        """The (column, category) pair for each vector slot; numeric slots have no category."""
        numeric_terms = [(name, None) for name in self.formula.numeric]
        indicator_terms = [
            (name, value)
            for name in self.formula.categorical
            for value in self.categories[name]
        ]
        return numeric_terms + indicator_terms

    @property
    def tree_row_bytes(self) -> int:
        """Memory per row in MLlib tree training: four bytes per feature, rounded up."""
        return 4 << len(self.terms).bit_length()

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the feature vector as ``FEATURES_COLUMN``."""
        return self.pipeline.transform(df).select(*df.columns, FEATURES_COLUMN)


class FitInput:
    """Examples checkpointed once per partitioning that a learner needs, and reused across fits.

    If all fits share a ``common`` encoder, the feature vectors are checkpointed too.
    """

    def __init__(self, examples: Measured, common: Encoder | None = None):
        self.examples = examples
        self._common = common
        self._spark = examples.rows.sparkSession
        max_examples = int(
            self._spark.conf.get(VECTOR_EXAMPLES_SETTING, str(VECTOR_EXAMPLES))
        )
        self.holds_vectors = examples.count <= max_examples
        self._stored = memoize(self._store)
        self._row_count = memoize(lambda: examples.rows.agg(F.sum("weight")).first()[0])

    def weighted(self, encoder: Encoder) -> DataFrame:
        """Return the encoded examples with their weights."""
        return self._encoded(
            encoder, estimate_fit_partitions(self._spark, self.examples.count)
        )

    def for_scoring(self, encoder: Encoder) -> DataFrame:
        """Return the weighted examples, encoded only if their count is within the vector limit."""
        return self.weighted(encoder) if self.holds_vectors else self.examples.rows

    def single(self, encoder: Encoder) -> DataFrame:
        """Expand the examples into unit-weight rows for bootstrapping and threshold sampling.

        MLlib trees use four bytes per feature per row, so wide rows get more partitions.
        """
        num_partitions = estimate_fit_partitions(
            self._spark, self._row_count(), encoder.tree_row_bytes
        )
        return explode_chunks(self._encoded(encoder, num_partitions)).withColumn(
            "weight", F.lit(1.0)
        )

    def _encoded(self, encoder: Encoder, num_partitions: int) -> DataFrame:
        checkpointed_df = self._stored(num_partitions)
        return checkpointed_df if self._common else encoder.encode(checkpointed_df)

    def _store(self, num_partitions: int) -> DataFrame:
        chunks_df = split_weights(self.examples.rows)
        repartitioned_df = repartition_for_fit(
            chunks_df, num_partitions, chunks_df.columns
        )
        return checkpoint(
            self._common.encode(repartitioned_df) if self._common else repartitioned_df
        )


def _max_model_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_MODEL_BYTES_SETTING, str(MAX_MODEL_BYTES)))
