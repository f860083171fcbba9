"""Train, apply and persist MLlib classifiers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.literals import strings_sql
from deedwright.operators.column_models import fit_logistic, predict_class
from deedwright.operators.counted_trees import (
    BINS,
    Cells,
    get_max_bins,
    build_binned_examples,
    fit_forest,
    aggregate_by_bin,
)
from deedwright.operators.features import (
    FEATURES_COLUMN,
    Encoder,
    FitInput,
    Formula,
    check_model_size,
    collect_names,
)
from deedwright.runtime import (
    Measured,
    checkpoint,
    run_concurrently,
    estimate_fit_partitions,
    repartition_for_fit,
    memoize,
)
from deedwright.schema import SEED

_OUTPUT_COLUMNS = {
    "predictionCol": "_class",
    "probabilityCol": "_shares",
    "rawPredictionCol": "_scores",
}
_LEAF_COLUMN = "_leaf"

# Trees are trained on binned counts when the expanded rows would exceed this memory limit.
EXPANDED_ROWS_BYTES_SETTING = "spark.deedwright.singleRowsBytes"
EXPANDED_ROWS_BYTES = 512 * 2**20


@dataclass(frozen=True)
class Learner:
    """An MLlib estimator class and its hyperparameters."""

    estimator: type[Estimator]
    settings: Mapping[str, object]

    def made(self, model: Model) -> bool:
        """Return whether this estimator type fitted the model, which inherits its estimator's UID."""
        return model.uid.startswith(self.estimator.__name__)

    def make(self, **overrides: object) -> Estimator:
        """Build an estimator for labelled, weighted examples."""
        params = {**self.settings, **overrides}
        return self.estimator(
            labelCol="_label", weightCol="weight", **_OUTPUT_COLUMNS, **params
        )


def logistic_regression(max_iterations: int = 50) -> Learner:
    """Return a learner for unregularised multinomial logistic regression."""
    return Learner(
        LogisticRegression, {"family": "multinomial", "maxIter": max_iterations}
    )


def decision_tree(max_depth: int = 5) -> Learner:
    """Return a decision tree learner that uses Gini impurity."""
    return Learner(
        DecisionTreeClassifier, {"maxDepth": max_depth, "leafCol": _LEAF_COLUMN}
    )


def random_forest(max_depth: int = 5, trees: int = 20) -> Learner:
    """Return a random forest learner (bootstrapping, Gini impurity, sqrt(n) features per node)."""
    return Learner(RandomForestClassifier, {"maxDepth": max_depth, "numTrees": trees})


@dataclass(frozen=True)
class Classifier:
    """A fitted model with its feature encoding pipeline and its labels, indexed by class ID.

    A regression fitted directly on columns has no MLlib summary; ``losses`` holds its loss history.
    For trees trained on binned counts, ``cells`` holds the encoded, binned training examples.
    """

    encoding: PipelineModel
    model: Model
    labels: Sequence[str]
    losses: Sequence[float] = ()
    cells: Cells | None = None

    def predict(
        self, rows: DataFrame, prediction: str, unseen: str | None = None, **extras: str
    ) -> DataFrame:
        """Encode rows and add the predicted label; see ``predict_encoded`` for ``extras``.

        ``unseen`` names an optional column that flags rows with a category that has no indicator.
        """
        indexers = [
            s for s in self.encoding.stages if isinstance(s, StringIndexerModel)
        ]
        flag_cols = []
        if unseen:
            unseen_conditions = [
                f"{s.getOutputCol()} = {len(s.labels)}" for s in indexers
            ]
            flag_cols.append(
                F.expr(" OR ".join(["false", *unseen_conditions])).alias(unseen)
            )
        encoded = self.encoding.transform(rows).select(
            *rows.columns, *flag_cols, FEATURES_COLUMN
        )
        return self.predict_encoded(encoded, prediction, **extras).drop(FEATURES_COLUMN)

    def predict_encoded(
        self,
        encoded: DataFrame,
        prediction: str,
        probability: str | None = None,
        leaf: str | None = None,
    ) -> DataFrame:
        """Add the predicted label and, optionally, its probability and the decision tree leaf ID."""
        output_cols = [
            F.expr(f"array({strings_sql(self.labels)})[int(_class)] AS {prediction}")
        ]
        if probability:
            output_cols.append(
                F.array_max(vector_to_array(F.col("_shares"))).alias(probability)
            )
        if leaf:
            output_cols.append(F.expr(f"int({_LEAF_COLUMN}) AS {leaf}"))
        return self.model.transform(encoded).select(*encoded.columns, *output_cols)

    def prediction(self, spark: SparkSession, encoder: Encoder) -> Column:
        """Return the same label as ``predict``, computed directly from the encoder's columns."""
        labels = F.expr(f"array({strings_sql(self.labels)})")
        return labels[predict_class(spark, self.model, encoder)]

    def save(self, path: str) -> None:
        """Save as a standard MLlib pipeline that any Spark application can load and apply."""
        decoder = IndexToString(
            inputCol="_class", outputCol="predicted", labels=list(self.labels)
        )
        PipelineModel([*self.encoding.stages, self.model, decoder]).save(path)

    @classmethod
    def load(cls, path: str) -> "Classifier":
        """Load a classifier written by ``save``."""
        *encoding_stages, model, decoder = PipelineModel.load(path).stages
        return cls(PipelineModel(encoding_stages), model, decoder.getLabels())


class TrainingSet:
    """Training examples that multiple learners can be fitted on, including concurrently.

    Classes are derived only from these examples, in descending order of frequency, so a model
    cannot predict a label that is absent from its training data.
    """

    def __init__(
        self,
        source: FitInput,
        encoder: Encoder,
        condition: str = "true",
        counts_df: DataFrame | None = None,
    ):
        """Select the source examples that match a SQL condition.

        Passing precomputed source counts as ``counts_df`` avoids a scan to count the classes.
        """
        examples = source.examples.rows.filter(condition)
        weights_df = examples if counts_df is None else counts_df.filter(condition)
        counts = collect_names(
            weights_df.groupBy(encoder.formula.label).sum("weight"), "classes"
        )
        if not counts:
            raise ValueError("There are no rows to train on")
        check_model_size(examples.sparkSession, len(encoder.terms), len(counts))
        self.encoder = encoder
        self.labels = [
            name for name, _ in sorted(counts, key=lambda row: (-row[1], row[0]))
        ]
        self.row_count = sum(weight for _, weight in counts)
        self.encoded = memoize(lambda: source.weighted(encoder).filter(condition))
        self.single_rows = memoize(lambda: source.single(encoder).filter(condition))
        self._examples = examples
        self._holds_vectors = source.holds_vectors
        self._condition = condition
        self._scorable = memoize(lambda: source.for_scoring(encoder))
        self._cells = memoize(lambda seed: self._store_cells(examples, seed))
        self._other_cells = memoize(self._store_other_cells)
        max_bytes = int(
            examples.sparkSession.conf.get(
                EXPANDED_ROWS_BYTES_SETTING, str(EXPANDED_ROWS_BYTES)
            )
        )
        self._holds_single_rows = self.row_count * encoder.tree_row_bytes <= max_bytes

    @classmethod
    def of(
        cls, examples: Measured, formula: Formula, drop_rarest: bool = False
    ) -> "TrainingSet":
        """Build a training set with an encoder fitted on the same examples."""
        encoder = Encoder.learn(examples.rows, formula, drop_rarest)
        return cls(FitInput(examples, encoder), encoder)

    def fit(self, learner: Learner, seed: int = SEED) -> Classifier:
        """Fit one model. Only decision trees and random forests use the seed."""
        make_estimator, binned = learner.make, None
        if self._fits_from_columns(learner):
            return self._fit_regressions([learner])[0]
        if learner.estimator not in (DecisionTreeClassifier, RandomForestClassifier):
            model = make_estimator().fit(self._labelled(self.encoded()))
        elif self._holds_single_rows:
            model = make_estimator(seed=seed).fit(self._labelled(self._tree_rows()))
        else:
            binned = self._cells(seed)
            key_cols = self.encoder.formula.columns
            max_bins = get_max_bins(binned)
            make_estimator = partial(make_estimator, seed=seed, maxBins=max_bins)
            rows = self._with_categories(binned.rows, binned.count, max_bins)
            if learner.estimator is RandomForestClassifier:
                model = fit_forest(
                    make_estimator, self._labelled(rows, *key_cols), key_cols
                )
            else:
                model = make_estimator().fit(self._labelled(rows))
        return Classifier(self.encoder.pipeline, model, self.labels, cells=binned)

    def fit_each(
        self, learners: Mapping[int | str, Learner], seed: int = SEED
    ) -> dict[int | str, Classifier]:
        """Fit several models concurrently. Column-based regressions share one optimisation run."""
        shared_keys = [
            key for key, learner in learners.items() if self._fits_from_columns(learner)
        ]
        other_keys = [key for key in learners if key not in shared_keys]
        jobs = [
            partial(self._fit_regressions, [learners[key] for key in shared_keys]),
            *(partial(self.fit, learners[key], seed) for key in other_keys),
        ]
        regressions, *others = run_concurrently(
            self._examples.sparkSession, lambda job: job(), jobs
        )
        return dict(zip(shared_keys + other_keys, regressions + others))

    def for_scoring(self, classifier: Classifier, condition: str) -> DataFrame:
        """Return the source examples that match a condition, for evaluating a fitted classifier.

        Trees predict the same label for all rows in a bin, so large datasets are scored per bin.
        """
        if classifier.cells is None or self._holds_vectors:
            return self._scorable().filter(condition)
        if condition == self._condition:
            return classifier.cells.rows.filter("weight > 0")
        return self._other_cells(classifier.cells, condition)

    def _fit_regressions(self, learners: Sequence[Learner]) -> list[Classifier]:
        if not learners:
            return []
        estimators = [learner.make() for learner in learners]
        return [
            Classifier(self.encoder.pipeline, model, self.labels, losses)
            for model, losses in fit_logistic(
                estimators, self._examples, self.encoder, self.labels
            )
        ]

    def _fits_from_columns(self, learner: Learner) -> bool:
        is_plain_regression = learner == logistic_regression(
            learner.settings.get("maxIter")
        )
        return is_plain_regression and len(self.labels) > 1 and not self._holds_vectors

    def _labelled(self, examples: DataFrame, *passthrough_cols: str) -> DataFrame:
        # Class metadata saves MLlib a pass to count the classes; its trees require at least two.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(self.labels), 2)}
        }
        label_col = self.encoder.formula.label
        class_id = F.expr(
            f"array_position(array({strings_sql(self.labels)}), {label_col}) - 1D"
        )
        indexed_label = class_id.alias("_label", metadata=label_metadata)
        return examples.select(
            indexed_label, FEATURES_COLUMN, "weight", *passthrough_cols
        )

    def _store_cells(self, examples: DataFrame, seed: int) -> Cells:
        formula = self.encoder.formula
        binned = build_binned_examples(
            examples, formula, self.row_count, self.labels[0], seed
        )
        num_partitions = estimate_fit_partitions(
            examples.sparkSession, binned.count, self.encoder.tree_row_bytes
        )
        repartitioned_df = repartition_for_fit(
            binned.rows, num_partitions, formula.columns
        )
        return replace(binned, rows=checkpoint(self.encoder.encode(repartitioned_df)))

    def _store_other_cells(self, training_bins: Cells, condition: str) -> DataFrame:
        binned_df = aggregate_by_bin(
            self._scorable().filter(condition),
            self.encoder.formula,
            training_bins.edges,
        )
        return checkpoint(self.encoder.encode(binned_df))

    def _tree_rows(self) -> DataFrame:
        rows = self.single_rows()
        # MLlib requires at least as many rows as a categorical feature has values.
        if self.row_count == 1:
            rows = rows.withColumn("weight", F.expr("explode(array(0.5D, 0.5D))"))
        return self._with_categories(rows, max(self.row_count, 2), BINS)

    def _with_categories(
        self, rows: DataFrame, row_count: int, max_bins: int
    ) -> DataFrame:
        """Mark indicator features as categorical so that trees can split on each of them.

        If treated as continuous, an indicator gets its threshold from a sample that may miss it.
        """
        # Indicators are binary. Declaring enough values that their subsets exceed the bins makes
        # MLlib treat them as ordered, which finds the same split three to four times faster.
        cardinality = min((max_bins // 2 + 1).bit_length() + 1, row_count)
        indices = range(len(self.encoder.terms))
        num_numeric = len(self.encoder.formula.numeric)
        attributes = {
            "numeric": [{"idx": idx} for idx in indices[:num_numeric]],
            "nominal": [
                {"idx": idx, "num_vals": cardinality} for idx in indices[num_numeric:]
            ],
        }
        non_empty_attrs = {
            attr_type: attrs for attr_type, attrs in attributes.items() if attrs
        }
        metadata = {"ml_attr": {"num_attrs": len(indices), "attrs": non_empty_attrs}}
        return rows.withMetadata(FEATURES_COLUMN, metadata)
