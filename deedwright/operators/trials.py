"""Fit multiple learners on multiple train/test splits of the same examples.

A hold-out split, a cross-validation fold and a backtest year are each represented as a *trial*:
one predicate that selects the training examples and one that selects the test examples.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwright.operators.classifiers import Classifier, Learner, TrainingSet
from deedwright.operators.features import (
    FEATURES_COLUMN,
    Encoder,
    FitInput,
    Formula,
    learn_categories,
    sum_example_weights,
)
from deedwright.operators.metrics import confusion_counts
from deedwright.operators.splits import TESTING, TRAINING
from deedwright.runtime import Measured, checkpoint, run_concurrently, union_all
from deedwright.schema import SEED

FIT_KEYS = ("trial", "learner", "training_count")


@dataclass(frozen=True)
class Trial:
    """A named train/test split, defined by two SQL predicates on the examples' tag columns."""

    name: int | str
    training: str
    testing: str


HOLDOUT = Trial("holdout", f"split = '{TRAINING}'", f"split = '{TESTING}'")


def fold_trials(folds: int) -> list[Trial]:
    """Return one trial per fold, which holds that fold out and trains on all the others."""
    return [
        Trial(fold, f"fold != {fold}", f"fold = {fold}") for fold in range(1, folds + 1)
    ]


@dataclass(frozen=True)
class Score:
    """Counts of evaluated rows and correct predictions."""

    rows: int
    hits: int

    @property
    def accuracy(self) -> float | None:
        return self.hits / self.rows if self.rows else None


@dataclass(frozen=True)
class Fit:
    """The result of fitting one learner, identified by its key, in one trial."""

    trial: Trial
    learner: int | str
    classifier: Classifier
    training: TrainingSet

    @property
    def trained_on(self) -> DataFrame:
        """The training examples, ready to be scored."""
        return self.training.for_scoring(self.classifier, self.trial.training)

    @property
    def testing(self) -> DataFrame:
        """The test examples, ready to be scored."""
        return self.training.for_scoring(self.classifier, self.trial.testing)

    def confusion(self, examples_df: DataFrame) -> DataFrame:
        """Return checkpointed confusion counts for the examples, keyed by ``FIT_KEYS``."""
        scored_df = self._scored(examples_df)
        label = self.training.encoder.formula.label
        counts_df = checkpoint(
            confusion_counts(scored_df, label, F.col("predicted"), weight="weight")
        )
        keys = (
            F.lit(self.trial.name),
            F.lit(self.learner),
            F.expr(f"{self.training.row_count}L"),
        )
        return counts_df.withColumns(dict(zip(FIT_KEYS, keys)))

    def score(self, examples_df: DataFrame) -> Score:
        """Return the weighted counts of rows and correct predictions for the examples."""
        scored_df = self._scored(examples_df)
        label = self.training.encoder.formula.label
        [counts] = scored_df.selectExpr(
            "coalesce(sum(weight), 0)",
            f"coalesce(sum(if({label} = predicted, weight, 0)), 0)",
        ).collect()
        return Score(*counts)

    def _scored(self, examples_df: DataFrame) -> DataFrame:
        if FEATURES_COLUMN in examples_df.columns:
            return self.classifier.predict_encoded(examples_df, "predicted")
        return examples_df.withColumn("predicted", self._prediction)

    @cached_property
    def _prediction(self) -> Column:
        return self.classifier.prediction(
            self.testing.sparkSession, self.training.encoder
        )


class Experiment:
    """Prepares examples once for reuse across trials and learners.

    The columns in ``pre_split_columns`` are one-hot encoded before splitting, using the categories
    of the full dataset and dropping the rarest. The others get an indicator for each category in
    a trial's training set. Category and class counts for all trials are computed in one pass.
    """

    def __init__(
        self,
        examples: Measured,
        formula: Formula,
        pre_split_columns: Sequence[str] = (),
    ):
        self._rows, self._formula = examples.rows, formula
        self._tally = sum_example_weights(examples.rows, formula)
        self._shared = learn_categories(
            self._tally, pre_split_columns, drop_rarest=True
        )
        self._raw = [name for name in formula.categorical if name not in self._shared]
        self._common = (
            None if self._raw else Encoder.of(examples.rows, formula, self._shared)
        )
        self._input = FitInput(examples, self._common)

    def fit(
        self,
        trials: Sequence[Trial],
        learners: Mapping[int | str, Learner],
        seed: int = SEED,
    ) -> list[Fit]:
        """Fit every learner in every trial, running the trials concurrently."""
        spark = self._rows.sparkSession
        training_sets = run_concurrently(spark, self._divide, trials)

        def fit_trial(index: int) -> dict[int | str, Fit]:
            training_set = training_sets[index]
            # Vary the seed, or forests would sample the same features and correlate across folds.
            models = training_set.fit_each(learners, seed + index)
            return {
                key: Fit(trials[index], key, models[key], training_set)
                for key in learners
            }

        fits_by_trial = run_concurrently(spark, fit_trial, range(len(trials)))
        return [fits[key] for key, fits in product(learners, fits_by_trial)]

    def _divide(self, trial: Trial) -> TrainingSet:
        trial_categories = learn_categories(
            self._tally.filter(trial.training), self._raw
        )
        encoder = self._common or Encoder.of(
            self._rows, self._formula, self._shared | trial_categories
        )
        return TrainingSet(self._input, encoder, trial.training, self._tally)


def held_out_confusion(fits: Sequence[Fit]) -> DataFrame:
    """Return the confusion counts of each fit on its own test set, keyed by ``FIT_KEYS``."""
    spark = fits[0].testing.sparkSession
    return union_all(
        run_concurrently(spark, lambda fit: fit.confusion(fit.testing), fits)
    )
