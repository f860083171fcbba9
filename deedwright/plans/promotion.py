"""Champion/challenger retraining and promotion of the classifier after register changes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.sales import is_usable
from deedwright.operators.changes import merge_changes
from deedwright.operators.classifiers import Classifier
from deedwright.operators.model_tables import loss_history
from deedwright.operators.quantiles import histogram
from deedwright.plans.prediction import build_training_set
from deedwright.plans.selection import LEARNERS, TYPE_FORMULA
from deedwright.runtime import literal_table, new_work_dir
from deedwright.schema import LABEL
from deedwright.sources.store import Store
from deedwright.sources.tables import read_changes, read_deliveries, read_sales

_TRAINING_SCHEMA = "training_count bigint, log_loss double"
_COMPARISON_SCHEMA = (
    f"model string, {_TRAINING_SCHEMA}, testing_count bigint, unseen_count bigint, hit_count bigint,"
    " sole_hit_count bigint, is_published boolean"
)


@dataclass(frozen=True)
class _Trained:
    """A fitted logistic regression with its training row count and training log loss."""

    classifier: Classifier
    training_count: int
    log_loss: float

    @classmethod
    def fit(cls, sales: DataFrame) -> "_Trained":
        training_set = build_training_set(sales)
        classifier = training_set.fit(LEARNERS["logistic_regression"])
        return cls(classifier, training_set.row_count, loss_history(classifier)[-1])

    @classmethod
    def load(cls, store: Store) -> "_Trained":
        return cls(
            Classifier.load(store.path("model")), *store.latest("training").first()
        )

    def save(self, spark: SparkSession, output_dir: str) -> None:
        self.classifier.save(f"{output_dir}/model")
        metrics = literal_table(
            spark, [(self.training_count, self.log_loss)], _TRAINING_SCHEMA
        )
        metrics.write.parquet(f"{output_dir}/training")


def publish_initial_model(sales: DataFrame, output: str) -> None:
    """Fit a logistic regression on usable sales and publish it as the scoring ``model``."""
    model = _Trained.fit(sales)
    with Store(sales.sparkSession, output).new_version() as version_dir:
        model.save(sales.sparkSession, version_dir)


def run_champion_challenger(
    train_sales: DataFrame, test_sales: DataFrame, output: str
) -> DataFrame:
    """Fit a candidate on usable sales and promote it if it outperforms the published model.

    The new version's ``model`` is the one with more correct predictions on the test set; a tie
    keeps the current model. The ``candidate`` and the ``contest`` comparison table are always
    saved alongside it. Return the ``contest`` table.
    """
    spark = train_sales.sparkSession
    store = Store(spark, output)
    models = {"current": _Trained.load(store), "candidate": _Trained.fit(train_sales)}

    evaluation = histogram(test_sales, TYPE_FORMULA.columns)
    for name, model in models.items():
        predictions = model.classifier.predict(
            evaluation, name, unseen=f"{name}_unseen"
        )
        evaluation = predictions.withColumn(name, F.col(name) == F.col(LABEL))
    conditions = [
        "true",
        "current AND candidate",
        *models,
        *(f"{name}_unseen" for name in models),
    ]
    sums = evaluation.selectExpr(
        *(f"coalesce(sum(if({c}, weight, 0)), 0)" for c in conditions)
    )
    counts = dict(zip(conditions, sums.first()))

    best_model_name = max(models, key=counts.get)
    rows = [
        (
            name,
            model.training_count,
            model.log_loss,
            counts["true"],
            counts[f"{name}_unseen"],
            counts[name],
            counts[name] - counts["current AND candidate"],
            name == best_model_name,
        )
        for name, model in models.items()
    ]
    with store.new_version() as version_dir:
        models["candidate"].save(spark, f"{version_dir}/candidate")
        models[best_model_name].save(spark, version_dir)
        literal_table(spark, rows, _COMPARISON_SCHEMA).write.parquet(
            f"{version_dir}/contest"
        )
    return store.latest("contest")


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain on the updated register and promote the model if it scores better on new sales.

    If ``output`` has no model yet, first publish one fitted on the register before the changes.
    """
    output = output or new_work_dir(spark, "type-models")
    register = read_sales(spark, data_dir)
    if not Store(spark, output).version(0):
        publish_initial_model(register.filter(is_usable()), output)
    train_sales = merge_changes(register, read_changes(spark, data_dir)).filter(
        is_usable()
    )
    test_sales = read_deliveries(spark, data_dir, is_usable(), TYPE_FORMULA.columns)
    return run_champion_challenger(train_sales, test_sales, output)
