"""The study pipeline, from raw headerless CSV to results, run end to end or by section.

Each job reads a source of CSV lines, parses it once, and publishes tables to an output directory.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.sales import band, is_usable
from deedwright.operators.features import Formula
from deedwright.operators.metrics import METRICS
from deedwright.operators.quantiles import QUARTILES, compute_quartile_cuts
from deedwright.operators.trials import Experiment
from deedwright.operators.vocabulary import Vocabulary
from deedwright.plans.clustering import (
    CLUSTER_COUNTS,
    Segmentation,
    to_clustering_points,
)
from deedwright.plans.selection import (
    FOLDS,
    ITERATION_LIMITS,
    TYPE_FORMULA,
    compare_models,
    split_examples,
    sweep_iterations,
)
from deedwright.runtime import (
    run_concurrently,
    literal_table,
    memoize,
    stash,
    union_all,
    new_work_dir,
)
from deedwright.schema import (
    LOCATION_COLUMNS,
    PRICE_CAP,
    SALE_COLUMNS,
    SEED,
    TEXT_COLUMNS,
)
from deedwright.sources.register_csv import read_register
from deedwright.sources.store import Store
from deedwright.sources.tables import table_path

log = logging.getLogger(__name__)

# Columns allowed as the label or, in addition to price, as predictors.
CATEGORIES = (*TEXT_COLUMNS, "price_category")
# The predictors each mode encodes on the full dataset, before splitting. Encodings for the rest
# are fitted on each training set.
ENCODINGS = {"encoded": CATEGORIES, "mixed": LOCATION_COLUMNS, "raw": ()}

_PREPARED_CATEGORIES = ("county", "district", "duration", "new_property")
_ENCODED_FORMS = ("index", "slot", "vector")

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Settings:
    """Study configuration, passed to the jobs in this module as keyword arguments.

    The label and predictors apply only to the classifiers, which exclude sales with a null label.
    The price cap applies only to clustering.
    """

    label: str = TYPE_FORMULA.label
    predictors: Sequence[str] = TYPE_FORMULA.predictors
    encoding: str = "encoded"
    iteration_limits: Sequence[int] = ITERATION_LIMITS
    folds: int = FOLDS
    seed: int = SEED
    price_cap: float = PRICE_CAP
    cluster_counts: Sequence[int] = CLUSTER_COUNTS

    def __post_init__(self) -> None:
        if self.label not in CATEGORIES:
            raise ValueError(f"The label must be one of {CATEGORIES}, not {self.label}")
        if not self.predictors or {*self.predictors} - (
            {*CATEGORIES, "price"} - {self.label}
        ):
            raise ValueError(f"Cannot predict {self.label} from {self.predictors}")
        if self.encoding not in ENCODINGS:
            raise ValueError(
                f"The encoding must be one of {[*ENCODINGS]}, not {self.encoding}"
            )
        if (
            min(self.iteration_limits, default=0) < 1
            or min(self.cluster_counts, default=0) < 2
        ):
            raise ValueError("Iteration limits start at 1, and cluster counts at 2")

    @property
    def formula(self) -> Formula:
        numeric = ("price",) if "price" in self.predictors else ()
        categorical = tuple(
            name for name in dict.fromkeys(self.predictors) if name != "price"
        )
        return Formula(self.label, numeric, categorical)


class _StagedSales:
    """A source's usable sales, parsed and materialized once with only the needed columns."""

    def __init__(self, spark: SparkSession, source: str, columns: Sequence[str]):
        projection = [name for name in SALE_COLUMNS if name in (*columns, "price")]
        self.sales = stash(
            read_register(spark, source).filter(is_usable()).select(*projection)
        )
        # The count reads only Parquet footers. Using an Observation would break MLlib's binary
        # classifiers for the session, because Spark 4.1 then fails to serialise them.
        self.count = self.sales.count()
        self.cuts = memoize(lambda: compute_quartile_cuts(self.sales, "price"))
        log.info("%d usable sales remain of %s", self.count, source)

    def banded(self) -> DataFrame:
        return self.sales.withColumn("price_category", band("price", self.cuts()))

    def experiment(
        self, settings: Settings, folds: int | None, holdout: bool
    ) -> Experiment:
        formula, sales = settings.formula, self.sales
        if "price_category" in formula.columns:
            sales = self.banded().withColumn(
                "price_category", F.expr("string(price_category)")
            )
        labelled = sales.filter(F.col(formula.label).isNotNull())
        examples = split_examples(labelled, formula, folds, holdout, settings.seed)
        pre_encoded = [
            name for name in formula.categorical if name in ENCODINGS[settings.encoding]
        ]
        return Experiment(examples, formula, pre_encoded)

    def publish(self, output: str, tables: Tables) -> Store:
        """Publish ``tables`` along with an ``intake`` table holding the usable sale count."""
        spark = self.sales.sparkSession
        input_stats = literal_table(spark, [(self.count,)], "sale_count bigint")
        store = Store(spark, output)
        store.publish(tables | {"intake": input_stats})
        return store


def run_study(
    spark: SparkSession, source: str, output: str, **options: object
) -> DataFrame:
    """Run all four sections on the same sales and return their metrics in long format."""
    settings = Settings(**options)
    staged = _StagedSales(spark, source, SALE_COLUMNS)
    get_experiment = memoize(
        lambda: staged.experiment(settings, settings.folds, holdout=True)
    )
    sections = (
        lambda: _run_iteration_sweep(get_experiment(), settings),
        lambda: _run_model_comparison(get_experiment(), settings),
        lambda: _run_clustering(staged.sales, settings),
        lambda: _run_preparation(staged),
    )
    results = run_concurrently(spark, lambda section: section(), sections)
    tables = {
        name: df for section_tables in results for name, df in section_tables.items()
    }
    return _build_summary(staged.publish(output, tables))


def run_preparation(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish the price ``quartiles`` and the ``prepared`` sales, and return the latter.

    Each sale has its price category and, per categorical predictor, an index, a one-hot vector
    and the position (slot) of that vector's nonzero entry.
    """
    staged = _StagedSales(spark, source, SALE_COLUMNS)
    return staged.publish(output, _run_preparation(staged)).latest("prepared")


def run_sweep(
    spark: SparkSession, source: str, output: str, **options: object
) -> DataFrame:
    """Publish and return the ``sweep`` over iteration limits."""
    settings = Settings(**options)
    staged = _StagedSales(spark, source, settings.formula.columns)
    experiment = staged.experiment(settings, folds=None, holdout=True)
    return staged.publish(output, _run_iteration_sweep(experiment, settings)).latest(
        "sweep"
    )


def run_comparison(
    spark: SparkSession, source: str, output: str, **options: object
) -> DataFrame:
    """Publish and return the cross-validated ``comparison`` of the three classifiers."""
    settings = Settings(**options)
    staged = _StagedSales(spark, source, settings.formula.columns)
    experiment = staged.experiment(settings, settings.folds, holdout=False)
    return staged.publish(output, _run_model_comparison(experiment, settings)).latest(
        "comparison"
    )


def run_clustering(
    spark: SparkSession, source: str, output: str, **options: object
) -> DataFrame:
    """Cluster by type and price for each k, and return the labelled ``points``.

    They are published with the ``centres``, the ``silhouettes`` and a ``grid`` for plotting.
    """
    settings = Settings(**options)
    staged = _StagedSales(spark, source, ("transaction_id", "property_type"))
    return staged.publish(output, _run_clustering(staged.sales, settings)).latest(
        "points"
    )


def full_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's results on the archived register, by section, subject and metric."""
    metrics = run_study(spark, _register_path(data_dir), new_work_dir(spark, "study"))
    return metrics.filter("section != 'cluster' OR metric != 'sale_count'")


def study_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a custom study that predicts price category from type, new-build status and county."""
    return run_study(
        spark,
        _register_path(data_dir),
        new_work_dir(spark, "study"),
        label="price_category",
        predictors=("property_type", "new_property", "county"),
        iteration_limits=(5, 60),
        folds=3,
        seed=7,
        price_cap=500_000,
        cluster_counts=(2, 4),
    )


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived register's prepared sales, with slots instead of one-hot vectors."""
    prepared = run_preparation(
        spark, _register_path(data_dir), new_work_dir(spark, "prepared")
    )
    return prepared.drop(*(f"{name}_vector" for name in _PREPARED_CATEGORIES))


def iteration_sweep_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the iteration sweep with categories encoded before splitting."""
    return run_sweep(
        spark,
        _register_path(data_dir),
        new_work_dir(spark, "sweep"),
        encoding="encoded",
    )


def iteration_sweep_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the iteration sweep with category encodings fitted on the training set only."""
    return run_sweep(
        spark, _register_path(data_dir), new_work_dir(spark, "sweep"), encoding="raw"
    )


def model_comparison_four_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifiers over four folds, with categories encoded before splitting."""
    output = new_work_dir(spark, "comparison")
    return run_comparison(
        spark, _register_path(data_dir), output, folds=4, encoding="encoded"
    )


def model_comparison_five_fold_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifiers over five folds, encoding tenure and new-build status per fold."""
    output = new_work_dir(spark, "comparison")
    return run_comparison(
        spark, _register_path(data_dir), output, folds=5, encoding="mixed"
    )


def price_type_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archived register's sales up to the price cap, for k = 2 and 3."""
    return run_clustering(
        spark, _register_path(data_dir), new_work_dir(spark, "clusters")
    )


def _register_path(data_dir: str) -> str:
    return table_path(data_dir, "register_lines")


def _run_preparation(staged: _StagedSales) -> Tables:
    sales, banded = staged.sales, staged.banded()
    vocabulary = Vocabulary.learn(sales, _PREPARED_CATEGORIES)
    indexed = vocabulary.with_indices(banded, _PREPARED_CATEGORIES)
    prepared = vocabulary.with_one_hot(indexed, _PREPARED_CATEGORIES).select(
        *banded.columns,
        *(
            f"{name}_{suffix}"
            for name in _PREPARED_CATEGORIES
            for suffix in _ENCODED_FORMS
        ),
    )
    quartiles = literal_table(
        sales.sparkSession,
        [(staged.count, *staged.cuts())],
        "sale_count bigint, " + ", ".join(f"{name} double" for name in QUARTILES),
    )
    return {"prepared": prepared, "quartiles": quartiles}


def _run_iteration_sweep(experiment: Experiment, settings: Settings) -> Tables:
    return {"sweep": sweep_iterations(experiment, settings.iteration_limits)}


def _run_model_comparison(experiment: Experiment, settings: Settings) -> Tables:
    return {"comparison": compare_models(experiment, settings.folds, settings.seed)}


def _run_clustering(sales: DataFrame, settings: Settings) -> Tables:
    points = to_clustering_points(sales, ["transaction_id"], settings.price_cap)
    segmentation = Segmentation.fit(points, settings.cluster_counts, settings.seed)
    return {
        "points": segmentation.label(points),
        "centres": segmentation.centre_table(),
        "silhouettes": segmentation.score_table(),
        "grid": segmentation.grid_table(),
    }


def _build_summary(store: Store) -> DataFrame:
    def unpivot_metrics(
        section: str,
        table: str,
        subject: str,
        metrics: Sequence[str],
        suffix: str = "''",
    ):
        stack_args = ", ".join(
            f"concat('{name}', {suffix}), double({name})" for name in metrics
        )
        return store.latest(table).selectExpr(
            f"'{section}' AS section",
            f"string({subject}) AS subject",
            f"stack({len(metrics)}, {stack_args}) AS (metric, value)",
        )

    centre_columns = ["centre_type", "centre_price"]
    return union_all(
        [
            unpivot_metrics(
                "prepare", "quartiles", "'sales'", ["sale_count", *QUARTILES]
            ),
            unpivot_metrics("sweep", "sweep", "max_iterations", METRICS),
            unpivot_metrics("compare", "comparison", "model", ["mean_accuracy"]),
            unpivot_metrics(
                "cluster", "silhouettes", "k", ["sale_count", "silhouette"]
            ),
            unpivot_metrics(
                "cluster", "centres", "k", centre_columns, suffix="'_' || cluster_num"
            ),
        ]
    ).orderBy("section", "subject", "metric")
