"""The command line: ``python -m deedwright JOB ...``, locally or under ``spark-submit``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from deedwright import plans, streaming
from deedwright.operators.quantiles import compute_quartile_cuts
from deedwright.operators.vocabulary import category_counts
from deedwright.plans import loading, prediction, promotion, releases, study
from deedwright.schema import CATEGORY_COLUMNS
from deedwright.session import session_builder
from deedwright.sources.store import Store
from deedwright.sources.tables import read_changes, read_sales, read_usable_sales
from deedwright.streaming import changes, deliveries, monitors, online_kmeans
from deedwright.streaming.feed import Feed

_MAX_DISPLAY_ROWS = 40
_DATA_DIR_HELP = "the folder of the standard Parquet tables"
_OUTPUT_HELP = "the folder to publish the results in"

_SEED_OPTIONS = {
    "seed": {"type": int, "help": "what fixes the splits, the folds and the fits"}
}
_MODEL_OPTIONS = _SEED_OPTIONS | {
    "label": {
        "choices": study.CATEGORIES,
        "metavar": "COLUMN",
        "help": "what to predict",
    },
    "predictors": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "what to predict it from",
    },
    "encoding": {"choices": study.ENCODINGS, "help": "when the categories are learned"},
}
_ITERATION_LIMIT_OPTIONS = {
    "iteration-limits": {"type": int, "nargs": "+", "help": "the limits to sweep"}
}
_FOLD_OPTIONS = {"folds": {"type": int, "help": "how many folds to deal"}}
_CLUSTER_OPTIONS = _SEED_OPTIONS | {
    "price-cap": {"type": float, "help": "the highest price that is clustered"},
    "cluster-counts": {"type": int, "nargs": "+", "help": "the values of k"},
}
_COUNT_OPTIONS = {"count": {"type": int, "help": "how many to keep"}}

# The jobs that read CSV from a source and publish to an output folder, with their options.
CSV_JOBS = {
    "study": (
        study.run_study,
        _MODEL_OPTIONS | _ITERATION_LIMIT_OPTIONS | _FOLD_OPTIONS | _CLUSTER_OPTIONS,
    ),
    "prepare": (study.run_preparation, {}),
    "sweep": (study.run_sweep, _MODEL_OPTIONS | _ITERATION_LIMIT_OPTIONS),
    "compare": (study.run_comparison, _MODEL_OPTIONS | _FOLD_OPTIONS),
    "cluster": (study.run_clustering, _CLUSTER_OPTIONS),
    "load": (loading.load_register, {}),
    "load-new": (loading.load_new_files, {}),
    "load-extract": (loading.load_extract, {}),
    "validate": (loading.validate_register, {}),
    "head": (loading.cut_register, _COUNT_OPTIONS),
    "head-extract": (loading.cut_csv, _COUNT_OPTIONS),
    "head-sales": (loading.cut_extract, _COUNT_OPTIONS),
}

# The streaming jobs. Some start from a saved model, and some from what the register holds.
PLAIN_STREAMS = {
    "monthly-totals": monitors.track_monthly_totals,
    "quartiles": monitors.track_price_quartiles,
    "rule-quality": monitors.track_prediction_quality,
    "cluster-drift": monitors.track_cluster_drift,
    "sale-states": changes.track_sale_states,
}
MODEL_STREAMS = {
    "score": deliveries.score_arrivals,
    "model-quality": monitors.track_prediction_quality,
}
REGISTER_STREAMS = {
    "prepare": (
        deliveries.prepare_deliveries,
        lambda sales: compute_quartile_cuts(sales, "price"),
    ),
    "unseen-categories": (
        monitors.track_unseen_categories,
        lambda sales: category_counts(sales, CATEGORY_COLUMNS),
    ),
    "category-counts": (changes.track_category_counts, lambda sales: sales),
    "centres": (online_kmeans.follow_centres, online_kmeans.starting_centres),
}


def find_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function from ``(spark, data_dir)`` to a DataFrame in the job packages."""
    reports = {}
    for package in (plans, streaming):
        for found in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            module = importlib.import_module(found.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == found.name and _is_report(function):
                    reports[name] = function
    return reports


def run_report(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    """Run one report over a data folder, and publish it if an output folder is given."""
    result = find_reports()[name](spark, data_dir)
    if output is None:
        return result
    store = Store(spark, output)
    store.publish({name: result})
    return store.latest(name)


def merge(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Publish the register with all its published changes applied."""
    register = read_sales(spark, data_dir)
    return releases.update_register(register, read_changes(spark, data_dir), output)


def train(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Cross-validate the classifiers on the register, then refit and publish the best."""
    return prediction.train_best_model(read_usable_sales(spark, data_dir), output)


def retrain(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Retrain on the changed register, and publish the new model if it beats the saved one."""
    return promotion.retrain_and_promote(spark, data_dir, output)


def follow(
    spark: SparkSession,
    name: str,
    landing: str,
    output: str,
    data_dir: str | None,
    trained: str | None,
    **pace: int | str | None,
) -> DataFrame:
    """Run a streaming job over a landing folder, resuming from its last run."""
    feed = Feed(landing, **pace)
    if name in PLAIN_STREAMS:
        return PLAIN_STREAMS[name](spark, feed, output)
    if name in MODEL_STREAMS:
        if trained is None:
            raise SystemExit(f"The {name} stream needs --trained")
        return MODEL_STREAMS[name](
            spark, feed, output, Store(spark, trained).path("model")
        )
    if data_dir is None:
        raise SystemExit(f"The {name} stream needs --data-dir")
    job, derive = REGISTER_STREAMS[name]
    return job(spark, feed, output, derive(read_usable_sales(spark, data_dir)))


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name and print the start of its result."""
    options = vars(_build_parser().parse_args(arguments))
    job = options.pop("job")
    if job is find_reports:
        for name, report in find_reports().items():
            print(f"{name:34}{_get_job_summary(report)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deedwright").setLevel(logging.INFO)
    job(session_builder().getOrCreate(), **options).show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deedwright")
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(
        name: str, job: Callable, summary: str | None = None
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            name, help=summary or _get_job_summary(job), description=job.__doc__
        )
        added.set_defaults(job=job)
        return added

    for name, (job, options) in CSV_JOBS.items():
        added = command(name, job)
        added.add_argument(
            "source", help="a CSV file or folder, or a .parquet line archive"
        )
        added.add_argument("output", help=_OUTPUT_HELP)
        for option, settings in options.items():
            added.add_argument(f"--{option}", default=argparse.SUPPRESS, **settings)
    for job in (merge, train, retrain):
        added = command(job.__name__, job)
        added.add_argument("data_dir", help=_DATA_DIR_HELP)
        added.add_argument("output", help=_OUTPUT_HELP)

    stream = command("follow", follow)
    stream.add_argument(
        "name", choices=[*PLAIN_STREAMS, *MODEL_STREAMS, *REGISTER_STREAMS]
    )
    stream.add_argument("landing", help="the folder in which Parquet files arrive")
    stream.add_argument("output", help=_OUTPUT_HELP)
    stream.add_argument(
        "--data-dir", help=f"{_DATA_DIR_HELP}, for {', '.join(REGISTER_STREAMS)}"
    )
    stream.add_argument(
        "--trained", help=f"the output of train, for {', '.join(MODEL_STREAMS)}"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files to take at once"
    )
    stream.add_argument("--interval", help="keep running and look for files this often")

    report = command("report", run_report)
    report.add_argument(
        "name", choices=find_reports(), metavar="name", help="see the reports job"
    )
    report.add_argument("data_dir", help=_DATA_DIR_HELP)
    report.add_argument("output", nargs="?", help=_OUTPUT_HELP)
    command("reports", find_reports, "List the reports.")
    return parser


def _is_report(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")
