"""Command-line interface. Each command maps to a library function and derives its arguments from the signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from corater.plans import (
    audits,
    backfill,
    batch,
    campaigns,
    erasure,
    estimates,
    evaluation,
    exchange,
    graphs,
    ingestion,
    item_models,
    lists,
    maintenance,
    migration,
    purchases,
    restart,
    stages,
    summaries,
    training,
)
from corater.plans.inputs import load_weights_folder
from corater.session import get_or_create_session
from corater.sources.stored import write_table
from corater.sources.workspace import temporary_scratch
from corater.streaming import models, outcomes, ratings, sessions, trends

_JOB_MODULES = (
    *(
        batch,
        restart,
        stages,
        ingestion,
        exchange,
        summaries,
        item_models,
        purchases,
        lists,
        audits,
        migration,
    ),
    *(
        campaigns,
        maintenance,
        erasure,
        backfill,
        evaluation,
        graphs,
        estimates,
        training,
    ),
    *(ratings, models, trends, sessions, outcomes),
)

_STREAMS = {
    "ingest": ratings.IngestRatings,
    "ratings": ratings.CurrentRatings,
    "similarity": models.LiveSimilarity,
    "trends": trends.ItemTrends,
    "sessions": sessions.RatingSessions,
    "outcomes": outcomes.ImpressionOutcomes,
}


def watch(
    spark: SparkSession,
    job: Literal[*_STREAMS],
    path: str,
    inboxes: Sequence[str],
    *,
    interval: str | None = None,
) -> None:
    """Run a streaming job with its tables under `path`, every `interval` or until all input files are processed."""
    _STREAMS[job](spark, path).start(*inboxes, interval=interval).awaitTermination()


def watch_lists(
    spark: SparkSession,
    weights_path: str,
    path: str,
    inbox: str,
    *,
    interval: str | None = None,
) -> None:
    """Like `watch`, but run the job that refreshes user recommendations from a stored weight matrix."""
    weights = load_weights_folder(spark, weights_path)
    models.LiveLists(spark, path, weights).start(
        inbox, interval=interval
    ).awaitTermination()


def show(spark: SparkSession, folder: str, *, lines: int = 20) -> None:
    """Print the first lines of a stage folder, compressed or uncompressed."""
    for row in spark.read.text(folder).take(lines):
        print(row.value)


COMMANDS: dict[str, Callable] = {
    "recommend": batch.write_recommendations,
    "similarity": batch.write_similarity_matrix,
    "score": batch.write_recommendations_from_model,
    "stages": restart.run_stages,
    "user-vectors": stages.write_user_vectors,
    "cooccurrence": stages.write_cooccurrence,
    "item-ratings": stages.write_item_ratings,
    "count-weights": stages.write_count_weights,
    "cosine-weights": stages.write_cosine_weights,
    "partials": stages.write_partial_products,
    "sum": stages.write_scores,
    "model-scores": stages.write_model_scores,
    "rank": stages.write_ranked_scores,
    "load-ratings": ingestion.load_rating_files,
    "load-catalog": ingestion.load_catalog,
    "load-stages": exchange.import_stages,
    "sort-stages": exchange.sort_stages,
    "erase": erasure.erase_accounts,
    "watch": watch,
    "watch-lists": watch_lists,
    "show": show,
}


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, data_dir)` jobs, which run on a folder of the service's tables, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its scratch files."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("corater").setLevel(logging.INFO)
    arguments = vars(_build_parser().parse_args(argv))
    function = arguments.pop("function")
    result_path = arguments.pop("result_path", None)
    spark = get_or_create_session(function.__name__)
    with temporary_scratch(spark):
        result = function(spark, **arguments)
        if result_path:
            write_table(result, result_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="corater", description="Item-based collaborative filtering on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, function in COMMANDS.items():
        _add_function_arguments(
            commands.add_parser(name, help=_get_docstring_summary(function)), function
        )
    run_parser = commands.add_parser(
        "run", help="Run a job on a folder of tables and write its result as Parquet."
    )
    jobs = run_parser.add_subparsers(required=True, metavar="job")
    for name, function in discover_table_jobs().items():
        job_parser = jobs.add_parser(name, help=_get_docstring_summary(function))
        _add_function_arguments(job_parser, function)
        job_parser.add_argument("result_path")
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_function_arguments(
    parser: argparse.ArgumentParser, function: Callable
) -> None:
    """Add a CLI argument for each parameter after `spark`. Those with a default or an optional type become options."""
    parser.description = inspect.getdoc(function)
    parser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        options = _get_argument_options(parameter.annotation)
        if parameter.default is not parameter.empty:
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )
        elif type(None) in get_args(parameter.annotation):
            parser.add_argument(flag, **options)
        else:
            parser.add_argument(parameter.name, **options)


def _get_argument_options(annotation: object) -> dict:
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    value_type = next(iter(get_args(annotation)), annotation)
    nargs_option = {"nargs": "+"} if get_origin(annotation) is Sequence else {}
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        **nargs_option,
    }
