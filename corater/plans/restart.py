"""Run the main pipeline with a checkpoint after every stage, so that an interrupted run can be resumed."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from corater.concurrency import map_concurrently, run_concurrently
from corater.operators.ratings import tagged_union
from corater.operators.score_runs import rank_runs
from corater.operators.scoring import rank_unseen
from corater.operators.similarity import Policy
from corater.plans.exchange import index_blocks, index_stage
from corater.plans.inputs import load_item_ratings, load_scoring_inputs
from corater.plans.stages import (
    write_cooccurrence,
    write_cosine_weights,
    write_item_ratings,
    write_model_scores,
    write_user_vectors,
)
from corater.sources.archive import restore
from corater.sources.folders import is_complete
from corater.sources.layouts import (
    COOCCURRENCE,
    ITEM_RATINGS,
    MODEL_SCORES,
    RECOMMENDATIONS,
    SCORES,
    USER_VECTORS,
    WEIGHTS,
    Layout,
)
from corater.sources.lists import (
    read_lists,
    read_score_runs,
    read_score_ranges,
    write_lists,
)
from corater.sources.origins import (
    Provenance,
    fingerprint,
    write_provenance,
    read_provenance,
    validate_provenance,
)
from corater.sources.workspace import scratch_path

logger = logging.getLogger(__name__)

_LAYOUTS = (
    USER_VECTORS,
    COOCCURRENCE,
    ITEM_RATINGS,
    WEIGHTS,
    MODEL_SCORES,
    RECOMMENDATIONS,
)
STAGES = tuple(layout.name for layout in _LAYOUTS)

# Parameters that do not affect an early stage, and so may change after it has completed.
_IGNORED_PARAMS_BY_STAGE = {
    USER_VECTORS.name: ("catalog", "ordered"),
    COOCCURRENCE.name: ("catalog",),
    ITEM_RATINGS.name: ("catalog", "ordered"),
}


def run_stages(
    spark: SparkSession,
    ratings_path: str,
    work_path: str,
    *,
    catalog_path: str | None = None,
    policy: Policy = "standard",
    ordered: bool = False,
    keep_scores: bool = False,
    verify: bool = False,
    check_origin: bool = True,
    stop_after: str | None = None,
) -> list[str]:
    """Run the incomplete stages, each into its own subfolder of `work_path`, and return their names.

    With a catalog, recommendations cover all unrated items; without one, only items that co-occur with the user's.
    `ordered` sorts every stage by key. With `keep_scores`, the scores of all items, including rated ones, are written
    as a separate stage that feeds the ranking. Either way, ratings and weights are multiplied only once.

    Completed stages are reused, never recomputed; partial output is overwritten, never read. With `verify`, a stage is
    marked complete only after its files are read back and match the computed rows. A stage failure aborts the run.

    Each stage records its provenance (input files and options). On a mismatch, the run fails before writing anything;
    disable `check_origin` if the files were only copied or touched. The check skips missing inputs and folders
    without a provenance record.
    """
    stages = [stage for stage in STAGES if keep_scores or stage != SCORES.name]
    if stop_after not in (None, *stages):
        raise ValueError(
            f"Unknown stage {stop_after!r}; choose from {', '.join(stages)}."
        )
    vectors, counts, ratings, weights, scores, recommendations = (
        f"{work_path}/{stage}" for stage in STAGES
    )
    write_options = {"ordered": ordered, "verify": verify}

    def write_recommendations() -> None:
        if keep_scores:
            score_runs = read_score_ranges(spark, scores) or read_score_runs(
                spark, scores
            )
            rank_fn = partial(rank_runs, score_runs, load_item_ratings(spark, ratings))
        else:
            rank_fn = partial(
                rank_unseen, *load_scoring_inputs(spark, ratings, weights)
            )
        write_lists(rank_fn, recommendations, **write_options)

    stage_writers: dict[str, Callable[[], object]] = {
        vectors: lambda: write_user_vectors(
            spark, ratings_path, vectors, dedupe=policy == "standard", verify=verify
        ),
        counts: lambda: write_cooccurrence(spark, vectors, counts, **write_options),
        ratings: lambda: write_item_ratings(spark, vectors, ratings, verify=verify),
        weights: lambda: write_cosine_weights(
            spark, counts, catalog_path, weights, policy=policy, **write_options
        ),
        scores: lambda: write_model_scores(
            spark, ratings, weights, scores, **write_options
        ),
        recommendations: write_recommendations,
    }
    provenance = _compute_stage_origins(
        spark, ratings_path, catalog_path, vectors, policy=policy, ordered=ordered
    )
    computed = []
    if check_origin:
        for stage in stages:
            if is_complete(spark, stage_path := f"{work_path}/{stage}"):
                validate_provenance(spark, stage_path, provenance[stage])
    for stage in stages:
        if is_complete(spark, stage_path := f"{work_path}/{stage}"):
            logger.info("Stage %s is already finished.", stage)
        else:
            stage_writers[stage_path]()
            write_provenance(spark, stage_path, provenance[stage])
            computed.append(stage)
        if stage == stop_after:
            break
    return computed


def recommend_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every user's candidates, stopping the pipeline after the weights stage and then resuming it.

    Columns: `user_id`, `item_id`, `score`, `rnk`. The result matches that of an uninterrupted run.
    """
    (ratings_path,) = restore(spark, data_dir, "ratings")
    work_path = scratch_path(spark, "stages")
    run_stages(spark, ratings_path, work_path, stop_after=WEIGHTS.name)
    run_stages(spark, ratings_path, work_path)
    return read_lists(spark, f"{work_path}/{RECOMMENDATIONS.name}")


def build_stage_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and index all six stage folders of a sorted legacy run, stopped after the weights stage and resumed.

    Columns: `folder`, `lead_id` (the first id on a line), `first_line` (the position of that id's first line),
    `n_lines` (its line count), `total` (the sum of its absolute values).
    """
    ratings_path, catalog_path = restore(spark, data_dir, "ratings", "catalog")
    work_path = scratch_path(spark, "stages")
    options = {
        "catalog_path": catalog_path,
        "policy": "legacy",
        "ordered": True,
        "keep_scores": True,
    }
    run_stages(spark, ratings_path, work_path, **options, stop_after=WEIGHTS.name)
    run_stages(spark, ratings_path, work_path, **options)

    def build_index(layout: Layout) -> DataFrame:
        stage_path = f"{work_path}/{layout.name}"
        uses_blocks = layout in (MODEL_SCORES, RECOMMENDATIONS)
        return (
            index_blocks(spark, stage_path)
            if uses_blocks
            else index_stage(spark, stage_path, layout)
        )

    return tagged_union(
        dict(zip(STAGES, map_concurrently(spark, build_index, _LAYOUTS), strict=True)),
        "folder",
    )


def _compute_stage_origins(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str | None,
    vectors_path: str,
    **options: str | bool,
) -> dict[str, Provenance]:
    """Return the expected provenance of each stage for this run."""
    # Externally supplied user vectors, such as a copy without closed accounts, replace the ratings files as input.
    has_external_vectors = is_complete(spark, vectors_path) and not read_provenance(
        spark, vectors_path
    )
    ratings, catalog = run_concurrently(
        spark,
        lambda: None if has_external_vectors else fingerprint(spark, ratings_path),
        lambda: "none" if catalog_path is None else fingerprint(spark, catalog_path),
    )
    params = {
        name: value
        for name, value in {"ratings": ratings, "catalog": catalog}.items()
        if value
    } | options
    return {
        stage: {
            name: params[name]
            for name in params
            if name not in _IGNORED_PARAMS_BY_STAGE.get(stage, ())
        }
        for stage in STAGES
    }
