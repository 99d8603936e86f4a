"""End-to-end pipeline from call records to an evaluated model, split into resumable stages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from callsieve.functions.calls import WATCHED_CELL
from callsieve.models.classifier import Learner
from callsieve.operators.profiles import PROFILE_FEATURES, build_profiles
from callsieve.operators.sampling import is_test, is_train
from callsieve.plans.blacklists import (
    STRICT_BLACKLIST,
    cell_list_name,
    exclusive_cell_subscribers,
    strict_blacklist,
)
from callsieve.plans.profiles import subscriber_features
from callsieve.plans.run import PROFILES, Run, Workspace, log
from callsieve.plans.training import BLACKLIST_MODEL
from callsieve.session import materialize
from callsieve.sources.stored import SnapshotTable
from callsieve.sources.tables import create_small_df


@dataclass(frozen=True)
class _Stage:
    """A pipeline stage. ``build`` commits ``output`` last, so the stage is complete exactly when its output exists."""

    name: str
    output: SnapshotTable
    build: Callable[[], object]


def detection_run(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    learner: Learner = BLACKLIST_MODEL.learner,
    stop_after: int | None = None,
) -> DataFrame:
    """Build the profiles, strict blacklist, model and metrics, skipping stages already completed in the workspace.

    Use a separate workspace for each period. To resume after a failure or a planned ``stop_after``, rerun
    the job on the same workspace. Returns one row per stage with its row count and whether it was reused.
    """
    workspace = workspace or Workspace.scratch(spark)
    run = Run(spark, data_dir, workspace.reused())
    stage_results, reused = [], True
    for stage_no, stage in enumerate(_build_stages(run, learner)[:stop_after], start=1):
        # Building a stage makes all downstream outputs stale, so they are rebuilt too.
        reused = reused and stage.output.exists()
        log.info(
            "Stage %d, %s: %s",
            stage_no,
            stage.name,
            "already finished" if reused else "building",
        )
        if not reused:
            stage.build()
        stage_results.append((stage_no, stage.name, stage.output.read(), reused))
    return _build_stage_report(spark, stage_results)


def resumable_detection_run(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    learner: Learner = BLACKLIST_MODEL.learner,
    pause_after: int = 3,
) -> DataFrame:
    """Run the first ``pause_after`` stages, then resume the pipeline and return the resumed run's report."""
    workspace = workspace or Workspace.scratch(spark)
    detection_run(spark, data_dir, workspace, learner=learner, stop_after=pause_after)
    return detection_run(spark, data_dir, workspace, learner=learner)


def _build_stage_report(
    spark: SparkSession, stage_results: list[tuple[int, str, DataFrame, bool]]
) -> DataFrame:
    """Return one row per stage. Output row counts are computed lazily, in a single query."""
    zero_count_rows = [
        (stage_no, name, 0, reused) for stage_no, name, _, reused in stage_results
    ]
    report_df = create_small_df(
        spark,
        zero_count_rows,
        "stage_no INT, stage STRING, row_count BIGINT, reused BOOLEAN",
    )
    for stage_no, name, output_df, reused in stage_results:
        report_df = report_df.union(
            output_df.select(*map(lit, (stage_no, name, 1, reused)))
        )
    counts_df = report_df.groupBy("stage_no", "stage", "reused").agg(
        F.sum("row_count").alias("row_count")
    )
    return (
        counts_df.select(report_df.columns).coalesce(1).sortWithinPartitions("stage_no")
    )


def _build_stages(run: Run, learner: Learner) -> list[_Stage]:
    model_spec, job_args = BLACKLIST_MODEL, (run.spark, run.data_dir, run.workspace)
    train_table, test_table = run.table(f"{model_spec.name}/training_set"), run.table(
        f"{model_spec.name}/test_set"
    )
    profiles_df = None

    def write_profiles() -> None:
        # Materialize once for three consumers: range partition sampling, the sort itself, and the cell list.
        nonlocal profiles_df
        profiles_df = materialize(
            build_profiles(run.calls(), [*PROFILE_FEATURES, "watched_cell_calls"])
        )
        subscriber_features(*job_args, profiles_df)

    def write_cell_list() -> None:
        # When resuming at this stage, profiles_df is None and the job reads the call records instead.
        exclusive_cell_subscribers(*job_args, profiles_df)

    def write_train_test_split() -> None:
        examples_df = model_spec.reported_examples(run)
        test_table.replace(examples_df.filter(is_test()))
        train_table.replace(examples_df.filter(is_train()))

    def train_and_test() -> None:
        model_spec.test(
            run, model_spec.train(run, train_table.read(), learner), test_table.read()
        )

    def publish_metrics() -> None:
        model_spec.publish(run, train_table.read(), model_spec.test_scores(run).read())

    return [
        _Stage("profiles", run.table(PROFILES), write_profiles),
        _Stage("cell_list", run.table(cell_list_name(WATCHED_CELL)), write_cell_list),
        _Stage(
            "blacklist",
            run.table(STRICT_BLACKLIST),
            partial(strict_blacklist, *job_args),
        ),
        _Stage("training_set", train_table, write_train_test_split),
        _Stage("test_scores", model_spec.test_scores(run), train_and_test),
        _Stage("metrics", model_spec.metrics(run), publish_metrics),
    ]
