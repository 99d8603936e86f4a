"""Streaming jobs that process lines from uploaded call record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from callsieve.functions.arithmetic import total
from callsieve.models.classifier import Learner
from callsieve.operators.cohort import Cohort
from callsieve.operators.labels import label_by_rule
from callsieve.operators.listings import CRITICAL_SCORE
from callsieve.operators.profiles import PartialProfiles
from callsieve.operators.uploads import parse_valid_records
from callsieve.plans.run import Run, Workspace
from callsieve.plans.training import RULE_MODEL
from callsieve.streaming.runner import Pace, Stream


def stream_ingest_uploads(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream uploaded lines into the call store, then aggregate the stored records by file and date."""
    run = Run(spark, data_dir, workspace)
    stream = Stream(run, "ingest", pace)
    store = run.call_store()
    stream.consume(
        stream.source("cdr_uploads"), lambda batch_df, _: store.load(batch_df)
    )
    return (
        store.records.read()
        .groupBy("file_name", "call_date")
        .agg(
            count("*").alias("records"),
            total("duration_seconds").alias("total_duration"),
            F.min("call_time").alias("first_call"),
            F.max("call_time").alias("last_call"),
        )
    )


def stream_score_alerts(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    pace: Pace = Pace(),
    learner: Learner = RULE_MODEL.learner,
    critical_score: float = CRITICAL_SCORE,
) -> DataFrame:
    """Rescore subscribers affected by uploaded records using the saved model, and raise alerts.

    On first start, the stream snapshots the model and stores the call history as partial aggregates grouped by
    phone number. Retraining does not affect the snapshot. Each micro-batch updates the upload aggregates and
    merges them with the history for affected subscribers only; no others are shuffled or held in state.
    """
    run = Run(spark, data_dir, workspace)
    aggregator = PartialProfiles()
    stream = Stream(run, "score_alerts", pace)
    scores_table = stream.table("scores")
    upload_agg_table = stream.table("delivered", aggregator.key)
    model = stream.frozen_model(lambda: RULE_MODEL.saved_model(run, learner))
    history_df = stream.frozen_table(
        "history",
        lambda: aggregator.of(run.calls()).sortWithinPartitions(aggregator.key),
    )

    def rescore_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_cohort = Cohort(batch_df)
        agg_df = aggregator.of(batch_df)

        def filter_affected(df: DataFrame) -> DataFrame:
            return (
                affected_cohort.mark(df, "touched", spread_by=aggregator.key[-1])
                .filter("touched")
                .drop("touched")
            )

        if upload_agg_table.exists(before=batch_id):
            agg_df = aggregator.added(
                agg_df, upload_agg_table.read(before=batch_id, keys_of=agg_df)
            )
        upload_agg_table.merge(batch_id, agg_df)
        profiles_df = aggregator.profiles(
            aggregator.added(
                filter_affected(history_df),
                filter_affected(upload_agg_table.read(before=batch_id + 1)),
            )
        )
        is_alert = (col("score") >= critical_score).alias("alert")
        scores_table.merge(
            batch_id,
            label_by_rule(model.score(profiles_df)).select(
                "msisdn", "out_calls", "label", "score", is_alert
            ),
        )

    stream.consume(parse_valid_records(stream.source("cdr_uploads")), rescore_batch)
    return scores_table.read()
