"""Test that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from callsieve.models.classifier import BoostedTrees, Classifier
from callsieve.operators.profiles import build_profiles
from callsieve.plans import uploads_sql
from callsieve.plans.profiles_sql import BROAD_RULE
from callsieve.plans.run import Run
from callsieve.plans.training import train_on_rule_labels
from callsieve.plans.uploads import refresh_features_with_uploads
from callsieve.sources.versions import VersionedFolder
from callsieve.streaming import calls, calls_sql
from callsieve.streaming.review import stream_verdict_upserts
from callsieve.streaming.review_sql import STREAM_VERDICT_UPSERTS
from callsieve.streaming.runner import Pace, Stream
from callsieve.streaming.uploads import stream_ingest_uploads, stream_score_alerts
from callsieve.streaming.uploads_sql import STREAM_INGEST_UPLOADS
from tests.awkward import make_edge_case_tables
from tests.builders import (
    WATCHED_CELL_FIELDS,
    as_line,
    at,
    make_simbox_calls,
    index_by_key,
    call,
    make_verdict_request,
    make_upload_rows,
    verdict,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

STREAMING_JOBS = [
    (calls.stream_subscriber_features, "cdr", calls_sql.STREAM_SUBSCRIBER_FEATURES),
    (calls.stream_daily_rule_alerts, "cdr", calls_sql.STREAM_DAILY_RULE_ALERTS),
    (calls.stream_strict_blacklist, "cdr", calls_sql.STREAM_STRICT_BLACKLIST),
    (calls.stream_volume_alerts, "cdr", calls_sql.STREAM_VOLUME_ALERTS),
    (stream_ingest_uploads, "cdr_uploads", STREAM_INGEST_UPLOADS),
    (stream_verdict_upserts, "verdict_requests", STREAM_VERDICT_UPSERTS),
]


@pytest.fixture
def deliver_roughly(spark, tmp_path, workspace, monkeypatch):
    """Return a helper that runs a job on one table's edge-case rows, split randomly across three files.

    The second file's micro-batch crashes right after a table commit, so it is replayed on restart.
    """
    original_commit = VersionedFolder.commit

    def commit_then_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError("power cut")

    def run_with_crash(job, table, **options):
        tables = make_edge_case_tables()
        rows = tables.pop(table)
        random.Random(2).shuffle(rows)
        data_dir = write_tables(tmp_path, **tables, **{table: rows[0::3]})
        job(spark, data_dir, workspace, pace=ONE_FILE_PER_BATCH, **options)

        write_tables(data_dir, **{table: rows[1::3]})
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(VersionedFolder, "commit", commit_then_crash)
            job(spark, data_dir, workspace.reused(), pace=ONE_FILE_PER_BATCH, **options)

        write_tables(data_dir, **{table: rows[2::3]})
        return job(
            spark, data_dir, workspace.reused(), pace=ONE_FILE_PER_BATCH, **options
        )

    return run_with_crash


@pytest.fixture
def after(spark, tmp_path, workspace):
    """Return a helper that appends input rows, runs a job and indexes its output by MSISDN."""
    return lambda job, **tables: index_by_key(
        job(spark, write_tables(tmp_path, **tables), workspace)
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    STREAMING_JOBS,
    ids=[job.__name__ for job, *_ in STREAMING_JOBS],
)
def test_stream_matches_sql_after_out_of_order_input_and_crash(
    deliver_roughly, awkward_dir, job, table, sql
):
    assert_matches_sql(deliver_roughly(job, table), awkward_dir, sql)


def test_streamed_scores_equal_batch_scores(
    spark, deliver_roughly, awkward_dir, workspace
):
    streamed_rows = deliver_roughly(
        stream_score_alerts, "cdr_uploads", learner=BoostedTrees(trees=5)
    ).collect()
    model = Run(spark, awkward_dir, workspace).load_model("rule_model", Classifier)
    batch_scores_df = model.score(
        refresh_features_with_uploads(spark, awkward_dir).filter("outcome <> 'kept'")
    )
    assert_same_rows(
        [(row.msisdn, row.out_calls, row.score, row.alert) for row in streamed_rows],
        [
            (row.msisdn, row.out_calls, row.score, row.score >= 0.9)
            for row in batch_scores_df.collect()
        ],
    )
    assert {row.alert for row in streamed_rows} == {True, False}


def test_streamed_labels_match_rule_and_scores_separate_classes(
    spark, large_sample_dir
):
    streamed_df = stream_score_alerts(
        spark, large_sample_dir, learner=BoostedTrees(trees=5)
    )
    refreshed_sql = uploads_sql.REFRESH_FEATURES_WITH_UPLOADS
    labels_sql = f"SELECT msisdn, out_calls, {BROAD_RULE}::INT AS label FROM ({refreshed_sql}) WHERE outcome <> 'kept'"
    assert_matches_sql(streamed_df.drop("score", "alert"), large_sample_dir, labels_sql)
    mean_scores = dict(streamed_df.groupBy("label").avg("score").collect())
    assert mean_scores[0] < 0.5 < mean_scores[1]


def test_retraining_between_restarts_does_not_change_stream_model(
    spark, tmp_path, workspace
):
    def make_simbox_upload(msisdn, first_id):
        return make_upload_rows(
            list(map(as_line, make_simbox_calls(msisdn))), f"{msisdn}.csv", first_id
        )

    data_dir = write_tables(
        tmp_path,
        cdr=[*make_simbox_calls("box"), call("person")],
        cdr_uploads=make_simbox_upload("early", 0),
    )
    stream_score_alerts(spark, data_dir, workspace, learner=BoostedTrees(trees=2))
    train_on_rule_labels(
        spark, data_dir, workspace.reused(), learner=BoostedTrees(trees=8)
    )
    scores = index_by_key(
        stream_score_alerts(
            spark,
            write_tables(data_dir, cdr_uploads=make_simbox_upload("late", 100)),
            workspace,
        )
    )
    assert scores["early"][1:] == scores["late"][1:]


def test_strict_blacklist_can_relist_subscriber_until_another_cell_is_used(after):
    job = calls.stream_strict_blacklist
    assert (
        after(job, cdr=make_simbox_calls("a", 3, **WATCHED_CELL_FIELDS))["a"].out_calls
        == 3
    )
    assert after(job, cdr=[call("a", peer="callee 0", **WATCHED_CELL_FIELDS)] * 4) == {}
    assert (
        after(job, cdr=make_simbox_calls("a", 5, first=3, **WATCHED_CELL_FIELDS))[
            "a"
        ].out_calls
        == 12
    )
    assert after(job, cdr=[call("a", peer="from afar")]) == {}
    assert (
        after(job, cdr=make_simbox_calls("a", 50, first=8, **WATCHED_CELL_FIELDS)) == {}
    )


def test_late_record_retracts_daily_alert(after):
    job = calls.stream_daily_rule_alerts
    assert after(
        job, cdr=[*make_simbox_calls("a", 7), call("b", call_time=at(days=300))]
    )["a"].burst
    assert after(job, cdr=[call("a", peer="callee 0")]) == {}


def test_daily_alerts_use_no_state_store_and_push_down_date_filter(
    after, workspace, monkeypatch, capsys
):
    job = calls.stream_daily_rule_alerts
    original_materialize = calls.materialize
    monkeypatch.setattr(
        calls,
        "materialize",
        lambda df: df.explain("formatted") or original_materialize(df),
    )
    assert (
        after(job, cdr=[*make_simbox_calls("a", 4), call("a", call_time=at(days=1))])
        == {}
    )
    assert not list(Path(workspace.folder).glob("streams/*/checkpoint/state"))
    assert after(job, cdr=make_simbox_calls("a", 3, first=4))["a"].out_calls == 7
    assert re.search(r"PushedFilters: .*call_date,2025-03-03", capsys.readouterr().out)


def test_build_profiles_supports_stateful_streaming(spark, awkward_dir, workspace):
    stream = Stream(Run(spark, awkward_dir, workspace), "stateful")
    profiles_table = stream.table("profiles")
    stream.consume(
        build_profiles(stream.source("cdr")),
        lambda updates_df, batch_id: profiles_table.merge(batch_id, updates_df),
    )
    assert_matches_sql(
        profiles_table.read(), awkward_dir, calls_sql.STREAM_SUBSCRIBER_FEATURES
    )


def test_volume_notice_is_logged_once_when_threshold_is_exceeded(
    spark, after, tmp_path, workspace
):
    job = calls.stream_volume_alerts
    assert after(job, cdr=make_simbox_calls("a", 50)) == {}
    assert after(job, cdr=make_simbox_calls("a", 2, first=50))["a"][1:] == (
        52,
        at(minutes=50),
        1,
    )
    assert after(job, cdr=[call("a", call_time=at(days=-1))])["a"][1:] == (
        53,
        at(minutes=49),
        1,
    )
    notices_table = Stream(
        Run(spark, tmp_path, workspace), "volume_alerts/above_50"
    ).log("notices")
    assert_same_rows(notices_table.read().collect(), [("a", 52, at(minutes=50))])


def test_older_verdict_request_does_not_overwrite_newer(
    spark, after, tmp_path, workspace
):
    existing_verdicts = [verdict("a", "confirmed", verified_at=at(days=99))]
    newer = make_verdict_request(1, "a", "false_positive", requested_at=at(days=2))
    older = make_verdict_request(2, "a", requested_at=at(days=1))
    first_result = after(
        stream_verdict_upserts, verdicts=existing_verdicts, verdict_requests=[newer]
    )
    assert first_result["a"].status == "false_positive"
    assert (
        after(
            stream_verdict_upserts,
            verdict_requests=[older, make_verdict_request(3, "a", "unsure")],
        )
        == first_result
    )
    rejected_table = Stream(Run(spark, tmp_path, workspace), "verdicts").log("rejected")
    assert set(index_by_key(rejected_table.read(), "request_id")) == {3}


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, workspace):
    data_dir = write_tables(tmp_path, cdr=[call("a")])
    profiles_table = Stream(Run(spark, data_dir, workspace), "profiles").table(
        "profiles"
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            calls.stream_subscriber_features,
            spark,
            data_dir,
            workspace,
            pace=Pace("1 second"),
        )
        while not (profiles_table.exists() or future.done()):
            time.sleep(0.2)
        write_tables(data_dir, cdr=[call("a", peer="another")])
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert index_by_key(future.result())["a"].out_peers == 2


def test_stream_quarantines_rejected_rows_and_restores_session_state(
    spark, awkward_dir, workspace
):
    original_conf = dict(spark.conf.getAll)
    stream_ingest_uploads(spark, awkward_dir, workspace)
    rejected_sql = f"SELECT * EXCLUDE (file_rejects, file_lines) FROM ({uploads_sql.UPLOAD_QUARANTINE})"
    assert_matches_sql(
        Run(spark, awkward_dir, workspace).call_store().quarantine.read(),
        awkward_dir,
        rejected_sql,
    )
    assert (spark.conf.getAll, spark.streams.active) == (original_conf, [])
