"""Test the persisted outputs and rerun behavior of batch jobs."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from callsieve.functions.calls import Cell
from callsieve.operators.rules import BroadRule, StrictRule
from callsieve.plans import (
    blacklists,
    evaluation,
    evaluation_sql,
    listings,
    listings_sql,
    profiles,
    review,
    review_sql,
    traffic,
    traffic_sql,
    uploads,
    uploads_sql,
)
from callsieve.plans.run import Run
from callsieve.sources.files import MissingTableError
from callsieve.sources.formats import JSON
from callsieve.sources.stored import AppendTable
from tests.builders import (
    as_line,
    at,
    make_simbox_calls,
    index_by_key,
    call,
    make_input_df,
    make_upload_rows,
    write_tables,
)
from tests.comparison import assert_matches_sql

MISSING_INPUT_PATH = "/no/such/folder"


@pytest.fixture
def run(spark, awkward_dir, workspace):
    return Run(spark, awkward_dir, workspace)


def report(run, name):
    return run.table(f"reports/{name}", JSON).read()


def test_blacklist_has_single_timestamp_and_is_overwritten_on_rerun(
    spark, awkward_dir, workspace
):
    first_df = blacklists.broad_blacklist(spark, awkward_dir, workspace)
    timestamps = {row.detected_at for row in first_df.collect()}
    assert len(timestamps) == 1 and None not in timestamps

    narrow_rule = BroadRule(min_calls=100)
    second_df = blacklists.broad_blacklist(
        spark,
        MISSING_INPUT_PATH,
        workspace.reused(),
        rule=narrow_rule,
        as_of="2025-04-02 06:00:00",
    )
    assert [(row.msisdn, row.detected_at) for row in second_df.collect()] == [
        ("busy", datetime(2025, 4, 2, 6))
    ]


def test_strict_rule_can_be_retuned_without_rereading_calls(
    spark, awkward_dir, workspace
):
    assert set(
        index_by_key(blacklists.strict_blacklist(spark, awkward_dir, workspace))
    ) == {"", "box"}
    lenient_df = blacklists.strict_blacklist(
        spark,
        MISSING_INPUT_PATH,
        workspace.reused(),
        rule=StrictRule(diversity_floor=0),
    )
    assert set(index_by_key(lenient_df)) == {"", "box", "lives there"}
    with pytest.raises(MissingTableError, match="7-7"):
        blacklists.strict_blacklist(
            spark, MISSING_INPUT_PATH, workspace.reused(), cell=Cell("7", "7")
        )


def test_listings_read_from_stored_tables(spark, awkward_dir, workspace):
    with pytest.raises(MissingTableError, match="profiles"):
        profiles.clean_feature_matrix(spark, awkward_dir, workspace.reused())
    blacklists.broad_blacklist(spark, awkward_dir, workspace)
    profiles.basic_features(spark, awkward_dir, workspace)
    for job, sql in [
        (listings.rank_blacklist, listings_sql.RANK_BLACKLIST),
        (listings.severity_bands, listings_sql.SEVERITY_BANDS),
    ]:
        assert_matches_sql(
            job(spark, MISSING_INPUT_PATH, workspace.reused()), awkward_dir, sql
        )
    matched_df = profiles.lookup_subscribers(
        spark, MISSING_INPUT_PATH, workspace.reused(), numbers=["nobody", " box\n", ""]
    )
    assert [row[:3] for row in matched_df.collect()] == [(2, "box", 51)]


@pytest.mark.parametrize(
    ("job", "per_list", "sql"),
    [
        (listings.rank_blacklist, "sort_order", listings_sql.RANK_BLACKLIST),
        (listings.rank_train_suspects, "run_name", listings_sql.RANK_TRAIN_SUSPECTS),
        (listings.rank_test_suspects, "run_name", listings_sql.RANK_TEST_SUSPECTS),
    ],
    ids=["blacklist", "train", "test"],
)
def test_search_filter_is_applied_before_pagination(
    spark, sample_dir, job, per_list, sql
):
    page_df = job(spark, sample_dir, search="2%7", page=2).select(
        per_list, "msisdn", "rank"
    )
    expected_sql = f"""
        SELECT {per_list}, msisdn, row_number() OVER (PARTITION BY {per_list} ORDER BY place) AS rank
        FROM (SELECT * RENAME (rank AS place) FROM ({sql})) WHERE msisdn LIKE '%2%7%' QUALIFY rank BETWEEN 21 AND 40
    """
    assert not page_df.isEmpty()
    assert_matches_sql(page_df, sample_dir, expected_sql)


@pytest.mark.parametrize(("tables", "size"), [("sample_dir", 100), ("empty_dir", 0)])
def test_preview_returns_up_to_100_unmodified_records(spark, request, tables, size):
    data_dir = request.getfixturevalue(tables)
    preview_df = traffic.preview_calls(spark, data_dir)
    calls_df = spark.read.parquet(f"{data_dir}/cdr.parquet")
    assert (preview_df.count(), preview_df.dtypes) == (size, calls_df.dtypes)
    assert preview_df.exceptAll(calls_df).isEmpty()


def test_volume_blacklist_sorts_by_calls_descending_and_writes_traffic_report(
    spark, awkward_dir, workspace, run
):
    volumes = [
        row.calls
        for row in blacklists.volume_blacklist(spark, awkward_dir, workspace).collect()
    ]
    assert volumes == sorted(volumes, reverse=True)
    assert_matches_sql(
        report(run, "volume_blacklist/traffic"),
        awkward_dir,
        traffic_sql.TRAFFIC_SUMMARY,
    )


def test_dashboard_writes_chart_data_without_full_msisdns(
    spark, awkward_dir, workspace, run
):
    traffic.dashboard_kpis(spark, awkward_dir, workspace)
    assert_matches_sql(
        report(run, "dashboard/call_volumes"),
        awkward_dir,
        traffic_sql.CALL_VOLUME_DISTRIBUTION,
    )
    top_ten_sql = f"SELECT * EXCLUDE (msisdn) FROM ({listings_sql.REVIEW_SUGGESTIONS}) WHERE rank <= 10"
    assert_matches_sql(report(run, "dashboard/top_suspects"), awkward_dir, top_ten_sql)


def test_review_jobs_are_idempotent_and_report_rejected_rows(
    spark, awkward_dir, workspace, run
):
    for _ in range(2):
        verdicts_df = review.upsert_verdicts(spark, awkward_dir, workspace)
        cases_df = review.apply_case_changes(spark, awkward_dir, workspace)
    assert_matches_sql(verdicts_df, awkward_dir, review_sql.UPSERT_VERDICTS)
    assert_matches_sql(cases_df, awkward_dir, review_sql.APPLY_CASE_CHANGES)
    reasons = dict(
        report(run, "verdicts/rejected").select("request_id", "reason").collect()
    )
    assert reasons == {5: "unknown_status", 8: "missing_status"}
    assert set(index_by_key(report(run, "cases/rejected"), "case_id")) == {11, 12}

    false_positives_df = review.list_cases(
        spark, MISSING_INPUT_PATH, workspace, kind="false_positive"
    )
    assert dict(false_positives_df.select("case_id", "kind_rank").collect()) == {
        10: 1,
        4: 2,
        1: 3,
    }


def test_evaluation_writes_chart_data(spark, awkward_dir, workspace, run):
    evaluation.evaluate_scored_runs(spark, awkward_dir, workspace)
    chart_queries = {
        "confusion_matrix": f"SELECT run_name, tn, fp, fn, tp FROM ({evaluation_sql.CONFUSION_MATRIX})",
        "roc_curve": evaluation_sql.ROC_CURVE,
        "precision_recall_curve": evaluation_sql.PRECISION_RECALL_CURVE,
        "score_histogram": evaluation_sql.SCORE_HISTOGRAM,
    }
    for name, sql in chart_queries.items():
        assert_matches_sql(run.table(f"evaluation/{name}").read(), awkward_dir, sql)


def test_metrics_summary_requires_only_stored_metrics(spark, awkward_dir, workspace):
    with pytest.raises(MissingTableError, match="metrics"):
        evaluation.metrics_summary(spark, awkward_dir, workspace.reused())
    evaluation.metrics_record(spark, awkward_dir, workspace)
    summary_df = evaluation.metrics_summary(
        spark, MISSING_INPUT_PATH, workspace.reused()
    )
    assert_matches_sql(summary_df, awkward_dir, evaluation_sql.METRICS_SUMMARY)


def test_interrupted_ingestion_resumes_without_duplicates(
    spark, awkward_dir, workspace, run, monkeypatch
):
    original_append = AppendTable.append

    def fail_on_quarantine(table, *args, **kwargs):
        if table.path.endswith("quarantine"):
            raise InterruptedError
        original_append(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "append", fail_on_quarantine)
        uploads.ingest_call_uploads(spark, awkward_dir, workspace)
    for _ in range(2):
        ingested_df = uploads.ingest_call_uploads(spark, awkward_dir, workspace)

    assert_matches_sql(ingested_df, awkward_dir, uploads_sql.INGEST_CALL_UPLOADS)
    rejected_sql = f"SELECT * EXCLUDE (file_rejects, file_lines) FROM ({uploads_sql.UPLOAD_QUARANTINE})"
    assert_matches_sql(run.call_store().quarantine.read(), awkward_dir, rejected_sql)
    assert list(Path(run.call_store().records.path).glob("*/call_date=2025-03-09"))


def test_load_reads_only_versions_with_overlapping_id_ranges(spark, run, monkeypatch):
    store = run.call_store()
    original_read_versions = AppendTable.read_versions
    scanned_versions = set()

    def spy_read_versions(table, versions):
        scanned_versions.update(version.number for version in versions)
        return original_read_versions(table, versions)

    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "read_versions", spy_read_versions)
        for first_id in (10, 30, 20, 40, 31):
            store.load(
                make_input_df(
                    spark,
                    "cdr_uploads",
                    make_upload_rows([as_line(call("a"))] * 2, first_id=first_id),
                )
            )
    assert scanned_versions == {1}
    assert sorted(index_by_key(store.records.read(), "line_id")) == [
        12,
        13,
        22,
        23,
        32,
        33,
        34,
        42,
        43,
    ]


def test_incremental_refresh_processes_only_new_loads(spark, tmp_path, workspace):
    data_dir = write_tables(
        tmp_path,
        cdr=[*make_simbox_calls("a", 3), call("b"), call("c")],
        cdr_uploads=make_upload_rows(
            [as_line(call("a", peer="callee 0")), as_line(call("new"))]
        ),
    )

    def refresh(target_workspace):
        rows = uploads.refresh_features_with_uploads(
            spark, data_dir, target_workspace
        ).collect()
        return {
            row.msisdn: (row.out_calls, row.out_peers, row.active_days, row.outcome)
            for row in rows
        }

    profiles.basic_features(spark, data_dir, workspace)
    first_result = refresh(workspace)
    unchanged = (1, 1, 1, "kept")
    assert first_result == {
        "a": (4, 3, 1, "updated"),
        "b": unchanged,
        "c": unchanged,
        "new": (1, 1, 1, "inserted"),
    }
    assert refresh(workspace.reused()) == refresh(workspace) == first_result
    uploads.ingest_call_uploads(spark, data_dir, workspace)
    assert refresh(workspace.reused()) == first_result

    write_tables(
        data_dir,
        cdr_uploads=make_upload_rows(
            [as_line(call("b", call_time=at(days=-30)))], "b.csv", first_id=10
        ),
    )
    uploads.ingest_call_uploads(spark, data_dir, workspace)
    second_result = refresh(workspace.reused())
    assert second_result == {**first_result, "b": (2, 1, 2, "updated")}
    basic_profiles_df = Run(spark, data_dir, workspace).stored_basic_profiles()
    assert dict(basic_profiles_df.select("msisdn", "calls").collect()) == {
        "a": 4,
        "b": 2,
        "c": 1,
        "new": 1,
    }
