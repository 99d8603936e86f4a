from __future__ import annotations

import math
from collections import Counter

import pytest

from callsieve.operators.sampling import (
    HoldoutConfig,
    random_split,
    sample_by_class,
    assign_stratified_folds,
    stratified_split,
)
from callsieve.plans import datasets, datasets_sql, profiles_sql
from callsieve.plans.run import Run
from callsieve.sources.files import MissingTableError
from callsieve.sources.formats import JSON, FileFormat
from tests.builders import index_by_key
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def labelled(spark):
    """Return 1,001 subscribers, including 53 labelled as fraud and one with a null MSISDN."""
    return spark.range(1001).selectExpr(
        "string(nullif(id, 500)) AS msisdn", "int(id < 53) AS label"
    )


def test_training_quotas_at_national_scale():
    population = 4_282_822
    assert HoldoutConfig().training_size(population) == 2_997_975
    assert HoldoutConfig().training_quotas(population - 70_897, 70_897) == (
        2_997_975 - 49_628,
        49_628,
    )
    assert HoldoutConfig().training_quotas(population - 152, 152) == (
        2_997_975 - 106,
        106,
    )


def test_training_quotas_are_exact_for_small_datasets():
    for normal_count in range(40):
        for fraud_count in range(40):
            total = normal_count + fraud_count
            quotas = HoldoutConfig().training_quotas(normal_count, fraud_count)
            assert total - sum(quotas) == (3 * total + 9) // 10
            for quota, class_size in zip(quotas, (normal_count, fraud_count)):
                assert abs(quota * total - class_size * sum(quotas)) <= total / 2


def test_rejects_out_of_range_test_share():
    with pytest.raises(ValueError, match="between 0 and 1"):
        HoldoutConfig(test_share=30)


@pytest.mark.parametrize("split", [random_split, stratified_split])
def test_split_depends_on_seed_but_not_partitioning(cluster_like, labelled, split):
    baseline = index_by_key(split(labelled))
    assert Counter(row.split for row in baseline.values()) == {
        "train": 700,
        "test": 301,
    }
    assert (
        index_by_key(split(labelled.orderBy("msisdn", ascending=False).repartition(3)))
        == baseline
    )
    assert index_by_key(split(labelled, HoldoutConfig(seed=1))) != baseline


def test_stratified_split_preserves_class_proportions(cluster_like, labelled):
    counts = Counter(
        (row.split, row.label) for row in stratified_split(labelled).collect()
    )
    assert counts == {
        ("train", 0): 663,
        ("train", 1): 37,
        ("test", 0): 285,
        ("test", 1): 16,
    }


def test_folds_have_balanced_sizes_and_fraud_counts(cluster_like, labelled):
    rows = index_by_key(assign_stratified_folds(labelled)).values()
    assert sorted(Counter(row.fold for row in rows).values()) == [
        200,
        200,
        200,
        200,
        201,
    ]
    assert sorted(Counter(row.fold for row in rows if row.label).values()) == [
        10,
        10,
        11,
        11,
        11,
    ]


def test_sample_returns_requested_count_capped_at_class_size(cluster_like, labelled):
    sample = index_by_key(sample_by_class(labelled, "label", {0: 100, 1: 60}))
    assert Counter(row.label for row in sample.values()) == {0: 100, 1: 53}
    assert (
        index_by_key(sample_by_class(labelled.repartition(5), "label", {0: 100, 1: 60}))
        == sample
    )


def test_split_job_assigns_balanced_class_weights(spark, sample_dir):
    rows = index_by_key(datasets.stratified_split(spark, sample_dir)).values()
    assert {row.weight for row in rows if row.split == "test"} == {None}
    normal, fraud = (
        [row.weight for row in rows if (row.split, row.label) == ("train", label)]
        for label in (0, 1)
    )
    assert set(normal) == {1}
    assert set(fraud) == {len(normal) / len(fraud)}


def test_sample_job_keeps_all_rows_of_small_classes(spark, awkward_dir):
    expected_sql = f"""
        SELECT msisdn, {profiles_sql.BROAD_RULE}::INT AS suspect, out_calls, in_calls,
            coalesce(out_diversity, 0) AS out_diversity, locations
        FROM ({profiles_sql.SUBSCRIBER_FEATURES})
    """
    assert_matches_sql(
        datasets.sample_by_class(spark, awkward_dir), awkward_dir, expected_sql
    )


def test_exported_profiles_round_trip_and_labelling_preserves_splits(
    spark, awkward_dir, workspace
):
    exported_df = datasets.export_train_test_files(spark, awkward_dir, workspace)
    expected_sql = f"SELECT * REPLACE (coalesce(avg_duration, 0) AS avg_duration) FROM ({profiles_sql.BASIC_FEATURES})"
    assert_matches_sql(exported_df.drop("split"), awkward_dir, expected_sql)
    assert exported_df.filter("split = 'test'").count() == math.ceil(
        exported_df.count() * 3 / 10
    )

    labelled_df = datasets.label_feature_files(spark, awkward_dir, workspace.reused())
    assert_matches_sql(labelled_df.drop("split"), awkward_dir, datasets_sql.VOTES)
    assert_same_rows(
        labelled_df.select("msisdn", "split").collect(),
        exported_df.select("msisdn", "split").collect(),
    )

    run = Run(spark, awkward_dir, workspace)
    assert run.table("reports/feature_files/statistics", JSON).read().count() == 12
    assert run.table("reports/feature_files/class_balance", JSON).read().count() == 4


def test_interrupted_export_does_not_mix_old_and_new_splits(
    spark, awkward_dir, workspace, monkeypatch
):
    expected = index_by_key(
        datasets.export_train_test_files(spark, awkward_dir, workspace)
    )
    real_write = FileFormat.write

    def write_train_split_then_fail(file_format, df, *args):
        real_write(
            file_format,
            df.filter("split = 'train'") if "split" in df.columns else df,
            *args,
        )
        raise InterruptedError

    monkeypatch.setattr(FileFormat, "write", write_train_split_then_fail)
    with pytest.raises(InterruptedError):
        datasets.export_train_test_files(
            spark, awkward_dir, workspace.reused(), holdout=HoldoutConfig(seed=7)
        )
    assert (
        index_by_key(
            datasets.read_splits(
                Run(spark, awkward_dir, workspace), datasets.FEATURE_FILES
            )
        )
        == expected
    )


def test_export_requires_stored_profiles(spark, awkward_dir, workspace):
    with pytest.raises(MissingTableError, match="basic_profiles"):
        datasets.export_train_test_files(spark, awkward_dir, workspace.reused())
