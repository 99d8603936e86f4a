"""Tests for JDBC reads and writes against an embedded database."""

from __future__ import annotations

import pytest

from callsieve.plans import profiles, profiles_sql
from callsieve.sources.database import Database
from callsieve.sources.tables import read_table, create_small_df
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def database(spark):
    return Database.in_process(spark)


@pytest.fixture
def listing(spark):
    return lambda *rows: create_small_df(spark, rows, "msisdn STRING, calls BIGINT")


def test_failed_replace_rolls_back_all_tables(database, listing):
    database.replace("suspects", listing(("old", 1)))
    database.execute('ALTER TABLE suspects ADD CHECK ("calls" > 0)')
    database.replace("others", listing(("old", 1)))
    with pytest.raises(Exception, match="check constraint"):
        database.replace_all(
            {
                "others": listing(("new", 2)),
                "suspects": listing(("new", 2), ("refused", -1)),
            }
        )
    for table in ("others", "suspects"):
        assert_same_rows(database.read(table).collect(), [("old", 1)])


def test_rows_staged_twice_by_task_retry_are_published_once(
    database, listing, monkeypatch
):
    original_append = Database._append
    pending_duplicates = [listing(("a", 1))]

    def append_with_duplicate(self, table, df, connections):
        original_append(self, table, df, connections)
        if pending_duplicates and not df.isEmpty():
            original_append(self, table, pending_duplicates.pop(), connections)

    monkeypatch.setattr(Database, "_append", append_with_duplicate)
    database.replace("suspects", listing(("a", 1), ("b", 2)))
    assert not pending_duplicates
    assert_same_rows(database.read("suspects").collect(), [("a", 1), ("b", 2)])


def test_jobs_read_cdrs_from_database_in_parallel(spark, sample_dir, database):
    database.replace("cdr", read_table(spark, sample_dir, "cdr"))
    assert read_table(spark, database.url, "cdr").rdd.getNumPartitions() > 1
    assert_matches_sql(
        profiles.subscriber_features(spark, database.url),
        sample_dir,
        profiles_sql.SUBSCRIBER_FEATURES,
    )


def test_read_partition_count_matches_configured_connections(
    spark, sample_dir, database
):
    database.replace("verdicts", read_table(spark, sample_dir, "verdicts"))
    session = spark.newSession()
    session.conf.set("spark.callsieve.jdbc.connections", "3")
    verdicts_df = read_table(session, database.url, "verdicts")
    assert verdicts_df.rdd.getNumPartitions() == 3
    assert_matches_sql(verdicts_df, sample_dir, "FROM verdicts")


def test_rejects_unsafe_table_name(database, listing):
    with pytest.raises(ValueError, match="plain table"):
        database.replace("suspects; DROP TABLE users", listing())
