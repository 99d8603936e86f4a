from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from callsieve.sources.files import MissingTableError
from callsieve.sources.formats import CSV, JSON, PARQUET
from callsieve.sources.stored import AppendTable, KeyedTable, SnapshotTable
from callsieve.sources.tables import read_table, create_small_df
from callsieve.sources.versions import find_superseded_folders
from tests.awkward import EDGE_CASE_NUMBERS, DST_GAP_TIMESTAMP
from tests.builders import at, call, make_input_df, write_tables
from tests.comparison import assert_same_rows


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "odd [name] {here}")


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, "key STRING, value INT")


@pytest.mark.parametrize(
    "file_format", [PARQUET, CSV, JSON], ids=lambda file_format: file_format.name
)
def test_round_trip_preserves_values(spark, path, file_format):
    texts = [
        *EDGE_CASE_NUMBERS,
        '""',
        "null",
        "#1",
        "back\\",
        "\ttab\t",
        "\r",
        "x" * 30_000,
    ]
    rows = [
        (text, index / 7, at(microseconds=index)) for index, text in enumerate(texts)
    ] + [("a", None, DST_GAP_TIMESTAMP)]
    table = SnapshotTable(spark, path, file_format)
    table.replace(
        create_small_df(spark, rows, "text STRING, number DOUBLE, time TIMESTAMP_NTZ")
    )
    assert set(map(tuple, table.read().collect())) == set(rows)


def test_replace_overwrites_rows_and_keeps_old_snapshot_readable(spark, path, pairs):
    table = SnapshotTable(spark, path)
    old_df = table.replace(pairs(("a", 1)))
    table.replace(old_df.withColumn("value", lit(2)))
    assert_same_rows(table.read().collect(), [("a", 2)])
    assert_same_rows(old_df.collect(), [("a", 1)])


def test_failed_write_preserves_previous_snapshot(spark, path, pairs):
    table = SnapshotTable(spark, path)
    table.replace(pairs(("a", 1)))

    def write_then_fail(folder):
        PARQUET.write(pairs(("half", 0)), folder)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.commit(write_then_fail)
    assert_same_rows(table.read().collect(), [("a", 1)])
    assert_same_rows(table.replace(pairs(("b", 2))).collect(), table.read().collect())


def test_sorted_table_has_one_key_range_per_file(spark, cluster_like, path):
    table = SnapshotTable(spark, path)
    table.replace(
        spark.range(4000).selectExpr("string(hash(id)) AS msisdn"), sort_by="msisdn"
    )
    files = sorted(Path(table.latest().folder).glob("part-*.parquet"))
    keys = [
        key
        for file in files
        for key in pq.ParquetFile(file).read()["msisdn"].to_pylist()
    ]
    assert len(files) > 1
    assert keys == sorted(keys)


def test_malformed_json_raises_on_read(spark, path, pairs):
    table = SnapshotTable(spark, path, JSON)
    table.replace(pairs(("a", 1)))
    # Synthetic test data: the JSON is deliberately malformed.
    Path(table.latest().folder, "part-broken.json").write_text('{"key": "b", "val')
    with pytest.raises(Exception, match="part-broken.json"):
        table.read().collect()


@pytest.mark.parametrize("kind", [SnapshotTable, AppendTable])
def test_missing_table_error_includes_table_name(spark, tmp_path, kind):
    with pytest.raises(MissingTableError, match="profiles"):
        kind(spark, str(tmp_path / "profiles")).read()


def test_append_is_idempotent_per_batch_id(spark, path, pairs):
    table = AppendTable(spark, path)
    for batch_id, row in [(1, ("a", 1)), (2, ("b", 2)), (2, ("b", 2))]:
        table.append(pairs(row), batch_id)
    assert_same_rows(table.read().collect(), [("a", 1), ("b", 2)])
    assert_same_rows(table.read(after=1).collect(), [("b", 2)])


@pytest.mark.parametrize("compact_every", [2, 16])
def test_keyed_table_handles_upserts_deletes_and_replays(
    spark, path, pairs, compact_every
):
    table, expected = KeyedTable(spark, path, ["key"], compact_every), {}
    batches = {
        1: ({"a": 1, None: 1, "b": 1}, []),
        2: ({"a": 2}, ["b"]),
        3: ({"c": 3}, [None, "unknown"]),
        4: ({"b": 4}, []),
    }
    for batch_id in (1, 2, 3, 3, 4):
        upserts, deletes = batches[batch_id]
        table.merge(
            batch_id, pairs(*upserts.items()), pairs(*[(key, 0) for key in deletes])
        )
        expected = {
            key: value
            for key, value in {**expected, **upserts}.items()
            if key not in deletes
        }
        assert_same_rows(table.read().collect(), expected.items())
        assert_same_rows(table.written_in(batch_id).collect(), upserts.items())
    assert_same_rows(table.read(before=3).collect(), [("a", 2), (None, 1)])


def test_read_table_supports_folder_and_catalog_sources(spark, path):
    records = [call("a"), call(None)]
    make_input_df(spark, "cdr", records).withColumn(
        "extra", lit(1)
    ).createOrReplaceGlobalTempView("cdr")
    folder_df = read_table(spark, write_tables(path, cdr=records), "cdr")
    assert_same_rows(
        read_table(spark, "catalog:global_temp", "cdr").collect(), folder_df.collect()
    )
    for source in (path, "catalog:global_temp"):
        with pytest.raises(MissingTableError, match="verdicts"):
            read_table(spark, source, "verdicts")


def test_find_superseded_folders_excludes_versions_still_needed(spark, path, pairs):
    snapshot_table = SnapshotTable(spark, f"{path}/lists/a")
    append_table = AppendTable(spark, f"{path}/log")
    keyed_table = KeyedTable(spark, f"{path}/keyed", ["key"], compact_every=2)
    for batch_id in range(4):
        snapshot_table.replace(pairs(("a", batch_id)))
        append_table.append(pairs(("a", batch_id)))
        keyed_table.merge(batch_id, pairs((str(batch_id), batch_id)))
    superseded = [
        folder.removeprefix(path).rpartition("-")[0]
        for folder in find_superseded_folders(spark, path)
    ]
    assert superseded == [
        f"/{table}/version={version:09d}"
        for table in ("keyed", "lists/a")
        for version in (0, 1)
    ]
