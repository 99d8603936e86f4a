from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest

from callsieve.operators.graph import connected_components
from callsieve.session import get_shared_dir
from callsieve.sources.scratch import ScratchChain, scratch_table
from tests.builders import settings


@pytest.fixture
def folder(spark, tmp_path) -> Iterator[Path]:
    """Yield an empty shared directory for scratch tables. Checkpoints still use the session's existing directory."""
    get_shared_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        spark.conf.set("spark.checkpoint.dir", str(tmp_path))
        yield tmp_path
        spark.conf.unset("spark.checkpoint.dir")


def count_tables(directory: Path) -> int:
    return len(list(directory.iterdir()))


def test_chain_retains_only_latest_and_external_tables(spark, folder):
    input_df = scratch_table(spark.range(5))
    chain = ScratchChain(spark)
    df = input_df
    for _ in range(3):
        with chain.step():
            df = scratch_table(scratch_table(df.selectExpr("id + 1 AS id")))
        assert count_tables(folder) == 2
    assert sorted(row.id for row in df.collect()) == [3, 4, 5, 6, 7]
    assert input_df.count() == 5


def test_failed_or_empty_step_preserves_its_input(spark, folder):
    chain = ScratchChain(spark)
    with chain.step():
        df = scratch_table(spark.range(5))
    with chain.step():
        pass
    with pytest.raises(RuntimeError), chain.step():
        scratch_table(df)
        raise RuntimeError("stopped")
    assert df.count() == 5


def test_connected_components_leaves_one_table_that_enclosing_step_cleans_up(
    spark, folder
):
    with ScratchChain(spark).step():
        components_df = connected_components(
            spark.range(8).selectExpr("id AS a", "id + 1 AS b")
        )
        assert count_tables(folder) == 1
        sizes_df = scratch_table(components_df.groupBy("component").count())
    assert count_tables(folder) == 1
    assert list(map(tuple, sizes_df.collect())) == [(0, 9)]
