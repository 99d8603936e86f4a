"""Intermediate tables stored in the session's shared directory so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import get_ident

from pyspark.sql import DataFrame, SparkSession

from callsieve.session import get_shared_dir
from callsieve.sources.files import HadoopFileSystem
from callsieve.sources.formats import PARQUET

# Paths written in each thread's current step. Uses a plain dict because this module may be pickled for tasks.
_SCRATCH_PATHS_BY_THREAD: dict[int, list[str] | None] = {}


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/callsieve-{uuid.uuid4().hex}"


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to Parquet and read it back.

    Unlike a checkpoint, the table supports column pruning and has size statistics, so a join can
    broadcast it if it is under the session's threshold, or split skewed partitions otherwise.
    """
    path = new_scratch_path(df.sparkSession)
    PARQUET.write(df, path)
    _track_scratch_path(path)
    return PARQUET.read(df.sparkSession, df.schema, path)


class ScratchChain:
    """Cleans up after steps that each pass one scratch table to the next, keeping disk usage bounded.

    Only directories created by :func:`scratch_table` during these steps are deleted.
    """

    def __init__(self, spark: SparkSession):
        self._files = HadoopFileSystem(spark)
        self._handed_on = []

    @contextmanager
    def step(self) -> Iterator[None]:
        """Keep the last table written in the block as its result and delete the chain's earlier tables.

        Nothing is deleted if the step fails or writes no table.
        """
        outer_paths = _SCRATCH_PATHS_BY_THREAD.get(get_ident())
        step_paths = _SCRATCH_PATHS_BY_THREAD[get_ident()] = []
        try:
            yield
        finally:
            _SCRATCH_PATHS_BY_THREAD[get_ident()] = outer_paths
        if not step_paths:
            return
        *stale_paths, result_path = *self._handed_on, *step_paths
        for path in stale_paths:
            fs, hadoop_path = self._files.locate(path)
            fs.delete(hadoop_path, True)
        self._handed_on = [result_path]
        _track_scratch_path(result_path)


def _track_scratch_path(path: str) -> None:
    if (step_paths := _SCRATCH_PATHS_BY_THREAD.get(get_ident())) is not None:
        step_paths.append(path)
