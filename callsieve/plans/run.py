"""Shared job context: access to input tables and the workspace that stores outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from callsieve.models.classifier import Classifier
from callsieve.models.isolation_forest import IsolationForest
from callsieve.models.scaler import Scaler
from callsieve.operators.cohort import Cohort
from callsieve.operators.joins import join_null_safe
from callsieve.operators.profiles import (
    BASIC_FEATURES,
    PROFILE_FEATURES,
    build_profiles,
)
from callsieve.session import run_concurrently, materialize
from callsieve.sources.call_store import CallStore
from callsieve.sources.formats import JSON, PARQUET, FileFormat
from callsieve.sources.scratch import new_scratch_path
from callsieve.sources.stored import SnapshotTable
from callsieve.sources.tables import read_table
from callsieve.sources.versions import VersionedFolder

log = logging.getLogger("callsieve")

PROFILES = "profiles"
BASIC_PROFILES = "basic_profiles"

_MAX_LOGGED_ROWS = 25

Model = TypeVar("Model", Classifier, IsolationForest, Scaler)


@dataclass(frozen=True)
class Workspace:
    """The directory where jobs store their tables, reports and models.

    By default, a job builds all its dependencies from the call records. With ``reuse``, it reads
    the outputs of earlier jobs from the directory instead, and fails if they are missing.
    """

    folder: str
    reuse: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the session's shared directory."""
        return cls(new_scratch_path(spark))

    def reused(self) -> Workspace:
        """Return a workspace for the same directory with ``reuse`` enabled."""
        return replace(self, reuse=True)


class Run:
    """Context for a single job run. Uses a scratch workspace if ``workspace`` is omitted."""

    def __init__(
        self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.workspace = workspace or Workspace.scratch(spark)

    def input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def calls(self) -> DataFrame:
        return self.input("cdr")

    def verdicts(self) -> DataFrame:
        return self._maintained("verdicts")

    def cases(self) -> DataFrame:
        return self._maintained("review_cases")

    def _maintained(self, name: str) -> DataFrame:
        """Read a mutable table from the workspace if it exists there, otherwise from the input."""
        table = self.table(name)
        return table.read() if table.exists() else self.input(name)

    def path(self, name: str) -> str:
        return f"{self.workspace.folder.rstrip('/')}/{name}"

    def table(self, name: str, file_format: FileFormat = PARQUET) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name), file_format)

    def call_store(self) -> CallStore:
        return CallStore(self.spark, self.path("uploads"))

    def require(self, job: Callable[..., DataFrame], **options: object) -> None:
        """Run an upstream job to produce its outputs, unless the workspace is being reused."""
        if not self.workspace.reuse:
            job(self.spark, self.data_dir, self.workspace, **options)

    def stored_profiles(self) -> DataFrame:
        return self.table(PROFILES).read().select("msisdn", *PROFILE_FEATURES)

    def stored_basic_profiles(self) -> DataFrame:
        return self.table(BASIC_PROFILES).read().select("msisdn", *BASIC_FEATURES)

    def profiles(self, features: Sequence[str]) -> DataFrame:
        """Read ``features`` from stored profiles in a reused workspace, otherwise compute them from the calls."""
        if not self.workspace.reuse:
            return build_profiles(self.calls(), features)
        df = (
            self.stored_profiles()
            if set(features) <= set(PROFILE_FEATURES)
            else self.stored_basic_profiles()
        )
        missing_features = [
            feature for feature in features if feature not in df.columns
        ]
        if missing_features:
            df = join_null_safe(
                df,
                self.stored_profiles().select("msisdn", *missing_features),
                ["msisdn"],
            )
        return df.select("msisdn", *features)

    def settled_profiles(self, features: Sequence[str]) -> DataFrame:
        """Return :meth:`profiles`, materialized for repeated use unless read from a single stored table."""
        in_one_table = any(
            set(features) <= set(columns)
            for columns in (PROFILE_FEATURES, BASIC_FEATURES)
        )
        df = self.profiles(features)
        return df if self.workspace.reuse and in_one_table else materialize(df)

    def profiles_of(self, subscribers: DataFrame, features: Sequence[str]) -> DataFrame:
        """Return :meth:`profiles` for only the MSISDNs in ``subscribers``, avoiding most of the computation."""
        cohort = Cohort(subscribers)
        return (
            cohort.pick(self.profiles(features))
            if self.workspace.reuse
            else cohort.profiles(self.calls(), features)
        )

    def settled(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for repeated use, except in a reused workspace, where it comes from stored tables."""
        return df if self.workspace.reuse else materialize(df)

    def store_all(self, folder: str, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables under ``folder`` concurrently."""
        writes = [
            partial(self.table(f"{folder}/{name}").replace, df)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)

    def report(self, topic: str, **reports: DataFrame) -> None:
        """Write each report as JSON under ``reports/<topic>/<name>`` and log its first rows."""

        def write_report(name: str, df: DataFrame) -> None:
            report_df = self.table(f"reports/{topic}/{name}", JSON).replace(df)
            if log.isEnabledFor(logging.INFO):
                lines = "".join(
                    f"\n  {row.asDict()}" for row in report_df.head(_MAX_LOGGED_ROWS)
                )
                log.info("%s, %s:%s", topic, name, lines)

        run_concurrently(
            self.spark,
            *[partial(write_report, name, df) for name, df in reports.items()],
        )

    def model_folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path(f"models/{name}"))

    def save_model(self, name: str, model: Model) -> None:
        self.model_folder(name).commit(partial(model.save, self.spark))

    def load_model(self, name: str, model_class: type[Model]) -> Model:
        return model_class.load(self.spark, self.model_folder(name).latest().folder)
