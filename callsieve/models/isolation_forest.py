"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): anomalies take fewer random splits to isolate.

Spark draws a small sample for each tree and trains the trees in parallel. The model's size depends only
on its settings, so it is shipped in the closure of the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pandas_udf, sequence, struct

from callsieve.functions.arithmetic import seeded_uniform
from callsieve.models.isolation_trees import Tree, grow_tree, raw_scores
from callsieve.models.scaler import Scaler
from callsieve.operators.sampling import SEED
from callsieve.operators.statistics import exact_quantiles
from callsieve.session import materialize
from callsieve.sources.formats import PARQUET
from callsieve.sources.tables import create_small_df

_TREE_SCHEMA = (
    "tree INT, features ARRAY<INT>, thresholds ARRAY<DOUBLE>, lengths ARRAY<DOUBLE>"
)
_CALIBRATION_SCHEMA = "sample_size INT, offset DOUBLE"


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``contamination`` is the fraction of training rows to flag as anomalous."""

    trees: int = 200
    sample_size: int = 256
    contamination: float = 0.05
    seed: int = SEED


@dataclass(frozen=True)
class IsolationForest:
    scaler: Scaler
    trees: Sequence[Tree]
    sample_size: int
    offset: float = -0.5

    @classmethod
    def fit_and_score(
        cls,
        profiles: DataFrame,
        features: Sequence[str],
        settings: ForestSettings = ForestSettings(),
        fit_on: Column | None = None,
    ) -> tuple[IsolationForest, DataFrame]:
        """Fit on the profiles matching ``fit_on`` (all by default) and return the forest and all profiles, scored.

        Calibrating the threshold requires scoring the training rows, so one scoring pass serves both purposes.
        """
        fit_on = lit(True) if fit_on is None else fit_on
        train_df = profiles.where(fit_on)
        num_rows = train_df.count()
        scaler = Scaler.fit(train_df, features)
        settings = replace(settings, sample_size=min(settings.sample_size, num_rows))
        trees = (
            _grow_trees(scaler.transform(train_df), features, num_rows, settings)
            if num_rows
            else []
        )
        forest = cls(scaler, trees, settings.sample_size)

        scored = materialize(forest._with_raw_score(profiles))
        quantile_row = exact_quantiles(
            scored.where(fit_on), ["raw_score"], {"offset": settings.contamination}
        ).first()
        if quantile_row:
            forest = replace(forest, offset=quantile_row.offset)
        return forest, forest._judge(scored)

    def score(self, profiles: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` (lower is more anomalous) and ``is_anomaly`` (1 if the score is negative)."""
        return self._judge(self._with_raw_score(profiles))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.scaler.save(spark, f"{folder}/scaler")
        tree_rows = [
            (tree_id, *(array.tolist() for array in tree))
            for tree_id, tree in enumerate(self.trees)
        ]
        PARQUET.write(
            create_small_df(spark, tree_rows, _TREE_SCHEMA), f"{folder}/trees"
        )
        calibration = create_small_df(
            spark, [(self.sample_size, self.offset)], _CALIBRATION_SCHEMA
        )
        PARQUET.write(calibration, f"{folder}/calibration")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> IsolationForest:
        trees = _collect_trees(PARQUET.read(spark, _TREE_SCHEMA, f"{folder}/trees"))
        calibration = PARQUET.read(
            spark, _CALIBRATION_SCHEMA, f"{folder}/calibration"
        ).first()
        return cls(Scaler.load(spark, f"{folder}/scaler"), trees, *calibration)

    def _with_raw_score(self, profiles: DataFrame) -> DataFrame:
        trees, sample_size = self.trees, self.sample_size

        @pandas_udf("double")
        def raw_score(points: pd.DataFrame) -> pd.Series:
            return pd.Series(
                raw_scores(trees, sample_size, points.to_numpy(np.float64))
            )

        scaled_features = struct(
            *[self.scaler.z(feature).alias(feature) for feature in self.scaler.features]
        )
        return profiles.withColumn("raw_score", raw_score(scaled_features))

    def _judge(self, scored: DataFrame) -> DataFrame:
        score = col("raw_score") - self.offset
        return scored.withColumns(
            {"anomaly_score": score, "is_anomaly": (score < 0).cast("int")}
        ).drop("raw_score")


def _grow_trees(
    scaled_df: DataFrame,
    features: Sequence[str],
    num_rows: int,
    settings: ForestSettings,
) -> list[Tree]:
    """Sample one pool of rows for the whole forest, then train each tree on a subsample of that pool.

    Each tree oversamples candidates and keeps those with the lowest random values. This gives
    a uniform sample of exact size without sorting the table or copying it once per tree.
    """
    sample_size = settings.sample_size
    seed = settings.seed
    feature_names = list(features)
    candidates_per_tree = 2 * sample_size + 64
    pool_size = min(num_rows, max(settings.trees * sample_size, candidates_per_tree))
    candidates = (
        scaled_df.where(
            seeded_uniform(seed, lit("pool"), "msisdn") < pool_size / num_rows
        )
        .select(
            "msisdn",
            *feature_names,
            explode(sequence(lit(0), lit(settings.trees - 1))).alias("tree"),
        )
        .withColumn("draw", seeded_uniform(seed, "tree", "msisdn"))
        .where(col("draw") < candidates_per_tree / pool_size)
        .drop("msisdn")
    )

    def fit_tree(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree"].iloc[0])
        sample = pdf[feature_names].to_numpy(np.float64)[
            pdf["draw"].to_numpy().argsort()[:sample_size]
        ]
        return pd.DataFrame(
            [(tree_id, *grow_tree(sample, np.random.default_rng([seed, tree_id])))]
        )

    num_partitions = min(
        settings.trees, scaled_df.sparkSession.sparkContext.defaultParallelism
    )
    return _collect_trees(
        candidates.repartition(num_partitions, "tree")
        .groupBy("tree")
        .applyInPandas(fit_tree, _TREE_SCHEMA)
    )


def _collect_trees(trees_df: DataFrame) -> list[Tree]:
    """Collect the trees to the driver, ordered by tree ID. Each is only a few kilobytes."""
    return [tuple(map(np.array, arrays)) for _, *arrays in sorted(trees_df.collect())]
