"""Supervised fraud classifiers with distributed training in MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct, when

from callsieve.functions.arithmetic import number_or_zero
from callsieve.operators.evaluation import THRESHOLD
from callsieve.operators.profiles import clean_features
from callsieve.operators.sampling import SEED
from callsieve.session import materialize
from callsieve.sources.tables import create_small_df

# Each level of each tree is one Spark job, so partitions should be neither tiny nor too large to cache.
# Every task also sends a full set of histograms, so past ``_SMALL_TASKS``, increase partition size before count.
_ROWS_PER_TASK = 200_000
_ROWS_PER_SMALL_TASK = 50_000
_SMALL_TASKS = 24

# Floating-point error gives splits of identical rows a tiny information gain. Treat gains below this as zero.
_ROUNDING_NOISE = 1e-12


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with logistic loss."""

    name = "boosted_trees"
    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.1
    bins: int = 256
    seed: int = SEED

    def estimator(self) -> Estimator:
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            maxBins=self.bins,
            minInfoGain=_ROUNDING_NOISE,
            seed=self.seed,
        )


@dataclass(frozen=True)
class RandomForest:
    """Independent trees trained in parallel on bootstrap samples."""

    name = "random_forest"
    trees: int = 100
    depth: int = 10
    bins: int = 256
    seed: int = SEED

    def estimator(self) -> Estimator:
        return RandomForestClassifier(
            numTrees=self.trees, maxDepth=self.depth, maxBins=self.bins, seed=self.seed
        )


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression, which needs far fewer labelled rows than tree models."""

    name = "logistic"
    penalty: float = 0.05

    def estimator(self) -> Estimator:
        return LogisticRegression(regParam=self.penalty)


Learner = BoostedTrees | RandomForest | Logistic


def count_classes(labelled_df: DataFrame) -> tuple[int, int]:
    """Return the normal and fraud row counts."""
    return tuple(
        labelled_df.agg(*[count_if(col("label") == label) for label in (0, 1)]).first()
    )


def balanced_class_weight(normals: int, frauds: int) -> float:
    """Return the weight for fraud rows that balances the two classes."""
    return max(normals, 1) / max(frauds, 1)


@dataclass(frozen=True)
class Classifier:
    """A trained model and its ordered feature names."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        features: Sequence[str],
        learner: Learner = BoostedTrees(),
        fraud_weight: float | None = None,
    ) -> Classifier:
        """Train on all rows to predict ``label``. ``fraud_weight`` defaults to the balanced class weight.

        Rows are first repartitioned and sorted by subscriber, so the model is independent of input order,
        input partitioning and cluster size.
        """
        normals, frauds = count_classes(labelled_df)
        if normals + frauds == 0:
            raise ValueError("There are no labelled rows to train on")
        if fraud_weight is None:
            fraud_weight = balanced_class_weight(normals, frauds)
        weight = (
            when(col("label") == 1, float(fraud_weight)).otherwise(1.0).alias("weight")
        )

        num_rows = normals + frauds
        num_partitions = math.ceil(
            max(
                min(num_rows / _ROWS_PER_SMALL_TASK, _SMALL_TASKS),
                num_rows / _ROWS_PER_TASK,
            )
        )
        df = (
            labelled_df.select("msisdn", "label", *features)
            .repartition(num_partitions, "msisdn")
            .sortWithinPartitions("msisdn")
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        train_df = assembler.transform(clean_features(df, features)).select(
            "features", "label", weight
        )
        model = learner.estimator().setWeightCol("weight").fit(materialize(train_df))
        return cls(PipelineModel([assembler, model]))

    @property
    def features(self) -> list[str]:
        return self.pipeline.stages[0].getInputCols()

    def score(self, profiles: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (the fraud probability) and ``prediction`` (1 if the score exceeds ``threshold``).

        Features are resolved by name and missing values are treated as 0. Input columns are returned unchanged.
        """
        feature_cols = [
            number_or_zero(feature).alias(feature) for feature in self.features
        ]
        scored = self.pipeline.transform(
            profiles.select(struct(*profiles.columns).alias("given"), *feature_cols)
        )
        scored = scored.select(
            "given.*", vector_to_array("probability")[1].alias("score")
        )
        return scored.withColumn("prediction", (col("score") > threshold).cast("int"))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return ranked feature importances, as fractions of the total split gain. Tree models only."""
        importances = zip(
            self.features,
            self.pipeline.stages[-1].featureImportances.toArray().tolist(),
        )
        ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
        rows = [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
        return create_small_df(
            spark, rows, "feature STRING, importance DOUBLE, rank INT"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.pipeline.write().session(spark).save(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Classifier:
        return cls(PipelineModel.read().session(spark).load(folder))
