"""Model comparison on held-out data.

Boosting runs many small Spark jobs sequentially, so the models are trained concurrently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, lit, stddev_pop

from callsieve.models.classifier import (
    BoostedTrees,
    Classifier,
    Learner,
    balanced_class_weight,
    count_classes,
)
from callsieve.operators.evaluation import CONFUSION, confusion_matrix
from callsieve.operators.sampling import assign_stratified_folds
from callsieve.session import run_concurrently, materialize


def score_with_models(
    models: Mapping[str, Classifier], df: DataFrame, model_col: str
) -> DataFrame:
    """Score ``df`` with each model and union the results, storing the model's key in ``model_col``."""
    scored = [
        model.score(df).withColumn(model_col, lit(key)) for key, model in models.items()
    ]
    return reduce(DataFrame.unionByName, scored)


def cross_validate(
    train_df: DataFrame,
    features: Sequence[str],
    learner: Learner = BoostedTrees(),
    num_folds: int = 5,
) -> DataFrame:
    """Run stratified k-fold cross-validation and return per-fold metrics with the mean and standard deviation of F1.

    All models use the class weight of the whole training set.
    """
    spark, fold = train_df.sparkSession, col("fold")
    folds_df = materialize(assign_stratified_folds(train_df, num_folds))
    weight = balanced_class_weight(*count_classes(folds_df))

    def score_fold(fold_id: int) -> DataFrame:
        return Classifier.fit(
            folds_df.filter(fold != fold_id), features, learner, weight
        ).score(folds_df.filter(fold == fold_id))

    scored = reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *[partial(score_fold, i + 1) for i in range(num_folds)]
        ),
    )
    fold_ids = spark.range(1, num_folds + 1, numPartitions=1).select(
        col("id").cast("int").alias("fold")
    )
    metrics = fold_ids.join(confusion_matrix(scored, by="fold"), "fold", "left").fillna(
        0
    )
    global_window = Window.partitionBy()
    return metrics.select(
        "fold",
        *CONFUSION,
        "f1",
        avg("f1").over(global_window).alias("mean_f1"),
        stddev_pop("f1").over(global_window).alias("std_f1"),
    )
