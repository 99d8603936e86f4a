"""Evaluate fraud scores against labels. All metrics are exact: scores are not binned or sampled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)
from pyspark.sql.functions import col

from callsieve.functions.arithmetic import safe_divide, total
from callsieve.operators.ordering import SortedRows

THRESHOLD = 0.5
CONFUSION = ("tn", "fp", "fn", "tp")
QUALITY = ("precision", "recall", "f1")


def is_evaluable() -> Column:
    """Check that a row has a binary label and a score between 0 and 1."""
    return col("label").isin(0, 1) & col("score").between(0, 1)


def confusion_matrix(
    predictions: DataFrame, by: str = "run_name", threshold: float = THRESHOLD
) -> DataFrame:
    """Compute each run's confusion matrix at ``threshold``, with precision, recall and F1 for the fraud class."""
    valid_rows = predictions.filter(is_evaluable()).withColumns(
        {"frauds": col("label"), "normals": 1 - col("label")}
    )
    return (
        valid_rows.groupBy(by)
        .agg(*_confusion_counts(threshold))
        .withColumns(_classification_metrics("tp", "fp", "fn"))
    )


class Evaluation:
    """Evaluation curves and reports for one or more runs, identified by the ``by`` column.

    The constructor scans ``predictions`` once to count the fraud and normal rows at each distinct
    score. All results are derived from those counts.
    """

    def __init__(
        self, predictions: DataFrame, by: str = "run_name", threshold: float = THRESHOLD
    ):
        self._by, self._threshold = by, threshold
        score_counts = (
            predictions.filter(is_evaluable())
            .groupBy(by, "score")
            .agg(
                count_if(col("label") == 1).alias("frauds"),
                count_if(col("label") == 0).alias("normals"),
            )
        )
        self._levels = SortedRows.of(score_counts, [desc("score")], by=[by])

    def summary(self) -> DataFrame:
        """Return each run's confusion matrix, fraud-class precision, recall and F1, and ``auc``.

        ``auc`` is the fraction of (fraud, normal) pairs that the scores rank correctly, with ties
        counted as half. It is null if either class is absent.
        """
        decimal_type = "decimal(19,0)"
        auc_numerator = F.sum(
            col("normals").cast(decimal_type) * (2 * col("caught") - col("frauds"))
        )
        auc_denominator = F.sum("normals").cast(decimal_type) * (2 * F.sum("frauds"))
        auc = try_divide(auc_numerator.cast("double"), auc_denominator.cast("double"))
        cumulative = self._levels.with_running_sums(caught=col("frauds")).rows()
        counts = cumulative.groupBy(self._by).agg(
            *_confusion_counts(self._threshold), auc.alias("auc")
        )
        return counts.withColumns(_classification_metrics("tp", "fp", "fn")).select(
            self._by, *CONFUSION, *QUALITY, "auc"
        )

    def classification_report(self) -> DataFrame:
        """Return four rows of metrics per run: one per class, plus the macro and support-weighted averages."""
        negatives = col("tn") + col("fp")
        positives = col("fn") + col("tp")
        size = negatives + positives
        normal = _classification_metrics("tn", "fn", "fp")
        fraud = {name: col(name) for name in QUALITY}
        report_rows = {
            "normal": (normal, negatives),
            "fraud": (fraud, positives),
            "macro": (
                {name: (normal[name] + fraud[name]) / 2 for name in QUALITY},
                size,
            ),
            "weighted": (
                {
                    name: (normal[name] * negatives + fraud[name] * positives) / size
                    for name in QUALITY
                },
                size,
            ),
        }
        structs = [
            struct(
                lit(row_name).alias("report_row"),
                *[metrics[name].alias(name) for name in QUALITY],
                support.alias("support"),
            )
            for row_name, (metrics, support) in report_rows.items()
        ]
        accuracy = (col("tn") + col("tp")) / size
        return self.summary().select(
            self._by, inline(array(*structs)), accuracy.alias("accuracy"), "auc"
        )

    def metrics_record(self, training_rows: DataFrame) -> DataFrame:
        """Return each run's train and test sizes and test metrics, with the confusion matrix as a struct."""
        train_counts = (
            training_rows.filter(col("label").isin(0, 1))
            .groupBy(self._by)
            .agg(
                F.count("*").alias("train_size"),
                F.sum("label").alias("train_positives"),
            )
        )
        joined = (
            self.summary()
            .join(train_counts, self._by, "left")
            .fillna(0, ["train_size", "train_positives"])
        )
        return joined.select(
            self._by,
            "train_size",
            "train_positives",
            (col("tn") + col("fp") + col("fn") + col("tp")).alias("test_size"),
            (col("fn") + col("tp")).alias("test_positives"),
            (col("fp") + col("tp")).alias("predicted_positives"),
            *QUALITY,
            "auc",
            struct(*CONFUSION).alias("confusion"),
        )

    def operating_points(self) -> DataFrame:
        """Return ``tpr``, ``fpr`` and ``precision`` per run, using each ``score`` as an inclusive threshold."""
        cumulative = self._levels.with_running_sums(
            tp=col("frauds"), fp=col("normals")
        ).rows()
        rates = [
            "try_divide(tp, tp_total) AS tpr",
            "try_divide(fp, fp_total) AS fpr",
            "tp / (tp + fp) AS precision",
        ]
        return cumulative.selectExpr(self._by, "score", *rates)

    def charts(self) -> dict[str, DataFrame]:
        """Return the data for the four charts on the results page, keyed by chart name."""
        return {
            "confusion_matrix": self.summary().select(self._by, *CONFUSION),
            "roc_curve": self.roc_curve(),
            "precision_recall_curve": self.precision_recall_curve(),
            "score_histogram": self.score_histogram(),
        }

    def roc_curve(self, drop_intermediate: bool = True) -> DataFrame:
        """Return the ROC points by descending threshold, starting from a point with no predicted positives.

        With ``drop_intermediate``, a point is omitted if the TP and FP increments before and after it are equal.
        """
        score_counts = self._levels
        keep_point = lit(True)
        if drop_intermediate:
            score_counts = score_counts.with_previous("above", "score").with_next(
                "below", "frauds", "normals"
            )
            keep_point = col("above").isNull() | ~col("below").eqNullSafe(
                struct("frauds", "normals")
            )
        points = score_counts.with_running_sums(
            tp=col("frauds"), fp=col("normals"), point_no=keep_point.cast("int")
        ).rows()
        zero = lit(0)
        points = _with_end_point(
            points.filter(keep_point),
            col("point_no") == 1,
            point_no=zero,
            tp=zero,
            fp=zero,
        )
        return points.select(
            self._by,
            "point_no",
            col("score").alias("threshold"),
            "tp",
            "fp",
            try_divide("tp", "tp_total").alias("tpr"),
            try_divide("fp", "fp_total").alias("fpr"),
        )

    def precision_recall_curve(self) -> DataFrame:
        """Return precision and recall by ascending threshold, ending at a point with no predicted positives."""
        cumulative = self._levels.with_running_sums(
            tp=col("frauds"), fp=col("normals"), level=lit(1)
        ).rows()
        points = cumulative.withColumns(
            {
                "point_no": col("level_total") - col("level") + 1,
                "precision": col("tp") / (col("tp") + col("fp")),
                "recall": safe_divide(col("tp"), col("tp_total"), if_empty=1.0),
            }
        )
        points = _with_end_point(
            points,
            col("level") == 1,
            point_no=col("point_no") + 1,
            precision=lit(1.0),
            recall=lit(0.0),
        )
        return points.select(
            self._by, "point_no", col("score").alias("threshold"), "precision", "recall"
        )

    def score_histogram(self, bins: int = 50) -> DataFrame:
        """Count scores per run and true class in ``bins`` equal-width bins spanning that class's score range."""
        group_cols = [self._by, "label"]
        counts = (
            self._levels.rows()
            .select(
                self._by,
                "score",
                posexplode(array("normals", "frauds")).alias("label", "row_count"),
            )
            .filter(col("row_count") > 0)
        )
        padding = when(F.min("score") == F.max("score"), 0.5).otherwise(0.0)
        ranges = counts.groupBy(*group_cols).agg(
            (F.min("score") - padding).alias("low"),
            (F.max("score") + padding).alias("high"),
        )
        width = col("high") - col("low")
        bin_index = least(
            floor((col("score") - col("low")) / width * bins), lit(bins - 1)
        ).cast("int")
        binned = counts.join(ranges, group_cols).select(
            *ranges.columns, bin_index.alias("bin"), "row_count"
        )
        all_bins = ranges.select(
            "*", explode(sequence(lit(0), lit(bins - 1))).alias("bin")
        )
        return (
            binned.unionByName(all_bins, allowMissingColumns=True)
            .groupBy(*ranges.columns, "bin")
            .agg(total("row_count").alias("row_count"))
            .select(
                *group_cols,
                "bin",
                (col("low") + col("bin") * width / bins).alias("bin_low"),
                (col("low") + (col("bin") + 1) * width / bins).alias("bin_high"),
                "row_count",
            )
        )


def metrics_summary(records: DataFrame) -> DataFrame:
    """Build the results page summary using only stored metrics records."""
    size_cols = []
    for split in ("train", "test"):
        size = col(f"{split}_size")
        positives = col(f"{split}_positives")
        size_cols += [size, positives, (size - positives).alias(f"{split}_normals")]
    rounded_metrics = [F.round(name, 4).alias(name) for name in (*QUALITY, "auc")]
    return records.select(
        "run_name", *size_cols, "predicted_positives", "confusion.*", *rounded_metrics
    )


def compare_runs(predictions: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compare each run with the previous one by name, reporting F1 and alert changes for subscribers in both."""
    run_window = Window.orderBy("run_name")
    runs = confusion_matrix(predictions, threshold=threshold).select(
        "run_name",
        lag("run_name").over(run_window).alias("previous_run"),
        "f1",
        lag("f1").over(run_window).alias("previous_f1"),
    )
    # Each subscriber has at most one row per run here, so no window partition is larger than the one above.
    msisdn_window = run_window.partitionBy("msisdn")
    flagged = col("flagged")
    was_flagged = col("was_flagged")
    transitions = (
        predictions.filter(is_evaluable() & col("msisdn").isNotNull())
        .groupBy("msisdn", "run_name")
        .agg(bool_or(col("score") > threshold).alias("flagged"))
        .withColumns(
            {
                "previous_run": lag("run_name").over(msisdn_window),
                "was_flagged": lag(flagged).over(msisdn_window),
            }
        )
        .groupBy("run_name", "previous_run")
        .agg(
            F.count("*").alias("shared"),
            count_if(flagged & ~was_flagged).alias("newly_flagged"),
            count_if(was_flagged & ~flagged).alias("cleared"),
            count_if(flagged & was_flagged).alias("still_flagged"),
        )
    )
    comparisons = runs.dropna(subset=["previous_run"]).withColumn(
        "improved", col("f1") > col("previous_f1")
    )
    return comparisons.join(transitions, ["run_name", "previous_run"], "left").fillna(0)


def _confusion_counts(threshold: float) -> list[Column]:
    flagged = col("score") > threshold
    cells = (
        (~flagged, "normals"),
        (flagged, "normals"),
        (~flagged, "frauds"),
        (flagged, "frauds"),
    )
    return [
        total(when(condition, col(count))).alias(name)
        for name, (condition, count) in zip(CONFUSION, cells)
    ]


def _classification_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    predicted = col(tp_col) + col(fp_col)
    actual = col(tp_col) + col(fn_col)
    return {
        "precision": safe_divide(col(tp_col), predicted),
        "recall": safe_divide(col(tp_col), actual),
        "f1": safe_divide(2 * col(tp_col), predicted + actual),
    }


def _with_end_point(
    points: DataFrame, condition: Column, **values: Column
) -> DataFrame:
    """Add a curve endpoint by copying each row matching ``condition``, with a null score and ``values`` applied."""
    exploded = points.withColumn(
        "is_end", explode(when(condition, lit([False, True])).otherwise(lit([False])))
    )
    values = {"score": lit(None), **values}
    return exploded.withColumns(
        {
            name: when(col("is_end"), value).otherwise(col(name))
            for name, value in values.items()
        }
    )
