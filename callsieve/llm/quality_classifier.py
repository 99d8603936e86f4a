"""A document quality classifier based on a sparse rule ensemble (Friedman and Popescu, 2008).

Candidate rules are extracted from shallow decision trees and selected by lasso. The model compiles to one column
expression over text statistics, so scoring needs no shuffle, Python UDF or model object on the executors.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    greatest,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from callsieve.llm import text_statistics as stats
from callsieve.llm.rows import (
    expand_struct_once,
    labelled_sample,
    let,
    named,
    pack_rows,
    unpack_rows,
)
from callsieve.session import materialize
from callsieve.sources.formats import PARQUET
from callsieve.sources.tables import create_small_df

_SHORT_WORD_LENGTH = 3
_MAX_STEPS = 3000
_TOLERANCE = 1e-5
_MODEL_SCHEMA = "conditions array<struct<statistic:string,comparison:string,threshold:double>>, weight double"


@dataclass(frozen=True)
class RuleTrainingConfig:
    """Training parameters. ``max_rows`` caps the labelled sample, and a higher ``penalty`` selects fewer rules."""

    max_rows: int = 50_000
    trees: int = 30
    depth: int = 3
    min_leaf_rows: int = 3
    penalty: float = 0.002
    seed: int = 42


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of ``(statistic, comparison, threshold)`` conditions. ``str(rule)`` returns a SQL predicate."""

    conditions: tuple[tuple[str, str, float], ...] = ()

    def narrowed(self, statistic: str, comparison: str, threshold: float) -> Rule:
        """Return a copy with a deeper split added, replacing any looser bound with the same statistic and operator."""
        others = [
            condition
            for condition in self.conditions
            if condition[:2] != (statistic, comparison)
        ]
        return Rule(tuple(sorted([*others, (statistic, comparison, threshold)])))

    def __str__(self) -> str:
        return " AND ".join(
            f"{name} {comparison} {threshold!r}D"
            for name, comparison, threshold in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of good quality are ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: RuleTrainingConfig = RuleTrainingConfig(),
    ) -> RuleEnsemble:
        """Train on the documents in ``labels (doc_id, label)``, where 1 is good and 0 is bad.

        Null ids and labels are ignored. If either class is missing, the model has no rules and predicts the
        smoothed positive rate for every text, which is 0.5 when there are no labels.
        """
        labelled_df = labelled_sample(documents, labels, config.max_rows)
        sort_key = xxhash64("doc_id", "text").alias("draw")
        features_df = labelled_df.select(
            sort_key, "label", expand_struct_once(document_statistics(col("text")))
        )
        # Sort deterministically so that training produces the same trees on any cluster.
        train_df = materialize(
            features_df.orderBy("draw").limit(config.max_rows).drop("draw")
        )
        n_rows, n_positive = train_df.agg(
            F.count("*"), count_if(col("label") == 1)
        ).first()
        rules = (
            _extract_candidate_rules(train_df, config)
            if 0 < n_positive < n_rows
            else []
        )
        if not rules:
            return cls(math.log((n_positive + 1) / (n_rows - n_positive + 1)), {})

        match_pattern = expr(f"array({', '.join(map(str, rules))})").alias("holds")
        patterns_df = train_df.groupBy(match_pattern).agg(
            F.count("*").alias("rows"), avg("label").alias("good")
        )
        table = patterns_df.orderBy("holds").toArrow()
        rule_matrix = (
            table["holds"]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(rules))
        )
        # Deduplicate rules that match the same rows, keeping the first, which is the shortest.
        unique_indices = np.sort(np.unique(rule_matrix, axis=1, return_index=True)[1])
        intercept, weights = fit_lasso_logistic(
            rule_matrix[:, unique_indices],
            table["good"].to_numpy(),
            table["rows"].to_numpy() / n_rows,
            config.penalty,
        )
        return cls(
            intercept,
            {
                rules[i]: float(weight)
                for i, weight in zip(unique_indices, weights)
                if weight
            },
        )

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the fields of :func:`document_statistics`."""
        terms = [
            when(expr(str(rule)), weight).otherwise(0.0)
            for rule, weight in sorted(self.weights.items())
        ]
        return 1 / (1 + exp(-reduce(operator.add, terms, lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to Parquet, one row per rule. The intercept is stored as a rule with no conditions."""
        rows = [
            (rule.conditions, weight)
            for rule, weight in {Rule(): self.intercept, **self.weights}.items()
        ]
        PARQUET.write(create_small_df(spark, rows, _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleEnsemble:
        rows = PARQUET.read(spark, _MODEL_SCHEMA, path).collect()
        weights = {
            Rule(tuple(map(tuple, conditions))): weight for conditions, weight in rows
        }
        return cls(weights.pop(Rule()), weights)


def score_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if the score is at least ``threshold``).

    Only ``text`` is read, without truncation. Null text is treated as empty, so all its statistics are zero.
    Duplicate rows are all scored, and empty input returns no rows. Input columns are preserved unless an output
    column has the same name.
    """
    features_df = pack_rows(documents, text=col("text")).select(
        "*", expand_struct_once(document_statistics(col("text")))
    )
    scored_df = features_df.withColumn("score", model.probability())
    return unpack_rows(
        scored_df, score=col("score"), predicted=(col("score") >= threshold).cast("int")
    )


def document_statistics(text: Column) -> Column:
    """Return a struct of the text features available to rules. Ratios with a zero denominator are zero."""
    text = coalesce(text, lit(""))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def build_features(words: Column, lines: Column, char_counts: Column) -> Column:
        n_words = size(words)
        n_chars = stats.array_sum(char_counts)
        class_counts = dict(
            zip(
                stats.CHARACTER_CLASSES,
                map(char_counts.getItem, range(len(stats.CHARACTER_CLASSES))),
            )
        )
        return struct(
            *named(
                n_words=n_words.cast("double"),
                mean_word_length=safe_divide(n_chars, n_words),
                words_per_line=safe_divide(n_words, size(lines)),
                short_word_share=safe_divide(
                    size(
                        F.filter(words, lambda word: length(word) <= _SHORT_WORD_LENGTH)
                    ),
                    n_words,
                ),
                repeated_word_share=safe_divide(stats.count_duplicates(words), n_words),
                repeated_line_share=safe_divide(
                    stats.count_duplicates(lines), size(lines)
                ),
                **{
                    f"{name}_share": safe_divide(count, n_chars)
                    for name, count in class_counts.items()
                },
            )
        )

    def extract_features(words: Column) -> Column:
        char_counts = stats.character_counts(words)
        return let(
            stats.non_blank_lines(text),
            lambda lines: let(
                char_counts, lambda counts: build_features(words, lines, counts)
            ),
        )

    return let(stats.split_words(text), extract_features)


def fit_lasso_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Fit an L1-penalised logistic regression with normalised ``sample_weights``; return its intercept and weights.

    Uses accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009), which produces exact zeros.
    """
    means = sample_weights @ features
    design = np.column_stack([features - means, np.ones(len(features))])
    step_size = (
        4 / np.linalg.eigvalsh(design.T @ (design * sample_weights[:, None]))[-1]
    )
    shrinkage = np.append(np.full(len(means), step_size * penalty), 0)
    weights = lookahead = np.zeros(design.shape[1])
    for step in range(_MAX_STEPS):
        errors = (1 + np.tanh(design @ lookahead / 2)) / 2 - targets
        updated = lookahead - step_size * ((sample_weights * errors) @ design)
        previous = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(weights - lookahead).max() < step_size * _TOLERANCE:
            break
        lookahead = weights + step / (step + 3) * (weights - previous)
    return float(weights[-1] - means @ weights[:-1]), weights[:-1]


def _extract_candidate_rules(
    train_df: DataFrame, config: RuleTrainingConfig
) -> list[Rule]:
    """Train a random forest and return the decision path to each node as a rule, shortest first."""
    feature_names = train_df.drop("label").columns
    forest = RandomForestClassifier(
        numTrees=config.trees,
        maxDepth=config.depth,
        minInstancesPerNode=config.min_leaf_rows,
        maxBins=128,
        seed=config.seed,
    ).fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            train_df
        )
    )

    def walk_tree(node: JavaObject, path: Rule) -> Iterator[Rule]:
        if node.numDescendants():
            split = node.split()
            for child, comparison in (
                (node.leftChild(), "<="),
                (node.rightChild(), ">"),
            ):
                rule = path.narrowed(
                    feature_names[split.featureIndex()], comparison, split.threshold()
                )
                yield rule
                yield from walk_tree(child, rule)

    rules = {
        rule
        for tree in forest.trees
        for rule in walk_tree(tree._java_obj.rootNode(), Rule())
    }
    return sorted(rules, key=lambda rule: (len(rule.conditions), rule))
