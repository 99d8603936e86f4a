"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts, with no negative examples.

It minimises the non-negative positive-unlabelled (PU) risk (Kiryo et al., NeurIPS 2017).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, pmod, when, xxhash64

from callsieve.functions.arithmetic import total
from callsieve.llm.blocks import (
    apply_block_udf,
    split_into_blocks,
    to_list_array,
    sizes_to_offsets,
    text_bytes,
    expand_run_indices,
)
from callsieve.llm.bloom import BloomFilter
from callsieve.llm.rows import named
from callsieve.llm.words import LOWER_ALPHANUMERIC_TABLE, Words
from callsieve.sources.formats import PARQUET
from callsieve.sources.scratch import scratch_table
from callsieve.sources.tables import create_small_df

_STEM_BYTES = (4, 5, 6, 7)
_SMOOTHING_WORDS = 50
_MAX_DENSITY = 3
_FIXED_POINT_SCALE = 10**6
_EPSILON = 1e-9
_DUPLICATE_FILTER_ERROR_RATE = 0.002
_MODEL_SCHEMA = "terms array<long>, weights array<double>, bias double"
_TEXT_OR_SUM_SCHEMA = pa.schema(
    {"draw": pa.int64(), "text": pa.binary(), "place": pa.int64(), "sum": pa.int64()}
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters for the classifier.

    ``max_examples`` caps the number of positive examples. All unlabelled texts are used, in bags of about
    ``bag_rows`` rows. A term is selected if it occurs in at least two examples and is overrepresented relative to
    the corpus with a log-likelihood ratio of at least ``min_evidence``.
    The L1 ``penalty`` is divided by the square root of the example count, and is higher for terms common in clean texts.
    """

    max_examples: int = 10_000
    bag_rows: int = 20_000
    min_evidence: float = 1.0
    steps: int = 200
    learning_rate: float = 0.3
    penalty: float = 4e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over term densities. A term is a word or one of its stems."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        toxic: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    ) -> ToxicityModel:
        """Train the model. ``prior`` is the fraction of distinct texts in ``unlabelled`` that are toxic.

        One classifier is trained per bag of unlabelled texts, each in its own task against the positive examples, and
        the weights are averaged. Sampling and bag assignment use the text hash, so the model does not depend
        on the partitioning. Texts are deduplicated for both feature selection and training.
        With no positive examples, unlabelled texts or discriminative terms, the model always predicts the prior.
        """
        if not 0 <= prior <= 1:
            raise ValueError("prior must be a share between 0 and 1")
        text_hash = xxhash64("text").alias("draw")
        distinct_toxic = scratch_table(toxic.select(text_hash, "text").distinct())
        hash_cutoff = (
            distinct_toxic.select("draw")
            .orderBy("draw")
            .limit(config.max_examples)
            .agg(F.max("draw"))
            .first()[0]
        )
        examples = distinct_toxic.where(col("draw") <= hash_cutoff)
        corpus = unlabelled.select(text_hash, "text")
        corpus_size, duplicate_filter = _distinct_count_and_duplicate_filter(corpus)
        terms = _select_discriminative_terms(
            examples, corpus, corpus_size, duplicate_filter, prior, config
        )
        if not len(terms):
            return cls(terms, np.zeros(0), _logit(prior))
        positives = examples.select("draw", _extract_features(terms)).toArrow()

        def train_bag(bag: pa.Table) -> pa.Table:
            weights = minimise_pu_risk(
                *[TermMatrix.of(table, len(terms)) for table in (positives, bag)],
                prior,
                config,
            )
            return pa.table({"place": np.arange(len(weights)), "weight": weights})

        bag_id = pmod("draw", lit(math.ceil(corpus_size / config.bag_rows)))
        bagged_df = (
            unlabelled.select(text_hash, _extract_features(terms))
            .distinct()
            .withColumn("bag", bag_id)
        )
        bag_weights = bagged_df.groupBy("bag").applyInArrow(
            train_bag, "place long, weight double"
        )
        # Average as decimals so that the result does not depend on summation order.
        mean_weight = (
            avg(col("weight").cast("decimal(18,9)")).cast("double").alias("weight")
        )
        weights = (
            bag_weights.groupBy("place")
            .agg(mean_weight)
            .toArrow()
            .sort_by("place")["weight"]
            .to_numpy()
        )
        return cls(terms, weights[:-1], float(weights[-1]))

    def score(self, text: Column) -> Column:
        """Score the full text from 0 (clean) to 1 (toxic). Null and empty texts are scored as having no terms."""
        vocabulary = pd.Index(self.terms)
        weights = np.append(self.weights, self.bias)

        def score_block(block: pa.RecordBatch) -> pa.Array:
            return pa.array(
                _sigmoid(_build_density_matrix(block, vocabulary).times(weights))
            )

        return apply_block_udf(score_block, "double", text=text_bytes(text))

    def save(self, spark: SparkSession, folder: str) -> None:
        PARQUET.write(
            create_small_df(
                spark,
                [(self.terms.tolist(), self.weights.tolist(), self.bias)],
                _MODEL_SCHEMA,
            ),
            folder,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        terms, weights, bias = PARQUET.read(spark, _MODEL_SCHEMA, folder).first()
        return cls(np.array(terms, np.int64), np.array(weights), bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label, which is 1 if the score is at least ``threshold``.

    Only ``text`` is read, without truncation and with null treated as empty. Duplicate rows are all scored, and empty
    input gives empty output. Other columns are preserved unless their names collide with an output column.
    """
    scored_df = documents.withColumn("score", model.score(col("text")))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` would classify as toxic, leaving the rest unchanged."""
    return documents.where(model.score(col("text")) < threshold)


@dataclass(frozen=True)
class TermMatrix:
    """A sparse document-term matrix in COO format, with an implicit last column of ones for the bias."""

    height: int
    width: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> TermMatrix:
        features = table.sort_by("draw")["features"].combine_chunks()
        columns = features.field("terms")
        values = features.field("densities")
        rows, _ = expand_run_indices(columns.value_lengths().to_numpy())
        return cls(
            len(table),
            width,
            rows,
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.height)
            + weights[-1]
        )

    def mean_row(self, factors: np.ndarray) -> np.ndarray:
        """Scale each row by its factor and return the mean of the rows."""
        sums = np.bincount(self.columns, self.values * factors[self.rows], self.width)
        return np.append(sums, factors.sum()) / self.height


def minimise_pu_risk(
    toxic: TermMatrix,
    unlabelled: TermMatrix,
    prior: float,
    config: ToxicityTrainingConfig,
) -> np.ndarray:
    """Return the weights, with the bias last, that minimise the logistic loss on toxic and clean texts.

    With no clean examples, their loss is estimated as the loss on unlabelled texts minus the expected contribution
    of the toxic ones. This estimate becomes negative when the model starts to overfit, in which case the
    step performs gradient ascent on it instead. Term weights are constrained to be non-negative.
    """
    weights = np.append(np.zeros(toxic.width), _logit(prior))
    unlabelled_density, toxic_density = (
        matrix.mean_row(np.ones(matrix.height))[:-1] for matrix in (unlabelled, toxic)
    )
    penalties = (
        config.penalty
        / math.sqrt(toxic.height)
        * np.maximum(unlabelled_density / (prior * toxic_density + _EPSILON), 0.5)
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, config.steps + 1):
        toxic_logits = toxic.times(weights)
        unlabelled_logits = unlabelled.times(weights)
        clean_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, toxic_logits).mean()
        )
        clean_gradient = unlabelled.mean_row(
            _sigmoid(unlabelled_logits)
        ) - prior * toxic.mean_row(_sigmoid(toxic_logits))
        gradient = (
            clean_gradient - prior * toxic.mean_row(_sigmoid(-toxic_logits))
            if clean_risk >= 0
            else -clean_gradient
        )
        gradient[:-1] += penalties
        # Adam (Kingma and Ba, ICLR 2015) with linear learning rate decay.
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _distinct_count_and_duplicate_filter(corpus: DataFrame) -> tuple[int, BloomFilter]:
    """Return the number of distinct text hashes in ``draw`` and a bounded-size Bloom filter of the duplicated ones."""
    hash_counts = corpus.groupBy("draw").count()
    # Hashes that occur once only need to be counted, so group them under a single null key.
    hashes = scratch_table(
        hash_counts.groupBy(when(col("count") > 1, col("draw")).alias("draw")).count()
    )
    distinct_count, duplicate_count = hashes.agg(total("count"), count("draw")).first()
    return distinct_count, BloomFilter.build(
        hashes.select("draw").dropna(), duplicate_count, _DUPLICATE_FILTER_ERROR_RATE
    )


def _select_discriminative_terms(
    examples: DataFrame,
    corpus: DataFrame,
    corpus_size: int,
    duplicate_filter: BloomFilter,
    prior: float,
    config: ToxicityTrainingConfig,
) -> np.ndarray:
    """Select terms that are at least twice as dense in the positive examples as in the clean part of the corpus."""

    def extract_distinct_terms(block: pa.RecordBatch) -> pa.Array:
        _, rows, terms = _extract_terms(block)
        pairs = (
            pd.DataFrame({"row": rows, "term": terms})
            .drop_duplicates()
            .sort_values("row", kind="stable")
        )
        return to_list_array(
            pairs["term"].to_numpy(),
            sizes_to_offsets(np.bincount(pairs["row"], minlength=len(block))),
        )

    example_terms = examples.select(
        explode(
            apply_block_udf(extract_distinct_terms, "array<long>", text=text_bytes())
        ).alias("term")
    )
    candidate_terms = (
        example_terms.groupBy("term").count().where("count > 1").select("term")
    )
    terms = np.sort(candidate_terms.toArrow()["term"].to_numpy())
    if not len(terms) or not corpus_size:
        return terms[:0]
    observed = _sum_term_densities(examples, terms)
    expected = (
        _sum_term_densities(corpus, terms, duplicate_filter)
        / corpus_size
        * examples.count()
    )
    is_overrepresented = (1 - prior) * observed > 2 * (expected - prior * observed)
    log_likelihood_ratio = np.where(
        is_overrepresented,
        observed * np.log(observed / expected) - observed + expected,
        0,
    )
    return terms[log_likelihood_ratio >= config.min_evidence]


def _sum_term_densities(
    documents: DataFrame, terms: np.ndarray, duplicate_filter: BloomFilter | None = None
) -> np.ndarray:
    """Sum each term's density over the distinct texts, adding a small constant to avoid zeros.

    ``duplicate_filter`` must contain the hashes of any duplicated texts. Only texts that match it are shuffled for
    deduplication; the rest are aggregated map-side. False positives are shuffled needlessly but still count once.
    """

    def is_unique(batch: pa.RecordBatch) -> np.ndarray:
        text_hashes = batch["draw"].to_numpy().view(np.uint64)
        return np.isin(
            np.arange(len(batch)), duplicate_filter.passing(text_hashes), invert=True
        )

    def is_text(batch: pa.RecordBatch) -> np.ndarray:
        return batch["text"].is_valid().to_numpy(zero_copy_only=False)

    vocabulary = pd.Index(terms)
    null_long = lit(None).cast("long")
    df = documents.select(
        "draw", *named(text=text_bytes(), place=null_long, sum=null_long)
    )
    if duplicate_filter is not None:
        df = _aggregate_partial_densities(df, vocabulary, is_unique)
    totals = (
        _aggregate_partial_densities(df, vocabulary, is_text)
        .select("place", "sum")
        .toArrow()
    )
    return (
        np.bincount(totals["place"].to_numpy(), totals["sum"].to_numpy(), len(terms))
        + 1
    ) / _FIXED_POINT_SCALE


def _aggregate_partial_densities(
    df: DataFrame,
    vocabulary: pd.Index,
    predicate: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Aggregate the texts matching ``predicate`` into partial sums, and deduplicate the remaining texts.

    Each row holds either a ``text`` and its hash (``draw``), or a vocabulary index (``place``) and its density ``sum``.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            mask = predicate(batch)
            yield batch.filter(~mask).cast(_TEXT_OR_SUM_SCHEMA)
            for block in split_into_blocks([batch.filter(mask)]):
                matrix = _build_density_matrix(block, vocabulary)
                np.add.at(
                    sums,
                    matrix.columns,
                    (matrix.values * _FIXED_POINT_SCALE).astype(np.int64),
                )
        term_indices = np.flatnonzero(sums)
        nulls = pa.nulls(len(term_indices))
        yield pa.record_batch(
            {
                "draw": nulls,
                "text": nulls,
                "place": term_indices,
                "sum": sums[term_indices],
            },
            _TEXT_OR_SUM_SCHEMA,
        )

    partial_df = df.mapInArrow(
        aggregate_partition, "draw long, text binary, place long, sum long"
    )
    return partial_df.groupBy("draw", "text", "place").agg(F.sum("sum").alias("sum"))


def _extract_terms(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count of each text, and the row index and hash of each term occurrence."""
    words = Words(block["text"].to_pylist(), LOWER_ALPHANUMERIC_TABLE)
    word_indices, stems = map(np.concatenate, zip(*map(words.stems, _STEM_BYTES)))
    terms = np.append(words.hashes, ~stems).view(np.int64)
    return words.counts, np.append(words.text_of, words.text_of[word_indices]), terms


def _build_density_matrix(block: pa.RecordBatch, vocabulary: pd.Index) -> TermMatrix:
    """Compute each vocabulary term's frequency per 100 words, saturated so that one repeated term cannot dominate."""
    word_counts, rows, terms = _extract_terms(block)
    columns = vocabulary.get_indexer(terms)
    packed_indices, counts = np.unique(
        ((rows << 32) + columns)[columns >= 0], return_counts=True
    )
    rows = packed_indices >> 32
    columns = packed_indices & 0xFFFFFFFF
    densities = 100 * counts / (word_counts[rows] + _SMOOTHING_WORDS)
    return TermMatrix(
        len(block),
        len(vocabulary),
        rows,
        columns,
        _MAX_DENSITY * np.tanh(densities / _MAX_DENSITY),
    )


def _extract_features(terms: np.ndarray) -> Column:
    vocabulary = pd.Index(terms)

    def compute_features(block: pa.RecordBatch) -> pa.Array:
        matrix = _build_density_matrix(block, vocabulary)
        offsets = sizes_to_offsets(np.bincount(matrix.rows, minlength=len(block)))
        fields = matrix.columns.astype(np.int32), matrix.values.astype(np.float32)
        return pa.StructArray.from_arrays(
            [to_list_array(field, offsets) for field in fields], ["terms", "densities"]
        )

    return apply_block_udf(
        compute_features, "terms array<int>, densities array<float>", text=text_bytes()
    ).alias("features")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logit(probability: float) -> float:
    return math.log(max(probability, _EPSILON) / max(1 - probability, _EPSILON))
