"""Convert raw documents to training tokens: filter toxic text, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. All but the last return their input
columns, including any extra ones. No stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from callsieve.llm.decontamination import drop_contaminated
from callsieve.llm.encoding import vocabulary_path
from callsieve.llm.jobs import PIECE_MODEL, train_toxicity_model, read_corpus_table
from callsieve.llm.piece_sampling import sample_pieces
from callsieve.llm.rows import ROW_COLUMN, unpack_rows
from callsieve.llm.simhash import drop_near_duplicates
from callsieve.llm.suffix_dedup import cut_repeated_passages
from callsieve.llm.text_statistics import WORD_PATTERN
from callsieve.llm.toxicity import drop_toxic
from callsieve.sources.scratch import ScratchChain, scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and drop rows whose text it flags. Null text is treated as empty."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate cluster. Identical rows form a cluster, as do null and blank texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, recompute ``n_chars`` and drop documents that lose all their words.

    Other rows are unchanged, including null and empty texts. Rows with the same ID and text get the same result.
    """
    metadata_struct = struct("*").withField("text", lit("")).alias(ROW_COLUMN)
    deduped_df = cut_repeated_passages(docs.select("doc_id", "text", metadata_struct))
    is_unchanged = col("n_removed_words") == 0
    n_chars = when(is_unchanged, col(ROW_COLUMN)["n_chars"]).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return unpack_rows(
        filtered_df, doc_id=col("doc_id"), text=col("text"), n_chars=n_chars
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, adding or replacing ``ids``, ``n_tokens`` and ``lossless``. Null text yields no tokens."""
    return sample_pieces(docs, vocabulary_path(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet in the shared directory.

    Once a stage is written, its intermediate tables and the previous stage's output are deleted, so the shared
    directory holds at most two copies of the corpus at any time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_chain = ScratchChain(spark)
    for _, stage in STAGES:
        with scratch_chain.step():
            docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
