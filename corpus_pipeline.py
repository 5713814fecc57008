"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, decontamination, tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, min_by, size, struct, when, xxhash64

from touchledger.llm.bpe import Vocabulary, encode
from touchledger.llm.decontamination import flag_contamination
from touchledger.llm.frames import checkpoint_to_parquet, workspace
from touchledger.llm.jaccard import group_similar_documents
from touchledger.llm.lines import remove_repeated_lines
from touchledger.llm.queries import (
    read_corpus_table,
    train_and_score_quality,
    compute_token_digests,
)


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """The id and the text, with all other columns inside ``rest``, where no operator's result can replace them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))


def _unpack_extra_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("rest.*", "text").to(docs.schema.toNullable())


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents listed in ``labels`` and drop the documents it rejects.

    Null text is scored as an empty string, and duplicate rows get the same result. Without labels, all rows are kept.
    """
    scored_df = train_and_score_quality(
        _pack_extra_columns(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return _unpack_extra_columns(scored_df.where("predicted = 1"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. Null and blank texts are kept, and duplicate rows get the same result.
    """
    cleaned_df = remove_repeated_lines(_pack_extra_columns(docs))
    is_changed = size("removed_lines") > 0
    cleaned_df = cleaned_df.where(
        ~is_changed | col("kept_text").rlike(r"\S")
    ).withColumn("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length("text")).otherwise(col("rest.n_chars"))
        cleaned_df = cleaned_df.withColumn(
            "rest", col("rest").withField("n_chars", n_chars)
        )
    return _unpack_extra_columns(cleaned_df, docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Ties on ID and text are broken by the lowest hash of the other columns. Null and blank texts never match
    another document.
    """
    representatives_df = group_similar_documents(
        _pack_extra_columns(docs), shingle_words=5, threshold=0.8
    ).where("kept")
    deduped_df = representatives_df.groupBy("doc_id", "text").agg(
        min_by("rest", xxhash64(col("rest").cast("string"))).alias("rest")
    )
    return _unpack_extra_columns(deduped_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item.

    Null and blank texts are kept, and duplicate rows get the same result.
    """
    flagged_df = flag_contamination(
        _pack_extra_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_extra_columns(flagged_df.where("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute ``token_ids`` for each row, plus digests of the IDs and the decoded text. Null text yields no tokens."""
    vocabulary = Vocabulary.load()
    # Materialize first: encoding and decoding in one task would start a second Python worker that the executor retains.
    with workspace(spark, "tokens") as materialize:
        encoded_df = materialize(encode(docs, vocabulary))
    return compute_token_digests(
        encoded_df, vocabulary, col("token_ids").alias("ids")
    ).withColumnRenamed("ids", "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared checkpoint directory and reading it back."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
