"""Jobs that run the operators on a data directory with ``documents``, ``embeddings``, ``labels`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from touchledger.llm.bpe import Vocabulary, decode, encode
from touchledger.llm.decontamination import flag_contamination
from touchledger.llm.frames import text_or_empty
from touchledger.llm.jaccard import group_similar_documents
from touchledger.llm.language import train_language_model
from touchledger.llm.lattice import group_near_embeddings
from touchledger.llm.licenses import scan_licenses
from touchledger.llm.lines import remove_repeated_lines
from touchledger.llm.quality import train_quality_model
from touchledger.llm.sharding import assign_shards
from touchledger.llm.substrings import remove_repeated_passages
from touchledger.sources.tables import table_path

MIN_QUALITY_SCORE = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. A null id gives null, excluding it from training and holdout."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for each document whether it holds a benchmark item, as it is or with other numbers, names or units."""
    flagged = flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "is_reparameterised"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label by cosine similarity >= 0.98, and mark one per cluster to keep."""
    groups = group_near_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"),
        min_cosine=0.98,
        within="label",
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.85 over four-word shingles."""
    groups = group_similar_documents(
        read_corpus_table(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that match an earlier line exactly or within one word edit."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
        "kept_text",
    )


def compute_token_digests(
    encoded: DataFrame, vocabulary: Vocabulary, *extra_cols: Column
) -> DataFrame:
    """Decode each document and add its token count and the SHA-256 digests of its token ids and decoded text."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    encoded = encoded.select(
        "*",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        *extra_cols,
    )
    decoded = decode(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("decoded_text", 256)).drop(
        "decoded_text"
    )


def compute_round_trip_digests(
    docs: DataFrame, vocabulary: Vocabulary, *extra_cols: Column
) -> DataFrame:
    """Encode the documents and apply :func:`compute_token_digests`."""
    return compute_token_digests(encode(docs, vocabulary), vocabulary, *extra_cols)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both results."""
    return compute_round_trip_digests(
        read_corpus_table(spark, data_dir), Vocabulary.load(folder=tokenizer_dir)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the common license texts and notices found in each document, with their positions."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.select("doc_id", "has_license", "licenses", "license_matches")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of similar byte size, co-locating identical texts."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty("text"))
    )
    return assign_shards(docs, n_shards=24).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, and return word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir), window=13)
    normalised_text = trim(regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def train_and_score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on 80% of the labels, and add ``held_out``, ``score`` and ``predicted`` to all documents."""
    is_held_out = _is_in_fold(0, 5)
    scored = train_quality_model(docs, labels.where(~is_held_out)).score(docs)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.withColumns(
        {"held_out": coalesce(is_held_out, lit(False)), "predicted": predicted}
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, with 20% of the labels held out of training."""
    scored = train_and_score_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    return scored.select("doc_id", "held_out", "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, with 25% of the documents held out of training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _is_in_fold(2, 4)
    predictions = train_language_model(docs.where(~is_held_out)).identify(docs)
    held_out = coalesce(is_held_out, lit(False)).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "code_bits")
