"""Test the jobs on the sample tables against reference SQL, the tokenizer, and held-out labels."""

from __future__ import annotations

from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import collect_by_id
from tests.support import assert_same_rows, collect_sorted, settings
from touchledger.llm import queries, statements
from touchledger.llm.bpe import Vocabulary


def table(data_dir, name="documents"):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.embedding_duplicates, statements.EMBEDDING_DUPLICATES_SQL),
        (queries.similar_documents, statements.SIMILAR_DOCUMENTS_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=["embeddings", "documents", "passages"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.register(name, table(sample_dir, name))
        assert_same_rows(job(spark, sample_dir), conn.sql(statement).to_arrow_table())


def test_token_digests_match_tokenizer(spark, sample_dir):
    tokenizer = Vocabulary.load().tokenizer
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"}):
        results = collect_by_id(queries.token_round_trip(spark, sample_dir))
    for doc in table(sample_dir).to_pylist():
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        )
        assert results[doc["doc_id"]] == (doc["doc_id"], len(ids), *digests)


def test_flags_contaminated_documents_with_few_false_positives(spark, sample_dir):
    items = table(sample_dir, "benchmark")["text"].to_pylist()
    contaminated = {
        (doc["doc_id"],)
        for doc in table(sample_dir).to_pylist()
        if any(i in doc["text"] for i in items)
    }
    flagged = set(
        collect_sorted(
            queries.benchmark_contamination(spark, sample_dir).where("contaminated"),
            "doc_id",
        )
    )
    assert contaminated and contaminated <= flagged and len(flagged - contaminated) <= 2


def test_shards_are_balanced_by_bytes(spark, sample_dir):
    results = collect_by_id(queries.balanced_shards(spark, sample_dir))
    assert all(
        results[doc["doc_id"]].text_crc32 == crc32(doc["text"].encode())
        for doc in table(sample_dir).to_pylist()
    )
    shard_bytes = np.bincount(
        [row.shard for row in results.values()], [row.size for row in results.values()]
    )
    assert len(shard_bytes) == 24 and shard_bytes.max() < 1.01 * shard_bytes.min()


def copy_with_masked_holdout(
    sample_dir, output_dir, masked_table, column, fold, n_folds, mask_value
):
    """Copy the documents and labels tables, overwriting one column of the held-out rows with a constant."""
    for name in ("documents", "labels"):
        rows = table(sample_dir, name).to_pylist()
        for row in rows:
            if (
                name == masked_table
                and crc32(str(row["doc_id"]).encode()) % n_folds == fold
            ):
                row[column] = mask_value
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_quality_holdout_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    masked_dir = copy_with_masked_holdout(
        sample_dir, tmp_path, "labels", "quality", 0, 5, 0
    )
    results = collect_by_id(queries.quality_scores(spark, masked_dir))
    assert results == collect_by_id(queries.quality_scores(spark, sample_dir))
    labeled_rows = [
        (results[row["doc_id"]], row["quality"])
        for row in table(sample_dir, "labels").to_pylist()
    ]
    assert (
        np.mean([row.predicted == label for row, label in labeled_rows if row.held_out])
        >= 0.95
    )


def test_language_holdout_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    masked_dir = copy_with_masked_holdout(
        sample_dir, tmp_path, "documents", "lang", 2, 4, "xx"
    )
    results = collect_by_id(queries.document_languages(spark, masked_dir))
    labeled_rows = [
        (results[row["doc_id"]], row["lang"]) for row in table(sample_dir).to_pylist()
    ]
    assert "xx" not in {row.lang_pred for row, _ in labeled_rows}
    assert (
        np.mean([row.lang_pred == label for row, label in labeled_rows if row.held_out])
        >= 0.97
    )
