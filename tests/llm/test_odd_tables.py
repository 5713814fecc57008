"""Tests that every text operator handles empty input, nulls, very long texts, duplicate rows and extra columns."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpora import create_documents_df, random_text
from touchledger.llm.bpe import Vocabulary, decode, encode
from touchledger.llm.decontamination import flag_contamination
from touchledger.llm.jaccard import group_similar_documents
from touchledger.llm.language import train_language_model
from touchledger.llm.licenses import scan_licenses
from touchledger.llm.lines import remove_repeated_lines
from touchledger.llm.quality import TrainingConfig, train_quality_model
from touchledger.llm.sharding import assign_shards
from touchledger.llm.substrings import remove_repeated_passages

BENCHMARK_ITEM = "what does the keeper of the old lighthouse do when the lamp goes out"
BODY = random_text(Random(0), 60_000)
LONG_TEXT = f"{BODY} {'w' * 100_000} {BENCHMARK_ITEM}. Released under the MIT License."
ROWS = [
    (None, None),
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, " \n\t"),
    *[(4, "twice over")] * 2,
    (4, "other"),
]
ROWS += [(5, f"first {LONG_TEXT}"), (6, f"second {LONG_TEXT}")]
# Column names that collide with the operators' intermediate columns or require quoting.
EXTRA_COLUMNS = (
    "id",
    "digest",
    "block",
    "component",
    "position",
    "group",
    "part",
    "_key",
    "_RESULT",
    "a.b",
    "c `d`",
)

# Each entry is (operator, output column, predicate that the column must satisfy for the second long text).
OPERATORS = {
    "contamination": (
        lambda docs: flag_contamination(
            docs,
            create_documents_df(docs.sparkSession, [(1, BENCHMARK_ITEM)]).toDF(
                "item_id", "text"
            ),
        ),
        "coverage",
        lambda coverage: coverage == 1,
    ),
    "jaccard": (
        group_similar_documents,
        "component_id",
        lambda component_id: component_id == 5,
    ),
    "lines": (remove_repeated_lines, "kept_text", lambda text: text == ""),
    "licenses": (scan_licenses, "licenses", lambda licenses: licenses == ["MIT"]),
    "shards": (
        lambda docs: assign_shards(docs, n_shards=24),
        "size",
        lambda size: size == len(LONG_TEXT.encode()) + 15,
    ),
    "substrings": (
        remove_repeated_passages,
        "kept_text",
        lambda text: text == "second ",
    ),
    "quality": (
        lambda docs: train_quality_model(
            docs,
            docs.selectExpr("doc_id", "doc_id > 4 AS quality"),
            training=TrainingConfig(min_steps=100),
        ).score(docs),
        "score",
        lambda score: score > 0.5,
    ),
    "language": (
        lambda docs: train_language_model(
            docs.withColumn("lang", expr("if(doc_id > 4, 'x', 'y')"))
        ).identify(docs),
        "lang_pred",
        lambda language: language == "x",
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_columns(spark, name):
    operator, column, predicate = OPERATORS[name]
    docs = create_documents_df(spark, ROWS).select(
        "*", *(lit(col_name).alias(col_name) for col_name in (*EXTRA_COLUMNS, column))
    )
    result_df = operator(docs)
    assert result_df.columns[: len(docs.columns)] == docs.columns and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    assert all(row[col_name] == col_name for row in rows for col_name in EXTRA_COLUMNS)
    assert [predicate(row[column]) for row in rows if row.doc_id == 6] == [True]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    operator, column, _ = OPERATORS[name]
    assert operator(create_documents_df(spark, [])).select(column).collect() == []


def test_encode_and_decode_handle_empty_input(spark):
    vocabulary = Vocabulary.load()
    assert (
        decode(encode(create_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )
