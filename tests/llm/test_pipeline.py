"""Tests that each corpus pipeline stage removes exactly the content it targets. All text is synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from tests.llm.corpora import collect_by_id, apply_random_edits, random_text
from tests.support import collect_sorted
from touchledger.llm.bpe import Vocabulary
from touchledger.llm.frames import checkpoint_to_parquet
from touchledger.sources.tables import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = Random(0)
CLEAN_TEXTS = [random_text(RNG, 200) for _ in range(60)]
ITEM = random_text(RNG, 20)
FOOTER = random_text(RNG, 10)
LOW_QUALITY_TEXTS = {
    100 + n: random_text(RNG, 80).replace(" ", "### ") for n in range(30)
}
TEXTS = {
    **dict(enumerate(CLEAN_TEXTS)),
    **LOW_QUALITY_TEXTS,
    0: f"{CLEAN_TEXTS[0]}\n{FOOTER}",
    1: f"{CLEAN_TEXTS[1]}\n{apply_random_edits(RNG, FOOTER, 1)}",
    2: f"{CLEAN_TEXTS[2]} {ITEM}",
    70: CLEAN_TEXTS[3],
    71: apply_random_edits(RNG, CLEAN_TEXTS[4], 3),
}


def create_corpus_df(spark, rows):
    return create_local_df(
        spark,
        [(n, text, "xx", None, text and len(text) or 0) for n, text in rows],
        DOCUMENTS_SCHEMA,
    )


def write_corpus_dir(spark, output_dir, labels):
    create_corpus_df(spark, TEXTS.items()).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_local_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_pipeline_tokenizes_only_clean_texts(spark, tmp_path):
    rows_by_id = collect_by_id(
        run(
            spark,
            write_corpus_dir(
                spark, tmp_path, [(n, int(n not in LOW_QUALITY_TEXTS)) for n in TEXTS]
            ),
        )
    )
    expected = {
        n: TEXTS[0] if n == 0 else text for n, text in enumerate(CLEAN_TEXTS) if n != 2
    }
    tokenizer = Vocabulary.load().tokenizer
    assert {
        n: tokenizer.decode(row.token_ids) for n, row in rows_by_id.items()
    } == expected


@pytest.fixture(scope="module")
def unlabelled_dir(spark, tmp_path_factory):
    return write_corpus_dir(spark, tmp_path_factory.mktemp("unlabelled"), [])


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, unlabelled_dir):
    rows = [
        (None, None),
        (1, None),
        (2, ""),
        (3, "twice\nover"),
        (3, "twice\nover"),
        (4, "over\né"),
        (None, "no id"),
    ]
    extra_columns = (
        "score",
        "predicted",
        "kept",
        "kept_text",
        "contaminated",
        "rest",
        "token_ids",
        "a.b",
    )
    docs = create_corpus_df(spark, [*rows, (5, random_text(RNG, 20_000))]).select(
        "*", *(lit(name).alias(name) for name in extra_columns)
    )
    expected_dtypes = docs.dtypes
    for name, stage in STAGES[:-1]:
        docs = checkpoint_to_parquet(stage(spark, docs, unlabelled_dir), name)
        assert docs.dtypes == expected_dtypes
    assert all(row[name] == name for row in docs.collect() for name in extra_columns)
    assert collect_sorted(docs, "doc_id", "text", "n_chars")[:-1] == [
        *[(None, None, 0), (None, "no id", 5), (1, None, 0), (2, "", 0)],
        *[(3, "twice\nover", 10), (4, "é", 1)],
    ]
    token_counts = collect_sorted(
        STAGES[-1][1](spark, docs, unlabelled_dir), "doc_id", "n_tokens"
    )
    assert [count > 0 for _, count in token_counts] == [
        False,
        True,
        False,
        False,
        True,
        True,
        True,
    ]


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_empty_input_returns_empty_output(spark, unlabelled_dir, name, stage):
    assert (
        checkpoint_to_parquet(
            stage(spark, create_corpus_df(spark, []), unlabelled_dir), name
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", ["line_dedup", "bpe_tokens"])
def test_final_stage_plan_uses_one_python_worker_per_task(
    spark, unlabelled_dir, capsys, name
):
    dict(STAGES)[name](
        spark, create_corpus_df(spark, [(1, CLEAN_TEXTS[0])]), unlabelled_dir
    ).explain()
    assert len(re.findall("ArrowEvalPython|InArrow", capsys.readouterr().out)) == 1
