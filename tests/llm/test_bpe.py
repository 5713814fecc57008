"""Tests that per-word BPE encoding and decoding exactly match the reference tokenizer."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpora import create_documents_df, random_text
from tests.support import collect_sorted
from touchledger.llm import bpe
from touchledger.llm.bpe import Vocabulary, decode, encode, split_words
from touchledger.sources.tables import create_local_df

CHARACTERS = " \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u200b\0.,'!sa1éà中😀"
FRAGMENTS = (*CHARACTERS, " ", "  ", "'ll", "it", "<|endoftext|>")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def generate_edge_case_texts(count):
    rng = Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]


def reference_token_ids(vocabulary, text):
    return vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_splitting_preserves_token_ids(vocabulary):
    for text in generate_edge_case_texts(3000):
        words = split_words(pa.array([text]))[0].to_pylist()
        assert [
            token_id
            for word in words
            for token_id in reference_token_ids(vocabulary, word)
        ] == reference_token_ids(vocabulary, text), words


def test_encode_matches_tokenizer_and_round_trips(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_BLOCK_BYTES", 1000)
    texts = [
        *generate_edge_case_texts(300),
        None,
        "",
        random_text(Random(1), 3000),
        "x" * 5000,
    ]
    encoded_df = encode(
        create_documents_df(spark, enumerate(texts)), vocabulary
    ).selectExpr("*", "token_ids AS ids")
    assert collect_sorted(
        decode(encoded_df, vocabulary), "doc_id", "ids", "decoded_text"
    ) == [
        (n, reference_token_ids(vocabulary, text), text or "")
        for n, text in enumerate(texts)
    ]


def test_encode_preserves_rows_with_null_or_empty_text(spark, vocabulary):
    encoded_df = encode(
        create_documents_df(spark, [(None, None), (1, ""), (1, "")]), vocabulary
    )
    assert collect_sorted(encoded_df, "doc_id", "token_ids") == [
        (None, []),
        (1, []),
        (1, []),
    ]


def test_decode_matches_tokenizer_on_arbitrary_ids(spark, vocabulary):
    rng = Random(2)
    sequences = [
        [rng.randrange(rng.choice((256, 50_300))) for _ in range(rng.randrange(40))]
        for _ in range(200)
    ]
    sequences += [[50_256], None, [None, 64]]
    tokens_df = create_local_df(
        spark, enumerate(sequences), "id long, token_ids array<int>"
    ).selectExpr("*", "1 AS `a.b`")
    decoded_df = decode(tokens_df, vocabulary)
    assert decoded_df.columns == ["id", "a.b", "decoded_text"]
    assert collect_sorted(decoded_df, "id", "decoded_text") == [
        (
            n,
            vocabulary.tokenizer.decode(
                [i for i in ids or [] if i is not None], skip_special_tokens=False
            ),
        )
        for n, ids in enumerate(sequences)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")
