"""Byte-level BPE tokenization that encodes each distinct word in the corpus only once.

Each block of texts is split into words and dictionary-encoded. The dictionaries are shuffled into buckets by word
hash. Each bucket deduplicates and encodes its words, then returns the token ids to the requesting blocks, where they
are joined back by dictionary index. Even the most frequent word is therefore shuffled only once per block.

Dictionaries, indices and token ids are stored as compressed binary values, since plain rows would be several times
the size of the corpus. Blocks are written to a bucketed table, so the indices are never shuffled.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    struct,
    when,
)
from tokenizers import Tokenizer

from touchledger.llm.arrays import (
    counts_to_offsets,
    iter_chunks,
    flatten_list_array,
    hash_spans,
    is_space,
    to_list_array,
    run_offsets,
    slice_by_bytes,
    from_utf8_buffer,
    to_utf8_buffer,
)
from touchledger.llm.frames import checkpoint_bucketed, text_or_empty
from touchledger.session import get_shuffle_partitions
from touchledger.sources.tables import create_local_df

_BLOCK_BYTES = 8 << 20
_BUCKET_BYTES = 16 << 20
_ENCODE_BYTES = 1 << 16
_MAX_VOCABULARY = 1 << 20
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
# Non-ASCII Unicode whitespace code points.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words that can be encoded independently, and return them with the word count per text.

    Uses a subset of the boundaries at which the byte-level pre-tokenizer always splits: the start of a whitespace run,
    and between an ASCII letter and a period or comma. The tokenizer applies the remaining splits within each word.
    """
    data, text_offsets = to_utf8_buffer(texts)
    space_mask, lowercased = is_space(data), data | 32
    after_letter = ((lowercased >= ord("a")) & (lowercased <= ord("z")))[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (space_mask[1:] & ~space_mask[:-1]) | (
        after_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    )

    non_ascii_ends = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    suffixes = sum(
        data[np.maximum(non_ascii_ends - lag, 0)].astype(np.int64) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    utf8_spaces = [
        int.from_bytes(chr(code_point).encode()) for code_point in _UNICODE_SPACES
    ]
    is_boundary[
        non_ascii_ends[
            np.isin(suffixes, utf8_spaces) | np.isin(suffixes & 0xFFFF, utf8_spaces)
        ]
    ] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_utf8_buffer(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer, without truncation or padding."""

    tokenizer: Tokenizer

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> Vocabulary:
        """Load a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        Raises ``ValueError`` if encoding word by word could give different token ids than encoding the whole text.
        """
        config_json = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        config = json.loads(config_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        supports_word_encoding = (
            config["normalizer"] is None
            and pre_tokenizer.get("type")
            == (config["decoder"] or {}).get("type")
            == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["model"].get("dropout")
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and (
                split_words(
                    pa.array([token["content"] for token in added_tokens], pa.string())
                )[1]
                == 1
            ).all()
        )
        tokenizer = Tokenizer.from_str(config_json)
        if not supports_word_encoding or tokenizer.get_vocab_size() > _MAX_VOCABULARY:
            raise ValueError(
                f"{name} is not a plain byte-level BPE tokenizer of at most {_MAX_VOCABULARY} ids."
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer)

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table that maps each token ``id`` to its raw bytes (``piece``)."""
        # In tokens, printable Latin-1 bytes map to themselves and the rest to consecutive code points from U+0100.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        non_printable = sorted(set(range(256)) - set(printable))
        char_to_byte = {chr(byte): byte for byte in printable} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }
        rows = [
            (
                token_id,
                (
                    bytes(map(char_to_byte.get, token))
                    if set(token) <= char_to_byte.keys()
                    else token.encode()
                ),
            )
            for token, token_id in self.tokenizer.get_vocab().items()
        ]
        return create_local_df(spark, rows, "id int, piece binary")


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, splitting them into byte planes first because the high bytes are mostly zero."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(cell: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(cell.as_buffer()), np.uint8
    ).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<i4").ravel()


def _split_blocks(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one dictionary-encoded row per block. The dictionary is sorted by frequency to keep most indices small."""
    for block_index, block in enumerate(iter_chunks(batches, _BLOCK_BYTES)):
        words, counts = zip(
            *(
                split_words(block["text"][chunk_slice])
                for chunk_slice in slice_by_bytes(block["text"])
            ),
            strict=True,
        )
        encoded = pa.concat_arrays(words).dictionary_encode()
        frequency_order = np.argsort(
            -np.bincount(encoded.indices.to_numpy()), kind="stable"
        )
        dictionary = encoded.dictionary.take(frequency_order).cast(pa.binary())
        data, word_offsets = to_utf8_buffer(dictionary)
        bucket_ids = (
            hash_spans(data, word_offsets[:-1], word_offsets[1:]) % buckets
        ).astype(np.int32)
        bucket_order = np.argsort(bucket_ids, kind="stable")
        bucket_offsets = run_offsets(bucket_ids[bucket_order])
        bucket_words = pc.binary_join(
            to_list_array(dictionary.take(bucket_order), np.diff(bucket_offsets)),
            _SEPARATOR,
        )
        compressed = pa.array(
            [zstandard.compress(payload.as_buffer()) for payload in bucket_words],
            pa.binary(),
        )
        requests = pa.StructArray.from_arrays(
            [bucket_ids[bucket_order[bucket_offsets[:-1]]], compressed],
            ["bucket", "words"],
        )
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_index],
                "keys": to_list_array(block["key"], [len(block)]),
                "word_counts": [_compress_ints(np.concatenate(counts))],
                "positions": [
                    _compress_ints(
                        np.argsort(frequency_order).astype(np.int32)[
                            encoded.indices.to_numpy()
                        ]
                    )
                ],
                "homes": [_compress_ints(bucket_ids)],
                "requests": to_list_array(requests, [len(requests)]),
            }
        )


def _encode_bucket(requests: pa.Table, tokenizer: Broadcast) -> pa.Table:
    """Encode each distinct word in a bucket once, and return the token ids of the words each block requested."""
    payloads = pa.array(
        [zstandard.decompress(cell.as_buffer()) for cell in requests["words"]],
        pa.large_binary(),
    )
    requested_words = pc.split_pattern(payloads, _SEPARATOR)
    dict_encoded = requested_words.flatten().dictionary_encode()
    words = dict_encoded.dictionary.cast(pa.large_string())
    ids = []
    lengths = []
    for chunk_slice in slice_by_bytes(words, _ENCODE_BYTES):
        encoding = tokenizer.value.encode(
            words[chunk_slice].to_pylist(),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids.append(np.array(encoding.ids, np.int32))
        lengths.append(
            np.bincount(encoding.word_ids, minlength=len(words[chunk_slice]))
        )
    ids_per_word = to_list_array(np.concatenate(ids), np.concatenate(lengths)).take(
        dict_encoded.indices
    )
    block_results = [
        flatten_list_array(ids_per_word[start:end])
        for start, end in pairwise(requested_words.offsets.to_pylist())
    ]
    return pa.table(
        {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "ids": [_compress_ints(token_ids) for token_ids, _ in block_results],
            "lengths": [
                _compress_ints(token_counts) for _, token_counts in block_results
            ],
        }
    )


def _assemble_token_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Assemble the token ids of each text in a block from the token ids of its words."""
    answers = answers.sort_by("bucket")
    empty = np.empty(0, np.int32)
    ids, lengths = (
        np.concatenate([empty, *map(_decompress_ints, answers[name])])
        for name in ("ids", "lengths")
    )
    result_indices = np.argsort(
        np.argsort(_decompress_ints(block["homes"][0]), kind="stable")
    ).astype(np.int32)
    ids_per_word = to_list_array(ids, lengths).take(
        result_indices[_decompress_ints(block["positions"][0])]
    )
    text_offsets = ids_per_word.offsets.take(
        counts_to_offsets(_decompress_ints(block["word_counts"][0]))
    )
    return pa.table(
        {
            "key": block["keys"][0].values,
            "ids": pa.ListArray.from_arrays(text_offsets, ids_per_word.values),
        }
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id and the ``token_ids`` of its full text. No special tokens are added.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Document ids are only passed
    through, so they may be null or duplicated. Other columns are dropped. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col(id_col).alias("key"), make_valid_utf8(text_or_empty(text_col)).alias("text")
    )
    key_type = texts.schema["key"].dataType.simpleString()
    total_bytes = docs.agg(F.sum(octet_length(text_col))).first()[0] or 0
    buckets = max(get_shuffle_partitions(spark), math.ceil(total_bytes / _BUCKET_BYTES))
    blocks = texts.mapInArrow(
        partial(_split_blocks, buckets=buckets),
        f"block long, keys array<{key_type}>, word_counts binary, positions binary, homes binary, "
        "requests array<struct<bucket int, words binary>>",
    )
    blocks = checkpoint_bucketed(blocks, "word_blocks", "block", 2 * buckets)
    tokenizer = spark.sparkContext.broadcast(vocabulary.tokenizer)
    requests = blocks.select("block", inline("requests")).groupBy("bucket")
    encoded_words = requests.applyInArrow(
        lambda bucket: _encode_bucket(bucket, tokenizer),
        "block long, bucket int, ids binary, lengths binary",
    )
    cogrouped = (
        blocks.drop("requests").groupBy("block").cogroup(encoded_words.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        _assemble_token_ids, f"key {key_type}, ids array<int>"
    ).toDF(id_col, "token_ids")


def _decode_batch(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Decode the rows in a batch to text. The batch must contain the pieces for all of their token ids."""
    rows = pieces["row"].drop_null()
    ids = rows.field("ids")
    data, piece_offsets = to_utf8_buffer(
        pieces["piece"].take(pc.index_in(ids.flatten(), pieces["id"]))
    )
    text_offsets = piece_offsets[
        counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ]
    texts = [
        data[start:end].tobytes().decode(errors="replace")
        for start, end in pairwise(text_offsets.tolist())
    ]
    return pa.record_batch(
        {"row": rows.field("others"), "text": pa.array(texts, pa.string())}
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode texts that may span batches. Each text's pieces must be contiguous, with ``row`` set on the first."""
    pending = []
    for batch in batches:
        for last_text_start in np.flatnonzero(batch["row"].is_valid())[-1:]:
            yield _decode_batch(pa.concat_batches([*pending, batch[:last_text_start]]))
            pending, batch = [], batch[last_text_start:]
        pending.append(batch)
    if pending:
        yield _decode_batch(pa.concat_batches(pending))


def decode(
    rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Replace the token id column with ``decoded_text``, keeping special tokens.

    Each row's distinct ids are broadcast-joined to the vocabulary, which keeps them contiguous and avoids a shuffle.
    Null or empty lists decode to an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD. All rows are preserved, including duplicates. Empty input returns an empty DataFrame.
    """
    passthrough_cols = rows.drop(ids_col, "decoded_text").columns
    aliased_cols = [
        col("`" + name.replace("`", "``") + "`").alias(f"c{i}")
        for i, name in enumerate(passthrough_cols)
    ]
    tokens = rows.select(
        *aliased_cols,
        col(ids_col).cast("array<int>").alias("ids"),
        posexplode_outer(array_distinct(ids_col)).alias("position", "id"),
    )
    aliases = tokens.columns[: len(passthrough_cols)]
    row = when(
        coalesce("position", lit(0)) == 0,
        struct(struct("position", *aliases).alias("others"), "ids"),
    )
    pieces = tokens.join(broadcast(vocabulary.pieces(rows.sparkSession)), "id", "left")
    pieces = pieces.select(row.alias("row"), "id", "piece")
    texts = pieces.mapInArrow(
        _decode_batches,
        pieces.selectExpr("row.others AS row", "string(piece) AS text").schema,
    )
    return texts.select(*(f"row.{name}" for name in aliases), "text").toDF(
        *passthrough_cols, "decoded_text"
    )
