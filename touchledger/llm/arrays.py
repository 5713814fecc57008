"""Vectorized array helpers for tokenizing and hashing batches of text without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand the sizes of consecutive groups into one group id per element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of identical rows across equal-length columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a list column. Null lists are treated as empty."""
    return (
        pc.list_flatten(column).to_numpy(),
        pc.list_value_length(column).fill_null(0).to_numpy(),
    )


def slice_by_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of at most ``chunk_bytes`` bytes plus one text each, to bound task memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return [
        slice(start, end)
        for start, end in pairwise(
            run_offsets(counts_to_offsets(sizes)[:-1] // chunk_bytes).tolist()
        )
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield each batch in chunks, split by applying ``slice_by_bytes`` to its ``text`` column."""
    for batch in batches:
        for chunk_slice in slice_by_bytes(batch["text"], chunk_bytes):
            yield batch[chunk_slice]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and their offsets into it. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from a byte buffer and offsets. This is the inverse of ``to_utf8_buffer``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[positions] & masks[np.minimum(bytes_left, 8)])
            + bytes_left.astype(np.uint64) * HASH_MULTIPLIER
        )

    hashes = hash_blocks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    n_extra_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], n_extra_blocks) + 8 * concat_ranges(
        1, n_extra_blocks
    )
    hashes[long_spans] += np.add.reduceat(
        hash_blocks(positions, np.repeat(ends[long_spans], n_extra_blocks) - positions),
        counts_to_offsets(n_extra_blocks)[:-1],
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        windows *= HASH_MULTIPLIER
        windows += hashes[offset : offset + n_windows]
    return mix64(windows)


def distinct_per_group(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the keys within each consecutive group, and return them with their group ids."""
    keys = keys.copy()
    group_ids = counts_to_group_ids(counts)
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        keys[start:end].sort()
    run_starts = run_offsets(keys, group_ids)[:-1]
    return keys[run_starts], group_ids[run_starts]


@dataclass(frozen=True)
class WordSpans:
    """Words delimited by ASCII whitespace in a batch of texts, stored as byte spans of ``data``.

    The words of text ``i`` have indices from ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> WordSpans:
        """Split texts into words, lowercasing ASCII letters first if ``lower`` is set."""
        data, text_offsets = to_utf8_buffer(texts)
        if lower:
            data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)
