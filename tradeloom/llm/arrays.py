"""Numpy building blocks for the work inside a task: rows of varying length, words and hashes."""

from collections.abc import Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Which bytes belong to a word: all but ASCII white space, or only letters, digits and non-ASCII characters.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
SPACE = ord(" ")

# Odd 64-bit multipliers: the golden ratio, and the two of the SplitMix64 finalizer.
_BASE = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_HASH_BATCH_SIZE = 2**15


class RaggedArray:
    """Rows of varying length in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """The UTF-8 bytes of each text. A null is empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """The numbers of each list. A null is empty."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def part(self, rows: slice) -> Self:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return type(self)(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """New rows copied from these stretches of the flat values, which may overlap."""
        return type(self)(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_strings(self) -> pa.Array:
        return self.to_binary().view(pa.string())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Running totals, beginning with zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, joined."""
    offsets = lengths_to_offsets(lengths)
    joined = np.repeat(starts - offsets[:-1], lengths)
    joined += np.arange(offsets[-1])
    return joined


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of rows that weigh at most ``limit`` together. A heavier row is a run of its own."""
    totals, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before in any column. The first row does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def code_points(texts: pa.Array) -> RaggedArray:
    """The characters of each text, which must be valid UTF-8. A null is empty."""
    characters = np.frombuffer(
        RaggedArray.of_texts(texts).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return RaggedArray(
        characters, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
    )


def word_bounds(
    texts: RaggedArray, word_bytes: np.ndarray = NOT_SPACE
) -> tuple[RaggedArray, np.ndarray]:
    """Where the words of each text start in the flat bytes, and where they end."""
    inside = word_bytes.take(texts.values)
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[texts.offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return RaggedArray(starts, np.searchsorted(starts, texts.offsets)), ends


def split_words(
    texts: RaggedArray, word_bytes: np.ndarray = NOT_SPACE
) -> tuple[RaggedArray, np.ndarray]:
    """All words as rows, each followed by one space, and the offsets of each text's words among them."""
    padded = np.insert(texts.values, texts.offsets[1:], SPACE)
    inside = word_bytes.take(padded)
    after_word = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    padded[after_word], inside[after_word] = SPACE, True
    values = padded[inside]
    words = RaggedArray(
        values, np.concatenate([[0], np.flatnonzero(values == SPACE) + 1])
    )
    return words, np.searchsorted(after_word, texts.offsets + np.arange(len(texts) + 1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    values = values ^ (values >> 30)
    values *= np.uint64(_MIX_1)
    values ^= values >> 27
    values *= np.uint64(_MIX_2)
    values ^= values >> 31
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The polynomial hash of every ``width`` consecutive values, built by doubling. Use its high bits."""
    single = np.multiply(values, np.uint64(_MIX_1), dtype=np.uint64)
    hashes, covered = single, 1
    for bit in bin(width)[3:]:
        doubled = hashes[:-covered] * np.uint64(pow(_BASE, covered, 2**64))
        doubled += hashes[covered:]
        hashes, covered = doubled, 2 * covered
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_BASE) + single[covered:]
            covered = covered + 1
    return hashes


def ngram_buckets(values: np.ndarray, width: int, bits: int) -> np.ndarray:
    """The highest ``bits`` of :func:`rolling_hashes`, at most 31. The full hashes are only ever held for a stretch."""
    buckets = np.empty(max(len(values) - width + 1, 0), np.int32)
    for at in range(0, len(buckets), _HASH_BATCH_SIZE):
        stretch = values[at : at + _HASH_BATCH_SIZE + width - 1]
        buckets[at : at + _HASH_BATCH_SIZE] = rolling_hashes(stretch, width) >> (
            64 - bits
        )
    return buckets


def row_hashes(rows: RaggedArray) -> np.ndarray:
    """A 64-bit hash of each row of bytes, taken eight bytes at a time. No row may be empty."""
    padded = np.concatenate([rows.values, np.zeros(8, np.uint8)])
    eight_bytes = np.ndarray(len(rows.values), "<u8", padded, strides=(1,))
    counts = (rows.lengths + 7) // 8
    at = np.repeat(rows.offsets[:-1], counts) + 8 * concat_ranges(0, counts)
    left = (np.repeat(rows.offsets[1:], counts) - at).astype(np.uint64)
    own_bytes = eight_bytes[at] << (8 * (8 - np.minimum(left, 8)))
    return np.add.reduceat(
        mix64(own_bytes + left * np.uint64(_BASE)), lengths_to_offsets(counts)[:-1]
    )


def word_hashes(texts: RaggedArray, word_bytes: np.ndarray = NOT_SPACE) -> RaggedArray:
    """Each text as the hashes of its words."""
    words, offsets = split_words(texts, word_bytes)
    return RaggedArray(row_hashes(words), offsets)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)
