"""Tokenization cache that encodes each distinct word once, for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from tradeloom.llm.arrays import SPACE, RaggedArray

CACHE_CAPACITY = 2**19
MAX_CACHED_CHUNK_BYTES = 32
# Every call rehashes the cached chunks, so it should process this many bytes per entry to amortize the cost.
_BYTES_PER_CACHE_ENTRY = 16


class ChunkCache:
    """Split texts into chunks and cache the token ids of up to ``capacity`` short, frequent chunks.

    Texts are split before a space or line feed that follows a non-whitespace character, between such a line feed and
    an ASCII letter, and between an ASCII letter and a period or comma. Callers pass about ``bytes_per_call`` bytes of
    text per call, so the capacity also bounds working memory.
    """

    def __init__(
        self,
        encode_chunks: Callable[[pa.Array], RaggedArray],
        capacity: int = CACHE_CAPACITY,
    ):
        self._encode_chunks = encode_chunks
        self._capacity = capacity
        self.bytes_per_call = _BYTES_PER_CACHE_ENTRY * capacity
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.empty(0, np.int64)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each UTF-8 encoded text and update the cache."""
        bounds = _chunk_bounds(texts)
        chunks = RaggedArray(texts.values, bounds).to_strings()
        dict_array = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        unique_chunks = dict_array.dictionary
        indices = dict_array.indices[len(self._chunks) :]
        ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_chunks(unique_chunks[len(self._chunks) :]).to_lists(),
            ]
        )
        encoded = RaggedArray.of_lists(ids.take(indices))

        counts = np.bincount(indices.to_numpy(), minlength=len(unique_chunks))
        counts[: len(self._uses)] += self._uses
        cacheable = np.flatnonzero(
            RaggedArray.of_texts(unique_chunks).lengths <= MAX_CACHED_CHUNK_BYTES
        )
        top_indices = cacheable[
            np.argsort(-counts[cacheable], kind="stable")[: self._capacity]
        ]
        self._chunks, self._ids, self._uses = (
            unique_chunks.take(top_indices),
            ids.take(top_indices),
            counts[top_indices],
        )
        return RaggedArray(
            encoded.values, encoded.offsets[np.searchsorted(bounds, texts.offsets)]
        )


def crosses_chunk_boundary(tokens: Sequence[str]) -> bool:
    """Return whether any token spans a chunk boundary, in which case its tokenizer cannot use the cache."""
    texts = RaggedArray.of_texts(pa.array(tokens, pa.string()))
    return not np.isin(_chunk_bounds(texts), texts.offsets).all()


def _chunk_bounds(texts: RaggedArray) -> np.ndarray:
    data = texts.values
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_line_feed = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == SPACE) | is_line_feed[1:]) & (data[:-1] > SPACE)
    # Non-ASCII whitespace has a UTF-8 lead byte of 0xC2 or 0xE1 to 0xE3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[1:-1] |= is_boundary[:-2] & is_line_feed[:-1] & is_letter[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
