"""Encoding and decoding with a SentencePiece BPE model, without applying merges to the input text.

Any contiguous token sequence in an encoding is itself the encoding of the text it covers. Each prefix of a text
therefore has exactly one possible last token: among the Aho-Corasick matches ending at that position, the one that is
compatible with the last token of the preceding prefix. The token ids are recovered by backtracking through this
table. See van Antwerpen and Neubeck, "So many tokens, so little time" (2024).
"""

import math
import re
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tradeloom.llm.arrays import SPACE, RaggedArray, lengths_to_offsets
from tradeloom.llm.chunk_cache import ChunkCache, crosses_chunk_boundary
from tradeloom.llm.documents import sanitize_text
from tradeloom.llm.tasks import broadcast_object, make_text_udf, text_slices

SPACE_MARKER = "▁"
_CHUNK_CACHE_SIZE = 2**17
_PAIR_CACHE_SIZE = 2**19
# Detects models that normalize characters or trim whitespace: they change this text beyond adding space markers.
_NORMALIZER_PROBE = "A ﬁ  \t\nＡ "


class PrefixTableEncoder:
    """Encodes short texts given a vocabulary's pieces and scores by id. Unknown characters fall back to bytes."""

    def __init__(
        self, pieces: dict[int, str], scores: list[float], byte_ids: list[int]
    ):
        self._pieces = pieces
        self._byte_ids = byte_ids
        self._no_piece = len(scores)
        self._score = {piece: scores[token_id] for token_id, piece in pieces.items()}
        self._histories = {
            token_id: self._merge_history(piece) for token_id, piece in pieces.items()
        }
        self._tested: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token_id, piece in pieces.items():
            # Skip unreachable pieces: if a piece's own text does not merge into it, it can never be emitted.
            if self._histories[token_id][-1][0] == piece:
                self._automaton.add_word(piece, (token_id, len(piece)))
        self._automaton.make_automaton()

    def __call__(self, chunks: pa.Array) -> RaggedArray:
        ids, lengths = [], []
        for chunk in chunks.to_numpy(zero_copy_only=False):
            encoded = self._read_backwards(chunk, self._last_tokens(chunk))
            ids += encoded
            lengths.append(len(encoded))
        return RaggedArray(np.array(ids, np.int32), lengths_to_offsets(lengths))

    def _last_tokens(self, text: str) -> list[int]:
        """Return the last token of each prefix's encoding, indexed by prefix length."""
        no_piece = self._no_piece
        pair_cache = self._tested
        resolved_end = -1
        last_tokens = [no_piece] * (len(text) + 1)
        for end, (token, length) in self._automaton.iter(text):
            if end == resolved_end:
                continue
            prev_token = last_tokens[end + 1 - length]
            is_compatible = prev_token == no_piece or pair_cache.get(
                prev_token * no_piece + token
            )
            if is_compatible is None:
                if len(pair_cache) >= _PAIR_CACHE_SIZE:
                    pair_cache.clear()
                is_compatible = pair_cache[prev_token * no_piece + token] = (
                    self.compatible(prev_token, token)
                )
            if is_compatible:
                last_tokens[end + 1], resolved_end = token, end
        return last_tokens

    def _read_backwards(self, text: str, last_tokens: list[int]) -> list[int]:
        ids, end = [], len(text)
        while end:
            if (token := last_tokens[end]) == self._no_piece:
                end -= 1
                ids += [self._byte_ids[byte] for byte in reversed(text[end].encode())]
            else:
                end -= len(self._pieces[token])
                ids.append(token)
        return ids[::-1]

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to exactly those two tokens.

        Replays both merge histories, highest score first and leftmost on ties, and checks that no merge across the
        token boundary ever takes priority.
        """
        left_steps = iter(self._histories[left])
        right_steps = iter(self._histories[right])
        (_, left_edge, left_score), (right_edge, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._score.get(left_edge + right_edge, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_edge, _, right_score = next(right_steps)
            elif left_score > -math.inf:
                _, left_edge, left_score = next(left_steps)
            else:
                return True

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Run BPE on a piece's characters and return (first symbol, last symbol, next merge score) for each step."""
        symbols, history = list(piece), []
        while True:
            scores = [
                self._score.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return history
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]


class PieceDecoder:
    """Decodes token ids to text, given each id's bytes and whether it is a piece with a leading space."""

    def __init__(self, token_bytes: list[bytes], has_leading_space: list[bool]):
        self._surfaces = pa.array(token_bytes, pa.binary())
        self._opens_word = np.array(has_leading_space)

    def __call__(self, column: pa.Array) -> pa.Array:
        ids = RaggedArray.of_lists(column)
        pieces = RaggedArray.of_texts(self._surfaces.take(ids.values))
        offsets = pieces.offsets[ids.offsets]
        # Strip the dummy prefix space added during encoding, but only if it comes from a piece, not a fallback byte.
        starts = offsets[:-1][np.diff(offsets) > 0]
        strip_idx = starts[
            self._opens_word[
                ids.values[np.searchsorted(pieces.offsets, starts, "right") - 1]
            ]
        ]
        texts = RaggedArray(
            np.delete(pieces.values, strip_idx),
            offsets - np.searchsorted(strip_idx, offsets),
        ).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped]
            )


class PieceCodec:
    """Tokenizer whose ids and decoded text match the sentencepiece library, without BOS/EOS ids or sampling.

    Requires a BPE model with byte fallback and no normalization other than the dummy prefix space; any other model
    raises ``ValueError``. Only the vocabulary is loaded, and the model file is only read on the driver.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = [token_id for token_id in ids if model.is_byte(token_id)]
        special_ids = {
            token_id
            for token_id in ids
            if model.is_control(token_id) or model.is_unknown(token_id)
        }
        pieces = {
            i: model.id_to_piece(i).replace(SPACE_MARKER, " ")
            for i in sorted({*ids} - special_ids - {*byte_ids})
        }
        scores = [model.get_score(token_id) for token_id in ids]
        is_supported = (
            len(byte_ids) == 256
            and model.normalize(_NORMALIZER_PROBE)
            == f" {_NORMALIZER_PROBE}".replace(" ", SPACE_MARKER)
            and all(
                scores[token_id].is_integer() and not model.is_unused(token_id)
                for token_id in pieces
            )
            and not crosses_chunk_boundary(list(pieces.values()))
            and not any("\n" in piece for piece in pieces.values() if len(piece) > 1)
            and set(chain(*pieces.values())) <= set(pieces.values())
        )
        if not is_supported:
            raise ValueError(
                f"{model_file} is not a word-wise BPE model with byte fallback and no normalization"
            )
        token_bytes = {token_id: piece.encode() for token_id, piece in pieces.items()}
        token_bytes |= {
            token_id: model.decode([token_id]).encode() for token_id in special_ids
        }
        token_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
        }
        self.decode = PieceDecoder(
            [token_bytes[i] for i in ids],
            [pieces.get(i, "").startswith(" ") for i in ids],
        )
        self._cache = ChunkCache(
            PrefixTableEncoder(pieces, scores, byte_ids), _CHUNK_CACHE_SIZE
        )
        self.bytes_per_call = self._cache.bytes_per_call

    def encode(self, column: pa.Array) -> pa.Array:
        texts = RaggedArray.of_texts(column)
        if SPACE_MARKER.encode() in texts.values.tobytes():
            texts = RaggedArray.of_texts(
                pc.replace_substring(column, SPACE_MARKER, " ")
            )
        non_empty = texts.lengths > 0
        prefixed = np.insert(texts.values, texts.offsets[:-1][non_empty], SPACE)
        return self._cache.encode(
            RaggedArray(prefixed, texts.offsets + lengths_to_offsets(non_empty))
        ).to_lists()


def encode_pieces(
    docs: DataFrame, codec: PieceCodec, *, output: str = "ids"
) -> DataFrame:
    """Add the token ids of each full text as ``output``, overwriting any existing column. No shuffle is needed.

    The result depends only on the text: null and empty texts give an empty array, and duplicate rows get the same ids.
    """
    bc_codec = broadcast_object(docs.sparkSession, codec)
    encode_udf = make_text_udf(
        lambda texts: bc_codec.value.encode(texts), "array<int>", codec.bytes_per_call
    )
    return docs.withColumn(output, encode_udf(sanitize_text("text")))


def decode_pieces(
    df: DataFrame, codec: PieceCodec, *, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Add the decoded text of each id array as ``output``, overwriting any existing column. No shuffle is needed.

    A null array decodes to an empty string, BOS/EOS ids are skipped, and each invalid UTF-8 byte becomes U+FFFD.
    """
    bc_decoder = broadcast_object(df.sparkSession, codec.decode)
    return df.withColumn(
        output,
        make_text_udf(lambda id_lists: bc_decoder.value(id_lists), "string")(ids),
    )


def encode_and_decode(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add ``ids`` and ``decoded`` in a single UDF, equivalent to :func:`encode_pieces` then :func:`decode_pieces`."""
    bc_codec = broadcast_object(docs.sparkSession, codec)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = bc_codec.value.encode(texts)
        decoded = pa.concat_arrays(
            [bc_codec.value.decode(ids[rows]) for rows in text_slices(ids)]
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    result = make_text_udf(
        round_trip, "ids array<int>, decoded string", codec.bytes_per_call
    )(sanitize_text("text"))
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
