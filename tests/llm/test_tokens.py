"""Test encoding, decoding and token files against the reference tokenizer libraries and for lossless round trips."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tradeloom.llm.arrays import RaggedArray
from tradeloom.llm.chunk_cache import ChunkCache
from tradeloom.llm.patched_blocks import pack, unpack
from tradeloom.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from tradeloom.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    PIECE_MODEL,
    resolve_tokenizer_path,
)
from tradeloom.llm.token_files import (
    ByteLevelEncoder,
    read_token_files,
    read_token_range,
    write_token_files,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\r",
    "\t",
    "▁",
    " ",
    " ",
    "<s>",
    "<|endoftext|>",
    "'s",
    "aaa",
    "==",
]
COMMON_FRAGMENTS = ["the", "Ing", "é", "12", ".", ","]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, *COMMON_FRAGMENTS]) | st.text(max_size=4)
    ).map("".join)
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def byte_level():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def small_cache():
    return ChunkCache(
        ByteLevelEncoder(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)), capacity=20
    )


@settings(deadline=None, max_examples=200)
@given(texts=TEXTS_STRATEGY)
def test_codec_matches_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_encodes_repeated_characters_with_tied_merges(codec, library):
    texts = [
        f"{affix}{char * count}{affix}"
        for char in " -=a.*\r"
        for count in range(70)
        for affix in ("", "x")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_decodes_non_canonical_id_sequences(codec, library):
    sequences = [
        [1, 272, 2],
        [0, 272],
        [35, 272],
        [28705, 28705, 272],
        [229, 153, 272],
        [258, 198],
        [1, 2],
    ]
    assert codec.decode(pa.array([*sequences, None])).to_pylist() == [
        *map(library.decode, sequences),
        "",
    ]


@pytest.mark.parametrize(
    "rows",
    [[*make_edge_case_rows(), (1, "ab" * 30_000)], []],
    ids=["odd rows", "no rows"],
)
def test_piece_round_trip_on_dataframe(spark, codec, library, rows):
    actual = decode_pieces(
        encode_pieces(make_documents_df(spark, rows), codec), codec
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in actual
    ) == Counter(
        (doc_id, tuple(library.encode(text or "")), text or "") for doc_id, text in rows
    )


@settings(deadline=None, max_examples=200)
@given(texts=TEXTS_STRATEGY)
def test_chunk_cache_matches_full_text_encoding(small_cache, byte_level, texts):
    ids = small_cache.encode(RaggedArray.of_texts(pa.array(texts, pa.string())))
    assert ids.to_lists().to_pylist() == list(map(byte_level, texts))


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder(resolve_tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None)
@given(st.integers(0, 700), st.integers(0, 32), st.floats(0, 0.3), st.data())
def test_pack_unpack_round_trips_any_range(count, bit_width, outlier_rate, data):
    rng = np.random.default_rng(count)
    values = np.where(
        rng.random(count) < outlier_rate,
        2**32 - 1,
        rng.integers(2**bit_width, size=count),
    )
    start, stop = sorted(data.draw(st.integers(0, count)) for _ in range(2))
    assert unpack(*pack(values), 0, count).tolist() == values.tolist()
    assert unpack(*pack(values), start, stop).tolist() == values[start:stop].tolist()


def test_outlier_does_not_increase_block_bit_width():
    values = np.tile([1000, 1001], 64)
    values[4] = 1000 + 2 * 300
    blocks, offsets = pack(values)
    header = bytes([232, 3, 0, 0, 1, 1, 2])
    bit_plane = b"\x55" * 16
    exception = bytes([4, 44, 1])
    assert (blocks.tobytes(), offsets.tolist()) == (header + bit_plane + exception, [0])


def test_token_files_preserve_stream_order(spark, byte_level, tmp_path):
    rows = [
        (i * 7 % 200, generate_text(i, i)) for i in range(200)
    ] + make_edge_case_rows()
    write_token_files(
        make_documents_df(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        end_id=2,
    )
    expected, stream = [], []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    ):
        ids = [*byte_level(text), 2]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert (
        sorted(
            read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
        )
        == expected
    )
    slices = sorted(read_token_range(spark, str(tmp_path), 1001, 30_007).collect())
    assert [
        token_id for token_slice in slices for token_id in token_slice.ids
    ] == stream[1001:30_007]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_with_duplicate_ids_are_sharded_in_order(
    spark, byte_level, tmp_path, doc_id
):
    texts = [generate_text(seed, 9) for seed in range(200)]
    docs_df = make_documents_df(spark, [(doc_id, text) for text in texts])
    write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), end_id=2
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [np.frombuffer(row.ids, "<u4").tolist()[:-1] for row in actual] == list(
        map(byte_level, sorted(texts))
    )
    assert (
        max(
            len(page.doc_ids)
            for page in spark.read.parquet(str(tmp_path / "pages")).collect()
        )
        < 50
    )


def test_token_files_on_empty_table(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
