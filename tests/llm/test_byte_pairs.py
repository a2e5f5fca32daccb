import hashlib
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.llm.byte_pairs import MATRIX_WIDTHS, BytePairCodec
from clicktrail.llm.queries import byte_pair_round_trip, resolve_tokenizer_path
from clicktrail.operators.counting import create_literal_df
from tests.comparison import rows_of
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)

TOKENIZER_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
TEXTS = st.lists(
    st.one_of(
        st.sampled_from(EDGE_CASE_TEXTS), st.text(st.characters(max_codepoint=0x52F))
    )
).map("".join)


@cache
def codecs(name=TOKENIZER_FILES[0]):
    return BytePairCodec.from_rank_file(
        resolve_tokenizer_path(name)
    ), brute_force.load_tiktoken_encoding(resolve_tokenizer_path(name))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=60)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_token_ids_match_tiktoken_and_round_trip(name, texts):
    codec, reference = codecs(name)
    token_ids = codec.ids_of(pa.array(texts))
    assert token_ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.bytes_of(token_ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_pieces_at_matrix_width_boundaries():
    codec, reference = codecs()
    letters = make_prose(1, 400).replace(" ", "")
    texts = [
        source[:size]
        for width in MATRIX_WIDTHS
        for size in (width, width + 1)
        for source in (letters, "a" * 2_000)
    ]
    assert codec.ids_of(pa.array(texts)).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_for_every_code_point():
    """Whether `'s` stays a single token reveals whether the preceding character was classified as punctuation or a symbol."""
    codec, reference = codecs()
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in (*range(0xD800), *range(0xE000, 0x34000))
    )
    assert (
        codec.ids_of(pa.array([text]))
        .flatten()
        .equals(pa.array(reference.encode_ordinary(text), pa.int32()))
    )


def test_merges_leftmost_pair_first_on_rank_tie():
    codec = BytePairCodec(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 257, b"ab": 256}
    )
    assert codec.ids_of(pa.array(["aaa", "aab"])).to_pylist() == [[257, 97], [97, 256]]


def test_round_trip_query_matches_tiktoken(spark, corpus_tables, corpus_texts):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_token_ids = {
        doc_id: codecs()[1].encode_ordinary(text)
        for doc_id, text in corpus_texts.items()
    }
    assert rows_of(byte_pair_round_trip(spark, corpus_tables)) == sorted(
        (
            doc_id,
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(corpus_texts[doc_id]),
        )
        for doc_id, token_ids in expected_token_ids.items()
    )


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    codec, reference = codecs()
    rows = [
        (None, None),
        (0, "twice"),
        (0, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, make_prose(3, 80_000), "z" * 60_000], 1),
    ]
    round_trip_df = codec.decode(
        codec.encode(
            with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
        )
    )
    assert rows_of(round_trip_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert codec.decode(codec.encode(documents(spark, {}))).isEmpty()


def test_out_of_vocabulary_ids_decode_to_null(spark):
    token_id_lists = [None, [], [64], [64, None], [-1], [50_256], [2**40]]
    tokens_df = create_literal_df(
        spark, list(enumerate(token_id_lists)), "place int, token_ids array<bigint>"
    )
    decoded = [
        value for _, value in rows_of(codecs()[0].decode(tokens_df), "place", "decoded")
    ]
    assert decoded == [b"", b"", b"a", None, None, None, None]
