from functools import cache
from unittest import mock

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicktrail.llm.encoders import load_encoder
from clicktrail.llm.queries import token_counts, resolve_tokenizer_path
from clicktrail.llm.token_counts import count_tokens, count_tokens_chunked
from tests.comparison import rows_of
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
TEXT_FRAGMENTS = st.one_of(
    st.sampled_from([*EDGE_CASE_TEXTS, make_prose(1, 12), "Word. ", "a" * 90]),
    st.text(max_size=6),
)


@cache
def whole_text_counter(name):
    path = str(resolve_tokenizer_path(name))
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def encoder_of(name):
    return load_encoder(
        resolve_tokenizer_path(name).suffix, resolve_tokenizer_path(name).read_bytes()
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=150)
@given(
    st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
    st.integers(1, 60),
    st.integers(1, 60),
)
def test_chunked_count_matches_whole_text_count(name, text, overlap, stride):
    assert count_tokens_chunked(
        encoder_of(name), text, overlap + stride, overlap
    ) == whole_text_counter(name)(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunk_grows_only_as_needed_to_reach_a_split_point(name):
    text = f"{make_prose(1, 3_000)} {'ab' * 1_500} {make_prose(2, 3_000)}"
    encoder_spy = mock.Mock(wraps=encoder_of(name), context=encoder_of(name).context)
    assert count_tokens_chunked(
        encoder_spy, text, chunk=500, overlap=80
    ) == whole_text_counter(name)(text)
    chunk_sizes = [len(call.args[0]) for call in encoder_spy.encode.call_args_list]
    assert (
        3_000 < max(chunk_sizes) < 8_000
        and sum(size > 500 for size in chunk_sizes) < 16
    )


def test_ids_and_offsets_match_tokenizers_library_for_common_scripts():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILES[0])))
    for first_codepoint in (
        *range(0, 0x530, 16),
        *range(0x2000, 0x20C0, 16),
        *range(0x3000, 0x3100, 16),
        0x4E00,
        0xAC00,
    ):
        text = "".join(
            f"a{char}'s 1{char}1 .{char}. {char}  {char}"
            for char in map(chr, range(first_codepoint, first_codepoint + 16))
        )
        ids, starts = encoder_of(TOKENIZER_FILES[0]).encode(text)
        expected = tokenizer.encode(text)
        assert (ids.tolist(), starts.tolist()) == (
            expected.ids,
            [start for start, _ in expected.offsets],
        )


def test_query_matches_tokenizers_library(spark, corpus_tables, corpus_texts):
    counts = {
        doc_id: whole_text_counter(TOKENIZER_FILES[0])(text)
        for doc_id, text in corpus_texts.items()
    }
    assert rows_of(token_counts(spark, corpus_tables)) == sorted(
        (doc_id, len(corpus_texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILES[0], TOKENIZER_FILES[2]])
def test_handles_edge_case_rows_and_conflicting_columns(spark, name):
    rows = [
        (None, None),
        (0, "twice"),
        (0, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, make_prose(3, 80_000), " " * 90_000], 1),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"),
        resolve_tokenizer_path(name),
    )
    assert rows_of(counts_df, "doc_id", "n_bytes", "n_tokens") == [
        (doc_id, len((text or "").encode()), whole_text_counter(name)(text or ""))
        for doc_id, text in rows
    ]
    assert count_tokens(documents(spark, {}), resolve_tokenizer_path(name)).isEmpty()
