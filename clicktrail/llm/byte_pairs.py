"""Byte-level BPE encoding and decoding. Merges are vectorized by batching pieces as rows of padded matrices."""

from __future__ import annotations

import base64
import re
import unicodedata
from collections.abc import Mapping
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from clicktrail.llm import arrays
from clicktrail.llm.frames import (
    quoted_col,
    iter_bounded_slices,
    valid_utf8_text,
    with_kernel_columns,
)

# The GPT-2 pre-tokenization pattern, which splits text into pieces before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each piece is bucketed into the narrowest matrix that fits it. The cost per row is quadratic in the width, so
# pieces longer than the maximum width fall back to a heap, which applies the same merges in the same order.
MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64, 96, 128, 192, 256, 512, 1024)

# A character that is not a letter, digit or whitespace in any Unicode version.
_PLACEHOLDER_CHAR = "\uffff"

_NO_TOKEN = np.iinfo(np.int32).max
_SLICE_BYTES = 1 << 22
_SLICE_TOKENS = 1 << 17


@cache
def _newer_unicode_pattern() -> str:
    """Build a pattern for letters and digits from newer Unicode versions that `regex` supports but tiktoken does not."""
    alnum_chars = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x40000))))
    candidates = "".join(
        char for char in alnum_chars if unicodedata.category(char) == "Cn"
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    is_newer = np.zeros(0x110000, bool)
    is_newer[
        [
            ord(_PLACEHOLDER_CHAR),
            *map(
                ord,
                set(candidates) - set(probe.decode(probe.encode_ordinary(candidates))),
            ),
        ]
    ] = True
    return f"[{''.join(f'{chr(start)}-{chr(stop - 1)}' for start, stop in zip(*arrays.runs(is_newer, [])))}]"


class BytePairCodec:
    """A byte-level BPE tokenizer. A token's id is also its merge rank, so merges producing lower ids apply first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._recent = _newer_unicode_pattern()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._merges = arrays.HashTable(
            np.array(list(merges), np.uint64),
            np.array(list(merges.values())),
            _NO_TOKEN,
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 2)]
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._token_offsets = arrays.sizes_to_offsets([len(token) for token in tokens])

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a vocabulary with one Base64 token and its rank per line. Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, df: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Tokenize `text_column` into `token_ids`, replacing any existing column of that name. Uses no special tokens.

        Null or empty text yields an empty array, and long text is never truncated. Rows are encoded independently,
        so duplicate rows get the same ids and an empty DataFrame yields an empty result.
        """
        broadcast_codec = df.sparkSession.sparkContext.broadcast(self)
        input_col = valid_utf8_text(text_column)
        schema = "token_ids array<int>"
        return with_kernel_columns(
            df,
            input_col,
            lambda texts: [broadcast_codec.value.ids_of(texts)],
            schema,
            _SLICE_BYTES,
        )

    def decode(self, df: DataFrame, *, ids_column: str = "token_ids") -> DataFrame:
        """Decode `ids_column` into a binary `decoded` column, replacing any existing column of that name.

        A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
        """
        broadcast_codec = df.sparkSession.sparkContext.broadcast(self)
        ids = coalesce(quoted_col(ids_column), array())
        return with_kernel_columns(
            df,
            ids,
            lambda id_lists: [broadcast_codec.value.bytes_of(id_lists)],
            "decoded binary",
            _SLICE_TOKENS,
        )

    def round_trip(
        self,
        df: DataFrame,
        *,
        text_column: str = "text",
        decoded_column: str = "decoded",
    ) -> DataFrame:
        """Encode and then decode into `decoded_column`, using one Python worker per task instead of two."""
        broadcast_codec = df.sparkSession.sparkContext.broadcast(self)

        def kernel(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
            ids = broadcast_codec.value.ids_of(texts)
            return ids, pa.concat_arrays(
                [
                    broadcast_codec.value.bytes_of(ids[chunk])
                    for chunk in iter_bounded_slices(ids, _SLICE_TOKENS)
                ]
            )

        schema = f"token_ids array<int>, `{decoded_column}` binary"
        return with_kernel_columns(
            df, valid_utf8_text(text_column), kernel, schema, _SLICE_BYTES
        )

    def ids_of(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts as lists of token ids. Pieces are deduplicated so each is merged only once."""
        has_newer_chars = pc.match_substring_regex(texts, self._recent).to_pylist()
        piece_lists = pa.array(
            list(map(self._split, texts.to_pylist(), has_newer_chars)),
            pa.list_(pa.binary()),
        )
        pieces = piece_lists.flatten().dictionary_encode()
        ids, offsets = self._merge_pieces(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        token_counts = np.diff(offsets)[piece_indices]
        return arrays.to_list_array(
            ids[arrays.ranges(offsets[piece_indices], token_counts)],
            arrays.sizes_to_offsets(token_counts)[piece_lists.offsets],
        )

    def bytes_of(self, id_lists: pa.Array) -> pa.Array:
        """Decode a batch of token id lists to bytes."""
        unknown_id = len(self._token_offsets) - 2
        ids = id_lists.flatten().cast(pa.int64()).fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        starts = self._token_offsets.take(ids)
        row_offsets = arrays.sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        sizes = self._token_offsets[1:].take(ids) - starts
        data = self._token_bytes.take(arrays.ranges(starts, sizes))
        is_valid = (
            np.diff(np.searchsorted(np.flatnonzero(sizes == 0), row_offsets)) == 0
        )
        return pc.if_else(
            is_valid,
            arrays.to_binary_array(data, arrays.sizes_to_offsets(sizes)[row_offsets]),
            None,
        )

    def _split(self, text: str, has_newer_chars: bool) -> list[str]:
        if not has_newer_chars:
            return self._pattern.findall(text)
        offsets = accumulate(
            map(
                len,
                self._pattern.findall(re.sub(self._recent, _PLACEHOLDER_CHAR, text)),
            ),
            initial=0,
        )
        return [text[start:end] for start, end in pairwise(offsets)]

    def _merge_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of distinct pieces. A piece already in the vocabulary skips merging."""
        data, offsets = arrays.to_byte_buffer(pieces)
        starts, sizes = offsets[:-1], np.diff(offsets)
        exact_match_ids = np.array(
            [self._ranks.get(piece, _NO_TOKEN) for piece in pieces.to_pylist()],
            np.int32,
        )
        # Allocate one slot per input byte; each piece's ids are written starting at its byte offset.
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        ids[starts] = exact_match_ids
        buckets = np.where(
            exact_match_ids == _NO_TOKEN, np.searchsorted(MATRIX_WIDTHS, sizes), -1
        )
        for bucket in range(len(MATRIX_WIDTHS)):
            if len(rows := np.flatnonzero(buckets == bucket)):
                mask = np.arange(sizes[rows].max()) < sizes[rows, None]
                matrix = np.full(mask.shape, _NO_TOKEN, np.int32)
                matrix[mask] = self._byte_ids[
                    data[arrays.ranges(starts[rows], sizes[rows])]
                ]
                ids[arrays.ranges(starts[rows], sizes[rows])] = self._merge_rows(
                    matrix
                )[mask]
        for row in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
            merged_ids = self._merge_long(pieces[row].as_py())
            ids[starts[row] : starts[row] + len(merged_ids)] = merged_ids
        token_positions = np.flatnonzero(ids != _NO_TOKEN)
        return ids[token_positions], np.searchsorted(token_positions, offsets)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges[
            (left.astype(np.uint64) << 32 | right.astype(np.uint64)).ravel()
        ].reshape(left.shape)

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Repeatedly merge each row's leftmost lowest-rank pair and shift left, skipping rows that are finished."""
        result, row_indices = np.full_like(matrix, _NO_TOKEN), np.arange(len(matrix))
        ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_TOKEN)
        ranks = self._merged(ids[:, :-1], ids[:, 1:])
        while len(row_indices):
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            if (finished := merged_ids == _NO_TOKEN).any():
                result[row_indices[finished], : ids.shape[1] - 2] = ids[finished, 1:-1]
                active = np.flatnonzero(~finished)
                ids, ranks, row_indices, merge_pos, merged_ids = (
                    arr.take(active, 0)
                    for arr in (ids, ranks, row_indices, merge_pos, merged_ids)
                )
            before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
            rows = np.arange(len(merge_pos))
            ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos - 1] = self._merged(
                ids[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self._merged(merged_ids, ids[rows, merge_pos + 1])
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a long piece using a linked list of tokens and a min-heap. Entries go stale if either token changes."""
        size = len(piece)
        token_ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))

        def make_heap_entry(start: int, end: int) -> tuple[int, int, int]:
            return self._ranks.get(piece[start:end], _NO_TOKEN), start, end

        heap = [make_heap_entry(start, start + 2) for start in range(size - 1)]
        heapify(heap)
        while heap and heap[0][0] != _NO_TOKEN:
            _, start, end = heappop(heap)
            if (middle := token_ends[start]) and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                if start > 0:
                    heappush(heap, make_heap_entry(prev_starts[start], end))
                if end < size:
                    heappush(heap, make_heap_entry(start, token_ends[end]))
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(token_ends) if end
        ]
