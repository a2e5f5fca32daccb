"""Exact token counts for texts of any length in bounded memory, using overlap resynchronisation.

A tokenizer needs about 100 times a text's size in memory, so texts are encoded in overlapping chunks. Tokens near a
chunk boundary may be wrong, so adjacent chunks are joined at a *splice point* inside their overlap: a position that
no token can span in any context, where both encodings start a token, and from which they agree up to the next such
position. If the overlap has no splice point, the chunk is extended until one is found or the text ends.
"""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clicktrail.llm.encoders import Encoder, Tokens, load_encoder
from clicktrail.llm.frames import valid_utf8_text, with_kernel_columns

_SLICE_BYTES = 1 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer: str | Path,
    *,
    text_column: str = "text",
    chunk: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` to `docs`, replacing any existing columns with those names.

    `tokenizer` is the path to a `tokenizers` `.json` file or a SentencePiece `.model` file; only the driver needs
    access to it. The count matches that library's result for the whole text, without special tokens, truncation or
    padding. `chunk` and `overlap` are measured in characters and do not affect the counts.

    Null and empty texts have zero bytes and zero tokens. Rows are counted independently, so duplicate rows get the
    same counts and empty input produces empty output.
    """
    if not 0 < overlap < chunk:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer).suffix, Path(tokenizer).read_bytes())
    )

    def count_batch(texts: pa.Array) -> tuple[np.ndarray, list[int]]:
        encoder = load_encoder(*tokenizer_broadcast.value)
        counts = [
            count_tokens_chunked(encoder, text, chunk, overlap)
            for text in texts.to_pylist()
        ]
        return pc.binary_length(texts).to_numpy(), counts

    return with_kernel_columns(
        docs,
        valid_utf8_text(text_column),
        count_batch,
        "n_bytes bigint, n_tokens bigint",
        _SLICE_BYTES,
    )


def count_tokens_chunked(encoder: Encoder, text: str, chunk: int, overlap: int) -> int:
    """Count a text's tokens by summing between splice points, holding two chunks in memory at a time."""

    def encode(start: int, stop: int) -> Tokens:
        ids, starts = encoder.encode(text[start:stop])
        return Tokens(ids, starts + start)

    count, splice, start, stop, current_overlap = 0, 0, 0, chunk, overlap
    left = encode(start, stop)
    while stop < len(text):
        next_start = max(stop - current_overlap, splice)
        next_stop = stop + chunk - overlap
        right = encode(next_start, next_stop)
        next_splice = _find_splice_point(
            encoder,
            text,
            left,
            right,
            next_start + encoder.context,
            stop - encoder.context,
        )
        if next_splice is None:
            stop, current_overlap = stop + current_overlap, 2 * current_overlap
            left = encode(start, stop)
        else:
            count += np.count_nonzero(
                (left.starts >= splice) & (left.starts < next_splice)
            )
            left, splice, start, stop, current_overlap = (
                right,
                next_splice,
                next_start,
                next_stop,
                overlap,
            )
    return int(count + np.count_nonzero(left.starts >= splice))


def _find_splice_point(
    encoder: Encoder, text: str, left: Tokens, right: Tokens, low: int, high: int
) -> int | None:
    def token_slice(tokens: Tokens, start: int, stop: int) -> slice:
        return slice(*np.searchsorted(tokens.starts, [start, stop]))

    common_starts = np.intersect1d(
        left.starts[token_slice(left, low, high)],
        right.starts[token_slice(right, low, high)],
    )
    # Some tokenizers drop the space before a word, in which case the boundary is before that space.
    boundaries = (pos - (text[pos - 1] == " ") for pos in common_starts.tolist())
    safe_boundaries = (
        pos
        for pos in dict.fromkeys(boundaries)
        if encoder.never_joins(text[pos - 1], text[pos])
    )
    for pos, next_pos in pairwise(safe_boundaries):
        if np.array_equal(
            left.ids[token_slice(left, pos, next_pos)],
            right.ids[token_slice(right, pos, next_pos)],
        ):
            return pos
    return None
