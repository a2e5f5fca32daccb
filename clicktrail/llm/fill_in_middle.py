"""Fill-in-the-middle (FIM) transform: move a span of each document to the end, after a sentinel token.

Split points and format are derived from a hash of the document id, so the output is deterministic across runs and
task retries. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from clicktrail.llm import arrays
from clicktrail.llm.frames import (
    quoted_col,
    text_or_empty,
    valid_utf8_text,
    with_kernel_columns,
    with_struct_fields,
)
from clicktrail.llm.skip_list import BYTES, CODE_POINTS, SkipList

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_SCHEMA = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, fim_text string"
_SLICE_BYTES = 1 << 19


def _is_space(first_bytes: np.ndarray) -> np.ndarray:
    return (first_bytes == 0x20) | (first_bytes - np.uint8(0x09) < 5)


# For each unit type, whether a code point starts a new unit, given the first bytes of the previous and current ones.
_UNIT_START_PREDICATES: dict[
    str, Callable[[np.ndarray, np.ndarray], np.ndarray | bool]
] = {
    "code_point": lambda prev, curr: True,
    "word": lambda prev, curr: _is_space(prev) & ~_is_space(curr),
    "line": lambda prev, curr: prev == 0x0A,
}


@dataclass(frozen=True)
class FimConfig:
    """FIM rate, split granularity and sentinel tokens.

    Texts are split on unit boundaries: code points, words with trailing whitespace, or lines with their line feed.
    `percent` of the documents are transformed, and `suffix_first_percent` of those use suffix-prefix-middle order.
    Change `seed` to get different split points, e.g. for each epoch.
    """

    unit: str = "code_point"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in _UNIT_START_PREDICATES:
            raise ValueError(
                f"a unit is one of {list(_UNIT_START_PREDICATES)}, not {self.unit!r}"
            )
        is_nested = any(a in b for a, b in permutations(self.marks, 2))
        has_overlap = any(
            b.startswith(a[i:])
            for a, b in product(self.marks, repeat=2)
            for i in range(1, len(a))
        )
        if is_nested or has_overlap:
            raise ValueError(
                "sentinels must not contain or overlap one another, or texts could not be restored"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def apply_fim(
    docs: DataFrame,
    config: FimConfig = FimConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_units`, `form`, `prefix_chars`, `middle_chars` and the training text `fim_text` to `docs`.

    Four pseudo-random numbers are derived from the SHA-256 of `<seed>:<id>`. The first two, modulo `n_units + 1`, are
    the split points; the third decides whether FIM is applied and the fourth selects the format. Lengths are in code
    points, and null for untransformed texts. Equal split points produce an empty middle.

    Null texts and ids are treated as empty strings. Texts that are empty or contain a sentinel are not transformed;
    long texts get no special handling. Duplicate rows produce identical output. Existing columns with the same names
    are replaced, and empty input returns an empty DataFrame.
    """
    text = valid_utf8_text(text_column)
    digest = sha2(concat(lit(f"{config.seed}:"), text_or_empty(id_column)), 256)
    *split_hashes, fim_hash, form_hash = (
        conv(substring(digest, start, 8), 16, 10).cast("bigint")
        for start in (1, 9, 17, 25)
    )
    skip_fim = reduce(
        lambda acc, sentinel: acc | text.contains(sentinel), config.marks, text == ""
    )
    form = (
        when(skip_fim | (fim_hash % 100 >= config.percent), PLAIN)
        .when(form_hash % 100 < config.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )

    def kernel(texts: pa.Array, forms: pa.Array, *hashes: pa.Array) -> tuple:
        n_units, char_counts, segments = _cut(
            texts, np.array([h.to_numpy() for h in hashes]), config.unit
        )
        prefix, suffix, middle = (
            pc.binary_join_element_wise(sentinel, segments[i::3], "")
            for sentinel, i in zip(config.marks, (0, 2, 1))
        )
        is_plain = pc.equal(forms, PLAIN)
        is_spm = pc.equal(forms, SUFFIX_FIRST)
        first = pc.if_else(is_spm, suffix, prefix)
        second = pc.if_else(is_spm, prefix, suffix)
        output = pc.if_else(
            is_plain,
            texts.cast(pa.string()),
            pc.binary_join_element_wise(first, second, middle, ""),
        )
        return (
            n_units,
            forms,
            *(pc.if_else(is_plain, None, lengths) for lengths in char_counts),
            output,
        )

    return with_kernel_columns(
        docs, text, kernel, _SCHEMA, _SLICE_BYTES, further=[form, *split_hashes]
    )


def invert_fim(
    df: DataFrame,
    config: FimConfig = FimConfig(),
    *,
    text_column: str = "fim_text",
    form_column: str = "form",
) -> DataFrame:
    """Reconstruct the original text as `restored`, using only the training text and its format.

    Any existing `restored` column is replaced. The result is null if the text is null or the format is unrecognized.
    """
    text = quoted_col(text_column)
    form = quoted_col(form_column)
    context = substring_index(text, config.middle_mark, 1)

    def extract_segment(start_sentinel: str, end_sentinel: str) -> Column:
        return substring_index(
            substring_index(context, start_sentinel, -1), end_sentinel, 1
        )

    prefix = extract_segment(config.prefix_mark, config.suffix_mark)
    suffix = extract_segment(config.suffix_mark, config.prefix_mark)
    reassembled = concat(prefix, substring_index(text, config.middle_mark, -1), suffix)
    restored = when(form == PLAIN, text).when(
        form.isin(PREFIX_FIRST, SUFFIX_FIRST), reassembled
    )
    return with_struct_fields(df, struct(restored.alias("restored")), ["restored"])


def _cut(
    texts: pa.Array, split_hashes: np.ndarray, unit: str
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return unit counts, prefix and middle lengths in code points, and interleaved prefix/middle/suffix segments.

    All texts in a slice share one skip list. Looking up the ranks of a text's first unit and two split points gives
    their code point offsets (for the lengths) and byte offsets (for the segments).
    """
    data, offsets = arrays.to_byte_buffer(texts)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    first_bytes = data.take(char_offsets[:-1])
    text_starts = np.searchsorted(char_offsets, offsets)
    is_start = np.ones(len(char_offsets), bool)
    is_start[1:-1] = _UNIT_START_PREDICATES[unit](first_bytes[:-1], first_bytes[1:])
    is_start[text_starts] = True
    unit_starts = np.flatnonzero(is_start)

    first_units = np.searchsorted(unit_starts, text_starts)
    n_units = np.diff(first_units)
    ranks = first_units[:-1] + np.pad(
        np.sort(split_hashes % (n_units + 1), axis=0), ((1, 0), (0, 0))
    )
    segment_starts = SkipList(
        np.diff(unit_starts), np.diff(char_offsets.take(unit_starts))
    ).before(ranks.T.ravel())
    segments = arrays.to_binary_array(
        data, np.append(segment_starts[BYTES], len(data))
    ).cast(pa.string())
    return n_units, np.diff(segment_starts[CODE_POINTS].reshape(-1, 3)).T, segments
