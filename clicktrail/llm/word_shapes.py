"""Word tokenization and feature extraction over batches of texts, for PII tagging."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from clicktrail.llm import arrays

WORD, SHAPE, SIZE, ENDING = range(4)

_UPPER, _LOWER, _DIGIT, _SPACE, _OTHER = b"Aa9 ~"


class WordFeatures(NamedTuple):
    """Word spans as code point ranges in the concatenated texts, with their features and line and text offsets.

    `attributes` has one row per feature: `WORD` (lower-cased), `SHAPE` (`Aa` for Smith, `9-9` for 555-0100), `SIZE`
    (length and digit count) and `ENDING` (the following character). Values of different features never collide.
    """

    starts: np.ndarray
    ends: np.ndarray
    attributes: np.ndarray
    line_offsets: np.ndarray
    text_offsets: np.ndarray


@cache
def _char_class_table() -> np.ndarray:
    """Map each code point to its character class: `A`, `a`, `9`, space or `~`. ASCII symbols map to themselves."""
    characters = arrays.all_characters()
    classes = np.full(len(characters), _OTHER, np.uint8)
    classes[:0x80] = np.arange(0x80)
    classes[np.strings.isalpha(characters)] = _LOWER
    classes[np.strings.isupper(characters)] = _UPPER
    classes[np.strings.isdecimal(characters)] = _DIGIT
    classes[np.strings.isspace(characters)] = _SPACE
    return classes


def extract_word_features(texts: Sequence[str]) -> WordFeatures:
    """Split texts into words and compute their features.

    A word spans the first to the last alphanumeric character of a whitespace-delimited token. A number keeps its
    opening parenthesis.
    """
    code_points, offsets = arrays.to_code_points([text + "\n" for text in texts])
    classes = _char_class_table().take(code_points)
    starts, ends = arrays.runs(
        (classes | 0x20 == _LOWER) | (classes == _DIGIT), offsets
    )
    spaces_before = np.cumsum(classes == _SPACE, dtype=np.int32).take(starts)
    is_word_start = arrays.changes(spaces_before)
    starts = starts[is_word_start]
    ends = ends[np.roll(is_word_start, -1)]
    starts -= (classes.take(starts) == _DIGIT) & (classes.take(starts - 1) == ord("("))

    is_run_start = arrays.changes(classes)
    run_ids = np.cumsum(is_run_start, dtype=np.int32)
    shapes = arrays.hash_byte_ranges(
        classes[is_run_start],
        run_ids[starts] - np.int64(1),
        run_ids[ends] - np.int64(1),
    )
    lowercased = code_points.astype(np.uint8) | (classes == _UPPER).view(np.uint8) << 5
    n_digits = np.bincount(
        np.searchsorted(ends, np.flatnonzero(classes == _DIGIT), "right"),
        minlength=len(ends),
    )
    sizes = 32 * np.minimum(n_digits, 20) + np.minimum(
        ends - starts, np.where(n_digits > 0, 24, 3)
    )
    endings = 1024 + classes.take(ends).astype(np.uint64)

    attributes = np.stack(
        [
            arrays.hash_byte_ranges(lowercased, starts, ends),
            ~shapes,
            sizes.view(np.uint64),
            endings,
        ]
    )
    line_offsets = np.unique(
        np.append(0, np.searchsorted(starts, np.flatnonzero(code_points == ord("\n"))))
    )
    return WordFeatures(starts, ends, attributes, line_offsets, offsets)
