"""PII detection: regular expressions for strictly formatted values, and a trained sequence tagger for the rest."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, xxhash64

from clicktrail.llm import arrays
from clicktrail.llm.crf import OUTSIDE_SEQUENCE, UNKNOWN, LinearChainCrf
from clicktrail.llm.frames import valid_utf8_text, with_kernel_columns
from clicktrail.llm.word_shapes import (
    ENDING,
    SHAPE,
    SIZE,
    WORD,
    WordFeatures,
    extract_word_features,
)

PATTERN_KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"

# Anchor email matches on the `@`, since matching from the local part would take quadratic time on a long word.
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# CRF features, as (attribute, offset from the current word).
_FEATURE_TEMPLATES = (
    (WORD, 0),
    (WORD, -1),
    (WORD, -2),
    (WORD, 1),
    (WORD, 2),
    (SHAPE, 0),
    (SHAPE, -1),
    (SHAPE, 1),
    (SIZE, 0),
    (SIZE, 1),
    (ENDING, 0),
    (ENDING, -1),
)

_SLICE_BYTES = 1 << 21


class Span(NamedTuple):
    """A labelled range of code points, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def _passes_luhn(digits: Sequence[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def pattern_spans(text: str) -> Iterator[Span]:
    """Yield spans for emails, IPv4 addresses, Luhn-valid card numbers and international phone numbers, in that order.

    Each kind uses leftmost non-overlapping matches. A match that fails validation is dropped and not retried.
    """
    prev_end = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(prev_end, text.rfind("@", 0, match.start()))
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < match.start():
            yield Span("email", start, prev_end := match.end())
    for match in _IP_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(text):
        if 16 <= len(digits := _extract_digits(match)) <= 19 and _passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= len(_extract_digits(match)) <= 15:
            yield Span("phone", *match.span())


def _drop_overlapping_spans(
    candidates: Sequence[Span], existing: Sequence[Span]
) -> list[Span]:
    intervals = sorted((span.start, span.end) for span in existing)
    running_max_end = [0, *accumulate((end for _, end in intervals), max)]
    return [
        span
        for span in candidates
        if running_max_end[bisect_left(intervals, (span.end,))] <= span.start
    ]


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class PersonalDataTagger:
    """A conditional random field (CRF) that assigns BIO labels to the words of each line. Label 0 is non-PII.

    Label `2n + 1` begins an entity of `kinds[n]` and `2n + 2` continues it, so each item in a list gets its own span.
    PII is far rarer in a real corpus than in the training data, so `caution` biases every word towards label 0.
    """

    kinds: tuple[str, ...]
    values: arrays.HashTable
    field: LinearChainCrf
    caution: float = 0.3

    @classmethod
    def fit(
        cls, labelled: DataFrame, *, max_examples: int = 10_000, min_count: int = 3
    ) -> PersonalDataTagger:
        """Train on short texts labelled with `spans` (kind, start, end), such as those from `generate_pii_examples`.

        Training runs on the driver, on at most `max_examples` rows sampled by hash. Words and shapes that occur fewer
        than `min_count` times in the sample are out of vocabulary. Null spans are treated as empty, and empty input
        produces a tagger that adds no spans.
        """
        valid_spans = F.filter(
            "spans", lambda span: span.kind.isNotNull() & (span.start < span.end)
        )
        cleaned = labelled.select(
            valid_utf8_text("text").alias("text"),
            coalesce(valid_spans, array()).alias("spans"),
        )
        examples = (
            cleaned.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
        )
        kinds = tuple(
            sorted({span.kind for example in examples for span in example.spans})
        )

        words = extract_word_features([example.text for example in examples])
        labels = np.zeros(len(words.starts), np.int64)
        for example, text_offset in zip(examples, words.text_offsets):
            for span in example.spans:
                start, end = text_offset + np.clip(
                    [span.start, span.end], 0, len(example.text)
                )
                word_range = slice(
                    np.searchsorted(words.ends, start, "right"),
                    np.searchsorted(words.starts, end),
                )
                labels[word_range] = 2 * kinds.index(span.kind) + 2
                labels[word_range][:1] -= 1

        distinct_values, counts = np.unique_counts(words.attributes)
        frequent_values = distinct_values[counts >= min_count]
        vocabulary = arrays.HashTable(
            frequent_values,
            OUTSIDE_SEQUENCE + 1 + np.arange(len(frequent_values)),
            UNKNOWN,
        )
        crf = LinearChainCrf.fit(
            _encode_attributes(words, vocabulary),
            words.line_offsets,
            labels,
            _FEATURE_TEMPLATES,
        )
        return cls(kinds, vocabulary, crf)

    def find(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add `pattern_spans` and `tagged_spans` columns to `docs`, replacing any existing columns with those names.

        Both are arrays of (kind, start, end), sorted by kind and then start. Regex matches take precedence: a tagged
        span that overlaps one is dropped. Null or empty texts have no spans, and long texts are not truncated. Rows are
        processed independently, so duplicate rows get the same spans and empty input produces empty output.
        """
        broadcast_tagger = docs.sparkSession.sparkContext.broadcast(self)
        input_col = valid_utf8_text(text_column)
        schema = f"pattern_spans {SPANS_SCHEMA}, tagged_spans {SPANS_SCHEMA}"
        return with_kernel_columns(
            docs,
            input_col,
            lambda texts: broadcast_tagger.value.spans(texts),
            schema,
            _SLICE_BYTES,
        )

    def redact(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add a `redacted` column in which each span detected by `find` is replaced by a placeholder like `[EMAIL]`.

        Overwrites any existing column with that name. Null text becomes an empty string; other rows behave as in `find`.
        """
        broadcast_tagger = docs.sparkSession.sparkContext.broadcast(self)

        def kernel(texts: pa.Array) -> list[list[str]]:
            texts_with_spans = zip(
                texts.to_pylist(), *broadcast_tagger.value.spans(texts)
            )
            return [
                [
                    _redact_spans(text, matched + tagged)
                    for text, matched, tagged in texts_with_spans
                ]
            ]

        return with_kernel_columns(
            docs, valid_utf8_text(text_column), kernel, "redacted string", _SLICE_BYTES
        )

    def spans(self, batch: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return the regex spans, and the tagged spans that do not overlap them, for each text in the batch."""
        texts = batch.to_pylist()
        may_match = pc.match_substring_regex(batch, "[0-9@]").to_pylist()
        matched = [
            list(pattern_spans(text)) if is_candidate else []
            for text, is_candidate in zip(texts, may_match)
        ]
        return matched, [
            sorted(_drop_overlapping_spans(tagged, existing))
            for tagged, existing in zip(self._tag(texts), matched)
        ]

    def _tag(self, texts: Sequence[str]) -> list[list[Span]]:
        words = extract_word_features(texts)
        labels = self.field.decode(
            _encode_attributes(words, self.values), words.line_offsets, self.caution
        )
        start_idx, end_idx = _labels_to_spans(words, labels)
        rows = np.searchsorted(words.text_offsets, words.starts[start_idx], "right") - 1
        starts = words.starts[start_idx] - words.text_offsets[rows]
        ends = words.ends[end_idx - 1] - words.text_offsets[rows]
        tagged: list[list[Span]] = [[] for _ in texts]
        for row, label, start, end in zip(
            rows, labels[start_idx], starts.tolist(), ends.tolist()
        ):
            tagged[row].append(Span(self.kinds[(label - 1) // 2], start, end))
        return tagged


def _labels_to_spans(
    words: WordFeatures, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_span_start = (labels % 2 == 1) | arrays.changes((labels + 1) // 2)
    return arrays.runs(
        labels > 0, np.append(words.line_offsets, np.flatnonzero(is_span_start))
    )


def _encode_attributes(words: WordFeatures, vocabulary: arrays.HashTable) -> np.ndarray:
    return vocabulary[words.attributes.ravel()].reshape(words.attributes.shape)
