"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from clicktrail.llm import arrays
from clicktrail.llm.frames import (
    quoted_col,
    iter_bounded_slices,
    ship_package,
    valid_utf8_text,
    with_kernel_columns,
)

UNDETERMINED = "und"

# Upper bound on languages * buckets, because the model is collected to the driver and broadcast.
MAX_MODEL_CELLS = 1 << 25

_SLICE_BYTES = 1 << 17
_MAX_GATHER_CELLS = 1 << 20
_SPACE = ord(" ")


@cache
def _letter_table() -> np.ndarray:
    """Build a lookup table that maps letters to themselves and all other code points to a space."""
    characters = arrays.all_characters()
    return np.where(
        np.strings.isalpha(characters), characters.view(np.uint32), np.uint32(_SPACE)
    )


@dataclass(frozen=True)
class NGrams:
    """Hashed n-grams of 1 to `longest` characters, after lowercasing and collapsing non-letter runs to one space."""

    longest: int = 4
    bucket_bits: int = 17

    @property
    def buckets(self) -> int:
        """The number of hash buckets. Also the index of an extra padding bucket for n-grams that span texts."""
        return 1 << self.bucket_bits

    def of(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return sparse rows: per n-gram length, the bucket of the n-gram ending at each character, and row offsets."""
        code_points, offsets = arrays.to_code_points(
            [f" {text.lower()} " for text in texts.to_pylist()]
        )
        code_points = _letter_table().take(code_points)
        keep = code_points != _SPACE
        keep[1:] |= keep[:-1].copy()
        keep[offsets[:-1]] = True
        keep = np.flatnonzero(keep)
        code_points = code_points.take(keep)
        offsets = np.searchsorted(keep, offsets)

        buckets = []
        hashes = np.zeros(len(code_points), np.uint32)
        for length in range(1, self.longest + 1):
            hashes = (np.roll(hashes ^ hashes >> 15, 1) + code_points) * np.uint32(
                0x9E3779B1
            )
            buckets.append(hashes >> (32 - self.bucket_bits))
            buckets[-1][
                arrays.ranges(offsets[:-1], np.minimum(np.diff(offsets), length - 1))
            ] = self.buckets
        return buckets, offsets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier. `log_likelihoods` has one row per bucket and one column per language.

    An extra last column is a background class for unknown languages, uniform over all buckets. It is never
    predicted, but lowers the score of texts that resemble none of the trained languages.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    ngrams: NGrams

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_column: str = "text",
        label_column: str = "lang",
        ngrams: NGrams = NGrams(),
        smoothing: float = 0.1,
    ) -> LanguageModel:
        """Train on all labeled rows, treating null text as empty. With no labeled rows, the model has no languages."""
        labeled_df = docs.where(quoted_col(label_column).isNotNull()).select(
            quoted_col(label_column).cast("string").alias("label"),
            valid_utf8_text(text_column).alias("text"),
        )
        max_languages = MAX_MODEL_CELLS // ngrams.buckets
        doc_counts = dict(
            sorted(
                labeled_df.groupBy("label").count().limit(max_languages + 1).collect()
            )
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"more than {max_languages} languages need fewer than {ngrams.bucket_bits} bucket bits"
            )
        if not doc_counts:
            return cls(
                (), np.zeros(0), np.zeros((ngrams.buckets + 1, 0), np.float32), ngrams
            )

        counts = _count_ngrams(labeled_df, tuple(doc_counts), ngrams)
        seen = counts.any(axis=1)
        log_probs = np.log(
            (counts + smoothing) / (counts.sum(axis=0) + smoothing * seen.sum())
        )
        # Only differences between columns matter, so center rows to keep sums small. Unseen n-grams favor no language.
        row_means = log_probs.mean(axis=1, keepdims=True)
        log_likelihoods = np.hstack(
            [
                (log_probs - row_means) * seen[:, None],
                -np.log(ngrams.buckets) - row_means,
            ]
        )
        log_likelihoods[ngrams.buckets] = 0
        log_priors = np.log([*doc_counts.values(), smoothing])
        return cls(
            tuple(doc_counts), log_priors, log_likelihoods.astype(np.float32), ngrams
        )

    def predict(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add `lang_pred` and its posterior probability `score` to `docs`, replacing any columns with those names.

        Texts are not truncated. Texts that are null or have no letters get `und` with score 0, as do all texts if the
        model has no languages. Ties are broken by language name. Rows are scored independently, so duplicate rows
        get the same result and empty input returns an empty DataFrame.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        input_col = valid_utf8_text(text_column)
        schema = "lang_pred string, score double"
        return with_kernel_columns(
            docs,
            input_col,
            lambda texts: broadcast_model.value.judge(texts),
            schema,
            _SLICE_BYTES,
        )

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text in a batch."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        buckets, offsets = self.ngrams.of(texts)
        logits = np.zeros((len(texts), len(self.log_priors)))
        chunk_size = max(1, _MAX_GATHER_CELLS // len(self.log_priors))
        for start in range(0, offsets[-1], chunk_size):
            terms = sum(
                self.log_likelihoods.take(
                    bucket_ids[start : start + chunk_size], axis=0
                )
                for bucket_ids in buckets
            )
            bounds = np.clip(offsets - start, 0, len(terms))
            rows = np.flatnonzero(np.diff(bounds))
            logits[rows] += np.add.reduceat(terms, bounds[rows])
        # Each character is counted once per n-gram length, so rescale to avoid an overconfident posterior.
        logits = logits / self.ngrams.longest + self.log_priors
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        scores = exp_logits[:, :-1].max(axis=1) / exp_logits.sum(axis=1)
        has_letter = np.diff(offsets) > 1
        predictions = np.array(self.languages, object)[logits[:, :-1].argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, scores, 0.0
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, *, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows where `predict` identifies a language with at least `min_score`, preserving the input schema.

        If the model has no languages, only texts without letters are dropped.
        """
        if not self.languages:
            return docs.where(quoted_col(text_column).rlike(r"\p{L}"))
        nested_df = docs.select(
            struct("*").alias("row"), quoted_col(text_column).alias("text")
        )
        is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        return self.predict(nested_df).where(is_identified).select("row.*")


def _count_ngrams(
    labeled_df: DataFrame, languages: tuple[str, ...], ngrams: NGrams
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in pc.unique(batch["label"]):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                totals = np.zeros(ngrams.buckets + 1, np.int64)
                for chunk in iter_bounded_slices(texts, _SLICE_BYTES):
                    totals += np.bincount(
                        np.concatenate(ngrams.of(texts[chunk])[0]),
                        minlength=len(totals),
                    )
                bucket_ids = np.flatnonzero(totals[:-1])
                cell_ids = bucket_ids * len(languages) + languages.index(label.as_py())
                yield pa.record_batch(
                    {"cell": cell_ids.astype(np.int32), "n": totals[bucket_ids]}
                )

    ship_package(labeled_df.sparkSession)
    cell_counts = (
        labeled_df.mapInArrow(count_partition, "cell int, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((ngrams.buckets + 1, len(languages)))
    counts.put(cell_counts["cell"].to_numpy(), cell_counts["n"].to_numpy())
    return counts
