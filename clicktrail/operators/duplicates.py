"""Duplicate detection that uses a Bloom filter to avoid shuffling most unique rows in full."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from clicktrail.operators.bloom import FILTER_WORDS, BloomFilter


class DuplicateHashes(NamedTuple):
    """A 64-bit row hash (`digest`) and a single-column DataFrame of all possibly duplicated hashes (`repeating`)."""

    digest: Column
    repeating: DataFrame

    @classmethod
    def of_whole_rows(cls, df: DataFrame) -> DuplicateHashes:
        """Find duplicate hashes over all columns, making no assumptions about the data. Shuffles one hash per row."""
        row_hash = xxhash64(*df.columns)
        return cls(
            row_hash,
            df.groupBy(row_hash.alias("row_digest"))
            .count()
            .where("count > 1")
            .drop("count"),
        )


def filter_duplicate_candidates(
    df: DataFrame,
    duplicate_hashes: DuplicateHashes | None = None,
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return rows that match a Bloom filter of the duplicate hashes: all duplicates, plus a few false positives."""
    row_hash, hashes_df = duplicate_hashes or DuplicateHashes.of_whole_rows(df)
    return BloomFilter.of_digests(row_hash, hashes_df, filter_words).passing(df)


def repeated_rows(
    df: DataFrame,
    duplicate_hashes: DuplicateHashes | None = None,
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return each duplicated row with its `count`. Compares full rows rather than hashes, treating nulls as equal."""
    return (
        filter_duplicate_candidates(df, duplicate_hashes, filter_words)
        .groupBy(*df.columns)
        .count()
        .where("count > 1")
    )
