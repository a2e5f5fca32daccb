"""A Bloom filter for prefiltering rows during a scan against a set that is too large to broadcast."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from clicktrail.contract import SESSION_COLUMNS
from clicktrail.sources.storage import materialize

# Maximum row count of the filter, which bounds its broadcast size. The false positive rate is 3% at 8 million hashes.
FILTER_WORDS = 1 << 20

_BITS_PER_HASH = 4
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(row_digest, {58 - 6 * i}) & 63))"
    for i in range(_BITS_PER_HASH)
)
_ALL_BITS_SET = f"(({_BIT_MASK_SQL}) & ~filter_bits = 0)"


def _word_index_sql(num_words: int) -> str:
    return f"pmod(row_digest, {int(num_words)}) AS filter_word"


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A blocked Bloom filter: each 64-bit hash sets a few bits in one word, and non-zero words are kept in a DataFrame.

    A row passes if all bits for its `digest` are set. There are no false negatives; overfilling the filter only raises
    the false positive rate. Rows that pass therefore still need an exact check.
    """

    digest: Column
    words: DataFrame
    size: int

    @classmethod
    def of_digests(
        cls, digest: Column, member_digests: DataFrame, num_words: int
    ) -> BloomFilter:
        """Build a filter from a single-column DataFrame of the `digest` values that must pass."""
        words = (
            member_digests.toDF("row_digest")
            .groupBy(expr(_word_index_sql(num_words)))
            .agg(expr(f"bit_or({_BIT_MASK_SQL}) AS filter_bits"))
        )
        return cls(digest, words, num_words)

    @classmethod
    def of_sessions(cls, df: DataFrame) -> BloomFilter:
        """Build a materialized filter of the sessions in `df`. All rows of a session pass or fail together."""
        digest = xxhash64(*(col(name).cast("bigint") for name in SESSION_COLUMNS))
        bloom = cls.of_digests(digest, df.select(digest), FILTER_WORDS)
        return replace(bloom, words=materialize(bloom.words))

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows in the set, plus any false positives."""
        return self._probed(df, "inner").where(_ALL_BITS_SET).select(*df.columns)

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the filter, which are definitely not in the set."""
        return (
            self._probed(df, "left")
            .where(f"{_ALL_BITS_SET} IS NOT TRUE")
            .select(*df.columns)
        )

    def _probed(self, df: DataFrame, how: str) -> DataFrame:
        hashed = df.withColumn("row_digest", self.digest).selectExpr(
            "*", _word_index_sql(self.size)
        )
        return hashed.join(broadcast(self.words), "filter_word", how)
