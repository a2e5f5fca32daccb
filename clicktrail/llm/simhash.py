"""SimHash near-duplicate detection: 64-bit fingerprints, pigeonhole blocks, Hamming distance and connected components.

Texts are read once and never shuffled. Later steps work on distinct fingerprints, so exact duplicates add no cost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from clicktrail.functions.literals import sql_literal_list
from clicktrail.llm.components import connected_components
from clicktrail.llm.frames import (
    quoted_col,
    join_salted,
    checkpoint_table,
    text_or_empty,
    with_kernel_columns,
    anti_join_ids,
)

BITS = 64
BUCKET_ROWS = 256

_ALL_BITS = -1
_SLICE_BYTES = 1 << 20
_WORD_END = re.compile(rb"\s|\Z")


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting parameters and the maximum Hamming distance between near-duplicates.

    Text is split on ASCII whitespace, with A-Z lower-cased. A shingle is `shingle_words` consecutive words, or all the
    words of a shorter text, joined by spaces. A fingerprint bit is set if it is set in the XXH64 hash of more than half
    the shingles, counting duplicates. A tie therefore gives 0, and a text without words has fingerprint 0.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < BITS:
            raise ValueError(
                f"shingles need a word at least, and the distance must be from 0 to {BITS - 1}"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash as a signed 64-bit integer, matching Spark's bigint."""
        bit_counts = np.zeros(BITS, np.int64)
        n_shingles = 0
        for shingles in self._shingles(text):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), ">u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, BITS)
                .sum(axis=0, dtype=np.int32)
            )
            n_shingles += len(hashes)
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
        )

    def _shingles(self, text: bytes) -> Iterator[Iterator[bytes]]:
        """Yield all shingles in batches, processing one bounded slice of the text at a time."""
        start, carryover, is_short = 0, [], True
        while start < len(text):
            stop = _WORD_END.search(text, start + _SLICE_BYTES).start()
            words = carryover + text[start:stop].lower().split()
            yield map(
                b" ".join,
                zip(*(words[position:] for position in range(self.shingle_words))),
            )
            n_consumed = max(len(words) - self.shingle_words + 1, 0)
            start = stop
            carryover = words[n_consumed:]
            is_short = is_short and not n_consumed
        if is_short and carryover:
            yield iter([b" ".join(carryover)])


def with_fingerprints(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a bigint `fingerprint` column, replacing any existing one. Null text is treated as empty."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [list(map(settings.fingerprint, texts.to_pylist()))]

    return with_kernel_columns(
        docs,
        text_or_empty(text_column).cast("binary"),
        compute_fingerprints,
        "fingerprint bigint",
        _SLICE_BYTES,
    )


def simhash_groups(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns one row per input row: `doc_id`, `fingerprint`, `component_id` (the smallest id in its connected component)
    and `kept`.

    Null, empty and blank texts have fingerprint 0 and are clustered like any other; long texts are not truncated.
    Duplicate rows are preserved, and sharing an id does not link two rows. A row with a null id is also clustered, and
    is kept only if every id in its cluster is null. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        quoted_col(id_column).alias("doc_id"), quoted_col(text_column).alias("text")
    )
    doc_fingerprints = checkpoint_table(with_fingerprints(texts, settings).drop("text"))
    n_rows = expr("count(*) AS n_rows")
    distinct_fingerprints = checkpoint_table(
        doc_fingerprints.groupBy("fingerprint").agg(
            expr("min(doc_id) AS first_id"), n_rows
        )
    )

    components = connected_components(
        find_hamming_pairs(distinct_fingerprints, settings.max_distance)
    ).toDF("fingerprint", "component")
    members = checkpoint_table(
        distinct_fingerprints.drop("n_rows").join(
            components.hint("merge"), "fingerprint"
        )
    )
    representatives = checkpoint_table(
        members.groupBy("component").agg(expr("min(first_id) AS leader"), n_rows)
    )
    assignments = join_salted(
        members, representatives, "component", spread_by="fingerprint"
    ).select("fingerprint", "leader")
    labels = distinct_fingerprints.join(
        assignments.hint("merge"), "fingerprint", "left"
    ).selectExpr("fingerprint", "coalesce(leader, first_id) AS component_id", "n_rows")
    return join_salted(
        doc_fingerprints, checkpoint_table(labels), "fingerprint", spread_by="doc_id"
    ).selectExpr(
        "doc_id", "fingerprint", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `simhash_groups` keeps, with all columns. Rows sharing an id are kept if any of them is."""
    groups = simhash_groups(
        docs, settings, id_column=id_column, text_column=text_column
    )
    keep_flags = groups.groupBy("doc_id").agg(expr("bool_or(kept) AS kept"))
    return anti_join_ids(
        docs, checkpoint_table(keep_flags.where("NOT kept").select("doc_id")), id_column
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Find all pairs `a < b` within Hamming distance `max_distance` in a materialised table of distinct `fingerprint`s.

    The bits are split into `max_distance + 2` blocks. By the pigeonhole principle, a matching pair agrees on at least
    two blocks, so it shares the bucket keyed on those two. Each bucket is self-joined and the distance is verified; a
    pair that agrees on more blocks is returned more than once.

    A bucket with more than `max_bucket_rows` rows is split recursively instead of joined. Its members can only differ
    in the `free` bits outside the bucket key, so the same scheme applies to those bits. No pairs are lost, and no row
    is compared with more than `max_bucket_rows` others per bucket.
    """
    pending, free_masks, pair_dfs = (
        fingerprints.selectExpr("fingerprint", f"{_ALL_BITS}L AS free"),
        [_ALL_BITS],
        [],
    )
    while free_masks:
        cases = " ".join(
            f"WHEN {mask}L THEN array({sql_literal_list(_split_block_masks(mask, max_distance))})"
            for mask in free_masks
        )
        bucketed = pending.selectExpr(
            "fingerprint", f"explode(CASE free {cases} END) AS free"
        )
        if pair_dfs:
            # Deduplicate, since two oversized buckets of a fingerprint can split into the same sub-bucket.
            bucketed = bucketed.distinct()
        bucketed = bucketed.selectExpr(
            "*", "xxhash64(free, fingerprint & ~free) AS bucket"
        )
        bucket_sizes = checkpoint_table(
            bucketed.groupBy("bucket")
            .agg(expr("count(*) AS n_rows"))
            .where("n_rows > 1")
        )
        members = checkpoint_table(
            join_salted(
                bucketed,
                bucket_sizes.selectExpr("*", "n_rows AS size"),
                "bucket",
                "fingerprint",
            )
        )

        is_oversized = (
            f"size > {int(max_bucket_rows)} AND bit_count(free) > {int(max_distance)}"
        )
        left, right = (
            members.where(f"NOT ({is_oversized})").selectExpr(
                "bucket", f"fingerprint AS {alias}"
            )
            for alias in "ab"
        )
        is_match = f"a < b AND bit_count(a ^ b) <= {int(max_distance)}"
        pair_dfs.append(
            left.join(right.hint("merge"), "bucket").where(is_match).select("a", "b")
        )
        pending = members.where(is_oversized)
        free_masks = pending.selectExpr("collect_set(free)").first()[0]
    return reduce(DataFrame.union, pair_dfs)


def _split_block_masks(free_mask: int, max_distance: int) -> list[int]:
    """Split the bits of `free_mask` into blocks and return a mask for each combination of `max_distance` blocks."""
    bits = np.left_shift(1, np.flatnonzero(np.int64(free_mask) >> np.arange(BITS) & 1))
    block_masks = [
        int(np.bitwise_or.reduce(block))
        for block in np.array_split(bits, min(max_distance + 2, len(bits)))
    ]
    return [sum(combination) for combination in combinations(block_masks, max_distance)]
