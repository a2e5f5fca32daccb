"""Data integrity checks: table digests and file verification against a manifest.

A table's digest is the exact sum of its row digests. It is independent of row order and file layout, and is
additive across partitions. It detects accidental changes but does not protect against deliberate tampering.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from clicktrail.contract import CLICK_COLUMNS, SHOP_CONTRACT, Contract
from clicktrail.functions.sessions import split_for_month
from clicktrail.operators.counting import group_by_scope
from clicktrail.operators.lookup import join_lookup
from clicktrail.session import observed
from clicktrail.sources.storage import materialize

_DIGEST_PART_BITS = 20

# SQL expressions that split the `row_digest` column into parts, least significant first. Their sums over 2^43 rows
# fit in a bigint, which Spark aggregates much faster than a wide decimal.
DIGEST_PARTS = {
    f"digest_{index}": f"shiftright(row_digest, {index * _DIGEST_PART_BITS}) & {(1 << _DIGEST_PART_BITS) - 1}"
    for index in range(3)
}


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> str:
    """Return SQL for a portable row digest: the first 15 hex digits of the SHA-256 of the values joined by ';'.

    Strings are wrapped in double quotes and nulls are serialized as empty fields.
    """
    dtypes, columns = dict(df.dtypes), columns or df.columns
    field_exprs = (
        (
            f"""'"' || `{name}` || '"'"""
            if dtypes[name] == "string"
            else f"string(`{name}`)"
        )
        for name in columns
    )
    concat_args = ", ".join(f"coalesce({field_expr}, '')" for field_expr in field_exprs)
    return f"bigint(conv(left(sha2(concat_ws(';', {concat_args}), 256), 15), 16, 10))"


def portable_digest_sql(df: DataFrame, columns: Sequence[str] | None = None) -> str:
    """Return SQL for `row_digest` cast to a decimal, which can be summed into a table digest."""
    return f"CAST({row_digest(df, columns)} AS DECIMAL(28))"


def combine_digest_parts(part_sums: Sequence[int | None]) -> str:
    """Combine the sums of `DIGEST_PARTS` into a table digest. The sums are null for an empty table."""
    return str(
        sum(
            (part_sum or 0) << index * _DIGEST_PART_BITS
            for index, part_sum in enumerate(part_sums)
        )
    )


@dataclass(frozen=True)
class TableFingerprint:
    """Identifies a table's content by its ordered columns, row count and digest."""

    columns: tuple[str, ...]
    row_count: int
    digest: str

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", tuple(self.columns))

    @classmethod
    def of(cls, df: DataFrame) -> TableFingerprint:
        digests = df.selectExpr(f"{row_digest(df)} AS row_digest")
        row_count, *part_sums = digests.selectExpr(
            "count(*)", *(f"sum({part})" for part in DIGEST_PARTS.values())
        ).collect()[0]
        return cls(df.columns, row_count, combine_digest_parts(part_sums))

    @classmethod
    def of_written(
        cls,
        df: DataFrame,
        write_fn: Callable[[DataFrame], object],
        columns: Sequence[str] | None = None,
    ) -> TableFingerprint:
        """Write `df` with `write_fn` and fingerprint `columns` (all by default) in the same pass."""
        observation = Observation()
        # Add the digest as a column so it is computed once per row. An observed sum would recompute it per reference.
        hashed_df = df.selectExpr(
            "*", f"{portable_digest_sql(df, columns)} AS pinned_digest"
        )
        digest = expr("string(coalesce(sum(pinned_digest), 0)) AS digest")
        write_fn(
            hashed_df.observe(observation, expr("count(*) AS row_count"), digest).drop(
                "pinned_digest"
            )
        )
        return cls(
            columns or df.columns,
            **(observed(observation) or {"row_count": 0, "digest": "0"}),
        )

    @property
    def sha256(self) -> str:
        """A single hash of all three fields, short enough for a command line. It depends on every row's SHA-256."""
        return hashlib.sha256(
            f"{','.join(self.columns)}\n{self.row_count}\n{self.digest}".encode()
        ).hexdigest()


def compute_split_fingerprints(
    clicks: DataFrame, contract: Contract = SHOP_CONTRACT
) -> DataFrame:
    """Compute the row count and digest of the click columns for each split present and for 'all'."""
    split_totals = clicks.groupBy(
        expr(f"{split_for_month(contract=contract)} AS split")
    ).agg(
        expr("count(*) AS row_count"),
        expr(f"sum({portable_digest_sql(clicks, CLICK_COLUMNS)}) AS digest"),
    )
    return group_by_scope(split_totals).agg(
        expr("coalesce(sum(row_count), 0) AS row_count"),
        expr("string(coalesce(sum(digest), 0)) AS digest"),
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of each `(file_path, modified_at, content)` row.

    A file with no content has size 0 and a null hash and modification time.
    """
    return files.selectExpr(
        "file_path",
        "bigint(coalesce(octet_length(content), 0)) AS size_bytes",
        "if(octet_length(content) > 0, sha2(content, 256), NULL) AS sha256",
        "if(octet_length(content) > 0, modified_at, NULL) AS modified_at",
    )


def check_against_manifest(manifest: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return a status for each distinct `(file_path, run_id, sha256, size_bytes)` entry and each unlisted file.

    Statuses in order of precedence: unlisted, artifact_missing, artifact_empty, hash_mismatch, size_mismatch, ok.
    """
    files = materialize(
        inventory.withColumnsRenamed(
            {"sha256": "observed_sha256", "size_bytes": "observed_size"}
        )
    )
    entries = manifest.selectExpr(
        "file_path",
        "run_id",
        "sha256 AS expected_sha256",
        "size_bytes AS expected_size",
    )
    status_sql = """
        CASE WHEN observed_size IS NULL THEN 'artifact_missing'
             WHEN observed_size = 0 THEN 'artifact_empty'
             WHEN expected_sha256 IS DISTINCT FROM observed_sha256 THEN 'hash_mismatch'
             WHEN expected_size != observed_size THEN 'size_mismatch'
             ELSE 'ok'
        END"""
    # Use two joins, because a full outer join could not salt a hot path that many runs list.
    listed_df = join_lookup(
        entries.distinct(), files, ["file_path"], "left", spread_by=entries.columns
    )
    unlisted_df = files.join(
        entries.select("file_path").distinct(), "file_path", "left_anti"
    )
    status_df = listed_df.selectExpr("*", f"{status_sql} AS status").unionByName(
        unlisted_df.selectExpr("*", "'unlisted' AS status"), allowMissingColumns=True
    )
    return status_df.selectExpr(
        *entries.columns,
        "observed_sha256",
        "coalesce(observed_size, 0) AS observed_size",
        "modified_at",
        "status",
    )
