"""The persisted clean table that downstream stages read, and its quality gate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from clicktrail.contract import (
    ATTRIBUTE_COLUMNS,
    CLEAN_COLUMNS,
    CLICK_COLUMNS,
    ORDER,
    SESSION_COLUMNS,
    SHOP_CONTRACT,
    Contract,
)
from clicktrail.errors import GateFailure
from clicktrail.functions.literals import sql_literal_list
from clicktrail.functions.sessions import HAS_SESSION_SQL
from clicktrail.operators.blocks import (
    BLOCK,
    BLOCK_KEY,
    DEFAULT_OVERLAP,
    SessionBlocks,
    block_index_sql,
)
from clicktrail.operators.cleaning import to_clean_table_schema
from clicktrail.operators.integrity import (
    DIGEST_PARTS,
    TableFingerprint,
    combine_digest_parts,
    row_digest,
)
from clicktrail.operators.sequences import IS_OUT_OF_SEQUENCE, summarize_sequences
from clicktrail.operators.validation import find_schema_issues
from clicktrail.plans.runs import require_outputs
from clicktrail.sources.buckets import BucketSpec, read_bucketed
from clicktrail.sources.storage import Location


class CleanTableCheckResult(NamedTuple):
    """The (observed, expected) values of each check, and the table's row count."""

    compared: dict[str, tuple[Any, Any]]
    stored_rows: int

    @property
    def checks(self) -> dict[str, bool]:
        """Whether each check passed."""
        return {
            name: observed == expected
            for name, (observed, expected) in self.compared.items()
        }


def check_clean_table(
    df: DataFrame, fingerprint: TableFingerprint, contract: Contract = SHOP_CONTRACT
) -> CleanTableCheckResult:
    """Validate a table as stored against the contract and its fingerprint, in one pass. All checks always run."""
    schema_issues = find_schema_issues(df, contract)
    sum_exprs = {"row_count": "1L", **DIGEST_PARTS}
    valid_columns = (name for name in CLICK_COLUMNS if name not in schema_issues)
    hashed_df = df.selectExpr(*valid_columns, f"{row_digest(df)} AS row_digest")
    if schema_issues:
        partials_df = hashed_df.selectExpr(
            "*",
            *(f"{expr} AS {name}" for name, expr in sum_exprs.items()),
            "true AS faulty",
        )
    else:
        sessions_df = summarize_sequences(
            hashed_df,
            SESSION_COLUMNS,
            {**sum_exprs, "invalid_rows": f"int(NOT {contract.is_valid()})"},
        )
        partials_df = sessions_df.selectExpr(
            "*", f"invalid_rows > 0 OR {IS_OUT_OF_SEQUENCE} AS faulty"
        )
    month_filter = f"month IN ({sql_literal_list(contract.months)})"
    months_sql = (
        "array()"
        if "month" in schema_issues
        else f"collect_set(month) FILTER (WHERE {month_filter})"
    )
    totals_df = partials_df.selectExpr(
        "count_if(faulty)",
        f"size({months_sql})",
        *(f"sum({name})" for name in sum_exprs),
    )
    invalid_count, month_count, row_count, *digest_sums = totals_df.collect()[0]

    actual = TableFingerprint(
        df.columns, row_count or 0, combine_digest_parts(digest_sums)
    )
    comparisons = {
        "contract": (
            schema_issues or f"{invalid_count} unsound sessions",
            "0 unsound sessions",
        ),
        "month_coverage": (month_count, len(contract.months)),
        "output_columns": (actual.columns, CLEAN_COLUMNS),
        "session_key": ("session_key" in actual.columns, True),
        "row_count": (actual.row_count, fingerprint.row_count),
        "column_count": (len(actual.columns), len(fingerprint.columns)),
        "content": (actual.sha256, fingerprint.sha256),
    }
    return CleanTableCheckResult(comparisons, actual.row_count)


@dataclass(frozen=True)
class CleanTable:
    """A folder containing the `clean` table, its data contract and its content fingerprint.

    The table is bucketed and sorted by session and block, with the block index stored as an extra column. Downstream
    session windows can reuse that layout, while a skewed session (such as a crawler's) is still spread across buckets.
    """

    folder: Location

    @classmethod
    def write(
        cls, clicks: DataFrame, folder: Location, contract: Contract = SHOP_CONTRACT
    ) -> CleanTable:
        bucket_spec = BucketSpec.for_session(
            folder.spark, BLOCK_KEY, (*BLOCK_KEY, ORDER)
        )
        bucketed_df = bucket_spec.arranged(
            to_clean_table_schema(clicks, f"{block_index_sql()} AS {BLOCK}")
        )
        fingerprint = TableFingerprint.of_written(
            bucketed_df, partial(bucket_spec.write, folder / "clean"), CLEAN_COLUMNS
        )
        (folder / "contract.json").write_json(contract.to_dict())
        (folder / "pins.json").write_json(asdict(fingerprint))
        return cls(folder)

    def read(self) -> DataFrame:
        return (self.folder / "clean").read_table().drop(BLOCK)

    def clicks(self) -> DataFrame:
        """Return the rows of a validated table, with an explicit not-null filter on the session key columns.

        Spark would otherwise add that filter to one branch of a session window, and shuffle the clicks once per branch.
        """
        return self.read().where(HAS_SESSION_SQL)

    def blocks(
        self, columns: Sequence[str] = ATTRIBUTE_COLUMNS, overlap: int = DEFAULT_OVERLAP
    ) -> SessionBlocks:
        """Return the session columns, click_order and `columns`, ready for windowing. Shuffles an unbucketed table."""
        if (bucketed := read_bucketed(self.folder / "clean")) is None:
            return SessionBlocks.of(
                self.read().select(*SESSION_COLUMNS, ORDER, *columns), overlap
            )
        clicks, bucket_spec = bucketed
        return SessionBlocks.in_place(
            clicks.select(*SESSION_COLUMNS, ORDER, *columns, BLOCK),
            bucket_spec.count,
            overlap,
        )

    def pins(self) -> TableFingerprint:
        return TableFingerprint(**(self.folder / "pins.json").read_json())

    def contract(self) -> Contract:
        return Contract.from_dict((self.folder / "contract.json").read_json())

    def require(
        self, step: str, contract: Contract = SHOP_CONTRACT, all_months: bool = True
    ) -> int:
        """Read the table back and return its row count, raising if any check fails. The table is never repaired."""
        require_outputs(step, self.folder, ["clean", "contract.json", "pins.json"])
        result = check_clean_table(self.read(), self.pins(), contract)
        comparisons = {**result.compared, "same_contract": (self.contract(), contract)}
        issues = [
            {"rule": rule, "observed": observed, "expected": expected}
            for rule, (observed, expected) in comparisons.items()
            if observed != expected and (all_months or rule != "month_coverage")
        ]
        if failed_rules := [issue["rule"] for issue in issues]:
            message = f"the clean table in {self.folder.path} fails {failed_rules}"
            raise GateFailure(
                step, failed_rules, message, "Clean the raw data again.", issues
            )
        return result.stored_rows
