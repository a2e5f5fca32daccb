"""Display labels from a `(column_name, code, label)` codebook. A missing label falls back to the code."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, when

from clicktrail.contract import CATEGORY_COLUMN, SHOP_CONTRACT, Contract
from clicktrail.functions.literals import sql_literal_list, sql_string_literal
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.lookup import fits_broadcast, join_lookup

# Coded columns that the codebook is expected to cover.
LABELLED_COLUMNS = (
    CATEGORY_COLUMN,
    "country",
    "colour",
    "location",
    "model_photography",
    "price_2",
)


def _select_codebook_entries(
    codebook: DataFrame, column_name: str, code_col: str, label_col: str
) -> DataFrame:
    return codebook.where(
        f"column_name = {sql_string_literal(column_name)}"
    ).selectExpr(f"code AS {code_col}", f"label AS {label_col}")


def _fill_label_with_code(df: DataFrame, code_col: str, label_col: str) -> DataFrame:
    return df.withColumn(label_col, expr(f"coalesce({label_col}, string({code_col}))"))


def with_label(
    summary: DataFrame,
    codebook: DataFrame,
    column_name: str,
    code_col: str = "code",
    label_col: str = "label",
) -> DataFrame:
    """Add `label_col` to an aggregated table whose `code_col` holds codes of the click column `column_name`."""
    return _fill_label_with_code(
        summary.join(
            _select_codebook_entries(codebook, column_name, code_col, label_col),
            code_col,
            "left",
        ),
        code_col,
        label_col,
    )


def with_row_labels(summary: DataFrame, codebook: DataFrame) -> DataFrame:
    """Add `label` to an aggregated table by joining the codebook on `column_name` and `code`."""
    return _fill_label_with_code(
        summary.join(codebook, ["column_name", "code"], "left"), "code", "label"
    )


def decode_columns(
    clicks: DataFrame,
    codebook: DataFrame,
    prefixes: Mapping[str, str],
    row_id_cols: Sequence[str],
) -> DataFrame:
    """Decode columns in a table of any size. `prefixes` maps each coded column to the prefix of two new columns.

    `<prefix>_label` holds the label. `<prefix>_display` is formatted like '1 (coats)', or is just the code if the
    codebook has no entries for the column. Both are null when the code is null.
    """
    can_broadcast = fits_broadcast(codebook)
    for column, prefix in prefixes.items():
        label_col = f"{prefix}_label"
        entries = _select_codebook_entries(codebook, column, column, label_col)
        clicks = _fill_label_with_code(
            join_lookup(
                clicks,
                entries,
                [column],
                "left",
                spread_by=row_id_cols,
                small=can_broadcast,
            ),
            column,
            label_col,
        )
        display_expr = when(
            entries.selectExpr("count(*) > 0").scalar(),
            expr(f"concat({column}, ' (', {label_col}, ')')"),
        )
        clicks = clicks.withColumn(
            f"{prefix}_display", display_expr.otherwise(expr(f"string({column})"))
        )
    return clicks


def lookup_labels(
    codes: Sequence[int], codebook: DataFrame | None, column_name: str
) -> dict[int, str]:
    """Collect the labels for a small list of codes from one column, preserving the order of `codes`."""
    predicate = f"column_name = {sql_string_literal(column_name)} AND code IN ({sql_literal_list(codes)})"
    label_by_code = (
        {}
        if codebook is None
        else dict(codebook.where(predicate).select("code", "label").collect())
    )
    return {code: label_by_code.get(code, str(code)) for code in codes}


def check_codebook_coverage(
    clicks: DataFrame,
    codebook: DataFrame,
    columns: Sequence[str] = LABELLED_COLUMNS,
    contract: Contract = SHOP_CONTRACT,
) -> DataFrame:
    """Return the label, row count and status of each column and code that is allowed, labelled or found in `clicks`.

    The status is ok, missing_label (allowed, not labelled), surplus_label (the reverse) or unknown_code (neither).
    `column_covered` is true when the column's labelled codes exactly match its allowed codes.
    """
    join_keys = ["column_name", "code"]
    allowed_codes = [
        (name, code, True) for name in columns for code in contract.rule(name).codes()
    ]
    declared_df = create_literal_df(
        clicks.sparkSession,
        allowed_codes,
        "column_name string, code bigint, allowed boolean",
    ).join(
        codebook.where(f"column_name IN ({sql_literal_list(columns)})"),
        join_keys,
        "full",
    )
    coverage_df = declared_df.groupBy("column_name").agg(
        expr("count(allowed, label) = count(*) AS column_covered")
    )
    code_counts = (
        clicks.unpivot([], list(columns), *join_keys)
        .where("code IS NOT NULL")
        .groupBy(*join_keys)
        .count()
    )
    status_sql = "if(allowed, if(label IS NULL, 'missing_label', 'ok'), if(label IS NULL, 'unknown_code', 'surplus_label'))"
    return (
        declared_df.join(code_counts, join_keys, "full")
        .join(broadcast(coverage_df), "column_name")
        .selectExpr(
            *join_keys,
            "label",
            "coalesce(count, 0) AS click_rows",
            f"{status_sql} AS status",
            "column_covered",
        )
    )
