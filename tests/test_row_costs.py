"""Test that per-row pipeline operations stay efficient and exact, using synthetic export files."""

import hashlib
import re
from unittest import mock

import pytest

from clicktrail.contract import ORDER, PRODUCT_COLUMN, SHOP_CONTRACT
from clicktrail.operators.cleaning import to_clean_table_schema
from clicktrail.operators.export_checks import (
    _build_cell_checks,
    drop_superseded_sessions,
)
from clicktrail.operators.integrity import TableFingerprint
from clicktrail.operators.lookup import join_lookup
from clicktrail.operators.profiling import profile
from clicktrail.operators.validation import Check, summarize_sessions_and_failures
from clicktrail.plans.clean_table import check_clean_table
from clicktrail.session import using_defaults
from clicktrail.sources.exports import ExportBatch
from clicktrail.sources.storage import materialize
from tests.comparison import rows_of
from tests.samples import click, make_export_lines, make_click_log_df, season, table

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8_000


def test_cell_check_codegen_stays_within_jit_method_size_limit(spark, capsys):
    export_df = materialize(
        ExportBatch.of(
            table(spark, "export_lines", make_export_lines("a.csv", [click()]))
        ).rows()
    )
    with using_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        summarize_sessions_and_failures(
            export_df, _build_cell_checks(SHOP_CONTRACT), ["file_name"]
        ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES


def test_counts_failures_when_checks_span_multiple_bitmask_words(spark):
    checks = [Check("range", "price", f"price > {bound}") for bound in range(130)]
    prices = [1, 63, 64, 127, 200]
    summary_df = summarize_sessions_and_failures(
        make_click_log_df(spark, [click(price=price) for price in [*prices, None]]),
        checks,
    )
    expected = {bound: sum(price > bound for price in prices) for bound in range(130)}
    assert dict(summary_df.select("check_no", "lines").collect()) == {
        None: 6,
        **expected,
    }


def test_profile_distinguishes_nulls_from_zeros_and_empty_strings(spark):
    null_row = click(price=None, **{PRODUCT_COLUMN: None})
    zero_row = click(price=0, **{PRODUCT_COLUMN: ""})
    metrics = {
        (name, item): value
        for name, item, value in profile(
            make_click_log_df(spark, [null_row, zero_row, zero_row])
        ).collect()
    }
    assert [metrics[name, "price"] for name in ("nulls", "cardinality", "min")] == [
        1,
        1,
        0,
    ]
    assert [metrics[name, PRODUCT_COLUMN] for name in ("nulls", "cardinality")] == [
        1,
        1,
    ]
    assert [
        metrics[name, ""] for name in ("rows", "null_total", "full_row_duplicates")
    ] == [3, 2, 1]


@pytest.mark.parametrize("size", [0, 1_000])
def test_table_digest_is_exact_sum_of_row_hashes(spark, size):
    expected = sum(
        int(hashlib.sha256(str(i).encode()).hexdigest()[:15], 16) for i in range(size)
    )
    assert TableFingerprint.of(spark.range(size)) == TableFingerprint(
        ["id"], size, str(expected)
    )


def test_fingerprint_is_computed_and_verified_without_decimal_arithmetic(spark):
    clean_df = materialize(to_clean_table_schema(make_click_log_df(spark, season(3))))
    with mock.patch.object(
        type(clean_df), "collect", autospec=True, side_effect=type(clean_df).collect
    ) as collect_spy:
        assert all(
            check_clean_table(clean_df, TableFingerprint.of(clean_df)).checks.values()
        )
    plans = [
        call.args[0]._jdf.queryExecution().optimizedPlan().toString()
        for call in collect_spy.call_args_list
    ]
    assert [(plan.count("sha2("), "decimal" in plan) for plan in plans] == [
        (1, False)
    ] * 2


def test_drop_superseded_sessions_does_not_shuffle_sessions_exported_once(
    spark, as_if_large
):
    key_exprs = (
        "id DIV 2 AS session_id",
        "1L AS day",
        "4L AS month",
        "2008L AS year",
        f"id % 2 + 1 AS {ORDER}",
    )
    original_df = spark.range(2_000).selectExpr(*key_exprs, "'a.csv' AS file_name")
    reexport_df = spark.range(20).selectExpr(*key_exprs, "'b.csv' AS file_name")
    clicks_df = materialize(original_df.union(reexport_df))
    with mock.patch(
        "clicktrail.operators.export_checks.join_lookup", wraps=join_lookup
    ) as join_spy:
        latest_df = drop_superseded_sessions(clicks_df, clicks_df.where(f"{ORDER} = 1"))
    assert rows_of(latest_df, *clicks_df.columns) == rows_of(
        original_df.where("session_id >= 10").union(reexport_df)
    )
    assert join_spy.call_args.args[0].count() < 100
