from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clicktrail.llm.fill_in_middle import FimConfig, apply_fim, invert_fim
from clicktrail.llm.queries import fill_in_middle_round_trip
from clicktrail.llm.queries_sql import FILL_IN_MIDDLE_SQL
from clicktrail.llm.skip_list import UNITS, SkipList
from clicktrail.operators.counting import create_literal_df
from tests.comparison import sort_rows, rows_of
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)

RESULT_COLUMNS = (
    "doc_id",
    "n_units",
    "form",
    "prefix_chars",
    "middle_chars",
    "fim_text",
    "restored",
)
UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}


def test_query_matches_reference_sql(spark, corpus_tables, stated):
    result = fill_in_middle_round_trip(spark, corpus_tables)
    assert (result.columns, rows_of(result)) == stated(FILL_IN_MIDDLE_SQL)


@given(
    st.lists(st.tuples(st.integers(1, 9), st.integers(1, 40)), max_size=300),
    st.integers(2, 5),
    st.integers(0, 99),
)
def test_skip_list_returns_prefix_sums_for_any_fan_out_and_seed(units, fan_out, seed):
    widths = np.array([(0, 0), *units]).T
    actual = SkipList(*widths[:, 1:], fan_out, seed).before(np.arange(len(units) + 1))
    np.testing.assert_array_equal(
        actual, [np.arange(len(units) + 1), *widths.cumsum(axis=1)]
    )


def test_skip_list_levels_span_all_units_with_bounded_fan_out():
    levels = SkipList(np.ones(1_000_000), np.ones(1_000_000)).lanes
    assert {int(level.widths[UNITS].sum()) for level in levels} == {1_000_001}
    assert (
        4 <= len(levels) <= 7
        and max(np.diff(level.down).max(initial=0) for level in levels[1:]) < 400
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_case_texts_match_brute_force_and_round_trip(spark, unit):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "x",
        "<P",
        "a<S>b",
        "<M>",
        "<<SS>> <P <M S> M>",
        "one\ntwo\n\nthree\n",
    ]
    rows = [
        *enumerate(texts * 30),
        (None, "no id"),
        (1, " "),
        (-5, "below zero"),
        (10**15, make_prose(1, 400_000) + "é"),
    ]
    config = FimConfig(unit)
    actual = rows_of(
        invert_fim(apply_fim(documents(spark, rows), config), config), *RESULT_COLUMNS
    )
    assert actual == sort_rows(
        (
            doc_id,
            *brute_force.fill_in_middle(doc_id, text, UNIT_PATTERNS[unit]),
            text or "",
        )
        for doc_id, text in rows
    )
    assert {row[2] for row in actual} == {"plain", "psm", "spm"} and any(
        row[4] == 0 for row in actual
    )


def test_rates_seed_and_sentinels_are_configurable(spark):
    docs = spark.range(4_000).selectExpr(
        "id AS doc_id", "'a <P> stays text here' AS text"
    )
    sentinels = {"prefix_mark": "[PRE]", "suffix_mark": "[SUF]", "middle_mark": "[MID]"}
    config, reseeded_config = (
        FimConfig(percent=50, suffix_first_percent=50, seed=seed, **sentinels)
        for seed in (1, 2)
    )
    actual = rows_of(
        invert_fim(apply_fim(docs, config), config),
        "doc_id",
        "fim_text",
        "form",
        "restored",
    )
    form_counts = Counter(row[2] for row in actual)
    assert form_counts == pytest.approx(
        {"plain": 2_000, "psm": 1_000, "spm": 1_000}, rel=0.1
    )
    assert {row[3] for row in actual} == {"a <P> stays text here"}
    assert rows_of(apply_fim(docs.repartition(5), config), "doc_id", "fim_text") == [
        row[:2] for row in actual
    ]
    assert rows_of(apply_fim(docs, reseeded_config), "doc_id", "fim_text") != [
        row[:2] for row in actual
    ]


@pytest.mark.parametrize(
    "wrong",
    [{"unit": "x"}, {"prefix_mark": ""}, {"suffix_mark": "<P>"}, {"middle_mark": "||"}],
)
def test_rejects_invalid_or_non_invertible_config(wrong):
    with pytest.raises(ValueError):
        FimConfig(**wrong)


def test_overwrites_only_conflicting_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, {7: "some text"}), "FORM", "fim_text", "restored", "prefix"
    )
    row = invert_fim(apply_fim(docs)).first()
    assert (row.form, row.restored, row.prefix, row["a.b"]) == (
        brute_force.fill_in_middle(7, "some text")[1],
        "some text",
        "other",
        "other",
    )
    assert invert_fim(apply_fim(documents(spark, {}))).isEmpty()


def test_invert_fim_returns_null_for_null_text_or_unknown_form(spark):
    df = create_literal_df(
        spark,
        [(None, "psm"), ("<P>a<S>c<M>b", None), ("a", "other")],
        "fim_text string, form string",
    )
    assert rows_of(invert_fim(df), "restored") == [(None,)] * 3
