import json
from dataclasses import replace

import pytest

from clicktrail.contract import (
    CATEGORY_COLUMN,
    ORDER,
    SHOP_CONTRACT,
    ColumnRule,
    Contract,
)
from clicktrail.functions.literals import sql_literal
from clicktrail.models.transition import TransitionModel
from clicktrail.operators.cleaning import build_clean_blocks
from clicktrail.operators.features import build_features_from_log, split_manifest
from clicktrail.operators.transitions import (
    build_category_transitions,
    compute_transition_shares,
)
from tests.comparison import rows_of
from tests.samples import make_click_log_df, session


def test_contract_round_trips_through_json():
    assert (
        Contract.from_dict(json.loads(json.dumps(SHOP_CONTRACT.to_dict())))
        == SHOP_CONTRACT
    )


@pytest.mark.parametrize(
    "rule",
    [
        ColumnRule("price", nullable=True),
        ColumnRule(CATEGORY_COLUMN, allowed_values=(0, 1)),
        ColumnRule(CATEGORY_COLUMN, min_value=1, max_value=4),
        ColumnRule(ORDER, min_value=0),
    ],
)
def test_rejects_rules_unsupported_by_operators(rule):
    with pytest.raises(ValueError):
        SHOP_CONTRACT.with_rule(rule)


def test_rejects_overlapping_split_months():
    with pytest.raises(ValueError):
        replace(
            SHOP_CONTRACT,
            split_months={"train": (4, 5), "validation": (5,), "test": (6,)},
        )


def test_custom_classes_and_months_propagate_to_features_and_models(spark):
    contract = replace(
        SHOP_CONTRACT, split_months={"train": (1,), "validation": (2,), "test": (3,)}
    )
    contract = contract.with_rule(ColumnRule(CATEGORY_COLUMN, allowed_values=(30, 10)))
    contract = contract.with_rule(ColumnRule("month", min_value=1, max_value=12))
    log_df = make_click_log_df(
        spark,
        [
            *session(1, [10, 30, 30, 10], month=1),
            *session(2, [1, 2], month=1),
            *session(3, [10, 10], month=9),
        ],
    )

    transitions_df = build_category_transitions(
        build_clean_blocks(log_df, [CATEGORY_COLUMN], contract), contract
    )
    assert rows_of(compute_transition_shares(transitions_df, contract)) == [
        (10, 10, 1, 50.0),
        (10, 30, 1, 50.0),
        (30, 10, 1, 50.0),
        (30, 30, 1, 50.0),
    ]
    features_df = build_features_from_log(log_df, contract)
    assert rows_of(features_df, "split", ORDER, "count_current_category_so_far") == [
        ("train", 1, 1),
        ("train", 2, 1),
        ("train", 3, 2),
        ("unknown", 1, 1),
    ]
    assert ("train", 3, 1, 1, 2, True) in rows_of(split_manifest(features_df, contract))
    assert TransitionModel.fit(
        features_df.where("split = 'train'"), contract
    ).moves == [[0, 1], [1, 1]]


@pytest.mark.parametrize(
    "value",
    ["it's", 'a "b"', "back\\slash\\", "${env:HOME}", "\n", "", -(2**63), 1e-300, -0.5],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(sql_literal(value)).collect()[0][0] == value
