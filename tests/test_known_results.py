"""Regression tests using small worked examples and reference results from a full season of a real shop's clickstream."""

from clicktrail.models.sweep import scorecard_of
from clicktrail.models.transition import TransitionModel
from clicktrail.operators import evaluation, transitions
from clicktrail.operators.cleaning import build_clean_blocks
from clicktrail.operators.counting import create_literal_df
from clicktrail.operators.features import (
    build_features,
    select_model_input,
    split_manifest,
)
from clicktrail.operators.headline import DescriptiveStats
from tests.comparison import rows_of
from tests.samples import make_click_log_df, session

# Full-season transition counts from the current category (rows) to the next category (columns).
SEASON_TRANSITION_COUNTS = [
    [34598, 3153, 3206, 2114],
    [2027, 25645, 2997, 1683],
    [2252, 1723, 26326, 2734],
    [1618, 1415, 1603, 28354],
]
# Confusion matrix for the season's last month: true category (rows) by predicted category (columns).
SEASON_CONFUSION_MATRIX = [
    [2888, 133, 174, 131],
    [242, 1869, 124, 110],
    [259, 234, 2245, 153],
    [217, 127, 251, 3067],
]


def cells(matrix):
    return [
        (row, column, count)
        for row, counts in enumerate(matrix, 1)
        for column, count in enumerate(counts, 1)
    ]


def test_season_stickiness_matches_reference(spark, codebook):
    schema = "current_main_category bigint, next_main_category bigint, moves bigint"
    stickiness = transitions.compute_category_stickiness(
        create_literal_df(spark, cells(SEASON_TRANSITION_COUNTS), schema), codebook
    )
    assert rows_of(
        stickiness, "moves", "same_pct", "grade", "from_code", "to_code", "switch_pct"
    ) == [(141_448, 81.2475, "strongly", 2, 3, 9.2637)]


def test_season_holdout_metrics_match_reference(spark):
    counts = create_literal_df(
        spark,
        cells(SEASON_CONFUSION_MATRIX),
        "true_class bigint, predicted_class bigint, examples bigint",
    )
    scorecard = evaluation.compute_scorecards(
        counts.selectExpr("*", "double(NULL) AS p_true"), []
    )
    rounded_scorecard = evaluation.with_weakest_class(
        evaluation.with_rounded_scores(scorecard)
    )
    assert rows_of(
        rounded_scorecard, "macro_f1", "weighted_f1", "accuracy", "weakest_class"
    ) == [(0.819539, 0.823794, 0.823707, 3)]
    per_class = rows_of(
        evaluation.explode_per_class_metrics(scorecard, []), "class_code", "f1"
    )
    assert [f1 for _, f1 in per_class] == [0.833237, 0.793968, 0.789798, 0.861154]


def test_descriptive_stats_for_six_short_sessions(spark, codebook):
    clicks = [
        *session(1, [1, 2, 1], month=4, day=1, country=29),
        *session(2, [3, 4], month=4, day=1, country=9),
        *session(1, [2, 3], month=5, day=2, country=44),
        *session(3, [4, 1, 2], month=6, day=3, country=12),
        *session(4, [1, 3], month=7, day=4, country=5),
        *session(5, [2, 4, 1], month=8, day=5, country=34),
    ]
    tables = DescriptiveStats.of(
        build_clean_blocks(make_click_log_df(spark, clicks)), codebook
    ).tables()
    assert rows_of(tables["session_depth"]) == [(6, 2, 3, 2.5, 2.5, 0.5, 3.0, 3.0)]
    assert rows_of(tables["categories"], "code", "click_count") == [
        (1, 5),
        (2, 4),
        (3, 3),
        (4, 3),
    ]
    assert rows_of(tables["stickiness"], "moves", "grade", "from_code", "to_code") == [
        (9, "weakly", 3, 4)
    ]
    assert rows_of(tables["months"].where("is_busiest"), "month", "click_count") == [
        (4, 5)
    ]
    assert rows_of(tables["countries"], "place", "code")[:3] == [
        (1, 12),
        (2, 29),
        (3, 34),
    ]


def test_transition_model_scores_perfectly_on_deterministic_transitions(spark):
    sessions = [
        session(session_id, [1, 2, 3, 4, 1], month=month)
        for month in range(4, 9)
        for session_id in range(1, 15)
    ]
    features = build_features(
        make_click_log_df(
            spark, [row for session_rows in sessions for row in session_rows]
        )
    )
    assert rows_of(split_manifest(features), "split", "labelled_rows", "sessions") == [
        ("test", 56, 14),
        ("train", 168, 42),
        ("validation", 56, 14),
    ]
    model = TransitionModel.fit(select_model_input(features, "train"))
    assert scorecard_of(model, select_model_input(features, "test"))["macro_f1"] == 1
