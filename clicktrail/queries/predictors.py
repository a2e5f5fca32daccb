"""Queries that build, audit and encode features, and validate scoring requests against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktrail.contract import CANONICAL_SORT_COLUMNS, CATEGORY_COLUMN, ORDER, TRAIN
from clicktrail.functions.sessions import HAS_SESSION_SQL
from clicktrail.models.encoding import FeatureEncoding
from clicktrail.operators import features, requests
from clicktrail.operators.cleaning import build_clean_blocks, clean_clicks
from clicktrail.operators.counting import create_literal_df
from clicktrail.plans.training import write_audit, write_features
from clicktrail.plans.updates import IncrementalFeatureTable
from clicktrail.queries.inputs import build_clean_transitions, click_log
from clicktrail.sources.csv_tables import export_sorted_csv, read_sorted_csv
from clicktrail.sources.storage import materialize, create_shared_folder
from clicktrail.sources.tables import read_table

_Z_SCORE_COLUMNS = {
    "price": "price_z",
    "clicks_so_far": "clicks_z",
    "distinct_categories_so_far": "distinct_z",
    "count_current_category_so_far": "count_z",
}


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the point-in-time feature table, including label and split, and return the stored result."""
    return write_features(
        features.build_features_from_log(click_log(spark, data_dir)),
        create_shared_folder(spark, "feature-table"),
    )


def feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table to a deterministic CSV and read it back with row numbers in canonical order."""
    folder = create_shared_folder(spark, "feature-export")
    export_sorted_csv(feature_table(spark, data_dir), folder, CANONICAL_SORT_COLUMNS)
    return read_sorted_csv(folder)


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 predictors and the label for the train split, without identifier columns."""
    return features.select_model_input(
        features.build_features_from_log(click_log(spark, data_dir, TRAIN)), TRAIN
    )


def recent_move_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lookback features over each click's current category run and a five-click window."""
    return features.build_recent_transition_features(
        build_clean_blocks(click_log(spark, data_dir), [CATEGORY_COLUMN])
    )


def split_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled row, session and class counts for each chronological split."""
    return features.split_manifest(build_clean_transitions(click_log(spark, data_dir)))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six data leakage checks on the stored feature table."""
    folder = create_shared_folder(spark, "leakage-audit")
    # Materializing drops the non-null constraint on the session key. Reapply it so window branches can reuse a shuffle.
    clicks_df = materialize(
        clean_clicks(click_log(spark, data_dir), features.FEATURE_INPUTS)
    ).where(HAS_SESSION_SQL)
    audit = write_audit(
        write_features(features.build_features(clicks_df), folder), clicks_df, folder
    )
    schema = "check_name string, severity string, checked bigint, violations bigint, passed boolean"
    return create_literal_df(
        spark, [tuple(check.values()) for check in audit["checks"]], schema
    )


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature table counts after each monthly incremental load, including late-arriving clicks."""
    table = IncrementalFeatureTable(
        create_shared_folder(spark, "incremental-feature-refresh")
    )
    table.apply_by_month(click_log(spark, data_dir))
    return table.growth().withColumnRenamed("batch", "load_month")


def _materialize_features(
    spark: SparkSession, data_dir: str, predictors: Sequence[str]
) -> DataFrame:
    return materialize(
        features.build_features_from_log(
            click_log(spark, data_dir),
            columns=("session_key", ORDER, "split", *predictors),
        )
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot indices for each transition, using levels fitted on the train split."""
    features_df = _materialize_features(
        spark, data_dir, features.CATEGORICAL_PREDICTORS
    )
    encoding = FeatureEncoding.fit(features_df.where(f"split = '{TRAIN}'"), numeric=())
    encoded_df = features_df.selectExpr(
        "session_key",
        ORDER,
        "split",
        f"{encoding.width}L AS width",
        f"{encoding.hot_slots()} AS hot_slots",
    )
    return encoded_df.selectExpr(
        "*", f"{len(encoding.levels)}L - size(hot_slots) AS unseen_values"
    )


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each transition's numeric predictors using the train split's mean and standard deviation."""
    features_df = _materialize_features(spark, data_dir, features.NUMERIC_PREDICTORS)
    encoding = FeatureEncoding.fit(
        features_df.where(f"split = '{TRAIN}'"), categorical=()
    )
    z_score_exprs = (
        f"{encoding.standard_score(name)} AS {alias}"
        for name, alias in _Z_SCORE_COLUMNS.items()
    )
    return features_df.selectExpr("session_key", ORDER, "split", *z_score_exprs)


def request_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors for each rejected request in `scoring_requests`."""
    rejected_df = requests.get_rejected_requests(
        read_table(spark, data_dir, "scoring_requests").distinct()
    )
    return rejected_df.selectExpr("request_id", "inline_outer(issues)")


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categorical distributions in valid requests and training data, flagging levels unseen in training."""
    valid_df = requests.filter_valid_requests(
        read_table(spark, data_dir, "scoring_requests")
    ).dropDuplicates(["request_id"])
    return requests.compute_request_drift(
        valid_df,
        features.build_features_from_log(
            click_log(spark, data_dir, TRAIN), columns=features.CATEGORICAL_PREDICTORS
        ),
    )
