"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.contract import SHOP_CONTRACT

SCHEMAS = {
    "click_log": f"line_id bigint, {SHOP_CONTRACT.schema}, received_at timestamp_ntz",
    "export_lines": "file_name string, line_no bigint, line_text string",
    "resent_clicks": f"resend_id bigint, {SHOP_CONTRACT.schema}, resent_at timestamp_ntz",
    "scoring_requests": (
        "request_id bigint, current_main_category bigint, prev_main_category bigint, colour bigint, location bigint, "
        "model_photography bigint, price_2 bigint, page bigint, country bigint, price bigint, clicks_so_far bigint, "
        "distinct_categories_so_far bigint, count_current_category_so_far bigint, requested_at timestamp_ntz"
    ),
    "prediction_log": (
        "example_id bigint, candidate_id string, trial_no bigint, split string, true_class bigint, "
        "predicted_class bigint, probabilities array<double>"
    ),
    "artifact_files": "file_path string, modified_at timestamp_ntz, content binary",
    "artifact_manifest": "file_path string, run_id string, sha256 string, size_bytes bigint",
    "codebook": "column_name string, code bigint, label string",
    "contract_rules": (
        "contract_version string, column_name string, nulls_allowed boolean, allowed_values array<bigint>, "
        "min_value bigint, max_value bigint, match_pattern string"
    ),
    "stated_figures": "claim_id bigint, metric_ref string, stated string, wording string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or a folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
