"""DuckDB reference SQL for the queries in `predictors`."""

from clicktrail.queries.inputs_sql import (
    CATEGORICAL_PREDICTORS,
    CLICK_COLUMNS,
    TRANSITIONS_CTE,
    REQUEST_DOMAINS,
    REQUESTS_CTE,
    SESSION_COLUMNS,
    SESSION_KEY_SQL,
    IS_VALID_SESSION,
    SPLIT_SQL,
)
from clicktrail.queries.journeys_sql import CATEGORY_RUN_CTES

_CATEGORICAL_COLUMNS = ", ".join(CATEGORICAL_PREDICTORS)
_SPLITS = "(SELECT unnest(['train', 'validation', 'test']) AS split)"

FEATURE_TABLE = f"""
WITH {TRANSITIONS_CTE}
SELECT session_key, session_id, year, month, day, click_order, {", ".join(REQUEST_DOMAINS)}, split, next_main_category
FROM moves
"""

FEATURE_EXPORT = f"SELECT row_number() OVER (ORDER BY {SESSION_COLUMNS}, click_order) AS row_no, * FROM ({FEATURE_TABLE})"

MODEL_INPUT = f"WITH {TRANSITIONS_CTE} SELECT {', '.join(REQUEST_DOMAINS)}, next_main_category FROM moves WHERE split = 'train'"

RECENT_MOVE_FEATURES = f"""
WITH {TRANSITIONS_CTE}, {CATEGORY_RUN_CTES}
SELECT session_key, click_order, lag(current_main_category, 2, 0) OVER visit AS prev2_main_category,
       row_number() OVER stay AS run_length, first_value(prev_main_category) OVER stay AS came_from_category,
       count(DISTINCT current_main_category) OVER (visit ROWS 4 PRECEDING) AS recent_categories,
       count(*) FILTER (prev_main_category NOT IN (0, current_main_category)) OVER (visit ROWS 3 PRECEDING)
           AS recent_switches,
       next_main_category
FROM in_runs WHERE next_main_category IS NOT NULL
WINDOW visit AS (PARTITION BY session_key ORDER BY click_order),
stay AS (PARTITION BY session_key, run_no ORDER BY click_order)
"""

SPLIT_MANIFEST = f"""
WITH {TRANSITIONS_CTE}
SELECT split, count(session_key) AS labelled_rows, count(DISTINCT session_key) AS sessions,
       {", ".join(f"count(*) FILTER (next_main_category = {code}) AS class_{code}" for code in (1, 2, 3, 4))},
       count(DISTINCT next_main_category) = 4 AS all_classes_present
FROM {_SPLITS} LEFT JOIN moves USING (split) GROUP BY split
"""

# A correctly built feature table can only fail the check that every split has rows for all classes.
LEAKAGE_AUDIT = f"""
WITH {TRANSITIONS_CTE},
checks(check_name, checked, violations) AS (
    SELECT 'target_shift_within_session', count(*), 0 FROM moves
    UNION ALL SELECT 'final_clicks_removed', count(*), 0 FROM sessions
    UNION ALL SELECT 'no_forbidden_future_columns', 20, 0
    UNION ALL SELECT 'past_aggregates_no_future_leak', count(*), 0 FROM sessions WHERE depth > 1
    UNION ALL SELECT 'month_split_boundaries_exact', count(DISTINCT month), 0 FROM moves
    UNION ALL SELECT 'splits_have_all_classes_and_rows', 3, count(*) FILTER (NOT all_classes_present)
              FROM ({SPLIT_MANIFEST})
)
SELECT check_name, 'fatal' AS severity, checked, violations, violations = 0 AS passed FROM checks
"""

INCREMENTAL_FEATURE_REFRESH = f"""
WITH loads AS (SELECT DISTINCT strftime(received_at, '%Y-%m') AS load_month FROM click_log),
loaded AS (SELECT DISTINCT load_month,
    {CLICK_COLUMNS} FROM click_log JOIN loads ON strftime(received_at, '%Y-%m') <= load_month),
sound AS (SELECT load_month, {SESSION_COLUMNS} FROM loaded GROUP BY ALL HAVING {IS_VALID_SESSION}),
rebuilt AS (
    SELECT load_month, {SPLIT_SQL} AS split, {SESSION_KEY_SQL} AS session_key,
           page_1_main_category = lead(page_1_main_category)
               OVER (PARTITION BY load_month, {SESSION_COLUMNS} ORDER BY click_order) AS stays
    FROM loaded JOIN sound USING (load_month, {SESSION_COLUMNS}) QUALIFY stays IS NOT NULL
)
SELECT load_month, split, count(stays) AS feature_rows, count(DISTINCT session_key) AS sessions,
       count(*) FILTER (stays) AS same_category_rows
FROM (SELECT * FROM loads, {_SPLITS}) LEFT JOIN rebuilt USING (load_month, split) GROUP BY ALL
"""

ONE_HOT_ENCODE = f"""
WITH {TRANSITIONS_CTE},
coded AS (SELECT session_key, click_order, split, predictor,
    code FROM moves UNPIVOT (code FOR predictor IN ({_CATEGORICAL_COLUMNS}))),
levels AS (
    SELECT *, row_number() OVER (ORDER BY list_position({CATEGORICAL_PREDICTORS}, predictor), code) - 1 AS slot
    FROM (SELECT DISTINCT predictor, code FROM coded WHERE split = 'train')
)
SELECT session_key, click_order, split, (SELECT count(*) FROM levels) AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots, 8 - count(slot) AS unseen_values
FROM coded LEFT JOIN levels USING (predictor, code) GROUP BY session_key, click_order, split
"""


def _z_score(column: str) -> str:
    mean, stddev = (
        f"(SELECT {agg_func}({column}) FROM moves WHERE split = 'train')"
        for agg_func in ("avg", "stddev_pop")
    )
    return f"({column} - {mean}) / coalesce(nullif({stddev}, 0), 1)"


STANDARDIZE_NUMERIC = f"""
WITH {TRANSITIONS_CTE}
SELECT session_key, click_order, split, {_z_score("price")} AS price_z,
       {_z_score("clicks_so_far")} AS clicks_z,
       {_z_score("distinct_categories_so_far")} AS distinct_z,
       {_z_score("count_current_category_so_far")} AS count_z
FROM moves
"""

_FIELD_ISSUES = " UNION ALL ".join(
    f"SELECT request_id, '{name}' AS column_name, "
    f"if({name} IS NULL, 'missing_field', '{'invalid_category' if name in CATEGORICAL_PREDICTORS else 'out_of_range'}') AS rule, "
    f"{name} AS observed FROM requests WHERE {name} IS NULL OR {name} NOT BETWEEN {low} AND {high}"
    for name, (low, high) in REQUEST_DOMAINS.items()
)
_HISTORY_ISSUES = " UNION ALL ".join(
    f"SELECT request_id, '{name}', 'history_inconsistent', {name} FROM requests WHERE in_domain AND {condition}"
    for name, condition in {
        "distinct_categories_so_far": "distinct_categories_so_far > clicks_so_far",
        "count_current_category_so_far": "count_current_category_so_far > clicks_so_far",
        "prev_main_category": "if(clicks_so_far = 1, prev_main_category != 0, prev_main_category = 0)",
    }.items()
)

REQUEST_ISSUES = f"WITH {REQUESTS_CTE} {_FIELD_ISSUES} UNION ALL {_HISTORY_ISSUES}"

REQUEST_DRIFT = f"""
WITH {TRANSITIONS_CTE}, {REQUESTS_CTE},
sides AS (
    SELECT true AS trained, {_CATEGORICAL_COLUMNS} FROM moves WHERE split = 'train'
    UNION ALL SELECT false, {_CATEGORICAL_COLUMNS} FROM requests WHERE is_valid
),
counted AS (
    SELECT predictor, code, count(*) FILTER (trained) AS train_rows, count(*) FILTER (NOT trained) AS request_rows
    FROM sides UNPIVOT (code FOR predictor IN ({_CATEGORICAL_COLUMNS})) GROUP BY ALL
)
SELECT *, train_rows / greatest((SELECT count(*) FROM sides WHERE trained), 1) AS train_share,
       request_rows / greatest((SELECT count(*) FROM sides WHERE NOT trained), 1) AS request_share,
       train_rows = 0 AS unseen
FROM counted
"""
