"""DuckDB reference SQL for the output of the jobs in `streams` after all input has been processed."""

from clicktrail.queries.exports_sql import PASSING_FILES_CTE
from clicktrail.queries.inputs_sql import (
    CLASSES_CTE,
    CLICK_COLUMNS,
    TRANSITION_MATRIX_CTE,
    TRANSITIONS_FROM_CLEAN_CTE,
    REQUESTS_CTE,
    COLUMN_RULES,
    SESSION_KEY_SQL,
    IS_VALID_ROW,
)
from clicktrail.queries.modelling_sql import TRANSITION_MODEL_CTES

_VALID_ROWS_CTE = f"valid_rows AS (SELECT *, {SESSION_KEY_SQL} AS session_key FROM click_log WHERE {IS_VALID_ROW})"

_FIRST_ARRIVALS_CTES = f"""
{_VALID_ROWS_CTE},
counted AS (
    SELECT *, click_order = dense_rank() OVER (PARTITION BY session_key ORDER BY click_order) AS verified
    FROM valid_rows
    QUALIFY line_id = min(line_id) OVER (PARTITION BY session_key, click_order)
)
"""

STREAM_CLICK_INGEST = f"WITH {_VALID_ROWS_CTE} SELECT DISTINCT {CLICK_COLUMNS}, session_key FROM valid_rows"

STREAM_EXPORT_GATE = f"""
WITH {PASSING_FILES_CTE},
loaded AS (SELECT * FROM parsed JOIN passing USING (file_name))
SELECT file_name, if(file_name IN (SELECT file_name FROM passing), 'loaded', 'refused') AS status,
       (SELECT count(*) FROM data_lines d WHERE d.file_name = f.file_name) AS data_lines,
       (SELECT count(*) FROM loaded l WHERE l.file_name = f.file_name) AS loaded_rows,
       (SELECT count(DISTINCT {SESSION_KEY_SQL}) FROM loaded l WHERE l.file_name = f.file_name) AS loaded_sessions
FROM (SELECT DISTINCT file_name FROM export_lines) f
"""


def _count_violations(rule_type: str) -> str:
    is_violation = " OR ".join(
        f"NOT ({condition})"
        for column_rule_type, condition in COLUMN_RULES.values()
        if column_rule_type == rule_type
    )
    return f"count(*) FILTER ({is_violation}) AS {rule_type}_rows"


STREAM_QUALITY_MONITOR = f"""
SELECT received_at::DATE AS arrival_date, count(*) AS row_count,
       count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in COLUMN_RULES)}) AS null_rows,
       {_count_violations("allowed_values")}, {_count_violations("range")}, {_count_violations("pattern")},
       count(*) FILTER (NOT {IS_VALID_ROW}) AS invalid_rows
FROM click_log GROUP BY ALL
"""

STREAM_SESSION_PROGRESS = f"""
WITH {_FIRST_ARRIVALS_CTES}
SELECT session_key, count(*) AS depth, max(click_order) AS last_order, count(*) FILTER (verified) AS verified_order,
       bool_and(verified) AS complete
FROM counted GROUP BY ALL
"""

STREAM_TRANSITION_COUNTS = f"""
WITH {_VALID_ROWS_CTE}, {CLASSES_CTE},
seen AS (SELECT DISTINCT session_key, click_order, page_1_main_category AS category FROM valid_rows),
moves AS (
    SELECT a.category AS current_main_category, b.category AS next_main_category
    FROM seen a JOIN seen b ON a.session_key = b.session_key AND a.click_order = b.click_order - 1
),
{TRANSITION_MATRIX_CTE}
SELECT from_code, to_code, moves AS pairs, probability_pct FROM matrix
"""

STREAM_SESSION_FEATURES = f"""
WITH {_FIRST_ARRIVALS_CTES}, clean AS (SELECT * FROM counted WHERE verified), {TRANSITIONS_FROM_CLEAN_CTE}
SELECT session_key, click_order, current_main_category, prev_main_category, clicks_so_far, distinct_categories_so_far,
       count_current_category_so_far
FROM steps
"""

STREAM_REQUEST_SCORING = f"""
WITH {TRANSITION_MODEL_CTES}, {REQUESTS_CTE}
SELECT requested_at::DATE AS request_date, if(is_valid, model.predicted_class, 0) AS predicted_class,
       count(*) AS requests
FROM requests LEFT JOIN model USING (current_main_category) GROUP BY 1, 2
"""
