"""DuckDB reference SQL for the transition model queries in `modelling`."""

from clicktrail.queries.inputs_sql import (
    TRANSITIONS_CTE,
    REQUESTS_CTE,
    depth_bucket_sql,
    label,
)
from clicktrail.queries.logged_models_sql import ROUNDED_METRICS, metrics_ctes


def _transition_model_ctes(cutoff_months: str) -> str:
    """Return CTEs that define `model`: one transition model per cutoff month, fitted on `moves` from earlier months."""
    return f"""
    model_cells AS (
        SELECT cutoff, current_category, code AS next_category,
               (SELECT count(*) FROM moves WHERE month < cutoff AND current_category IN (0, current_main_category)
                    AND next_main_category = code) AS moves
        FROM (SELECT unnest({cutoff_months}) AS cutoff), (SELECT unnest(range(5)) AS current_category), classes
    ),
    own_shares AS (SELECT *, moves / nullif(sum(moves) OVER (PARTITION BY cutoff, current_category), 0) AS share
        FROM model_cells),
    shares AS (
        SELECT *, coalesce(share, max(share) FILTER (current_category = 0) OVER (PARTITION BY cutoff, next_category), 0)
                   AS probability
        FROM own_shares
    ),
    model AS (
        SELECT cutoff, current_category AS current_main_category, list(probability ORDER BY next_category) AS p,
               first(next_category ORDER BY probability DESC, next_category) AS predicted_class
        FROM shares GROUP BY ALL
    )"""


TRANSITION_MODEL_CTES = f"""
{TRANSITIONS_CTE}, {_transition_model_ctes("[7]")},
scored AS (
    SELECT *, next_main_category AS true_class, p[next_main_category] AS p_true,
           {depth_bucket_sql("clicks_so_far")} AS bucket
    FROM moves JOIN model USING (current_main_category) WHERE split != 'train'
)
"""

TRANSITION_MODEL_FIT = f"""
WITH {TRANSITION_MODEL_CTES}
SELECT current_category, next_category, moves, probability, current_category > 0 AND share IS NULL AS fallback
FROM shares
"""

TRANSITION_MODEL_PREDICT = f"""
WITH {TRANSITION_MODEL_CTES}
SELECT session_key, click_order, split, true_class, predicted_class, p[1] AS p_1, p[2] AS p_2, p[3] AS p_3, p[4] AS p_4
FROM scored
"""

TRANSITION_MODEL_EVALUATION = f"""
WITH {TRANSITION_MODEL_CTES}, {metrics_ctes("split")}
SELECT split, examples AS scored_rows, {ROUNDED_METRICS} FROM scores
"""

METRICS_BY_SESSION_DEPTH = f"""
WITH {TRANSITION_MODEL_CTES}, {metrics_ctes("split, bucket")}
SELECT split, bucket, count(*) AS scored_rows, count(*) FILTER (predicted_class = true_class) AS correct_rows,
       count(*) FILTER (current_main_category != true_class) AS switch_rows, macro_f1, log_loss
FROM scored JOIN scores USING (split, bucket) GROUP BY ALL
"""

ROLLING_MONTH_BACKTEST = f"""
WITH {TRANSITIONS_CTE}, {_transition_model_ctes("[5, 6, 7, 8]")},
scored AS (
    SELECT *, next_main_category AS true_class, p[next_main_category] AS p_true
    FROM moves JOIN model USING (current_main_category) WHERE month = cutoff
),
{metrics_ctes("month")}
SELECT scores.month, count(*) AS train_rows, examples AS scored_rows, accuracy, macro_f1, log_loss
FROM scores JOIN moves ON moves.month < scores.month GROUP BY ALL
"""


def _most_frequent_train_label(condition: str) -> str:
    return f"""(
        SELECT label FROM history h WHERE split = 'train' AND {condition} GROUP BY label
        ORDER BY count(*) DESC, label LIMIT 1
    )"""


_SAME_CATEGORY = "h.current_category = c.current_category"
_SAME_CONTEXT = f"{_SAME_CATEGORY} AND h.prev_category = c.prev_category AND h.prev2_category = c.prev2_category"

HISTORY_TRANSITION_MODEL = f"""
WITH {TRANSITIONS_CTE},
history AS (
    SELECT lag(current_main_category, 2, 0) OVER (PARTITION BY session_key ORDER BY click_order) AS prev2_category,
           prev_main_category AS prev_category, current_main_category AS current_category, split,
           next_main_category AS label
    FROM moves WHERE split != 'test'
),
contexts AS (
    SELECT *, coalesce({", ".join(map(_most_frequent_train_label, (_SAME_CONTEXT, _SAME_CATEGORY, "true")))}, 1)
               AS predicted_class
    FROM (SELECT DISTINCT prev2_category, prev_category, current_category FROM history) c
)
SELECT prev2_category, prev_category, current_category, count(*) FILTER (split = 'train') AS train_moves,
       predicted_class,
       count(*) FILTER (split = 'validation') AS validation_moves,
       count(*) FILTER (split = 'validation' AND label = predicted_class) AS validation_correct,
       count(*) FILTER (split = 'validation' AND label = current_category) AS validation_stays
FROM history JOIN contexts USING (prev2_category, prev_category, current_category) GROUP BY ALL
"""

SCORE_REQUESTS_JOB = f"""
WITH {TRANSITION_MODEL_CTES}, {REQUESTS_CTE}
SELECT request_id, next_category AS class_code, {label("page_1_main_category", "s.next_category")} AS class_label,
       probability,
       row_number() OVER (PARTITION BY request_id ORDER BY probability DESC, next_category) AS place
FROM requests JOIN shares s ON current_category = current_main_category WHERE is_valid
"""
