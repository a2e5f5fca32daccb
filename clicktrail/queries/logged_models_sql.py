"""DuckDB reference SQL for the queries in `logged_models`."""

from clicktrail.queries.inputs_sql import CLASSES_CTE, round_half_even_sql

_GROUP_KEYS = "candidate_id, trial_no, split"


def metrics_ctes(group_keys: str) -> str:
    """Return CTEs that define `per_class` and the unrounded `scores`, grouped by `group_keys`.

    Requires a `scored` CTE with true_class, predicted_class and p_true columns.
    """
    return f"""
    per_class AS (
        SELECT {group_keys}, code, count(*) FILTER (true_class = code) AS support,
               count(*) FILTER (predicted_class = code) AS said,
               count(*) FILTER (true_class = code AND predicted_class = code) AS hits,
               2 * hits / greatest(support + said, 1) AS f1
        FROM scored, classes GROUP BY {group_keys}, code
    ),
    losses AS (
        SELECT {group_keys}, if(bool_or(p_true IS NULL OR isnan(p_true)), NULL,
                          avg(-ln(least(greatest(p_true, pow(2, -52)), 1 - pow(2, -52))))) AS log_loss
        FROM scored GROUP BY {group_keys}
    ),
    scores AS (
        SELECT {group_keys}, sum(support)::BIGINT AS examples, sum(hits) / sum(support) AS accuracy, avg(f1) AS macro_f1,
               sum(f1 * support) / sum(support) AS weighted_f1, log_loss
        FROM per_class JOIN losses USING ({group_keys}) GROUP BY ALL
    )"""


ROUNDED_METRICS = ", ".join(
    f"{round_half_even_sql(name, 6)} AS {name}"
    for name in ("accuracy", "macro_f1", "weighted_f1", "log_loss")
)

_SCORED_CTES = f"""
{CLASSES_CTE},
scored AS (
    SELECT DISTINCT *, probabilities[true_class] AS p_true, probabilities[predicted_class] AS confidence
    FROM prediction_log WHERE true_class BETWEEN 1 AND 4 AND predicted_class BETWEEN 1 AND 4
),
{metrics_ctes(_GROUP_KEYS)}
"""

CONFUSION_MATRIX = f"""
WITH {_SCORED_CTES}
SELECT {_GROUP_KEYS}, a.code AS true_class, b.code AS predicted_class,
       count(*) FILTER (s.true_class = a.code AND s.predicted_class = b.code) AS examples,
       count(*) FILTER (s.true_class = a.code) AS true_total
FROM scored s, classes a, classes b GROUP BY {_GROUP_KEYS}, a.code, b.code
"""

PER_CLASS_METRICS = f"""
WITH {_SCORED_CTES},
figures AS (
    SELECT {_GROUP_KEYS}, code AS class_code, support, {round_half_even_sql("hits / greatest(said, 1)", 6)} AS precision_score,
           {round_half_even_sql("hits / greatest(support, 1)", 6)} AS recall_score, {round_half_even_sql("f1", 6)} AS f1
    FROM per_class
)
SELECT *, row_number() OVER (PARTITION BY {_GROUP_KEYS} ORDER BY f1, class_code) = 1 AS is_weakest FROM figures
"""

CLASSIFICATION_SUMMARY = (
    f"WITH {_SCORED_CTES} SELECT {_GROUP_KEYS}, examples, {ROUNDED_METRICS} FROM scores"
)

RANK_CANDIDATES = f"""
WITH best AS (
    SELECT * FROM ({CLASSIFICATION_SUMMARY}) WHERE split = 'validation'
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY macro_f1 DESC, weighted_f1 DESC, accuracy DESC,
        trial_no) = 1
)
SELECT candidate_id, trial_no,
       row_number() OVER (ORDER BY macro_f1 DESC, weighted_f1 DESC, accuracy DESC, log_loss NULLS LAST, candidate_id)
           AS place,
       macro_f1, weighted_f1, accuracy, log_loss
FROM best
"""

HOLDOUT_EVALUATION = f"""
SELECT candidate_id, trial_no, winner.macro_f1 AS validation_macro_f1, examples, tested.accuracy, tested.macro_f1,
       tested.weighted_f1, tested.log_loss, class_code AS weakest_class, f1 AS weakest_f1
FROM ({RANK_CANDIDATES}) winner
JOIN ({CLASSIFICATION_SUMMARY}) tested USING (candidate_id, trial_no)
JOIN ({PER_CLASS_METRICS}) USING ({_GROUP_KEYS})
WHERE place = 1 AND split = 'test' AND is_weakest
"""

CALIBRATION_TABLE = f"""
WITH {_SCORED_CTES}
SELECT {_GROUP_KEYS}, {" + ".join(f"(confidence >= 0.{bin_no}e0)::BIGINT" for bin_no in range(1, 10))} AS bin_no,
       count(*) AS examples,
       avg(confidence) AS mean_confidence, avg((true_class = predicted_class)::INT) AS accuracy
FROM scored WHERE confidence BETWEEN 0 AND 1 GROUP BY ALL
"""
