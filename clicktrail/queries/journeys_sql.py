"""DuckDB reference SQL for the queries in `journeys`."""

from clicktrail.queries.inputs_sql import (
    TRANSITION_MATRIX_CTE,
    TRANSITIONS_CTE,
    label,
    percent,
)

_CATEGORY = "page_1_main_category"
_STICKINESS_GRADE_SQL = "CASE WHEN same_pct >= 70 THEN 'strongly' WHEN same_pct >= 50 THEN 'moderately' ELSE 'weakly' END"

TRANSITION_MATRIX = f"""
WITH {TRANSITIONS_CTE}, {TRANSITION_MATRIX_CTE}
SELECT from_code, {label(_CATEGORY, "m.from_code")} AS from_label, to_code, {label(_CATEGORY, "m.to_code")} AS to_label,
       moves, probability_pct
FROM matrix m
"""

_NEXT_CATEGORY_PCT_COLUMNS = ", ".join(
    f"{percent(f'count(*) FILTER (next_main_category = {code})', 'count(next_main_category)')} AS to_{code}_pct"
    for code in (1, 2, 3, 4)
)

TRANSITION_PIVOT = f"""
WITH {TRANSITIONS_CTE},
scoped AS (SELECT unnest(['all', split]) AS scope, current_main_category AS from_code, next_main_category FROM moves),
lines AS (SELECT unnest(['all', 'train', 'validation', 'test']) AS scope, code AS from_code FROM classes),
labelled AS (SELECT *, {label(_CATEGORY, "l.from_code")} AS from_label FROM lines l)
SELECT scope, from_code, from_label, count(next_main_category) AS moves, {_NEXT_CATEGORY_PCT_COLUMNS}
FROM labelled LEFT JOIN scoped USING (scope, from_code) GROUP BY ALL
"""

CATEGORY_STICKINESS = f"""
WITH {TRANSITIONS_CTE}, {TRANSITION_MATRIX_CTE},
totals AS (SELECT count(*) AS moves,
    count(*) FILTER (current_main_category = next_main_category) AS same_moves FROM moves),
strongest AS (
    SELECT * FROM (SELECT * FROM matrix WHERE from_code != to_code UNION ALL SELECT 0, 0, 0, 0)
    ORDER BY probability_pct DESC, from_code, to_code LIMIT 1
)
SELECT t.moves, same_moves, {percent("same_moves", "t.moves")} AS same_pct, {_STICKINESS_GRADE_SQL} AS grade,
       from_code, {label(_CATEGORY, "s.from_code")} AS from_label, to_code, {label(_CATEGORY, "s.to_code")} AS to_label,
       s.moves AS switch_moves, probability_pct AS switch_pct
FROM totals t, strongest s
"""

SEGMENT_STICKINESS = f"""
WITH {TRANSITIONS_CTE},
segments AS (
    SELECT column_name, code, count(*) AS moves, count(DISTINCT session_key) AS sessions,
           count(*) FILTER (current_main_category = next_main_category) AS same_moves
    FROM moves UNPIVOT (code FOR column_name IN (country, page, colour, location, model_photography, price_2))
    GROUP BY ALL
)
SELECT *, {percent("same_moves", "moves")} AS same_pct, {_STICKINESS_GRADE_SQL} AS grade FROM segments
"""

MONTHLY_TRANSITION_DRIFT = f"""
WITH {TRANSITIONS_CTE},
outcomes AS (SELECT month, split, current_main_category AS from_code, code,
    (next_main_category = code)::INT AS hit FROM moves, classes),
monthly AS (SELECT month, from_code, code, count(*) AS moves, avg(hit) AS share FROM outcomes GROUP BY ALL),
trained AS (SELECT from_code, code, avg(hit) AS train_share FROM outcomes WHERE split = 'train' GROUP BY ALL)
SELECT month, from_code, moves, max(share) FILTER (code = from_code) AS stay_share,
       max(train_share) FILTER (code = from_code) AS train_stay_share, sum(abs(share - train_share)) / 2 AS drift
FROM monthly LEFT JOIN trained USING (from_code, code) GROUP BY ALL
"""

# Requires `steps`. Defines `in_runs`, which numbers each session's runs of consecutive same-category clicks.
CATEGORY_RUN_CTES = """
in_runs AS (
    SELECT *, count(*) FILTER (prev_main_category != current_main_category)
                  OVER (PARTITION BY session_key ORDER BY click_order) AS run_no
    FROM steps
)
"""

CATEGORY_RUNS = f"""
WITH {TRANSITIONS_CTE}, {CATEGORY_RUN_CTES},
stays AS (
    SELECT current_main_category AS category, count(*) AS run_length, bool_or(next_main_category IS NULL) AS exited
    FROM in_runs GROUP BY session_key, run_no, category
)
SELECT category, run_length, count(*) AS runs, count(*) FILTER (NOT exited) AS ended_by_switch,
       count(*) FILTER (exited) AS ended_by_exit
FROM stays GROUP BY ALL
"""

CATEGORY_FORECAST = f"""
WITH RECURSIVE {TRANSITIONS_CTE},
states AS (SELECT unnest(range(5)) AS state),
chain AS (
    SELECT current_main_category AS origin, state, avg((coalesce(next_main_category, 0) = state)::INT) AS chance
    FROM steps, states GROUP BY ALL
    UNION ALL SELECT 0, state, (state = 0)::DOUBLE FROM states
),
outlook AS (
    SELECT origin AS start_category, 1::BIGINT AS steps_ahead, state, chance AS probability FROM chain WHERE origin > 0
    UNION ALL
    SELECT start_category, steps_ahead + 1, chain.state, sum(probability * chance)
    FROM outlook JOIN chain ON origin = outlook.state WHERE steps_ahead < 20 GROUP BY ALL
)
SELECT * FROM outlook
"""

EVENT_TRANSITION_MATRIX = f"""
WITH used AS (
    SELECT DISTINCT event_id, ts, user_id, event_type FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
),
followed AS (
    SELECT event_id, event_type AS from_type,
           lead(event_type) OVER (PARTITION BY user_id, ts::DATE ORDER BY ts, event_id, event_type) AS to_type
    FROM used
),
kinds AS (SELECT DISTINCT event_type FROM used),
cells AS (
    SELECT from_type, to_type, count(event_id) AS moves
    FROM (SELECT a.event_type AS from_type, b.event_type AS to_type FROM kinds a, kinds b)
    LEFT JOIN followed USING (from_type, to_type) GROUP BY ALL
)
SELECT *, {percent("moves", "sum(moves) OVER (PARTITION BY from_type)")} AS probability_pct FROM cells
"""
