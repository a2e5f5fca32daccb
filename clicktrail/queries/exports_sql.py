"""DuckDB reference SQL for the queries in `exports`."""

from clicktrail.queries.inputs_sql import (
    CLICK_COLUMNS,
    COLUMN_NAMES,
    DEPTH_BUCKETS,
    TRANSITION_MATRIX_CTE,
    TRANSITIONS_FROM_CLEAN_CTE,
    COLUMN_RULES,
    SESSION_COLUMNS,
    SESSION_KEY_SQL,
    IS_VALID_ROW,
    depth_bucket_sql,
    label,
    percent,
)

_PRODUCT = "page_2_clothing_model"

_HEADERS_CTE = r"""
trimmed AS (SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS text FROM export_lines),
filled AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS written_at FROM trimmed
    WHERE text != ''
),
data_lines AS (SELECT * FROM filled WHERE written_at > 0),
header_cells AS (
    SELECT file_name, generate_subscripts(string_split(text, ';'), 1) AS cell_no,
           unnest(string_split(text, ';')) AS source_header
    FROM filled WHERE written_at = 0
),
headers AS (
    SELECT *, regexp_replace(
        trim(regexp_replace(lower(source_header), '[^0-9a-z]+', '_', 'g'), '_'), '^order$', 'click_order'
    ) AS column_name
    FROM header_cells
)
"""

_TYPED_COLUMNS_SQL = ", ".join(
    f"max({'cell' if name == _PRODUCT else 'number'}) FILTER (column_name = '{name}') AS {name}"
    for name in COLUMN_RULES
)

_PARSED_CTE = f"""
{_HEADERS_CTE},
collisions AS (SELECT file_name, column_name FROM headers GROUP BY ALL HAVING count(*) > 1),
wanted AS (
    SELECT file_name, unnest({COLUMN_NAMES}) AS column_name
    FROM (SELECT DISTINCT file_name FROM export_lines) ANTI JOIN collisions USING (file_name)
),
line_cells AS (
    SELECT file_name, line_no, written_at, column_name, nullif(string_split(text, ';')[cell_no], '') AS cell,
           CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]{{1,18}} *') THEN trim(cell)::BIGINT END AS number,
           column_name != '{_PRODUCT}' AND cell IS NOT NULL AND number IS NULL AS mistyped
    FROM data_lines JOIN wanted USING (file_name) LEFT JOIN headers USING (file_name, column_name)
),
parsed AS (
    SELECT file_name, line_no, written_at, {_TYPED_COLUMNS_SQL}, count(*) FILTER (mistyped) AS bad_cells FROM line_cells
    GROUP BY ALL
)
"""

PASSING_FILES_CTE = f"""
{_PARSED_CTE},
passing AS (
    SELECT file_name FROM wanted JOIN headers USING (file_name, column_name) GROUP BY ALL HAVING count(*) = 14
    EXCEPT
    SELECT file_name FROM parsed GROUP BY file_name, {SESSION_COLUMNS}
    HAVING NOT (bool_and({IS_VALID_ROW}) AND count(*) = max(click_order) AND count(*) = count(DISTINCT click_order))
)
"""

_ACCEPTED_CTE = f"""
{PASSING_FILES_CTE},
clean AS (
    SELECT {CLICK_COLUMNS}, {SESSION_KEY_SQL} AS session_key FROM parsed JOIN passing USING (file_name)
    QUALIFY file_name = max(file_name) OVER (PARTITION BY {SESSION_COLUMNS})
)
"""

NORMALIZE_HEADERS = f"""
WITH {_HEADERS_CTE}
SELECT *, count(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides,
       list_contains({COLUMN_NAMES}, column_name) AS in_contract
FROM headers
"""

PARSE_EXPORT_LINES = f"WITH {_PARSED_CTE} SELECT * EXCLUDE (written_at) FROM parsed"

EXPORT_FILE_INVENTORY = f"""
WITH {_HEADERS_CTE},
files AS (SELECT file_name,
    string_agg(line_text || chr(10), '' ORDER BY line_no) AS content FROM export_lines GROUP BY ALL)
SELECT file_name, strlen(content) AS size_bytes, sha256(content) AS sha256,
       (SELECT count(*) FROM data_lines d WHERE d.file_name = f.file_name) AS data_lines,
       (SELECT count(*) FROM headers h WHERE h.file_name = f.file_name) AS column_count
FROM files f
"""

_INVALID_VALUES_SQL = " UNION ALL ".join(
    f"SELECT file_name, '{rule_type}' AS rule, '{name}' AS column_name FROM parsed WHERE NOT ({condition})"
    for name, (rule_type, condition) in COLUMN_RULES.items()
)

VALIDATE_RAW_JOB = f"""
WITH {_PARSED_CTE},
missing AS (SELECT * FROM wanted ANTI JOIN headers USING (file_name, column_name)),
mistyped AS (SELECT file_name, column_name, count(*) AS offenders FROM line_cells WHERE mistyped GROUP BY ALL),
unreadable_keys AS (
    SELECT file_name FROM (SELECT file_name, column_name FROM missing UNION SELECT file_name, column_name FROM mistyped)
    WHERE column_name IN ('year', 'month', 'day', 'session_id', 'click_order')
),
visits AS (
    SELECT file_name, count(*) > count(DISTINCT click_order) AS repeats,
           list_sort(list(click_order)) != range(1, count(*) + 1) AS broken
    FROM parsed ANTI JOIN unreadable_keys USING (file_name)
    WHERE {SESSION_KEY_SQL} IS NOT NULL AND click_order IS NOT NULL GROUP BY file_name, {SESSION_COLUMNS}
),
issues AS (
    SELECT file_name, 'header_collision' AS rule, '' AS column_name, count(*) AS offenders FROM collisions
    GROUP BY file_name
    UNION ALL SELECT file_name, 'missing_column', column_name, 1 FROM missing
    UNION ALL SELECT file_name, 'dtype', column_name, offenders FROM mistyped
    UNION ALL SELECT file_name, 'null_values', column_name, count(*)
              FROM line_cells ANTI JOIN missing USING (file_name, column_name) WHERE cell IS NULL GROUP BY ALL
    UNION ALL SELECT file_name, rule, column_name, count(*)
              FROM ({_INVALID_VALUES_SQL}) ANTI JOIN mistyped USING (file_name, column_name) GROUP BY ALL
    UNION ALL SELECT file_name, 'duplicate_rows', '', count(*) - count(DISTINCT text) AS copies
              FROM data_lines ANTI JOIN collisions USING (file_name) GROUP BY file_name HAVING copies > 0
    UNION ALL SELECT file_name, 'duplicate_click_order', 'click_order', count(*) FROM visits WHERE repeats
              GROUP BY file_name
    UNION ALL SELECT file_name, 'click_order_sequence', 'click_order', count(*) FROM visits WHERE broken
              GROUP BY file_name
)
SELECT * FROM issues
UNION ALL SELECT DISTINCT file_name, 'pass', '', 0 FROM export_lines ANTI JOIN issues USING (file_name)
"""

GRADED_VALIDATION_JOB = f"""
WITH graded AS (
    SELECT file_name,
           CASE WHEN rule = 'pass' THEN NULL
                WHEN rule = 'pattern' OR rule = 'range' AND column_name = 'country' THEN 'info'
                WHEN rule IN ('allowed_values', 'range')
                     AND column_name IN ('colour', 'location', 'model_photography', 'price', 'price_2', 'page')
                THEN 'warning' ELSE 'fatal' END AS severity
    FROM ({VALIDATE_RAW_JOB})
),
counted AS (
    SELECT file_name, count(severity) AS issue_count, count(*) FILTER (severity = 'fatal') AS fatal_count,
           count(*) FILTER (severity = 'warning') AS warning_count, count(*) FILTER (severity = 'info') AS info_count
    FROM graded GROUP BY ALL
),
sizes AS (
    WITH {_PARSED_CTE} SELECT file_name, count(*) AS size, count(*) FILTER (NOT {IS_VALID_ROW}) AS invalid FROM parsed GROUP BY ALL
)
SELECT file_name, if(fatal_count > 0, 'FAIL', if(issue_count > 0, 'PASS (warnings only)', 'PASS')) AS status,
       issue_count, fatal_count, warning_count, info_count,
       if(fatal_count > 0, 0, coalesce(size, 0)) AS loaded_rows,
       if(fatal_count > 0, 0, coalesce(invalid, 0)) AS flagged_rows
FROM counted LEFT JOIN sizes USING (file_name)
"""

CLEANING_LEDGER = f"""
WITH {PASSING_FILES_CTE},
sorted AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY {SESSION_COLUMNS}, click_order) AS sorted_at
    FROM parsed),
files AS (
    SELECT file_name, count(line_no) AS input_rows, count(*) FILTER (written_at != sorted_at) AS moved_rows,
           count(DISTINCT {SESSION_KEY_SQL}) AS sessions
    FROM passing LEFT JOIN sorted USING (file_name) GROUP BY ALL
),
steps(step_no, step) AS (
    VALUES (1::BIGINT, 'parse_and_validate'), (2, 'normalize_column_names'), (3, 'reject_full_row_duplicates'),
           (4, 'derive_session_key'), (5, 'canonical_sort'), (6, 'order_output_columns')
)
SELECT file_name, step_no, step, CASE step_no WHEN 4 THEN input_rows WHEN 5 THEN moved_rows ELSE 0 END AS affected_rows,
       input_rows, input_rows AS output_rows,
       (SELECT count(*) FROM headers h WHERE h.file_name = f.file_name) AS input_columns,
       15::BIGINT AS output_columns, sessions
FROM files f, steps
"""

CLEAN_JOB = f"WITH {_ACCEPTED_CTE} SELECT * FROM clean"

_CLICK_SHARE_SQL = percent("amount", "(SELECT count(*) FROM clean)")

# Requires a preceding `clean` CTE.
_SUMMARIES_SQL = f"""
{TRANSITIONS_FROM_CLEAN_CTE}, {TRANSITION_MATRIX_CTE},
categories AS (SELECT code, (SELECT count(*) FROM clean WHERE page_1_main_category = code) AS amount FROM classes),
depths AS (SELECT {depth_bucket_sql("count(*)")} AS bucket FROM clean GROUP BY session_key),
countries AS (SELECT country AS code, count(*) AS amount FROM clean GROUP BY ALL ORDER BY amount DESC, code LIMIT 15)
SELECT 'main_category_frequency' AS summary, code::VARCHAR AS item, {label("page_1_main_category", "c.code")} AS label,
       amount, {_CLICK_SHARE_SQL} AS pct FROM categories c
UNION ALL SELECT 'clicks_per_session_buckets', item, NULL, (SELECT count(*) FROM depths WHERE bucket = item), NULL
          FROM (SELECT unnest({DEPTH_BUCKETS}) AS item)
UNION ALL SELECT 'transition_matrix_pct', from_code || '->' || to_code, NULL, moves, probability_pct FROM matrix
UNION ALL SELECT 'top_countries', code::VARCHAR, {label("country", "c.code")}, amount, {_CLICK_SHARE_SQL} FROM countries c
UNION ALL SELECT 'month_coverage', month::VARCHAR, NULL, amount, {_CLICK_SHARE_SQL}
          FROM (SELECT month, count(*) AS amount FROM clean GROUP BY ALL)
"""

DESCRIBE_JOB = f"WITH {_ACCEPTED_CTE}, {_SUMMARIES_SQL}"

_SUMMARIES_BY_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT {load_no}::BIGINT AS load_no, * FROM (
        WITH clean AS (
            SELECT {CLICK_COLUMNS}, {SESSION_KEY_SQL} AS session_key FROM offered WHERE arrival <= {load_no}
            QUALIFY file_name = max(file_name) OVER (PARTITION BY {SESSION_COLUMNS})
        ), {_SUMMARIES_SQL})""" for load_no in range(1, 6)
)

INCREMENTAL_DESCRIBE_JOB = f"""
WITH {PASSING_FILES_CTE},
arrivals AS (
    SELECT file_name, (row_number() OVER (ORDER BY file_name) - 1) % 5 + 1 AS arrival
    FROM (SELECT DISTINCT file_name FROM export_lines)
),
offered AS MATERIALIZED (SELECT * FROM parsed JOIN passing USING (file_name) JOIN arrivals USING (file_name))
{_SUMMARIES_BY_LOAD_SQL}
"""

RESTART_RUN_JOB = f"""
WITH {_ACCEPTED_CTE},
attempts(attempt, outcome) AS (VALUES (1::BIGINT, 'stopped'), (2, 'completed'), (3, 'refused'))
SELECT attempt, outcome, (SELECT count(*) FROM clean) AS clean_rows,
       if(attempt = 1, 0, (SELECT count(*) - count(DISTINCT session_key) FROM clean)) AS feature_rows,
       attempt > 1 AS manifest_present
FROM attempts
"""
