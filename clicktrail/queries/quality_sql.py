"""DuckDB reference SQL for the queries in `quality`."""

from clicktrail.queries.inputs_sql import (
    CLEAN_CTE,
    CLICK_COLUMNS,
    COLUMN_NAMES,
    COLUMN_RULES,
    SESSION_COLUMNS,
    SESSION_KEY_SQL,
    IS_VALID_SESSION,
    SPLIT_SQL,
    IS_VALID_ROW,
)

_PRODUCT = "page_2_clothing_model"

_LOG_CELLS_CTE = "log_cells AS ({})".format(
    " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name}::VARCHAR AS text, "
        f"{'NULL' if name == _PRODUCT else name}::BIGINT AS number, "
        f"'{rule_type}' AS kind, {condition} AS fits FROM click_log"
        for name, (rule_type, condition) in COLUMN_RULES.items()
    )
)
_DUPLICATE_ROW_COUNT = f"(SELECT count(*) FROM click_log) - (SELECT count(*) FROM (SELECT DISTINCT {CLICK_COLUMNS} FROM click_log))"

RAW_PROFILE = f"""
WITH {_LOG_CELLS_CTE},
per_column AS (
    SELECT column_name, count(kind) - count(text) AS null_count, count(DISTINCT text) AS kinds, min(number) AS low,
           max(number) AS high
    FROM (SELECT unnest({COLUMN_NAMES}) AS column_name) LEFT JOIN log_cells USING (column_name) GROUP BY ALL
)
SELECT 'rows' AS measure, '' AS item, count(*) AS amount FROM click_log
UNION ALL SELECT 'columns', '', 14
UNION ALL SELECT 'null_total', '', sum(null_count)::BIGINT FROM per_column
UNION ALL SELECT 'full_row_duplicates', '', {_DUPLICATE_ROW_COUNT}
UNION ALL SELECT 'session_count', '', count(DISTINCT {SESSION_KEY_SQL}) FROM click_log
UNION ALL SELECT 'nulls', column_name, null_count FROM per_column
UNION ALL SELECT 'cardinality', column_name, kinds FROM per_column
UNION ALL SELECT 'min', column_name, low FROM per_column WHERE column_name != '{_PRODUCT}'
UNION ALL SELECT 'max', column_name, high FROM per_column WHERE column_name != '{_PRODUCT}'
UNION ALL SELECT 'month_distribution', month::VARCHAR, count(*) FROM click_log WHERE month IS NOT NULL GROUP BY month
"""

_BROKEN_SESSIONS_CTE = f"""
broken AS (
    SELECT {SESSION_KEY_SQL} AS session_key, list_sort(list(click_order)) AS orders, count(*) AS click_count,
           count(*) - count(DISTINCT click_order) AS repeated_orders,
           count(DISTINCT click_order) FILTER (click_order >= 1) AS positive_orders
    FROM click_log WHERE session_key IS NOT NULL AND click_order IS NOT NULL
    GROUP BY ALL HAVING orders != range(1, click_count + 1)
)
"""

VALIDATION_REPORT = f"""
WITH {_LOG_CELLS_CTE}, {_BROKEN_SESSIONS_CTE},
named AS (
    SELECT DISTINCT kind AS rule, column_name, text FROM log_cells WHERE NOT fits
    UNION ALL SELECT 'duplicate_click_order', 'click_order', session_key FROM broken WHERE repeated_orders > 0
    UNION ALL SELECT 'click_order_sequence', 'click_order', session_key FROM broken
    UNION ALL SELECT 'month_coverage', 'month', month::VARCHAR
              FROM (SELECT unnest(range(4, 9)) AS month EXCEPT SELECT month FROM click_log)
)
SELECT rule, column_name, 'fatal' AS severity, count(*) AS offenders,
       '{{' || array_to_string(list_sort(list(text))[:8], ', ') || '}}'
           || if(count(*) > 8, ' (+' || (count(*) - 8) || ' more)', '') AS observed
FROM named GROUP BY rule, column_name
UNION ALL SELECT 'null_values', column_name, 'fatal', count(*), NULL FROM log_cells WHERE text IS NULL
          GROUP BY column_name
UNION ALL SELECT 'duplicate_rows', '', 'fatal', copies, NULL FROM (SELECT {_DUPLICATE_ROW_COUNT} AS copies) WHERE copies > 0
"""

STRICT_RUN_JOB = f"""
WITH verdict AS (
    SELECT count(*) AS issue_count, coalesce(string_agg(DISTINCT rule, ',' ORDER BY rule), '') AS validation_rules,
           count(*) > 0 AS failed, (SELECT count(*) FROM click_log) AS input_rows
    FROM ({VALIDATION_REPORT})
)
SELECT if(failed, 'FAIL', 'PASS') AS status, if(failed, 'prepare', NULL) AS failed_step, input_rows, issue_count,
       validation_rules, failed AS downstream_blocked, if(failed, 0, input_rows) AS clean_rows_written
FROM verdict
"""

SESSION_ORDER_FAULTS = f"""
WITH {_BROKEN_SESSIONS_CTE},
absent AS (
    SELECT session_key, unnest(range(1, least(orders[-1], click_count) + 1)) AS click_order FROM broken
    EXCEPT SELECT session_key, unnest(orders) FROM broken
)
SELECT session_key, click_count, orders[1] AS first_order, orders[-1] AS last_order, repeated_orders,
       greatest(orders[-1], 0) - positive_orders AS missing_orders,
       (SELECT min(click_order) FROM absent a WHERE a.session_key = b.session_key) AS first_missing
FROM broken b
"""

DRAFT_CONTRACT_CHECK = f"""
WITH {_LOG_CELLS_CTE},
known AS (SELECT * FROM contract_rules WHERE list_contains({COLUMN_NAMES}, column_name)),
stated AS (
    SELECT *, 'null_values' AS rule FROM known WHERE NOT nulls_allowed
    UNION ALL SELECT *, 'allowed_values' FROM known WHERE allowed_values IS NOT NULL AND column_name != '{_PRODUCT}'
    UNION ALL SELECT *, 'range' FROM known
              WHERE coalesce(min_value, max_value) IS NOT NULL AND column_name != '{_PRODUCT}'
    UNION ALL SELECT *, 'pattern' FROM known WHERE match_pattern IS NOT NULL
),
seen AS (SELECT column_name, text, number, count(*) AS times FROM log_cells GROUP BY ALL),
judged AS (
    SELECT contract_version, column_name, rule, text, times,
           CASE rule WHEN 'null_values' THEN text IS NULL
                     WHEN 'allowed_values' THEN number IS NOT NULL
                         AND NOT coalesce(list_contains(allowed_values, number), false)
                     WHEN 'range' THEN number < min_value OR number > max_value
                     ELSE NOT regexp_matches(text, '^(?:' || match_pattern || ')') END AS offends
    FROM stated LEFT JOIN seen USING (column_name)
)
SELECT contract_version, column_name, rule, coalesce(sum(times) FILTER (offends), 0)::BIGINT AS offending_rows,
       count(text) FILTER (offends) AS offending_values, offending_rows = 0 AS passed
FROM judged GROUP BY contract_version, column_name, rule
UNION ALL SELECT contract_version, column_name, 'missing_column', NULL, NULL, false
          FROM contract_rules ANTI JOIN known USING (contract_version, column_name)
"""

_ROW_TEXT = ", ';', ".join(
    f"""'"' || {name} || '"'""" if name == _PRODUCT else name for name in COLUMN_RULES
)

TABLE_FINGERPRINT = f"""
WITH numbered AS (SELECT {SPLIT_SQL} AS scope, ('0x' || sha256(concat({_ROW_TEXT}))[:15])::BIGINT AS number FROM click_log)
SELECT scope, count(*) AS row_count, sum(number)::VARCHAR AS digest FROM numbered GROUP BY scope
UNION ALL SELECT 'all', count(*), coalesce(sum(number), 0)::VARCHAR FROM numbered
"""

ARTIFACT_INVENTORY = """
SELECT file_path, coalesce(octet_length(content), 0) AS size_bytes, if(size_bytes > 0, sha256(content), NULL) AS sha256,
       if(size_bytes > 0, modified_at, NULL) AS modified_at
FROM artifact_files
"""

# Only valid for files with at most 1,024 byte ranges, where the hash tree has a single level.
ARTIFACT_TREE_HASHES = """
WITH files AS (
    SELECT file_path, coalesce(octet_length(content), 0) AS size_bytes, hex(content) AS digits FROM artifact_files
),
hashed AS (
    SELECT *, [sha256(unhex(substr(digits, 2 * start + 1, 32768))) FOR start IN range(0, size_bytes, 16384)] AS leaves
    FROM files
)
SELECT file_path, size_bytes, greatest(len(leaves), 1) AS ranges,
       if(len(leaves) > 1, sha256(array_to_string(leaves, '')), leaves[1]) AS tree_sha256
FROM hashed
"""

ARTIFACT_INTEGRITY_CHECK = """
WITH files AS (SELECT *, coalesce(octet_length(content), 0) AS bytes FROM artifact_files)
SELECT file_path, run_id, m.sha256 AS expected_sha256, size_bytes AS expected_size,
       if(bytes > 0, sha256(content), NULL) AS observed_sha256, coalesce(bytes, 0) AS observed_size,
       if(bytes > 0, f.modified_at, NULL) AS modified_at,
       CASE WHEN run_id IS NULL THEN 'unlisted' WHEN bytes IS NULL THEN 'artifact_missing' WHEN bytes = 0
           THEN 'artifact_empty'
            WHEN m.sha256 IS DISTINCT FROM observed_sha256 THEN 'hash_mismatch' WHEN size_bytes != bytes
                THEN 'size_mismatch'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM artifact_manifest) m FULL JOIN files f USING (file_path)
"""

_INVALID_COLUMNS = ", ".join(
    f"if({condition}, NULL, '{name}')" for name, (_, condition) in COLUMN_RULES.items()
)

QUARANTINE_SESSIONS = f"""
WITH {CLEAN_CTE},
judged AS (
    SELECT line_id, {SESSION_KEY_SQL} AS session_key,
           CASE WHEN line_id > min(line_id) OVER (PARTITION BY {CLICK_COLUMNS}) THEN 'duplicate_row'
                WHEN NOT {IS_VALID_ROW} THEN 'invalid_row'
                WHEN NOT bool_and({IS_VALID_ROW}) OVER (PARTITION BY {SESSION_COLUMNS}) THEN 'invalid_session'
                WHEN depth IS NULL THEN 'click_order_sequence' END AS reason,
           concat_ws(',', {_INVALID_COLUMNS}) AS bad_columns
    FROM click_log LEFT JOIN sessions USING ({SESSION_COLUMNS})
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

CLEAN_CLICK_TABLE = f"WITH {CLEAN_CTE} SELECT * FROM clean"

CANONICAL_EXPORT = f"WITH {CLEAN_CTE} SELECT row_number() OVER (ORDER BY {SESSION_COLUMNS}, click_order) AS row_no, * FROM clean"

RESEND_UPSERT = f"""
WITH {CLEAN_CTE},
sent AS (SELECT DISTINCT resend_id, {CLICK_COLUMNS} FROM resent_clicks),
usable AS (SELECT resend_id, {SESSION_COLUMNS} FROM sent GROUP BY ALL HAVING {IS_VALID_SESSION}),
newest AS (SELECT {SESSION_COLUMNS}, max(resend_id) AS resend_id FROM usable GROUP BY ALL)
SELECT {CLICK_COLUMNS}, {SESSION_KEY_SQL} AS session_key, resend_id FROM sent JOIN newest USING (resend_id, {SESSION_COLUMNS})
UNION ALL SELECT *, NULL FROM clean ANTI JOIN newest USING ({SESSION_COLUMNS})
"""

CODEBOOK_COVERAGE = """
WITH domains(column_name, last_code) AS (
    VALUES ('page_1_main_category', 4), ('country', 47), ('colour', 14), ('location', 6), ('model_photography', 2),
           ('price_2', 2)
), seen AS (
    SELECT column_name, code, count(*) AS click_rows
    FROM click_log
    UNPIVOT (code FOR column_name IN (page_1_main_category, country, colour, location, model_photography, price_2))
    GROUP BY ALL
), codes AS (
    SELECT column_name, unnest(range(1, last_code + 1)) AS code FROM domains
    UNION SELECT column_name, code FROM codebook
    UNION SELECT column_name, code FROM seen
), judged AS (
    SELECT column_name, code, label, coalesce(click_rows, 0) AS click_rows,
           CASE WHEN code BETWEEN 1 AND last_code THEN if(label IS NULL, 'missing_label', 'ok')
                ELSE if(label IS NULL, 'unknown_code', 'surplus_label') END AS status
    FROM codes JOIN domains USING (column_name)
    LEFT JOIN codebook USING (column_name, code) LEFT JOIN seen USING (column_name, code)
)
SELECT *, bool_and(status IN ('ok', 'unknown_code')) OVER (PARTITION BY column_name) AS column_covered FROM judged
"""
