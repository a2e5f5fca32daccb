"""DuckDB reference SQL for the queries in `catalogue`."""

from clicktrail.queries.inputs_sql import CLEAN_CTE, label

PRODUCT_PREFIX_COUNTS = f"""
WITH {CLEAN_CTE}
SELECT page_2_clothing_model[1] AS letter, count(*) AS click_count,
       count(DISTINCT page_2_clothing_model) AS distinct_products,
       (SELECT count(DISTINCT page_2_clothing_model) FROM clean) AS all_products
FROM clean GROUP BY letter
"""

PREFIX_ANOMALIES = f"""
WITH {CLEAN_CTE},
lettered AS (SELECT page_1_main_category AS code, page_2_clothing_model[1] AS letter FROM clean),
modal AS (
    SELECT code, letter AS modal_letter FROM lettered GROUP BY code, letter
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, letter) = 1
),
counted AS (
    SELECT code, modal_letter, count(*) AS click_count, count(*) FILTER (letter != modal_letter) AS deviating_rows
    FROM lettered JOIN modal USING (code) GROUP BY ALL
)
SELECT code, {label("page_1_main_category", "c.code")} AS label, modal_letter, click_count, deviating_rows,
       (sum(deviating_rows) OVER ())::BIGINT AS mismatch_total
FROM counted c
"""

PRODUCT_PATHS_CTE = f"""
{CLEAN_CTE},
paths AS (
    SELECT page_2_clothing_model AS first_product, lead(page_2_clothing_model) OVER visit AS second_product,
           lead(page_2_clothing_model, 2) OVER visit AS third_product
    FROM clean WINDOW visit AS (PARTITION BY session_key ORDER BY click_order)
)
"""

PRODUCT_NEXT_VIEWS = f"""
WITH {PRODUCT_PATHS_CTE},
counted AS (
    SELECT first_product AS from_product, second_product AS to_product, count(*) AS moves
    FROM paths WHERE first_product != second_product GROUP BY ALL
)
SELECT from_product, row_number() OVER (PARTITION BY from_product ORDER BY moves DESC, to_product) AS place, to_product,
       moves,
       moves / sum(moves) OVER (PARTITION BY from_product) AS move_share
FROM counted QUALIFY place <= 5
"""

PRODUCT_CO_VIEWS = f"""
WITH {CLEAN_CTE},
seen AS (SELECT DISTINCT session_key, page_2_clothing_model AS product FROM clean),
reach AS (SELECT product, count(*) AS product_sessions FROM seen GROUP BY ALL),
shared AS (
    SELECT a.product, b.product AS other_product, count(*) AS shared_sessions
    FROM seen a JOIN seen b ON a.session_key = b.session_key AND a.product != b.product GROUP BY ALL
)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY shared_sessions DESC, other_product) AS place,
       other_product, shared_sessions, product_sessions
FROM shared JOIN reach USING (product) QUALIFY place <= 10
"""

FREQUENT_PRODUCT_PATHS = f"""
WITH {PRODUCT_PATHS_CTE},
counted AS (
    SELECT *, count(*) AS estimate, (SELECT count(third_product) FROM paths) AS total_paths
    FROM paths WHERE third_product IS NOT NULL GROUP BY first_product, second_product, third_product
)
SELECT * FROM counted WHERE estimate >= greatest(total_paths / 20000, 3)
"""
