"""Shared DuckDB reference SQL for row validation, clean clicks and transitions.

The SQL is written directly from the definitions and shares no code with the Spark operators, so the two
implementations can be cross-checked.
"""

CLICK_COLUMNS = (
    "year, month, day, click_order, country, session_id, page_1_main_category, page_2_clothing_model, "
    "colour, location, model_photography, price, price_2, page"
)
SESSION_COLUMNS = "year, month, day, session_id"
SESSION_KEY_SQL = "printf('%d-%02d-%02d-s%d', year, month, day, session_id)"
SPLIT_SQL = """
CASE WHEN month IN (4, 5, 6) THEN 'train' WHEN month = 7 THEN 'validation' WHEN month = 8 THEN 'test' ELSE 'unknown' END
"""

# Maps each click column to its validation rule type and the SQL condition a valid value must satisfy.
COLUMN_RULES = {
    "year": ("range", "year = 2008"),
    "month": ("allowed_values", "month BETWEEN 4 AND 8"),
    "day": ("range", "day BETWEEN 1 AND 31"),
    "click_order": ("range", "click_order >= 1"),
    "country": ("range", "country BETWEEN 1 AND 47"),
    "session_id": ("range", "session_id >= 1"),
    "page_1_main_category": ("allowed_values", "page_1_main_category BETWEEN 1 AND 4"),
    "page_2_clothing_model": (
        "pattern",
        "regexp_full_match(page_2_clothing_model, '[A-P][0-9]+')",
    ),
    "colour": ("allowed_values", "colour BETWEEN 1 AND 14"),
    "location": ("allowed_values", "location BETWEEN 1 AND 6"),
    "model_photography": ("allowed_values", "model_photography BETWEEN 1 AND 2"),
    "price": ("range", "price >= 1"),
    "price_2": ("allowed_values", "price_2 BETWEEN 1 AND 2"),
    "page": ("allowed_values", "page BETWEEN 1 AND 5"),
}
COLUMN_NAMES = str(list(COLUMN_RULES))
IS_VALID_ROW = f"coalesce({' AND '.join(condition for _, condition in COLUMN_RULES.values())}, false)"


def round_half_even_sql(value: str, decimals: int = 4) -> str:
    """Return SQL for half-even rounding, treating values within floating-point error of a tie as ties."""
    return f"(round_even(round(({value}) * 1e{decimals}, 7), 0) / 1e{decimals})"


def percent(numerator: str, denominator: str) -> str:
    return f"coalesce({round_half_even_sql(f'100e0 * ({numerator}) / nullif({denominator}, 0)')}, 0)"


def label(column_name: str, code: str) -> str:
    """Return SQL that looks up the codebook label for `code`, falling back to the code itself.

    `code` must be a table-qualified SQL expression.
    """
    lookup_sql = f"SELECT book.label FROM codebook book WHERE book.column_name = '{column_name}' AND book.code = {code}"
    return f"coalesce(({lookup_sql}), {code}::VARCHAR)"


def depth_bucket_sql(depth: str) -> str:
    return f"""CASE WHEN {depth} > 20 THEN '21+' WHEN {depth} > 10 THEN '11-20' WHEN {depth} > 5 THEN '6-10'
                    ELSE {depth}::VARCHAR END"""


DEPTH_BUCKETS = "['1', '2', '3', '4', '5', '6-10', '11-20', '21+']"
CLASSES_CTE = "classes AS (SELECT unnest([1, 2, 3, 4])::BIGINT AS code)"
IS_VALID_SESSION = f"bool_and({IS_VALID_ROW}) AND count(*) = max(click_order) AND count(*) = count(DISTINCT click_order)"

CLEAN_CTE = f"""
distinct_rows AS (SELECT DISTINCT {CLICK_COLUMNS} FROM click_log),
sessions AS (SELECT {SESSION_COLUMNS}, count(*) AS depth FROM distinct_rows GROUP BY ALL HAVING {IS_VALID_SESSION}),
clean AS (SELECT {CLICK_COLUMNS}, {SESSION_KEY_SQL} AS session_key FROM distinct_rows JOIN sessions USING ({SESSION_COLUMNS}))
"""

# Requires `clean`. Defines `steps` (clicks with history features and next category) and `moves` (transitions).
TRANSITIONS_FROM_CLEAN_CTE = f"""
{CLASSES_CTE},
steps AS (
    SELECT *, {SPLIT_SQL} AS split, page_1_main_category AS current_main_category,
           lag(page_1_main_category, 1, 0) OVER visit AS prev_main_category,
           row_number() OVER visit AS clicks_so_far,
           count(DISTINCT page_1_main_category) OVER visit AS distinct_categories_so_far,
           row_number() OVER (PARTITION BY session_key, page_1_main_category ORDER BY click_order)
               AS count_current_category_so_far,
           lead(page_1_main_category) OVER visit AS next_main_category
    FROM clean WINDOW visit AS (PARTITION BY session_key ORDER BY click_order)
),
moves AS (SELECT * FROM steps WHERE next_main_category IS NOT NULL)
"""
TRANSITIONS_CTE = f"{CLEAN_CTE}, {TRANSITIONS_FROM_CLEAN_CTE}"

# Requires `moves`. Defines `matrix`, the transition count and row percentage for each category pair.
TRANSITION_MATRIX_CTE = f"""
cells AS (
    SELECT a.code AS from_code, b.code AS to_code,
           (SELECT count(*) FROM moves WHERE current_main_category = a.code AND next_main_category = b.code) AS moves
    FROM classes a, classes b
),
matrix AS (SELECT *, {percent("moves", "sum(moves) OVER (PARTITION BY from_code)")} AS probability_pct FROM cells)
"""

_CATEGORICAL_DOMAINS = {
    "current_main_category": (1, 4),
    "prev_main_category": (0, 4),
    "colour": (1, 14),
    "location": (1, 6),
    "model_photography": (1, 2),
    "price_2": (1, 2),
    "page": (1, 5),
    "country": (1, 47),
}
CATEGORICAL_PREDICTORS = list(_CATEGORICAL_DOMAINS)
REQUEST_DOMAINS = {
    **_CATEGORICAL_DOMAINS,
    "price": (1, 1000),
    "clicks_so_far": (1, 500),
    "distinct_categories_so_far": (1, 4),
    "count_current_category_so_far": (1, 500),
}
_IS_IN_DOMAIN = " AND ".join(
    f"{name} BETWEEN {low} AND {high}" for name, (low, high) in REQUEST_DOMAINS.items()
)
REQUESTS_CTE = f"""
requests AS (
    SELECT DISTINCT *, coalesce({_IS_IN_DOMAIN}, false) AS in_domain,
           in_domain AND distinct_categories_so_far <= clicks_so_far AND count_current_category_so_far <= clicks_so_far
               AND (prev_main_category = 0) = (clicks_so_far = 1) AS is_valid
    FROM scoring_requests
)
"""
