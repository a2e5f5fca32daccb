"""DuckDB reference SQL for the queries in `traffic`."""

from clicktrail.queries.catalogue_sql import PREFIX_ANOMALIES
from clicktrail.queries.inputs_sql import (
    CLASSES_CTE,
    CLEAN_CTE,
    DEPTH_BUCKETS,
    TRANSITIONS_CTE,
    COLUMN_RULES,
    depth_bucket_sql,
    label,
    percent,
    round_half_even_sql,
)
from clicktrail.queries.journeys_sql import CATEGORY_STICKINESS

_CATEGORY = "page_1_main_category"
_CODED_COLUMNS = ("colour", "location", "model_photography", "price_2", "page")
_SHARE_PCT = f"{percent('click_count', '(SELECT count(*) FROM clean)')} AS share_pct"


def _display(column: str) -> str:
    in_codebook = f"EXISTS (SELECT * FROM codebook WHERE column_name = '{column}')"
    return f"if({in_codebook}, c.{column} || ' (' || {label(column, f'c.{column}')} || ')', c.{column}::VARCHAR)"


DECODE_LABELS = f"""
SELECT line_id, {label(_CATEGORY, f"c.{_CATEGORY}")} AS category_label,
       {", ".join(f"{label(name, f'c.{name}')} AS {name}_label" for name in ("country", *_CODED_COLUMNS))},
       {_display(_CATEGORY)} AS category_display, {_display("page")} AS page_display
FROM click_log c
"""

SESSION_SUMMARY = f"""
WITH {TRANSITIONS_CTE}
SELECT session_key, split, count(*) AS click_count, count(DISTINCT {_CATEGORY}) AS distinct_categories,
       count(DISTINCT page_2_clothing_model) AS distinct_products, arg_min({_CATEGORY}, click_order) AS entry_category,
       arg_max({_CATEGORY}, click_order) AS exit_category,
       count(*) FILTER (prev_main_category NOT IN (0, {_CATEGORY})) AS switches
FROM steps GROUP BY ALL
"""

SESSION_DEPTH_STATS = f"""
WITH {CLEAN_CTE}
SELECT count(*) AS sessions, min(depth) AS depth_min, max(depth) AS depth_max, {round_half_even_sql("avg(depth)")} AS depth_mean,
       {round_half_even_sql("quantile_cont(depth, 0.5)")} AS depth_median, {round_half_even_sql("stddev_pop(depth)")} AS depth_std,
       {round_half_even_sql("quantile_cont(depth, 0.9)")} AS depth_p90, {round_half_even_sql("quantile_cont(depth, 0.99)")} AS depth_p99
FROM sessions
"""

SESSION_DEPTH_BUCKETS = f"""
WITH {CLEAN_CTE},
buckets AS (SELECT unnest(range(1, 9)) AS bucket_no, unnest({DEPTH_BUCKETS}) AS bucket)
SELECT *, (SELECT count(*) FROM sessions WHERE {depth_bucket_sql("depth")} = bucket) AS sessions FROM buckets
"""

MONTH_COVERAGE = f"""
WITH {CLEAN_CTE},
months AS (SELECT month, count(*) AS click_count, count(DISTINCT session_key) AS sessions FROM clean GROUP BY ALL)
SELECT *, {_SHARE_PCT}, row_number() OVER (ORDER BY click_count DESC, month) = 1 AS is_busiest FROM months
"""

CATEGORY_FREQUENCY = f"""
WITH {CLEAN_CTE}, {CLASSES_CTE},
counted AS (SELECT code, (SELECT count(*) FROM clean WHERE {_CATEGORY} = code) AS click_count FROM classes)
SELECT code, {label(_CATEGORY, "c.code")} AS label, click_count, {_SHARE_PCT} FROM counted c
"""

CODED_FREQUENCY = f"""
WITH {CLEAN_CTE},
counted AS (
    SELECT column_name, code, count(*) AS click_count FROM clean UNPIVOT (code FOR column_name IN ({", ".join(_CODED_COLUMNS)}))
    GROUP BY ALL
)
SELECT column_name, code, coalesce(label, code::VARCHAR) AS label, click_count, {_SHARE_PCT}
FROM counted LEFT JOIN codebook USING (column_name, code)
"""

TOP_COUNTRIES = f"""
WITH {CLEAN_CTE},
counted AS (SELECT country AS code, count(*) AS click_count FROM clean GROUP BY ALL)
SELECT row_number() OVER (ORDER BY click_count DESC, code) AS place, code, {label("country", "c.code")} AS label,
       click_count,
       {_SHARE_PCT}, count(*) OVER () AS distinct_countries
FROM counted c QUALIFY place <= 15
"""

PRICE_SUMMARY = f"""
WITH {CLEAN_CTE}
SELECT count(*) AS click_count, min(price) AS price_min, max(price) AS price_max, {round_half_even_sql("avg(price)")} AS price_mean,
       {round_half_even_sql("quantile_cont(price, 0.5)")} AS price_median, {round_half_even_sql("stddev_pop(price)")} AS price_std,
       count(DISTINCT price) AS distinct_prices,
       {percent("count(*) FILTER (price_2 = 1)", "count(*)")} AS above_category_avg_pct
FROM clean
"""

# Double the prices to keep integer arithmetic when the range is padded by 0.5 on each side (min price = max price).
PRICE_HISTOGRAM = f"""
WITH {CLEAN_CTE},
bins AS (
    SELECT unnest(range(1, 21)) AS bin_no, 2 * min(price)::HUGEINT - (min(price) = max(price))::INT AS lo,
           2 * max(price)::HUGEINT + (min(price) = max(price))::INT AS hi
    FROM clean HAVING count(*) > 0
)
SELECT bin_no, (lo + (bin_no - 1) * (hi - lo) / 20) / 2 AS lower_edge, (lo + bin_no * (hi - lo) / 20) / 2 AS upper_edge,
       (SELECT count(*) FROM clean WHERE 20 * (2 * price::HUGEINT - lo) >= (bin_no - 1) * (hi - lo)
            AND (20 * (2 * price::HUGEINT - lo) < bin_no * (hi - lo) OR bin_no = 20)) AS click_count
FROM bins
"""

HEADLINE_METRICS = f"""
WITH {CLEAN_CTE},
totals AS (
    SELECT count(*) AS clicks, count(DISTINCT month) AS months_count,
           list_sort(list(DISTINCT month))::VARCHAR AS months_list,
           count(DISTINCT day) AS days_count, count(DISTINCT country) AS distinct_countries,
           count(DISTINCT page_2_clothing_model) AS distinct_products, count(DISTINCT colour) AS distinct_colours,
           {percent(f"count(*) FILTER ({_CATEGORY} = 4)", "count(*)")} AS sale_category_share_pct,
           {" + ".join(f"count(*) - count({name})" for name in COLUMN_RULES)} AS null_total,
           count(*) - count(DISTINCT clean) AS duplicate_rows
    FROM clean
)
SELECT clicks AS rows, depths.sessions, clicks, sticky.moves AS target_rows, months_count, months_list, days_count,
       totals.distinct_countries, distinct_products, distinct_colours, depth_mean AS clicks_per_session_mean,
       depth_median AS clicks_per_session_median, depth_max AS clicks_per_session_max,
       (SELECT {percent("count(*) FILTER (depth = 1)", "count(*)")} FROM sessions) AS single_click_session_pct,
       category.code AS top_category_code, category.label AS top_category_label,
       coalesce(category.share_pct, 0) AS top_category_share_pct, sale_category_share_pct,
       same_pct AS next_same_category_pct,
       if(clicks > 0, from_label, NULL) AS strongest_transition_from_label,
       if(clicks > 0, to_label, NULL) AS strongest_transition_to_label, switch_pct AS strongest_transition_prob_pct,
       country.code AS top_country_code, country.label AS top_country_label,
       coalesce(country.share_pct, 0) AS top_country_share_pct,
       busiest.month AS busiest_month, coalesce(busiest.click_count, 0) AS busiest_month_clicks,
       coalesce(busiest.share_pct, 0) AS busiest_month_share_pct, price_min, price_max, price_median,
       above_category_avg_pct AS price_above_category_avg_pct, null_total, duplicate_rows,
       (SELECT coalesce(max(mismatch_total), 0) FROM ({PREFIX_ANOMALIES})) AS first_letter_mismatch_count
FROM totals
JOIN ({SESSION_DEPTH_STATS}) depths ON true
JOIN ({CATEGORY_STICKINESS}) sticky ON true
JOIN ({PRICE_SUMMARY}) prices ON true
LEFT JOIN ({CATEGORY_FREQUENCY} WHERE click_count > 0 ORDER BY click_count DESC, code LIMIT 1) category ON true
LEFT JOIN ({TOP_COUNTRIES}) country ON place = 1
LEFT JOIN ({MONTH_COVERAGE}) busiest ON is_busiest
"""

RECONCILE_FIGURES = rf"""
WITH headline AS (SELECT COLUMNS(*)::VARCHAR FROM ({HEADLINE_METRICS})),
metrics AS (
    SELECT 'headline.' || name AS path, name = 'months_list' OR suffix(name, '_label') AS is_text,
           if(is_text, NULL, try_cast(figure AS DOUBLE)) AS actual_number, if(is_text, figure, NULL) AS actual_text
    FROM headline UNPIVOT INCLUDE NULLS (figure FOR name IN (COLUMNS(*)))
)
SELECT claim_id,
       CASE WHEN path IS NULL THEN 'unknown_metric'
            WHEN stated = actual_text THEN 'match'
            WHEN regexp_full_match(stated, '-?[0-9]+(\.[0-9]+)?')
                AND abs(try_cast(stated AS DOUBLE) - actual_number) <= 1e-9 THEN 'match'
            ELSE 'mismatch' END AS verdict,
       actual_number, actual_text
FROM stated_figures LEFT JOIN metrics ON path = regexp_replace(metric_ref, '^[^#]*#', '')
"""
