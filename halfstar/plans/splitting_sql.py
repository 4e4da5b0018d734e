"""DuckDB reference queries for the splitting jobs that do not use random sampling."""

from halfstar.plans.inputs_sql import HELD_OUT_CTE, HISTORY_CTE, known_in_sql

REPAIR_HOLDOUT = f"""
WITH {HISTORY_CTE}, {HELD_OUT_CTE}, judged AS (SELECT *, {known_in_sql("history")} AS known FROM held_out)
SELECT *, 'train' AS split, false AS moved FROM history
UNION ALL
SELECT * EXCLUDE (known), CASE WHEN known THEN 'holdout' ELSE 'train' END, NOT known FROM judged
"""

REJOIN_SORTED_RATINGS = """
SELECT row_number() OVER (ORDER BY user_id, movie_id, ts NULLS LAST, rating NULLS LAST)
           AS "position", *
FROM (SELECT * FROM ratings UNION ALL SELECT * FROM eval_ratings)
"""
