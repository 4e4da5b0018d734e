"""DuckDB reference queries for the serving jobs."""

from halfstar.plans.inputs_sql import (
    FINAL_MODEL_CTES,
    FINAL_PENALTIES,
    INPUT_CTES,
    IS_USABLE,
    build_bias_model_ctes,
    clamped,
)

_ESTIMATES = """
SELECT 'mu' AS effect, CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS BIGINT) AS movie_id,
       CAST(NULL AS VARCHAR) AS genre, n_fitted AS n, mu AS value
FROM mean WHERE n_fitted > 0
UNION ALL SELECT 'b_i', NULL, movie_id, NULL, movie_n, b_i FROM b_i
UNION ALL SELECT 'b_u', user_id, NULL, NULL, user_n, b_u FROM b_u
UNION ALL SELECT 'b_g_u', user_id, NULL, genre, user_genre_n, b_g_u FROM b_g_u
"""

_CURRENT_RATINGS = f"""
candidates AS (
    SELECT user_id, movie_id, rating, ts, NULL AS event_id FROM ratings WHERE {IS_USABLE}
    UNION ALL
    SELECT user_id, movie_id, rating, ts, event_id FROM rating_feed WHERE rating IS NULL OR {IS_USABLE}
),
current_ratings AS (
    SELECT * FROM candidates
    QUALIFY rating IS NOT NULL AND row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC
    ) = 1
)"""

_SCORED_REQUESTS = (
    f"{INPUT_CTES}, {build_bias_model_ctes(rows='score_requests', **FINAL_PENALTIES)}"
)

FIT_FINAL_MODEL = f"WITH {FINAL_MODEL_CTES} {_ESTIMATES}"

PREDICT_RATINGS = f"""
WITH {_SCORED_REQUESTS} SELECT request_id, user_id, movie_id, pred FROM predicted
"""

COLD_START_PREDICTIONS = f"""
WITH {_SCORED_REQUESTS}
SELECT request_id,
       CASE WHEN b_u IS NULL THEN CASE WHEN b_i IS NULL THEN 'neither' ELSE 'movie' END
            ELSE CASE WHEN b_i IS NULL THEN 'user' ELSE 'both' END END AS basis,
       least(5, greatest(0.5, mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(genre_sum, 0)))
           AS pred
FROM predicted
"""

TOP_RECOMMENDATIONS = f"""
WITH {FINAL_MODEL_CTES},
liking AS (
    SELECT user_id, movie_id, sum(b_g_u) AS genre_sum
    FROM b_g_u JOIN bridge USING (genre) GROUP BY ALL
),
scores AS (
    SELECT user_id, movie_id, mu + b_i + b_u + coalesce(genre_sum, 0) AS score
    FROM (SELECT user_id, movie_id, mu, b_i, b_u FROM mean, b_u, b_i)
    SEMI JOIN movies USING (movie_id)
    ANTI JOIN history USING (user_id, movie_id)
    LEFT JOIN liking USING (user_id, movie_id)
)
SELECT user_id, CAST(row_number() OVER best_first AS INTEGER) AS place, movie_id, score
FROM scores
WINDOW best_first AS (PARTITION BY user_id ORDER BY round(score, 6) DESC, movie_id)
QUALIFY row_number() OVER best_first <= 10
"""

RECOMMENDATION_REACH = f"""
WITH {INPUT_CTES},
reach AS (SELECT movie_id, count(*) AS n FROM ({TOP_RECOMMENDATIONS}) GROUP BY ALL)
SELECT movie_id, title, n_ratings, coalesce(n, 0) AS n_users,
       n_users / (SELECT count(DISTINCT user_id) FROM history) AS user_share
FROM (SELECT movie_id, count(*) AS n_ratings FROM history GROUP BY ALL)
JOIN movies USING (movie_id) LEFT JOIN reach USING (movie_id)
"""

PERSONALIZE_REQUESTS = f"""
WITH {FINAL_MODEL_CTES},
rated AS (
    SELECT user_id, movie_id, rating - mu - b_i AS residual, received_at
    FROM (
        SELECT user_id, movie_id, rating, NULL AS received_at FROM history
        UNION ALL SELECT user_id, movie_id, rating, received_at
        FROM (SELECT DISTINCT * FROM rating_feed WHERE {IS_USABLE})
    ) JOIN b_i USING (movie_id), mean
),
evidence AS (
    SELECT request_id, e.movie_id, residual, received_at
    FROM score_requests JOIN rated e USING (user_id)
    WHERE received_at IS NULL OR received_at < requested_at
),
own AS (
    SELECT request_id, count(received_at) AS n_recent, sum(residual) / (count(*) + 10) AS own_b_u
    FROM evidence GROUP BY ALL
),
tastes AS (
    SELECT request_id, genre, sum((residual - own_b_u) / k) / (count(*) + 3) AS taste
    FROM evidence JOIN own USING (request_id) JOIN bridge USING (movie_id) GROUP BY ALL
),
liking AS (
    SELECT request_id, sum(taste) AS genre_sum
    FROM score_requests JOIN bridge USING (movie_id) JOIN tastes USING (request_id, genre)
    GROUP BY ALL
)
SELECT request_id, coalesce(n_recent, 0) AS n_recent,
       {clamped("mu + b_i + own_b_u + coalesce(genre_sum, 0)")} AS pred
FROM (FROM score_requests, mean) LEFT JOIN b_i USING (movie_id)
LEFT JOIN own USING (request_id) LEFT JOIN liking USING (request_id)
"""

MERGE_RATING_FEED = f"WITH {_CURRENT_RATINGS} SELECT * FROM current_ratings"

REFRESH_STORED_MODEL = f"""
WITH {INPUT_CTES}, {_CURRENT_RATINGS}, {build_bias_model_ctes(train="current_ratings", **FINAL_PENALTIES)}
{_ESTIMATES}
"""
