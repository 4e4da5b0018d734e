"""DuckDB reference queries for the streaming jobs' results once all events have arrived."""

from halfstar.plans.inputs_sql import (
    FINAL_PENALTIES,
    INPUT_CTES,
    RATING_DATE,
    RMSE,
    IS_USABLE,
    build_bias_model_ctes,
    sessions_sql,
)
from halfstar.plans.serving_sql import PREDICT_RATINGS

_RATED = "(SELECT DISTINCT * FROM rating_feed WHERE rating IS NOT NULL)"
_USED = f"used AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_USABLE})"

STREAM_CURRENT_RATINGS = f"""
SELECT user_id, movie_id, rating, ts, event_id, rating IS NULL AS withdrawn
FROM rating_feed WHERE rating IS NULL OR {IS_USABLE}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) = 1
"""

STREAM_MOVIE_EFFECTS = f"""
WITH {_USED}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating, mu,
       sum(rating - mu) / (count(*) + 5) AS b_i
FROM used, (SELECT avg(rating) AS mu FROM used) GROUP BY movie_id, mu
"""

STREAM_BULK_RATING_DAYS = f"""
SELECT user_id, {RATING_DATE} AS rating_date, count(*) AS n_ratings
FROM {_RATED} GROUP BY ALL HAVING count(*) > 10
"""

STREAM_RATING_SESSIONS = sessions_sql(_RATED)

STREAM_DAILY_RMSE = f"""
WITH {INPUT_CTES}, {_USED}, {build_bias_model_ctes(rows="used", **FINAL_PENALTIES)}
SELECT {RATING_DATE} AS rating_date, count(*) AS n_ratings, count(pred) AS n_scored,
       {RMSE} AS rmse, rmse >= 0.8649 AS misses_target
FROM predicted GROUP BY rating_date
"""

STREAM_SCORE_REQUESTS = PREDICT_RATINGS

STREAM_REQUEST_OUTCOMES = f"""
WITH outcomes AS (
    SELECT request_id, event_id, rating
    FROM score_requests JOIN rating_feed USING (user_id, movie_id)
    WHERE {IS_USABLE} AND ts::HUGEINT * 1000000 >= epoch_us(requested_at)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, event_id) = 1
)
SELECT request_id, pred, event_id, rating, rating - pred AS error
FROM ({STREAM_SCORE_REQUESTS}) LEFT JOIN outcomes USING (request_id)
"""
