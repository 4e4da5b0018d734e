"""DuckDB reference queries for the modelling jobs that have a closed-form solution."""

from halfstar.plans.inputs_sql import (
    BASELINE_MODEL_CTES,
    FINAL_MODEL_CTES,
    FINAL_PENALTIES,
    HISTORY_CTE,
    INPUT_CTES,
    RELEASE_YEAR,
    build_bias_model_ctes,
    clamped,
)

_SELECT_PREDICTIONS = "SELECT user_id, movie_id, rating, pred FROM predicted"

_NEIGHBOUR_CTES = f"""{BASELINE_MODEL_CTES},
residuals AS (SELECT user_id, movie_id, avg(residual) AS e FROM left_2 GROUP BY ALL),
similarities AS (
    SELECT x.movie_id, y.movie_id AS neighbour_id, count(*) AS n_common,
           sum(x.e * y.e) / nullif(sqrt(sum(x.e * x.e) * sum(y.e * y.e)), 0) AS similarity
    FROM residuals x JOIN residuals y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id
    GROUP BY ALL HAVING count(*) >= 5
),
neighbours AS (
    SELECT movie_id, neighbour_id, CAST(row_number() OVER nearest AS INTEGER) AS place,
           n_common, similarity
    FROM similarities WHERE round(similarity, 6) > 0
    WINDOW nearest AS (PARTITION BY movie_id ORDER BY round(similarity, 6) DESC, neighbour_id)
    QUALIFY place <= 20
)"""

MODEL_GLOBAL_MEAN = f"""
WITH {INPUT_CTES}, {build_bias_model_ctes(clamp=False)}
SELECT user_id, movie_id, rating, pred, rating - pred AS residual FROM predicted
"""

MODEL_MOVIE = f"WITH {INPUT_CTES}, {build_bias_model_ctes(movie=[5], clamp=False)} {_SELECT_PREDICTIONS}"

MODEL_USER = f"WITH {INPUT_CTES}, {build_bias_model_ctes(user=[5], clamp=False)} {_SELECT_PREDICTIONS}"

MODEL_MOVIE_USER = f"WITH {INPUT_CTES}, {build_bias_model_ctes(movie=[2], user=[5], clamp=False)} {_SELECT_PREDICTIONS}"

MODEL_MOVIE_USER_CLAMPED = f"""
WITH {BASELINE_MODEL_CTES}
SELECT user_id, movie_id, rating, pred, score < 0.5 OR score > 5 AS was_clamped FROM predicted
"""

MODEL_USER_MOVIE = f"WITH {INPUT_CTES}, {build_bias_model_ctes(user=[4], movie=[4])} {_SELECT_PREDICTIONS}"

MODEL_GENRE = f"""
WITH {INPUT_CTES}, {build_bias_model_ctes(movie=[5], user=[5], genre=[5])}
SELECT user_id, movie_id, rating, coalesce(genre_sum, 0) AS genre_part, pred FROM predicted
"""

MODEL_USER_GENRE = f"""
WITH {FINAL_MODEL_CTES}
SELECT user_id, movie_id, rating, b_i, b_u, coalesce(genre_sum, 0) AS genre_part, pred
FROM predicted
"""

MODEL_USER_DECADE_GENRE = f"""
WITH {INPUT_CTES},
decade_bridge AS (
    SELECT movie_id, concat({RELEASE_YEAR} // 10, '|', genre) AS genre, k
    FROM bridge JOIN movies USING (movie_id)
),
{build_bias_model_ctes(bridge="decade_bridge", **FINAL_PENALTIES)}
{_SELECT_PREDICTIONS}
"""

MOVIE_SIMILARITY = f"WITH {_NEIGHBOUR_CTES} SELECT * FROM neighbours"

SIMILAR_MOVIE_PREDICTIONS = f"""
WITH {_NEIGHBOUR_CTES},
corrections AS (
    SELECT p.user_id, p.movie_id, count(*) AS n,
           sum(similarity * e) / (1 + sum(similarity)) AS shift
    FROM (SELECT DISTINCT user_id, movie_id FROM held_out) p
    JOIN neighbours USING (movie_id)
    JOIN residuals r ON r.user_id = p.user_id AND r.movie_id = neighbour_id
    GROUP BY ALL
)
SELECT user_id, movie_id, rating, CAST(coalesce(n, 0) AS INTEGER) AS n_neighbours,
       {clamped("score + coalesce(shift, 0)")} AS pred
FROM predicted LEFT JOIN corrections USING (user_id, movie_id)
"""

WALK_BASED_NEIGHBOURS = f"""
WITH RECURSIVE {HISTORY_CTE},
likes AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_fans,
           count(*) OVER (PARTITION BY user_id) AS n_liked
    FROM (SELECT DISTINCT user_id, movie_id FROM history WHERE rating >= 4.5)
),
visits AS (
    SELECT DISTINCT movie_id AS origin, n_fans AS n_origin, movie_id, n_fans, 0 AS trip,
           CAST(1 AS DOUBLE) AS chance
    FROM likes
    UNION ALL
    SELECT origin, n_origin, movie_id, n_fans, trip + 1, sum(0.7 * at_fan / n_liked)
    FROM (
        SELECT origin, n_origin, user_id, trip, sum(0.7 * chance / n_fans) AS at_fan
        FROM visits JOIN likes USING (movie_id, n_fans)
        WHERE round(chance * n_origin / n_fans, 11) >= 0.01 GROUP BY ALL
    ) JOIN likes USING (user_id)
    WHERE round(at_fan * n_origin / n_liked, 11) >= 0.01 GROUP BY ALL
),
reached AS (
    SELECT origin, movie_id AS neighbour_id, 0.3 * sum(chance) AS probability,
           n_fans / n_origin AS ratio, max(max(trip)) OVER (PARTITION BY origin) AS n_trips
    FROM visits GROUP BY origin, n_origin, movie_id, n_fans
)
SELECT origin AS movie_id, CAST(row_number() OVER nearest AS INTEGER) AS place, neighbour_id,
       probability, 0.7 * 0.01 * (n_trips + 1 / 1.7) * ratio AS max_error, similarity
FROM (SELECT *, probability / sqrt(ratio) AS similarity FROM reached) WHERE origin <> neighbour_id
WINDOW nearest AS (PARTITION BY origin ORDER BY round(similarity, 9) DESC, neighbour_id)
QUALIFY place <= 10
"""
