"""DuckDB reference queries for the tuning jobs, fitting each penalty combination separately."""

from collections.abc import Sequence

from halfstar.plans.inputs_sql import (
    EFFECTS,
    FINAL_PENALTIES,
    INPUT_CTES,
    RMSE,
    build_bias_model_ctes,
    clamped,
    known_in_sql,
)

FINAL_RANGES = {"movie": [3, 5, 7], "user": [6, 10, 14], "user_genre": [1, 3, 5]}


def grid_scores_sql(clamp: bool = True, **penalties: Sequence[float]) -> str:
    """Build a query for the test RMSE of each penalty combination, flagging the best one."""
    penalty_cols = [
        penalty for effect, (_, penalty, _) in EFFECTS.items() if effect in penalties
    ]
    return f"""
WITH {INPUT_CTES}, {build_bias_model_ctes(clamp=clamp, **penalties)},
errors AS (SELECT setting, count(*) AS n, {RMSE} AS rmse FROM tested GROUP BY setting)
SELECT {", ".join(penalty_cols)}, coalesce(n, 0) AS n_tested, rmse,
       rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, {", ".join(penalty_cols[::-1])}) = 1
           AS is_best
FROM settings LEFT JOIN errors USING (setting)
"""


def build_fold_scores_sql(fold_table: str) -> str:
    """Build a query for the final model's RMSE per penalty combination and ``fold``.

    Ratings whose user or movie appears only in the test fold stay in the training set.
    """
    return "\nUNION ALL\n".join(f"""SELECT * FROM (
            WITH outside AS (SELECT * FROM {fold_table} WHERE fold <> {fold}),
            judged AS (SELECT *, fold = {fold} AND {known_in_sql("outside")} AS held FROM {fold_table}),
            train AS (SELECT * FROM judged WHERE NOT held),
            test AS (SELECT * FROM judged WHERE held),
            {build_bias_model_ctes(train="train", rows="test", **FINAL_RANGES)},
            errors AS (SELECT setting, count(*) AS n, {RMSE} AS rmse FROM predicted GROUP BY ALL)
            SELECT {fold} AS fold, l_i, l_u, l_g_u, coalesce(n, 0) AS n_tested, rmse
            FROM settings LEFT JOIN errors USING (setting)
        )""" for fold in range(1, 6))


def build_leave_one_out_ctes(**penalties: Sequence[float]) -> str:
    """Build CTEs ending in ``left_out``, which predicts each rating from other user-movie pairs."""
    window_frame = (
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP"
    )
    return f"""{INPUT_CTES}, {build_bias_model_ctes(**penalties)},
apart AS MATERIALIZED (
    SELECT row_number() OVER () AS id, setting, user_id, movie_id, rating, residual, mu, l_g_u,
           sum(rating - mu) OVER other_users / (count(rating) OVER other_users + l_i) AS of_movie,
           sum(residual) OVER other_movies / (count(rating) OVER other_movies + l_u) AS of_user
    FROM left_1
    WINDOW other_users AS (PARTITION BY setting, movie_id ORDER BY user_id {window_frame}),
           other_movies AS (PARTITION BY setting, user_id ORDER BY movie_id {window_frame})
),
tastes AS (
    SELECT id, (sum(residual / k) OVER alike - of_user * sum(1 / k) OVER alike)
               / (count(rating) OVER alike + l_g_u) AS taste
    FROM apart JOIN bridge USING (movie_id)
    WINDOW alike AS (PARTITION BY setting, user_id, genre ORDER BY movie_id {window_frame})
),
left_out AS (
    SELECT *, mu + of_movie + of_user + coalesce(of_genres, 0) AS score, {clamped("score")} AS pred
    FROM apart LEFT JOIN (SELECT id, sum(taste) AS of_genres FROM tastes GROUP BY id) USING (id)
)"""


TUNE_MOVIE = grid_scores_sql(movie=range(11), clamp=False)

TUNE_USER = grid_scores_sql(user=range(21), clamp=False)

TUNE_MOVIE_USER = grid_scores_sql(movie=range(3, 8), user=range(3, 8))

TUNE_USER_MOVIE = grid_scores_sql(user=range(1, 29, 3), movie=range(1, 5))

TUNE_GENRE = grid_scores_sql(movie=[3, 5, 7], user=[3, 5, 7], genre=[3, 5, 7])

TUNE_USER_GENRE = grid_scores_sql(**FINAL_RANGES)

CROSS_VALIDATE_TIME_BLOCKS = f"""
WITH {INPUT_CTES},
blocks AS MATERIALIZED (
    SELECT *, ntile(5) OVER (ORDER BY ts NULLS LAST, user_id, movie_id, rating) AS fold FROM history
)
{build_fold_scores_sql("blocks")}
"""

LEAVE_ONE_OUT_PENALTIES = f"""
WITH {build_leave_one_out_ctes(**FINAL_RANGES)},
errors AS (SELECT setting, count(pred) AS n, {RMSE} AS rmse FROM left_out GROUP BY setting)
SELECT l_i, l_u, l_g_u, coalesce(n, 0) AS n_tested, rmse,
       rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, l_g_u, l_u, l_i) = 1 AS is_best
FROM settings LEFT JOIN errors USING (setting)
"""

LEAVE_ONE_OUT_RESIDUALS = f"""
WITH {build_leave_one_out_ctes(**FINAL_PENALTIES)}
SELECT user_id, movie_id, rating, pred, rating - pred AS residual FROM left_out
"""
