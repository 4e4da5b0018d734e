"""DuckDB reference queries for the evaluation jobs."""

from halfstar.plans.inputs_sql import (
    BASELINE_MODEL_CTES,
    FINAL_MODEL_CTES,
    FINAL_PENALTIES,
    HISTORY_CTE,
    INPUT_CTES,
    RATING_DATE,
    RMSE,
    IS_USABLE,
    build_bias_model_ctes,
    clamped,
    known_in_sql,
)
from halfstar.plans.selection_sql import FINAL_RANGES

_MODEL_CTES = {
    "global_mean": build_bias_model_ctes(clamp=False),
    "movie": build_bias_model_ctes(movie=[5], clamp=False),
    "user": build_bias_model_ctes(user=[5], clamp=False),
    "movie_user": build_bias_model_ctes(movie=[2], user=[5], clamp=False),
    "movie_user_clamped": build_bias_model_ctes(movie=[4], user=[5]),
    "user_movie": build_bias_model_ctes(user=[4], movie=[4]),
    "genre": build_bias_model_ctes(movie=[5], user=[5], genre=[5]),
    "user_genre": build_bias_model_ctes(**FINAL_PENALTIES),
}

_CALENDAR_GROUPS = f"""unnest([
    {{variant: 'none', grp: NULL}},
    {{variant: 'month', grp: '' || month({RATING_DATE})}},
    {{variant: 'weekend', grp: '' || (isodow({RATING_DATE}) > 5)}},
    {{variant: 'user_month', grp: user_id || '/' || month({RATING_DATE})}},
    {{variant: 'user_weekend', grp: user_id || '/' || (isodow({RATING_DATE}) > 5)}}
], recursive := true)"""

VALIDATION_RMSE = f"""
WITH {INPUT_CTES},
validation AS (SELECT * FROM held_out WHERE {known_in_sql("history")}),
returned AS (SELECT * FROM held_out WHERE NOT {known_in_sql("history")}),
development AS (SELECT * FROM history UNION ALL SELECT * FROM returned),
{build_bias_model_ctes(train="development", rows="validation", **FINAL_PENALTIES)}
SELECT (SELECT count(*) FROM development) AS n_fitted,
       (SELECT count(*) FROM returned) AS n_returned,
       count(*) AS n_validation, {RMSE} AS rmse, rmse < 0.8649 AS meets_target
FROM predicted
"""

COMPARE_MODELS = f"WITH {INPUT_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT * FROM (WITH {model_ctes} "
    f"SELECT '{name}' AS model, count(*) AS n_tested, {RMSE} AS rmse FROM tested)"
    for name, model_ctes in _MODEL_CTES.items()
)

MODEL_DIAGNOSTICS = f"""
WITH {INPUT_CTES},
sides AS (SELECT 'train' AS split, * FROM history UNION ALL SELECT 'test', * FROM held_out),
{build_bias_model_ctes(rows="sides", **FINAL_PENALTIES)}
SELECT split, user_id, movie_id, rating, pred,
       sqrt(avg((rating - pred) ^ 2) OVER (PARTITION BY split)) AS split_rmse
FROM tested
"""

DIAGNOSE_STORED_MODEL = f"""
WITH {INPUT_CTES},
sets AS (
    SELECT 'train' AS split, user_id, movie_id, rating FROM history
    UNION ALL SELECT 'test', user_id, movie_id, rating FROM held_out
    UNION ALL SELECT 'later', user_id, movie_id, rating
    FROM (SELECT DISTINCT * FROM rating_feed WHERE {IS_USABLE})
),
{build_bias_model_ctes(rows="sets", **FINAL_RANGES)},
errors AS (SELECT setting, {RMSE} AS rmse FROM tested WHERE split = 'test' GROUP BY setting),
best AS (
    SELECT * EXCLUDE (rmse) FROM settings LEFT JOIN errors USING (setting)
    WHERE rmse IS NOT NULL OR (l_i, l_u, l_g_u) = (5, 10, 3)
    ORDER BY rmse, l_g_u, l_u, l_i LIMIT 1
),
scored AS (
    SELECT *, row_number() OVER best_first AS place FROM tested SEMI JOIN best USING (setting)
    WINDOW best_first AS
        (PARTITION BY split, user_id ORDER BY round(pred, 6) DESC, movie_id, rating)
),
per_user AS (
    SELECT split, user_id, count(*) AS hits, count(*) FILTER (place <= 10) AS found
    FROM scored WHERE rating >= 4.5 GROUP BY ALL
)
SELECT name AS split, l_i, l_u, l_g_u,
       (SELECT count(*) FROM sets WHERE split = name) AS n_rows,
       (SELECT count(*) FROM scored WHERE split = name) AS n_scored,
       (SELECT {RMSE} FROM scored WHERE split = name) AS rmse,
       (SELECT avg(found / 10) FROM per_user WHERE split = name) AS mean_precision,
       (SELECT avg(found / hits) FROM per_user WHERE split = name) AS mean_recall
FROM best, unnest(['train', 'test', 'later']) AS names(name)
"""

PREDICTION_RANGE = f"""
WITH {INPUT_CTES}, {_MODEL_CTES["movie_user"]},
bounds (bound, value, n_outside) AS (
    SELECT 'minimum', min(pred), count(*) FILTER (pred < 0.5) FROM tested
    UNION ALL
    SELECT 'maximum', max(pred), count(*) FILTER (pred > 5) FROM tested
)
SELECT *, printf('%s: %.6f', bound, value) AS label FROM bounds
"""

ERROR_BY_SUPPORT = f"""
WITH {FINAL_MODEL_CTES}
SELECT CAST(10 ^ floor(log10(user_n)) AS BIGINT) AS user_band,
       CAST(10 ^ floor(log10(movie_n)) AS BIGINT) AS movie_band,
       count(*) AS n_tested, avg(rating - pred) AS mean_error, {RMSE} AS rmse
FROM tested GROUP BY ALL
"""

HIGH_RATING_SENSITIVITY = f"""
WITH {FINAL_MODEL_CTES}
SELECT cutoff,
       count(*) FILTER (rating >= 4.5 AND pred >= cutoff) AS tp,
       count(*) FILTER (rating < 4.5 AND pred >= cutoff) AS fp,
       count(*) FILTER (rating < 4.5 AND pred < cutoff) AS tn,
       count(*) FILTER (rating >= 4.5 AND pred < cutoff) AS fn,
       tp / nullif(tp + fn, 0) AS sensitivity,
       tn / nullif(tn + fp, 0) AS specificity,
       tp / nullif(tp + fp, 0) AS ppv
FROM (SELECT unnest(range(1, 11)) / 2 AS cutoff) LEFT JOIN tested ON true GROUP BY cutoff
"""

RANKING_QUALITY = f"""
WITH {FINAL_MODEL_CTES},
lengths AS (SELECT unnest([1, 5, 10]) AS top_n),
ranked AS (
    SELECT user_id, rating >= 4.5 AS hit, row_number() OVER best_first AS place FROM tested
    WINDOW best_first AS (PARTITION BY user_id ORDER BY round(pred, 6) DESC, movie_id, rating)
),
per_user AS (
    SELECT top_n, user_id, count(*) AS hits, count(*) FILTER (place <= top_n) AS found
    FROM ranked, lengths WHERE hit GROUP BY ALL
)
SELECT top_n, count(user_id) AS n_users, avg(found / top_n) AS mean_precision,
       avg(found / hits) AS mean_recall
FROM lengths LEFT JOIN per_user USING (top_n) GROUP BY top_n
"""

GENRE_TASTE_GAIN = f"""
WITH {FINAL_MODEL_CTES},
squares AS (
    SELECT user_id, (rating - pred) ^ 2 AS with_genres,
           (rating - {clamped("mu + b_i + b_u")}) ^ 2 AS without_genres,
           without_genres - with_genres AS saving
    FROM tested
),
by_user AS (
    SELECT sum(saving - (SELECT avg(saving) FROM squares)) AS excess FROM squares GROUP BY user_id
)
SELECT count(*) AS n_tested, sqrt(avg(without_genres)) AS base_rmse, sqrt(avg(with_genres)) AS rmse,
       base_rmse - rmse AS gain, max(spread) / n_tested / (base_rmse + rmse) AS standard_error,
       abs(gain) > 1.96 * standard_error AS is_significant
FROM squares, (SELECT sqrt(sum(excess ^ 2)) AS spread FROM by_user)
"""

HALF_STAR_ROUNDING_GAIN = f"""
WITH {BASELINE_MODEL_CTES},
halvers AS (SELECT user_id FROM history WHERE rating IN (0.5, 1.5, 2.5, 3.5, 4.5)),
habits AS (SELECT *, user_id IN (SELECT user_id FROM halvers) AS uses_halves FROM tested),
steps AS (
    SELECT *, CASE WHEN uses_halves THEN round(2 * pred) / 2 ELSE round(pred) END AS rounded
    FROM habits
)
SELECT uses_halves, count(*) AS n_tested, {RMSE} AS rmse,
       sqrt(avg((rating - rounded) ^ 2)) AS rounded_rmse,
       count(*) FILTER (rating = rounded) AS n_exact
FROM steps GROUP BY uses_halves
"""

CALENDAR_EFFECTS = f"""
WITH {BASELINE_MODEL_CTES},
dated AS (
    SELECT rating, residual,
           month({RATING_DATE}) AS "month",
           [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month({RATING_DATE})] AS season,
           isodow({RATING_DATE}) AS weekday,
           CASE WHEN isodow({RATING_DATE}) > 5 THEN 1 ELSE 0 END AS weekend
    FROM left_2 WHERE ts IS NOT NULL
)
SELECT unit, CAST(period AS INTEGER) AS period, count(*) AS n_ratings, avg(rating) AS avg_rating,
       avg(residual) AS avg_residual
FROM (UNPIVOT dated ON "month", season, weekday, weekend INTO NAME unit VALUE period) GROUP BY ALL
"""

COMPARE_CALENDAR_MODELS = f"""
WITH {BASELINE_MODEL_CTES},
b_t AS (
    SELECT variant, grp, sum(residual) / (count(*) + 5) AS b_t
    FROM (SELECT residual, {_CALENDAR_GROUPS} FROM left_2) GROUP BY ALL
),
adjusted AS (
    SELECT variant, rating, {clamped("score + coalesce(b_t, 0)")} AS pred
    FROM (SELECT rating, score, {_CALENDAR_GROUPS} FROM tested) LEFT JOIN b_t USING (variant, grp)
)
SELECT variant, count(rating) AS n_tested, {RMSE} AS rmse
FROM (SELECT unnest(['none', 'month', 'weekend', 'user_month', 'user_weekend']) AS variant)
LEFT JOIN adjusted USING (variant) GROUP BY variant
"""

YEARLY_BACKTEST = f"""
WITH {HISTORY_CTE},
dated AS (
    SELECT *, CAST(year({RATING_DATE}) AS INTEGER) AS rating_year FROM history WHERE ts IS NOT NULL
),
earlier AS (
    SELECT y.rating_year, user_id, movie_id, rating
    FROM (SELECT DISTINCT rating_year FROM dated) y JOIN dated d ON d.rating_year < y.rating_year
),
mean AS (SELECT rating_year, avg(rating) AS mu, count(*) AS n FROM earlier GROUP BY ALL),
b_i AS (
    SELECT rating_year, movie_id, sum(rating - mu) / (count(*) + 4) AS b_i
    FROM earlier JOIN mean USING (rating_year) GROUP BY ALL
),
b_u AS (
    SELECT rating_year, user_id, sum(rating - mu - b_i) / (count(*) + 5) AS b_u
    FROM earlier JOIN mean USING (rating_year) JOIN b_i USING (rating_year, movie_id) GROUP BY ALL
),
predicted AS (
    SELECT *, {clamped("mu + b_i + b_u")} AS pred
    FROM dated LEFT JOIN mean USING (rating_year)
    LEFT JOIN b_i USING (rating_year, movie_id) LEFT JOIN b_u USING (rating_year, user_id)
)
SELECT rating_year, coalesce(max(n), 0) AS n_fitted, count(*) AS n_ratings,
       count(pred) AS n_tested, {RMSE} AS rmse
FROM predicted GROUP BY rating_year
"""
