"""Shared SQL fragments for the DuckDB reference queries.

They implement the formulas directly, without any of the library's optimisations.
"""

from collections.abc import Sequence

IS_USABLE = "(rating BETWEEN 0.5 AND 5 AND NOT isnan(rating))"
RATING_DATE = "(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))"
RELEASE_YEAR = r"try_cast(regexp_extract(title, '\(([0-9]{4})\)$', 1) AS INTEGER)"
RMSE = "sqrt(avg((rating - pred) ^ 2))"

HISTORY_CTE = f"history AS (SELECT * FROM ratings WHERE {IS_USABLE})"
HELD_OUT_CTE = f"held_out AS (SELECT * FROM eval_ratings WHERE {IS_USABLE})"
GENRE_BRIDGE_CTE = """bridge AS (
    SELECT movie_id, genre, count(*) OVER (PARTITION BY movie_id) AS k
    FROM (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
)"""
INPUT_CTES = f"{HISTORY_CTE}, {HELD_OUT_CTE}, {GENRE_BRIDGE_CTE}"

# Maps each effect to (bias name, penalty column, grouping keys).
EFFECTS = {
    "movie": ("b_i", "l_i", "movie_id"),
    "user": ("b_u", "l_u", "user_id"),
    "genre": ("b_g", "l_g", "genre"),
    "user_genre": ("b_g_u", "l_g_u", "user_id, genre"),
}


def clamped(score: str) -> str:
    """Build a SQL expression that clamps a score to the rating scale."""
    return f"CASE WHEN {score} > 5 THEN 5 WHEN {score} < 0.5 THEN 0.5 ELSE {score} END"


def build_bias_model_ctes(
    *,
    train: str = "history",
    rows: str = "held_out",
    bridge: str = "bridge",
    clamp: bool = True,
    **penalties: Sequence[float],
) -> str:
    """Build CTEs that fit the effects, in keyword order, for every combination of penalties.

    They define ``settings``, ``mean``, one table per effect (such as ``b_i``), ``predicted``
    for all ``rows`` and ``tested`` for those whose user and movie both appear in ``train``.
    """
    grid_axes = [
        f"(SELECT CAST(unnest({list(values)}) AS DOUBLE) AS {EFFECTS[effect][1]})"
        for effect, values in penalties.items()
    ]
    ctes = [
        "settings AS MATERIALIZED "
        f"(SELECT row_number() OVER () AS setting, * FROM {', '.join(grid_axes) or '(SELECT 1)'})",
        f"mean AS (SELECT avg(rating) AS mu, count(*) AS n_fitted FROM {train})",
        f"left_0 AS (SELECT *, rating - mu AS residual FROM {train}, mean, settings)",
    ]
    joins, terms = [], ["mu"]
    for stage, effect in enumerate(penalties):
        name, penalty, keys = EFFECTS[effect]
        if stage < 2:
            source = f"left_{stage}"
            residual_expr = "residual"
            joins.append(f"LEFT JOIN {name} USING (setting, {keys})")
            terms.append(name)
        else:
            source = f"left_{stage} JOIN {bridge} USING (movie_id)"
            residual_expr = "residual / k"
            joins.append(f"""LEFT JOIN (
                SELECT setting, user_id, movie_id, sum({name}) AS genre_sum
                FROM (SELECT DISTINCT user_id, movie_id FROM {rows})
                JOIN {bridge} USING (movie_id) JOIN {name} USING ({keys})
                GROUP BY ALL
            ) USING (setting, user_id, movie_id)""")
            terms.append("coalesce(genre_sum, 0)")
        ctes.append(f"""{name} AS (
            SELECT setting, {keys}, count(*) AS {effect}_n,
                   sum({residual_expr}) / (count(*) + {penalty}) AS {name}
            FROM {source} GROUP BY setting, {keys}, {penalty}
        )""")
        if stage < 2:
            ctes.append(f"""left_{stage + 1} AS (
                SELECT * REPLACE (residual - {name} AS residual)
                FROM left_{stage} JOIN {name} USING (setting, {keys})
            )""")
    ctes.append(f"""predicted AS (
        SELECT *, {" + ".join(terms)} AS score, {clamped("score") if clamp else "score"} AS pred
        FROM (SELECT * FROM {rows}, mean, settings) {" ".join(joins)}
    )""")
    ctes.append(f"tested AS (SELECT * FROM predicted WHERE {known_in_sql(train)})")
    return ",\n".join(ctes)


def sessions_sql(rows: str) -> str:
    """Build a query that sessionises ``rows``, which must all have a non-null ``ts``."""
    return f"""
WITH
paused AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM {rows}),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 1800) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
    FROM paused
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_ratings,
       CASE WHEN count(*) < 4 THEN 'live' WHEN count(*) > 10 THEN 'bulk' ELSE 'between' END AS kind
FROM numbered GROUP BY user_id, sitting
"""


def known_in_sql(train: str) -> str:
    """Build a predicate that checks whether a row's user and movie both appear in ``train``."""
    users_query = f"SELECT user_id FROM {train}"
    movies_query = f"SELECT movie_id FROM {train}"
    return f"(user_id IN ({users_query}) AND movie_id IN ({movies_query}))"


BASELINE_PENALTIES = {"movie": [4], "user": [5]}
FINAL_PENALTIES = {"movie": [5], "user": [10], "user_genre": [3]}
BASELINE_MODEL_CTES = f"{INPUT_CTES}, {build_bias_model_ctes(**BASELINE_PENALTIES)}"
FINAL_MODEL_CTES = f"{INPUT_CTES}, {build_bias_model_ctes(**FINAL_PENALTIES)}"
