"""DuckDB reference queries for the catalogue jobs."""

from halfstar.plans.inputs_sql import GENRE_BRIDGE_CTE

GENRE_BRIDGE = f"WITH {GENRE_BRIDGE_CTE} SELECT movie_id, genre, CAST(k AS INTEGER) AS n_genres FROM bridge"

GENRE_COLUMNS = """
SELECT movie_id, p[1] AS gen1, p[2] AS gen2, p[3] AS gen3, p[4] AS gen4,
       p[5] AS gen5, p[6] AS gen6, p[7] AS gen7, p[8] AS gen8,
       CAST(CASE WHEN len(p) > 8 THEN len(p) - 8 ELSE 0 END AS INTEGER) AS n_dropped
FROM (SELECT movie_id, string_split(genres, '|') AS p FROM movies)
"""

GENRE_VOCABULARY = f"WITH {GENRE_BRIDGE_CTE} SELECT genre, count(*) AS n_movies FROM bridge GROUP BY genre"

MOST_GENRES = """
SELECT title, genres, CAST(len(string_split(genres, '|')) AS INTEGER) AS n_genres
FROM movies WHERE genres IS NOT NULL
ORDER BY n_genres DESC, title NULLS LAST, genres LIMIT 1
"""

MOVIES_WITHOUT_GENRES = (
    "SELECT * FROM movies WHERE contains(genres, 'no genres listed')"
)

DUPLICATE_TITLES = """
SELECT *, count(*) OVER (PARTITION BY title) AS id_amount
FROM movies WHERE title IS NOT NULL QUALIFY id_amount > 1
"""

NORMALIZE_DIMENSION = """
SELECT movie_id, title, genres, count(*) AS n_ratings,
       count(*) OVER (PARTITION BY movie_id) AS n_versions
FROM wide_ratings GROUP BY movie_id, title, genres
"""
