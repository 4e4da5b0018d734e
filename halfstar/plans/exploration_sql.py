"""DuckDB reference queries for the exploration jobs."""

from halfstar.plans.inputs_sql import (
    GENRE_BRIDGE_CTE,
    HISTORY_CTE,
    RATING_DATE,
    RELEASE_YEAR,
    IS_USABLE,
    sessions_sql,
)

_USER_DAYS = f"""user_days AS (
    SELECT user_id, {RATING_DATE} AS rating_date, count(*) AS n_ratings,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM ratings WHERE ts IS NOT NULL GROUP BY ALL
)"""

_MEAN_DEVIATION = f"""
WITH {HISTORY_CTE}
SELECT {{key}}, count(*) AS n_ratings, avg(rating) AS avg_rating,
       avg(rating) - (SELECT avg(rating) FROM history) AS deviation
FROM history GROUP BY {{key}} HAVING count(*) > {{support}}
"""

ENTITY_COUNTS = """
SELECT count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) AS n_users
FROM ratings
"""

RATING_HISTOGRAM = """
SELECT rating, count(*) AS n_ratings FROM ratings WHERE isfinite(rating) GROUP BY rating
"""

RATINGS_PER_MOVIE = """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM ratings GROUP BY movie_id
"""

RATINGS_PER_USER = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies
FROM ratings GROUP BY user_id
"""

ACTIVITY_PREVIEW = """
(SELECT 'movie' AS entity, movie_id AS entity_id, count(*) AS n_ratings
 FROM ratings GROUP BY movie_id ORDER BY movie_id LIMIT 20)
UNION ALL
(SELECT 'user', user_id, count(*) FROM ratings GROUP BY user_id ORDER BY user_id LIMIT 20)
"""

MOVIE_MEAN_DEVIATION = _MEAN_DEVIATION.format(key="movie_id", support=2000)

USER_MEAN_DEVIATION = _MEAN_DEVIATION.format(key="user_id", support=50)

RATINGS_BY_RELEASE_YEAR = f"""
SELECT {RELEASE_YEAR} AS movie_year, count(*) AS n_ratings,
       avg(rating) FILTER ({IS_USABLE}) AS avg_rating
FROM ratings LEFT JOIN movies USING (movie_id) GROUP BY movie_year
"""

MOVIE_MEANS_BY_RELEASE_YEAR = f"""
WITH {HISTORY_CTE}, means AS (SELECT movie_id, avg(rating) AS mean FROM history GROUP BY movie_id)
SELECT {RELEASE_YEAR} AS movie_year, count(*) AS n_movies, avg(mean) AS avg_movie_rating,
       stddev(mean) / sqrt(count(*)) AS standard_error
FROM means LEFT JOIN movies USING (movie_id) GROUP BY movie_year
"""

GENRE_RATING_PROFILE = f"""
WITH {HISTORY_CTE}, {GENRE_BRIDGE_CTE}
SELECT genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM history LEFT JOIN bridge USING (movie_id) GROUP BY genre
"""

HALF_STAR_HABIT = f"""
WITH {HISTORY_CTE}
SELECT user_id, count(*) AS n_ratings,
       count(*) FILTER (rating IN (0.5, 1.5, 2.5, 3.5, 4.5)) AS n_half,
       n_half / n_ratings AS half_share
FROM history GROUP BY user_id
"""

BULK_RATING_DAYS = f"""
WITH {_USER_DAYS}
SELECT user_id, rating_date, n_ratings FROM user_days WHERE n_ratings > 10
"""

LIVE_RATING_TOTALS = f"""
WITH {_USER_DAYS}
SELECT n_ratings < 4 AS lively_rated, CAST(sum(n_ratings) AS BIGINT) AS total,
       count(*) AS n_user_days
FROM user_days GROUP BY lively_rated
"""

USER_RATING_TIMING = f"""
WITH {_USER_DAYS}
SELECT user_id, to_timestamp(min(first_ts)) AS first_rated_at,
       to_timestamp(max(last_ts)) AS last_rated_at, count(*) AS n_days,
       max(n_ratings) AS busiest_day_ratings, count(*) = 1 AS single_date
FROM user_days GROUP BY user_id
"""

RATING_SESSIONS = sessions_sql("(SELECT * FROM ratings WHERE ts IS NOT NULL)")

RATING_QUALITY_AUDIT = f"""
WITH failed AS (
    SELECT count(*) FILTER (rating IS NULL OR isnan(rating)) AS missing_rating,
           count(*) FILTER (NOT isnan(rating) AND NOT {IS_USABLE}) AS off_scale,
           count(*) FILTER ({IS_USABLE} AND rating * 2 <> floor(rating * 2)) AS not_half_star,
           count(*) FILTER (ts IS NULL) AS missing_ts,
           count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unlisted_movie,
           count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) AS repeated_row,
           count(*) - count(DISTINCT (user_id, movie_id)) AS repeated_pair
    FROM ratings
)
SELECT check_name, n_failed, n_failed / (SELECT nullif(count(*), 0) FROM ratings) AS share
FROM (UNPIVOT failed ON COLUMNS(*) INTO NAME check_name VALUE n_failed)
"""

RATINGS_MISSING_FROM_HISTORY = """
SELECT w.* FROM wide_ratings w
ANTI JOIN ratings r
  ON w.user_id = r.user_id AND w.movie_id = r.movie_id
 AND w.rating IS NOT DISTINCT FROM r.rating AND w.ts IS NOT DISTINCT FROM r.ts
"""

CO_RATED_DUPLICATE_TITLES = """
WITH shared AS (
    SELECT movie_id, title FROM movies WHERE title IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY title) > 1
)
SELECT user_id, movie_id, rating, ts, title, count(*) OVER same AS n_ratings,
       count(DISTINCT movie_id) OVER same AS n_ids
FROM ratings JOIN shared USING (movie_id)
WINDOW same AS (PARTITION BY user_id, title)
QUALIFY n_ratings > 1
"""

APPROX_MOST_RATED_MOVIES = """
SELECT movie_id, count(*) AS approx_ratings, (SELECT count(*) FROM ratings) AS n_total
FROM ratings GROUP BY movie_id HAVING count(*) * 200 > (SELECT count(*) FROM ratings)
"""

EXPLORE_RATINGS_REPORT = f"""
WITH {GENRE_BRIDGE_CTE}, {_USER_DAYS},
rated AS (SELECT * FROM movies WHERE movie_id IN (SELECT movie_id FROM ratings)),
lonely AS (SELECT movie_id FROM ratings GROUP BY movie_id HAVING count(DISTINCT user_id) = 1),
shared AS (SELECT title FROM rated GROUP BY title HAVING count(title) > 1)
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(*) FILTER ({IS_USABLE}) AS n_valid,
       avg(rating) FILTER ({IS_USABLE}) AS mean_rating,
       min(rating) FILTER ({IS_USABLE}) AS min_rating,
       max(rating) FILTER ({IS_USABLE}) AS max_rating,
       (SELECT count(*) FROM lonely) AS n_single_rater_movies,
       (SELECT count(*) FROM shared) AS n_shared_titles,
       (SELECT count(DISTINCT genre) FROM bridge JOIN rated USING (movie_id)) AS n_genres,
       (SELECT count(*) FROM user_days WHERE n_ratings > 10) AS n_bulk_days,
       (SELECT CAST(coalesce(sum(n_ratings), 0) AS BIGINT) FROM user_days WHERE n_ratings < 4)
           AS n_live_ratings
FROM ratings
"""

_GROWN_PATTERNS = ",\n".join(f"""matched_{length} AS MATERIALIZED (
        SELECT concat_ws('>', m.pattern, movie_id) AS pattern, {length} AS length, r.sitting,
               min(r.ts) AS ts, count(*) OVER (PARTITION BY m.pattern, movie_id) AS n,
               m.n AS n_before
        FROM matched_{length - 1} m JOIN rated r ON m.sitting = r.sitting AND r.ts > m.ts
        GROUP BY m.pattern, m.n, movie_id, r.sitting
        QUALIFY count(*) OVER (PARTITION BY m.pattern, movie_id)
            >= greatest(10, 0.0005 * (SELECT count(*) FROM sat))
    )""" for length in range(1, 5))

SITTING_SEQUENCE_PATTERNS = f"""
WITH sat AS MATERIALIZED (
    SELECT *, row_number() OVER () AS sitting
    FROM ({sessions_sql("(FROM ratings WHERE ts IS NOT NULL)")})
),
rated AS (
    SELECT DISTINCT sitting, movie_id, ts FROM ratings JOIN sat USING (user_id)
    WHERE ts BETWEEN start_ts AND end_ts
),
matched_0 AS (SELECT NULL AS pattern, sitting, start_ts - 1 AS ts, count(*) OVER () AS n FROM sat),
{_GROWN_PATTERNS}
SELECT DISTINCT pattern, length, n AS n_sittings, n / (SELECT count(*) FROM sat) AS share,
       n / n_before AS confidence
FROM (FROM matched_1 UNION ALL FROM matched_2 UNION ALL FROM matched_3 UNION ALL FROM matched_4)
"""

LOCKSTEP_RATING_GROUPS = f"""
WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_own
    FROM (SELECT DISTINCT user_id, movie_id || '/' || {RATING_DATE} AS event FROM ratings)
    WHERE event IS NOT NULL
),
peeled AS (
    SELECT *, true AS stays, false AS settled FROM edges
    UNION ALL
    SELECT *, bool_and(stays) OVER () FROM (
        SELECT user_id, event, n_own,
               count(*) OVER (PARTITION BY event) >= 2
               AND count(*) OVER (PARTITION BY user_id) >= greatest(5, 0.2 * n_own) AS stays
        FROM peeled WHERE stays AND NOT settled
    )
),
core AS (FROM peeled WHERE settled),
reached AS (
    SELECT DISTINCT user_id, user_id AS other FROM core
    UNION
    SELECT r.user_id, b.user_id
    FROM reached r JOIN core a ON r.other = a.user_id JOIN core b USING (event)
),
members AS (
    FROM core JOIN (SELECT user_id, min(other) AS group_id FROM reached GROUP BY 1) USING (user_id)
),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS n_users, count(DISTINCT event) AS n_events,
           count(*) / n_users / n_events AS density
    FROM members GROUP BY group_id
)
SELECT user_id, group_id, n_users, n_events, density,
       count(*) AS n_shared, count(*) / max(n_own) AS share
FROM members JOIN sizes USING (group_id) GROUP BY ALL
"""

# Each iteration allows one more change point, on any day, until no prefix of a movie's series improves in cost.
MOVIE_RATING_CHANGE_POINTS = f"""
WITH RECURSIVE {HISTORY_CTE},
timed AS (
    SELECT *, dense_rank() OVER (PARTITION BY movie_id ORDER BY rated_on) AS nth
    FROM (SELECT *, {RATING_DATE} AS rated_on FROM history WHERE ts IS NOT NULL)
),
sizes AS (
    SELECT movie_id, count(*) AS n, max(nth) AS n_days, var_pop(rating) AS spread
    FROM timed GROUP BY movie_id
),
pooled AS (SELECT greatest(sum(n * spread) / nullif(sum(n - 1), 0), 1e-9) AS noise FROM sizes),
series AS (
    SELECT movie_id, nth, 3 * noise * ln(greatest(n, 100)) AS penalty,
           sum(count(*)) OVER so_far AS n_through, sum(sum(rating)) OVER so_far AS total
    FROM timed JOIN sizes USING (movie_id), pooled GROUP BY movie_id, nth, noise, n
    WINDOW so_far AS (PARTITION BY movie_id ORDER BY nth)
),
best AS (
    SELECT *, -pow(total, 2) / n_through AS loss, CAST([] AS BIGINT[]) AS cuts, true AS lowered
    FROM series
    UNION ALL
    SELECT movie_id, nth, penalty, n_through, total, least(loss, cut_loss),
           if(cut_loss < loss, more_cuts, cuts), bool_or(cut_loss < loss) OVER movie IS TRUE
    FROM best LEFT JOIN (
        SELECT movie_id, nth, min(tried) AS cut_loss,
               list_append(arg_min(cuts, tried), arg_min(cut, tried)) AS more_cuts
        FROM (
            SELECT b.movie_id, b.nth, a.cuts, a.nth AS cut, a.loss + a.penalty
                   - pow(b.total - a.total, 2) / (b.n_through - a.n_through) AS tried
            FROM best a JOIN best b ON a.movie_id = b.movie_id AND a.nth < b.nth
            WHERE a.lowered
        ) GROUP BY ALL
    ) USING (movie_id, nth)
    WHERE lowered WINDOW movie AS (PARTITION BY movie_id)
),
chosen AS (
    SELECT movie_id, unnest(list_prepend(0, cuts)) AS cut,
           unnest(range(len(cuts) + 1)) + 1 AS period
    FROM best JOIN sizes USING (movie_id) WHERE NOT lowered AND nth = n_days
)
SELECT t.movie_id, CAST(period AS INTEGER) AS period, min(rated_on) AS first_day,
       max(rated_on) AS last_day, count(*) AS n_ratings, avg(rating) AS mean_rating,
       avg(rating) - lag(avg(rating)) OVER (PARTITION BY t.movie_id ORDER BY c.period) AS shift
FROM timed t ASOF JOIN chosen c ON t.movie_id = c.movie_id AND t.nth > c.cut
GROUP BY t.movie_id, c.period
"""
