"""Synthetic edge-case rows that every job must handle."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.tables import SCHEMAS
from tests.support import make_arrow_table

MAX_BIGINT_ID = 2**63 - 1
HOT_USER_ID = 900_001
HOT_MOVIE_ID = 800_001
BASE_TIMESTAMP = 1_600_000_000

MOVIES = [
    (HOT_MOVIE_ID, "Twin (1984) (2006)", "Farce|Farce||Heist"),
    (800_002, "Twin (1984) (2006)", None),
    (800_003, "Line Break (1999)\n", ""),
    (800_004, None, "|"),
    (800_005, None, "a|b|c|d|e|f|g|h|i|j|k"),
    (800_006, "", "(no genres listed)|farce "),
    (800_007, "", "Farce"),
    (800_008, "Other Digits (١٩٩٩)", "Never Rated"),
    (-5, "Below Zero (0007)", "Heist"),
    (MAX_BIGINT_ID, "Far Away (2001) ", "Heist|Farce"),
]

RATINGS = [
    # Simulate data skew: duplicates of one row make up a third of the table.
    *[(HOT_USER_ID, HOT_MOVIE_ID, 4.5, BASE_TIMESTAMP)] * 4000,
    *[(HOT_USER_ID, 800_002 + n, 1.0 + n / 2, BASE_TIMESTAMP + n) for n in range(6)],
    *[
        (900_002, HOT_MOVIE_ID, rating, None)
        for rating in (None, None, math.nan, math.nan, math.inf, 0.0)
    ],
    (900_003, 800_002, 3.7, -1),
    (900_003, HOT_MOVIE_ID, 0.5, 0),
    (900_003, -5, 5.0, 86_399),
    (900_003, MAX_BIGINT_ID, 2.0, 86_400),
    (MAX_BIGINT_ID, 777_777, 3.0, None),
    (-MAX_BIGINT_ID, MAX_BIGINT_ID, 5.0000001, BASE_TIMESTAMP),
]

EVAL_RATINGS = [
    *[(HOT_USER_ID, HOT_MOVIE_ID, 4.0, BASE_TIMESTAMP)] * 450,
    *[(900_003, movie_id, 3.5, None) for movie_id, _, _ in MOVIES],
    (900_002, HOT_MOVIE_ID, 4.0, BASE_TIMESTAMP),
    (MAX_BIGINT_ID, 777_777, 5.0, -1),
    (MAX_BIGINT_ID, -5, math.nan, BASE_TIMESTAMP),
    (900_004, 777_778, 1.0, BASE_TIMESTAMP),
]

WIDE_RATINGS = [
    *[(HOT_USER_ID, HOT_MOVIE_ID, 4.5, BASE_TIMESTAMP + 1, "Twin", None)] * 250,
    (900_002, HOT_MOVIE_ID, None, None, None, None),
    (900_002, HOT_MOVIE_ID, math.nan, None, "", None),
    (900_002, HOT_MOVIE_ID, None, 0, "Twin", ""),
    (MAX_BIGINT_ID, 777_777, math.nan, None, None, None),
]

FEED = [
    *[(-1, HOT_USER_ID, HOT_MOVIE_ID, 2.0, BASE_TIMESTAMP, 0)] * 400,
    (-2, HOT_USER_ID, 800_002, None, BASE_TIMESTAMP, 0),
    (-3, HOT_USER_ID, 800_002, 5.0, BASE_TIMESTAMP, 1),
    (-4, HOT_USER_ID, 800_003, None, BASE_TIMESTAMP - 1, 2),
    (-5, HOT_USER_ID, 800_004, math.nan, BASE_TIMESTAMP + 1799, 3),
    (-6, HOT_USER_ID, 800_004, 10.0, BASE_TIMESTAMP + 3599, 4),
    (-7, MAX_BIGINT_ID, 777_777, 1.0, -1, 5),
    (-8, 900_005, 777_779, None, BASE_TIMESTAMP, 6),
]

REQUESTS = [
    *[(-n, None, HOT_MOVIE_ID, 0) for n in range(1, 301)],
    *[
        (-400 - n, HOT_USER_ID, movie_id, 0)
        for n, (movie_id, _, _) in enumerate(MOVIES)
    ],
    (-500, None, None, 0),
    (-501, 900_003, None, 0),
    (-502, 900_002, 777_777, 0),
]

EDGE_CASE_ROWS = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "eval_ratings": EVAL_RATINGS,
    "wide_ratings": WIDE_RATINGS,
    "rating_feed": FEED,
    "score_requests": REQUESTS,
}


def write_with_edge_cases(source: Path, target: Path) -> None:
    """Copy the tables from ``source`` to ``target``, appending edge-case rows to each."""
    for name, rows in EDGE_CASE_ROWS.items():
        edge_cases = make_arrow_table(rows, SCHEMAS[name])
        source_table = pq.read_table(source / f"{name}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]), target / f"{name}.parquet"
        )
