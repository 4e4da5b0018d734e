"""Edge-case tests for scalar SQL expressions."""

from datetime import date

import pytest

from halfstar.functions import arrays, dates, stars, titles
from halfstar.functions.sql import number

NAN, NULL = "double('NaN')", number(None)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (stars.clamp, {"5.3D": 5.0, "0.2D": 0.5, "3D": 3.0, NULL: None}),
        (
            stars.on_scale,
            {"0.5D": True, "5D": True, "0D": False, NAN: False, NULL: None},
        ),
        (stars.unusable, {"3.7D": False, "10D": True, NAN: True, NULL: True}),
        (stars.is_half_star, {"0.5D": True, "4D": False, "3.7D": False}),
        (
            dates.utc_date,
            {
                "-1L": date(1969, 12, 31),
                "86399L": date(1970, 1, 1),
                "86400L": date(1970, 1, 2),
            },
        ),
        (
            dates.season,
            {"DATE'2020-12-01'": 1, "DATE'2020-02-29'": 1, "DATE'2020-11-30'": 4},
        ),
        (
            dates.weekend,
            {"DATE'2024-01-05'": 0, "DATE'2024-01-06'": 1, "DATE'2024-01-07'": 1},
        ),
        (
            titles.release_year,
            {
                "'A (1984) (2006)'": 2006,
                "'A'": None,
                "'A (2006) '": None,
                r"'(2006)\n'": None,
            },
        ),
        (titles.release_decade, {"'A (1999)'": "1990s", "'A (1991-1993)'": "unknown"}),
        (
            titles.genre_set,
            {"'b||a|b|B'": ["b", "a", "B"], "''": [], "string(NULL)": None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_expression_handles_edge_cases(spark, function, cases):
    row = spark.sql(f"SELECT {', '.join(map(function, cases))}").first()
    assert dict(zip(cases, row, strict=True)) == cases


@pytest.mark.parametrize("longest", [5, arrays.MAX_UNROLLED_LENGTH + 1])
def test_unrolled_array_expressions_match_higher_order_functions(spark, longest):
    arrays_expr = "array(NULL, array(), array(1D, NULL), array(1D, 2D, 3D, NULL, 5D))"
    doubled_expr = arrays.map_elements("xs", lambda x: f"2 * {x}", longest)
    sum_expr = arrays.sum_over_indexes("xs", lambda i: f"xs[{i}]", longest)
    df = spark.sql(
        f"SELECT {doubled_expr}, {sum_expr} FROM explode({arrays_expr}) t(xs)"
    )
    expected = [(None, 0), ([], 0), ([2, None], 1), ([2, 4, 6, None, 10], 11)]
    assert list(map(tuple, df.collect())) == expected


def test_numeric_literals_round_trip_exactly(spark):
    values = [0.1 + 0.2, -1e-300, 2**63 - 1, -3, None]
    assert list(spark.sql(f"SELECT {', '.join(map(number, values))}").first()) == values
