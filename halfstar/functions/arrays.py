"""Per-row operations on short arrays, such as a movie's genres.

Spark interprets lambdas instead of compiling them, which copies each full row out of generated
code. Unrolling the expression for arrays of up to 12 elements avoids both costs.
"""

from collections.abc import Callable

from halfstar.functions.sql import array

MAX_UNROLLED_LENGTH = 12


def map_elements(array_expr: str, func: Callable[[str], str], max_length: int) -> str:
    """Build the equivalent of ``transform`` for arrays of at most ``max_length`` elements."""
    if max_length > MAX_UNROLLED_LENGTH:
        return f"transform({array_expr}, element -> {func('element')})"
    elements = array(
        func(f"get({array_expr}, {index})") for index in range(max(max_length, 1))
    )
    return f"slice({elements}, 1, array_size({array_expr}))"


def sum_over_indexes(
    array_expr: str, term_fn: Callable[[str], str], max_length: int
) -> str:
    """Sum ``term_fn`` over an array's indexes, treating null terms and a null array as 0."""
    if max_length > MAX_UNROLLED_LENGTH:
        terms = f"transform({array_expr}, (element, index) -> coalesce({term_fn('index')}, 0D))"
        return f"coalesce(aggregate({terms}, 0D, (so_far, next) -> so_far + next), 0D)"
    total = "0D"
    for index in reversed(range(max_length)):
        total = f"if(size({array_expr}) > {index}, coalesce({term_fn(str(index))}, 0D) + {total}, 0D)"
    return total
