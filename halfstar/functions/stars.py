"""Constants and SQL expressions for the star rating scale."""

# Bounds of the rating scale, and the threshold for a high rating.
MIN_RATING = 0.5
MAX_RATING = 5.0
HIGH_RATING = 4.5
STARS = tuple(half_stars / 2 for half_stars in range(1, 11))


def on_scale(rating: str = "rating") -> str:
    """Check whether a rating is valid: false for NaN and out-of-range values, null for null."""
    return f"({rating} >= {MIN_RATING}D AND {rating} <= {MAX_RATING}D)"


def unusable(rating: str = "rating") -> str:
    """Check whether a rating is null, NaN or out of range."""
    return f"({on_scale(rating)} IS NOT TRUE)"


def clamp(score: str) -> str:
    """Clamp a score to the rating scale, preserving nulls (which ``least`` alone would skip)."""
    return f"if(({score}) IS NULL, NULL, least({MAX_RATING}D, greatest({MIN_RATING}D, {score})))"


def is_half_star(rating: str = "rating") -> str:
    """Check whether a rating is exactly halfway between two whole stars."""
    return f"({rating} - floor({rating}) = 0.5D)"


def star_level(rating: str = "rating") -> str:
    """Return the index of the nearest value in ``STARS``, rounding ties up."""
    return f"(int(floor(2 * {rating} + 0.5D)) - 1)"


def is_high(rating: str = "rating") -> str:
    """Check whether a rating is at least ``HIGH_RATING``."""
    return f"({rating} >= {HIGH_RATING}D)"


def round_to_step(score: str, step: str) -> str:
    """Round a score to the nearest multiple of ``step``, rounding ties up."""
    return f"(floor({score} / {step} + 0.5D) * {step})"
