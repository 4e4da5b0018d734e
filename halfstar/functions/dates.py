"""UTC calendar fields derived from epoch seconds, independent of the session time zone."""

SECONDS_PER_DAY = 86_400


def utc_date(ts: str = "ts") -> str:
    """Convert epoch seconds to a UTC date. Timestamps before 1970 also round down."""
    return f"date_from_unix_date(CAST(floor({ts} / {SECONDS_PER_DAY}) AS INT))"


def season(date: str) -> str:
    """Return the season, from 1 (December to February) to 4 (September to November)."""
    return f"CAST(pmod(month({date}), 12) DIV 3 + 1 AS INT)"


def iso_weekday(date: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({date}) + 1)"


def weekend(date: str) -> str:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return f"CAST(weekday({date}) >= 5 AS INT)"
