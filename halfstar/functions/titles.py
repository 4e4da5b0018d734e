"""SQL expressions for parsing movie titles and genre lists."""

# Catalogue formats for release years, genre lists and missing genres.
YEAR_PATTERN = r"\(([0-9]{4})\)\z"
GENRE_SEPARATOR = "|"
NO_GENRES_MARKER = "no genres listed"


def release_year(title: str = "title") -> str:
    """Extract the year in parentheses at the very end of the title, or null if absent."""
    return f"try_cast(regexp_extract({title}, r'{YEAR_PATTERN}', 1) AS INT)"


def release_decade(title: str = "title") -> str:
    """Return the release decade as a label such as ``1990s``, or ``unknown``."""
    return f"coalesce(concat({release_year(title)} DIV 10, '0s'), 'unknown')"


def normalize_title(title: str = "title") -> str:
    """Normalize case, whitespace and Unicode form, and strip leading or trailing articles."""
    # Spark has no built-in Unicode normalization function, so call its bundled ICU library.
    lowercased = f"lower(java_method('com.ibm.icu.text.Normalizer', 'compose', nvl({title}, ''), true))"
    trimmed = rf"trim(regexp_replace({lowercased}, r'(?U)\s+', ' '))"
    return rf"regexp_replace({trimmed}, r'^(the|an?) |, (the|an?)(?= \(|$)', '')"


def split_genres(genres: str = "genres") -> str:
    """Split the genre list, preserving order, empty entries and duplicates."""
    return f"split({genres}, r'\\{GENRE_SEPARATOR}')"


def genre_set(genres: str = "genres") -> str:
    """Return the distinct, non-empty genre names with their original spelling."""
    return f"array_remove(array_distinct({split_genres(genres)}), '')"
