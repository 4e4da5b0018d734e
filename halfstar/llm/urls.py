"""SQL expressions for parsing URLs and converting them to canonical form."""

from string import ascii_lowercase, ascii_uppercase

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# URL lists often omit the scheme. The capture groups are the authority, path and query.
LENIENT_URL_PATTERN = (
    r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?([^/?#]*)([^?#]*)\??([^#]*)"
)
# Parts that do not identify the page: user info, www, a trailing dot and default ports.
HOST_NOISE = r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z"
INDEX_PAGE = r"/index\.(?:html?|php)\z"
# Query parameters used only to track the traffic source.
TRACKING_PARAM = r"(?i)^(?:utm_[a-z_]*|fbclid|gclid|msclkid|mc_eid|ref)(?:=|\z)"
# Percent-encoded %, / and ?, which would change the path's meaning if decoded.
RESERVED_ESCAPE = r"%(?=2[5Ff]|3[Ff])"


def extract_host(url: str) -> str:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z."""
    return f"translate({_extract_url_part(url, 1)}, '{ascii_uppercase}', '{ascii_lowercase}')"


def extract_path(url: str) -> str:
    """Extract the path up to ``?`` or ``#``. Host and path are empty for null or without ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: str) -> str:
    """Convert a URL to canonical form, such as ``example.com/a?b=1``. Null stays null.

    The scheme, fragment and ``HOST_NOISE`` are removed, and the host is lowercased. The path is
    percent-decoded, its dot segments are resolved, and empty segments and any trailing index page
    are removed. Query parameters are sorted, and those matching ``TRACKING_PARAM`` are dropped.
    """
    host, path, query = (
        f"regexp_extract(trim({url}), r'{LENIENT_URL_PATTERN}', {n})" for n in (1, 2, 3)
    )
    resolved_path = rf"""aggregate(split({_decode_path(path)}, '/'), '', (above, step) -> CASE
        WHEN step IN ('', '.') THEN above
        WHEN step = '..' THEN regexp_replace(above, r'/[^/]*+\z', '')
        ELSE concat(above, '/', step)
    END)"""
    query_params = f"filter(split({query}, '&'), pair -> pair <> '' AND pair NOT RLIKE r'{TRACKING_PARAM}')"
    return f"""concat(
        regexp_replace(lower({host}), r'{HOST_NOISE}', ''),
        regexp_replace({resolved_path}, r'{INDEX_PAGE}', ''),
        regexp_replace(array_join(sort_array({query_params}), '&'), '(?s)^(?=.)', '?'))"""


def _extract_url_part(url: str, group: int) -> str:
    return f"regexp_extract(coalesce({url}, ''), r'{HOST_AND_PATH}', {group})"


def _decode_path(path: str) -> str:
    """Percent-decode a path, leaving it unchanged if its escapes are malformed or invalid UTF-8."""
    escaped = (
        f"replace(regexp_replace({path}, r'{RESERVED_ESCAPE}', '%25'), '+', '%2B')"
    )
    return rf"coalesce(regexp_substr(try_url_decode({escaped}), r'^[^\x{{FFFD}}]++\z'), {path})"
