"""URL canonicalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the origin (scheme and host), path and query. The fragment is left unmatched.
_URL_PARTS_PATTERN = r"\A((?i:https?)://[^/?#]*)([^?#]*)\??([^#]*)"
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
_TRAILING_SLASHES_PATTERN = r"(?<!/)/++\z"
TRACKING_PREFIX = "utm_"


def is_web_url(url: Column) -> Column:
    """Check whether the URL starts with ``http://`` or ``https://``, ignoring case."""
    return url.rlike(r"\A(?i:https?)://")


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form.

    Lowercase the scheme and host, uppercase percent escapes, and remove the fragment, trailing slashes and empty
    or tracking parameters. Nothing is decoded, and the remaining parameters keep their order.
    """
    origin, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.startswith(TRACKING_PREFIX),
    )
    filtered_query = F.nullif(F.array_join(params, "&"), F.lit(""))
    trimmed_path = F.regexp_replace(path, _TRAILING_SLASHES_PATTERN, "")
    return F.concat(
        F.lower(origin),
        _uppercase_percent_escapes(F.concat_ws("?", trimmed_path, filtered_query)),
    )


def _uppercase_percent_escapes(text: Column) -> Column:
    # The fragment is already removed, so "#" is a safe delimiter. Runs of escapes end up at odd indices.
    parts = F.split(
        F.regexp_replace(text, f"(?:{_PERCENT_ESCAPE_PATTERN})++", "#$0#"), "#"
    )
    return F.array_join(
        F.transform(
            parts,
            lambda part, index: F.when(index % 2 == 1, F.upper(part)).otherwise(part),
        ),
        "",
    )
