"""The default HTTP transport for remote services."""

import urllib.request
from collections.abc import Callable, Mapping
from http.client import HTTPException
from urllib.error import HTTPError

# (url, headers, body or None, timeout in seconds) -> response text. Raises on any failure.
Transport = Callable[[str, Mapping[str, str], str | None, float], str]

# Retryable status codes: timeout, conflict and rate limiting, plus all server errors.
TRANSIENT_STATUSES = (408, 409, 429)
FIRST_SERVER_ERROR_STATUS = 500


def http_request(
    url: str, headers: Mapping[str, str], body: str | None, timeout_s: float
) -> str:
    """Send a GET request, or a POST if ``body`` is given. Raises on a status code of 400 or above."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"not a web address: {url}")
    request = urllib.request.Request(url, data=None if body is None else body.encode())
    for name, value in headers.items():
        # Headers contain API keys, which must not be forwarded to another host on redirect.
        request.add_unredirected_header(name, value)
    with urllib.request.urlopen(request, timeout=timeout_s) as response:
        return response.read().decode(
            response.headers.get_content_charset() or "utf-8", errors="replace"
        )


def is_transient(error: Exception) -> bool:
    """Return whether the error is retryable, such as a timeout, connection failure, rate limit or server error."""
    if isinstance(error, HTTPError):
        return (
            error.code in TRANSIENT_STATUSES or error.code >= FIRST_SERVER_ERROR_STATUS
        )
    return isinstance(error, OSError | HTTPException)


def format_error(error: Exception) -> str:
    """Format an exception as the error message stored with the failed row."""
    return f"{type(error).__name__}: {error}"
