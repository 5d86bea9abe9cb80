"""A client for scoring services that accept batches via HTTP POST."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field
from http.client import HTTPException

# Retryable status codes: rate limiting and transient server errors.
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})


@dataclass(frozen=True)
class HttpEndpoint:
    """A callable that posts one payload and returns the response status and body.

    Rate limits, transient server errors and connection failures are retried with exponential
    backoff, up to ``attempts`` calls in total. Set ``open_url`` to override
    ``urllib.request.urlopen``, for example to use a proxy.
    """

    url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 60.0
    attempts: int = 3
    pause_seconds: float = 1.0
    open_url: Callable = urllib.request.urlopen

    def __call__(self, payload: str, conversion_type: str) -> tuple[int, str]:
        for attempt in range(self.attempts - 1):
            try:
                status, body = self._post(payload, conversion_type)
            except (OSError, HTTPException):
                status = None
            if status is not None and status not in RETRY_STATUSES:
                return status, body
            time.sleep(self.pause_seconds * 2**attempt)
        return self._post(payload, conversion_type)

    def _post(self, payload: str, conversion_type: str) -> tuple[int, str]:
        query = urllib.parse.urlencode({"conv_type_id": conversion_type})
        request_url = f"{self.url}{'&' if '?' in self.url else '?'}{query}"
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(
            request_url, payload.encode(), headers, method="POST"
        )
        # Avoid leaking the API key to another host on a redirect.
        request.add_unredirected_header("x-api-key", self.api_key)
        try:
            response = self.open_url(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(errors="replace")
