"""HTTP client for an externally hosted text recognition model."""

import base64
import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen


@dataclass(frozen=True)
class HostedRecogniser:
    """Sends each batch of photos in one request, retrying transient errors with exponential backoff.

    The request is ``{"images": [<base64>, ...]}`` and the response ``{"texts": [[...], ...]}``, one
    list per image. Use ``functools.partial(HostedRecogniser, endpoint)`` as a job's model loader.
    """

    endpoint: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0
    attempts: int = 5
    first_pause_seconds: float = 0.5
    send: Callable = urlopen

    def __call__(self, images: list[bytes]) -> list[list[str] | None]:
        body = json.dumps(
            {"images": [base64.b64encode(image).decode() for image in images]}
        )
        headers = {"Content-Type": "application/json", **self.headers}
        request = Request(self.endpoint, body.encode(), headers)
        for attempt in range(self.attempts - 1):
            try:
                return self._ask(request)
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._ask(request)

    def _ask(self, request: Request) -> list[list[str] | None]:
        with self.send(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["texts"]


def _is_retryable(error: OSError) -> bool:
    if not isinstance(error, HTTPError):
        return True
    is_rate_limited = error.code == HTTPStatus.TOO_MANY_REQUESTS
    return is_rate_limited or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
