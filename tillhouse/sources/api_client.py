"""HTTP client for the shop's API."""

import http.client
import json
import os
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from tillhouse.datasets import SALES_ENDPOINT
from tillhouse.errors import SettingsError, SourceError

URL_VARIABLE = "TILLHOUSE_API_URL"
KEY_VARIABLE = "TILLHOUSE_API_KEY"

ApiResponse = tuple[int | None, str]


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> ApiResponse:
    """Send a GET and return its status and body. Status is None if no complete response arrives."""
    request = Request(url)
    for name, value in headers.items():
        # Avoid leaking the API key to another host on a redirect.
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode()
    except HTTPError as error:
        return error.code, error.reason
    except (OSError, http.client.HTTPException) as error:
        return None, str(error)


@dataclass(frozen=True)
class ApiClient:
    """API client with connection settings, retries and response validation."""

    base_url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30
    retries: int = 1
    retry_wait_seconds: float = 2
    transport: Callable[[str, Mapping[str, str], float], ApiResponse] = http_get

    def __post_init__(self):
        if not self.api_key:
            raise SettingsError(f"the API needs a key; set {KEY_VARIABLE}")
        if not self.base_url.startswith(("https://", "http://")):
            raise SettingsError(
                f"the API needs an http or https URL; set {URL_VARIABLE}"
            )

    @classmethod
    def from_environment(cls) -> "ApiClient":
        return cls(os.environ.get(URL_VARIABLE, ""), os.environ.get(KEY_VARIABLE, ""))

    def sales_page(self, start_id: int, limit: int) -> str:
        return self.page(SALES_ENDPOINT, start_sales_id=start_id, limit=limit)

    def page(self, endpoint: str, **query_params: int) -> str:
        """Fetch the body of one page, retrying on timeouts, rate limiting and server errors."""
        url = f"{self.base_url.rstrip('/')}{endpoint}?{urlencode(query_params)}"
        headers = {"Authorization": self.api_key, "Accept": "application/json"}
        for attempt in range(self.retries + 1):
            time.sleep(self.retry_wait_seconds * attempt)
            status, body = self.transport(url, headers, self.timeout_seconds)
            if status is not None and status != 429 and status < 500:
                break
        error = _get_response_error(status, body)
        if error:
            raise SourceError(f"GET {url}: {error}")
        return body


def _get_response_error(status: int | None, body: str) -> str | None:
    if status is None:
        return f"no answer ({body})"
    if status != 200:
        return "the API key was refused" if status == 401 else f"status {status}"
    try:
        envelope = json.loads(body)
    except ValueError:
        return "the body is not JSON"
    is_valid_page = isinstance(envelope, dict) and isinstance(
        envelope.get("items", []), list
    )
    return None if is_valid_page else "the body holds no list of items"
