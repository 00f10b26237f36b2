"""A model client for chat-completion endpoints over HTTP.

Credentials stay inside the client: ``headers`` is called for fresh request
headers (for example a bearer token) and again after a 401 reply. Nothing
secret is printed or stored in the stages.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable


class HttpChatClient:
    """POSTs each request as JSON and returns (HTTP status, body text)."""

    def __init__(
        self,
        url: str,
        headers: Callable[[], dict[str, str]],
        timeout_s: float = 120.0,
        opener: Callable = urllib.request.urlopen,
    ):
        self.url = url
        self._headers_fn = headers
        self._headers = headers()
        self.timeout_s = timeout_s
        self._open = opener

    def send(self, request: dict) -> tuple[int | None, str | None]:
        body = {k: v for k, v in request.items() if not k.startswith("_")}
        data = json.dumps(body, ensure_ascii=False).encode("utf-8")
        headers = {"Content-Type": "application/json", **self._headers}
        req = urllib.request.Request(self.url, data=data, headers=headers, method="POST")
        try:
            with self._open(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    def refresh(self) -> None:
        self._headers = self._headers_fn()


def http_client_factory(url: str, headers: Callable[[], dict[str, str]], timeout_s: float = 120.0):
    """A picklable factory that builds one client per partition on the executors."""

    def make() -> HttpChatClient:
        return HttpChatClient(url, headers, timeout_s)

    return make
