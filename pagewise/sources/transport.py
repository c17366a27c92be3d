"""HTTP transports for the ``paged_rest`` source: real HTTP, or replay from a file.

A transport sends one request and returns ``Reply(status, reason, headers,
body)``. Paging, login and retries sit above it, so the replay transport
exercises all of them without a network. Bodies are decoded as UTF-8
whatever the content type says.

Replay files are JSON: ``{"<METHOD> <url>": [reply, reply, ...]}``. The n-th
call of a key in one transport gets the n-th reply (the last one repeats).
A reply is ``{"status": 200, "reason": "OK", "headers": [[name, value]],
"body": "..."}``. When a log path is given, every request is appended to it
as one JSON line with the credentials redacted.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

CONNECT_TIMEOUT_S = 120
READ_TIMEOUT_S = 900


@dataclass
class Reply:
    status: int
    reason: str
    headers: list[tuple[str, str]] = field(default_factory=list)
    body: str = ""


def redact(headers: dict[str, str]) -> dict[str, str]:
    """Headers with the Authorization value replaced, for logs."""
    return {k: ("<redacted>" if k.lower() == "authorization" else v) for k, v in headers.items()}


class Transport:
    def send(self, method: str, url: str, headers: dict[str, str], body: str | None) -> Reply:
        raise NotImplementedError

    def close(self) -> None:
        pass


class HttpTransport(Transport):
    """One ``requests`` session per task, closed when the task ends."""

    def __init__(self, connect_timeout: float = CONNECT_TIMEOUT_S, read_timeout: float = READ_TIMEOUT_S):
        import requests

        self._session = requests.Session()
        self._timeout = (connect_timeout, read_timeout)

    def send(self, method: str, url: str, headers: dict[str, str], body: str | None) -> Reply:
        data = body.encode("utf-8") if body else None
        r = self._session.request(method, url, headers=headers, data=data, timeout=self._timeout)
        raw = r.raw.headers if r.raw is not None and hasattr(r.raw.headers, "items") else r.headers
        pairs = [(str(k), str(v)) for k, v in raw.items()]
        return Reply(r.status_code, r.reason or "", pairs, r.content.decode("utf-8", errors="replace"))

    def close(self) -> None:
        self._session.close()


class ReplayTransport(Transport):
    """Serves recorded replies from a JSON file and logs each request."""

    def __init__(self, path: str, log_path: str | None = None):
        with open(path, encoding="utf-8") as f:
            self._replies = json.load(f)
        self._calls: dict[str, int] = {}
        self._log_path = log_path

    def send(self, method: str, url: str, headers: dict[str, str], body: str | None) -> Reply:
        key = f"{method.upper()} {url}"
        if self._log_path:
            line = json.dumps({"pid": os.getpid(), "method": method.upper(), "url": url, "headers": redact(headers), "body": body})
            with open(self._log_path, "a", encoding="utf-8") as f:
                f.write(line + "\n")
        seq = self._replies.get(key)
        if not seq:
            return Reply(404, "Not Found", [], "")
        n = self._calls.get(key, 0)
        self._calls[key] = n + 1
        r = seq[min(n, len(seq) - 1)]
        return Reply(int(r["status"]), r.get("reason", ""), [tuple(h) for h in r.get("headers", [])], r.get("body", ""))


def open_transport(spec: str | None, log_path: str | None = None) -> Transport:
    """``http`` (default) or ``replay:<path>``."""
    if not spec or spec == "http":
        return HttpTransport()
    if spec.startswith("replay:"):
        return ReplayTransport(spec[len("replay:"):], log_path)
    raise ValueError(f"unknown transport {spec!r}")
