"""Request transports: live HTTP, recorded responses, or a custom `Transport` subclass."""

from __future__ import annotations

import random
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup, prefilter_for_join
from millrace.operators.sizing import (
    fits_broadcast,
    repartition_evenly,
    estimate_size_bytes,
    repartition_if_underutilized,
)

# Optional column for passing per-request context from `Transport.prepare` to `Transport.send`.
CONTEXT_COL = "_context"

# URLs compress well, so this amounts to a few thousand requests per task.
_RECORDED_CALL_BYTES_PER_TASK = 32 * 2**10


@dataclass(frozen=True)
class Request:
    """A GET request, or a POST request if `payload` is set."""

    url: str
    payload: bytes | None = None
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    context: Any = None


class Response(NamedTuple):
    """A status code and a body, streamed in chunks so that a download need not fit in memory."""

    status: int
    chunks: Iterable[bytes] | None = None


class CallResult(NamedTuple):
    """The final result of a call. `outcome` is `ok`, `http_error`, `timeout`, `network_error` or `no_url`."""

    outcome: str
    tries: int
    status: int | None = None
    value: Any = None


class TransportError(Exception):
    """Raised when an attempt does not receive a complete response."""

    outcome = "network_error"


class TransportTimeoutError(TransportError):
    outcome = "timeout"


class CallFailed(RuntimeError):
    """Raised when a call fails under a strict retry policy."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for transport errors, statuses >= 500 and `also_retry`. With `strict`, a failed call raises."""

    tries: int = 3
    timeout_seconds: float = 30
    first_pause_seconds: float = 0.5
    also_retry: tuple[int, ...] = ()
    strict: bool = False


def read_full_body(chunks: Iterable[bytes] | None) -> bytes | None:
    return None if chunks is None else b"".join(chunks)


def body_text(chunks: Iterable[bytes] | None) -> str | None:
    return None if chunks is None else read_full_body(chunks).decode(errors="replace")


class Transport(ABC):
    """Base class for transports. Subclasses implement `send`. Instances are pickled and used on the executors."""

    calls_at_once = 1

    def prepare(self, requests_df: DataFrame) -> DataFrame:
        """Prepare rows with a `url` for fetching. Requests are small but slow, so by default use all cores."""
        return repartition_evenly(requests_df, *requests_df.columns)

    @abstractmethod
    def send(self, request: Request, attempt: int, timeout_seconds: float) -> Response:
        """Send the request once and return the response, or raise `TransportError`. `attempt` starts at 1."""

    def pause(self, seconds: float) -> None:
        time.sleep(seconds * random.uniform(0.5, 1.5))

    def call(
        self, request: Request, policy: RetryPolicy, read_body: Callable = body_text
    ) -> CallResult:
        """Send the request with retries and exponential backoff. On HTTP 200, `value` is `read_body(chunks)`."""
        result = CallResult("no_url", 0)
        for attempt in range(1, policy.tries + 1 if request.url else 0):
            if attempt > 1:
                self.pause(policy.first_pause_seconds * 2 ** (attempt - 2))
            try:
                status, chunks = self.send(request, attempt, policy.timeout_seconds)
                if status == 200:
                    return CallResult("ok", attempt, status, read_body(chunks))
            except TransportError as exc:
                result = CallResult(exc.outcome, attempt)
                continue
            result = CallResult("http_error", attempt, status)
            if status < 500 and status not in policy.also_retry:
                break
        if policy.strict and request.url:
            endpoint = request.url.partition("?")[0]
            raise CallFailed(
                f"{endpoint}: {result.outcome} (status {result.status}) after {result.tries} tries"
            )
        return result

    def map(self, func: Callable, items: Iterable) -> list:
        """Apply `func` to each item with up to `calls_at_once` concurrent calls, returning results in input order."""
        if self.calls_at_once == 1:
            return [func(item) for item in items]
        with ThreadPoolExecutor(self.calls_at_once) as pool:
            return list(pool.map(func, items))


def _import_requests():
    try:
        import requests
    except ImportError as exc:
        raise ImportError(
            "HttpTransport needs the requests package on the executors"
        ) from exc
    return requests


class HttpTransport(Transport):
    """Live HTTP transport with keep-alive connections. Use `new_session` to configure authentication or proxies."""

    def __init__(self, calls_at_once: int = 8, new_session: Callable | None = None):
        self.calls_at_once = calls_at_once
        self.new_session = new_session
        self._session = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_session": None}

    def send(self, request: Request, attempt: int, timeout_seconds: float) -> Response:
        requests = _import_requests()
        if self._session is None:
            self._session = (self.new_session or requests.Session)()
        try:
            response = self._session.request(
                "GET" if request.payload is None else "POST",
                request.url,
                data=request.payload,
                headers=request.headers,
                timeout=timeout_seconds,
                stream=True,
            )
        except requests.Timeout as exc:
            raise TransportTimeoutError from exc
        except (requests.RequestException, ValueError) as exc:
            raise TransportError from exc
        if response.status_code != 200:
            response.close()
            return Response(response.status_code)
        return Response(200, self._chunks(response))

    @staticmethod
    def _chunks(response) -> Iterable[bytes]:
        with response:
            try:
                yield from response.iter_content(2**20)
            except _import_requests().RequestException as exc:
                raise TransportError from exc


class RecordedTransport(Transport):
    """Transport that replays responses from a table of `url`, `busy_calls`, `status_code` and `body`.

    The first `busy_calls` attempts return 503, a null status simulates a timeout and an unknown URL returns 404.
    Each request is joined to its response, so the recording can be of any size.
    """

    def __init__(self, recording_df: DataFrame):
        self.answers = recording_df.select(
            "url", F.struct("busy_calls", "status_code", "body").alias(CONTEXT_COL)
        )
        self.fits_broadcast = fits_broadcast(self.answers)

    def __getstate__(self) -> dict:
        return {}

    def prepare(self, requests_df: DataFrame) -> DataFrame:
        """Join each request to its response. Request rows are distinct, so URL-only input needs no skew handling."""
        responses_df = prefilter_for_join(self.answers, requests_df, ["url"])
        if requests_df.columns == ["url"]:
            joined_df = requests_df.join(
                responses_df.hint("broadcast" if self.fits_broadcast else "merge"),
                "url",
                "left",
            )
        else:
            joined_df = lookup(
                requests_df,
                responses_df,
                ["url"],
                spread_by=requests_df.columns,
                fits=self.fits_broadcast,
            )
        size_kwargs = {
            "n_bytes": estimate_size_bytes(requests_df),
            "bytes_per_task": _RECORDED_CALL_BYTES_PER_TASK,
        }
        return repartition_if_underutilized(
            joined_df, *requests_df.columns, **size_kwargs
        )

    def send(self, request: Request, attempt: int, timeout_seconds: float) -> Response:
        recorded = request.context
        if recorded is None:
            return Response(404)
        if attempt <= recorded["busy_calls"]:
            return Response(503)
        if recorded["status_code"] is None:
            raise TransportTimeoutError
        return Response(
            recorded["status_code"],
            None if recorded["body"] is None else [recorded["body"].encode()],
        )

    def pause(self, seconds: float) -> None:
        """Skip the backoff delay, which recorded responses do not need."""
