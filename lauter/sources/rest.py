"""Fetch the pages of a live REST feed on the executors."""

from __future__ import annotations

import re
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from itertools import batched
from urllib.error import HTTPError
from urllib.parse import unquote, urlsplit
from urllib.request import build_opener, install_opener, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from lauter.storage import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and a timeout in seconds. Returns (status, body), or (None, None) if there was no response.
Transport = Callable[[str, float], tuple[int | None, bytes | None]]

_SCHEMES = ("http", "https", "file")
_LOCAL_FILE = re.compile(r"file:(?://)?(/(?!/)[^?#]*)")
_RESPONSES_PER_BATCH = 1_024
_RESPONSE_SCHEMA = "run_id bigint, page int, http_status int, body string"
_ARROW_RESPONSE_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "page": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


def anonymous_get(url: str, timeout_seconds: float) -> tuple[int | None, bytes | None]:
    """Send an unauthenticated GET request, discarding the body of error responses. This is the default transport."""
    try:
        # Read local files directly: urllib's handlers and synthetic headers cost several times as much as the read.
        if file_match := _LOCAL_FILE.fullmatch(url):
            with open(unquote(file_match[1]), "rb", buffering=0) as file:
                return HTTPStatus.OK.value, file.read()
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status or HTTPStatus.OK.value, response.read()
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Endpoint:
    """URL template and request settings for a paginated endpoint. Requests are never retried.

    ``url`` may contain the placeholders ``{page}``, ``{feed_id}`` and ``{run_id}``.
    """

    url: str
    timeout_seconds: float = 100.0
    pause_seconds: float = 0.010
    transport: Transport = anonymous_get

    def __post_init__(self) -> None:
        if urlsplit(self.url).scheme not in _SCHEMES:
            raise ValueError(
                f"cannot fetch {self.url}; the scheme must be one of {', '.join(_SCHEMES)}"
            )

    def fetch(self, run: dict, pages: range) -> pa.RecordBatch:
        """Fetch the pages of one run in order, pausing after each request."""
        return self.fetch_in_turn([run], pages)

    def fetch_in_turn(
        self, runs: Sequence[dict], pages: Iterable[int]
    ) -> pa.RecordBatch:
        """Fetch pages round-robin across ``runs``, pausing once per page so all runs share the delay."""
        responses = []
        for page in pages:
            for run in runs:
                status, body = self.transport(
                    self.url.format(page=page, **run), self.timeout_seconds
                )
                responses.append((run["run_id"], page, status, _decode_body(body)))
            time.sleep(self.pause_seconds)
        return pa.RecordBatch.from_struct_array(
            pa.array(responses, pa.struct(_ARROW_RESPONSE_SCHEMA))
        )


@dataclass(frozen=True)
class RestService:
    """Page service that fetches runs in parallel and the pages of each run sequentially.

    At most ``tasks * connections`` requests are in flight, so size these for the endpoint's capacity rather than
    the cluster's. If response latency is shorter than the pause, a connection is mostly idle; raise
    ``runs_per_connection`` to interleave several runs on it while still throttling each run.
    """

    endpoint: Endpoint
    tasks: int = 8
    connections: int = 4
    runs_per_connection: int = 1

    def responses(self, runs: DataFrame, pages: range) -> DataFrame:
        fetch_in_turn = self.endpoint.fetch_in_turn
        connections = self.connections
        runs_per_connection = self.runs_per_connection

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Share one opener; otherwise every thread builds its own and reloads all certificates.
            install_opener(build_opener())
            pending_runs = (run for batch in batches for run in batch.to_pylist())
            with ThreadPoolExecutor(connections) as pool:
                for run_groups in batched(
                    batched(pending_runs, runs_per_connection), connections
                ):
                    for page_chunk in batched(
                        pages, max(_RESPONSES_PER_BATCH // len(run_groups[0]), 1)
                    ):
                        yield from pool.map(
                            partial(fetch_in_turn, pages=page_chunk), run_groups
                        )

        # A live feed is non-deterministic, so materialize the responses to give all downstream steps the same data.
        return materialize(
            runs.select("run_id", "feed_id")
            .repartition(self.tasks)
            .mapInArrow(fetch_partition, _RESPONSE_SCHEMA)
        )


def _decode_body(body: bytes | None) -> str | None:
    """Decode a UTF-8 body. Return None if it is invalid, failing the page rather than landing corrupted records."""
    try:
        return None if body is None else body.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
