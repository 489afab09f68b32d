"""Current-weather answers fetched over HTTP, one request per planned location and round.

Each executor task calls the API for its share of the plan. The calls are
the only per-row Python in the library: a fetch function takes the request
key ``city,country`` and returns the HTTP status, the body as text, the
exception text and the elapsed milliseconds. Tests pass their own function.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame

from stratus.functions.masking import mask_api_key

# One API answer: status (None when the request raised), body, error text, elapsed ms.
Answer = tuple
Fetch = Callable[[str], Answer]

ANSWER_DDL = ("response_id bigint, round_no int, location_id bigint, requested_at timestamp, status int, body string, "
              "error string, elapsed_ms int")


def http_fetcher(base_url: str, api_key: str, units: str = "metric", timeout_s: float = 10.0) -> Fetch:
    """A fetch function for ``base_url?q=<key>&appid=<api_key>&units=<units>``.

    The body is returned whatever the HTTP status; a request that raises,
    also while an error body is read, gives its exception text without the URL.
    """

    def fetch(query: str) -> Answer:
        url = f"{base_url}?{urllib.parse.urlencode({'q': query, 'appid': api_key, 'units': units})}"
        started = time.monotonic()
        try:
            try:
                response = urllib.request.urlopen(url, timeout=timeout_s)
            except urllib.error.HTTPError as err:
                response = err
            with response:
                status, raw = response.status, response.read()
        except Exception as err:
            return None, None, f"{type(err).__name__}: {err}", int((time.monotonic() - started) * 1000)
        elapsed = int((time.monotonic() - started) * 1000)
        return status, raw.decode("utf-8", errors="replace"), None, elapsed

    return fetch


def fetch_answers(planned: DataFrame, fetch: Fetch, max_parallel_requests: int | None = None) -> DataFrame:
    """The API answer of every planned row (``response_id``, ``round_no``, ``location_id``, ``query``).

    ``max_parallel_requests`` bounds the tasks calling the API at once, to
    respect its rate limit. API keys in error
    texts and bodies are masked before anything is stored.
    """
    if max_parallel_requests:
        planned = planned.repartition(max_parallel_requests)

    def call(batches):
        for pdf in batches:
            rows = []
            for response_id, round_no, location_id, query in pdf.itertuples(index=False):
                requested_at = pd.Timestamp.now(tz="UTC")
                status, body, error, elapsed = fetch(query) if query is not None else (
                    None, None, "no request key", 0)
                rows.append((response_id, round_no, location_id, requested_at, status, body, error, elapsed))
            yield pd.DataFrame(rows, columns=["response_id", "round_no", "location_id", "requested_at", "status", "body",
                                              "error", "elapsed_ms"]).astype(
                {"status": "Int32", "elapsed_ms": "Int32"})

    answers = planned.select("response_id", "round_no", "location_id", "query").mapInPandas(call, ANSWER_DDL)
    return answers.select("response_id", "location_id",
                          "round_no", "requested_at", "status", mask_api_key("body").alias("body"),
                          mask_api_key("error").alias("error"), "elapsed_ms")
