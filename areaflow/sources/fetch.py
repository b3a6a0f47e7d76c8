"""Distributed fetch of service answers, one output row per HTTP attempt.

The request plan is a DataFrame; it is spread over ``concurrency`` partitions and
each task sends its requests with ``mapInPandas``, so the partition count caps the
load on the service. Every attempt is returned as a row (status, body, time) to be
landed before any parsing, so a lazy re-evaluation never calls the service again and
failed requests stay visible.

The service key is read inside the task from an environment variable and is never
put into a column or an error message.
"""

from __future__ import annotations

import hashlib
import os
import socket
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class FetchTimeout(Exception):
    """No answer arrived within the timeout."""


class FetchExhausted(RuntimeError):
    """Every attempt of a request failed."""


@dataclass(frozen=True)
class RetryPolicy:
    """How many times to try, how long to wait, and which failures are retried."""

    attempts: int = 3
    timeout_s: float = 30.0
    wait_after_timeout_s: float = 2.0
    # Wait before retrying an HTTP 503; None gives up at once.
    wait_after_unavailable_s: float | None = 5.0
    # Whether other non-200 statuses are retried (without waiting).
    retry_other_errors: bool = True
    # Raise when all attempts failed, instead of only returning them.
    fail_when_exhausted: bool = False


# The flow service: 3 attempts of 30 s; wait 2 s after a time-out and 5 s after a 503;
# other errors are retried at once.
FLOW_RETRY = RetryPolicy()
# The sale service: 3 attempts of 30 s; wait 2 s after a time-out; any HTTP error ends it.
TRADE_RETRY = RetryPolicy(wait_after_unavailable_s=None, retry_other_errors=False)

# (request row, attempt number, timeout in seconds) -> (HTTP status, body text). A transport that plays
# back stored answers may add the response_id and the fetch time under which they are known.
Transport = Callable[[dict, int, float], tuple]

ATTEMPT_FIELDS = [
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("body", T.StringType()),
]


def http_transport(base_url: str, params: Callable[[dict], dict], key_env: str) -> Transport:
    """A transport that GETs ``base_url`` with the row's query parameters.

    ``key_env`` names the environment variable holding the service key on executors.
    """

    def send(row: dict, attempt: int, timeout: float) -> tuple[int, str]:
        query = dict(params(row))
        key = os.environ.get(key_env)
        if key:
            query = {"serviceKey": key, **query}
        url = f"{base_url}?{urllib.parse.urlencode(query)}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (TimeoutError, socket.timeout) as err:
            raise FetchTimeout(str(base_url)) from err
        except urllib.error.URLError as err:
            if isinstance(err.reason, (TimeoutError, socket.timeout)):
                raise FetchTimeout(str(base_url)) from err
            raise

    return send


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def attempt_request(row: dict, transport: Transport, policy: RetryPolicy,
                    sleep: Callable[[float], None] = time.sleep,
                    clock: Callable[[], datetime] = _now) -> list[dict]:
    """All attempts of one request under ``policy``, each as a dict of attempt fields."""
    out: list[dict] = []
    for attempt in range(1, policy.attempts + 1):
        last = attempt == policy.attempts
        try:
            status, body, *known = transport(row, attempt, policy.timeout_s)
        except FetchTimeout:
            out.append({"fetched_at": clock(), "http_status": None, "attempt": attempt, "body": None})
            if not last:
                sleep(policy.wait_after_timeout_s)
            continue
        out.append({"fetched_at": clock(), "http_status": int(status), "attempt": attempt, "body": body}
                   | dict(zip(("response_id", "fetched_at"), known)))
        if status == 200:
            return out
        if status == 503 and policy.wait_after_unavailable_s is not None:
            if not last:
                sleep(policy.wait_after_unavailable_s)
            continue
        if status != 503 and policy.retry_other_errors:
            continue
        break
    if policy.fail_when_exhausted:
        raise FetchExhausted(f"request failed after {len(out)} attempts")
    return out


def _ship_by_value(transport_factory: Callable) -> None:
    """Pickle this module and the transport's module by value, so Python workers need
    no installed copy of the package."""
    for name in {__name__, getattr(transport_factory, "__module__", None)}:
        mod = sys.modules.get(name) if name else None
        if mod is not None and name.split(".")[0] not in {"pyspark", "builtins", "__main__"}:
            cloudpickle.register_pickle_by_value(mod)


def fetch_answers(requests: DataFrame, transport_factory: Callable[[], Transport], policy: RetryPolicy,
                  request_columns: list[str], concurrency: int | None = None, run_id: str | None = None,
                  sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send every request row and return one row per attempt.

    Output: ``request_columns`` plus response_id, fetched_at, http_status (NULL on a
    time-out), attempt and body. ``response_id`` is a hash of ``run_id`` (by default a new
    one for each call), the task's partition and a counter. Runs therefore never share an
    id, and a task that is tried again gives the same ids.
    """
    _ship_by_value(transport_factory)
    run_id = run_id or uuid.uuid4().hex
    in_fields = {f.name: f for f in requests.schema.fields}
    schema = T.StructType([in_fields[c] for c in request_columns] + ATTEMPT_FIELDS)
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        counter = 0
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                for a in attempt_request(rec, transport, policy, sleep):
                    digest = hashlib.blake2b(f"{run_id}/{part}/{counter}".encode(), digest_size=8).digest()
                    rid = int.from_bytes(digest, "big") >> 1
                    counter += 1
                    rows.append({**{c: rec[c] for c in request_columns}, "response_id": rid, **a})
            out = pd.DataFrame(rows, columns=names)
            out["http_status"] = out["http_status"].astype("Int32")
            out["attempt"] = out["attempt"].astype("Int32")
            yield out

    spread = requests.repartition(concurrency) if concurrency else requests
    return spread.mapInPandas(run, schema)
