"""Request retries with a fake transport, and the distributed fetch through Spark."""

from __future__ import annotations

import pytest

from areaflow.sources.fetch import (
    FLOW_RETRY, TRADE_RETRY, FetchExhausted, FetchTimeout, RetryPolicy, attempt_request, fetch_answers,
)


class Fake:
    """Answers calls from a script of outcomes: a status code, or None for a time-out."""

    def __init__(self, script):
        self.script, self.calls = list(script), 0

    def __call__(self, row, attempt, timeout):
        self.calls += 1
        outcome = self.script.pop(0) if self.script else None
        if outcome is None:
            raise FetchTimeout("fake time-out")
        return outcome, f"<body status='{outcome}'/>"


def run(script, policy):
    waits = []
    fake = Fake(script)
    out = attempt_request({}, fake, policy, sleep=waits.append)
    return fake.calls, [a["http_status"] for a in out], waits


def test_success_first_time():
    assert run([200], FLOW_RETRY) == (1, [200], [])


def test_timeouts_use_all_attempts():
    assert run([None, None, None], FLOW_RETRY) == (3, [None, None, None], [2.0, 2.0])
    assert run([None, None, None], TRADE_RETRY)[0] == 3


def test_retry_after_one_timeout():
    assert run([None, 200], TRADE_RETRY) == (2, [None, 200], [2.0])


def test_unavailable_waits_for_flow_and_stops_sales():
    assert run([503, 200], FLOW_RETRY) == (2, [503, 200], [5.0])
    assert run([503, 200], TRADE_RETRY) == (1, [503], [])


def test_other_errors():
    assert run([404, 200], FLOW_RETRY) == (2, [404, 200], [])
    assert run([404, 200], TRADE_RETRY) == (1, [404], [])


def test_exhaustion_can_raise():
    policy = RetryPolicy(fail_when_exhausted=True)
    with pytest.raises(FetchExhausted):
        attempt_request({}, Fake([None, None, None]), policy, sleep=lambda s: None)


def _scripted_factory():
    def send(row, attempt, timeout):
        # Made-up service: origin 'T' times out once, then answers.
        if row["origin_code"] == "T" and attempt == 1:
            raise FetchTimeout("first attempt")
        return 200, f"<body><items><item><statsYm>{row['from_ym']}</statsYm></item></items></body>"
    return send


def test_fetch_answers_through_spark(spark):
    requests = spark.createDataFrame([("A", "B", "202601", "202603"), ("T", "A", "202601", "202603"),
                                      ("B", "B", "202604", "202606")],
                                     "origin_code string, dest_code string, from_ym string, to_ym string")
    cols = ["origin_code", "dest_code", "from_ym", "to_ym"]
    rows = fetch_answers(requests, _scripted_factory, FLOW_RETRY, cols, concurrency=2,
                         sleep=lambda s: None).collect()
    assert len(rows) == 4
    assert len({r.response_id for r in rows}) == 4
    t_rows = sorted((r.attempt, r.http_status) for r in rows if r.origin_code == "T")
    assert t_rows == [(1, None), (2, 200)]
    assert all(r.body.startswith("<body>") for r in rows if r.http_status == 200)
