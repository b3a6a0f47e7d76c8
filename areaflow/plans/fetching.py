"""Fetch jobs: plan the requests, send them in parallel, land every attempt.

The landed folder is the input of the load jobs (``plans.ingest``); nothing is
parsed before it is written.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areaflow.operators.loads import read_folders
from areaflow.operators.reuse import computed_once
from areaflow.plans.requests import TRADE_PAGE_SIZE, flow_request_grid, trade_request_grid
from areaflow.sources.fetch import (
    ATTEMPT_FIELDS, FLOW_RETRY, TRADE_RETRY, RetryPolicy, Transport, fetch_answers, http_transport,
)
from areaflow.sources.xml_answers import parse_trade_answers

#: Requests that are sent before their answers are written.
PORTION = 5000
FLOW_ANSWER_COLUMNS = ["origin_code", "dest_code", "from_ym", "to_ym"]
TRADE_ANSWER_COLUMNS = ["lawd_cd", "deal_ymd", "page_no", "num_of_rows"]


def flow_query_params(row: dict) -> dict:
    """Query parameters of one flow request (origin, destination, window, page)."""
    return {"mvinAdmmCd": row["origin_code"], "mvtAdmmCd": row["dest_code"], "srchFrYm": row["from_ym"],
            "srchToYm": row["to_ym"], "lv": row["lv"], "type": row["type"],
            "numOfRows": row["num_of_rows"], "pageNo": row["page_no"]}


def trade_query_params(row: dict) -> dict:
    """Query parameters of one sale request (district code, month, page)."""
    return {"LAWD_CD": row["lawd_cd"], "DEAL_YMD": row["deal_ymd"], "numOfRows": row["num_of_rows"],
            "pageNo": row["page_no"]}


def flow_http(base_url: str, key_env: str) -> Callable[[], Transport]:
    return lambda: http_transport(base_url, flow_query_params, key_env)


def trade_http(base_url: str, key_env: str) -> Callable[[], Transport]:
    return lambda: http_transport(base_url, trade_query_params, key_env)


def _attempts(requests: DataFrame, columns: list[str]) -> T.StructType:
    """Columns of landed attempts: id, request, and what came of it."""
    number, *rest = ATTEMPT_FIELDS
    return T.StructType([number, *(requests.schema[c] for c in columns), *rest])


def open_requests(requests: DataFrame, columns: list[str], landing: str) -> DataFrame:
    """The ``requests`` of which no attempt has landed."""
    landed = read_folders(requests.sparkSession, _attempts(requests, columns), [landing])
    return requests.join(landed.select(*columns).distinct(), columns, "left_anti")


def send_requests(requests: DataFrame, columns: list[str], transport_factory: Callable[[], Transport], policy: RetryPolicy,
                  landing: str, concurrency: int = 8, sleep: Callable[[float], None] = time.sleep,
                  extra: DataFrame | None = None, portion: int = PORTION) -> DataFrame:
    """Sends the requests that ``landing`` holds no attempt of, in portions, and returns all landed attempts.

    Each portion is written before the next one is sent, with all attempts of a request in one
    file. So the landed attempts are the ledger of what is done: a run that was stopped keeps its
    finished portions and, started again, sends only what is open. A request that is planned
    twice, such as for two names of one district, is sent once. ``extra`` may carry more
    columns per request for a transport that needs them.
    """
    spark, schema = requests.sparkSession, _attempts(requests, columns)
    rest = computed_once(open_requests(requests, columns, landing).dropDuplicates(columns))
    portions = -(-rest.count() // portion)
    for number in range(portions):
        some = rest.where(F.pmod(F.xxhash64(*columns), F.lit(portions)) == number)
        if extra is not None:
            some = some.join(extra, columns, "left")
        answers = fetch_answers(some, transport_factory, policy, columns, concurrency, sleep=sleep)
        answers.select(*schema.fieldNames()).write.mode("append").parquet(landing)
    return read_folders(spark, schema, [landing])


def unanswered_requests(requests: DataFrame, columns: list[str], attempts: DataFrame) -> DataFrame:
    """The ``requests`` without an attempt that brought HTTP status 200."""
    return requests.select(*columns).join(attempts.where("http_status = 200").select(*columns), columns, "left_anti")


def flow_request_fetch(spark: SparkSession, districts: DataFrame, transport_factory: Callable[[], Transport],
                       landing: str, concurrency: int = 8, sleep: Callable[[float], None] = time.sleep,
                       extra: DataFrame | None = None, portion: int = PORTION) -> DataFrame:
    """Plan the flow requests from the district dimension, fetch them, land the answers."""
    return send_requests(flow_request_grid(spark, districts), FLOW_ANSWER_COLUMNS, transport_factory, FLOW_RETRY, landing,
                         concurrency, sleep, extra, portion)


@dataclass
class TradeFetch:
    """Attempts of a fetch of sales: those of the planned requests, and those made again for long district-months."""

    first: DataFrame
    again: DataFrame

    def final(self) -> DataFrame:
        """The attempts that count: a request made again takes the first one's place, even if it failed."""
        return self.first.join(self.again.select("lawd_cd", "deal_ymd"), ["lawd_cd", "deal_ymd"], "left_anti").unionByName(self.again)


def long_pages(attempts: DataFrame, page_size: int = TRADE_PAGE_SIZE) -> DataFrame:
    """One request per district-month whose answer declares more sales than a page holds, for all of them at once."""
    declared = parse_trade_answers(attempts.where("http_status = 200")).where(F.col("declared") > page_size)
    return declared.groupBy("lawd_cd", "deal_ymd", "page_no").agg(F.max("declared").alias("num_of_rows"))


def fetch_trades(spark: SparkSession, districts: DataFrame, transport_factory: Callable[[], Transport], run_dir: str,
                 concurrency: int = 8, sleep: Callable[[float], None] = time.sleep, extra: DataFrame | None = None,
                 portion: int = PORTION) -> TradeFetch:
    """Fetch every district-month, then those with more than a page of sales once more in full.

    ``run_dir`` belongs to one run: what is requested again follows from its own answers alone.
    """
    def send(requests: DataFrame, name: str) -> DataFrame:
        return send_requests(requests, TRADE_ANSWER_COLUMNS, transport_factory, TRADE_RETRY, f"{run_dir}/{name}", concurrency,
                             sleep, extra, portion)

    first = send(trade_request_grid(spark, districts), "first")
    return TradeFetch(first, send(long_pages(first), "again"))


def trade_request_fetch(spark: SparkSession, districts: DataFrame, transport_factory: Callable[[], Transport],
                        run_dir: str, concurrency: int = 8, sleep: Callable[[float], None] = time.sleep,
                        extra: DataFrame | None = None) -> DataFrame:
    """All attempts of ``fetch_trades``."""
    fetched = fetch_trades(spark, districts, transport_factory, run_dir, concurrency, sleep, extra)
    return fetched.first.unionByName(fetched.again)
