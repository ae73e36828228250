"""Fetch one JSON document per key, sending the HTTP requests from the executors."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame

from civiclake.functions.documents import is_filled_object, is_well_formed
from civiclake.functions.quoting import literal, quote
from civiclake.operators.latest import latest_per_key
from civiclake.sources.lake import utc_now
from civiclake.sources.versions import VersionedDataset

# Ordering columns for the responses of a key; the highest values identify the latest one.
RESPONSE_ORDER = ("fetched_at", "response_id")

IS_SUCCESS = "http_status >= 200 AND http_status <= 299"

_OUTCOME_EXPR = f"""CASE
    WHEN http_status IS NULL THEN 'no_answer'
    WHEN NOT ({IS_SUCCESS}) THEN 'http_error'
    WHEN {is_filled_object("payload")} THEN 'ok'
    WHEN {is_well_formed("payload")} THEN 'empty'
    ELSE 'bad_json' END"""


@dataclass(frozen=True)
class RequestOptions:
    """Options shared by all requests in a fetch. ``headers`` add to or override ``Accept``."""

    method: str = "GET"
    headers: Mapping[str, str] = field(default_factory=dict)
    params: Mapping[str, str] | None = None
    form: Mapping[str, str] | None = None
    json_body: Any = None
    timeout_seconds: float = 10


class Transport(Protocol):
    """Interface for executing a DataFrame of requests."""

    def send(self, requests_df: DataFrame, options: RequestOptions) -> DataFrame:
        """Return each (``key``, ``url``) with its ``response_id``, ``fetched_at``, ``http_status``,
        ``payload`` and ``error``. The status is null if no response was received."""


def _open_requests_session() -> Any:
    try:
        import requests
    except ImportError as error:
        raise ImportError(
            "Live fetches need the 'requests' package on the executors"
        ) from error
    return requests.Session()


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests over the network, from ``connections`` tasks with one session each.

    A retried task resends its requests, which matters for methods other than GET.
    """

    connections: int = 8
    open_session: Callable[[], Any] = _open_requests_session

    def send(self, requests_df: DataFrame, options: RequestOptions) -> DataFrame:
        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with self.open_session() as session:
                for batch in batches:
                    responses = [
                        _send_request(session, url, options) for url in batch["url"]
                    ]
                    columns = ["fetched_at", "http_status", "payload", "error"]
                    yield batch.join(pd.DataFrame(responses, batch.index, columns))

        response_schema = (
            "fetched_at timestamp_ntz, http_status int, payload string, error string"
        )
        return (
            requests_df.repartition(self.connections, "key")
            .mapInPandas(
                fetch_partition, f"{requests_df.schema.toDDL()}, {response_schema}"
            )
            .selectExpr("*", "xxhash64(url, fetched_at) AS response_id")
        )


def _send_request(session: Any, url: str, options: RequestOptions) -> tuple:
    """Send a request and return (timestamp, status, body, error), capturing any exception."""
    try:
        response = session.request(
            options.method,
            url,
            headers={"Accept": "application/json", **options.headers},
            params=options.params,
            data=options.form,
            json=options.json_body,
            timeout=options.timeout_seconds,
        )
        body = response.content.decode("utf-8-sig", "replace")
    except Exception as error:
        return utc_now(), None, None, repr(error)
    return utc_now(), response.status_code, body, None


@dataclass(frozen=True)
class ReplayTransport:
    """Replays the latest response recorded in a fetch log for each request's key."""

    log: DataFrame
    log_key: str

    def send(self, requests_df: DataFrame, options: RequestOptions) -> DataFrame:
        responses_df = self.log.withColumnRenamed(self.log_key, "key")
        joined_df = requests_df.join(
            latest_per_key(responses_df, ["key"], RESPONSE_ORDER), "key", "left"
        )
        return joined_df.selectExpr("*", "string(NULL) AS error")


def fetch_json(
    keys_df: DataFrame,
    key: str,
    url_template: str,
    transport: Transport,
    log_path: str,
    options: RequestOptions | None = None,
) -> DataFrame:
    """Request ``url_template`` once per distinct non-null key, substituting the key for ``{}``.

    Every request produces a row whose ``outcome`` is ``no_answer``, ``http_error``, ``bad_json``,
    ``empty`` or ``ok``. The rows are appended to ``log_path`` and read back, so actions on the
    result do not resend requests.
    """
    url_parts = ", ".join(map(literal, url_template.split("{}")))
    requests_df = (
        keys_df.selectExpr(f"{quote(key)} AS key")
        .where("key IS NOT NULL")
        .distinct()
        .selectExpr(
            "key",
            f"concat_ws(replace(url_encode(string(key)), '+', '%20'), {url_parts}) AS url",
        )
    )
    responses_df = transport.send(requests_df, options or RequestOptions()).selectExpr(
        "response_id",
        f"key AS {quote(key)}",
        "url",
        "fetched_at",
        "http_status",
        f"{_OUTCOME_EXPR} AS outcome",
        "payload",
        "error",
    )
    spark = keys_df.sparkSession
    version_path = VersionedDataset(spark, log_path).append(responses_df)
    return spark.read.schema(responses_df.schema).parquet(version_path)
