"""Quote services that fetch responses over HTTP or replay them from a log.

A service is any function that takes requests (``pair``, ``request_path``) and returns the same rows with
``response_id``, ``requested_at``, ``status`` and ``body`` added.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmill.operators.latest import keep_last
from fxmill.workspace import materialize

QuoteService = Callable[[DataFrame], DataFrame]
ServiceResponse = tuple[int | None, str | None]
RESPONSE_ORDER = ("requested_at", "response_id")


def make_replay_service(responses: DataFrame) -> QuoteService:
    """Create a service that returns each pair's latest logged response of any status, or nulls if there is none."""
    latest = keep_last(
        responses, ["pair"], RESPONSE_ORDER, [*RESPONSE_ORDER, "status", "body"]
    )
    return lambda requests: requests.join(latest, "pair", "left")


def http_get(url: str, timeout_seconds: float = 30) -> ServiceResponse:
    """Send a GET request and return the status and body; both are None if no response is received."""
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")
    except (OSError, HTTPException):
        return None, None


def http_service(
    base_url: str,
    tasks: int = 4,
    connections_per_task: int = 4,
    get: Callable[[str], ServiceResponse] = http_get,
) -> QuoteService:
    """Create a service that sends up to ``tasks * connections_per_task`` concurrent requests from the executors."""

    def fetch(path: str) -> tuple[datetime, int | None, str | None]:
        return datetime.now(UTC).replace(tzinfo=None), *get(
            base_url.rstrip("/") + quote(path)
        )

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                request_times, statuses, bodies = zip(
                    *pool.map(fetch, batch["request_path"].to_pylist())
                )
                batch = batch.append_column(
                    "requested_at", pa.array(request_times, pa.timestamp("us"))
                )
                batch = batch.append_column("status", pa.array(statuses, pa.int32()))
                yield batch.append_column("body", pa.array(bodies, pa.string()))

    def fetch_responses(requests: DataFrame) -> DataFrame:
        schema = f"{requests.schema.toDDL()}, requested_at TIMESTAMP_NTZ, status INT, body STRING"
        responses = requests.repartition(tasks, "pair").mapInArrow(
            fetch_batches, schema
        )
        # Materialize eagerly so that later actions do not resend the requests.
        return materialize(
            responses.withColumn("response_id", F.xxhash64("pair", "requested_at"))
        )

    return fetch_responses
