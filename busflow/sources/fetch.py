"""Request addresses of the polled lines, and the keyed fetch of their responses.

The fetch runs on the executors: the request rows are spread over tasks and
each task sends its requests with a small thread pool, so a thousand lines are
fetched by many tasks at once instead of one after another.  A failing request
becomes a row with its error instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busflow.session import ship_package

# Path templates of a line's arrivals and stop-list requests.
ARRIVALS_TEMPLATE = "/Line/{line_id}/Arrivals"
STOPS_TEMPLATE = "/Line/{line_id}/StopPoints"
# Request timeout in seconds.
TIMEOUT_SECONDS = 10.0


def request_urls(
    catalog: DataFrame,
    base: str = "",
    arrivals_template: str = ARRIVALS_TEMPLATE,
    stops_template: str = STOPS_TEMPLATE,
) -> DataFrame:
    """Add each line's arrivals and stop-list address: ``base`` followed by the
    template with ``{line_id}`` replaced by the id as given (NULL id, NULL address)."""

    def url(template: str):
        return F.concat(F.lit(base), F.replace(F.lit(template), F.lit("{line_id}"), F.col("line_id")))

    return catalog.select("*", url(arrivals_template).alias("arrivals_url"), url(stops_template).alias("stops_url"))


FETCH_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
])


def urllib_transport(url: str, timeout: float) -> tuple[int | None, str]:
    """GET ``url`` (http, https or file) and return (status code, body text)."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            code = getattr(resp, "status", None)
            return (code if code is not None else 200), resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


def fetch_by_key(
    requests: DataFrame,
    key: str,
    url: str,
    transport: Callable[[str, float], tuple[int | None, str]] = urllib_transport,
    timeout: float = TIMEOUT_SECONDS,
    parallelism: int = 8,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch ``url`` of every request row and return ``(key, url, status_code, body, error, fetched_at)``.

    ``transport`` is called on the executors; it returns (status, body) or
    raises, and a raised error becomes a row with ``error`` set.  Rows with a
    NULL address give a row with an error and no request.
    """
    ship_package(requests.sparkSession)
    req = requests.select(F.col(key).cast("string").alias("key"), F.col(url).alias("url"))
    if partitions:
        req = req.repartition(partitions)

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        def one(u):
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            if u is None:
                return None, None, "no address", now
            try:
                code, body = transport(u, timeout)
                return code, body, None, now
            except Exception as e:  # a failing request is reported as a row
                return None, None, f"{type(e).__name__}: {e}", now

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for pdf in batches:
                results = list(pool.map(one, pdf["url"].tolist()))
                yield pd.DataFrame({
                    "key": pdf["key"], "url": pdf["url"],
                    "status_code": pd.array([r[0] for r in results], dtype="Int32"),
                    "body": [r[1] for r in results], "error": [r[2] for r in results],
                    "fetched_at": pd.to_datetime([r[3] for r in results]),
                })

    return req.mapInPandas(run, FETCH_SCHEMA)


def request_urls_sql(catalog_sql: str, base: str = "") -> str:
    """Reference SQL of :func:`request_urls` over the rows of ``catalog_sql``."""
    def url(template: str) -> str:
        return f"'{base}' || replace('{template}', '{{line_id}}', line_id)"

    return (f"SELECT response_id, pos, line_id, {url(ARRIVALS_TEMPLATE)} AS arrivals_url, "
            f"{url(STOPS_TEMPLATE)} AS stops_url FROM ({catalog_sql})")
