"""The live producer: poll the upstream service again and again and publish each message once.

A poll asks for the arrivals of every line and the line statuses, and once a capture also for
the lines' stop lists.  Requests that fail are sent again after a pause, while the messages of
the others are published at once.  Stop lists wait for the last of their capture, since a
stop that several lines list is published once.

Every answer is stored before anything is published from it, and topics take a batch only
once.  So a producer that stops anywhere goes on where it was: nothing is lost, repeated or
numbered anew, and no answered request is sent again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.plans import producer
from busflow.sources import fetch
from busflow.sources.files import Folders
from busflow.sources.topics import Topics

POLL_SECONDS = 200
RETRY_SECONDS = 30
STATUS_PATH = "/Line/Mode/bus/Status"

REQUEST_COLUMNS = ["response_id", "feed", "line_id", "poll_id", "url"]
ANSWER_DDL = ("response_id bigint, feed string, line_id string, poll_id bigint, url string, status_code int, "
              "fetched_at timestamp, body string, error string")


def poll_requests(lines: DataFrame, poll_id: int, base: str, with_stops: bool, status_path: str = STATUS_PATH) -> DataFrame:
    """The requests of one poll, for every ``line_id`` of ``lines`` (see :data:`REQUEST_COLUMNS`)."""
    urls = fetch.request_urls(lines.select("line_id").distinct(), base)
    of_line = lambda feed, url: F.struct(F.lit(feed).alias("feed"), F.col("line_id").alias("line_id"), F.col(url).alias("url"))
    kinds = [of_line("arrivals", "arrivals_url")] + [of_line("stop_points", "stops_url")] * with_stops
    status = lines.sparkSession.createDataFrame([("line_status", None, base + status_path)], "feed string, line_id string, url string")
    requests = urls.select(F.inline(F.array(*kinds))).unionByName(status)
    return requests.select(F.xxhash64(F.lit(poll_id), "feed", "line_id").alias("response_id"), "feed", "line_id",
                           F.lit(poll_id).cast("bigint").alias("poll_id"), "url")


def send_requests(requests: DataFrame) -> DataFrame:
    """Send the requests from the executors; an answer, or the error, for each."""
    answers = fetch.fetch_by_key(requests, "response_id", "url").drop("url")
    return requests.join(answers, requests["response_id"].cast("string") == answers["key"]).drop("key")


class LiveProducer:
    def __init__(self, spark: SparkSession, root: str, topics: Topics, send: Callable[[DataFrame], DataFrame] = send_requests,
                 poll_seconds: float = POLL_SECONDS, retry_seconds: float = RETRY_SECONDS, sleep: Callable[[float], None] = time.sleep):
        """Answers are stored below ``root``.  ``send`` turns requests into answers, with ``error`` set where one failed."""
        self.spark, self.root, self.topics, self.send = spark, root.rstrip("/"), topics, send
        self.poll_seconds, self.retry_seconds, self.sleep = poll_seconds, retry_seconds, sleep
        self.attempts = max(1, int(poll_seconds // retry_seconds))
        self.folders = Folders(spark)

    def _answers(self, poll: int, attempt: int, requests: DataFrame) -> DataFrame:
        """The stored answers of an attempt; the requests are sent only if there are none yet."""
        path = f"{self.root}/answers/poll={poll}/attempt={attempt}"
        if not self.folders.exists(path):
            aside = f"{self.root}/_aside/{uuid.uuid4().hex}"
            columns = [c.split()[0] for c in ANSWER_DDL.split(", ")]
            self.send(requests).select(*columns).write.parquet(aside)
            self.folders.make(path.rpartition("/")[0])
            self.folders.move(aside, path)
        return self.spark.read.schema(ANSWER_DDL).parquet(path)

    def poll(self, number: int, requests: DataFrame) -> None:
        """Make poll ``number``: send its requests, repeat those that fail, and publish what is answered."""
        so_far = None
        for attempt in range(self.attempts):
            answers = self._answers(number, attempt, requests)
            so_far = answers if so_far is None else so_far.unionAll(answers)
            failed = answers.where(F.col("error").isNotNull())
            last = attempt + 1 == self.attempts or failed.isEmpty()
            good = answers.where(F.col("error").isNull())
            messages = producer.arrival_feed(good).unionByName(producer.status_feed(good))
            if last:
                messages = messages.unionByName(producer.stop_feed(so_far.where(F.col("error").isNull())))
            new = self.topics.publish(messages, number * self.attempts + attempt, producer.PLACE)
            if last:
                return
            if new:
                self.sleep(self.retry_seconds)
            requests = failed.select(*REQUEST_COLUMNS)

    def run(self, requests: Callable[[int], DataFrame | None]) -> None:
        """Poll until ``requests`` returns None for the next poll's number.

        Polls are numbered from 0.  After a stop the last poll is gone through again, which
        adds only what was missing.
        """
        published = self.topics.batches()
        number = published[-1] // self.attempts if published else 0
        while (wanted := requests(number)) is not None:
            began = time.monotonic()
            self.poll(number, wanted)
            number += 1
            self.sleep(max(0.0, self.poll_seconds - (time.monotonic() - began)))
