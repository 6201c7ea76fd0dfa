"""Line catalogue addresses and the keyed fetch with an injected transport."""

import datetime as dt

from busflow.sources import fetch


def test_request_urls_replace_the_id_as_given(spark):
    cat = spark.createDataFrame([(1, 0, "k1"), (1, 1, "N 2/x"), (1, 2, None)], "response_id long, pos int, line_id string")
    got = {r.pos: (r.arrivals_url, r.stops_url) for r in fetch.request_urls(cat, base="https://example.test").collect()}
    assert got[0] == ("https://example.test/Line/k1/Arrivals", "https://example.test/Line/k1/StopPoints")
    assert got[1] == ("https://example.test/Line/N 2/x/Arrivals", "https://example.test/Line/N 2/x/StopPoints")
    assert got[2] == (None, None)


def _fake_transport(url, timeout):
    # Made-up upstream for the test: one line answers, one is rate limited, one fails.
    if url.endswith("/ok"):
        return 200, "[]"
    if url.endswith("/busy"):
        return 429, '{"message":"busy"}'
    raise TimeoutError("no answer")


def test_fetch_turns_failures_into_rows(spark):
    req = spark.createDataFrame([("a", "u/ok"), ("b", "u/busy"), ("c", "u/down"), ("d", None)], "key string, url string")
    rows = {r.key: r for r in fetch.fetch_by_key(req, "key", "url", transport=_fake_transport, partitions=3).collect()}
    assert (rows["a"].status_code, rows["a"].body, rows["a"].error) == (200, "[]", None)
    assert rows["b"].status_code == 429
    assert rows["c"].status_code is None and rows["c"].error.startswith("TimeoutError")
    assert rows["d"].error == "no address"
    assert all(isinstance(r.fetched_at, dt.datetime) for r in rows.values())
