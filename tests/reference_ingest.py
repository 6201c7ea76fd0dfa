"""Plain-Python versions of the ingest rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json
import math

from busflow import schemas

TOP = [n for n in schemas.ARRIVAL_NAMES if not n.startswith("timing_")]


def _load(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def _text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    return json.dumps(x, separators=(",", ":"))


def _int(x):
    if x is None or isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x if -(2**63) <= x < 2**63 else None
    if isinstance(x, float):
        return int(math.trunc(x)) if math.isfinite(x) else None
    if isinstance(x, str):
        try:
            return int(x.strip())
        except ValueError:
            return None
    return None


def ingest_arrivals(responses):
    out = []
    for r in responses:
        if r["feed"] != "arrivals":
            continue
        arr = _load(r["body"])
        if not isinstance(arr, list):
            continue
        for pos, el in enumerate(arr):
            if not isinstance(el, dict):
                continue
            timing = el.get("timing") if isinstance(el.get("timing"), dict) else {}
            row = [r["response_id"], pos]
            for n in schemas.ARRIVAL_NAMES:
                raw = timing.get(n[len("timing_"):]) if n.startswith("timing_") else el.get(n)
                if n == "id":
                    row.append(_text(raw))
                elif n in schemas.ARRIVAL_INTEGERS:
                    v = _int(raw)
                    row.append(0 if v is None else v)
                else:
                    v = _text(raw)
                    row.append("" if v is None else v)
            out.append(tuple(row))
    return out


def ingest_line_status(responses):
    out = []
    for r in responses:
        if r["feed"] != "line_status":
            continue
        v = _load(r["body"])
        lines = v if isinstance(v, list) else [v] if isinstance(v, dict) else []
        for lp, line in enumerate(lines):
            if not isinstance(line, dict):
                continue
            sts = line.get("lineStatuses")
            if not isinstance(sts, list):
                continue
            for sp, st in enumerate(sts):
                if not isinstance(st, dict):
                    continue
                reason = _text(st.get("reason"))
                out.append((
                    r["response_id"], lp, sp, _text(line.get("id")), _text(line.get("name")),
                    _text(line.get("modeName")), _int(st.get("statusSeverity")),
                    _text(st.get("statusSeverityDescription")),
                    "No disruptions" if reason is None else reason, _text(line.get("created")),
                ))
    return out


def _double(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        try:
            return float(x)
        except ValueError:
            return None
    return None


def ingest_stop_points(responses):
    best = {}
    for r in responses:
        if r["feed"] != "stop_points" or r["status_code"] != 200:
            continue
        arr = _load(r["body"])
        if not isinstance(arr, list):
            continue
        for pos, el in enumerate(arr):
            if not isinstance(el, dict):
                continue
            key = (r["poll_id"], _text(el.get("naptanId")))
            rank = (r["fetched_at"], r["response_id"], pos)
            row = (r["poll_id"], _text(el.get("naptanId")), _text(el.get("commonName")),
                   _double(el.get("lat")), _double(el.get("lon")), _text(el.get("placeType")))
            if key not in best or rank < best[key][0]:
                best[key] = (rank, row)
    return [row for _, row in best.values()]


def line_catalog(responses, n=100):
    out = []
    for r in responses:
        if r["feed"] != "line_catalog":
            continue
        arr = _load(r["body"])
        if not isinstance(arr, list):
            continue
        for pos, el in enumerate(arr[:n]):
            out.append((r["response_id"], pos, _text(el.get("id")) if isinstance(el, dict) else None))
    return out
