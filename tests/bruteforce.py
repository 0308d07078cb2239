"""Plain-Python statements of the landed-response rules, for checking the Spark jobs.

They read the same Parquet files with pyarrow and follow the rules row by
row, with no Spark involved.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq

SPECIES = ["commonName", "scientificName", "ebirdUrl", "imageUrl", "thumbnailUrl", "color",
           "wikipediaSummary"]
MEASURES = ["temperature", "humidity", "barometricPressure", "soundPressureLevel", "aqi", "eco2",
            "voc"]


def rows(base: str, table: str) -> list[dict]:
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def naive_utc(v):
    if v is None:
        return None
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def parse_ts(text):
    if text is None:
        return None
    t = text.replace("Z", "+00:00")
    return naive_utc(dt.datetime.fromisoformat(t))


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return str(v)
    return v


def as_float(v):
    return None if v is None else float(v)


def classify(body):
    """(status, message, parsed object or None)."""
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return "malformed", None, None
    if not isinstance(obj, dict):
        return "malformed", None, None
    if obj.get("errors") is not None:
        errs = obj["errors"]
        msg = None
        if isinstance(errs, list) and errs and isinstance(errs[0], dict) \
                and isinstance(errs[0].get("message"), str):
            msg = errs[0]["message"]
        return "error", msg, obj
    if obj.get("data") is None:
        return "malformed", None, obj
    return "ok", None, obj


def dig(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def accepted(base: str, table: str, request: str | None = None):
    for r in rows(base, table):
        if request is not None and r["request"] != request:
            continue
        status, _, obj = classify(r["body"])
        if status == "ok":
            yield r, obj


def detection_nodes(base: str):
    out = []
    for r, obj in accepted(base, "detection_pages"):
        nodes = dig(obj, "data", "station", "detections", "nodes") or []
        for pos, n in enumerate(nodes):
            sp = n.get("species") or {}
            out.append(dict(
                fetchedAt=naive_utc(r["fetchedAt"]), position=pos, id=as_text(n.get("id")),
                stationId=r["stationId"], timestamp=parse_ts(n.get("timestamp")),
                speciesId=as_text(n.get("speciesId")), **{f: sp.get(f) for f in SPECIES},
                confidence=as_float(n.get("confidence")), probability=as_float(n.get("probability")),
                score=as_float(n.get("score")), certainty=n.get("certainty")))
    return out


def environment_nodes(base: str):
    out = []
    for r, obj in accepted(base, "environment_pages"):
        nodes = dig(obj, "data", "station", "sensors", "environmentHistory", "nodes") or []
        for pos, n in enumerate(nodes):
            out.append(dict(fetchedAt=naive_utc(r["fetchedAt"]), position=pos,
                            stationId=r["stationId"], timestamp=parse_ts(n.get("timestamp")),
                            **{m: as_float(n.get(m)) for m in MEASURES}))
    return out


def latest_overviews(base: str):
    best = {}
    for r, obj in accepted(base, "api_responses", "StationOverview"):
        key = (r["fetchedAt"], r["body"])
        if r["stationId"] not in best or key > best[r["stationId"]][0]:
            best[r["stationId"]] = (key, obj)
    return {s: obj for s, (_, obj) in best.items()}


def nulls_low(values):
    return tuple((v is not None, v) for v in values)
