"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["detections", "detection_pages", "environment", "environment_pages", "api_responses",
          "species_meta", "species_probabilities", "occurrences"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


class Bag(Counter):
    """A multiset of rows whose float values compare with a relative tolerance."""

    def __eq__(self, other):
        if not isinstance(other, Counter):
            return NotImplemented
        return _same(self, other)

    def __ne__(self, other):
        result = self.__eq__(other)
        return result if result is NotImplemented else not result

    __hash__ = None


def _shape(v, floats):
    if isinstance(v, float):
        floats.append(v)
        return "<float>"
    if isinstance(v, tuple):
        return tuple(_shape(x, floats) for x in v)
    return v


def _same(a: Counter, b: Counter) -> bool:
    if sum(a.values()) != sum(b.values()):
        return False
    groups: dict = {}
    for side, bag in ((0, a), (1, b)):
        for row, n in bag.items():
            floats: list = []
            key = _shape(row, floats)
            groups.setdefault(key, ([], []))[side].extend([tuple(floats)] * n)
    for left, right in groups.values():
        if len(left) != len(right):
            return False
        for x, y in zip(sorted(left), sorted(right)):
            if not all(math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9) for p, q in zip(x, y)):
                return False
    return True


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    cols = df.columns
    return Bag(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Bag(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    a, b = Counter(a), Counter(b)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
