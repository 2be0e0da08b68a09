"""Comparison of a Spark result with a DuckDB result of the same query.

Used by the test suite to check the jobs against their reference SQL: both
sides are brought to plain Python rows (timestamps as epoch microseconds,
doubles compared with a relative tolerance, NaN equal to NaN) and compared
as multisets.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

TABLES = ("metric_readings", "flag_readings", "series_catalog", "detector_profiles",
          "raw_values", "shift_plans", "line_times", "incidents")


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        delta = v - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(v, date):
        return ("date", v.toordinal())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float) or (hasattr(v, "as_tuple") and not isinstance(v, int)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        if math.isinf(f):
            return ("inf", f > 0)
        if f == 0:
            return ("num", 0.0)
        scale = 10 ** (digits - 1 - math.floor(math.log10(abs(f))))
        return ("num", round(f * scale) / scale)
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2 ** 53 else ("int", v)
    return ("v", v)


def row_key(row, digits: int = 9):
    return tuple(_norm(v, digits) for v in row)


def _close(x, y, rel: float) -> bool:
    if x[0] != y[0]:
        return False
    if x[0] != "num":
        return x == y
    return abs(x[1] - y[1]) <= rel * max(abs(x[1]), abs(y[1]), 1e-300)


def _coarse(key) -> tuple:
    """The non-numeric fields of a normalised row, used to pair near-equal rows."""
    return tuple(v for v in key if v[0] != "num")


def diff(spark_rows, duck_rows, digits: int = 9):
    """Rows only in the Spark result and rows only in the DuckDB result.

    Rows are first matched exactly after rounding numbers to ``digits``
    significant digits. Rounding can still split two values that differ only by
    summation order (a value close to a rounding tie), so the leftover rows are
    then paired when their other fields agree and every number is within a
    relative ``10 ** -(digits - 1)`` of its partner.
    """
    a = Counter(row_key(r, digits) for r in spark_rows)
    b = Counter(row_key(r, digits) for r in duck_rows)
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    rel = 10.0 ** -(digits - 1)
    buckets: dict[tuple, list] = {}
    for key in only_b:
        buckets.setdefault(_coarse(key), []).append(key)
    unmatched_a = []
    for key in only_a:
        partners = buckets.get(_coarse(key), [])
        for i, other in enumerate(partners):
            if len(other) == len(key) and all(_close(x, y, rel) for x, y in zip(key, other)):
                partners.pop(i)
                break
        else:
            unmatched_a.append(key)
    return unmatched_a, [k for ks in buckets.values() for k in ks]
