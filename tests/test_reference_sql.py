"""Every query that has reference SQL returns the rows DuckDB computes from the
same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from tickwise.plans import jobs, reports
from tickwise.plans.reference_sql import reference_sql

TABLES = ("tick_feed", "fx_documents", "trade_messages", "summary_store", "alert_store", "batch_runs")
QUERIES = {name: getattr(reports, name, None) or getattr(jobs, name) for name in reference_sql()}


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return Cents(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


class Cents(float):
    """A stored decimal amount; a computed mean stored to cents may land one
    cent apart when the engines add in a different order."""


def _sort_key(v):
    """Orders mixed values; floats by six significant digits, so rows whose
    sums differ only in the last bits still line up."""
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        return (2, float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return (3, tuple(_sort_key(x) for x in v))
    return (4, str(v))


def _close(a, b):
    if isinstance(a, Cents) or isinstance(b, Cents):
        return abs(float(a) - float(b)) <= 0.0100001
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _rows(rows, columns):
    normed = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(normed, key=lambda t: tuple(_sort_key(x) for x in t))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(reference_sql()[name])
    cols = [d[0] for d in cur.description]
    expected = [dict(zip(cols, r)) for r in cur.fetchall()]
    df = QUERIES[name](spark, folder)
    got = [r.asDict() for r in df.collect()]
    assert sorted(df.columns) == sorted(cols)
    a, b = _rows(got, cols), _rows(expected, cols)
    assert len(a) == len(b)
    assert all(_close(x, y) for x, y in zip(a, b)), next((x, y) for x, y in zip(a, b) if not _close(x, y))
