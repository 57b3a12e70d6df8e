"""Whole-table checks against a plain-Python reading of the same rows.

The expected values come from Python's json module, independent of the
column expressions under test."""

from __future__ import annotations

import bisect
import inspect
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from tickwise.plans import reports as R

_DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _load(text):
    try:
        return json.loads(text, parse_float=lambda s: ("num", s), parse_int=lambda s: ("int", s),
                          parse_constant=lambda s: ("num", s))
    except (TypeError, ValueError):
        return None


def _number(v):
    if isinstance(v, tuple):
        x = float(v[1])
    elif isinstance(v, str) and _DECIMAL.match(v):
        x = float(v)
    else:
        return None
    return x if math.isfinite(x) else None


def _text(v):
    return v if isinstance(v, str) else (v[1] if isinstance(v, tuple) else None)


def _bigint(v, kind="int"):
    if isinstance(v, tuple) and v[0] == kind and -2 ** 63 <= int(v[1]) < 2 ** 63:
        return int(v[1])
    return None


def _frames(folder):
    t = pq.read_table(f"{folder}/tick_feed.parquet", columns=["landing_offset", "payload"]).to_pylist()
    return {r["landing_offset"]: r["payload"] for r in t}


def _expected_ticks(folder):
    fields, reasons = {}, {}
    for off, payload in _frames(folder).items():
        o = _load(payload)
        if not isinstance(o, dict):
            fields[off], reasons[off] = (None, None, None, None), "not_object"
            continue
        s, p, q, e = (o.get(k) for k in ("s", "p", "q", "E"))
        fields[off] = (s if isinstance(s, str) else None, _text(p), _text(q), _bigint(e))
        if any(v is None for v in (s, p, q, e)):
            reasons[off] = "missing_field"
        elif not isinstance(s, str):
            reasons[off] = "bad_symbol"
        elif _number(p) is None or _number(q) is None:
            reasons[off] = "bad_number"
        elif _bigint(e) is None:
            reasons[off] = "bad_time"
    return fields, reasons


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_tick_ingest_and_rejects(spark, folder):
    fields, reasons = _expected_ticks(folder)
    got = {r.landing_offset: (r.s, r.p, r.q, r.E) for r in R.tick_ingest(spark, folder).collect()}
    assert got == fields
    counts = {}
    for reason in reasons.values():
        counts[reason] = counts.get(reason, 0) + 1
    assert {r.reason: r.frames for r in R.tick_reject_report(spark, folder).collect()} == counts


def _accepted_rates(folder):
    docs = pq.read_table(f"{folder}/fx_documents.parquet").to_pylist()
    by_id = {d["fetch_id"]: d for d in docs}
    good = []
    for fid, d in by_id.items():
        st, body = d["status_code"], d["body"]
        o = _load(body) if st is not None and 200 <= st <= 299 else None
        rate = None
        if isinstance(o, dict) and isinstance(o.get("rates"), dict):
            rate = _number(o["rates"].get("INR"))
            rate = rate if rate is not None and rate > 0 else None
        if rate is not None:
            good.append((d["requested_at"], fid, rate))
    good.sort()
    accepted, held = [], None
    for at, fid, rate in good:
        if held is None or (at - held).total_seconds() > 3600:
            accepted.append((at, fid, rate))
            held = at
    return accepted


def test_rate_timeline_and_asof_prices(spark, folder):
    accepted = _accepted_rates(folder)
    got = sorted((r.fetch_id, r.rate) for r in R.fx_rate_timeline(spark, folder).collect())
    assert got == sorted((fid, rate) for _, fid, rate in accepted)
    starts = [at.timestamp() * 1000 for at, _, _ in accepted]
    _, reasons = _expected_ticks(folder)
    frames = _frames(folder)
    expected = {}
    for off, payload in frames.items():
        if off in reasons:
            continue
        i = bisect.bisect_right(starts, int(_load(payload)["E"][1])) - 1
        expected[off] = (accepted[i][2], accepted[i][1]) if i >= 0 else (87.0, None)
    got = {r.landing_offset: (r.fx_rate, r.rate_fetch_id) for r in R.fx_asof_join(spark, folder).collect()}
    assert got == expected


def test_decoded_messages(spark, folder):
    rows = pq.read_table(f"{folder}/trade_messages.parquet", columns=["msg_offset", "topic", "value"]).to_pylist()
    expected = {}
    for r in rows:
        if r["topic"] != "raw_crypto_trades":
            continue
        try:
            o = _load(r["value"].decode("utf-8")) if r["value"] is not None else None
        except UnicodeDecodeError:
            o = None
        if not isinstance(o, dict):
            expected[r["msg_offset"]] = (None,) * 5
            continue
        sym = o.get("symbol")
        nums = [float(o[k][1]) if isinstance(o.get(k), tuple) else None for k in ("price_inr", "quantity", "volume_inr")]
        expected[r["msg_offset"]] = (sym if isinstance(sym, str) else None, *nums, _bigint(o.get("timestamp")))

    def norm(t):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in t)

    got = {r.msg_offset: norm((r.symbol, r.price_inr, r.quantity, r.volume_inr, r.timestamp))
           for r in R.decode_trade_messages(spark, folder).collect()}
    assert got == {k: norm(v) for k, v in expected.items()}


def test_every_report_runs_on_odd_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    for name, fn in inspect.getmembers(R, inspect.isfunction):
        if fn.__module__ == R.__name__ and not name.startswith("_"):
            fn(spark, folder).limit(5).collect()


def test_feed_change_points_match_a_full_replay(spark, folder):
    import datetime as dt

    rows = pq.read_table(f"{folder}/summary_store.parquet").to_pylist()

    def order(r):
        ws = r["window_start"]
        return ws is None, -ws.timestamp() if ws else 0, r["symbol"] is None, r["symbol"] or "", r["id"]

    def label(ws):
        return None if ws is None else (ws.astimezone(dt.timezone.utc) + dt.timedelta(hours=5, minutes=30)).strftime("%H:%M")

    ranked = sorted(rows, key=order)
    expected, previous = [], "none yet"
    for c in sorted({r["created_at"] for r in rows}):
        series = [r for r in [r for r in ranked if r["created_at"] <= c][:15] if r["symbol"] == "btcinr"]
        if not series:
            continue
        point = series[0]
        if previous == "none yet" or label(point["window_start"]) != previous:
            expected.append((c.timestamp(), label(point["window_start"]), len(series)))
        previous = label(point["window_start"])
    got = sorted((r.as_of.replace(tzinfo=dt.timezone.utc).timestamp(), r.window_start_label, r.points)
                 for r in R.series_change_points(spark, folder).collect())
    assert got == sorted(expected)
