"""Queries that SQL cannot state, checked against plain-Python versions of their rules."""

import json
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from stratalog.plans import approx, bronze_reports, replies
from tests.conftest import data_dir

WS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
FENCE = re.compile(r"^```(?:json)?|```$", re.IGNORECASE | re.MULTILINE)
KEYS = ("raw", "raw_text", "message")


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def py_object(text):
    """The values of a JSON object by key, each with its text: a string decoded,
    anything else as written. None if the text isn't exactly one object."""
    try:
        if not text.startswith("{") or not isinstance(json.loads(text), dict):
            return None
    except ValueError:
        return None
    space = re.compile(r"[ \t\n\r]*")
    skip = lambda i: space.match(text, i).end()
    found, i = {}, skip(1)
    while text[i] != "}":
        key, i = json.decoder.scanstring(text, i + 1)
        start = skip(skip(i) + 1)
        value, i = json.JSONDecoder().raw_decode(text, start)
        found[key] = (value, value if isinstance(value, str) else text[start:i])
        i = skip(i)
        i = skip(i + 1) if text[i] == "," else i
    return found


def py_unwrap(text):
    for k, (value, spelled) in ((k, v) for k in KEYS if (v := (py_object(text) or {}).get(k))):
        if value:
            return spelled, k
    return text, None


def py_lines(folder):
    out = {}
    for r in table(folder, "file_lines"):
        line = r["line"]
        if r["line_no"] == 1 and line.startswith("﻿"):
            line = line[1:]
        text = line.strip(WS)
        if text:
            out[(r["path"], r["line_no"])] = text
    return out


def py_decode(reply):
    if reply is None:
        return (False, None, None, None, None)
    text = FENCE.sub("", reply).strip(WS)
    found = py_object(text)
    if found is None:
        return (False, None, None, None, None)
    values = [found.get(k, (None, None)) for k in ("timestamp", "level", "service", "message")]
    return (True, *[None if value is None else spelled for value, spelled in values])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_and_normalize_replies(spark, scale):
    folder = data_dir(scale)
    rows = table(folder, "model_replies")
    want = {r["request_id"]: py_decode(r["reply"]) for r in rows}
    got = {r.request_id: tuple(r)[1:] for r in replies.decode_model_replies(spark, folder).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(want[k], got[k]) for k in bad[:5]]
    norm = {r.request_id: tuple(r)[2:] for r in replies.normalize_model_fields(spark, folder).collect()}
    for r in rows:
        if r["reply"] is None:
            assert r["request_id"] not in norm
            continue
        ok, ts, lvl, svc, msg = want[r["request_id"]]
        fallback = r["raw_text"].strip(WS)
        exp = (ts, (lvl or "UNKNOWN").upper(), svc or "unknown", msg or fallback) if ok else (
            None, "UNKNOWN", "unknown", fallback)
        assert norm[r["request_id"]] == exp, (r, norm[r["request_id"]], exp)


def test_heavy_hitters(spark):
    folder = data_dir("sf0.01")
    rows = table(folder, "structured_logs")
    counts = Counter(r["message"] for r in rows)
    total = len(rows)
    got = {r.message: r.est_count for r in approx.heavy_hitter_messages(spark, folder).collect()}
    assert {m for m, c in counts.items() if c >= 0.001 * total} <= got.keys()
    for m, c in got.items():
        assert counts[m] >= 0.0005 * total and abs(c - counts[m]) <= 0.0005 * total


def test_approx_distinct_services(spark):
    folder = data_dir("sf0.01")
    from stratalog.operators.parsing import parse_regex
    from stratalog.sources.tables import read_table

    exact = defaultdict(set)
    for r in parse_regex(read_table(spark, folder, "raw_logs").select("source", "raw_text")).collect():
        exact[r.source].add(r.service)
    got = {r.source: r.services for r in approx.approx_distinct_services(spark, folder).collect()}
    good = sum(1 for s, v in exact.items() if abs(got[s] - len(v)) <= 0.05 * len(v))
    assert good >= 0.95 * len(exact)


LOG_LINE = re.compile(r"\[([^\]]+)\]\s+([A-Z]+)\s+\(([^)]+)\):\s*(.+)")


def py_regex(raw):
    m = LOG_LINE.search(raw or "")
    if not m:
        return (None, "UNKNOWN", "unknown", (raw or "").strip())
    return tuple(g.strip() for g in m.groups())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parser_agreement(spark, scale):
    folder = data_dir(scale)
    want = defaultdict(lambda: [0] * 5)
    for r in table(folder, "model_replies"):
        if r["reply"] is None:
            continue
        ok, ts, lvl, svc, msg = py_decode(r["reply"])
        fallback = r["raw_text"].strip(WS)
        model = (ts, (lvl or "UNKNOWN").upper(), svc or "unknown", msg or fallback) if ok else (
            None, "UNKNOWN", "unknown", fallback)
        rx = py_regex(r["raw_text"])
        w = want[r["model"]]
        w[0] += 1
        for i in range(4):
            w[i + 1] += rx[i] == model[i]
    got = {r.model: list(r)[1:] for r in replies.parser_agreement_by_field(spark, folder).collect()}
    assert got == dict(want)


def rank_ok(values, v, q, tolerance):
    """``v`` sits at a rank within ``tolerance`` rows of the exact ``q`` rank."""
    values = sorted(values)
    n = len(values)
    target = q * n
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - tolerance <= target <= hi + tolerance


def test_approx_quantile_ranks(spark):
    folder = data_dir("sf0.01")
    from stratalog.plans.bronze_reports import ingest_lags
    from stratalog.plans.silver_reports import latency_values
    from stratalog.sources.tables import read_table

    lags = defaultdict(list)
    for r in ingest_lags(read_table(spark, folder, "raw_logs")).collect():
        lags[r.source].append(r.lag)
    for r in approx.approx_ingest_lag_quantiles(spark, folder).collect():
        vals = lags[r.source]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vals, v, q, max(1, 0.01 * len(vals))), (r.source, q)
    lat = defaultdict(list)
    for r in latency_values(read_table(spark, folder, "structured_logs")).collect():
        lat[r.service].append(r.value)
    for r in approx.approx_latency_quantiles(spark, folder).collect():
        vals = lat[r.service]
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert rank_ok(vals, v, q, max(1, 0.01 * len(vals))), (r.service, q)


@pytest.mark.parametrize("spread", [150, 3000])
def test_id_gaps_over_the_whole_range_of_ids(spark, spread):
    rng = random.Random(spread)
    least = -(1 << 63)
    ids = [rng.randrange(-spread, spread) for _ in range(400)] + [-1, 0, 63, 64, 127]
    for some in (ids, [least, least + 1, least + 3], [5, 5], []):
        present = sorted(set(some))
        expected = [(a + 1, b - 1, b - a - 1) for a, b in zip(present, present[1:]) if b > a + 1]
        found = bronze_reports.id_gaps(spark.createDataFrame([(i,) for i in some], "id long"))
        assert sorted(map(tuple, found.collect())) == expected
