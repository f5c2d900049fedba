"""The model parser: stub clients, captured replies, and the regex rule
against Python's own ``re`` on random strings."""

import json
import os
import re
import uuid
from datetime import datetime

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from stratalog.functions.fields import regex_fields
from stratalog.operators.model import RecordedReplies
from stratalog.operators.parsing import ModelParser


class StubClient:
    """Answers every line with a made-up JSON reply and leaves a marker file
    per call, so the test can count calls made inside Spark tasks."""

    def __init__(self, calls_dir):
        self.calls_dir = calls_dir

    def complete(self, texts):
        with open(os.path.join(self.calls_dir, uuid.uuid4().hex), "w") as fh:
            fh.write(str(len(texts)))
        return [
            None if "fail" in t else "```json\n" + json.dumps({"level": "warn", "service": "stub", "message": t.upper()}) + "\n```"
            for t in texts
        ]


def calls(calls_dir):
    return sum(int(open(os.path.join(calls_dir, f)).read()) for f in os.listdir(calls_dir))


def test_recorded_replies_use_latest_success(spark):
    t = datetime(2026, 11, 1)
    captured = spark.createDataFrame(
        [
            (1, 10, "gemma", "x", '{"level": "info"}', t),
            (2, 10, "gemma", "x", '{"level": "error"}', t.replace(hour=1)),
            (3, 10, "gemma", "x", None, t.replace(hour=2)),
            (4, 11, "gemma", "y", '{"level": "debug"}', t),
            (5, 11, "gemma", "y", '{"level": "warn"}', t),
        ],
        "request_id long, id long, model string, raw_text string, reply string, replied_at timestamp_ntz",
    )
    rows = spark.createDataFrame([(10, "x"), (11, "y"), (12, " z ")], "id long, raw_text string")
    out = {r.id: r for r in ModelParser(RecordedReplies(captured)).transform(rows).collect()}
    assert out[10].level == "ERROR" and out[11].level == "WARN"
    assert 12 not in out


WS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
PY_RULE = re.compile(r"\[([^\]]+)\]\s+([A-Z]+)\s+\(([^)]+)\):\s*(.+)")


def py_fields(raw):
    m = PY_RULE.search(raw or "")
    if not m:
        return [None, "UNKNOWN", "unknown", (raw or "").strip()]
    return [g.strip() for g in m.groups()]


ALPHABET = list("[]():AZaz1 x") + ["\t", "\n", "\r", "\x1f", "\xa0", "　", " ", "\x85"]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=20, max_size=60))
def test_regex_rule_matches_python(spark, texts):
    texts = texts + ["[" + t + "] AB (" + t + "):" + t for t in texts[:10]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")
    got = {r.i: list(r.f) for r in df.select("i", regex_fields(F.col("raw")).alias("f")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == py_fields(t), repr(t)
