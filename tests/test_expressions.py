"""Edge cases of the regex rule, envelopes and model replies."""

import pytest
from pyspark.sql import functions as F

from stratalog.functions.fields import regex_fields
from stratalog.functions.times import event_time
from stratalog.functions.replies import decode_reply, normalize_reply

# Inputs below are made up for the test, many deliberately malformed.
REGEX_CASES = [
    ("[t] INFO (a): x", ["t", "INFO", "a", "x"]),
    ("[t] INFO   (a): x", ["t", "INFO", "a", "x"]),
    ("[t] INFO (a):x", ["t", "INFO", "a", "x"]),
    ("host7 [t] INFO (a): x", ["t", "INFO", "a", "x"]),
    ("[pid 3] [t] INFO (a): x", ["t", "INFO", "a", "x"]),
    ("[[t] INFO (a): x", ["[t", "INFO", "a", "x"]),
    ("[ t ] INFO ( a b ): x ", ["t", "INFO", "a b", "x"]),
    ("[ ] INFO ( ): x", ["", "INFO", "", "x"]),
    ("[t] INFO (a): ", ["t", "INFO", "a", ""]),
    ("[t] INFO (a): one\ntwo", ["t", "INFO", "a", "one"]),
    ("[t] INFO (a):\ntwo", ["t", "INFO", "a", "two"]),
    ("[t] INFO (a): one\rtwo", ["t", "INFO", "a", "one\rtwo"]),
    ("[t] INFO\u001f(a): x　", ["t", "INFO", "a", "x"]),
    ("[t] UNKNOWN (unknown): x", ["t", "UNKNOWN", "unknown", "x"]),
    ("[t] INFO (a): x [u] WARN (b): y", ["t", "INFO", "a", "x [u] WARN (b): y"]),
    ("[t] INFO (a):", [None, "UNKNOWN", "unknown", "[t] INFO (a):"]),
    ("[t] info (a): x", [None, "UNKNOWN", "unknown", "[t] info (a): x"]),
    ("[t] E42 (a): x", [None, "UNKNOWN", "unknown", "[t] E42 (a): x"]),
    ("[t] INFO (a(b)): x", [None, "UNKNOWN", "unknown", "[t] INFO (a(b)): x"]),
    ("\t junk \t", [None, "UNKNOWN", "unknown", "junk"]),
    ("", [None, "UNKNOWN", "unknown", ""]),
    (None, [None, "UNKNOWN", "unknown", ""]),
]

ENVELOPE_CASES = [
    ('{"raw": "a"}', "a"),
    ('{"raw_text": "b", "message": "c"}', "b"),
    ('{"raw": "", "message": "c"}', "c"),
    ('{"raw": null, "raw_text": "b"}', "b"),
    ('{"raw": 0.0, "raw_text": {}, "message": "c"}', "c"),
    ('{"raw": "0"}', "0"),
    ('{"raw": "  a  "}', "  a  "),
    ('{"raw": "a\\nb"}', "a\nb"),
    ('{"raw": "a", "raw": "z"}', "z"),
    ('{"raw": "a", "n": NaN}', "a"),
    ('{"raw": 0, "raw_text": false, "message": []}', True),
    ('{"other": 1}', True),
    ('{"RAW": "a"}', True),
    ('{"raw": "a"', True),
    ('{"raw": "a", "n": [1', True),
    ('{"raw": "a",}', True),
    ("{'raw': 'a'}", True),
    ('{"raw": "a"} tail', True),
    ('{"raw": "a"}] tail', True),
    ('{"raw": "a"} {"raw": "b"}', True),
    ('{"raw": "a"},{"raw": "b"}', True),
    ('["a"]', True),
    ("plain", True),
    ('{"raw": 7}', "7"),
]

REPLY_CASES = [
    ('{"timestamp":"t","level":"warn","service":"a","message":"m"}', ["t", "WARN", "a", "m"]),
    ('```json\n{"level":"warn"}\n```', [None, "WARN", "unknown", "orig"]),
    ('```JSON{"level":"warn"}```', [None, "WARN", "unknown", "orig"]),
    ('```\n{"level":"warn"}\n```', [None, "WARN", "unknown", "orig"]),
    ('{"level":" info ","service":" A ","message":" m "}', [None, " INFO ", " A ", " m "]),
    ('{"timestamp":"","level":"","service":null,"message":""}', ["", "UNKNOWN", "unknown", "orig"]),
    ("{}", [None, "UNKNOWN", "unknown", "orig"]),
    ("", [None, "UNKNOWN", "unknown", "orig"]),
    ('Sure: {"level":"warn"}', [None, "UNKNOWN", "unknown", "orig"]),
    ('{"level":"warn"} Done.', [None, "UNKNOWN", "unknown", "orig"]),
    ('  ```json\n{"level":"warn"}\n```', [None, "UNKNOWN", "unknown", "orig"]),
    ("[1]", [None, "UNKNOWN", "unknown", "orig"]),
    ('{"level":3}', [None, "3", "unknown", "orig"]),
]


def test_regex_rule(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(REGEX_CASES)], "i int, raw string")
    got = {r.i: list(r.f) for r in df.select("i", regex_fields(F.col("raw")).alias("f")).collect()}
    for i, (text, want) in enumerate(REGEX_CASES):
        assert got[i] == want, text


def test_model_replies(spark):
    df = spark.createDataFrame([(i, t, " orig ") for i, (t, _) in enumerate(REPLY_CASES)], "i int, reply string, raw string")
    out = df.select("i", normalize_reply(decode_reply(F.col("reply")), F.col("raw")).alias("f"))
    got = {r.i: list(r.f) for r in out.collect()}
    for i, (reply, want) in enumerate(REPLY_CASES):
        assert got[i] == want, reply


def test_null_reply_is_not_ok(spark):
    df = spark.createDataFrame([(None,)], "reply string")
    row = df.select(decode_reply(F.col("reply")).alias("d")).first().d
    assert row.ok is False and row.level is None


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2026-10-08 19:30:29", True),
        ("2026-10-08T19:30:29Z", True),
        ("2026-10-08 19:30:29,907", True),
        ("2026-10-08T19:30:29.123456Z", True),
        ("2026-10-08 19:30:29.1234567", False),
        ("1796958113898", False),
        ("23/Nov/2026:10:34:52 +0000", False),
        (" 2026-10-08 19:30:29", False),
        ("2026-10-08 19:30:29\n", False),
        ("2026-02-30 10:00:00", False),
        (None, False),
    ],
)
def test_event_time(spark, text, ok):
    v = spark.createDataFrame([(text,)], "t string").select(event_time(F.col("t")).alias("e")).first().e
    assert (v is not None) == ok
