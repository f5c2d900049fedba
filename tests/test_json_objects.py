"""Strict JSON objects: exact texts of envelopes and model replies, on made-up lines."""

import pytest
from pyspark.sql import functions as F

from stratalog.functions.replies import decode_reply

ENVELOPES = [
    ('{"raw": {"k":1,"k":2}}', '{"k":1,"k":2}', "raw"),
    ('{"raw": {"b": 1,  "a":[1, 2.50]}}', '{"b": 1,  "a":[1, 2.50]}', "raw"),
    ('{"raw":"a"},{}] tail', '{"raw":"a"},{}] tail', None),
    ('{"raw":"a"} tail', '{"raw":"a"} tail', None),
    ('{"raw":"a"}]', '{"raw":"a"}]', None),
    ('{"raw":"a"},{"raw":"b"}', '{"raw":"a"},{"raw":"b"}', None),
    ('{"raw": NaN}', "NaN", "raw"),
    ('{"raw": 1.0}', "1.0", "raw"),
    ('{"raw": "0", "message": "m"}', "0", "raw"),
    ('{"raw": 0.0, "raw_text": "false"}', "false", "raw_text"),
    ('{"raw": false, "raw_text": [ ], "message": {"x":1,"x":2}}', '{"x":1,"x":2}', "message"),
    ('{"raw": "a", "raw": null, "message": "m"}', "m", "message"),
    ('{"raw": "", "RAW": "x"}', '{"raw": "", "RAW": "x"}', None),
    ("{'raw': 'a'}", "{'raw': 'a'}", None),
    ('{"raw": "caf\\u00e9 \\"q\\""}', 'café "q"', "raw"),
    ("{}", "{}", None),
    ('{"raw": 5, "x": {"raw": 8}}', "5", "raw"),
    ('{"x": {"raw": 8}, "raw": 5 }', "5", "raw"),
    ('{"x": [{"raw": 8}], "raw": "s"}', "s", "raw"),
    ('{"x": "\\"raw\\": 7", "raw":\t[1, {"raw": "}"}]\t, "y": 1}', '[1, {"raw": "}"}]', "raw"),
    ('{"r\\u0061w": 1.50, "message": "m"}', "1.50", "raw"),
    ('{"raw": 1e400}', "1e400", "raw"),
    ('{"raw": 1, "raw": {"raw": 2}, "message": "raw"}', '{"raw": 2}', "raw"),
    ('{"raw": {"raw": ""}, "raw": 0, "message": {"a": "b,c"}}', '{"a": "b,c"}', "message"),
    ('{"message": 12, "extra": [{"message": 99}]}', "12", "message"),
    ('{"raw":"0","x":{"raw":0}}', "0", "raw"),
    ('[{"raw":"a"}]', '[{"raw":"a"}]', None),
]


def test_reply_values_keep_their_text(spark):
    replies = [
        '{"timestamp": 1.0, "level": NaN, "service": {"b":1, "a":2}, "message": "x"}',
        '{"level": -Infinity, "message": {"k":1,"k":2}}',
        '{"level": "INFO"} and more',
        None,
    ]
    df = spark.createDataFrame(list(enumerate(replies)), "n int, reply string")
    got = [tuple(r.d) for r in df.select("n", decode_reply(F.col("reply")).alias("d")).orderBy("n").collect()]
    assert got == [
        (True, "1.0", "NaN", '{"b":1, "a":2}', "x"),
        (True, None, "-Infinity", None, '{"k":1,"k":2}'),
        (False, None, None, None, None),
        (False, None, None, None, None),
    ]
