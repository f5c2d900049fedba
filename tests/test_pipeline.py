"""End-to-end scenarios of ingest and incremental parse runs on small made-up logs."""

import random

import pytest

from stratalog.operators.parsing import Parser, get_parser
from stratalog.sources.tables import Warehouse

# Log lines made up for the test.
RAW_LOGS = [
    "[2031-02-03 04:05:06] NOTICE (tide-gauge): water level 3.2 m above datum",
    "[2031-02-03 04:06:00] FATAL (ferry-dock): gate 7 does not answer",
    "gulls on the pier again",
]


@pytest.fixture()
def wh(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir)
    w.ensure_tables()
    return w


def test_tables_start_empty(wh):
    assert wh.bronze().count() == 0 and wh.silver().count() == 0
    assert "raw_text" in wh.bronze().columns and "message" in wh.silver().columns


def test_parsers_by_name():
    assert {get_parser(name).name for name in (None, "regex")} == {"regex"}
    for name in ("nope", "llm"):  # unknown, and one that needs a source of replies
        with pytest.raises(ValueError):
            get_parser(name)


def failing(raw):
    if raw and raw.startswith("gulls"):
        raise RuntimeError("parser failed on purpose")
    return {"timestamp": None, "level": "X", "service": "s", "message": raw}
