"""Maintenance jobs on small made-up tables with odd rows."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stratalog.plans import maintenance
from stratalog.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from stratalog.sources.tables import Warehouse

T1, T2, T3 = datetime(2026, 10, 1, 0, 0), datetime(2026, 10, 2, 0, 0), datetime(2026, 10, 3, 0, 0)

# Rows made up for the test, including broken ones.
SILVER_ROWS = [
    (1, "2026-10-01 10:00:00", "INFO", "a", "m1", "regex", T1),
    (1, "2026-10-01 10:00:00", "INFO", "a", "m0", "regex", T1),   # same time and parser: least message wins
    (1, None, "UNKNOWN", "unknown", "raw", "base", T2),
    (2, "2026-10-02T11:00:00Z", "warn", "", "m2", "llm-gemma", T2),  # empty service, lower-case level
    (3, "1796958113898", "ERROR", "b", "m3", "regex", T3),           # unreadable time
    (9, "2026-10-03 12:00:00,5", "ERROR", "b", "m9", "regex", T3),   # orphan
]
BRONZE_ROWS = [(i, f"line {i}", "s", T1) for i in (1, 2, 3, 4)] + [(4, "line 4 again", "s", T2)]


def make(spark, root):
    wh = Warehouse(spark, root)
    spark.createDataFrame(BRONZE_ROWS, BRONZE_SCHEMA).repartition(4).write.parquet(wh.bronze_path)
    spark.createDataFrame(SILVER_ROWS, SILVER_SCHEMA).write.parquet(wh.silver_path)
    return wh


def test_export_round_trips_values(spark, scratch_dir):
    wh = make(spark, scratch_dir)
    out = os.path.join(scratch_dir, "export")
    got = sorted((r.id, r.service, r.day, r.message) for r in maintenance.export_by_day(wh.silver(), out).collect())
    assert got == [
        (1, "a", date(2026, 10, 1), "m0"),
        (1, "a", date(2026, 10, 1), "m1"),
        (1, "unknown", None, "raw"),
        (2, "", date(2026, 10, 2), "m2"),
        (3, "b", None, "m3"),
        (9, "b", date(2026, 10, 3), "m9"),
    ]
    assert os.path.isdir(os.path.join(out, "service=a", "day=2026-10-01"))


def test_quarantine_rules(spark, scratch_dir):
    wh = make(spark, scratch_dir)
    rows = spark.createDataFrame(
        SILVER_ROWS + [(4, "t", None, "c", "m", "regex", T1)], SILVER_SCHEMA
    )
    out = os.path.join(scratch_dir, "quarantine")
    got = sorted((r.id, r.rule) for r in maintenance.quarantine(wh.bronze(), rows, out).collect())
    assert got == [
        (1, "repeated_id"), (1, "repeated_id"), (1, "repeated_id"),
        (2, "level_case"),
        (4, "null_field"),
        (9, "orphan"),
    ]
    assert spark.read.parquet(out).count() == len(got)


def test_replaced_table_is_readable_with_declared_schema(spark, scratch_dir):
    wh = make(spark, scratch_dir)
    maintenance.repair_silver(wh)
    assert wh.silver().where(F.col("id") == 2).first().service == ""


def test_repeated_bronze_ids_get_their_own(spark, scratch_dir):
    wh = make(spark, scratch_dir)
    wh.append_bronze(spark.createDataFrame([(4, "line 4 again", "s", T2), (2, "line 0", "s", T1)], BRONZE_SCHEMA))
    old = sorted(tuple(r) for r in wh.bronze().collect())
    got = sorted(tuple(r) for r in maintenance.repair_bronze_ids(wh).collect())
    # Silver holds id 9, so new ids start at 10.
    assert [r[:3] for r in got] == [
        (1, 1, "line 1"), (2, 2, "line 0"), (3, 3, "line 3"), (4, 4, "line 4"),
        (10, 2, "line 2"), (11, 4, "line 4 again"), (12, 4, "line 4 again"),
    ]
    assert sorted(r[1:] for r in got) == old
    assert sorted(tuple(r) for r in wh.bronze().collect()) == [(r[0], *r[2:]) for r in got]
    version = wh.bronze_path
    assert maintenance.repair_bronze_ids(wh).count() == 7 and wh.bronze_path == version


def test_unread_rows_take_the_latest_fitting_reply(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.ensure_tables()
    unread = (1, None, "UNKNOWN", "unknown", "odd line", "regex", T1)
    others = [(1, None, "UNKNOWN", "unknown", "another text", "regex", T1), (2, "t", "INFO", "a", "m", "regex", T1)]
    wh.append_silver(spark.createDataFrame([unread, unread, *others], SILVER_SCHEMA))
    # Replies made up for the test; the last two do not fit.
    replies = spark.createDataFrame([
        (1, 1, " odd line ", '{"level":"info","service":"old"}', T1),
        (2, 1, "odd line", '{"level":"warn","service":"new","timestamp":"t9"}', T2),
        (3, 1, "odd line", "no idea", T3),
        (4, 2, "odd line", '{"level":"warn"}', T3),
    ], "request_id long, id long, raw_text string, reply string, replied_at timestamp_ntz")
    assert maintenance.upgrade_unmatched(wh, replies, "model", T3).rows == 4
    new = (1, "t9", "WARN", "new", "odd line", "model", T3)
    assert sorted(map(tuple, wh.silver().collect()), key=repr) == sorted([new, new, *others], key=repr)
    assert maintenance.upgrade_unmatched(wh, replies, "model", T3) is None
