"""Physical plans: scans read only the columns a report needs, and native
reports never leave the JVM."""

import re

import pytest

from stratalog.plans import bronze_reports, reconcile, silver_reports
from tests.conftest import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df):
    return re.findall(r"ReadSchema: (struct<[^>]*>)", df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))


def test_regex_report_reads_only_text(spark):
    df = bronze_reports.parsed_level_counts_by_service(spark, data_dir("sf0.01"))
    assert read_schemas(df) == ["struct<raw_text:string>"]


def test_level_counts_read_two_columns(spark):
    df = silver_reports.level_counts_by_service(spark, data_dir("sf0.01"))
    assert read_schemas(df) == ["struct<level:string,service:string>"]


def test_pending_rows_read_ids_and_text(spark):
    df = reconcile.pending_bronze_rows(spark, data_dir("sf0.01"))
    # The ids of both tables are compared first; texts are read for the pending ones.
    assert sorted(read_schemas(df)) == ["struct<id:bigint,raw_text:string>", "struct<id:bigint>", "struct<id:bigint>"]


NATIVE = [
    (mod, name)
    for mod in (silver_reports, bronze_reports, reconcile)
    for name in dir(mod)
    if name.upper() + "_SQL" in dir(mod)
]


@pytest.mark.parametrize("mod,name", NATIVE, ids=[n for _, n in NATIVE])
def test_native_reports_have_no_python(spark, mod, name):
    df = getattr(mod, name)(spark, data_dir("sf0.01"))
    text = plan_text(df)
    assert "Python" not in text and "ArrowEval" not in text


def test_error_spikes_survive_absurd_times(spark):
    from stratalog.plans.silver_reports import error_spikes

    # Event times are text that nobody validated.
    rows = [(1, "0001-01-01 00:00:00", "ERROR"), (2, "9999-12-31 23:00:00", "ERROR"), (3, "9999-12-31 23:10:00", "ERROR")]
    silver = spark.createDataFrame(rows, "id long, timestamp string, level string").selectExpr(
        "*", "'s' as service", "'m' as message", "'regex' as parsed_by", "timestamp_ntz'2026-11-01 00:00:00' as parsed_at"
    )
    got = error_spikes(silver).collect()
    assert [(r.errors, r.baseline_mean) for r in got] == [(2, 0.0)]


def test_hours_do_not_depend_on_the_session_zone(spark):
    from datetime import datetime

    from stratalog.functions.times import hour_of

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # This hour is skipped there on that day.
        row = spark.sql("select timestamp_ntz'2026-03-08 02:15:30.25' as t").select(hour_of("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == datetime(2026, 3, 8, 2)


def test_review_sample_ignores_file_splits(spark):
    from stratalog.plans.approx import review_sample

    rows = spark.range(20_000).selectExpr("id", "cast(id as string) as raw_text")
    one = {r.id for r in review_sample(rows.repartition(3), 0.01).collect()}
    two = {r.id for r in review_sample(rows.repartition(11), 0.01).collect()}
    assert one == two and 100 < len(one) < 320
