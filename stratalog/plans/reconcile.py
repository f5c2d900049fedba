"""Reports that compare the raw and structured tables by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.plans.jobs import pending_rows
from stratalog.sources.tables import BRONZE_TABLE, SILVER_TABLE, read_table


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The raw and structured tables of a folder of tables."""
    return read_table(spark, folder, BRONZE_TABLE), read_table(spark, folder, SILVER_TABLE)


def pending_bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows (repeats kept) whose id has no structured row."""
    bronze, silver = _tables(spark, folder)
    return pending_rows(bronze, silver)


PENDING_BRONZE_ROWS_SQL = """
SELECT id, raw_text FROM raw_logs b
WHERE NOT EXISTS (SELECT 1 FROM structured_logs s WHERE s.id = b.id)
"""


def orphans(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Silver rows whose id has no bronze row."""
    return silver.join(bronze.select("id"), "id", "left_anti")


def silver_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Structured rows whose id has no raw row."""
    bronze, silver = _tables(spark, folder)
    return orphans(bronze, silver)


SILVER_ORPHANS_SQL = """
SELECT * FROM structured_logs s WHERE NOT EXISTS (SELECT 1 FROM raw_logs b WHERE b.id = s.id)
"""


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One-row health summary of the two tables.

    Both sides are reduced to per-id row counts first and then joined on id,
    so each table is shuffled once, by its id column only.
    """
    b = bronze.groupBy("id").agg(F.count(F.lit(1)).alias("bn"))
    s = silver.groupBy("id").agg(F.count(F.lit(1)).alias("sn"))
    j = b.join(s, "id", "full_outer")
    return j.agg(
        F.coalesce(F.sum("bn"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.count("bn").alias("bronze_ids"),
        F.coalesce(F.sum("sn"), F.lit(0)).cast("bigint").alias("silver_rows"),
        F.count("sn").alias("silver_ids"),
        F.count_if(F.col("bn").isNotNull() & F.col("sn").isNull()).alias("pending_ids"),
        F.count_if(F.col("sn").isNotNull() & F.col("bn").isNull()).alias("orphan_ids"),
        F.count_if(F.col("bn") > 1).alias("repeated_bronze_ids"),
        F.count_if(F.col("sn") > 1).alias("repeated_silver_ids"),
    )


def bronze_silver_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row health summary of the raw and structured tables."""
    bronze, silver = _tables(spark, folder)
    return reconcile(bronze, silver)


BRONZE_SILVER_RECONCILE_SQL = """
WITH b AS (SELECT id, count(*) AS bn FROM raw_logs GROUP BY id),
s AS (SELECT id, count(*) AS sn FROM structured_logs GROUP BY id),
j AS (SELECT b.bn, s.sn FROM b FULL OUTER JOIN s ON b.id = s.id)
SELECT coalesce(sum(bn), 0)::BIGINT AS bronze_rows, count(bn) AS bronze_ids,
       coalesce(sum(sn), 0)::BIGINT AS silver_rows, count(sn) AS silver_ids,
       count(*) FILTER (WHERE bn IS NOT NULL AND sn IS NULL) AS pending_ids,
       count(*) FILTER (WHERE sn IS NOT NULL AND bn IS NULL) AS orphan_ids,
       count(*) FILTER (WHERE bn > 1) AS repeated_bronze_ids,
       count(*) FILTER (WHERE sn > 1) AS repeated_silver_ids
FROM j
"""


def backlog(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Pending raw rows per source and the oldest waiting ingest time."""
    pend = bronze.select("id", "source", "ingested_at").join(silver.select("id"), "id", "left_anti")
    return pend.groupBy("source").agg(
        F.count(F.lit(1)).alias("pending_rows"), F.min("ingested_at").alias("oldest_ingested_at")
    )


def parse_backlog_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Pending raw rows per source with the oldest waiting ingest time."""
    bronze, silver = _tables(spark, folder)
    return backlog(bronze, silver)


PARSE_BACKLOG_BY_SOURCE_SQL = """
SELECT source, count(*) AS pending_rows, min(ingested_at) AS oldest_ingested_at FROM raw_logs b
WHERE NOT EXISTS (SELECT 1 FROM structured_logs s WHERE s.id = b.id) GROUP BY source
"""
