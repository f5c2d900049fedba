"""Intermediate tables in the shared working folder.

A written table cuts lineage like a checkpoint, so lost executors don't start a
job anew, but computes its rows only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stratalog.session import scratch_path


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written to a new folder and read back from there."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand texts to Python in batches of few rows, for jobs that run within.

    Texts are long; a batch of Spark's default 10,000 rows is held several times
    over by each task.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)
