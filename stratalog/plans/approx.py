"""Approximate reports: sketches that stay cheap at any scale.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna
summaries, both merged map-side so no group is ever gathered in one task.
Heavy hitters are found from 64-bit hashes of the text and then counted
exactly; the candidate set can never exceed ``1 / share`` entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.operators.parsing import parse_regex
from stratalog.plans.bronze_reports import ingest_lags
from stratalog.plans.silver_reports import latency_values
from stratalog.sources.tables import BRONZE_TABLE, SILVER_TABLE, read_table

QUANTILE_ACCURACY = 10_000  # rank error of at most 1/10,000 of a group's rows


def distinct_services(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct regex services per source (case-sensitive)."""
    p = parse_regex(bronze.select("raw_text", "source"))
    return p.groupBy("source").agg(F.approx_count_distinct("service", rsd).alias("services"))


def approx_distinct_services(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct regex services per source (HyperLogLog++)."""
    return distinct_services(read_table(spark, folder, BRONZE_TABLE))


def lag_quantiles(bronze: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of the ingest lag (seconds) per source."""
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return ingest_lags(bronze).groupBy("source").agg(q.alias("q")).select(
        "source", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 ingest lag (seconds) per source."""
    return lag_quantiles(read_table(spark, folder, BRONZE_TABLE))


def latency_quantiles(silver: DataFrame) -> DataFrame:
    """Approximate p50 and p95 of message latencies per service."""
    q = F.percentile_approx("value", [0.5, 0.95], QUANTILE_ACCURACY)
    return latency_values(silver).groupBy("service").agg(q.alias("q")).select(
        "service", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95")
    )


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50 and p95 message latency (ms) per service."""
    return latency_quantiles(read_table(spark, folder, SILVER_TABLE))


def heavy_hitters(df: DataFrame, col: str = "message", share: float = 0.001) -> DataFrame:
    """Values of ``col`` held by at least ``share`` of all rows, with counts.

    Pass 1 counts 64-bit hashes (the shuffle moves 8-byte keys, combined
    map-side); at most ``1 / share`` hashes can pass the threshold. Pass 2
    counts the texts behind those hashes exactly, so a hash collision can only
    add candidates, never a wrong count.
    """
    total = df.count()
    threshold = share * total
    hashed = df.select(col).withColumn("__h", F.xxhash64(col))
    cand = (
        hashed.groupBy("__h")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") >= F.lit(threshold))
        .select("__h")
    )
    # At most 1/share rows: safe to broadcast whatever the data size.
    hits = hashed.join(F.broadcast(cand), "__h", "left_semi")
    return (
        hits.groupBy(col)
        .agg(F.count(F.lit(1)).alias("est_count"))
        .where(F.col("est_count") >= F.lit(threshold))
    )


def heavy_hitter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages held by at least 0.1% of structured rows, with their counts."""
    return heavy_hitters(read_table(spark, folder, SILVER_TABLE), "message", 0.001)


def review_sample(bronze: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept with probability ``fraction``, decided by a seeded hash of
    the row: the same seed gives the same rows however the table is split."""
    place = F.pmod(F.xxhash64(F.lit(seed), *bronze.columns), F.lit(1 << 40))
    return bronze.where(place < F.lit(int(fraction * (1 << 40))))


def sample_bronze_for_review(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A seeded 1% Bernoulli sample of raw rows for human review."""
    return review_sample(read_table(spark, folder, BRONZE_TABLE), 0.01, seed)
