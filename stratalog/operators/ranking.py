"""Exact order statistics per group (medians, nearest-rank percentiles).

Collecting a group's values into one task fails when one group holds a large
share of the rows. Instead the values are range-partitioned by ``(group,
value)`` with a per-row tiebreaker, so even a hot group or a hot value is
spread over many tasks. Each row's rank inside its group is its position in
its partition plus the rows of that group in earlier partitions, taken from a
small per-partition summary (at most partitions + groups rows). Only the rows
at the requested ranks are kept. The narrow layout is materialised once with a
reliable checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalog.operators.numbering import materialise

RankFn = Callable[[Column], Column]


def median_ranks() -> dict[str, RankFn]:
    """The two middle ranks (equal when the count is odd)."""
    return {
        "__lo": lambda n: F.floor((n + F.lit(1)) / F.lit(2)).cast("bigint"),
        "__hi": lambda n: (F.floor(n / F.lit(2)) + F.lit(1)).cast("bigint"),
    }


def nearest_rank(percent: int) -> RankFn:
    """Rank of the smallest value with at least ``percent``% of values <= it."""
    return lambda n: F.greatest(
        F.lit(1), F.floor((n * F.lit(percent) + F.lit(99)) / F.lit(100))
    ).cast("bigint")


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFn],
    num_partitions: int | None = None,
) -> DataFrame:
    """Per group: ``n`` (non-null values) and, for each name in ``ranks``, the
    value at that 1-based ascending rank (a function of ``n``)."""
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(group_cols)
    base = df.select(*groups, F.col(value_col).alias("__v")).where(F.col("__v").isNotNull())
    laid = (
        base.withColumn("__tie", F.monotonically_increasing_id())
        .repartitionByRange(parts, *[F.col(g) for g in groups], F.col("__v"), F.col("__tie"))
        .sortWithinPartitions(*groups, "__v", "__tie")
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
        .drop("__tie")
    )
    # Both the summary and the ranked rows read this layout: materialise the
    # narrow columns once so they see the same rows and the input is computed
    # once.
    laid = materialise(laid)
    summary = laid.groupBy("__part", *groups).agg(
        F.count(F.lit(1)).alias("__cnt"), F.min("__pos").alias("__pmin")
    )
    w_before = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*groups)
    keys = ["__part", *groups]
    summary = summary.select(
        *[F.col(k).alias(f"__s{i}") for i, k in enumerate(keys)],
        "__pmin",
        F.coalesce(F.sum("__cnt").over(w_before), F.lit(0)).alias("__off"),
        F.sum("__cnt").over(w_all).alias("__n"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__s{i}")) for i, k in enumerate(keys)]
    ranked = laid.join(summary, cond).select(
        *groups,
        "__v",
        "__n",
        (F.col("__off") + F.col("__pos") - F.col("__pmin") + F.lit(1)).alias("__rank"),
    )
    n = F.col("__n")
    wanted = F.lit(False)
    for fn in ranks.values():
        wanted = wanted | (F.col("__rank") == fn(n))
    picked = ranked.where(wanted)
    aggs = [F.max(F.when(F.col("__rank") == fn(n), F.col("__v"))).alias(name) for name, fn in ranks.items()]
    return picked.groupBy(*groups).agg(F.first("__n").alias("n"), *aggs)
