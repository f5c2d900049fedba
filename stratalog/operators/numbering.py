"""Dense, ordered row numbers without a single-partition sort.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id()`` leaves gaps between partitions. Instead the
rows are laid out in order across partitions (range partitioning, or the
order in which file splits are read), each row gets its position inside its
segment, and a small table of per-segment counts gives each segment its
starting offset. That table has one row per segment (bounded by the number of
partitions or input splits), so joining it back is cheap.

The numbered rows are materialised once with a reliable checkpoint, so the
counts and the numbers always describe the same rows, even if executors are
lost and partitions recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS = "__pos"
_SEG_MIN = "__seg_min"
_SEG_OFFSET = "__seg_offset"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back."""
    from stratalog.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def number_segments(
    df: DataFrame,
    segment_cols: Sequence[str],
    start: Column | int = 0,
    id_col: str = "id",
) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1, 2, ... following segment order, then
    ``__pos`` order within each segment.

    ``df`` must carry ``__pos``: a value that increases by exactly one from row
    to row inside a segment (``monotonically_increasing_id`` computed right
    after the rows were laid out, with the Spark partition id among the
    segment columns). Segments are ordered by ``segment_cols``.
    """
    seg = df.groupBy(*segment_cols).agg(
        F.count(F.lit(1)).alias("__seg_rows"), F.min(_POS).alias(_SEG_MIN)
    )
    # One row per segment: a window with no partitioning is fine here.
    w = Window.orderBy(*segment_cols).rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select(
        *segment_cols,
        _SEG_MIN,
        F.coalesce(F.sum("__seg_rows").over(w), F.lit(0)).cast("bigint").alias(_SEG_OFFSET),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = df.join(seg, list(segment_cols)).withColumn(
        id_col,
        (start_col + F.col(_SEG_OFFSET) + (F.col(_POS) - F.col(_SEG_MIN)) + F.lit(1)).cast("bigint"),
    )
    return out.drop(_SEG_MIN, _SEG_OFFSET)


def dense_number(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    start: Column | int = 0,
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number all rows ``start + 1 ..`` in ascending ``order_cols`` order.

    Rows tied on the order columns get distinct, consecutive numbers in an
    unspecified order. Range partitioning splits even a very frequent key
    across tasks because the layout adds a per-row tiebreaker.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiebreak = F.monotonically_increasing_id()
    laid = (
        df.withColumn("__tie", tiebreak)
        .repartitionByRange(n, *order, F.col("__tie"))
        .sortWithinPartitions(*order, F.col("__tie"))
        .withColumn("__part", F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .drop("__tie")
    )
    laid = materialise(laid)
    return number_segments(laid, ["__part"], start, id_col).drop("__part", _POS)
