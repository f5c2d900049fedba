"""Put documents into shards of nearly equal bytes, copies together.

Texts are ordered by a hash and gathered into at most 65,536 hash ranges; equal
texts lie in one range. Over the ordered range sizes, the smallest shard
capacity that still needs no more shards than allowed is found by binary
search, with a greedy fill as the check, and the cuts are placed there. Only
the range sizes, never rows, reach the driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.sources.tables import read_table

SHARDS = 24
RANGE_BITS = 16
ROW_BYTES = 8
# Rows are numbered in at least this many parts of each shard, and in parts of
# about this many rows.
PARTS, PART_ROWS = 64, 250_000


def smallest_capacity(ends: list[int], shards: int) -> int:
    """Least capacity at which a greedy fill needs at most ``shards`` contiguous
    shards; ``ends`` are running totals of the sizes, from 0."""

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
            if at == len(ends) - 1:
                return True
        return False

    low = max([-(-ends[-1] // shards), *(b - a for a, b in zip(ends, ends[1:]))])
    high = ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ordered sizes into ``shards`` runs: the first index of every
    run but the first. No run exceeds the smallest feasible capacity, and within
    it runs come close to the mean of what is left."""
    ends = [0, *accumulate(sizes)]
    capacity = smallest_capacity(ends, shards)
    fewest = [0] * len(ends)
    for i in range(len(sizes) - 1, -1, -1):
        fewest[i] = 1 + fewest[bisect_right(ends, ends[i] + capacity) - 1]
    large = [i for i, size in enumerate(sizes) if size * shards > ends[-1]]
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        # Sizes above the mean fill a shard each; the others share the rest.
        ahead = large[bisect_left(large, at):]
        aim = (ends[-1] - ends[at] - sum(sizes[i] for i in ahead)) / max(left - len(ahead), 1)
        stop = bisect_left(ends, ends[at] + aim, at)
        stop = min(stop, len(sizes))
        if stop > at + 1 and ends[stop] + ends[stop - 1] > 2 * (ends[at] + aim):
            stop -= 1
        if ahead and ahead[0] < stop:
            stop = ahead[0] if ends[ahead[0]] - ends[at] > aim / 2 else ahead[0] + 1
        stop = min(stop, bisect_right(ends, ends[at] + capacity) - 1)
        while fewest[stop] > left - 1:
            stop += 1
        cuts.append(stop)
        at = stop
    return cuts


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into a shard, at a gapless slot.

    A row weighs its text's UTF-8 bytes plus 8; null texts count as empty.
    Equal texts share a shard. Returns ``doc_id``, ``text``, ``size``, ``shard``
    and ``slot`` (from 0), one row per input row. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", "text", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - RANGE_BITS).alias("place"),
    )
    ranges = sorted(rows.groupBy("place").agg(F.sum("size"), F.count("*")).collect())
    cuts = minimax_cuts([r[1] for r in ranges], shards)
    shard = sum(((F.col("place") >= ranges[c][0]).cast("int") for c in cuts if c < len(ranges)), F.lit(0))

    # Rows are numbered within parts of a shard first, so that no shard has to
    # pass through one task. Parts follow the doc_id, as copies share a shard.
    parts = max(PARTS, sum(r[2] for r in ranges) // (shards * PART_ROWS) + 1)
    placed = rows.select("doc_id", "text", "size", shard.alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"))
    numbered = placed.selectExpr("*", "row_number() over (partition by part, shard order by doc_id, size) - 1 as within")
    before = placed.groupBy("part", "shard").agg(F.count("*").alias("n")).selectExpr(
        "part", "shard", "coalesce(sum(n) over (partition by shard order by part rows between unbounded preceding and 1 preceding), 0) as before"
    )
    return numbered.join(F.broadcast(before), ["part", "shard"]).select("doc_id", "text", "size", "shard", (F.col("before") + F.col("within")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Places in shards of the documents of a folder of tables, with a checksum
    of each text.

    ``law`` names what shards are balanced by; ``grown_shard`` is null, as this
    law promises nothing about a further shard.
    """
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
