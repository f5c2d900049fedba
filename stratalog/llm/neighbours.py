"""Approximate nearest neighbours with shifted space-filling curves.

Vectors are projected to a few random directions, and the place of a projection
on a Hilbert curve orders them so that near vectors tend to stand near each
other. Several projections, each with its own shift, give several orderings.
In each, a query is compared with the blocks around its own place, and the
nearest candidates of all orderings are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.sources.tables import read_table

NEAREST = 20
QUERY_STEP = 20
CURVES = 8
DIMENSIONS, BITS = 6, 7
# An ordering has this many blocks, or more where blocks would outgrow a task.
# A query sees its own block and REACH on either side, which is about a third of
# an ordering: vectors without clusters need that for a recall above 0.9.
BLOCKS, REACH = 16, 2
BLOCK_ROWS = 50_000
# Tables up to this size are one block, so every pair is compared.
WHOLE_ROWS = 4096
# Scores that a task holds at once.
HELD_SCORES = 4_000_000


def hilbert_place(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of rows of non-negative grid coordinates.

    Follows the transposed-index method of J. Skilling (2004).
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            swap = np.where(x[i] & q, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(x[i] & q, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            place = (place << 1) | ((x[i] >> b) & 1)
    return place


def _spread(ids: np.ndarray, curve: int) -> np.ndarray:
    """Fractions from ids, in an order of its own for every curve (the mixer of SplitMix64)."""
    x = ids.astype(np.uint64) + np.uint64((curve + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return ((x ^ x >> np.uint64(31)) >> np.uint64(44)).astype(np.float64) / (1 << 20)


def _places(vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A place per vector and curve. A fraction from the id spreads equal vectors,
    so that a query meets other copies on every curve."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = np.empty((len(vectors), CURVES))
    for c in range(CURVES):
        rng = np.random.default_rng(c)
        flat = units @ rng.normal(size=(vectors.shape[1], DIMENSIONS)) + rng.uniform(-0.5, 0.5, DIMENSIONS)
        cells = np.clip((flat + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1)
        out[:, c] = hilbert_place(cells) + _spread(ids, c)
    return out


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` largest inner products of each query, ties to the smaller id."""
    found = []
    step = max(HELD_SCORES // max(len(vectors), 1), 1)
    for at in range(0, len(queries), step):
        rough = queries[at : at + step] @ vectors.T
        rough[query_ids[at : at + step, None] == ids[None]] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rough), -np.inf)
        for i, row in enumerate(rough):
            near = np.flatnonzero((row >= least[i] - 1e-9 * (1 + abs(least[i]))) & (row > -np.inf) if np.isfinite(least[i]) else row > -np.inf)
            # Summed anew in a fixed order, so that equal vectors have equal scores.
            score = (vectors[near] * queries[at + i]).sum(1)
            best = np.lexsort((ids[near], -score))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[at + i], "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(embeddings: DataFrame, query_step: int = QUERY_STEP, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest rows found for every row whose vec_id is divisible by
    ``query_step``, by largest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest
    first, ties to the smaller vec_id. A row is never its own neighbour. Rows
    without a vec_id, and vectors that are null, empty or zero or hold null or
    non-finite components, take no part; nor do vectors of another length than
    the most common one. Of repeated ids one row counts. Other columns are
    ignored. Tables of up to 4096 rows are compared as a whole, so the result is
    exact there.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = embeddings.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))
    valid = valid.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    sizes = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("embedding") == sizes["n"]).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ids = batch.column(0).to_numpy()
                places = _places(batch.column(1).flatten().to_numpy().reshape(len(batch), -1), ids)
                yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(places[:, c]) for c in range(CURVES))], ["vec_id", "embedding", *(f"c{c}" for c in range(CURVES))])

    placed = valid.mapInArrow(place, "vec_id long, embedding array<double>, " + ", ".join(f"c{c} double" for c in range(CURVES))).checkpoint()
    whole = sizes["count"] <= WHOLE_ROWS
    blocks = 1 if whole else max(BLOCKS, -(-sizes["count"] // BLOCK_ROWS))
    reach = -(-blocks * REACH // BLOCKS)
    curves = 1 if whole else CURVES
    cuts = placed.select(*(F.percentile_approx(f"c{c}", [i / blocks for i in range(1, blocks)], 10 * blocks) for c in range(curves))).first() if blocks > 1 else [[]]

    def block(c: int):
        return F.size(F.filter(F.array(*map(F.lit, cuts[c])).cast("array<double>"), lambda cut: F.col(f"c{c}") > cut))

    orders = placed.select("vec_id", "embedding", F.explode(F.array(*(F.struct(F.lit(c).alias("curve"), block(c).alias("block")) for c in range(curves)))).alias("o"))
    orders = orders.select("o.curve", "o.block", "vec_id", "embedding")
    # Near the ends of a curve the window moves inwards and keeps its width.
    first = F.greatest(F.least(F.col("block") - reach, F.lit(blocks - 2 * reach - 1)), F.lit(0))
    asked = orders.where(F.col("vec_id") % query_step == 0).select(
        "curve", F.explode(F.sequence(first, F.least(first + 2 * reach, F.lit(blocks - 1)))).alias("block"), "vec_id", "embedding"
    )

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(
            np.stack(queries["embedding"]), queries["vec_id"].to_numpy(), np.stack(vectors["embedding"]), vectors["vec_id"].to_numpy(), k
        )

    found = asked.groupBy("curve", "block").cogroup(orders.groupBy("curve", "block")).applyInPandas(compare, "query_id long, vec_id long, score double")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return merged.selectExpr(
        "query_id", "row_number() over (partition by query_id order by score desc, vec_id) as rank", "vec_id", "score"
    ).where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours in the embeddings of a folder of tables."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"))
