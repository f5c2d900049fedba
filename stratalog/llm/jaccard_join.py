"""Near-duplicate documents by an exact Jaccard join over word shingles.

Every text becomes the set of its five-word shingles. Shingles are dealt over
the parts of a parity sketch: a shingle flips one bit of its part, so two
sketches differ in at most as many places as the sets do, and two sets that
differ in d shingles leave all but d parts untouched. The number of parts of a
size band exceeds the largest difference that the threshold allows there, so
similar sets always share an untouched part, and an equality join on parts
finds every similar pair. As they share more parts than one, each set may leave
out that many of its most frequent parts, which takes passages that many
documents quote out of the join. A short sketch prunes candidates by its
Hamming distance, and the rest are verified on the full sets.

Equal sets are collapsed to one node before the join. Similar nodes are merged
into groups through one leader per part, round by round; only nodes that this
leaves apart are compared with each other. Groups of copies thus cost a row per
copy, not a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.llm.graph import components, tree_roots
from stratalog.llm.hashing import mix, text_slices, word_hashes
from stratalog.llm.staged import small_batches
from stratalog.sources.tables import read_table

SHINGLE_WORDS = 5
# Sets below 2**SINGLE_BITS shingles use one part per shingle.
SINGLE_BITS = 7
# Parts of a band, per shingle of its smallest set. A band spans a factor of
# two; at a similarity of 0.8 its sets differ in at most half its smallest size.
PARTS_PER_SHINGLE = 0.6
MIN_PERCENT = 80
SKETCH_WORDS = 32
BITMAP_BITS = 25
# Parts that a task hands on at once.
HELD_PARTS = 250_000

_COEFFS = mix(np.arange(11, 11 + SHINGLE_WORDS, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row, sorted distinct shingle hashes)`` for every text."""
    for first, data, offsets in text_slices(texts):
        words, bounds = word_hashes(data, offsets)
        n = max(len(words) - SHINGLE_WORDS + 1, 0)
        grams = np.zeros(n, np.uint64)
        for j, c in enumerate(_COEFFS):
            grams += words[j : j + n] * c
        grams = mix(grams)
        for i in range(len(bounds) - 1):
            a, b = bounds[i], bounds[i + 1]
            if b - a >= SHINGLE_WORDS:
                yield first + i, np.unique(grams[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                whole = (words[a:b] * _COEFFS[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield first + i, mix(np.array([whole], np.uint64))
            else:
                yield first + i, np.zeros(0, np.uint64)


def fingerprint(grams: np.ndarray) -> int:
    """One signed 64-bit value for a set."""
    both = np.array([grams.sum(dtype=np.uint64) ^ np.uint64(len(grams)), np.bitwise_xor.reduce(grams)], np.uint64)
    return int((mix(both) * np.array([1, 3], np.uint64)).sum(dtype=np.uint64).view(np.int64))


def part_keys(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the non-empty sketch parts of a set, for its own size band and,
    if smaller partners can lie there, for the band below; and for each key
    64 * spare + band, where spare is the number of parts that every similar
    set shares beyond the first."""
    n = len(grams)
    band = n.bit_length() - 1
    keys, roles = [], []
    for level in (band, band - 1):
        if level < band and (level < 0 or 0.8 * n >= 1 << band):
            continue
        seed = np.uint64((level + 1) << 40)
        if level < SINGLE_BITS:
            keys.append(mix(grams ^ mix(np.array([seed]))))
        else:
            parts = np.uint64(int(PARTS_PER_SHINGLE * (1 << level)) + 1)
            part = ((grams >> np.uint64(32)) * parts) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            flips = np.bitwise_xor.reduceat(mix(grams + seed), first)
            keys.append(mix(flips ^ mix(part[first] + seed)))
        # A similar set differs in at most a quarter of this one's shingles.
        spare = max(len(keys[-1]) - n // 4 - 1, 0)
        roles.append(np.full(len(keys[-1]), 64 * spare + level))
    return np.concatenate(keys), np.concatenate(roles)


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """A sketch of 64 * SKETCH_WORDS bits; each shingle flips one bit."""
    bits = np.bincount((mix(grams) >> np.uint64(20)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for row, grams in shingle_sets(batch.column(1)):
            if len(grams):
                sizes[row], prints[row] = len(grams), fingerprint(grams)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.array(prints), batch.column(2)], ["doc_id", "n_shingles", "node", "text_hash"]
        )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    parts, held = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], ["part", "node", "role"])

    for texts in batches:
        for _, grams in shingle_sets(texts.column(0)):
            # Copies within a task add nothing; sets too small to differ are
            # similar only if equal.
            if len(grams) < 4 or (node := fingerprint(grams)) in seen:
                continue
            seen.add(node)
            key, role = part_keys(grams)
            parts.append((key.view(np.int64), np.full(len(key), node, np.int64), role))
            held += len(key)
            if held > HELD_PARTS:
                yield batch()
                parts, held = [], 0
    if parts:
        yield batch()


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bit for each of 2**BITMAP_BITS residues of a column ``text_hash``.

    Its size is fixed; the more hashes, the less it filters.
    """
    words = hashes.select(
        F.expr(f"(text_hash >> 6) & {(1 << BITMAP_BITS - 6) - 1}").alias("word"), F.expr("shiftleft(1L, cast(text_hash & 63 as int))").alias("bit")
    ).groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(1 << BITMAP_BITS - 6, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out


def _sets_of(wanted: np.ndarray):
    """A reader of the full sets and sketches of texts whose hash may be wanted."""
    names = ["node", "grams", *(f"s{i}" for i in range(SKETCH_WORDS))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            hashes = batch.column(1).to_numpy()
            bits = wanted[(hashes >> 6) & (len(wanted) - 1)] >> (hashes & 63) & 1
            rows = [i for i in np.flatnonzero(bits).tolist() if not (hashes[i] in seen or seen.add(hashes[i]))]
            for first in range(0, len(rows), 500):
                found = [g for _, g in shingle_sets(batch.column(0).take(pa.array(rows[first : first + 500]))) if len(g)]
                if not found:
                    continue
                sketches = np.array([parity_sketch(g) for g in found])
                grams = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum([len(g) for g in found]))), pa.int32()),
                    pa.array(np.concatenate(found).view(np.int64)),
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array([fingerprint(g) for g in found]), grams, *(pa.array(sketches[:, i]) for i in range(SKETCH_WORDS))], names
                )

    return read


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``pairs`` whose nodes ``a`` and ``b`` have full sets that reach the threshold."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("grams").alias(f"grams_{name}"))
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    union = F.size("grams_a") + F.size("grams_b") - shared
    return joined.where(100 * shared >= MIN_PERCENT * union).select(*pairs.columns)


# Whether sketches x and y allow a similarity of 0.8: the sets then differ in at
# most a ninth of their summed sizes, and neither is over 5/4 of the other.
DISTANCE = "(" + " + ".join(f"bit_count(x.s{i} ^ y.s{i})" for i in range(SKETCH_WORDS)) + ")"
CLOSE = f"9 * {DISTANCE} <= x.n + y.n and 5 * x.n >= 4 * y.n and 5 * y.n >= 4 * x.n"


def _sketches(sets: DataFrame, name: str, key: str) -> DataFrame:
    sketch = F.struct(F.size("grams").alias("n"), *(f"s{i}" for i in range(SKETCH_WORDS)))
    return sets.select(F.col("node").alias(key), sketch.alias(name))


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.8 or more.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles) and ``component_id``,
    the smallest doc_id reachable by links, one row per input row. A text with
    fewer than five words is one shingle; null, empty and blank texts have none
    and link with nothing. Rows without a doc_id take part, but never name a
    group. Repeated rows are copies of each other. Other columns are ignored.
    """
    with small_batches(documents.sparkSession):
        return _components(documents)


def _components(documents: DataFrame) -> DataFrame:
    docs = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signatures = docs.mapInArrow(_signatures, "doc_id long, n_shingles long, node long, text_hash long").checkpoint()

    # Parts that at least two nodes share, without the most frequent ones that a
    # node can spare.
    by_part = "over (partition by part)"
    shared = (
        docs.select("text").mapInArrow(_parts, "part long, node long, role long")
        .selectExpr("*", f"count(*) {by_part} as rows", f"min(node) {by_part} as least", f"max(node) {by_part} as last")
        .where("least <> last").groupBy("part", "node", "role").agg(F.max("rows").alias("rows"))
        .selectExpr("*", "row_number() over (partition by node, role order by rows desc, part) as place")
        .where("place > role div 64")
        .selectExpr("part", "node", f"min(node) {by_part} as least", f"max(node) {by_part} as last")
        .where("least <> last").select("part", "node").checkpoint()
    )
    # The full sets of the nodes that share parts, read again from one text each.
    # A bitmap of their hashes keeps all other texts where they are.
    nodes = shared.select("node").distinct()
    wanted = signatures.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("text_hash").alias("text_hash"))
    sets = (
        docs.select("text", "text_hash")
        .mapInArrow(_sets_of(_bitmap(wanted)), "node long, grams array<long>, " + ", ".join(f"s{i} long" for i in range(SKETCH_WORDS)))
        .join(nodes, "node", "left_semi").dropDuplicates(["node"]).checkpoint()
    )

    # Every part has a leader, a node of the group with the least root. A group is
    # compared with each group that leads it, by the pair with the closest
    # sketches, and joins the least one that is similar, so the links form trees.
    # Rounds go on while groups merge: a cluster costs links, not pairs. Parts
    # that lie in one group have done their work.
    placed, trees = shared.selectExpr("part", "node", "node as root"), None
    while True:
        led = placed.selectExpr("*", f"min(struct(root, node)) {by_part} as leader").where("leader.root <> root")
        offers = led.select("root", "node", F.col("leader.root").alias("parent"), F.col("leader.node").alias("leader")).distinct()
        offers = offers.join(_sketches(sets, "x", "node"), "node").join(_sketches(sets, "y", "leader"), "leader").where(CLOSE)
        gap = F.expr(f"{DISTANCE} / (x.n + y.n)").alias("gap")
        best = offers.groupBy("root", "parent").agg(F.min_by(F.struct("node", "leader"), F.struct(gap, "node", "leader")).alias("pair"))
        pairs = best.select(F.col("pair.node").alias("a"), F.col("pair.leader").alias("b"), "root", "parent")
        found = _similar(pairs, sets).groupBy(F.col("root").alias("node")).agg(F.min("parent").alias("parent")).checkpoint()
        if found.isEmpty():
            break
        tops = tree_roots(found)
        trees = tops if trees is None else trees.union(tops)
        placed = (
            placed.join(tops.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
            .select("part", "node", F.coalesce("top", "root").alias("root"))
            .selectExpr("*", f"min(root) {by_part} as low", f"max(root) {by_part} as high")
            .where("low <> high").select("part", "node", "root").checkpoint()
        )

    # What still shares a part with another group is compared directly, as far
    # as the sketches leave it open.
    x = placed.join(_sketches(sets, "x", "node"), "node").select("part", F.col("node").alias("a"), F.col("root").alias("root_a"), "x")
    y = placed.join(_sketches(sets, "y", "node"), "node").select("part", F.col("node").alias("b"), F.col("root").alias("root_b"), "y")
    rest = _similar(x.join(y, "part").where(f"root_a < root_b and {CLOSE}").select("a", "b", "root_a", "root_b").distinct(), sets)
    tops = components(rest.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))).where("node <> root")
    groups = tree_roots((tops if trees is None else trees.union(tops)).withColumnRenamed("root", "parent"))

    labels = (
        signatures.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
        .join(groups, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "least")
    )
    named = labels.groupBy("root").agg(F.min("least").alias("component_id"))
    names = labels.join(named, "root").select("node", "component_id")
    grouped = signatures.where("n_shingles > 0").join(names, "node").select("doc_id", "n_shingles", "component_id")
    return grouped.union(signatures.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents of a folder of tables."""
    return near_duplicate_components(read_table(spark, folder, "documents"))


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one that names the group.

    Repeated rows (same doc_id and text) become one. Rows without a doc_id
    can't name a group; they stay, once per text.
    """
    groups = near_duplicate_components(documents.where("doc_id is not null"))
    # The dropped ids are few, so texts can stay where they are.
    left = documents.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = documents.groupBy("doc_id").count().where("doc_id is null or count > 1")
    return (left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])).select(documents.columns)
