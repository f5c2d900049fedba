"""Find fixed phrases: words that stand together more often than apart.

Texts are cut into pieces at punctuation, and every word of a piece starts a
suffix of up to four words. Suffixes go to tasks by their leading words, so a task
sees all that begin alike, and sorts pointers to them by multikey quicksort: each
round parts every range by one word into less, equal and greater. The size of an
equal range is the count of the phrase that its suffixes share. Ranges with too
few suffixes are abandoned at once, as no phrase in them can be frequent.

Words, then pairs of words are counted first: a suffix ends before the first pair
that is infrequent, so most suffixes never travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.llm.hashing import LOWER, mix, span_hashes, text_slices, word_spans
from stratalog.llm.staged import written
from stratalog.sources.tables import read_table

UNKNOWN = "und"
MOST_WORDS = 4
LEAST_COUNT = 30
# A phrase is dropped if a longer one around it has this percentage of its count.
COVERED_PERCENT = 80
TOP = 2000
# Words of input for which the suffixes are dealt to one more group.
GROUP_WORDS = 4_000_000
BITMAP_BITS = 25
# Suffixes that a task sums up before it sends them.
HELD_SUFFIXES = 1_000_000

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BETWEEN = _BREAKS | np.isin(np.arange(256), list(b" \t"))
_KEYS = [f"w{i}" for i in range(MOST_WORDS)]


class Words:
    """The words of a run of texts with their languages."""

    def __init__(self, langs: pa.Array, data: np.ndarray, offsets: np.ndarray):
        self.data, (self.starts, self.ends) = data, word_spans(data, offsets, _BETWEEN)
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        langs = langs.fill_null(UNKNOWN).dictionary_encode()
        seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()], np.uint64)
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[self.text]
        # The same word of another language is another key; 0 stands for no word.
        self.keys = mix(span_hashes(data, self.starts, self.ends) + seeds[self.lang]) | np.uint64(1)
        breaks = np.cumsum(_BREAKS[data], dtype=np.int64)[self.starts] if len(self.starts) else np.zeros(0, np.int64)
        self.joined = (breaks[1:] == breaks[:-1]) & (self.text[1:] == self.text[:-1])

    def spelled(self, at: np.ndarray) -> pa.Array:
        sizes = self.ends[at] - self.starts[at]
        upto = np.cumsum(sizes)
        out = LOWER[self.data[np.repeat(self.starts[at] - upto + sizes, sizes) + np.arange(sizes.sum())]]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.append(0, upto).astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def _over_words(documents: DataFrame, read: Callable[[Iterator[Words]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                found = Words(batch.column(0).slice(row, len(offsets) - 1), data, offsets)
                if len(found.keys):
                    yield found

    return documents.select("lang", "text").mapInArrow(lambda batches: read(words(batches)), schema)


def _count(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of one place of each distinct key, and the number of its places."""
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return first, counts


def _signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def _words(texts: Iterator[Words]) -> Iterator[pa.RecordBatch]:
    for words in texts:
        at, counts = _count(words.keys)
        langs = words.langs.take(pa.array(words.lang[at]))
        yield pa.RecordBatch.from_arrays([_signed(words.keys[at]), langs, words.spelled(at), pa.array(counts)], ["key", "lang", "word", "n"])


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for each of 2**BITMAP_BITS residues of a column ``key``.

    Its size is fixed; the more keys, the less it filters.
    """
    bits = keys.select(
        F.expr(f"(key >> 6) & {(1 << BITMAP_BITS - 6) - 1}").alias("word"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit")
    ).groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(1 << BITMAP_BITS - 6, np.int64)
    out[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return out


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    keys = keys.view(np.int64)
    return (bits[(keys >> 6) & (len(bits) - 1)] >> (keys & 63) & 1).astype(bool)


def _pair_keys(words: Words) -> np.ndarray:
    return mix(words.keys[:-1] * np.uint64(3) + words.keys[1:])


def _pairs(frequent: np.ndarray) -> Callable[[Iterator[Words]], Iterator[pa.RecordBatch]]:
    def read(texts: Iterator[Words]) -> Iterator[pa.RecordBatch]:
        for words in texts:
            known = _marked(frequent, words.keys)
            keys = _pair_keys(words)[words.joined & known[1:] & known[:-1]]
            at, counts = _count(keys)
            yield pa.RecordBatch.from_arrays([_signed(keys[at]), pa.array(counts)], ["key", "n"])

    return read


def _suffix_rows(words: Words, frequent: np.ndarray) -> np.ndarray:
    """The keys of every suffix that starts with a frequent pair, closed by zeros.

    A suffix goes on as long as its pairs are frequent. Pairs and longer suffixes
    are rows of their own.
    """
    goes_on = np.zeros(len(words.keys) + MOST_WORDS, bool)
    goes_on[: len(words.joined)] = words.joined & _marked(frequent, _pair_keys(words))
    at = np.flatnonzero(goes_on)
    padded = np.append(words.keys, np.zeros(MOST_WORDS, np.uint64))
    suffix, there = np.zeros((len(at), MOST_WORDS), np.uint64), np.ones(len(at), bool)
    for k in range(MOST_WORDS):
        suffix[:, k] = np.where(there, padded[at + k], 0)
        there &= goes_on[at + k]
    short = suffix.copy()
    short[:, 2:] = 0
    return np.concatenate((short, suffix[suffix[:, 2] > 0]))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes of all parts with the sums of their counts."""
    rows, counts = (np.concatenate(x) for x in zip(*parts))
    whole = rows[:, 0]
    for k in range(1, MOST_WORDS):
        whole = mix(whole * np.uint64(3) + rows[:, k])
    order = np.argsort(whole)
    first = np.flatnonzero(np.append(True, np.diff(whole[order]) != 0)[: len(order)])
    return rows[order[first]], np.add.reduceat(counts[order], first) if len(first) else counts


def _packed(rows: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted suffixes as their distinct keys and compressed columns of places
    among these: a third of the rows' size."""
    keys, places = np.unique(rows, return_inverse=True)
    columns = np.concatenate((places.reshape(rows.shape).T.ravel(), counts)).astype("<u4")
    return keys.tobytes(), pa.compress(columns.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(n: int, keys: bytes, columns: bytes) -> tuple[np.ndarray, np.ndarray]:
    size = 4 * n * (MOST_WORDS + 1)
    data = np.frombuffer(pa.decompress(columns, size, "zstd", asbytes=True), np.uint8).reshape(4, -1).T
    data = np.ascontiguousarray(data).view("<u4").reshape(MOST_WORDS + 1, n)
    return np.frombuffer(keys, np.uint64)[data[:MOST_WORDS].T], data[MOST_WORDS].astype(np.int64)


def _suffixes(frequent: np.ndarray, groups: int) -> Callable[[Iterator[Words]], Iterator[pa.RecordBatch]]:
    """Suffixes, packed by the group that sorts them: pairs go by two leading words,
    longer ones by three, so that what follows a very common pair is spread."""

    def dealt(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        rows, counts = _merged(parts)
        group = mix(rows[:, 0] + mix(rows[:, 1] + mix(rows[:, 2]))) % np.uint64(groups)
        order = np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0], group))
        rows, counts, group = rows[order], counts[order], group[order]
        bounds = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)) if len(group) else np.zeros(1, np.int64)
        packs = [_packed(rows[a:b], counts[a:b]) for a, b in zip(bounds, bounds[1:])]
        return pa.RecordBatch.from_arrays(
            [_signed(group[bounds[:-1]]), pa.array(np.diff(bounds)), pa.array([k for k, _ in packs], pa.binary()), pa.array([c for _, c in packs], pa.binary())],
            ["group", "n", "keys", "columns"],
        )

    def read(texts: Iterator[Words]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for words in texts:
            rows = _suffix_rows(words, frequent)
            parts.append(_merged([(rows, np.ones(len(rows), np.int64))]))
            held += len(parts[-1][0])
            if held > HELD_SUFFIXES:
                yield dealt(parts)
                parts, held = [], 0
        if parts:
            yield dealt(parts)

    return read


def equal_ranges(rows: np.ndarray, sizes: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort pointers to ``rows`` by multikey quicksort, and yield the equal ranges.

    Each row holds the keys of a suffix, closed by zeros, and stands for ``sizes``
    equal ones. Yields depth, one row of each range whose first ``depth`` keys are
    equal, and how many suffixes it has, for ranges of ``least`` and more.
    """
    pointers, starts, depth = np.arange(len(rows)), np.zeros(min(len(rows), 1), np.int64), np.zeros(min(len(rows), 1), np.int64)
    while len(pointers):
        # All ranges are parted at once, each by the key of its middle pointer.
        lengths = np.diff(np.append(starts, len(pointers)))
        owner = np.repeat(np.arange(len(starts)), lengths)
        keys = rows[pointers, depth[owner]]
        pivots = keys[starts + lengths // 2][owner]
        side = 3 * owner + (keys >= pivots) + (keys > pivots)
        order = np.argsort(side, kind="stable")
        pointers, side = pointers[order], side[order]
        starts = np.flatnonzero(np.append(True, side[1:] != side[:-1]))
        totals = np.add.reduceat(sizes[pointers], starts)
        side = side[starts]
        equal, depth = side % 3 == 1, depth[side // 3]
        # A range whose shared key is no word has come to the end of its suffixes.
        equal_word = rows[pointers[starts], depth] > 0
        frequent = (totals >= least) & (~equal | equal_word)
        depth = depth + equal
        for d in range(1, rows.shape[1] + 1):
            found = frequent & equal & (depth == d)
            if found.any():
                yield d, pointers[starts[found]], totals[found]
        alive = frequent & (depth < rows.shape[1])
        lengths = np.diff(np.append(starts, len(pointers)))
        pointers, lengths, depth = pointers[np.repeat(alive, lengths)], lengths[alive], depth[alive]
        starts = np.cumsum(lengths) - lengths


def _sorted(least: int) -> Callable[[pa.Table], pa.Table]:
    def count(group: pa.Table) -> pa.Table:
        rows, sizes = _merged([_unpacked(*(x.as_py() for x in pack)) for pack in zip(group["n"], group["keys"], group["columns"])])
        out, counts = [], []
        for part, depths in ((rows[:, 2] == 0, (2,)), (rows[:, 2] > 0, range(3, MOST_WORDS + 1))):
            for depth, at, totals in equal_ranges(rows[part], sizes[part], least):
                if depth in depths:
                    phrase = rows[part][at]
                    phrase[:, depth:] = 0
                    out.append(phrase)
                    counts.append(totals)
        phrases = np.concatenate(out) if out else np.zeros((0, MOST_WORDS), np.uint64)
        return pa.table([*(_signed(phrases[:, k].copy()) for k in range(MOST_WORDS)), pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64))], [*_KEYS, "a"])

    return count


def frequent_phrases(documents: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """The phrases of one to four words that occur ``least`` times or more in a
    language, as ``lang``, ``phrase``, ``words`` (their number) and ``a`` (their
    count), and the number of all words ``n`` of each ``lang``."""
    words = written(_over_words(documents, _words, "key long, lang string, word string, n long").groupBy("key", "lang", "word").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    known = words.where(F.col("n") >= least)
    pairs = _over_words(documents, _pairs(bitmap(known)), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    groups = (words.agg(F.sum("n")).first()[0] or 0) // GROUP_WORDS + 1
    schema = ", ".join(f"{k} long" for k in _KEYS)
    suffixes = _over_words(documents, _suffixes(bitmap(pairs), groups), "group long, n long, keys binary, columns binary")
    found = written(suffixes.groupBy("group").applyInArrow(_sorted(least), f"{schema}, a long"), "phrases")

    spelled = found.select("a", F.struct(*_KEYS).alias("id"), F.posexplode(F.filter(F.array(*_KEYS), lambda k: k != 0)).alias("at", "key"))
    spelled = spelled.join(known.select("key", "lang", "word"), "key").groupBy("id", "lang", "a").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("parts"))
    phrases = spelled.select("lang", F.array_join("parts.word", " ").alias("phrase"), F.size("parts").alias("words"), "a")
    return known.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), F.col("n").alias("a")).union(phrases), totals


def _exact(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The strongest phrases of two to four words of each language.

    Words are parted by spaces and tabs, texts by the marks ``.,;:!?`` and line
    ends; A-Z count as a-z. A phrase that occurs ``a`` times is cut where it holds
    together least: with ``l`` and ``r`` occurrences of its two parts the score is
    2,000,000 * a / (l + r), rounded down. Phrases that mostly occur within one
    longer phrase are dropped.

    Returns ``lang`` (``und`` for null), ``rank`` from 1 to ``top``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``. Ties go to
    the more frequent, then the alphabetically first phrase. Null and empty texts
    have no words, repeated rows count each, and other columns are ignored.
    """
    all_phrases, totals = frequent_phrases(documents, least)
    phrases = written(all_phrases, "phrases-spelled")
    longer = phrases.where("words > 1").withColumn("parts", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("parts", start, size), " ")

    cuts = longer.select("lang", "phrase", "a", "words", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    count = lambda name, side: phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    cuts = cuts.join(count("l", "left"), ["lang", "left"]).join(count("r", "right"), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr("cast(2000000 as decimal(38,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(parts, i, m), ' '))))")
    inner = longer.where("words > 2").select("lang", F.explode(F.array_distinct(spans)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = F.col("around").isNull() | (100 * _exact(F.col("around")) < COVERED_PERCENT * _exact(F.col("a")))
    left = scored.join(inner, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = left.selectExpr("*", "row_number() over (partition by lang order by score desc, a desc, phrase) as rank").where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of all documents of a folder of tables."""
    return collocations(read_table(spark, folder, "documents"))
