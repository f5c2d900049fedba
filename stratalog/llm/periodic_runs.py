"""Find words that a text repeats periodically, such as looping generated text.

Every stretch of L words, for L = 1, 2, 4, ..., gets a name (the dictionary of
basic factors), made from the names of its halves. A repetition with period p
shows at the length L with L/2 < p <= L: from its start on, the next occurrence
of each stretch lies exactly p words later, as two smaller steps would make the
period smaller. Positions with the same step thus form unbroken series, and each
maximal series is one run with its smallest period and exact ends. Only stretches
that occur again keep their names, so longer lengths cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.llm.hashing import mix, span_hashes, text_slices, word_spans

# A run repeats its period this often at least, and has this many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6

_SPACE = 0x20


def find_runs(words: np.ndarray, last: np.ndarray, repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> np.ndarray:
    """Runs as rows of start, length and period, ordered by start and period.

    ``words`` are distinct 64-bit values of the words of many texts, equal only
    within a text; ``last`` is the end of each word's text. ``repeats`` must be 3
    or more.
    """
    names, at, size, found = words, np.arange(len(words)), 1, [np.zeros((0, 3), np.int64)]
    while len(at):
        order = np.argsort(names[at], kind="stable")
        place, name = at[order], names[at[order]]
        again = name[1:] == name[:-1]
        step = np.diff(place)
        fits = again & (step <= size) & (2 * step > size)
        first = np.zeros(len(words), np.int64)
        first[place[:-1][fits]] = step[fits]
        series = np.flatnonzero(first)
        if len(series):
            new = np.concatenate(([True], (np.diff(series) != 1) | (np.diff(first[series]) != 0)))
            starts = np.flatnonzero(new)
            period = first[series[starts]]
            length = np.diff(np.append(starts, len(series))) - 1 + period + size
            long = length >= np.maximum(least, repeats * period)
            found.append(np.stack((series[starts], length, period), 1)[long])
        # Twice as long stretches can only recur where both halves do.
        recurs = np.zeros(len(words), bool)
        recurs[place[1:][again]] = recurs[place[:-1][again]] = True
        at = np.flatnonzero(recurs)
        at = at[at + 2 * size <= last[at]]
        at = at[recurs[at + size]]
        longer = np.zeros(len(words), np.uint64)
        longer[at] = mix(names[at] * np.uint64(3) + names[at + size])
        names, size = longer, 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """For each of ``texts`` texts, its words (spans of ``data``) joined by one space."""
    more = np.append(text[1:] == text[:-1], False)[: len(text)]
    sizes = ends - starts + more
    upto = np.cumsum(sizes)
    out = np.append(data, np.uint8(0))[np.repeat(starts - upto + sizes, sizes) + np.arange(sizes.sum())]
    out[upto[more] - 1] = _SPACE
    bounds = np.append(0, upto)[np.searchsorted(text, np.arange(texts + 1))]
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def periodic_runs(documents: DataFrame, repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> DataFrame:
    """Find all runs of every text, and drop their repeated words.

    A run is a longest possible stretch of words that repeats with a smallest
    period, ``repeats`` times (3 or more) and over ``least`` words at least.
    Words are parted by ASCII white space and compared as written.

    Returns ``doc_id``, ``runs`` (an array of start word from 0, length and
    period in words, by start, then period) and ``text``: the words joined by one
    space, without those that lie in a run behind its first period. One row per
    input row, repeated rows too; null, empty and blank texts have no runs and an
    empty text. Other columns are ignored.
    """
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                starts, ends = word_spans(data, offsets)
                bounds = np.searchsorted(starts, offsets)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
                words = mix(span_hashes(data, starts, ends, fold=False) + mix(text.astype(np.uint64) + np.uint64(1)))
                runs = find_runs(words, bounds[text + 1], repeats, least)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(change)[:-1] == 0
                texts = _joined(data, starts[kept], ends[kept], text[kept], len(offsets) - 1)
                owner = np.searchsorted(bounds, runs[:, 0], "right") - 1
                fields = [runs[:, 0] - bounds[owner], runs[:, 1], runs[:, 2]]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(len(offsets))), pa.int32()), pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(kind))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(offsets) - 1), lists, texts], ["doc_id", "runs", "text"]
                )

    kept_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id {kept_type}, runs array<struct<start: long, length: long, period: long>>, text string")


def runs_report(documents: DataFrame) -> DataFrame:
    """The number of runs of every text, its longest run (the first one of equal
    length), and checksums of all runs and of the text without repetitions."""
    found = periodic_runs(documents)
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[x].cast("string") for x in ("start", "length", "period"))))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("minus"))))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), lines.alias("lines"), "text")
    return rows.select(
        "doc_id", "n_runs",
        (-F.col("top.back")).alias("start"), F.col("top.length").alias("length"), (-F.col("top.minus")).alias("period"),
        F.expr("1000 * top.length div -top.minus").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("lines", lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
