"""Find benchmark passages in documents, with a few edits allowed.

Texts are reduced to lower-case letters and digits of any script. An occurrence of a passage
of m characters with at most k edits shares at least m - q + 1 - q * k of its
q-grams with the document, all near one diagonal (place in the document minus
place in the passage). Shared q-grams are counted in overlapping diagonal
bands; bands that reach the bound are verified by a banded alignment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.llm.hashing import text_slices
from stratalog.llm.staged import written
from stratalog.sources.tables import read_table

# A q-gram is eight bytes, read as one integer.
Q = 8
# Edits allowed, as a share of a passage's characters.
EDIT_SHARE = 0.08
# Longer items are searched in pieces, so that a quoted part is found as well.
PIECE = 100
# Shorter items must stand in a text without any edit.
EDITABLE = 30
# Items below this many letters are common phrases, whose use proves no leak.
SHORTEST = 16
# Items are taken in blocks of about this many bytes.
BLOCK_BYTES = 4_000_000

_LOOKUP_BITS = 20
_KEEP = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def letters(texts: pa.Array):
    """Yield ``(first row, kept bytes, offsets)`` for runs of texts."""
    lowered = pc.utf8_lower(texts.fill_null("").cast(pa.large_string()))
    lowered = pc.replace_substring_regex(lowered, r"[^\x00-\x7f\p{L}\p{M}\p{N}]+", "")
    for first, data, offsets in text_slices(lowered):
        keep = _KEEP[data]
        before = np.zeros(len(data) + 1, np.int64)
        np.cumsum(keep, out=before[1:])
        yield first, data[keep], before[offsets]


def _grams(data: np.ndarray) -> np.ndarray:
    """All runs of eight bytes as integers."""
    data = np.ascontiguousarray(data)
    return np.ndarray((max(len(data) - Q + 1, 0),), "<u8", data, strides=(1,)).astype(np.uint64)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _LOOKUP_BITS)


def edits_within(piece: np.ndarray, region: np.ndarray, budget: int) -> int | None:
    """Fewest edits that turn ``piece`` into a part of ``region``; None over budget.

    The part may start at any of the places that ``region`` is longer than
    ``piece``; the alignment stays within the band of these diagonals.
    """
    width = len(region) - len(piece) + 1
    steps = np.arange(width)
    row = np.zeros(width + 1, np.int64)
    row[-1] = len(piece) + 1  # beyond the band
    for i, c in enumerate(piece):
        best = np.minimum(row[:-1] + (region[i : i + width] != c), row[1:] + 1)
        row[:-1] = np.minimum.accumulate(best - steps) + steps
        if row[:-1].min() > budget:
            return None
    return int(row[:-1].min())


def _budgets(sizes: np.ndarray) -> np.ndarray:
    return np.where(sizes < EDITABLE, 0, sizes * EDIT_SHARE).astype(np.int64)


@dataclass(frozen=True)
class PassageIndex:
    """Q-grams of a block of benchmark items, ready to ship to tasks."""

    items: list
    pieces: list[np.ndarray]
    piece_item: np.ndarray
    grams: np.ndarray
    places: np.ndarray
    piece_of: np.ndarray

    @staticmethod
    def build(ids: list, texts: list[str]) -> PassageIndex:
        pieces, owner = [], []
        for first, data, offsets in letters(pa.array(texts, pa.string())):
            for i in range(len(offsets) - 1):
                text = data[offsets[i] : offsets[i + 1]]
                if len(text) < SHORTEST:
                    continue
                last = max(len(text) - PIECE, 0)
                for at in sorted({*range(0, last, PIECE // 2), last}):
                    pieces.append(text[at : at + PIECE].copy())
                    owner.append(first + i)
        grams = [_grams(p) for p in pieces]
        every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        sizes = [len(g) for g in grams]
        places = np.concatenate([np.arange(n) for n in sizes]) if grams else np.zeros(0, np.int64)
        return PassageIndex(ids, pieces, np.array(owner, np.int64), every[order], places[order], np.repeat(np.arange(len(pieces)), sizes)[order])

    def find(self, data: np.ndarray, offsets: np.ndarray, lookup: np.ndarray) -> dict[tuple[int, int], int]:
        """Fewest edits by ``(text, item)`` over the texts of a slice."""
        grams = _grams(data)
        at = np.flatnonzero(lookup[_slot(grams)])
        low = np.searchsorted(self.grams, grams[at], "left")
        times = np.searchsorted(self.grams, grams[at], "right") - low
        at, low, times = at[times > 0], low[times > 0], times[times > 0]
        if not len(at):
            return {}
        hit = np.repeat(low - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
        place = np.repeat(at, times)
        # Bands are as wide as the largest budget and start every half width.
        half = int(PIECE * EDIT_SHARE) + 1
        band = (place - self.places[hit] + PIECE) // half
        key = np.concatenate([band, band - 1]) * len(self.pieces) + np.tile(self.piece_of[hit], 2)
        keys, counts = np.unique(key, return_counts=True)
        sizes = np.array([len(p) for p in self.pieces])
        piece = keys % len(self.pieces)
        budget = _budgets(sizes)
        enough = counts >= (sizes - Q + 1 - Q * budget)[piece]
        found: dict[tuple[int, int], int] = {}
        for k, p in zip(keys[enough], piece[enough]):
            start = int(k // len(self.pieces)) * half - PIECE
            middle = min(max(start + half + sizes[p] // 2, 0), len(data) - 1)
            text = int(np.searchsorted(offsets, middle, "right")) - 1
            # What lies outside the text matches nothing.
            first, last = start - budget[p], start + 2 * half + sizes[p] + budget[p]
            inside = data[max(first, offsets[text]) : min(last, offsets[text + 1])]
            region = np.full(last - first, 256, np.int16)
            region[max(offsets[text] - first, 0) :][: len(inside)] = inside
            edits = edits_within(self.pieces[p], region, int(budget[p]))
            if edits is not None:
                pair = (text, int(self.piece_item[p]))
                found[pair] = min(edits, found.get(pair, edits))
        return found


def finder(index: PassageIndex, item_type: str = "long"):
    """A column function of texts, giving the items found in each with their edits."""

    @F.arrow_udf(f"array<struct<item_id: {item_type}, edits: int>>")
    def find(texts: pa.Array) -> pa.Array:
        lookup = np.zeros(1 << _LOOKUP_BITS, bool)
        lookup[_slot(index.grams)] = True
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, data, offsets in letters(texts):
            for (text, item), edits in sorted(index.find(data, offsets, lookup).items()):
                rows[first + text].append({"item_id": index.items[item], "edits": edits})
        kind = pa.int64() if item_type == "long" else pa.string()
        return pa.array(rows, pa.list_(pa.struct([("item_id", kind), ("edits", pa.int32())])))

    return find


def finders(benchmark: DataFrame) -> Iterator[tuple[bool, Callable]]:
    """Column functions that together search all items of ``benchmark``, each with
    whether it is the only one.

    Items are read in blocks of bounded size, so a benchmark of any length works;
    each block is one more pass over the documents, and only one is held at a time.
    """
    kind = "long" if dict(benchmark.dtypes)["item_id"] in ("tinyint", "smallint", "int", "bigint") else "string"
    items = benchmark.where("text is not null").select(F.col("item_id").cast(kind), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).distinct().collect()
        yield blocks == 1, finder(PassageIndex.build([r["item_id"] for r in rows], [r["text"] for r in rows]), kind)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document that holds a benchmark item, or a piece of 100 letters of
    a longer one, with at most 8 % of its letters edited.

    Returns ``doc_id``, ``item_id`` and ``edits`` (fewest in any piece), one row
    per document row and item. Case, spaces and punctuation don't count. Null
    and empty texts hold nothing. Items of 16 to 29 letters must stand there
    unedited, and shorter ones are not searched.
    Repeated rows are reported each; other columns are ignored.
    """
    leaks = None
    for only, find in finders(benchmark):
        part = documents.select("doc_id", F.explode(find("text")).alias("leak"))
        part = part if only else written(part, "leaks")
        leaks = part if leaks is None else leaks.union(part)
    return leaks.select("doc_id", "leak.item_id", "leak.edits")


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, as ``benchmark_leaks`` finds them.

    Null and empty texts stay, as do repeated rows.
    """
    for only, find in finders(benchmark):
        documents = documents.where(F.size(find("text")) == 0)
        documents = documents if only else written(documents, "unleaked")
    return documents


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of a folder of tables."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
