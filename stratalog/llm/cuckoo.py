"""An index of live text digests: cuckoo filters in front of stored keys.

Digests are dealt over buckets. A bucket keeps the digests themselves with the
number of live rows of each, and a cuckoo filter of short fingerprints. Most new
texts miss the filter, which proves them new; only hits are verified against the
stored keys. Rows can be withdrawn again, which a Bloom filter can't do. A filter
that overflows is rebuilt at twice its size from the bucket's keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.llm.hashing import mix
from stratalog.llm.staged import written

# Rows for which an index gets one bucket.
BUCKET_ROWS = 1 << 16
SLOTS = 4
MAX_MOVES = 200
# Share of the slots in use at which a filter is enlarged.
FULL = 0.9
DIGEST_BYTES = 32
INDEX = "bucket long, slots binary, digests binary, live array<long>"
CHANGES = "bucket long, digest binary, rows long"


class CuckooFilter:
    """Fingerprints of 64-bit hashes in rows of four slots, each in one of two rows."""

    def __init__(self, slots: np.ndarray | int):
        self.slots = np.zeros((slots, SLOTS), np.uint32) if isinstance(slots, int) else slots

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint (never 0) and first row of each hash."""
        return ((hashes >> np.uint64(32)) | np.uint64(1)).astype(np.uint32), (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return rows ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the filter; False is certain."""
        prints, rows = self._places(hashes)
        return ((self.slots[rows] == prints[:, None]) | (self.slots[self._other(prints, rows)] == prints[:, None])).any(1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add hashes; False if the filter overflowed and has to be rebuilt."""
        prints, rows = self._places(hashes)
        for move in range(MAX_MOVES):
            if not len(prints):
                return True
            # The k-th newcomer of a row takes its k-th free slot.
            order = np.argsort(rows, kind="stable")
            prints, rows = prints[order], rows[order]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            free = self.slots[rows] == 0
            fits = place < free.sum(1)
            slot = np.argmax(free.cumsum(1) == place[:, None] + 1, 1)
            self.slots[rows[fits], slot[fits]] = prints[fits]
            prints, rows, place = prints[~fits], rows[~fits], place[~fits]
            if move:
                # One newcomer of a full row pushes out a fingerprint, which moves on.
                first = np.append(True, rows[1:] != rows[:-1])[: len(rows)]
                pushed = (prints[first] + np.uint32(move)) % SLOTS
                out = self.slots[rows[first], pushed]
                self.slots[rows[first], pushed] = prints[first]
                prints[first] = out
            rows = self._other(prints, rows)
        return not len(prints)

    def remove(self, hashes: np.ndarray) -> None:
        """Take out one fingerprint for each hash; all must have been added."""
        prints, rows = self._places(hashes)
        while len(prints):
            here = (self.slots[rows] == prints[:, None]).any(1)
            at = np.where(here, rows, self._other(prints, rows))
            # Equal fingerprints of one row leave one after the other.
            _, now = np.unique(np.stack((at, prints.astype(np.int64))), axis=1, return_index=True)
            slot = np.argmax(self.slots[at[now]] == prints[now][:, None], 1)
            self.slots[at[now], slot] = 0
            left = np.ones(len(prints), bool)
            left[now] = False
            prints, rows = prints[left], rows[left]


def _hashes(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64)[:: DIGEST_BYTES // 8]


class Bucket:
    """The live digests of one bucket."""

    def __init__(self, slots: bytes | None, digests: bytes, live: list[int]):
        self.digests = [digests[i : i + DIGEST_BYTES] for i in range(0, len(digests), DIGEST_BYTES)]
        self.live = list(live)
        self.place: dict[bytes, int] | None = None
        self.filter = CuckooFilter(np.frombuffer(slots, np.uint32).reshape(-1, SLOTS).copy() if slots else 64)

    def _stored(self) -> dict[bytes, int]:
        """Where each stored key lies; only made when there is a hit to verify."""
        if self.place is None:
            self.place = {d: i for i, d in enumerate(self.digests)}
        return self.place

    def _index(self, new: list[bytes]) -> None:
        """Put new keys, already stored, into the filter; a full one is made anew."""
        rows, entries = len(self.filter.slots), new
        while len(self.digests) > FULL * SLOTS * rows or not self.filter.insert(_hashes(entries)):
            rows, entries = 2 * rows, self.digests
            self.filter = CuckooFilter(rows)

    def add(self, digests: list[bytes], rows: list[int]) -> None:
        """Count rows of digests, which may repeat."""
        hashes = _hashes(digests)
        _, first = np.unique(hashes, return_index=True)
        known = np.ones(len(digests), bool)
        known[first] = self.filter.holds(hashes[first])
        new = []
        for i in np.argsort(known, kind="stable").tolist():
            d = digests[i]
            at = self._stored().get(d) if known[i] else None
            if at is not None:
                self.live[at] += rows[i]
                continue
            if self.place is not None:
                self.place[d] = len(self.digests)
            self.digests.append(d)
            self.live.append(rows[i])
            new.append(d)
        if new:
            self._index(new)

    def remove(self, digests: list[bytes], rows: list[int]) -> None:
        """Withdraw rows of digests; those that aren't live are passed over."""
        held = self.filter.holds(_hashes(digests))
        for i in np.flatnonzero(held).tolist():
            at = self._stored().get(digests[i])
            if at is not None:
                self.live[at] = max(self.live[at] - rows[i], 0)
        gone = [i for i, n in enumerate(self.live) if n == 0]
        if gone:
            self.filter.remove(_hashes([self.digests[i] for i in gone]))
            left = [i for i, n in enumerate(self.live) if n]
            self.digests, self.live, self.place = [self.digests[i] for i in left], [self.live[i] for i in left], None


def _changes(digests: DataFrame, buckets: int) -> DataFrame:
    """Rows per digest, summed up within each batch, so that a text that is very
    common costs its bucket a row per batch."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.Table.from_batches([batch]).group_by("digest").aggregate([([], "count_all")])
            keys = counts["digest"].combine_chunks()
            bucket = (mix(_hashes(keys.to_pylist())) % np.uint64(buckets)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), keys, counts["count_all"].combine_chunks()], ["bucket", "digest", "rows"])

    return digests.select("digest").mapInArrow(combine, CHANGES)


class DigestIndex:
    """Live digests of texts, as a table with one row per bucket.

    An index is a value: adding and removing rows give a new one, written to the
    shared folder. ``table`` can be saved anywhere and taken up again.
    """

    def __init__(self, table: DataFrame, buckets: int):
        self.table, self.buckets = table, buckets

    @classmethod
    def empty(cls, spark: SparkSession, rows: int) -> DigestIndex:
        """An index for about ``rows`` rows; it may grow beyond, with larger buckets."""
        return cls(spark.createDataFrame([], INDEX), rows // BUCKET_ROWS + 1)

    def _changed(self, digests: DataFrame, change) -> DigestIndex:
        def update(old: pa.Table, changes: pa.Table) -> pa.Table:
            row = old.to_pylist()[0] if len(old) else {"bucket": changes["bucket"][0].as_py(), "slots": None, "digests": b"", "live": []}
            bucket = Bucket(row["slots"], row["digests"], row["live"])
            if len(changes):
                change(bucket, changes["digest"].to_pylist(), changes["rows"].to_pylist())
            arrays = [[row["bucket"]], [bucket.filter.slots.tobytes()], [b"".join(bucket.digests)], [bucket.live]]
            return pa.table(arrays, pa.schema([("bucket", pa.int64()), ("slots", pa.binary()), ("digests", pa.binary()), ("live", pa.list_(pa.int64()))]))

        both = self.table.groupBy("bucket").cogroup(_changes(digests, self.buckets).groupBy("bucket"))
        return DigestIndex(written(both.applyInArrow(update, INDEX), "digest-index"), self.buckets)

    def add(self, digests: DataFrame) -> DigestIndex:
        """The index with every row of a column ``digest`` (32 bytes) added."""
        return self._changed(digests, Bucket.add)

    def remove(self, digests: DataFrame) -> DigestIndex:
        """The index without the given rows; digests that it doesn't hold are ignored."""
        return self._changed(digests, Bucket.remove)

    def live(self, least: int = 1) -> DataFrame:
        """``digest`` and its number of live rows, where that is ``least`` or more."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for digests, live in zip(batch.column(0), batch.column(1)):
                    data, rows = digests.as_py(), live.values.to_numpy()
                    at = np.flatnonzero(rows >= least)
                    yield pa.RecordBatch.from_arrays([pa.array([data[i * DIGEST_BYTES : (i + 1) * DIGEST_BYTES] for i in at.tolist()], pa.binary()), pa.array(rows[at])], ["digest", "rows"])

        return self.table.select("digests", "live").mapInArrow(unpack, "digest binary, rows long")


def text_digest(text: F.Column) -> F.Column:
    """SHA-256 of a text without its ASCII white space, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", ""), 256))
