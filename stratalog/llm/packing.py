"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized and cut where they are longer than a sequence. The
pieces are dealt at random into groups of bounded size, and each group is
packed by best-two-fit: a sequence is filled greedily with the longest pieces
that fit; then its shortest piece makes room for two that fill the larger gap
more tightly. A group leaves at most about one sequence partly empty.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalog.llm.staged import small_batches, written
from stratalog.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
GROUP_PIECES = 8192
TOKENIZER_FILE = "word_bpe_49k.json"

# The tokenizer lower-cases texts and splits them with this pattern before it
# looks at a word, so that each distinct word needs to be encoded only once.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# Texts with its special tokens' brackets, a sigma (whose lower case depends on
# its neighbours) or separators that only Python takes for white space are
# encoded as a whole.
_WHOLE = ("<|", "Σ", "\x1c", "\x1d", "\x1e", "\x1f")
# A letter and the single mark after it are words of their own. Set apart, they
# leave fewer distinct chunks to remember.
_CLOSING = r"([a-zß-öø-ÿ])([.,;:!?]\s)"
PIECE = "doc_id long, piece int, start long, length long, ids binary"
# About the memory for remembered texts; as much again is held by those before them.
_REMEMBERED_BYTES = 64 << 20
_ENTRY_BYTES = 200
# Tokens that a task hands on at once.
_BATCH_TOKENS = 1 << 20
# Characters of the documents that are encoded together, so that they share the
# search for new words. A longer document is encoded alone.
_TOGETHER = 1 << 21


class WordEncoder:
    """Encodes texts to little-endian 32-bit token ids, remembering words and the
    stretches between white space that they stand in.

    When these take up their share of memory, only those asked for since the last
    time are kept.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Words are split and lower-cased here, so they need the vocabulary alone.
        plain = json.loads(tokenizer_json) | {"normalizer": None, "added_tokens": []}
        bytewise = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
        spaces = {"type": "CharDelimiterSplit", "delimiter": " "}
        plain["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [spaces, bytewise]}
        self.plain = Tokenizer.from_str(json.dumps(plain))
        vocabulary, mark = plain["model"]["vocab"], plain["model"]["end_of_word_suffix"]
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self.now: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.held = 0

    def _words(self, words: list[str]) -> list[bytes]:
        """Encodes all words as one text; the last token of each carries the mark of a word's end."""
        ids = np.array(self.plain.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        stops = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        if len(stops) != len(words):
            raise ValueError("the tokenizer doesn't mark the ends of words")
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]

    def _unknown(self, texts: Iterable[str]) -> set[str]:
        """Those of ``texts`` that aren't remembered, even from before."""
        new = set(filterfalse(self.now.__contains__, texts))
        self._keep({t: self.old[t] for t in filter(self.old.__contains__, new)})
        return new.difference(self.now) if self.old else new

    def _keep(self, found: dict[str, bytes]) -> None:
        self.held += _ENTRY_BYTES * len(found) + 5 * sum(map(len, found))
        self.now.update(found)

    def _learn(self, chunks: list[str]) -> None:
        if self.held > _REMEMBERED_BYTES:
            self.now, self.old, self.held = {}, self.now, 0
        new = self._unknown(chunks)
        # Most chunks are one word of letters, which the pattern need not look at.
        parts = {c: _WORDS.findall(c) for c in new if not c.isalpha()}
        words = list(new.difference(parts) | self._unknown(chain.from_iterable(parts.values())))
        if words:
            self._keep(dict(zip(words, self._words(words))))
        self._keep({c: b"".join(map(self.now.__getitem__, p)) for c, p in parts.items() if p != [c]})

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = [any(x in t for x in _WHOLE) for t in texts]
        split = ["" if w else (t if t.isascii() else unicodedata.normalize("NFC", t)).lower() for t, w in zip(texts, whole)]
        # Other white space may stay within a chunk, as no word spans it.
        chunks = pc.ascii_split_whitespace(pc.replace_substring_regex(pa.array(split, pa.large_string()), _CLOSING, r"\1 \2"))
        # Each distinct chunk is looked up once, however often it stands in the texts.
        coded = chunks.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        ids = pa.array(map(self.now.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(chunks.offsets, ids), pa.scalar(b"", pa.large_binary()))
        return [
            np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() if w else j.as_py()
            for t, w, j in zip(texts, whole, joined)
        ]


def _groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """``texts`` in order, in lists of up to ``_TOGETHER`` characters or one text."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > _TOGETHER:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder, which outlives a task."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]


def tokenized_pieces(documents: DataFrame, tokenizer_json: str, apart: str | None = None) -> DataFrame:
    """Every document's tokens and one closing token, in pieces of sequence length.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian
    32-bit numbers), the document's column ``apart``, if given, and a number ``row``
    for each piece, written to the shared folder.
    """
    kept = [apart] if apart else []

    def batch(texts: pa.RecordBatch, pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        rows, starts, tokens = zip(*pieces)
        start = np.array(starts, np.int64)
        columns = [pa.array(start // SEQUENCE_TOKENS, pa.int32()), pa.array(start), pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary())]
        ids, *others = (texts.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", *kept))
        return pa.RecordBatch.from_arrays([ids, *columns, *others], ["doc_id", "piece", "start", "length", "ids", *kept])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        end, step = np.array([END_TOKEN], "<u4").tobytes(), 4 * SEQUENCE_TOKENS
        for texts in batches:
            pieces, held = [], 0
            encoded = map(encoder.encode, _groups(text.as_py() or "" for text in texts.column(1)))
            for i, ids in enumerate(chain.from_iterable(encoded)):
                ids += end
                pieces += [(i, at // 4, ids[at : at + step]) for at in range(0, len(ids), step)]
                held += len(ids) // 4
                if held > _BATCH_TOKENS:
                    yield batch(texts, pieces)
                    pieces, held = [], 0
            if pieces:
                yield batch(texts, pieces)

    schema = ", ".join([PIECE, *(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept)])
    pieces = documents.select("doc_id", "text", *kept).mapInArrow(cut, schema)
    with small_batches(documents.sparkSession):
        return written(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences as lists of indices into ``lengths``; no length exceeds ``capacity``."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i in np.argsort(lengths, kind="stable")[::-1].tolist():
        waiting[lengths[i]].append(i)
    sizes = np.arange(capacity + 1)
    there = np.array([len(w) > 0 for w in waiting])
    below = np.maximum.accumulate(np.where(there, sizes, 0))  # longest waiting length up to each size

    def changed() -> None:
        np.maximum.accumulate(np.where(there, sizes, 0), out=below)

    def take(size: int) -> int:
        i = waiting[size].pop()
        if not waiting[size]:
            there[size] = False
            changed()
        return i

    sequences = []
    while below[capacity]:
        gap, inside = capacity, []
        while size := int(below[gap]):
            inside.append(take(size))
            gap -= size
        if gap and below[capacity]:
            least = int(lengths[inside[-1]])
            room = gap + least
            one = np.flatnonzero(there[: room + 1])
            two = below[room - one]
            # A length can't stand for both pieces if only one is waiting.
            alone = np.array([len(waiting[x]) == 1 for x in one[two == one]], bool)
            if alone.any():
                same = np.flatnonzero(two == one)[alone]
                two[same] = below[np.maximum(one[same] - 1, 0)]
            both = np.where(two > 0, one + two, 0)
            if len(both) and both.max() > least:
                best = int(both.argmax())
                out = inside.pop()
                inside += [take(int(one[best])), take(int(two[best]))]
                waiting[least].append(out)
                there[least] = True
                changed()
        sequences.append(inside)
    return sequences


def _places(group: pa.Table) -> pa.Table:
    sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
    lengths = group["length"].to_numpy()
    for k, inside in enumerate(best_two_fit(lengths, SEQUENCE_TOKENS)):
        sequence[inside] = k
        offset[inside] = np.cumsum(lengths[inside]) - lengths[inside]
    first = group["bucket"][0].as_py() << 32
    return pa.table([group["row"], pa.array(first + sequence), pa.array(offset)], ["row", "sequence_id", "offset"])


def _dealt_apart(short: DataFrame, apart: str) -> DataFrame:
    """Deal pieces into buckets, each of which holds one value of ``apart``."""
    sizes = short.groupBy(F.col(apart).alias("value")).agg(F.expr(f"count(*) div {GROUP_PIECES} + 1").alias("groups"))
    # There is one row for each value.
    numbered = sizes.withColumn("next", F.sum("groups").over(Window.orderBy("value")))
    bucket = F.col("next") - 1 - F.pmod(F.xxhash64("row"), F.col("groups"))
    return short.join(F.broadcast(numbered), F.col(apart).eqNullSafe(F.col("value"))).select("row", "length", bucket.alias("bucket"))


def place_pieces(pieces: DataFrame, apart: str | None = None) -> DataFrame:
    """Assign every piece a place in a training sequence.

    Needs ``row`` (a number of its own for each piece) and ``length`` (1 to 4096).
    Adds ``sequence_id`` and ``offset`` in place of ``row``. Only these numbers go
    through the packing, so tokens aren't moved for it. Pieces that differ in the
    column ``apart``, one of few values, share no sequence.
    """
    short = pieces.where(F.col("length") < SEQUENCE_TOKENS)
    if apart:
        dealt = _dealt_apart(short, apart)
    else:
        groups = short.count() // GROUP_PIECES + 1
        dealt = short.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("bucket"))
    places = dealt.groupBy("bucket").applyInArrow(_places, "row long, sequence_id long, offset long")
    # A piece that fills a sequence needs no partner.
    return pieces.join(places, "row", "left").withColumns(
        {"sequence_id": F.coalesce("sequence_id", -1 - F.col("row")), "offset": F.coalesce("offset", F.lit(0).cast("long"))}
    ).drop("row")


def pack_documents(documents: DataFrame, tokenizer_json: str, apart: str | None = None) -> DataFrame:
    """Assign every piece of every document a place in a training sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids`` (its tokens as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``. The ids of a sequence's pieces, joined by
    offset, are the sequence: at most 4096 tokens without gaps. Only longer
    documents are cut. Null and empty texts are just the closing token. Repeated
    rows are packed each. With ``apart``, a column of few values such as the
    language, each sequence holds documents of one value, which is returned too;
    other columns are ignored.
    """
    return place_pieces(tokenized_pieces(documents, tokenizer_json, apart), apart)


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's description, to be shipped to tasks with the code."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places in training sequences of all documents of a folder of tables, with
    a checksum of each piece's tokens."""
    pieces = tokenized_pieces(read_table(spark, folder, "documents"), tokenizer_file())
    return place_pieces(pieces.select("row", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
