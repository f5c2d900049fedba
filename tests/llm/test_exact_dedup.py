"""Exact copies and their index against plain dictionaries, on small made-up texts."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

from stratalog.llm.cuckoo import DigestIndex, CuckooFilter, text_digest
from stratalog.llm.exact_dedup import drop_copies, mark_copies

SCHEMA = "doc_id long, text string, digest string, size string, row string"


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_copies_equal_a_dictionary(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", " \t", "a b", "ab", "a  b", "a b", "é\x0b😀", "é 😀", "x" * 300_000, "x" * 299_999 + " x"]
    texts += [" ".join(map(str, rng.integers(0, 3, rng.integers(1, 6)))) for _ in range(400)] + ["the same"] * 300
    rows = [(i, t, "d", "s", "r") for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[plain(t)].append((-len(t or ""), i))
    got = {r.doc_id: r for r in mark_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        keep = min(groups[plain(t)])[1]
        assert tuple(got[i]) == (i, keep, len(groups[plain(t)]), i == keep, hashlib.sha256(plain(t).encode()).hexdigest())
    left = drop_copies(spark.createDataFrame(rows + rows[:5] + [(None, "no id", None, None, None), (None, "a b", None, None, None)], SCHEMA))
    assert left.columns == ["doc_id", "text", "digest", "size", "row"]
    assert sorted((r.doc_id or -1, r.text) for r in left.collect() if r.doc_id != 0) == sorted(
        [(min(g)[1], texts[min(g)[1]]) for g in groups.values() if min(g)[1] != 0] + [(-1, "no id")]
    )
    assert mark_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_index_takes_rows_in_and_out(spark):
    def digests(texts):
        return spark.createDataFrame([(t,) for t in texts], "text string").select(text_digest("text").alias("digest"))

    rng = np.random.default_rng(2)
    index, live = DigestIndex.empty(spark, 100), Counter()
    for step in range(4):
        texts = [f"t{x}" for x in rng.integers(0, 3000, 4000)] + ["common"] * 50
        index, live = index.add(digests(texts)), live + Counter(texts)
        gone = [t for t in live.elements() if rng.random() < 0.4] + ["never there"]
        index = index.remove(digests(gone))
        live -= Counter(gone)
        want = sorted((hashlib.sha256(t.encode()).digest(), n) for t, n in live.items() if n > 0)
        assert sorted((bytes(r.digest), r.rows) for r in index.live().collect()) == want


def test_filter_misses_nothing():
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 1 << 63, 3500).astype(np.uint64)
    f = CuckooFilter(1024)
    assert f.insert(hashes) and f.holds(hashes).all()
    assert f.holds(rng.integers(0, 1 << 63, 10_000).astype(np.uint64)).mean() < 0.001
    f.remove(hashes[:1000])
    assert f.holds(hashes[1000:]).all() and not f.holds(hashes[:1000]).any()
    assert not CuckooFilter(4).insert(hashes)
