"""Phrases against plain counting, on small made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np

from stratalog.llm.phrases import collocations, equal_ranges


def brute(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(w)
            for i in range(len(w)):
                for m in range(1, 5):
                    if i + m <= len(w):
                        counts[lang][tuple(w[i : i + m])] += 1
    out = []
    for lang, f in counts.items():
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + m] for p, a in good.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * a >= 80 * f[p[i : i + m]]}
        found = []
        for p, a in good.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counting(spark):
    rng = np.random.default_rng(5)
    vocabulary = ["the", "The", "of", "é", "😀", "zu", "|", "a-b", "Ä"] + [f"w{x}" for x in range(40)]
    rows = [(None, "en"), ("", "en"), (" .\t!", "fr"), ("x", None), ("one\x0btwo\x0cthree\rfour", "en")]
    for lang in ("en", "de", None, "und", ""):
        for _ in range(60):
            w = [vocabulary[i] for i in np.minimum(rng.zipf(1.4, 120), len(vocabulary)) - 1]
            for _ in range(6):
                at = rng.integers(len(w))
                w[at:at] = ["New", "York", "city", "hall", "now"][: rng.integers(2, 6)]
            rows.append(("".join(x + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for x in w), lang))
    rows += [("same words here again and again " * 9000, "de")] + [("so very common", "fr")] * 50
    table = spark.createDataFrame([(t, y, "w", "k", 1) for t, y in rows], "text string, lang string, word string, key string, n int")
    for least, top in ((30, 2000), (5, 40)):
        got = sorted(map(tuple, collocations(table, least, top).collect()))
        want = brute(rows, least, top)
        assert got == want and len(want) > 100
    assert collocations(table.limit(0)).count() == 0


def test_equal_ranges_equal_counts_of_prefixes():
    rng = np.random.default_rng(6)
    rows = np.minimum(rng.zipf(1.3, (5000, 4)), 50).astype(np.uint64)
    rows[rng.random(5000) < 0.3, 2:] = 0
    sizes = rng.integers(1, 4, 5000)
    want = Counter()
    for row, n in zip(rows.tolist(), sizes.tolist()):
        for d in range(1, 5):
            if row[d - 1]:
                want[tuple(row[:d])] += n
    got = {tuple(rows[p][:d].tolist()): n for d, at, totals in equal_ranges(rows, sizes, 12) for p, n in zip(at, totals.tolist())}
    assert got == {k: n for k, n in want.items() if n >= 12}
