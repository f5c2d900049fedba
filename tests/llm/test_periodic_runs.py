"""Periodic runs against a search of all periods, on small made-up texts."""

import hashlib
import re

import numpy as np

from stratalog.llm.periodic_runs import periodic_runs, runs_report


def brute(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = []
    for q in range(1, len(w)):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j > i:
                runs.append((i, j + q - i, q))
            i = j + 1
    # Keep smallest periods: a multiple of a period spans the same words.
    runs = [r for r in runs if not any(o != r and o[2] < r[2] and o[0] <= r[0] and o[0] + o[1] >= r[0] + r[1] for o in runs)]
    runs = sorted((r for r in runs if r[1] >= max(6, 4 * r[2])), key=lambda r: (r[0], r[2]))
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(x for i, x in enumerate(w) if i not in gone)


def texts():
    rng = np.random.default_rng(3)
    out = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "é é é é é é", "x\x0by\x0cx y x y x y"]
    for alphabet in (1, 2, 3, 50):
        for _ in range(25):
            words = [f"w{x}" for x in rng.integers(0, alphabet, rng.integers(1, 60))]
            if rng.random() < 0.6:
                at, p = rng.integers(len(words)), rng.integers(1, 12)
                words[at:at] = [f"r{x}" for x in rng.integers(0, 4, p)] * rng.integers(3, 9)
            out.append("  ".join(words))
    loop = [f"v{x}" for x in range(777)]
    out.append(" ".join(["start"] + loop * 5 + loop[:100] + ["end"]))
    out.append("word " * 400_000)
    return out + out[20:24]


def test_runs_equal_a_search_of_all_periods(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts())]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string, words string")
    got = {r.doc_id: r for r in periodic_runs(table).collect()}
    report = {r.doc_id: r for r in runs_report(table).collect()}
    assert len(got) == len(report) == len(rows)
    for i, text, *_ in rows:
        runs, kept = ([(0, 400_000, 1)], "word") if text and len(text) > 1_000_000 else brute(text)
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].text == kept
        top = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        r = report[i]
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *top)
        assert r.exponent_milli == (1000 * top[1] // top[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_empty_table(spark):
    assert runs_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
