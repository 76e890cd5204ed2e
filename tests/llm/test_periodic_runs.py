"""Periodic runs against a plain search of every period, over invented words."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from airstrata.llm import periodic_runs as pr


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts() -> list[list[str]]:
    rng = random.Random(3)
    out = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a", "b"] * 4, ["a", "b"] * 3, ["é", "b", "c"] * 50 + ["é"]]
    fibonacci = ["a", "b"], ["a"]
    for _ in range(9):
        fibonacci = fibonacci[0] + fibonacci[1], fibonacci[0]
    out += [fibonacci[0], (["a"] * 9 + ["b"]) * 12]
    for _ in range(250):
        words = []
        while len(words) < rng.choice([8, 40, 300]):
            part = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randrange(1, 14))]
            words += part * rng.choice([1, 1, 2, 4, 7])
        out.append(words)
    return out


def test_equals_a_plain_search(spark):
    given = texts()
    rows = spark.createDataFrame([(i, " \n".join(words), 1) for i, words in enumerate(given)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in pr.periodic_runs(rows).collect()}
    for i, words in enumerate(given):
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs, words
        assert got[i].collapsed == collapsed(words, runs) and got[i].n_words == len(words)
    for r in pr.run_report(rows).collect():
        runs = plain_runs(given[r.doc_id])
        top = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *top)
        assert r.exponent_milli == (1000 * top[1] // top[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()


def test_odd_rows_and_long_texts(spark):
    long = ["w%d" % i for i in range(300000)] + ["x", "y", "z"] * 100000  # above 1 MiB, a third of it periodic
    rows = [(None, "a a a a a a"), (1, None), (1, " \t "), (2, "a a a a a a"), (2, "a a a a a a"), (3, " ".join(long))]
    rows = spark.createDataFrame(rows, "doc_id long, text string")
    got = pr.periodic_runs(rows).collect()
    assert sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], hash(r.collapsed)) for r in got) == sorted(
        [
            ("None", 6, [(0, 6, 1)], hash("a")),
            ("1", 0, [], hash("")),
            ("1", 0, [], hash("")),
            ("2", 6, [(0, 6, 1)], hash("a")),
            ("2", 6, [(0, 6, 1)], hash("a")),
            ("3", 600000, [(300000, 300000, 3)], hash(" ".join(long[:300003]))),
        ]
    )
    assert pr.run_report(rows.limit(0)).collect() == []


def test_wavelet_tree_counts_and_selects():
    values = np.random.default_rng(1).permutation(500)
    tree = pr.WaveletTree(values)
    low, high = np.array([0, 3, 100, 499]), np.array([500, 4, 400, 500])
    for limit in (0, 77, 499):
        assert tree.count_below(low, high, np.full(4, limit)).tolist() == [(values[a:z] < limit).sum() for a, z in zip(low, high)]
    rank = np.array([250, 0, 299, 0])
    assert tree.smallest(low, high, rank).tolist() == [np.sort(values[a:z])[k] for a, z, k in zip(low, high, rank)]
