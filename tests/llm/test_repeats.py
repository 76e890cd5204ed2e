"""Repeat removal and near duplicates against brute force, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airstrata.llm import repeats
from airstrata.llm import near_duplicates as near_duplicates_module
from airstrata.llm.near_duplicates import near_duplicates
from airstrata.llm.repeated_bytes import without_earlier_strings
from airstrata.llm.repeated_passages import without_repeated_passages

SCHEMA = "doc_id long, text string, places string, row long"  # the last two clash with working columns


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "abcdé" for b in ("ra", "to", "ß", "li", "")]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 300))) for _ in range(40)]
    texts += [f"{texts[i]} {passage}\n{texts[i + 1]}" for i in range(10)] + [texts[3], texts[3], "ha " * 80, "x" * 200, passage]
    texts += [None, "", " \t\n", "one", "one two", "ONE two"]
    long = " ".join(rng.choices(vocabulary, k=120))
    texts += [long[100:317], f"{long} {texts[5]} {long}"]  # the second holds twice what the first holds in part
    changed = texts[20].split()
    texts += [" ".join([*changed[:5], "new", *changed[6:]])]
    return [(i, t, None, None) for i, t in enumerate(texts)] + [(None, texts[4], None, None)]


@pytest.fixture(params=[False, True], ids=["rare", "frequent"])
def frequent_keys(request, monkeypatch):
    """With "frequent", the sample is the whole table and any key seen twice may count as frequent."""
    if request.param:
        for name, value in {"SAMPLED": 1.0, "LEAST_SEEN": 2}.items():
            monkeypatch.setattr(repeats, name, value)


def test_repeated_passages(spark, rows, frequent_keys):
    size = 35
    words = [_words(t) for _, t, *_ in rows]
    seen = Counter(tuple(w[k : k + size]) for w in words for k in range(len(w) - size + 1))
    want = []
    for (i, *_), w in zip(rows, words):
        gone = {j for k in range(len(w) - size + 1) if seen[tuple(w[k : k + size])] > 1 for j in range(k, k + size)}
        want.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    got = without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_earlier_strings(spark, rows, frequent_keys):
    size = 50
    order = sorted(rows, key=lambda r: (r[0] is None, r[0]))
    texts = [(i, (t or "").encode()) for i, t, *_ in order]
    first: dict[bytes, int] = {}
    want = []
    for place, (i, text) in enumerate(texts):
        gone = bytearray(len(text))
        for k in range(len(text) - size + 1):
            if first.setdefault(text[k : k + size], place) < place:
                gone[k : k + size] = b"\1" * size
        kept = bytes(x for x, g in zip(text, gone) if not g)
        want.append((i, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    got = without_earlier_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((*r[:4], hashlib.sha256(r.kept).hexdigest()) for r in got), key=str) == sorted(want, key=str)


def test_different_texts_behind_one_header_stay(spark):
    rng = random.Random(4)
    rows = [(i, "All the news of the day, for every reader" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=40))) for i in range(40_000)]
    got = without_earlier_strings(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.where("n_removed > 0").count() == 0


def test_runs_with_only_a_short_string_in_common_are_left_alone(spark):
    rng = random.Random(5)

    def own(size: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))

    phrases = [own(24) for _ in range(40)]
    texts = [(i, 0, "".join(own(40) + phrase for phrase in phrases)) for i in range(8)]
    found = spark.createDataFrame(texts, "doc long, tag long, text string").mapInArrow(
        repeats._find_runs(repeats.byte_items, 50, 20), "seed long, rank long, doc long, place long"
    )
    assert found.groupBy(repeats.bare_seed()).count().where("count > 3").count() > 0
    assert repeats.run_facts(found, [], []).where("low != high").count() == 0


def test_near_duplicates(spark, rows):
    sets = {}
    for i, text, *_ in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in _words(text)]
        sets[i] = {tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    lowest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
        if all(lowest[x] == lowest.get(lowest[x], x) for x in lowest):
            break
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), lowest[i]) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)


def test_near_duplicates_hand_over_few_texts_at_once(spark, monkeypatch):
    describe, limit = near_duplicates_module._describe, near_duplicates_module.COMPARED_ROWS

    def checked(size):
        run = describe(size)

        def each(batches):
            for b in batches:
                assert b.num_rows <= limit
                yield from run(iter([b]))

        return each

    monkeypatch.setattr(near_duplicates_module, "_describe", checked)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    rows = spark.range(0, 2 * limit + 1, 1, 1).selectExpr("id as doc_id", "concat('made up text ', id) as text")
    assert near_duplicates(rows).where("kept").count() == 2 * limit + 1
    assert spark.conf.get(name) == before


@pytest.mark.parametrize("operator", [without_repeated_passages, without_earlier_strings, near_duplicates])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_near_copies_among_pages_of_one_template(spark):
    """Any two pages are 0.82 alike, below the limit, and each has one copy at 0.88. All words are made up."""
    rng = random.Random(6)

    def own(n: int) -> list[str]:
        return [f"w{rng.randrange(10**8)}" for _ in range(n)]

    template, pages = own(900), []
    for i in range(0, 400, 2):
        shared = own(36)
        pages += [(i + k, " ".join(template[:450] + shared + own(62) + template[450:])) for k in (0, 1)]
    rows = spark.createDataFrame(pages, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(rows, shingle_words=3, percent=85).collect()}
    assert sum(found[i] == found[i + 1] == i for i in range(0, 400, 2)) >= 198


def test_pages_that_share_paragraphs_are_compared_in_few_rounds(spark, monkeypatch):
    # Made-up pages: one template, and half of the same paragraphs in each, no two pages with more than six in common.
    rng = random.Random(11)
    paragraphs = [" ".join(f"{k}w{i}" for i in range(30)) for k in range(16)]
    template, chosen = " ".join(f"t{i}" for i in range(400)), []
    while len(chosen) < 120:
        new = set(rng.sample(range(16), 8))
        chosen += [new] * all(len(new & other) <= 6 for other in chosen)
    texts = [" ".join([template, *(paragraphs[k] for k in sorted(page))]) for page in chosen]
    texts += [f"{text} end" for text in texts[:20]]
    rounds = []
    compared = near_duplicates_module._compared
    monkeypatch.setattr(near_duplicates_module, "_compared", lambda *args: rounds.append(1) or compared(*args))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(rows, shingle_words=3, percent=85).collect()}
    assert got == {i: i % 120 for i in range(140)}
    assert len(rounds) <= 3


def test_family_links_join_all_alike_sets():
    rng = np.random.default_rng(3)
    common = rng.integers(1, 2**63, 300, dtype=np.uint64)
    sets = [np.unique(np.r_[rng.choice(common, rng.integers(1, 300), replace=False), rng.integers(1, 2**63, 5, dtype=np.uint64)]) for _ in range(80)]
    family = pa.table({"node": range(100, 180), "items": pa.array([x.tobytes() for x in sets], pa.binary())})
    found = {r["node"]: r["hub"] for r in near_duplicates_module._family_links(60)(family).to_pylist()}
    alike = [[100 * len(np.intersect1d(x, y)) >= 60 * len(np.union1d(x, y)) for y in sets] for x in sets]
    label = list(range(80))
    for _ in sets:
        label = [min(label[j] for j in range(80) if alike[i][j]) for i in range(80)]
    assert [found.get(100 + i, 100 + i) for i in range(80)] == [100 + x for x in label]
