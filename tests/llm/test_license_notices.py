"""Licence notices against a plain word-by-word search, over texts made up for the test."""

from __future__ import annotations

import random
import re

from airstrata.llm import license_notices as ln

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain(text: str | None) -> tuple:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    found = [(i, label) for p, label in ln.NAMES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def texts() -> list[str | None]:
    rng = random.Random(2)
    parts = ["GNU", "General", "Public", "License", "gnu general public license", "MIT\nLicense", "Apache-License!", "CC BY", "cc", "by", "ünïcode", "x9", "§", "  ", "license"]
    return [None, "", " . ", "cc by cc by"] + ["".join(rng.choice(parts) + rng.choice([" ", ", ", "\n", "/"]) for _ in range(rng.randrange(40))) for _ in range(300)]


def test_names_equal_a_plain_search(spark):
    given = texts() + ["word " * 300000 + "MIT License"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(given)], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in ln.license_report(rows).collect()}
    assert len(got) == len(given)
    for i, text in enumerate(given):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert got[0].score == 0 and got[0].labels == ""


def test_notices_are_found_where_they_stand(spark):
    rng = random.Random(4)
    prose = [rng.choice("the of software license free copy and river stone any person use".split()) for _ in range(400)]
    rows = []
    for n, notice in enumerate(ln.NOTICES):
        words = notice.text.split()
        if len(words) > 20:  # a small edit that leaves the mandatory phrases whole
            edited = [" ".join([*words[:k], "(new)", *words[k:]]) for k in range(8, 20)]
            words = next(t for t in edited if all(p in t for p in notice.phrases)).split()
        rows += [(n, " ".join([*prose[:50], *words, *prose])), (100 + n, " ".join(rng.sample(words, len(words))))]
    rows += [(500, " ".join(prose)), (None, ln.NOTICES[4].text), (None, ln.NOTICES[4].text)]
    got = [(r.doc_id, {(c.label) for c in r.notices}, [c.word for c in r.notices]) for r in ln.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    for doc_id, labels, places in got:
        if doc_id is None:
            assert labels == {"mit"}
        elif doc_id < 100:
            assert ln.NOTICES[doc_id].label in labels and all(abs(place - 50) <= ln.SLACK for place in places)
        else:
            assert not labels


def test_no_documents(spark):
    assert ln.license_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
