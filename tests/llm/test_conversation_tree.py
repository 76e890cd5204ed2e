"""The conversation tree against a plain Python tree, over invented turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from airstrata.llm import conversation_tree as tree


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        out.add(
            (
                min(ids),
                len(path),
                min(members[path[:-1]]) if path else None,
                len(ids),
                sum(1 for p in members if p and p[:-1] == path),
                len(leaves),
                sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                hashlib.sha256(",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path)).encode()).hexdigest(),
            )
        )
    return out


def frame(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")


def test_equals_a_plain_tree(spark):
    rng = random.Random(5)
    conversations = {}
    for c in range(120):
        start = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.8 else []
        new = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "bé", "ccc"])) for _ in range(rng.choice([0, 1, 2, 12]))]
        conversations[c * 997 % 5000] = start[: rng.randrange(len(start) + 1)] + new
    longest = max(conversations.values(), key=len)
    conversations |= {9000 + i: longest[: 8 * i] for i in range(4)}  # ends at and beside the edges of blocks
    rows = [(c, i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in tree.tree_report(frame(spark, rows), ids).collect()]
    assert len(longest) > 2 * tree.WIDTH
    assert len(found) == len(set(found))
    assert set(found) == expected(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "b", None), (1, 0, None, None, None), (1, 0, None, None, None), (None, 0, "user", "b", None), (2, 5, "user", "b", None)]
    found = {tuple(r) for r in tree.tree_report(frame(spark, rows)).collect()}
    assert found == expected({1: [("user", "b"), ("", ""), ("", "")], 2: [("user", "b")]})


def test_no_conversations(spark):
    nodes, ends = tree.conversation_tree(frame(spark, []))
    assert nodes.count() == ends.count() == 0
    turnless = tree.tree_report(frame(spark, []), spark.createDataFrame([(4,), (3,), (3,), (None,)], "conv_id long"))
    assert {tuple(r) for r in turnless.collect()} == expected({3: [], 4: []})
