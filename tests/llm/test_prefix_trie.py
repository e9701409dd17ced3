"""The trie of turns and its subtree totals against plain recursion."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from obslake.llm.prefix_trie import prefix_trie, subtree_totals


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> dict:
    """(smallest member, depth) of every node to its other columns."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    children = {node: sum(len(o) == len(node) + 1 for o in below[node]) for node in members}
    out = {}
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below[node] if o)
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), children[node], sum(not children[o] for o in below[node]), saved, sha256(ends.encode()).hexdigest()
        )
    return out


def found_trie(df) -> dict:
    rows = df.collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(out) == len(rows)
    return out


def test_subtree_totals_of_random_forests():
    rng = random.Random(5)
    for n in [0, 1, 2, 3, 10, 60, 400]:
        for reach in (1, 3, n or 1):  # chains, narrow trees, bushes
            parent = [-1 if i == 0 or rng.random() < 0.02 else rng.randrange(max(0, i - reach), i) for i in range(n)]
            values = np.array([rng.randrange(100) for _ in range(n)], np.int64)
            plain = values.tolist()
            for v in range(n - 1, -1, -1):
                if parent[v] >= 0:
                    plain[parent[v]] += plain[v]
            assert subtree_totals(parent, [values, values * 0]) == [plain, [0] * n]


def test_trie_equals_plain_recursion(spark):
    rng = random.Random(3)
    # Made-up turns: few distinct ones, so that many conversations begin alike, and a long talk.
    said = [("user", "a"), ("user", "b"), ("assistant", "a"), ("", "é"), ("user", "")]
    talks = {c: [said[min(4, int(rng.expovariate(1.5)))] for _ in range(rng.randrange(7))] for c in [*range(120), 10**12]}
    talks[7] = [said[i % 3] for i in range(90)]
    talks[8] = talks[7][:70] + [said[4]] * 9
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, node string").repartition(5)
    named = spark.createDataFrame([(c,) for c in [*talks, None, 7]], "conv_id long")
    want = plain_trie(talks)
    assert found_trie(prefix_trie(turns, named, group_rows=40, band=8)) == want
    assert found_trie(prefix_trie(turns, named)) == want


def test_trie_of_conversations_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(none).count() == 0
    assert found_trie(prefix_trie(none, spark.range(2).withColumnRenamed("id", "conv_id"))) == plain_trie({0: [], 1: []})


def test_many_conversations_may_end_at_one_node(spark):
    turns = spark.range(10_000).selectExpr("id as conv_id", "1 as turn", "'user' as role", "if(id = 5, 'bye', 'hi') as text")
    found = found_trie(prefix_trie(turns))
    hi = [c for c in range(10_000) if c != 5]
    assert found[0, 1] == (0, 9_999, 0, 1, 2 * 9_998, sha256(",".join(map(str, hi)).encode()).hexdigest())
    assert found[0, 0][1:5] == (10_000, 2, 2, 2 * 9_998)
