"""The trie against one built in memory."""

import hashlib
import random
from collections import defaultdict

from ledgerline.llm import running
from ledgerline.llm.conversation_trie import prefix_trie

SCHEMA = "role string, conv_id long, text string, turn int, depth string, parent string"


def brute(talks):
    """``talks``: conversation id to its (role, text) turns in order."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    rows = set()
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaf = lambda n: not any(m[:-1] == n for m in members if m)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        children = sum(bool(m) and m[:-1] == node for m in members)
        rows.add((inside[0], len(node), members[node[:-1]][0] if node else None, len(inside), children, sum(map(leaf, below)), saved, digest))
    return rows


def table(spark, talks, first=0):
    rows = [(r or None, c, t or None, first + i, "x", "y") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_matches_a_trie_in_memory(spark, monkeypatch):
    # Made-up chat turns. Blocks of four turns, so that long conversations have several.
    monkeypatch.setattr(running, "WIDTH", 4)
    rng = random.Random(5)
    talks = {}
    for c in range(60):
        start = list(rng.choice(list(talks.values()))) if talks and rng.random() < 0.8 else []
        talks[c * 3 - 20] = start[: rng.randrange(9)] + [(rng.choice(["user", "", "system"]), rng.choice(["a", "é", "", "ab"])) for _ in range(rng.randrange(4))]
    chain = [("user", str(i)) for i in range(37)]
    talks |= {900: chain, 901: chain, 902: chain[:20], 903: chain[:20] + chain[:9], 70_000: chain, 904: [], 905: []}
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    rows = prefix_trie(table(spark, talks, -3), ids).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == brute(talks)


def test_odd_rows_and_empty_tables(spark):
    turns = spark.createDataFrame([("u", 1, "b", 2), ("u", 1, "a", None), (None, 1, None, 2), ("u", 1, "b", 2), ("u", None, "x", 1), ("u", 2, "a", 7)], "role string, conv_id long, text string, turn int")
    found = {(r.conv_id, r.depth): (r.n_convs, r.n_children, r.n_leaves) for r in prefix_trie(turns).collect()}
    assert found == {(1, 0): (2, 1, 1), (1, 1): (2, 1, 1), (1, 2): (1, 1, 1), (1, 3): (1, 1, 1), (1, 4): (1, 0, 1)}
    assert prefix_trie(turns.limit(0)).count() == 0
    only = prefix_trie(turns.limit(0), spark.createDataFrame([(5,), (4,)], "conv_id long")).collect()
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_leaves, r.ends_sha256) for r in only] == [(4, 0, None, 2, 1, hashlib.sha256(b"4,5").hexdigest())]
