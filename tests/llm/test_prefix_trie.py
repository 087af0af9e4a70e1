"""The prefix trie against a dictionary of prefixes, on small made-up conversations."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kerbside.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, _span int"


def made_up_turns(depth, conversations, seed):
    """Made-up chat turns: conversations that copy the opening of an earlier one, then go on with few different texts."""
    chance = random.Random(seed)
    known = {}
    for c in range(conversations):
        start = known[chance.randrange(c)] if c else []
        own = [("user" if chance.random() < 0.5 else None, chance.choice(["a b", "a  b c", "", None])) for _ in range(chance.randrange(depth))]
        known[c] = start[:chance.randrange(len(start) + 1)] + own
    return known


def expected_nodes(known):
    members, ends = {(): []}, {}
    for c in sorted(known):
        path = tuple((role or "", text or "") for role, text in known[c])
        ends.setdefault(path, []).append(c)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    children, leaves, saved = {}, {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves.get(path, 0) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        saved[path] = saved.get(path, 0) + (len(members[path]) - 1) * words
        if path:
            above = path[:-1]
            children[above] = children.get(above, 0) + 1
            leaves[above] = leaves.get(above, 0) + leaves[path]
            saved[above] = saved.get(above, 0) + saved[path]
    return {(m[0], len(p), members[p[:-1]][0] if p else None, len(m), children.get(p, 0), leaves[p], saved[p],
             sha256(",".join(map(str, ends.get(p, []))).encode()).hexdigest()) for p, m in members.items()}


@pytest.mark.parametrize("depth, height", [(4, 8), (30, 2), (30, 3)])
def test_every_prefix_is_one_node_with_its_subtree(spark, depth, height):
    known = made_up_turns(depth, 40, seed=depth)
    rows = [(c, None if t == 0 else t, role, text, "x", 1) for c, turns in known.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x", 1)], SCHEMA).orderBy(F.rand(1))
    everyone = spark.createDataFrame([(c,) for c in [*known, None]], "conv_id long")
    assert {tuple(r) for r in prefix_trie(turns, everyone, height).collect()} == expected_nodes(known)


def test_repeated_rows_are_turns_and_no_rows_give_no_nodes(spark):
    # made-up turns, one of them delivered twice
    turns = spark.createDataFrame([(7, 1, "user", "hello", None, 0), (7, 1, "user", "hello", None, 0)], SCHEMA)
    assert sorted((r.depth, r.n_convs) for r in prefix_trie(turns).collect()) == [(0, 1), (1, 1), (2, 1)]
    assert prefix_trie(turns.limit(0)).count() == 0
