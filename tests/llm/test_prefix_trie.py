"""The prefix trie against one built from plain lists; all turns are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from reelkit.llm import ordered_rows, prefix_trie
from reelkit.llm.ordered_rows import in_order


@pytest.fixture(params=[False, True], ids=["one task", "many tasks"])
def spread(spark, request):
    """With many tasks, groups and lists reach over several of them."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, str(not request.param).lower())
    yield request.param
    spark.conf.unset(name)


def plain_trie(conversations):
    """Nodes by their first turns, as ``build_trie`` describes them."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(list)
    for key in members:
        if key:
            children[key[:-1]].append(key)
    sums = {}
    for key in sorted(members, key=len, reverse=True):
        below = [sums[c] for c in children[key]]
        size = len(key[-1][1].encode()) if key else 0
        sums[key] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[key]) - 1) * size)
    return sorted(
        (
            min(ids), len(key), min(members[key[:-1]]) if key else None, len(ids), len(children[key]), *sums[key],
            hashlib.sha256(",".join(map(str, sorted(ends[key]))).encode()).hexdigest(),
        )
        for key, ids in members.items()
    )


def built(turns, conversations=None):
    nodes, ends = prefix_trie.build_trie(turns, conversations)
    digests = {r.node: r.ends_sha256 for r in prefix_trie.end_digests(ends).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    return sorted((*r[1:], digests.get(r.node, nothing)) for r in nodes.collect())


def test_matches_plain_trie(spark, spread, monkeypatch):
    monkeypatch.setattr(prefix_trie, "LAST_ARCS", 12)
    monkeypatch.setattr(prefix_trie, "LISTED", 3)
    rng = random.Random(5)
    conversations = {i: [(rng.choice("ua"), rng.choice(["hi", "né", "", "ok"])) for _ in range(rng.randrange(5))] for i in range(150)}
    # One very long conversation, and many that are equal.
    conversations[77] = [("u", str(i % 3)) for i in range(900)]
    conversations |= {i: [("u", "hi"), ("a", "ok")] for i in range(200, 260)}
    rows = [(c, t, r or None, x or None, "old") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "u", "lost", "")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, *conversations, None]], "conv_id long")
    assert built(turns, ids) == plain_trie(conversations)


def test_null_turns_come_first_and_tables_may_be_empty(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(4, 0, "u", "b"), (4, None, "u", "a"), (9, 1, "u", "a")], schema)
    assert built(turns) == plain_trie({4: [("u", "a"), ("u", "b")], 9: [("u", "a")]})
    assert built(spark.createDataFrame([], schema)) == []


def test_places_and_digests_span_tasks(spark, spread):
    rng = random.Random(6)
    rows = [(rng.choice([1, 1, 1, 2, 5]), i, rng.randrange(9)) for i in range(500)]
    table = in_order(spark.createDataFrame(rows, "g long, i long, v long"), ["g"], ["i"], ("v",))
    groups = defaultdict(list)
    for number, (g, i, v) in enumerate(sorted(rows)):
        before = sum(x * pow(ordered_rows.BASE, p, 1 << 64) for p, x in enumerate(groups[g], 1))
        groups[g].append(v)
        now = before + v * pow(ordered_rows.BASE, len(groups[g]), 1 << 64)
        row = table.where(f"i = {i}").first() if number % 97 == 0 else None
        if row:
            assert (row.row, row.place) == (number, len(groups[g]))
            assert (row.v % 2**64, row.v_before % 2**64) == (now % 2**64, before % 2**64)
    found = table.orderBy("row").collect()
    assert [r.row for r in found] == list(range(500)) and [(r.g, r.i) for r in found] == [r[:2] for r in sorted(rows)]
    assert np.array_equal([r.place for r in found if r.g == 1], range(1, len(groups[1]) + 1))
