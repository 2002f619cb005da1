"""The prefix tree of conversations against one built in a dictionary."""

import hashlib
import random
from collections import defaultdict

from tradeflow.llm.prefixes import number_turns, prefix_tree, rank_list
from tradeflow.session import ensure_checkpoint_dir

# All turns are made up.
TURNS = "conv_id long, turn int, role string, text string, place string, a int, node string"


def plain_tree(conversations):
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = {node: ",".join(str(c) for c in ids if len(conversations[c]) == len(node)) for node, ids in members.items()}
    return sorted((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node],
                   hashlib.sha256(ends[node].encode()).hexdigest()) for node, ids in members.items())


def test_tree_of_conversations(spark):
    rng = random.Random(6)
    said = {i: [(rng.choice(["user", "bot"]), rng.choice(["", "né", "ok"])) for _ in range(rng.randint(0, 4))] for i in range(-3, 60)}
    said |= {i: [("user", "hi")] for i in range(100, 250)}  # one opening that most share
    said |= {500: [("user", str(i // 3)) for i in range(700)], 501: [("user", str(i // 3)) for i in range(650)]}  # long ones
    rows = [(i, n, role, text, "x", n, "y") for i, turns in said.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in said], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, TURNS), ids)
    assert sorted(map(tuple, found.collect())) == plain_tree(said)


def test_tree_with_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "user", "x"), (1, 2, "user", "x"), (2, None, "", ""), (None, 1, "user", "lost"), (3, 5, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    expected = plain_tree({1: [("", ""), ("user", "x"), ("user", "x")], 2: [("", "")], 3: [("user", "")]})
    assert sorted(map(tuple, prefix_tree(turns).collect())) == expected
    assert prefix_tree(turns.limit(0)).count() == 0
    alone = prefix_tree(turns.limit(0), spark.createDataFrame([(9,), (None,)], "conv_id long")).collect()
    assert list(map(tuple, alone)) == plain_tree({9: []})


def test_places_in_a_conversation_that_reaches_over_ranges(spark):
    ensure_checkpoint_dir(spark)
    rows = [(c, n) for c, size in ((1, 5), (2, 2000), (3, 1)) for n in range(size)]
    numbered = number_turns(spark.createDataFrame(rows, "conv_id long, turn int"), []).collect()
    assert len(numbered) == len(rows) and all(r.place == r.turn + 1 for r in numbered)


def test_ranks_of_lists(spark):
    ensure_checkpoint_dir(spark)
    links = [(i, i + 1 if i % 50 else None) for i in range(1, 201)]
    ranks = {r.item: r.rank for r in rank_list(spark.createDataFrame(links, "item long, next long")).collect()}
    assert ranks == {i: (-i) % 50 + 1 for i in range(1, 201)}
