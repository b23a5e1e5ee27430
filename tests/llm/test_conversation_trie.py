"""The trie against one built from every prefix of every conversation."""

import hashlib
import random

from tripkit.llm.conversation_trie import prefix_trie

# `block` and `id` clash with names the operator uses.
SCHEMA = "conv_id long, turn long, role string, text string, block string, id int"


def made_up_conversations():
    """Invented chat turns: a crowd with one opening, copies, repeated rows, nulls and one very long talk."""
    rng = random.Random(5)
    talks = {c: [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "well …"])) for _ in range(rng.randint(1, 11))]
             for c in range(60)}
    talks |= {c: [("user", "hello"), ("assistant", "hi")] for c in range(100, 140)}
    talks |= {c: [("user", "hello")] + [("user", f"line {i} {c % 2 if i > 30 else ''}") for i in range(41)] for c in (200, 201, 203)}
    talks |= {300: [("", "")], 301: [("", ""), ("", "")], 302: [("ab", "c")], 303: [("a", "bc")]}
    return talks


def nodes_of(talks):
    members, out = {}, []
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for path in members:
        children.setdefault(path[:-1] if path else None, []).append(path)
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(path))
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children.get(path, [])),
                    sum(p not in children for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_equals_that_of_all_prefixes(spark):
    talks = made_up_conversations()
    rows = [(c, t or None, role or None, text or None, "x", 1) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    silent = spark.createDataFrame([(7,), (500,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), silent).collect()
    assert sorted(map(tuple, got), key=str) == nodes_of(talks | {500: []})


def test_no_conversation_has_no_node_and_silent_ones_only_a_root(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).count() == 0
    root = prefix_trie(nothing, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(2, 0, None, 2, 0, 1, 0)]
    assert root[0].ends_sha256 == hashlib.sha256(b"2,4").hexdigest()
