"""The prefix trie against a trie built in memory, from made-up chat turns."""

import hashlib
import random
from collections import defaultdict

from tidemart.llm import prefixes

TURNS = "conv_id long, turn int, role string, text string"


def _in_memory(sequences: dict[int, list[tuple]]) -> set[tuple]:
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            node = tuple(turns[:depth])
            members[node].append(conv)
            if depth:
                children[node[:-1]].add(node)
        ends[tuple(turns)].append(conv)
    totals, out = {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = sum(b[0] for b in below) or 1, sum(b[1] for b in below) + saved
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), *totals[node],
                 hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return out


def test_equals_a_trie_in_memory(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "WALKED", 50)
    monkeypatch.setattr(prefixes, "BLOCK_BITS", 5)
    monkeypatch.setattr(prefixes, "ENDS_BITS", 2)
    rng = random.Random(8)
    sequences = {c: [(rng.choice(["user", "bot"]), rng.choice(["hi", "yes", "é😀"])) for _ in range(rng.choice([0, 1, 2, 4, 9]))] for c in range(-5, 200)}
    # One conversation many times over, and one long one.
    sequences |= {c: [("user", "same"), ("", "")] for c in range(300, 420)} | {500: [("user", str(i)) for i in range(150)]}
    rows = [(c, 2 * i, r or None, t or None) for c, turns in sequences.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*sequences, 3, 3, None]], "conv_id long")
    found = [tuple(r) for r in prefixes.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()]
    assert len(found) == len(set(found)) and set(found) == _in_memory(sequences)


def test_null_and_repeated_turns(spark):
    rows = [(1, 1, "a", "second"), (1, None, "a", "first"), (2, None, "a", "first"), (2, 5, "b", "x"), (2, 5, "b", "x")]
    found = {(r.conv_id, r.depth): r for r in prefixes.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert sorted(found) == [(1, 0), (1, 1), (1, 2), (2, 2), (2, 3)]
    assert found[1, 1].n_convs == 2 and found[1, 0].n_leaves == 2 and found[1, 0].saved_tokens == 5 and found[2, 3].parent_conv_id == 2


def test_empty_table(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_places_of_a_list(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "WALKED", 10)
    order = list(range(500))
    random.Random(9).shuffle(order)
    name = lambda i: i.to_bytes(4, "big")
    links = spark.createDataFrame([(name(a), name(b)) for a, b in zip(order, order[1:])] + [(name(order[-1]), None)], "id binary, next binary")
    assert {bytes(r.id): r.place for r in prefixes.places(links).collect()} == {name(a): i for i, a in enumerate(order)}
