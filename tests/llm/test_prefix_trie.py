import hashlib
import random

import pytest

from crewscore.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """Every node by comparing the conversations' beginnings; (id, [(role, text), ...])."""
    nodes = {}
    for number, turns in conversations:
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(number)
    out = set()
    for path, members in nodes.items():
        below = [other for other in nodes if other[:len(path)] == path]
        children = lambda node: [other for other in nodes if len(other) == len(node) + 1 and other[:len(node)] == node]
        ends = sorted(number for number, turns in conversations if tuple(turns) == path)
        out.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children(path)),
                 sum(not children(node) for node in below),
                 sum((len(nodes[node]) - 1) * len(node[-1][1].encode()) for node in below if node),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def conversations(seed, count):
    """Made-up chats: few different turns, so that openings and whole conversations repeat."""
    rng = random.Random(seed)
    turns = [("user", "hello"), ("user", "grüße"), ("assistant", "hello"), (None, "x"), ("user", None)]
    own = [(number * 3 - 7, [rng.choice(turns) for _ in range(rng.choice([1, 2, 3, 3, 6]))]) for number in range(count)]
    return own + [(9000 + number, [turns[0], turns[2]]) for number in range(count)]


def trie(spark, own):
    rows = [(number, None if at == 0 else at, *turn) for number, turns in own for at, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return prefix_trie.prefix_trie(prefix_trie.conversation_turns(spark.createDataFrame(rows, SCHEMA)))


@pytest.mark.parametrize("seed,count,shards", [(1, 40, 4), (2, 40, 30), (3, 3, 7), (4, 25, 1)])
def test_nodes_equal_a_full_comparison(spark, monkeypatch, seed, count, shards):
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(shards))
    try:
        own = conversations(seed, count)
        out = [tuple(row) for row in trie(spark, own).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    filled = [(number, [(role or "", text or "") for role, text in turns]) for number, turns in own]
    assert len(out) == len(set(out)) and set(out) == expected(filled)


def test_odd_tables(spark):
    assert trie(spark, []).count() == 0
    turnless = spark.createDataFrame([(4, []), (2, None), (None, [])],
                                     "conv_id long, turns array<struct<key:string,n_bytes:bigint>>")
    ends = hashlib.sha256(b"2,4").hexdigest()
    assert [tuple(row) for row in prefix_trie.prefix_trie(turnless).collect()] == [(2, 0, None, 2, 0, 1, 0, ends)]


def test_long_conversations_and_repeated_rows(spark):
    long = [("user", f"{at} " + "word " * 50) for at in range(3000)]
    out = trie(spark, [(1, long), (2, long[:2000])]).collect()
    assert len(out) == 3001 and max(row.depth for row in out) == 3000
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "b")]
    turns = prefix_trie.conversation_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(row.conv_id, len(row.turns)) for row in turns] == [(1, 2)]
