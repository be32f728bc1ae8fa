"""The conversation trie against one built in plain Python, on made-up chats."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tillpoint.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force(conversations):
    members = defaultdict(list)
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    children, rows = defaultdict(list), set()
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        leaves, saved = int(not children[path]), (len(members[path]) - 1) * (len(path[-1][1].split()) if path else 0)
        for child in children[path]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        totals[path] = leaves, saved
        return leaves, saved

    totals = {}
    if conversations:
        below(())
    for path, who in members.items():
        ends = ",".join(str(x) for x in sorted(who) if len(conversations[x]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(who), len(path), parent, len(who), len(children[path]), *totals[path], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_the_trie_equals_one_built_turn_by_turn(spark):
    rng = random.Random(9)
    conversations = {}
    for conv in range(-3, 300):
        said = list(conversations[rng.choice(list(conversations))]) if conversations and rng.random() < 0.8 else []
        said = said[: rng.randrange(30)] + [(rng.choice(("user", "")), " ".join("x" * rng.randrange(5))) for _ in range(rng.choice((0, 0, 1, 2, 9)))]
        conversations[conv] = said
    same = conversations[7] = [("user", "a b"), ("bot", ""), ("user", "a b")] * 8  # three column blocks
    conversations |= {1000 + k: same for k in range(50)} | {2000: same[:8], 2001: same[:16]}
    rows = []
    for conv, said in conversations.items():
        for k, (role, text) in enumerate(said):
            rows.append((conv, None if k == 0 else 10 * k, role or None, text or None))
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], SCHEMA).withColumn("depth", F.lit("other"))
    ids = spark.createDataFrame([(x,) for x in [*conversations, None, 5]], "conv_id bigint")
    found = conversation_trie(turns.repartition(7), ids)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(conversations)


def test_a_trie_of_nothing_has_no_nodes_and_of_silence_only_a_root(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(empty).count() == 0
    silent = conversation_trie(empty, spark.range(4, 7).withColumnRenamed("id", "conv_id")).collect()
    assert [tuple(r) for r in silent] == [(4, 0, None, 3, 0, 1, 0, hashlib.sha256(b"4,5,6").hexdigest())]
