"""The prefix trie against nodes collected in plain Python dictionaries."""

import random
import re
from hashlib import sha256

import numpy as np

from starcube.llm.prefix_trie import find_close, turn_lists
from starcube.llm.queries import shared_openings

TYPE = "conv_id long, turns array<struct<role:string,text:string>>, depth int"


def brute_force(conversations):
    members, ends = {}, {}
    for conv, turns in conversations.items():
        turns = tuple((r or "", t or "") for r, t in turns or ())
        ends.setdefault(turns, []).append(conv)
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in below if n}
        saved = sum((len(members[n]) - 1) * len(re.findall("[^\x20\x09-\x0d]+", n[-1][1])) for n in below if n)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below), saved,
                     sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return sorted(rows, key=str)


def check(spark, conversations, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.createDataFrame([(c, t, 5) for c, t in conversations.items()], TYPE)
        assert sorted(map(tuple, shared_openings(rows).collect()), key=str) == brute_force(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_matches_brute_force_over_many_shards(spark):
    """Made-up chats: shared openings, one very common conversation, empty and missing turns."""
    draw = random.Random(3)
    words = ["hi", "hi there", " what\tnow \n", "", None, "Hi"]
    chats = {i: [(draw.choice(["user", "assistant", None]), draw.choice(words)) for _ in range(draw.randrange(5))]
             for i in range(-5, 120)}
    chats |= {1000 - i: [("user", "good day"), ("assistant", "good day to you")] for i in range(90)}
    chats |= {2000: None, 2001: [("user", "good day")], 2002: [("user", "w")] * 300, 2003: [("user", "w")] * 299}
    for partitions in (1, 13):
        check(spark, chats, partitions)


def test_small_tables(spark):
    for chats in ({}, {7: []}, {7: [("a", "b")]}, {7: [("a", "b")], 8: []}):
        check(spark, chats, 3)


def test_roles_and_texts_do_not_run_together(spark):
    check(spark, {1: [("ab", "c")], 2: [("a", "bc")], 3: [("", "abc")], 4: [("1", ":x")]}, 2)


def test_turns_are_ordered_null_first(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", None), (1, 1, None, "y"), (None, 1, "a", "z")]
    got = turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r[0], [tuple(t) for t in r[1]]) for r in got] == [(1, [("a", ""), ("", "y"), ("b", "x")])]


def test_find_close_over_long_sequences():
    draw = random.Random(1)
    for length in (1, 2, 40, 3000):
        signs, balance = [], 0
        while len(signs) < 2 * length or balance:
            step = 1 if balance == 0 or len(signs) + balance < 2 * length and draw.random() < 0.6 else -1
            signs.append(step)
            balance += step
        stack, want = [], {}
        for i, sign in enumerate(signs):
            if sign == 1:
                stack.append(i)
            else:
                want[stack.pop()] = i
        opens = np.array(sorted(want))
        assert find_close(np.cumsum(signs), opens).tolist() == [want[i] for i in opens.tolist()]
