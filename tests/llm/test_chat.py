"""Round trip, budget and loss mask of formatted conversations."""

import random

from starcube.llm.chat import format_conversations, read_conversations


def test_round_trip_budget_and_mask(spark):
    """Made-up turns, some with control strings in their text."""
    rng = random.Random(8)
    parts = ["<|end|>", "<\\|end|>", "<|user|>", "<<||", "\\", "\n", "é🙂", "word " * 20, "", "x"]
    rows, talks = [], {}
    for conv in range(60):
        roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(0, 9)
        for turn, role in enumerate(roles or ["assistant"]):
            text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
            talks.setdefault(conv, []).append((role, text))
            rows.append((text or None, conv, turn, role, 1))
    rng.shuffle(rows)
    rows += [("lone", None, None, None, 1), ("same", 99, 1, "user", 1), ("same", 99, 1, "user", 1)]
    talks |= {None: [("", "lone")], 99: [("user", "same")] * 2}
    windows = format_conversations(spark.createDataFrame(
        rows, "text string, conv_id long, turn int, role string, window int"), 120, 40).persist()
    got = {r.conv_id: r for r in read_conversations(windows).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == talks
    assert all(r.loss == [t for role, t in talks[c] if role == "assistant"] for c, r in got.items())
    several = 0
    for w in windows.collect():
        turns = w.text.split("<|end|>")[:-1]
        tokens = sum(-(-len((t + "<|end|>").encode()) // 4) for t in turns)
        has_system = (talks[w.conv_id][0][0] == "system")
        assert tokens <= 120 or len(turns) - has_system == 1
        assert len(turns) > w.n_repeated or len(turns) == 1
        if w.window:
            several += 1
            assert turns[0].startswith("<|system|>") == has_system
    assert several > 20


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert read_conversations(format_conversations(empty)).count() == 0


def test_long_conversation(spark):
    # Made-up turns.
    turns = [(1, i, ("user", "assistant")[i % 2], f"turn {i} " + "word " * (i % 90)) for i in range(400)]
    windows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = read_conversations(windows).first()
    assert [tuple(t) for t in back.turns] == [t[2:] for t in turns]
    assert back.loss == [text for *_, role, text in turns if role == "assistant"]
