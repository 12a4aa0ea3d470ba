"""Repeated lines against a comparison of every pair of lines."""

import random
import re

from starcube.llm.lines import remove_repeated_lines


UNSPACED = "\u0e00-\u0eff\u3000-\u9fff"


def words(line):
    return re.findall(rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def long(line):
    return sum(0.5 if re.match(f"[{UNSPACED}]", w) else 1 for w in line) >= 5


def expected(rows):
    earlier, out = [], {}
    for doc, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            w = words(line)
            if not w or not (w in earlier or long(w) and any(near(w, e) for e in earlier if long(e))):
                kept.append(line)
            earlier.append(w)
        out[doc] = None if text is None else "\n".join(kept)
    return out


def texts():
    """Made-up lines, many of them one or two words away from another."""
    rng = random.Random(11)
    vocabulary = ["the", "The", "a", "é", "x1", "of", "on"]
    bases = [rng.choices(vocabulary, k=rng.randint(3, 12)) for _ in range(25)]
    out = []
    for _ in range(60):
        lines = []
        for _ in range(rng.randint(0, 5)):
            line = list(rng.choice(bases))
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.randrange(len(line))
                line[at:at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
                line = line or ["a"]
            lines.append(rng.choice([" ", "  "]).join(line))
        out.append("\n".join(lines))
    return out + [None, "", "\n", "\n\n", "a b c d e\n", "a b c d e\n\n", "q " * 30_000, "q " * 30_001, "a b c d"]


def test_same_as_all_pairs(spark):
    rows = list(enumerate(texts()))
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([(1, t, d, "x", None) for d, t in rows],
                                 "line int, text string, doc_id int, gone string, `a.b` string").repartition(3)
    got = remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_removed_lines"] and got.schema["doc_id"] == docs.schema["doc_id"]
    assert {r.doc_id: r.text for r in got.collect()} == expected(rows)


def test_short_lines_and_scripts_without_spaces(spark):
    lines = ["All rights reserved.", "今天天气很好我们去公园玩", "สวัสดีครับยินดีต้อนรับ", "你好", "x中y"]
    copies = ["all  rights reserved.", "今天天气很好他们去公园玩", "สวัสดีครับยินดีต้อนรับ", "你好", "x中 y"]
    others = ["All rights waived.", "今天天气不好他们去学校玩", "你们", ""]
    rows = [(1, "\n".join(lines)), (2, "\n".join(copies + others + [""]))]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == expected(rows) == {1: rows[0][1], 2: "\n".join(others + [""])}


def test_shared_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    got = remove_repeated_lines(spark.createDataFrame(
        [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (3, "A b c d f\nrest")], schema)).collect()
    assert sorted(r.text for r in got) == ["a b c d e"] * 3 + ["rest"]
    assert remove_repeated_lines(spark.createDataFrame([], schema)).count() == 0
