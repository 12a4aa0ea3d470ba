"""Repeated byte strings against a plain scan in document order."""

import random

import pyarrow as pa

from starcube.llm import repeats
from starcube.llm.repeats import remove_repeats


def expected(rows, length):
    seen, out = set(), []
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(part)
        out.append((doc, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def texts():
    """Made-up texts with shared passages, loops and characters of several bytes."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeéß", k=rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(n)) for n in (20, 35, 60, 200)]
    out = []
    for _ in range(80):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30))) for _ in range(3)]
        out.append(rng.choice(passages).join(parts[:rng.randint(1, 3)]))
    return out + [None, "", "short", "a" * 700, "a" * 300, "ab" * 400, "ba" * 99, passages[3], passages[3],
                  passages[3][50:400], "abcdefghijklmnopqrstuvwxyz0123456789" * 30]


def check(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(t, d, 1) for d, t in rows], "text string, doc_id long, start int").repartition(5)
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert len(got) == len(rows)
    for doc, kept in expected(rows, 100):
        assert bytes(got[doc].kept) == kept, doc
        data = (rows[doc][1] or "").encode()
        assert len(data) - len(kept) == sum(s.end - s.start for s in got[doc].removed)


def test_same_as_plain_scan(spark):
    check(spark)


def test_crowded_grams_are_split(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SPLIT_ABOVE", 2)
    check(spark)


def test_large_groups_stream():
    rng = random.Random(1)
    rows = sorted((1, d, 7 * d, bytes(rng.choices(b"ab", k=30)) + b"x" * 90) for d in range(300))
    batch = pa.record_batch([list(c) for c in zip(*rows)], ["gram", "doc_id", "start", "piece"])
    whole, parts = ([x for b in repeats._repeated_spans(100, size)([batch]) for x in zip(*b.to_pydict().values())]
                    for size in (10**9, 2000))
    assert set(whole) == set(parts) and whole


def test_shared_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    text = " ".join(map(str, range(100)))
    got = remove_repeats(spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], schema)).collect()
    assert sorted(len(r.kept) for r in got) == [0, len(text), len(text), len(text)]
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
