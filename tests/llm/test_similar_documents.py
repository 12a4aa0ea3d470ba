"""Document groups by shingle similarity against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from starcube.llm import similar_documents as module
from starcube.llm.similar_documents import index_keys, similar_documents


def shingles(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1)))


def expected(rows, percent):
    sets = [(d, shingles(t)) for d, t in rows]
    label = {d: d for d, _ in rows}
    for d, x in sets:
        for e, y in sets:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((label[d], label[e]))
                label = {k: low if v == high else v for k, v in label.items()}
    return sorted((d, len(x), label[d]) for d, x in sets)


def texts(seed):
    """Made-up texts: copies with a few changed words, a shared passage, odd ones."""
    rng = random.Random(seed)
    words = ["w%d" % i for i in range(40)]
    passage = " ".join(rng.choices(words, k=30))
    out = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([12, 40, 90]))
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    out += [f"{passage} {' '.join(rng.choices(words, k=4))}" for _ in range(20)]
    return out + [None, "", " \t\n", "One", "one", "Two  words", "two\nwords", "Été   x", "a b c d e f g h i j k",
                  "a b c d e f g h i j k l", "x" * 100_000, "spam " * 5000, "SPAM " * 4000]


@pytest.mark.parametrize("percent", [70, 90])
def test_groups_equal_all_pairs(spark, percent):
    rows = list(enumerate(texts(percent)))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in rows], "doc_id long, text string, n long, set_id string")
    got = sorted(map(tuple, similar_documents(docs, 3, percent).collect()))
    assert got == expected(rows, percent)


def test_frequent_shingles_still_link(spark):
    """Long near copies in large numbers, so that all their shingles are frequent."""
    rng = random.Random(3)
    base = ["b%d" % i for i in range(60)]
    rows = []
    for d in range(600):
        copy = list(base)
        copy[rng.randrange(60)] = f"own{d}"
        rows.append((d, " ".join(copy)))
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()
    assert {r.component_id for r in got} == {r[2] for r in expected(rows[:60], 80)} == {0}


@pytest.mark.parametrize("percent", [67, 80, 90])
def test_sets_above_the_threshold_share_a_key(percent):
    """Random sets of all sizes, with rare and frequent shingles in any mix."""
    rng = np.random.default_rng(percent)
    for size in [*range(2, 60), 127, 128, 500, 1023, 3000]:
        base = rng.choice(2**40, size, replace=False).astype(np.uint64)
        differ = size * (100 - percent) // 100
        left = rng.integers(0, differ + 1)
        one = base[left:]
        two = base[:size - (differ - left)]
        common = len(one) + len(two) - size
        if set(one) == set(two) or 100 * common < percent * size:
            continue
        sizes = np.array([len(one), len(two)])
        row, value = np.repeat([0, 1], sizes), np.concatenate([one, two])
        seen = np.where(value % 8 < rng.integers(0, 9), 1 + value % 7, module.FREQUENT + 1 + value % 5).astype(np.int32)
        order = np.lexsort((value, seen, row))
        row, key, most = index_keys(row, value[order], seen[order], sizes, percent)
        assert set(key[row == 0]) & set(key[row == 1]), size
        # Under one of these keys each set has room for the other.
        assert set(key[(row == 0) & (most >= sizes[1])]) & set(key[(row == 1) & (most >= sizes[0])]), size


def test_keys_stay_in_proportion_to_the_text():
    size = np.array([6000])
    value = np.arange(6000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    row, key, _ = index_keys(np.zeros(6000, int), value, np.full(6000, module.FREQUENT + 1), size, 80)
    assert 0 < len(key) < 6000


def test_near_copies_below_the_threshold_are_not_all_compared(spark, monkeypatch):
    """Made-up copies of one text: with two changed words most link with it, with four none does."""
    rng = random.Random(5)
    base = ["b%d" % i for i in range(150)]
    rows = [(0, " ".join(base))]
    for d in range(1, 401):
        copy = list(base)
        for at in rng.sample(range(150), 2 if d % 4 == 0 else 4):
            copy[at] = f"own{d}x{at}"
        rows.append((d, " ".join(copy)))
    compared = []
    verified = module._verified
    monkeypatch.setattr(module, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(
        pairs, *rest))
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted(map(tuple, got)) == expected(rows, 90)
    assert sum(compared) < 5 * len(rows)


def test_large_groups_are_compared_by_their_differences(spark, monkeypatch):
    """Made-up copies that lack some words of one text: most are just too different to link."""
    rng = random.Random(8)
    base = ["b%d" % i for i in range(400)]
    rows = [(0, " ".join(base))]
    for d in range(1, 201):
        copy = list(base)
        for n, at in enumerate(sorted(rng.sample(range(400), 8 if d % 10 else 5), reverse=True)):
            copy[at:at + 1] = [f"own{d}x{at}"] if n % 3 == 0 else []
        rows.append((d, " ".join(copy)))
    rows.append((201, rows[1][1] + " end"))
    compared = []
    verified = module._verified
    monkeypatch.setattr(module, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(
        pairs, *rest))
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted(map(tuple, got)) == expected(rows, 90)
    assert sum(compared) < len(rows) ** 2 // 8


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    twice = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (2, "A b c d"), (None, "q")], schema)
    assert sorted(map(str, similar_documents(twice).collect())) == sorted(
        ["Row(doc_id=4, n_shingles=2, component_id=2)"] * 2 + ["Row(doc_id=2, n_shingles=2, component_id=2)",
                                                               "Row(doc_id=None, n_shingles=1, component_id=None)"])
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0
