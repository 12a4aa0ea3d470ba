"""Collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

from starcube.llm.collocations import mine_phrases

COLUMNS = "doc_id long, text string, lang string, phrase int"


def brute_force(rows, least, top):
    f, n = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                f.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    found = {}
    frequent = {p: c for p, c in f.items() if c >= least}
    for (lang, *words), a in frequent.items():
        inside = any(len(q) > len(words) + 1 and q[0] == lang and c >= a and any(
            list(q[i:i + len(words)]) == words for i in range(1, len(q))) for q, c in frequent.items())
        if len(words) > 1 and not inside:
            cuts = []
            for k in range(1, len(words)):
                l, r = f[lang, *words[:k]], f[lang, *words[k:]]
                cuts.append((1000 * a * n[lang] // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s)
            for lang, best in found.items() for i, (s, a, p, l, r) in enumerate(sorted(best)[:top])]


def test_matches_a_full_count(spark):
    draw = random.Random(5)
    vocabulary = ["the", "The", "a", "of", "new", "york", "São", "日本", "x\x00y", "of.", "city,", "long\tway", "é"]
    rows = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([0, 1, 5, 40]))) + draw.choice(["", " new york city hall"]),
             draw.choice(["en", "de", None, ""]), 1) for i in range(300)]
    rows += [(1, None, "en", 1), (2, "", None, 1), (3, "  \n ", "de", 1), (3, "w " * 30000, "en", 1), (None, "a b\ra b", "en", None)]
    documents = spark.createDataFrame(rows, COLUMNS).repartition(3)
    for least, top in ((4, 50), (12, 2000)):
        got = [tuple(r) for r in mine_phrases(documents, least, top=top).collect()]
        assert len(got) > 20 and sorted(got) == sorted(brute_force(rows, least, top))


def test_without_frequent_phrases(spark):
    rows = [(1, "once upon a time", "en", 1), (2, None, None, 1)]
    assert mine_phrases(spark.createDataFrame(rows, COLUMNS)).collect() == []
    assert mine_phrases(spark.createDataFrame([], COLUMNS)).collect() == []
