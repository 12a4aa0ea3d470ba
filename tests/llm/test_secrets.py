"""Secrets: patterns against a plain scan, the network on held-out made-up keys and clean text."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from starcube.llm import secrets
from starcube.llm.secrets import find_secrets, known_spans, learn_detector

# All keys and texts below are made up for the tests.
WORDS = ("the committee published its internationalisation report about telecommunications infrastructure "
         "and counterrevolutionaries misunderstand characteristically straightforward matters today").split()


def prose(draw, n=30):
    noise = ["4195818821564764", "maria.gonzalez-fernandez@mail.example.com", "https/www/example/com/articles/today", "----------------"]
    return " ".join(draw.choice(WORDS + noise[:draw.randrange(5)]) for _ in range(n))


def key(draw, alphabet, length):
    return "".join(draw.choices(alphabet, k=length))


def corpus(draw, n=400):
    rows = []
    for i in range(n):
        secret = ["", f'token = "{key(draw, "0123456789abcdef", 40)}"', f"AKIA{key(draw, string.ascii_uppercase + string.digits, 16)}",
                  f"password={key(draw, '0123456789abcdef', 18)}"][i % 4]
        rows.append((i, f"{prose(draw)} {secret} {prose(draw)}", "old"))
    return rows


def test_patterns_drop_short_values_after_matching():
    text = "token=secret: abcdefghijklmnop PASSWD : 'ab.cd-ef/gh+ij' AKIA1234 AKIAABCDEFGHIJKLMN é0123456789abcdef0"
    got = [(("assign", "access", "hex")[k], text[s:e]) for s, k, e, _ in known_spans(text)]
    assert got == [("assign", "PASSWD : 'ab.cd-ef/gh+ij"), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef0")]


def test_every_finding_of_every_document_is_learned_from(spark):
    # More findings than any fixed number of rows to learn from would hold.
    text = F.concat(F.lit("some words token = "), F.sha2(F.col("id").cast("string"), 256), F.lit(" characteristically"))
    documents = spark.range(30_000).select(text.alias("text"))
    found = secrets.labelled_findings(documents)
    assert found.filter("secret").count() == 30_000
    assert found.filter("not secret").count() == 30_000


@pytest.mark.parametrize("part_rows", [20_000, 1_500])
def test_network_finds_unseen_kinds_of_keys_and_spares_prose(spark, monkeypatch, part_rows):
    monkeypatch.setattr(secrets, "PART_ROWS", part_rows)  # one part, or several whose networks are averaged
    draw = random.Random(4)
    columns = "doc_id long, text string, secrets string"
    detector = learn_detector(spark.createDataFrame(corpus(draw), columns))
    keys = [key(draw, string.ascii_letters + string.digits, draw.randrange(24, 60)) for _ in range(100)]
    keys.append(key(draw, string.ascii_letters + string.digits, 500))
    rows = [(i, f"{prose(draw)} {k} {prose(draw)}", None) for i, k in enumerate(keys)]
    clean = [(1000 + i, prose(draw), None) for i in range(300)]
    found = {r["doc_id"]: r for r in find_secrets(spark.createDataFrame(rows + clean, columns), detector).collect()}
    hits = sum(k in [found[i]["text"][s["start"]:s["end"]] for s in found[i]["secrets"]] for i, k in enumerate(keys))
    assert hits >= 0.9 * len(keys)
    # Numbers of 16 digits count as hexadecimal strings; the network itself must add next to nothing.
    assert sum(s["kind"] == "learned" for i in range(300) for s in found[1000 + i]["secrets"]) <= 3


def test_odd_rows_and_tables_without_findings(spark):
    columns = "doc_id long, text string"
    rows = [(1, None), (2, ""), (2, ""), (None, "x" * 200000), (3, "\n")]
    documents = spark.createDataFrame(rows, columns)
    detector = learn_detector(documents)
    assert detector.threshold > 1
    assert [r["secrets"] for r in find_secrets(documents, detector).collect()] == [[]] * 5
    assert learn_detector(documents.limit(0)).threshold > 1 and find_secrets(documents.limit(0), detector).count() == 0
    assert re.search("secrets", find_secrets(documents, detector).schema.simpleString())
