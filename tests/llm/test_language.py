"""Held-out accuracy and defined results for odd texts."""

from pyspark.sql import functions as F

from starcube.llm.language import identify, learn


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    got = identify(docs.filter(held_out), learn(docs.filter(~held_out)))
    right, n, low = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score")).first()
    assert n > 200 and right > 0.98 and low > 0.25


def test_odd_texts(spark):
    """Made-up words of two invented languages."""
    docs = spark.createDataFrame([("aa", "bla blo blu " * 9, "x"), ("bb", "kri kra kro " * 9, "x"), (None, "kri", "x"),
                                  ("aa", None, "x")], "lang string, text string, score string")
    model = learn(docs)
    texts = ["BLA blo", "krikro", None, "", "12 !? ²", "жук", "bla " * 100_000]
    got = identify(spark.createDataFrame([(t, "s") for t in texts], "text string, score string"), model).collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "und", "und", "und", "aa", "aa"]
    assert all(0 <= r.score <= 1 for r in got) and got[5].score == 0.5 and got[0].score > 0.9
    assert identify(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in identify(docs, learn(docs.limit(0))).collect()} == {"und"}


def test_every_label_is_learned(spark):
    labelled = spark.sql("SELECT concat('l', id) AS lang, translate(id, '0123456789', 'abcdefghij') AS text FROM range(1100)")
    assert len(learn(labelled).languages) == 1100
