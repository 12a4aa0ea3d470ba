"""Language identification by word frequencies, backing off to letter n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcube.llm.hashing import slices

UNKNOWN = "und"
# Bounds of the training sample and of the model, per language.
SAMPLE_DOCUMENTS = 5_000
MODEL_WORDS = 20_000
MODEL_GRAMS = 20_000
_LONGEST = 5
_WORD = r"\p{L}[\p{L}\p{M}]*"
_REMEMBERED = 100_000


def _sample(labelled: DataFrame, documents: int) -> DataFrame:
    """About ``documents`` texts of each language, chosen by a hash of the text."""
    counts = labelled.groupBy("lang").count().select(F.col("lang").alias("language"), "count")
    return labelled.join(F.broadcast(counts), F.col("lang") == F.col("language")).filter(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("count") < documents * 1_000_000).select("lang", "text")


def _most_frequent(counted: DataFrame, term: str, limit: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("n"), term)
    return counted.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= limit).drop("place")


class Model:
    """Log frequencies of words and letter n-grams in each language."""

    def __init__(self, words: list[tuple[str, str, int]], grams: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, *_ in words})
        self.words, word_logs = self._logs(words, lambda term: 0, 0)
        self.grams, gram_logs = self._logs(grams, len, len(self.words))
        logs = np.concatenate([word_logs, gram_logs])
        self.logs = logs - logs.mean(axis=1, keepdims=True) if len(logs) else logs

    def _logs(self, rows, kind, first: int) -> tuple[dict[str, int], np.ndarray]:
        column = {lang: i for i, lang in enumerate(self.languages)}
        counts: dict[str, np.ndarray] = {}
        totals: dict[int, np.ndarray] = {}
        for lang, term, n in rows:
            counts.setdefault(term, np.full(len(column), 0.5))[column[lang]] += n
            totals.setdefault(kind(term), np.ones(len(column)))[column[lang]] += n
        logs = [np.log(n / totals[kind(term)]) for term, n in counts.items()]
        return {term: first + i for i, term in enumerate(counts)}, np.reshape(logs, (len(logs), len(column)))

    def rows(self, word: str) -> tuple[int, ...]:
        """Rows of ``logs`` whose mean scores a word: its own, or else those of
        its longest known n-grams; none if no letter is known."""
        if word in self.words:
            return (self.words[word],)
        padded = f" {word} "
        for n in range(min(_LONGEST, len(padded)), 0, -1):
            known = [g for i in range(len(padded) - n + 1) if (g := self.grams.get(padded[i:i + n])) is not None]
            if known:
                return tuple(known)
        return ()


def learn(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn the languages of a labelled table (``lang``, ``text``).

    Rows without a label or a text are ignored. The sample, and the words and
    n-grams kept per language, are bounded by this module's constants.
    """
    labelled = documents.select("lang", "text").filter("lang IS NOT NULL AND text IS NOT NULL")
    words = _sample(labelled, sample).select(
        "lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(f"({_WORD})"))).alias("word")).groupBy(
        "lang", "word").agg(F.count("*").alias("n")).persist()
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = words.select("lang", "n", padded.alias("padded")).select("lang", "n", "padded", F.explode(
        F.sequence(F.lit(1), F.lit(_LONGEST))).alias("size")).filter(F.length("padded") >= F.col("size")).select(
        "lang", "n", "padded", "size", F.explode(F.sequence(F.lit(1), F.length("padded") - F.col("size") + 1)).alias("at")).select(
        "lang", "n", F.col("padded").substr(F.col("at"), F.col("size")).alias("gram")).groupBy(
        "lang", "gram").agg(F.sum("n").alias("n"))
    model = Model([tuple(r) for r in _most_frequent(words, "word", MODEL_WORDS).collect()],
                  [tuple(r) for r in _most_frequent(grams, "gram", MODEL_GRAMS).select("lang", "gram", "n").collect()])
    words.unpersist()
    return model


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from the whole ``text`` alone.

    ``score`` (0 to 1) is the probability of the language for a stretch of
    five average words, so it is near 1 / languages for a text that resembles
    none. A null text, or one without a letter, is ``und`` with score 0, and so
    is every text if nothing was learned. Other columns pass through; input
    columns of these two names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, find, known = shared.value, regex.compile(_WORD).findall, {}
        for part in slices(batches, "text"):
            if len(known) > _REMEMBERED:
                known.clear()
            languages, scores = [], []
            for text in part["text"].to_pylist():
                counts = Counter(find(text.lower())) if text else None
                if not counts or not model.languages:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                for word in counts:
                    if word not in known:
                        known[word] = model.rows(word)
                rows = [known[w] for w in counts]
                n = np.fromiter(map(len, rows), int, len(rows))
                weights = np.fromiter(counts.values(), float, len(counts))
                each = np.repeat(weights / np.maximum(n, 1), n)
                mean = each @ model.logs[np.fromiter(chain.from_iterable(rows), int, len(each))] / weights.sum()
                odds = np.exp(5 * (mean - mean.max()))
                languages.append(model.languages[int(mean.argmax())])
                scores.append(float(1 / odds.sum()))
            yield part.append_column("lang_pred", pa.array(languages, pa.string())).append_column(
                "score", pa.array(scores, pa.float64()))

    return documents.mapInArrow(run, StructType([*documents.schema, *StructType().add(
        "lang_pred", "string").add("score", "double")]))
