"""Collocations: phrases whose words occur together far more often than by chance.

A phrase can only be frequent if all its words and word pairs are. So the
corpus is read three times. The first two passes fingerprint every word and
every word pair by prefix polynomials (Rabin-Karp), add up the fingerprints in
a shuffle and keep the frequent ones in a bit table of fixed size. The third
pass looks at runs of frequent pairs only. There, occurrences with the same
fingerprints are compared word by word, so no two phrases are ever mixed up,
and the text of what is left is counted. On a very large corpus the bit tables
let more rare phrases through to the last count; the result stays the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.components import stored
from starcube.llm.hashing import Prefixes, lower_ascii, slices, text_bytes

TABLE_BITS = 1 << 26
HELD = 1_000_000  # fingerprints that a task gathers before it adds them up
PRINT_BITS = np.uint64((1 << 40) - 1)  # shorter fingerprints shuffle less; the last count is exact anyway
SALTS = 64

# Bytes between words: spaces part words, punctuation and line ends part pieces as well.
_SPACE, _BREAK = b" \t", b".,;:!?\n\x0b\x0c\r"
_KIND = np.zeros(256, np.uint8)
_KIND[list(_SPACE)] = 1
_KIND[list(_BREAK)] = 2


class Words:
    """The words of a batch of documents, with their piece, language and fingerprints."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_bytes(batch["text"])
        self.data = data = lower_ascii(data)
        kind = _KIND[data]
        first = offsets[:-1][offsets[:-1] < len(data)]
        edge = np.zeros(len(data) + 2, bool)  # edge[i + 1]: no word runs into byte i
        self.inside = kind == 0
        edge[1:-1] = ~self.inside
        begins = edge[:-2].copy()
        begins[:1] = True
        begins[first] = True
        self.start = np.flatnonzero(self.inside & begins)
        ends = edge[2:].copy()
        ends[-1:] = True
        ends[first[first > 0] - 1] = True
        self.end = np.flatnonzero(self.inside & ends) + 1
        breaks = kind == 2
        breaks[first] = True
        self.piece = np.cumsum(breaks, dtype=np.int32)[self.start]
        langs = pc.fill_null(batch["lang"], "und").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        row = np.searchsorted(offsets, self.start, "right") - 1
        self.lang = langs.indices.to_numpy()[row].astype(np.int64)
        seeds = np.array([int.from_bytes(_digest(x), "little") for x in self.langs], np.uint64)
        self.seed = seeds[self.lang]
        self.hashes = Prefixes(data).part(self.start, self.end)

    def word_prints(self) -> np.ndarray:
        return (self.hashes ^ self.seed) & PRINT_BITS

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Position and fingerprint of each word that has a next one in its piece."""
        at = np.flatnonzero(self.piece[1:] == self.piece[:-1])
        return at, (Prefixes(self.hashes).part(at, at + 2) ^ self.seed[at]) & PRINT_BITS


def _digest(text: str) -> bytes:
    return blake2b(text.encode(), digest_size=8).digest()


def _passes(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which fingerprints have their bit set in a table of 64-bit words."""
    place = prints % np.uint64(TABLE_BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _bit_table(prints: DataFrame) -> np.ndarray:
    """A bit table of fixed size with the bits of all fingerprints ``h`` set."""
    place = F.col("h").bitwiseAND(F.lit(TABLE_BITS - 1))
    words = prints.groupBy(F.shiftright(place, 6).alias("i")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(h & 63 AS INT))")).alias("bits")).toArrow()
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[words["i"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def _counted(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Add up fingerprints of many parts, so that fewer rows are shuffled."""

    def added(prints: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, place = np.unique(np.concatenate(prints), return_inverse=True)
        return values, np.bincount(place, np.concatenate(counts)).astype(np.int64)

    prints, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in parts:
        values, n = np.unique(part, return_counts=True)
        prints.append(values)
        counts.append(n)
        if sum(map(len, prints)) > HELD:
            values, n = added(prints, counts)
            prints, counts = [values], [n]
            if len(values) > HELD // 2:
                yield pa.record_batch({"h": pa.array(values.view(np.int64)), "c": pa.array(n)})
                prints, counts = [values[:0]], [n[:0]]
    values, n = added(prints, counts)
    yield pa.record_batch({"h": pa.array(values.view(np.int64)), "c": pa.array(n)})


def _phrases(words: Words, one: np.ndarray, two: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Each phrase of the batch that may be frequent, with its language and count.

    Words are told apart by their bytes, and a phrase by the phrase without
    its last word and that word, so equal numbers mean equal text.
    """
    lengths = words.end - words.start
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)),
        pa.py_buffer(words.data[words.inside])]).dictionary_encode()
    word, n_words = texts.indices.to_numpy().astype(np.int64), len(texts.dictionary)
    at, prints = words.pairs()
    linked = np.zeros(len(word) + 1, bool)
    linked[at[_passes(two, prints)]] = True
    at = np.flatnonzero(_passes(one, words.word_prints()))
    key = words.lang[at] * n_words + word[at]
    for size in range(1, longest + 1):
        if len(at) == 0:
            return
        _, first, group, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        shown = [texts.dictionary.take(pa.array(word[at[first] + i])) for i in range(size)]
        phrase = pc.binary_join_element_wise(*shown, pa.scalar(b" ", pa.large_binary())).cast(pa.binary())
        yield pa.record_batch({
            "lang": pa.array(words.langs).take(pa.array(words.lang[at[first]])),
            "phrase": phrase.cast(pa.string()), "f": pa.array(counts)})
        more = linked[at + size - 1]
        at, key = at[more], group[more]
        key = key * n_words + word[at + size]


def count_phrases(documents: DataFrame, min_count: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of one word and more, and all words, per language.

    Returns ``lang, phrase, words, f`` of every phrase with f >= ``min_count``,
    and ``lang, n`` with the number of word occurrences. Words are parted by
    spaces and tabs, and no phrase reaches over punctuation or a line end.
    A-Z count as lower case, null texts as empty, null languages as ``und``.
    """
    texts = documents.select("text", "lang")
    context = documents.sparkSession.sparkContext

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()

        def prints() -> Iterator[np.ndarray]:
            for part in slices(batches, "text"):
                words = Words(part)
                totals.update(dict(zip(words.langs, np.bincount(words.lang, minlength=len(words.langs)).tolist())))
                yield words.word_prints()

        for counted in _counted(prints()):
            yield pa.record_batch({"lang": pa.nulls(counted.num_rows, pa.string()), "h": counted["h"], "c": counted["c"]})
        yield pa.record_batch({"lang": pa.array(list(totals), pa.string()), "h": pa.nulls(len(totals), pa.int64()),
                               "c": pa.array(list(totals.values()), pa.int64())})

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def prints() -> Iterator[np.ndarray]:
            for part in slices(batches, "text"):
                words = Words(part)
                known = np.append(_passes(one.value, words.word_prints()), False)
                at, pairs = words.pairs()
                yield pairs[known[at] & known[at + 1]]

        yield from _counted(prints())

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield from _phrases(Words(part), one.value, two.value, longest)

    frequent = F.sum("c") >= min_count
    sums = stored(texts.mapInArrow(count_words, "lang string, h bigint, c bigint").groupBy("lang", "h").agg(
        F.sum("c").alias("c")).filter(F.col("h").isNull() | (F.col("c") >= min_count)), "phrases")
    one = context.broadcast(_bit_table(sums.filter("h IS NOT NULL")))
    pairs = texts.mapInArrow(count_pairs, "h bigint, c bigint").groupBy("h").agg(frequent.alias("ok")).filter("ok")
    two = context.broadcast(_bit_table(pairs))
    phrases = texts.mapInArrow(spell_out, "lang string, phrase string, f bigint").groupBy(
        "lang", "phrase").agg(F.sum("f").alias("f")).filter(F.col("f") >= min_count).withColumn(
        "words", F.size(F.split("phrase", " ")))
    return stored(phrases, "phrases"), sums.filter("h IS NULL AND c > 0").select("lang", F.col("c").alias("n"))


def mine_phrases(documents: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000,
                 absorbed_percent: int = 100) -> DataFrame:
    """The ``top`` collocations of each language, best first.

    Reads the columns ``text`` and ``lang``; others are ignored. A phrase of
    2 to ``longest`` words that occurs ``a`` >= ``min_count`` times is cut in
    two where it holds together least: of all cuts into parts that occur l
    and r times, the lowest floor(1000 a n / (l r)) is its score, n being all
    words of the language. A phrase gives way to a longer one around it that
    occurs at least ``absorbed_percent`` of a hundred times as often. Equal
    scores rank by count, then by phrase in byte order. An empty table, or
    one without frequent phrases, gives no rows; repeated rows all count.
    """
    phrases, totals = count_phrases(documents, min_count, longest)
    known = phrases.select("lang", "phrase", "f")
    # An extension by one word is enough: what lies between two phrases is as frequent as the longer one.
    words = F.split("phrase", " ")
    size = F.col("words")
    longer = phrases.filter("words > 2").select(
        "lang", F.explode(F.array(F.array_join(F.slice(words, F.lit(1), size - 1), " "),
                                  F.array_join(F.slice(words, F.lit(2), size - 1), " "))).alias("phrase"), "f"
    ).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    alone = phrases.filter("words > 1").join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("f")))
    cuts = alone.select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = cuts.select("*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
                        F.array_join(F.slice(words, F.col("k") + 1, size - F.col("k")), " ").alias("right"))
    counted = parts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(
        known.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
    # Products of counts pass 64 bits; DIV on decimals is exact.
    scored = counted.withColumn("score", F.expr(
        "CAST(1000 * CAST(a AS DECIMAL(19)) AS DECIMAL(22)) * CAST(n AS DECIMAL(16)) DIV "
        "(CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))"))
    lowest = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("c")).select("lang", "phrase", "c.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Rank within parts of a language first, so that no task sorts all its phrases.
    salt = F.pmod(F.hash("phrase"), F.lit(SALTS))
    best = lowest.withColumn("rank", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order))).filter(
        F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
