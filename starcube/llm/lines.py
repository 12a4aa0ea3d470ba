"""Removal of lines that repeat an earlier line, up to one changed word.

Two lines differ by at most one word exactly when they are equal, when one is
the other with a word deleted, or when both become equal by deleting the word
at the same place. So lines meet by joining the hashes of these variants.
Only lines that share half of their words with another one are expanded.
Scripts without spaces between words are taken character by character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcube.llm.components import stored
from starcube.llm.hashing import Prefixes, lower_ascii, mix, slices, text_bytes, word_bounds

# Lines below this size are removed as exact copies only. A character of a
# script without spaces counts as half a word.
MIN_WORDS = 5
# First two UTF-8 bytes of such characters: Thai and Lao, Burmese, Khmer,
# Chinese and Japanese with their compatibility forms and supplements.
_UNSPACED = [(0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE2BA, 0xE9BF), (0xEFA4, 0xEFAB), (0xEFBC, 0xEFBE),
             (0xF0A0, 0xF0BF)]


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Positions of the characters that are words of their own."""
    at = np.flatnonzero(data >= 0xE0)
    pair = data[at].astype(int) * 256 + data[at + 1]
    return at[np.any([(pair >= low) & (pair <= high) for low, high in _UNSPACED], axis=0)]


class _Lines:
    """The lines of some texts as sequences of word hashes."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        data = lower_ascii(data)
        breaks = np.flatnonzero(data == 10) + 1
        # A text begins a line even where the previous one ends in a line break.
        begins = np.concatenate([offsets[:-1], breaks])
        owner = np.concatenate([np.arange(len(texts)), np.searchsorted(offsets, breaks - 1, "right") - 1])
        order = np.lexsort((begins, owner))
        begins, self.row = begins[order], owner[order]
        self.number = np.arange(len(self.row)) - np.searchsorted(self.row, self.row)
        single = _unspaced(data)
        start, end = word_bounds(data, np.concatenate([begins, single, single + np.where(data[single] < 0xF0, 3, 4)]))
        self.hashes = Prefixes(Prefixes(data).part(start, end))
        line = np.searchsorted(begins, start, "right") - 1
        self.words = np.bincount(line, minlength=len(begins))
        self.first = np.cumsum(self.words) - self.words
        self.long = np.bincount(line, np.where(np.isin(start, single), 0.5, 1), len(begins)) >= MIN_WORDS

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("row", "number", "words", "first", "long"):
            setattr(self, name, getattr(self, name)[chosen])


def _tagged(values: np.ndarray, *tags) -> np.ndarray:
    for tag in tags:
        values = mix(values + np.uint64(0x9E3779B97F4A7C15) * (np.atleast_1d(tag).astype(np.uint64) + np.uint64(1)))
    return values.astype(np.int64)


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of each line that isn't blank, and those of the halves of long ones.

    A line of n words takes part as the longer one (n - 1) and as the shorter
    or an equally long one (n) of a pair; each time either half may be shared.
    """
    for part in slices(batches, "text"):
        lines = _Lines(part["text"])
        lines.keep(lines.words > 0)
        first, n, last = lines.first, lines.words, lines.first + lines.words
        halves = []
        for length in (n, n - 1):
            half = length // 2
            halves += [_tagged(lines.hashes.part(first, first + half), length, 0),
                       _tagged(lines.hashes.part(last - (length - half), last), length, 1)]
        ends = np.concatenate([[0], 4 * np.cumsum(lines.long)])
        yield pa.record_batch({
            "doc_id": part["doc_id"].take(pa.array(lines.row)), "line": pa.array(lines.number, pa.int32()),
            "content": pa.array(_tagged(lines.hashes.part(first, last), n)),
            "halves": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.stack(halves, 1)[lines.long].ravel()))})


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines whole (``cut`` -1) and with each word deleted."""
    for part in slices(batches, "text"):
        part = part.filter(part["wanted"].is_valid())
        if part.num_rows == 0:
            continue
        lines = _Lines(part["text"])
        wanted = part["wanted"]
        row = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy(zero_copy_only=False))
        start = np.searchsorted(lines.row, np.arange(part.num_rows))
        lines.keep(start[row] + wanted.flatten().to_numpy())
        first, n = lines.first, lines.words
        each = np.repeat(np.arange(len(n)), n)
        cut = np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
        at = first[each] + cut
        key = np.concatenate([
            _tagged(lines.hashes.part(first, first + n), n),
            _tagged(lines.hashes.without(first[each], at, at + 1, first[each] + n[each]), n[each] - 1)])
        line = np.concatenate([np.arange(len(n)), each])
        yield pa.record_batch({
            "key": pa.array(key), "cut": pa.array(np.concatenate([np.full(len(n), -1), cut]), pa.int32()),
            "doc_id": part["doc_id"].take(pa.array(lines.row[line])), "line": pa.array(lines.number[line], pa.int32())})


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        texts, counts = [], []
        for text, gone in zip(part["text"].to_pylist(), part["gone"].to_pylist()):
            if gone:
                gone = set(gone)
                text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
            texts.append(text)
            counts.append(len(gone or ()))
        yield pa.record_batch({"rest": part["rest"], "text": pa.array(texts, pa.string()),
                               "n_removed_lines": pa.array(counts, pa.int64())})


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Remove each line that an earlier line equals up to one word.

    One word may be changed, added or missing; case (A-Z) and white space
    don't count. Earlier means in a smaller ``doc_id``, or before in the same
    text, whether or not that line is removed too. Lines of fewer than five
    words are removed only if all words are equal: with one changed, they are
    too short to tell a copy from chance. Blank lines stay.

    In scripts without spaces between words (Chinese, Japanese, Thai, Lao,
    Khmer, Burmese) each character is a word here, and ten make a long line.

    Reads ``doc_id`` and ``text`` and returns all columns, with the remaining
    lines as ``text`` and the count of removed ones as ``n_removed_lines``.

    * Null texts stay null, empty ones empty. A text that loses every line
      becomes empty.
    * Rows that share a ``doc_id`` stand at the same place, so they don't
      remove each other's lines; rows without one are left as they are.
    * An empty table gives an empty result.
    """
    others = [c for c in documents.columns if c != "text"]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(*(
        F.col(f"`{c}`") for c in others)).alias("rest"))
    lines = stored(texts.select("doc_id", "text").filter("doc_id IS NOT NULL").mapInArrow(
        _line_keys, "doc_id bigint, line int, content bigint, halves array<bigint>"), "lines")
    firsts = stored(lines.groupBy("content").agg(
        F.min(F.struct("doc_id", "line", "halves")).alias("first")), "lines")
    copies = lines.join(firsts, "content").filter(
        F.struct("doc_id", "line") > F.struct("first.doc_id", "first.line")).select("doc_id", "line")

    by_half = Window.partitionBy("half")
    wanted = (firsts.select("content", "first.doc_id", "first.line", F.explode("first.halves").alias("half"))
              .withColumns({"low": F.min("content").over(by_half), "high": F.max("content").over(by_half)})
              .filter("low != high").groupBy("doc_id").agg(F.collect_set("line").alias("wanted")))
    by_key, place = Window.partitionBy("key"), F.struct("doc_id", "line")
    # Left joins on both sides of the job, so that one shuffle of the texts can serve both.
    near = (texts.join(wanted, "doc_id", "left").mapInArrow(_variants, "key bigint, cut int, doc_id bigint, line int")
            .repartition("key").withColumns({
                "whole": F.min(F.when(F.col("cut") < 0, place)).over(by_key),
                "shorter": F.min(F.when(F.col("cut") >= 0, place)).over(by_key),
                "same": F.min(place).over(Window.partitionBy("key", "cut"))})
            .filter(F.least("same", F.when(F.col("cut") < 0, F.col("shorter")).otherwise(F.col("whole"))) < place)
            .select("doc_id", "line"))
    gone = copies.union(near).groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    cleaned = texts.join(gone, "doc_id", "left").mapInArrow(
        _without_lines, StructType([texts.schema["rest"]]).add("text", "string").add("n_removed_lines", "long"))
    return cleaned.select(*(F.col("text" if c == "text" else f"rest.`{c}`").alias(c) for c in documents.columns),
                          "n_removed_lines")
