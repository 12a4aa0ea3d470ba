"""Token counts that follow edits without encoding whole texts again.

A text's words (the pieces that BPE encodes on their own) are the leaves of a
tree that sums characters and tokens. An edit re-encodes only the words it
touches and their neighbours, then updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from starcube.llm.bpe import SPLIT, encoder, split_words
from starcube.llm.hashing import slices

_LEAF = 64
_SLICE = 1_000_000  # bytes of text whose words are looked up together


class CountTree:
    """Segment tree over the words of one text, as (characters, tokens)."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self._build(chars, tokens)

    def _build(self, chars: list[int], tokens: list[int]) -> None:
        self.leaves = [(chars[i:i + _LEAF], tokens[i:i + _LEAF]) for i in range(0, max(1, len(chars)), _LEAF)]
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, (c, t) in enumerate(self.leaves):
            self.chars[self.size + i], self.tokens[self.size + i] = sum(c), sum(t)
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def words(self) -> tuple[list[int], list[int]]:
        """Characters and tokens of every word in order."""
        return [n for c, _ in self.leaves for n in c], [n for _, t in self.leaves for n in t]

    def find(self, at: int) -> tuple[int, int, int]:
        """Leaf and number of the word that holds a character, and its start."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        leaf, word = node - self.size, 0
        for word, n in enumerate(self.leaves[leaf][0]):
            if at < start + n or word == len(self.leaves[leaf][0]) - 1:
                break
            start += n
        return leaf, word, start

    def replace(self, start: int, end: int, chars: list[int], tokens: list[int]) -> None:
        """Put new words in place of those from ``start`` to ``end``, both word starts."""
        first, word, _ = self.find(start)
        at_end = end >= self.chars[1]
        last, stop, _ = (len(self.leaves) - 1, len(self.leaves[-1][0]), 0) if at_end else self.find(end)
        if start >= self.chars[1]:
            word = len(self.leaves[first][0])
        tail = [side[stop:] for side in self.leaves[last]]
        head = [side[:word] for side in self.leaves[first]]
        for leaf in range(first, last + 1):
            self.leaves[leaf] = ([], [])
        if last > first:
            self.leaves[last] = tuple(tail)
            tail = [[], []]
        self.leaves[first] = (head[0] + chars + tail[0], head[1] + tokens + tail[1])
        if len(self.leaves[first][0]) > 16 * _LEAF:
            self._build(*self.words())
            return
        for leaf in range(first, last + 1):
            node = self.size + leaf
            self.chars[node], self.tokens[node] = map(sum, self.leaves[leaf])
        low, high = (self.size + first) // 2, (self.size + last) // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2


_scan = regex.compile(SPLIT)


def edit(tree: CountTree, text: str, start: int, end: int, new: str, count) -> tuple[str, int]:
    """Replace ``text[start:end]``; returns the new text and the words re-encoded.

    Two words before the edit are split again, since a word's end can depend on
    what follows. Splitting stops at the first old word start after the edit.
    """
    begin = start
    for _ in range(2):
        begin = tree.find(max(0, begin - 1))[2] if begin else 0
    changed = text[:start] + new + text[end:]
    shift, stop = len(new) - (end - start), start + len(new)
    chars, words, at = [], [], begin
    while at < len(changed) and not (at >= stop and at > begin and tree.find(at - shift)[2] == at - shift):
        word = _scan.match(changed, at)[0]
        words.append(word)
        chars.append(len(word))
        at += len(word)
    tree.replace(begin, at - shift, chars, count(words))
    return changed, len(words)


_TREE = StructType().add("chars", ArrayType(IntegerType())).add("tokens", ArrayType(IntegerType()))


def _counted(batches: Iterable[pa.RecordBatch], compiled: str) -> Iterator[pa.RecordBatch]:
    encode = encoder(compiled)
    for part in slices(batches, "text", _SLICE):
        pieces = [split_words(t or "") for t in part["text"].to_pylist()]
        known = encode.counts(set(chain.from_iterable(pieces)))
        ends = np.cumsum([0, *map(len, pieces)])
        chars, tokens = (np.fromiter(map(size, chain.from_iterable(pieces)), np.int32, ends[-1])
                         for size in (len, known.__getitem__))
        totals = np.diff(np.concatenate([[0], np.cumsum(tokens, dtype=np.int64)])[ends])
        leaves = pa.StructArray.from_arrays([pa.ListArray.from_arrays(
            ends.astype(np.int32), pa.array(values)) for values in (chars, tokens)], ["chars", "tokens"])
        yield part.append_column("n_tokens", pa.array(totals, pa.int64())).append_column("words", leaves)


def _in_order(edits: list[dict | None] | None) -> list[tuple[int, int, str]]:
    """Usable edits as (start, end, new), last first, so that earlier places stay valid."""
    found = [(e["start"], e["start"] if e["end"] is None else e["end"], i, e["new"] or "")
             for i, e in enumerate(edits or []) if e and e["start"] is not None]
    return [(start, end, new) for start, end, _, new in sorted(found, reverse=True)]


def _edited(batches: Iterable[pa.RecordBatch], compiled: str) -> Iterator[pa.RecordBatch]:
    encode = encoder(compiled)

    def count(words: list[str]) -> list[int]:
        known = encode.counts(set(words))
        return [known[w] for w in words]

    for part in slices(batches, "text", _SLICE):
        edited = pc.greater(pc.fill_null(pc.list_value_length(part["edits"]), 0), 0)
        again = np.zeros(part.num_rows, np.int64)
        texts, totals, words, kept = [], [], [], 0
        for i in np.flatnonzero(edited.to_numpy(zero_copy_only=False)).tolist():
            leaves, text = part["words"][i], part["text"][i].as_py() or ""
            tree = CountTree(*(leaves[side].values.to_numpy().tolist() for side in ("chars", "tokens")))
            for start, end, new in _in_order(part["edits"][i].as_py()):
                text, n = edit(tree, text, start, end, new, count)
                again[i] += n
            texts.append(text)
            totals.append(tree.total)
            chars, tokens = tree.words()
            words += [part["words"].slice(kept, i - kept),
                      pa.array([{"chars": chars, "tokens": tokens}], part["words"].type)]
            kept = i + 1
        if texts:
            words = pa.concat_arrays([*words, part["words"].slice(kept)])
            for name, column in (
                    ("text", pc.replace_with_mask(part["text"], edited, pa.array(texts, part["text"].type))),
                    ("n_tokens", pc.replace_with_mask(part["n_tokens"], edited, pa.array(totals, pa.int64()))),
                    ("words", words)):
                part = part.set_column(part.schema.get_field_index(name), name, column)
        yield part.append_column("n_reencoded", pa.array(again))


def count_tokens(documents: DataFrame, compiled: str) -> DataFrame:
    """Add ``n_tokens`` and ``words``, the leaves from which edits go on.

    Strings of special tokens count as ordinary text. Null texts read as empty,
    repeated rows each get their count, and an empty table stays empty.
    """
    documents = documents.drop("n_tokens", "words")
    return documents.mapInArrow(lambda batches: _counted(batches, compiled), StructType(
        [*documents.schema, *StructType().add("n_tokens", "long").add("words", _TREE)]))


def apply_edits(counted: DataFrame, compiled: str) -> DataFrame:
    """Apply ``edits`` to counted texts and bring the counts up to date.

    ``edits`` is an array of ``start, end, new``: spans of code points in the
    text as it came, without overlaps, and what replaces them. Updates
    ``text``, ``n_tokens`` and ``words`` and adds ``n_reencoded``, the number
    of words that were encoded again. Without edits a row stays as it is.

    * A null edit, or one without a start, changes nothing.
    * An edit without an end inserts its text; a null ``new`` deletes the span.
    * Texts inserted at one place appear in the order of the array.
    """
    counted = counted.drop("n_reencoded")
    return counted.mapInArrow(lambda batches: _edited(batches, compiled), StructType(
        [*counted.schema, *StructType().add("n_reencoded", "long")]))


def count_edited(documents: DataFrame, compiled: str) -> DataFrame:
    """Token counts before and after ``edits``, without storing the leaves between.

    The same as ``count_tokens`` and then ``apply_edits``, but in one step, so
    that a task needs one Python worker. Replaces ``text`` and ``edits`` by
    ``n_tokens_before, n_tokens, n_reencoded``; other columns pass through.
    """
    added = ["n_tokens_before", "n_tokens", "n_reencoded"]
    documents = documents.drop(*added, "words")
    others = [name for name in documents.columns if name not in ("text", "edits")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _counted(batches, compiled):
            before = part["n_tokens"]
            for done in _edited([part.append_column("n_tokens_before", before)], compiled):
                yield done.select([*others, *added])

    return documents.mapInArrow(run, StructType(
        [*(documents.schema[name] for name in others), *(StructField(name, LongType()) for name in added)]))
