"""Removal of long byte strings that occur earlier in the corpus.

Two equal strings of ``length`` bytes hold the same smallest gram at the same
place. So neighbouring strings with the same smallest gram travel together as
one fragment, and equal strings always meet under that gram. A fragment that
repeats an earlier one is settled by its hash; only fragments that share a
gram but differ are taken apart and their suffixes sorted by prefix hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.components import stored
from starcube.llm.hashing import Prefixes, slices, text_bytes

GRAM = 20
# Fragments under one gram beyond which each string is grouped by its own hash.
SPLIT_ABOVE = 4096
_POSITION = np.uint64((1 << 22) - 1)
_SPANS = "array<struct<start:bigint,end:bigint>>"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values, by doubling spans."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def fragments(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings that share their smallest gram.

    ``row`` and ``start`` place a fragment in its text, ``n`` counts its
    strings, ``gram`` and ``content`` are hashes; ``loops`` is true where a
    string may occur twice within the fragment.
    """
    width = length - GRAM + 1
    prefixes = Prefixes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = prefixes.part(at, at + GRAM) & ~_POSITION
    place = at.astype(np.uint64) & _POSITION
    low = sliding_min(grams | place, width)
    high = sliding_min(grams | (_POSITION - place), width)
    twice = (low & _POSITION) != (_POSITION - (high & _POSITION))
    gram = (low >> np.uint64(22)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(gram)]
    inside = at[:len(gram)] + length <= offsets[row + 1]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])
    start = np.flatnonzero(new & inside)
    ends = np.append(np.flatnonzero(new | ~inside), len(gram))
    end = ends[np.searchsorted(ends, start, "right")]
    loops = np.add.reduceat(twice, start) > 0 if len(start) else twice[:0]
    return {"row": row[start], "start": start - offsets[row[start]], "n": end - start, "gram": gram[start],
            "content": prefixes.part(start, end + length - 1).astype(np.int64), "loops": loops | (end - start > width)}


def _all_fragments(documents: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part["text"])
            if len(data) >= length:
                found = fragments(data, offsets, length)
                doc = part["doc_id"].take(pa.array(found.pop("row")))
                yield pa.record_batch({"doc_id": doc} | {k: pa.array(v) for k, v in found.items()})

    return documents.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id bigint, start bigint, n bigint, gram bigint, content bigint, loops boolean")


def _pieces(length: int):
    """Cut the wanted fragments out of their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            part = part.filter(part["wanted"].is_valid())
            rows = []
            for doc, text, wanted in zip(part["doc_id"], part["text"], part["wanted"].to_pylist()):
                text = text.as_buffer()
                for f in wanted:
                    piece = text[f["start"]:f["start"] + f["n"] + length - 1].to_pybytes()
                    if not f["split"]:
                        rows.append((f["gram"], doc.as_py(), f["start"], piece))
                        continue
                    at = np.arange(f["n"])
                    keys = Prefixes(np.frombuffer(piece, np.uint8)).part(at, at + length).astype(np.int64)
                    rows += [(int(k), doc.as_py(), f["start"] + i, piece[i:i + length]) for i, k in enumerate(keys)]
            if rows:
                columns = zip(*rows)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["gram", "doc_id", "start", "piece"])

    return cut


def _repeats(rows: list[tuple], length: int) -> tuple[list[tuple], list[tuple]]:
    """Repeated spans among pieces sorted by gram and place, and the pieces
    of the last gram that hold a first occurrence.

    All suffixes are merge-sorted by the hash of their first ``length``
    bytes, which orders equal strings by place; equal neighbours are compared
    byte by byte with the earliest of them.
    """
    data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
    size = np.array([len(r[3]) for r in rows])
    begin = np.cumsum(size) - size
    count = size - length + 1
    piece = np.repeat(np.arange(len(rows)), count)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    at = begin[piece] + offset
    value = Prefixes(data).part(at, at + length)
    order = np.argsort(value, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = value[order[1:]] != value[order[:-1]]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    again, first = order[~new], first[~new]
    doc = np.array([r[1] for r in rows])
    place = np.array([r[2] for r in rows])
    moved = (doc[piece[again]] != doc[piece[first]]) | (
        place[piece[again]] + offset[again] != place[piece[first]] + offset[first])
    again, first = again[moved], first[moved]
    same = np.ones(len(again), bool)
    for i in range(length):
        same &= data[at[again] + i] == data[at[first] + i]
    hit = np.zeros(len(piece) + 1, bool)
    hit[again[same]] = True
    edge = np.ones(len(piece) + 1, bool)
    edge[1:-1] = (piece[1:] != piece[:-1]) | (hit[1:-1] != hit[:-2])
    starts = np.flatnonzero(edge[:-1] & hit[:-1])
    ends = np.flatnonzero(edge)[np.searchsorted(np.flatnonzero(edge), starts, "right")] - 1
    spans = [(int(doc[p]), int(place[p] + a), int(place[p] + b + length))
             for p, a, b in zip(piece[starts], offset[starts], offset[ends])]
    fresh = np.unique(piece[~hit[:-1]])
    return spans, [rows[i] for i in fresh if rows[i][0] == rows[-1][0]]


def _repeated_spans(length: int, size: int = 1_000_000):
    """Stream pieces sorted by gram; whole groups at a time, or what a large one has new."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, limit = [], 0, size
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("gram", "doc_id", "start", "piece"))):
                if held >= limit or held >= size and row[0] != rows[-1][0]:
                    same = row[0] == rows[-1][0]
                    spans, rest = _repeats(rows, length)
                    yield _spans(spans)
                    rows = rest if same else []
                    held = sum(len(r[3]) for r in rows)
                    limit = max(4 * size, 2 * held)
                rows.append(row)
                held += len(row[3])
        if rows:
            yield _spans(_repeats(rows, length)[0])

    return find


def _spans(spans: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*spans)) or [(), (), ()]
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        kept, removed = [], []
        for text, spans in zip(part["text"], part["spans"].to_pylist()):
            data = (text.as_py() or "").encode()
            merged: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *(x for span in merged for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in merged])
        yield pa.record_batch({
            "doc_id": part["doc_id"], "kept": pa.array(kept, pa.binary()),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts earlier.

    Earlier means in a smaller ``doc_id``, or before in the same text;
    overlaps count, and strings are judged on the input. Reads ``doc_id`` and
    ``text``; other columns are ignored. Returns one row per document:
    ``doc_id``, ``kept`` (the remaining UTF-8 bytes, which may split a
    character) and ``removed`` (maximal spans of removed bytes).

    * Null texts read as empty; texts shorter than ``length`` stay whole.
    * Rows that share a ``doc_id`` stand at the same place, so they don't
      remove each other; rows without one are left as they are.
    * An empty table gives an empty result.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} or more")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    by_gram = Window.partitionBy("gram")
    found = stored(
        _all_fragments(documents, length).repartition("gram")
        .sortWithinPartitions("gram", "content", "doc_id", "start")
        .withColumns({"low": F.min("content").over(by_gram), "high": F.max("content").over(by_gram)})
        .withColumn("place", F.rank().over(Window.partitionBy("gram", "content").orderBy("doc_id", "start")))
        .filter("place > 1 OR low != high OR loops")
        .select("doc_id", "start", "n", "gram", (F.col("place") > 1).alias("copy")), "fragments")

    crowded = found.filter("NOT copy").groupBy("gram").count().filter(F.col("count") > SPLIT_ABOVE).select(
        "gram", F.lit(True).alias("split"))
    wanted = found.filter("NOT copy").join(crowded, "gram", "left").groupBy("doc_id").agg(F.collect_set(
        F.struct("start", "n", "gram", F.coalesce("split", F.lit(False)).alias("split"))).alias("wanted"))
    # Left joins on both sides of the job, so that one shuffle of the texts serves both.
    pieces = texts.join(wanted, "doc_id", "left").mapInArrow(
        _pieces(length), "gram bigint, doc_id bigint, start bigint, piece binary")
    inner = pieces.repartition("gram").sortWithinPartitions("gram", "doc_id", "start").mapInArrow(
        _repeated_spans(length), "doc_id bigint, start bigint, end bigint")
    copies = found.filter("copy").select("doc_id", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    spans = copies.union(inner).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(_cut_out, f"doc_id bigint, kept binary, removed {_SPANS}")
