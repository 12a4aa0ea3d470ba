"""The trie of all conversations: which openings are shared, and what sharing them saves.

Conversations are sorted by the digests of their turns, which puts every
subtree of the trie into one run, and dealt into shards of about equal size
wherever a border falls, be it within thousands of equal conversations. A shard
is encoded as balanced parentheses. Range-min-max blocks over their excess find
where each subtree closes; members, leaves and savings of a subtree are then
differences of cumulative arrays.

Only nodes on the first or last path of a shard can also occur in another
one. They are merged by sums, less what both sides of a border have counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.components import stored

BLOCK = 32
DIGEST = 16  # bytes of a turn in a path
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Trie:
    """``nodes`` has a row per node, named by its smallest member and its depth.

    ``ends`` lists the conversations that end at a node: ``conv_id, depth,
    conv_ids``, ascending within a row and between the rows of one node.
    """

    nodes: DataFrame
    ends: DataFrame


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` from a row per turn: ordered by turn, then role and text, null first.

    Null roles and texts become empty; rows without a conv_id are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Position of the parenthesis that closes each one in ``opens``.

    It is the next place where the excess of open parentheses falls below
    its value at the opening one: in the same block, or in the first later
    block that goes so low, found in a tree of the blocks' minima.
    """
    low = excess[opens] - 1
    blocks = np.full((len(excess) // BLOCK + 1) * BLOCK, np.iinfo(excess.dtype).max, excess.dtype)
    blocks[:len(excess)] = excess
    minima = [blocks.reshape(-1, BLOCK).min(1)]
    while len(minima[-1]) > 1:
        row = np.append(minima[-1], np.iinfo(excess.dtype).max) if len(minima[-1]) % 2 else minima[-1]
        minima[-1] = row
        minima.append(row.reshape(-1, 2).min(1))
    close = np.full(len(opens), -1)

    def scan(which: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Look through the rest of the block of each start; return what is still open."""
        for _ in range(BLOCK):
            hit = blocks[start] == low[which]
            close[which[hit]] = start[hit]
            start = start + 1
            going = ~hit & (start % BLOCK != 0)
            which, start = which[going], start[going]
        return np.flatnonzero(close < 0)

    inner = np.flatnonzero((opens + 1) % BLOCK != 0)
    rest = scan(inner, opens[inner] + 1)
    place, level = opens[rest] // BLOCK + 1, np.full(len(rest), -1)
    for height, row in enumerate(minima):
        top = height == len(minima) - 1
        open_ = level < 0
        check = open_ & ((place % 2 == 1) | top)
        hit = check.copy()
        hit[check] = row[place[check]] <= low[rest[check]]
        level[hit] = height
        up = open_ & ~hit
        place[up] = (place[up] + 1) // 2
    for height in range(len(minima) - 1, 0, -1):
        down = level == height
        place[down] *= 2
        place[down] += minima[height - 1][place[down]] > low[rest[down]]
        level[down] = height - 1
    scan(rest, place * BLOCK)
    return close


def _shared_turns(turns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Turns that each path has in common with the one before it."""
    lengths = np.diff(offsets)
    shared = np.minimum(lengths[1:], lengths[:-1])
    pair = np.repeat(np.arange(len(shared)), shared)
    depth = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    differs = (turns[offsets[1:-1][pair] + depth] != turns[offsets[:-2][pair] + depth]).any(1)
    np.minimum.at(shared, pair[differs], depth[differs])
    return shared


def _range_minima(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Smallest of ``values[start:end]`` for each pair, from minima of runs of 1, 2, 4, ..."""
    out = np.empty(len(start), values.dtype)
    power = np.frexp(end - start)[1] - 1
    run = values
    for p in range(int(power.max(initial=0)) + 1):
        at = power == p
        out[at] = np.minimum(run[start[at]], run[end[at] - (1 << p)])
        run = np.minimum(run[:-(1 << p)], run[1 << p:])
    return out


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for each prefix of a path, the empty one included."""
    state, keys = blake2b(digest_size=DIGEST), []
    for at in range(0, len(path) + 1, DIGEST):
        keys.append(state.digest())
        state.update(path[at:at + DIGEST])
    return keys


_SUMS = ("n_convs", "n_children", "n_leaves", "used_tokens", "own_tokens")
_SHARD = ("shard int, key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, "
          + ", ".join(f"{c} bigint" for c in _SUMS) + ", conv_ids array<bigint>, "
          "first_path binary, first_conv bigint, first_words array<int>, last_path binary")


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard of sorted conversations, and a row for its borders."""
    shard = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
    if shard is None or shard.num_rows == 0:
        return
    conv = shard["conv_id"].to_numpy()
    paths = shard["path"].combine_chunks().cast(pa.large_binary())
    ends = np.frombuffer(paths.buffers()[1], np.int64)[paths.offset:paths.offset + len(paths) + 1]
    data = np.frombuffer(paths.buffers()[2] or b"", np.uint64)[ends[0] // 8:ends[-1] // 8].reshape(-1, 2)
    offsets = (ends - ends[0]) // DIGEST
    words = shard["words"].combine_chunks().flatten().to_numpy().astype(np.int64)

    lengths = np.diff(offsets)
    shared = np.concatenate([[0], _shared_turns(data, offsets)])
    opened = lengths - shared
    runs = np.empty(2 * len(conv) + 1, np.int64)  # close, open, close, open, ...
    runs[0], runs[-1] = 0, lengths[-1] + 1
    runs[2:-1:2] = lengths[:-1] - shared[1:]
    runs[1::2] = opened
    runs[1] += 1  # the root
    parentheses = np.repeat(np.where(np.arange(len(runs)) % 2, 1, -1).astype(np.int8), runs)
    excess = np.cumsum(parentheses, dtype=np.int64)
    opens = np.flatnonzero(parentheses == 1)
    close = find_close(excess, opens)

    node, count = np.arange(len(opens)), len(opens)
    after = node + (close - opens + 1) // 2  # the first node behind the subtree
    depth = excess[opens] - 1
    maker = np.concatenate([[0], np.repeat(np.arange(len(conv)), opened)])
    own = np.append(words, 0)[np.where(depth > 0, offsets[maker] + depth - 1, len(words))]
    ended = np.concatenate([[0], np.cumsum(np.bincount(np.cumsum(opened), minlength=count))])
    n_convs = ended[after] - ended[node]

    def subtree(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[after] - sums[node]

    by_depth = np.sort(depth * count + node)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * count + node) - 1] % count
    smallest = _range_minima(conv, ended[node], ended[after])
    first, last = paths[0].as_py(), paths[-1].as_py()
    keys: list[bytes | None] = [None] * count
    for key, at in [*zip(_prefix_keys(first), range(lengths[0] + 1)),
                    *zip(_prefix_keys(last), np.flatnonzero(after == count).tolist())]:
        keys[at] = key
    parent_keys = [keys[p] if k else None for k, p in enumerate(parent.tolist())]
    number = TaskContext.get().partitionId()
    nodes = {
        "shard": np.full(count, number, np.int32), "key": pa.array(keys, pa.binary()),
        "parent_key": pa.array(parent_keys, pa.binary()), "conv_id": smallest, "depth": depth,
        "parent_conv_id": smallest[parent], "n_convs": n_convs, "n_children": np.bincount(parent[1:], minlength=count),
        "n_leaves": subtree(close == opens + 1), "used_tokens": subtree(n_convs * own), "own_tokens": subtree(own),
        "conv_ids": pa.ListArray.from_arrays(pa.array(ended, pa.int32()), pa.array(conv))}
    borders = {"first_path": [first], "first_conv": conv[:1], "first_words": [words[:lengths[0]].astype(np.int32)],
               "last_path": [last]}
    schema = pa.schema([("shard", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()),
                        *[(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", *_SUMS)],
                        ("conv_ids", pa.list_(pa.int64())), ("first_path", pa.binary()), ("first_conv", pa.int64()),
                        ("first_words", pa.list_(pa.int32())), ("last_path", pa.binary())])
    for columns, size in ((nodes, count), (borders, 1)):
        yield from pa.table([
            pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema],
            schema=schema).to_batches(max_chunksize=50_000)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each border between shards, what both sides count at the nodes they share."""
    for batch in batches:
        for left, right, words in zip(*[batch[c].to_pylist() for c in ("before", "first_path", "first_words")]):
            same = next((i for i in range(0, min(len(left), len(right)), DIGEST)
                         if left[i:i + DIGEST] != right[i:i + DIGEST]), min(len(left), len(right))) // DIGEST
            below = np.concatenate([[0], words[:same]]).astype(np.int64)
            own = np.cumsum(below[::-1])[::-1]  # from each depth down to the last shared one
            ends_here = same * DIGEST == len(left)
            yield pa.record_batch({
                "key": pa.array(_prefix_keys(right[:same * DIGEST]), pa.binary()),
                "n_children": pa.array((np.arange(same + 1) < same).astype(np.int64)),
                "n_leaves": pa.array(np.full(same + 1, int(ends_here))), "own_tokens": pa.array(own)})


def build_trie(conversations: DataFrame) -> Trie:
    """The prefix trie of ``conversations(conv_id, turns array<struct<role,text>>)``.

    Each distinct sequence of first turns is a node, the empty one the root.
    The columns of ``nodes`` are ``conv_id`` (its smallest member),
    ``depth``, ``parent_conv_id``, ``n_convs`` (members: conversations that
    begin so), ``n_children``, ``n_leaves`` (childless nodes in its subtree,
    itself included) and ``saved_tokens``: words that need no second
    processing below it, where all members but one reuse a node's last turn.

    A conversation without turns is a member of the root. Null roles, texts
    and turn lists count as empty. Rows without a conv_id are left out; ids
    must not repeat. An empty table has no nodes. Other columns are ignored.
    """
    def text(turn, name):
        return F.coalesce(turn[name], F.lit(""))

    turns = F.coalesce("turns", F.array())
    paths = stored(conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, lambda t: F.md5(F.concat(
            F.length(text(t, "role")).cast("string"), F.lit(":"), text(t, "role"), text(t, "text")))), "")).alias("path"),
        F.transform(turns, lambda t: F.regexp_count(text(t, "text"), F.lit(WORD))).alias("words")), "trie")
    shards = stored(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        _encode, _SHARD), "trie")
    nodes = shards.filter("depth IS NOT NULL").drop("first_path", "first_conv", "first_words", "last_path")

    # One row per shard: the window grows with the number of shards only.
    borders = shards.filter("depth IS NULL").select("first_words", "first_path", F.lag("last_path").over(
        Window.orderBy("first_path", "first_conv")).alias("before")).filter("before IS NOT NULL")
    twice = borders.mapInArrow(_counted_twice, "key binary, n_children bigint, n_leaves bigint, own_tokens bigint")
    edge = nodes.filter("key IS NOT NULL")
    parts = edge.select("key", "conv_id", "depth", "parent_key", *_SUMS).unionByName(
        twice.select("key", *[(-F.col(c)).alias(c) for c in ("n_children", "n_leaves", "own_tokens")]),
        allowMissingColumns=True)
    merged = stored(parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in _SUMS]), "trie")
    names = merged.select("key", F.col("conv_id").alias("name"))
    # A popular opening is the parent of many nodes; by shard, they spread over as many tasks.
    local = edge.select("shard", "key").join(names, "key")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS]
    inner = nodes.filter("key IS NULL").join(
        local.select("shard", F.col("key").alias("parent_key"), "name"), ["shard", "parent_key"], "left").withColumn(
        "parent_conv_id", F.coalesce("name", "parent_conv_id")).select(*columns)
    outer = merged.join(names.select(F.col("key").alias("parent_key"), F.col("name").alias("parent_conv_id")),
                        "parent_key", "left").select(*columns)
    saved = (F.col("used_tokens") - F.col("own_tokens")).alias("saved_tokens")
    ends = nodes.filter("size(conv_ids) > 0").select("key", "conv_id", "depth", "conv_ids")
    return Trie(
        inner.unionByName(outer).select(*columns[:3], "n_convs", "n_children", "n_leaves", saved),
        ends.join(names, "key", "left").select(F.coalesce("name", "conv_id").alias("conv_id"), "depth", "conv_ids"))


def end_digests(trie: Trie) -> DataFrame:
    """``conv_id, depth, ends_sha256``: SHA-256 of the ids ending at a node, joined by commas.

    Such a digest has to read its ids in order, so one task streams the ids
    of a node, a shard's share at a time; it never holds them together.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def row() -> pa.RecordBatch:
            return pa.record_batch({"conv_id": pa.array([node[0]], pa.int64()), "depth": pa.array([node[1]], pa.int64()),
                                    "ends_sha256": [state.hexdigest()]})

        done = []
        for batch in batches:
            for conv, depth, ids in zip(batch["conv_id"].to_pylist(), batch["depth"].to_pylist(), batch["conv_ids"]):
                text = ",".join(map(str, ids.values.to_numpy().tolist())).encode()
                if node == (conv, depth):
                    state.update(b"," + text)
                    continue
                if node:
                    done.append(row())
                node, state = (conv, depth), sha256(text)
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                done = []
        if node:
            yield row()

    order = ["conv_id", "depth", F.col("conv_ids")[0]]
    return trie.ends.repartition("conv_id", "depth").sortWithinPartitions(*order).mapInArrow(
        digest, "conv_id bigint, depth bigint, ends_sha256 string")
