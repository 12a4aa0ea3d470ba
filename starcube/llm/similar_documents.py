"""Exact Jaccard self-join of documents on word n-grams.

Each document is a set of word shingles. All shingles have one global order,
rarest first, from a fixed-size count sketch over every document. Two sets
above the threshold share a shingle within a short prefix of that order. If it
is rare, it is a key of its own. If it is frequent, so are all others they
share: a longer prefix then holds several of these, and pairs of them are keys,
which are far more selective. To keep the pairs in proportion to the text, the
prefix is dealt into r parts by hash and made long enough for r + 1 shared
shingles, two of which must fall into one part. All shingles before the first
shared one are unshared, so each key also limits the size of the sets that can
link under it. This keeps apart near copies with too many words of their own.
A small profile of each set rules out most of the other pairs; the rest are
verified on their whole sets.

Large groups of near copies share nearly all their keys, also where they differ
too much to link. There each set is reduced to its difference from one central
set. Two sets that link, but not both with the centre, have much of these small
differences in common, and are found by that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.components import connected_components, stored
from starcube.llm.hashing import Prefixes, lower_ascii, mix, slices, text_bytes, word_bounds

SKETCH_WIDTH = 1 << 21
# Shingles that the sketch counts more often than this are indexed in pairs.
FREQUENT = 64
# Sets under keys with more members than the first are gathered by their centre.
# With more sets than the second around a centre, only their differences are compared.
CROWD, LARGE_CROWD = 16, 64
_STRIPE = 4096
_PROFILE = 64


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, as (row of text, hash), sorted.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    start, end = word_bounds(data, offsets)
    hashes = Prefixes(data).part(start, end)
    row = np.searchsorted(offsets, start, "right") - 1
    n = np.bincount(row, minlength=len(texts))
    first = np.cumsum(n) - n
    out_row, out_hash = [], []
    for size in range(1, words + 1):
        if size < words:
            at = first[n == size]
        else:
            at = np.arange(max(0, len(row) - words + 1))
            at = at[row[at] == row[at + words - 1]]
        value = np.full(len(at), size, np.uint64)
        for i in range(size):
            value = mix(value * np.uint64(0x9E3779B97F4A7C15) + hashes[at + i])
        out_row.append(row[at])
        out_hash.append(value)
    row, value = np.concatenate(out_row), np.concatenate(out_hash)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def _set_id(members: np.ndarray) -> int | None:
    """One hash for a whole set; none for an empty one."""
    if len(members) == 0:
        return None
    return int(mix(members * np.uint64(0xD1342543DE82EF95)).sum(dtype=np.uint64).astype(np.int64))


def _frequencies(documents: DataFrame, words: int) -> np.ndarray:
    """Documents per shingle over the whole table, in a sketch of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH_WIDTH, np.int32)
        for part in slices(batches, "text"):
            _, value = shingle_sets(part["text"], words)
            cell, n = np.unique(value % np.uint64(SKETCH_WIDTH), return_counts=True)
            total[cell.astype(np.int64)] += n.astype(np.int32)
        if total.any():
            yield _stripes(dict(enumerate(total.reshape(-1, _STRIPE))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
                totals[stripe] = totals.get(stripe, 0) + np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
        if totals:
            yield _stripes({stripe: np.minimum(n, 2**31 - 1).astype(np.int32) for stripe, n in totals.items()})

    schema = "stripe int, counts binary"
    parts = documents.select("text").mapInArrow(count, schema).repartition("stripe").mapInArrow(add, schema)
    sketch = np.zeros((SKETCH_WIDTH // _STRIPE, _STRIPE), np.int32)
    for row in parts.toLocalIterator():
        sketch[row.stripe] = np.frombuffer(row.counts, np.int32)
    return sketch.reshape(-1)


def _stripes(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch({"stripe": pa.array(list(counts), pa.int32()),
                            "counts": pa.array([n.tobytes() for n in counts.values()], pa.binary())})


def index_keys(row: np.ndarray, value: np.ndarray, seen: np.ndarray, size: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index keys as (row, key, most), sorted, for shingles sorted by row and frequency.

    Two different sets that reach the threshold have a key in common under which
    neither has more shingles than the ``most`` of the other.
    """
    begin = np.cumsum(size) - size
    place = np.arange(len(row)) - begin[row]
    # In smaller sets one other shingle is too many: only equal sets link.
    able = size * (100 - percent) >= percent
    last = size + -percent * size // 100
    single = able[row] & (place <= last[row]) & (seen <= FREQUENT)
    # The first shingle that two sets share has only unshared ones before it. This
    # limits what they share, and so the size of the other set. Pairs of shingles
    # matter only where all shared ones are frequent: no rare one is shared then.
    rows, keys, before = [row[single]], [value[single]], [place[single]]
    rare = np.bincount(row[seen <= FREQUENT], minlength=len(size))
    paired = np.zeros(len(size), bool)
    paired[able] = seen[(begin + last)[able]] > FREQUENT
    # Sets that link may differ in size class, so each also joins the class of
    # the largest set that it could link with.
    own, above = np.frexp(size)[1], np.frexp(100 * size // percent)[1]
    for level, use in ((own, paired), (above, paired & (above > own))):
        smallest = 1 << np.maximum(level - 1, 0).astype(np.int64)
        parts = np.maximum(1, (100 - percent) * smallest // 100)
        prefix = size + -percent * np.maximum(size, smallest) // 100 + parts + 1
        taken = use[row] & (place < prefix[row]) & (seen > FREQUENT)
        r, v = row[taken], value[taken]
        part = (v >> np.uint64(8)) % parts[r].astype(np.uint64)
        order = np.lexsort((v, part, r))
        r, v, part = r[order], v[order], part[order]
        for step in range(1, len(r)):
            same = (r[step:] == r[:-step]) & (part[step:] == part[:-step])
            if not same.any():
                break
            rows.append(r[step:][same])
            keys.append(mix(v[:-step][same] * np.uint64(0x9E3779B97F4A7C15) + v[step:][same]))
            before.append(rare[rows[-1]])
    row, key, unshared = np.concatenate(rows), np.concatenate(keys), np.concatenate(before)
    order = np.lexsort((unshared, key, row))
    row, key, unshared = row[order], key[order], unshared[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    row, key, unshared = row[new], key[new], unshared[new]
    return row, key, (size[row] - unshared) * (100 + percent) // percent - size[row]


def _signatures(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, set id and index keys of each document's shingle set."""
    shared = documents.sparkSession.sparkContext.broadcast(_frequencies(documents, words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for part in slices(batches, "text"):
            row, value = shingle_sets(part["text"], words)
            size = np.bincount(row, minlength=part.num_rows)
            begin = np.cumsum(size) - size
            ids = [_set_id(value[at:at + n]) for at, n in zip(begin, size)]
            share = row * _PROFILE + (value >> np.uint64(40)).astype(np.int64) % _PROFILE
            profile = np.minimum(np.bincount(share, minlength=_PROFILE * part.num_rows), 127).astype(np.int8)
            seen = counts[(value % np.uint64(SKETCH_WIDTH)).astype(np.int64)]
            order = np.lexsort((value, seen, row))
            row, keys, most = index_keys(row, value[order], seen[order], size, percent)
            bounds = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({
                "doc_id": part["doc_id"], "n_shingles": pa.array(size, pa.int64()),
                "set_id": pa.array(ids, pa.int64()),
                "keys": pa.ListArray.from_arrays(bounds, pa.array(keys.astype(np.int64))),
                "most": pa.ListArray.from_arrays(bounds, pa.array(most, pa.int64())),
                "profile": pa.FixedSizeListArray.from_arrays(pa.array(profile), _PROFILE).cast(pa.list_(pa.int8()))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return stored(documents.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles bigint, set_id bigint, keys array<bigint>, most array<bigint>, "
              "profile array<tinyint>"),
        "signatures")


def _whole_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Shingle sets of one document for each wanted set."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            row, value = shingle_sets(part["text"], words)
            bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
            built = pa.record_batch({
                "set_id": pa.array([_set_id(value[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64()),
                "shingles": pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(value.astype(np.int64)))})
            # A repeated doc_id may bring another text.
            yield built.filter(pc.equal(built["set_id"], part["set_id"]))

    return documents.select("doc_id", "text").join(wanted, "doc_id").select("set_id", "text").mapInArrow(
        build, "set_id bigint, shingles array<bigint>")


def _verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets that reach the threshold."""
    x, y = (sets.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"),
                        F.col("profile").alias(f"profile_{side}")) for side in "ab")
    # Shingles are dealt into parts by hash. The parts' sizes differ by no more
    # in all than the number of shingles that only one of the sets has.
    differ = F.aggregate(F.zip_with("profile_a", "profile_b", lambda p, q: F.abs(p.cast("int") - q.cast("int"))),
                         F.lit(0), lambda total, n: total + n)
    close = stored(pairs.join(x, "a").join(y, "b").filter(
        (100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b"), "pairs")
    wanted = stored(close.select(F.col("a").alias("set_id")).union(close.select("b")).distinct().join(
        sets, "set_id").select("set_id", "doc_id"), "wanted")
    whole = stored(_whole_sets(documents, wanted, words), "shingles")
    left = whole.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = whole.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return stored(close.join(left, "a").join(right, "b").filter(
        100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"), "links")


def _open_keys(index: DataFrame) -> DataFrame:
    """Entries that may link under keys of more than one component, with a centre for each key."""
    # The set with the fewest unshared shingles is the nearest to all others under the key.
    entry = F.struct((F.col("most") - F.col("n")).alias("room"), "set_id", "component", "n", "most")
    keys = index.groupBy("key").agg(
        F.max(entry).alias("centre"), F.min("component").alias("first"), F.max("component").alias("last"),
        F.min("n").alias("least"), F.count("*").alias("members")).filter("first != last")
    return stored(index.join(keys.drop("first", "last"), "key").filter("most >= least").drop("least"), "index")


def _crowded(index: DataFrame, sets: DataFrame, documents: DataFrame, words: int,
             percent: int) -> tuple[DataFrame, DataFrame]:
    """Links with the centres of crowded keys, and pairs ``a, b`` that may link besides.

    With D(a, b) for the number of shingles that only one of two sets has, they
    link when D(a, b) is at most r = (100 - percent) / (100 + percent) of their
    joint size. Let c be a centre, and D(a, c) above that limit. If a and b link,
    their differences from c share more than (D(b, c) + r * (size of c - size of b)) / 2
    shingles, so one of these is within a prefix of the difference of b. Where
    neither links with c, it is within such a prefix of both.
    """
    crowd = stored(index.select("set_id", F.col("centre.set_id").alias("centre"), "component").distinct(), "crowd")
    counts = crowd.groupBy("centre").count()
    small = crowd.join(counts.filter(F.col("count") <= LARGE_CROWD).select("centre"), "centre")
    one, two = small.alias("one"), small.alias("two")
    direct = one.join(two, (F.col("one.centre") == F.col("two.centre")) & (
        F.col("one.component") < F.col("two.component"))).select(
        F.least("one.set_id", "two.set_id").alias("a"), F.greatest("one.set_id", "two.set_id").alias("b"))

    large = crowd.join(counts.filter(F.col("count") > LARGE_CROWD).select("centre"), "centre")
    wanted = large.select("set_id").union(large.select("centre")).distinct().join(sets, "set_id").select("set_id", "doc_id")
    whole = stored(_whole_sets(documents, wanted, words).dropDuplicates(["set_id"]), "shingles")
    centre = whole.select(F.col("set_id").alias("centre"), F.col("shingles").alias("middle"))
    # What a set adds to the centre is rarer than what it lacks, so it comes first.
    apart = large.join(whole, "set_id").join(centre, "centre").select(
        "centre", "set_id", "component", F.size("shingles").alias("n"), F.size("middle").alias("n_centre"),
        F.concat(F.array_sort(F.array_except("shingles", "middle")),
                 F.array_sort(F.array_except("middle", "shingles"))).alias("differ"))
    shared = F.floor(((100 + percent) * F.size("differ") + (100 - percent) * (F.col("n_centre") - F.col("n")))
                     / (2 * (100 + percent)))
    apart = stored(apart.withColumns({
        "linked": (100 + percent) * F.size("differ") <= (100 - percent) * (F.col("n") + F.col("n_centre")),
        "prefix": (F.size("differ") - shared).cast("int")}), "differences")
    far = apart.filter("NOT linked").select("centre", F.col("set_id").alias("a"), F.col("component").alias("one"),
                                            "prefix", F.posexplode("differ").alias("place", "shingle"))
    first = apart.select("centre", F.col("set_id").alias("b"), F.col("component").alias("two"), "linked",
                         F.explode(F.slice("differ", F.lit(1), F.col("prefix"))).alias("shingle"))
    pairs = far.join(first, ["centre", "shingle"]).filter("one != two AND (linked OR place < prefix)").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return apart.filter("linked AND set_id != centre").select(
        F.col("centre").alias("a"), F.col("set_id").alias("b")), pairs.union(direct)


def similar_documents(documents: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per document: ``doc_id, n_shingles, component_id``, where ``component_id``
    is the smallest ``doc_id`` reachable by links, the document included.

    * Null, empty and blank texts have an empty set and link with nothing.
    * Equal sets are handled once, whatever the number of copies.
    * Repeated rows of a ``doc_id`` each get their row.
    * An empty table gives an empty result.

    Each document is first compared with two others at most, which joins nearly
    all groups. Then documents that share a key and are still in different
    components are compared, in large groups only where their differences from
    a central document agree. The result equals that of comparing all pairs.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must lie between 67 and 100")
    signatures = _signatures(documents, words, percent)
    sets = stored(signatures.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
        F.first("keys").alias("keys"), F.first("most").alias("most"), F.first("profile").alias("profile")), "sets")

    # Most keys belong to one set. A plain count finds the others with the least to shuffle.
    index = sets.select(F.explode(F.arrays_zip("keys", "most")).alias("entry"), "set_id", "n").select(
        F.col("entry.keys").alias("key"), "set_id", "n", "entry.most")
    met = index.groupBy("key").count().filter("count > 1").select("key")
    index = _open_keys(stored(index.join(met, "key"), "index").withColumn("component", F.col("set_id")))
    met = index.filter("component != centre.component AND n <= centre.most AND centre.n <= most").groupBy(
        "set_id", F.col("centre.set_id").alias("centre")).count()
    # The centre met under most keys is the most similar; the smallest is common to most sets.
    chosen = met.groupBy("set_id").agg(F.array_distinct(F.array(
        F.max_by("centre", F.struct("count", "centre")), F.min("centre"))).alias("centres"))
    links = _verified(chosen.select(F.explode("centres").alias("a"), F.col("set_id").alias("b")),
                      sets, documents, words, percent)
    groups = connected_components(links)
    index = _open_keys(index.join(groups, index.set_id == groups.node, "left").select(
        "key", "set_id", "n", "most", F.coalesce(groups.component, "set_id").alias("component")))
    central, pairs = _crowded(index.filter(F.col("members") > CROWD), sets, documents, words, percent)
    few = index.filter(F.col("members") <= CROWD)
    one, two = few.alias("one"), few.alias("two")
    rest = one.join(two, (F.col("one.key") == F.col("two.key")) & (F.col("one.component") < F.col("two.component"))
                    & (F.col("one.n") <= F.col("two.most")) & (F.col("two.n") <= F.col("one.most"))).select(
        F.least("one.set_id", "two.set_id").alias("a"), F.greatest("one.set_id", "two.set_id").alias("b"))
    links = links.union(central).union(_verified(rest.union(pairs).distinct(), sets, documents, words, percent))

    groups = connected_components(links)
    member = sets.join(groups, sets.set_id == groups.node, "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    first = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = member.join(first, "component").select("set_id", "component_id")
    return signatures.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
