"""Near-duplicate embeddings by sorted projection passes.

Each pass orders the vectors by a string of random projection bits, so close
vectors tend to stand close together, and compares neighbours. Pairs are
verified by cosine and united over all passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.components import connected_components, stored

PASSES = 12
_BITS = 30
_BLOCK = 256


def _places(passes: int):
    """The projection bits of each vector in each pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            places = []
            for vector in batch["embedding"]:
                v = vector.values.to_numpy().astype(float)
                if len(v) not in planes:
                    planes[len(v)] = np.stack([
                        np.random.default_rng([seed, len(v)]).normal(size=(_BITS, len(v))) for seed in range(passes)])
                places.append(np.packbits(planes[len(v)] @ v > 0, axis=1).view(">u4")[:, 0])
            row = pa.array(np.repeat(np.arange(batch.num_rows), passes))
            yield pa.record_batch({
                "pass": pa.array(np.tile(np.arange(passes), batch.num_rows), pa.int32()), "label": batch["label"].take(row),
                "place": pa.array(np.array(places).ravel().astype(np.int64)), "vec_id": batch["vec_id"].take(row)})

    return run


def _blocks(vectors: DataFrame, passes: int) -> DataFrame:
    """``pass, block, vec_id``: the sorted vectors of each pass in blocks of equal size.

    Blocks are numbered over the whole order, however it is partitioned.
    """
    order = ["pass", "label", "place", "vec_id"]
    # The id holds the partition in its upper bits and the row's number there in the lower 33.
    placed = stored(vectors.mapInArrow(_places(passes), "pass int, label bigint, place bigint, vec_id bigint")
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("vec_id", F.monotonically_increasing_id().alias("at")), "order")
    part = F.shiftright("at", 33)
    before, offsets = 0, []
    for number, count in sorted(placed.groupBy(part).count().collect()):
        offsets.append((number, before))
        before += count
    each = max(before // passes, 1)
    at = F.col("before") + F.col("at").bitwiseAND(2**33 - 1)
    return placed.withColumn("part", part).join(
        F.broadcast(vectors.sparkSession.createDataFrame(offsets, "part long, before long")), "part").select(
        F.floor(at / each).cast("int").alias("pass"), F.floor(at % each / _BLOCK).alias("block"), "vec_id")


def _unit(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length one, filled up with zeros, and their sizes."""
    rows = [v.values.to_numpy() for v in vectors]
    size = np.array([len(v) for v in rows], int)
    unit = np.zeros((len(rows), size.max(initial=0)))
    for row, v in zip(unit, rows):
        row[:len(v)] = v
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    return unit / np.sqrt((unit * unit).sum(axis=1, keepdims=True)), size


def _compared(threshold: float):
    """Links of a block with the one ``back`` blocks before; the first time also within it."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        unit, size = _unit(rows["embedding"])
        ids, labels, earlier = (rows[c].to_numpy() for c in ("vec_id", "label", "earlier"))
        own, other = np.flatnonzero(~earlier), np.flatnonzero(earlier)
        back = key[2].as_py()
        links = []
        for distance, others in ((0, own), (back, other)) if back == 1 else ((back, other),):
            near = (unit[own] @ unit[others].T >= threshold) & (labels[own][:, None] == labels[others]) & (
                size[own][:, None] == size[others])
            i, j = np.nonzero(near if distance else np.triu(near, 1))
            a, b = ids[own[i]], ids[others[j]]
            links.append(pa.table({
                "a": np.minimum(a, b), "b": np.maximum(a, b), "pass": pa.repeat(key[0], len(a)),
                "block": pa.repeat(key[1], len(a)), "back": pa.array(np.full(len(a), distance), pa.int32())}))
        return pa.concat_tables(links)

    return run


def _links(vectors: DataFrame, threshold: float, passes: int) -> DataFrame:
    """Links between each block of sorted vectors and the blocks before it.

    A block always meets itself and the one before, then twice as many blocks
    each time for as long as the farthest one links, so dense groups are
    compared in full.
    """
    blocks = stored(_blocks(vectors, passes), "blocks")
    going, back, found = blocks.select("pass", "block").distinct(), 1, None
    while True:
        pairs = going.select("pass", "block", F.explode(F.sequence(F.lit(back), F.lit(2 * back - 1))).alias("back")).filter(
            (F.col("back") == 1) | (F.col("block") >= F.col("back")))
        sides = pairs.withColumn("earlier", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
            "source", F.col("block") - F.when(F.col("earlier"), F.col("back")).otherwise(0))
        members = blocks.select("pass", F.col("block").alias("source"), "vec_id")
        links = stored(sides.join(members, ["pass", "source"]).join(vectors, "vec_id").select(
            "pass", "block", "back", "earlier", "vec_id", "label", "embedding").groupBy("pass", "block", "back").applyInArrow(
            _compared(threshold), "a bigint, b bigint, pass int, block bigint, back int"), "links")
        found = links.select("a", "b") if found is None else found.union(links.select("a", "b"))
        going = links.filter(F.col("back") == 2 * back - 1).select("pass", "block").distinct()
        if going.isEmpty():
            return found
        back *= 2


def link_vectors(embeddings: DataFrame, threshold: float = 0.93, passes: int = PASSES) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    Reads ``vec_id, embedding, label``; other columns are ignored. Returns one
    row per input row: ``vec_id, n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept``.

    * A null, empty or zero vector, one with a null or non-finite component,
      or one without a label or id links with nothing.
    * Equal vectors are compared once and counted as often as they occur; a
      repeated row is no other vector.
    * An empty table gives an empty result.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    distinct = stored(rows.filter(usable).distinct().groupBy("label", "embedding").agg(
        F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")), "vectors")
    vectors = distinct.select(F.col("node").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    found = stored(_links(vectors, threshold, passes).distinct(), "links")

    copies = distinct.select("node", "copies")
    both = found.union(found.select("b", "a"))
    others = both.join(copies, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    nodes = distinct.join(others, "node", "left").join(connected_components(found), "node", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return rows.withColumn("usable", F.coalesce(usable, F.lit(False))).alias("r").join(
        nodes.alias("n"), F.expr("r.usable AND r.label = n.label AND r.embedding = n.embedding"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
