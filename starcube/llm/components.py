"""Connected components of a link table, computed by Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """The frame written to the shared folder and read back.

    This cuts the lineage: a lost executor costs only the tasks it ran.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for each node of ``links(a, b)``.

    Returns ``node, component`` for every node with a link to another node.
    Alternates two steps until nothing changes: hang larger neighbours on the
    smallest one, then do the same for smaller neighbours. Both keep the
    components, and the paths shrink to stars in a few passes. Each pass
    aggregates before it joins, so no node's neighbours meet in one group.
    """
    edges = stored(links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        hung = both.join(both.groupBy("a").agg(F.min("b").alias("m")), "a").filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        joined = hung.join(least, "a")
        edges = stored(joined.select("a", F.col("m").alias("b")).union(
            joined.filter("b != m").select("b", "m")).distinct(), "links")
