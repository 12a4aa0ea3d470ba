"""Detection of benchmark items in training documents, also with changed values.

Numbers, names and units are replaced by typed placeholders, so a question
matches its own copies with other values. Documents and items are compared by
windows of this template; placeholders must be filled consistently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.components import stored

WINDOW = 5
# Template windows of the benchmark up to which each executor gets a copy.
BROADCAST_WINDOWS = 1_000_000
# Words that count as units of measurement.
UNITS = ["kg", "grams", "km", "kilometers", "kilometres", "cm", "mm", "meters", "metres", "miles", "feet", "inches",
         "liters", "litres", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
         "dollars", "cents", "euros", "pounds", "percent", "degrees"]
_BREAK = r"[^\p{L}\p{M}\p{N}]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _BREAK), "")


def _typed(word: Column) -> Column:
    return F.when(word.between("0", "9~"), "#").when(word.isin(UNITS), "%").otherwise(word)


def _is_slot(word: Column) -> Column:
    return word.isin("#", "@", "%")


def _described(benchmark: DataFrame) -> DataFrame:
    """Words of each item and their ``types``; a name is a word it only writes with a capital."""
    raw = F.array_remove(F.split("text", _BREAK), "")
    names = F.array_except(F.transform(F.filter(raw, lambda w: w.rlike(r"^\p{Lu}\p{Ll}+$")), F.lower), raw)
    return benchmark.filter("item_id IS NOT NULL").select("item_id", _words(F.col("text")).alias("words"), names.alias("names")).select(
        "item_id", "words", F.transform("words", lambda w: F.when(F.array_contains("names", w), "@").otherwise(_typed(w))).alias("types"))


def _item_windows(items: DataFrame) -> DataFrame:
    """Usable windows: ``item_id, place, window, slots, length, mask``.

    ``mask`` has a bit for each name. Where these leave fewer than three plain
    words, names count as plain words. A shorter item is one window as it is.
    """
    part = lambda column: F.slice(column, F.col("place") + 1, WINDOW)
    slots = lambda column: F.size(F.filter(column, _is_slot))
    long = items.filter(F.size("words") >= WINDOW).select(
        "*", F.explode(F.sequence(F.lit(0), F.size("words") - WINDOW)).alias("place")).select(
        "item_id", "place", part("types").alias("types"), F.transform(part("words"), _typed).alias("plain")).withColumn(
        "types", F.when(slots(F.col("types")) <= WINDOW - 3, F.col("types")).otherwise(F.col("plain"))).select(
        "item_id", "place", F.xxhash64(*(F.get("types", F.lit(j)) for j in range(WINDOW))).alias("window"),
        slots(F.col("types")).alias("slots"), F.lit(WINDOW).alias("length"),
        sum(F.when(F.get("types", F.lit(j)) == "@", 1 << j).otherwise(0) for j in range(WINDOW)).alias("mask")).filter(
        F.col("slots") <= WINDOW - 3)
    for n in range(1, WINDOW):
        long = long.union(items.filter(F.size("words") == n).select(
            "item_id", F.lit(0), F.xxhash64(*(F.get("words", F.lit(j)) for j in range(n))), F.lit(0), F.lit(n), F.lit(0)))
    return long


def _document_windows(text: Column, shapes: list[tuple[int, int]], use) -> Column:
    """``use(i, hash)`` for each window of each shape (length and mask), from its first word ``i``."""
    def over(words: Column, typed: Column) -> Column:
        def one(length: int, mask: int) -> Column:
            source = typed if length == WINDOW else words
            return F.when(F.size(words) >= length, F.transform(F.sequence(F.lit(0), F.size(words) - length), lambda i: use(
                i, F.xxhash64(*(F.lit("@") if mask >> j & 1 else F.get(source, i + j) for j in range(length)))))).otherwise(F.array())

        return F.concat(*(one(*shape) for shape in shapes))

    return F.transform(F.array(_words(text)), lambda words: F.transform(
        F.array(F.transform(words, _typed)), lambda typed: over(words, typed))[0])[0]


def _shapes(windows: DataFrame) -> list[tuple[int, int]]:
    return sorted(tuple(r) for r in windows.select("length", "mask").distinct().collect())


def _likely(documents: DataFrame, windows: DataFrame, percent: int) -> DataFrame:
    """Pairs ``doc_id, item_id`` that include every match.

    A match misses few windows, so it has some of any larger set of them. For
    each item that set takes windows with few names first, and the documents
    are searched for the shapes in these sets alone.
    """
    item = Window.partitionBy("item_id")
    seeds = stored(windows.select("item_id", "window", "length", "mask").distinct().withColumns({
        "missing": F.count("*").over(item) * (100 - percent),
        "before": F.count("*").over(item.orderBy(F.bit_count("mask"), "mask")) - F.count("*").over(Window.partitionBy("item_id", "mask"))})
        .filter("100 * before <= missing").withColumn("seeds", F.count("*").over(item)), "benchmark")
    shapes = _shapes(seeds)
    if not shapes:
        return documents.select("doc_id").join(seeds.select("item_id"), F.lit(False))
    wanted = seeds.select("item_id", "window", "seeds", "missing")
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_WINDOWS else wanted
    return documents.select("doc_id", F.explode(_document_windows(F.col("text"), shapes, lambda i, window: window)).alias("window")).join(
        wanted, "window").groupBy("doc_id", "item_id", "seeds", "missing").agg(F.countDistinct("window").alias("found")).filter(
        "100 * (seeds - found) <= missing").select("doc_id", "item_id")


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Documents that hold ``percent`` of an item's template windows or more.

    Reads ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Returns ``doc_id, item_id, share`` (0 to 1) and ``changed`` (whether a
    number, name or unit differs from the item's). A window with placeholders
    counts only if, in that copy of the item, equal values of the item have
    equal values in the document. A name that is changed in some places only
    breaks the windows of these places.

    * A name is a word that the item only writes with a capital. Any word may
      stand for it in a document, in any case and at any place in a sentence.
    * Items of fewer than five words match where all their words stand in a
      row, without placeholders.
    * Null and empty texts match nothing, nor do items of numbers and units
      mostly, which have no usable window.
    * Rows without an id are ignored; rows that share an id count as one.
    * Empty tables give an empty result.
    """
    documents = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")

    described = stored(_described(benchmark), "benchmark")
    items = stored(_item_windows(described), "benchmark")
    usable = items.groupBy("item_id").agg(F.countDistinct("window").alias("n"))
    likely = stored(_likely(documents, items, percent), "hits")
    documents = documents.join(likely.select("doc_id").distinct(), "doc_id", "left_semi")
    shapes = _shapes(items.join(likely, "item_id", "left_semi")) or [(WINDOW, 0)]
    hits = stored(
        documents.select("doc_id", F.inline(_document_windows(
            F.col("text"), shapes, lambda i, window: F.struct(i.alias("at"), window.alias("window")))))
        .join(items, "window").join(likely, ["doc_id", "item_id"], "left_semi")
        .select("doc_id", "item_id", "window", "slots", "place", (F.col("at") - F.col("place")).alias("shift")), "hits")

    def enough(found: DataFrame) -> DataFrame:
        return found.join(usable, "item_id").filter(100 * F.col("found") >= percent * F.col("n"))

    # The values that fill the placeholders, for windows that have any.
    slotted = hits.filter("slots > 0")
    places = slotted.select("doc_id", "item_id", "shift", F.explode(F.sequence("place", F.col("place") + WINDOW - 1)).alias("place")).distinct()
    filled = (places.join(documents.select("doc_id", _words(F.col("text")).alias("words")), "doc_id")
              .select("doc_id", "item_id", "shift", "place", F.get("words", F.col("place") + F.col("shift")).alias("new"))
              .join(described, "item_id").filter(_is_slot(F.get("types", F.col("place"))))
              .select("doc_id", "item_id", "shift", "place", "new", F.get("words", F.col("place")).alias("old"),
                      (F.get("types", F.col("place")) == "@").alias("name")))
    same = Window.partitionBy("doc_id", "item_id", "shift", "old")
    copies = filled.withColumn("varied", F.min("new").over(same) < F.max("new").over(same)).groupBy("doc_id", "item_id", "shift").agg(
        F.bool_and(F.expr("name OR NOT varied")).alias("consistent"), F.bool_or(F.expr("new != old")).alias("changed"),
        F.collect_set(F.expr("CASE WHEN name AND varied AND new != old THEN place END")).alias("broken"))
    matched = hits.filter("slots = 0").select("doc_id", "item_id", "window", F.lit(False).alias("changed")).union(
        slotted.join(copies.filter("consistent"), ["doc_id", "item_id", "shift"]).filter(
            ~F.exists("broken", lambda p: p.between(F.col("place"), F.col("place") + WINDOW - 1))).select("doc_id", "item_id", "window", "changed"))
    return (enough(matched.groupBy("doc_id", "item_id").agg(
        F.countDistinct("window").alias("found"), F.bool_or("changed").alias("changed")))
            .select("doc_id", "item_id", (F.col("found") / F.col("n")).alias("share"), "changed"))
