"""Chat conversations as training text in windows of a token budget.

A turn is written ``<|role|>text<|end|>``. Control strings inside a text get a
backslash (``<\\|``), which reading removes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _turn_tokens(piece: Column) -> Column:
    """Estimated tokens of a formatted turn: one for each four bytes."""
    return F.ceil(F.octet_length(piece) / 4).cast("long")


def format_conversations(conversations: DataFrame, budget: int = 512, history: int = 128) -> DataFrame:
    """Format each conversation as windows of whole turns within ``budget`` tokens.

    Prefix sums of the turns' tokens decide where a window ends. Later windows
    repeat the system turn, if the conversation begins with one, and up to
    ``history`` tokens of the turns before. A turn above the budget stands in
    a window without history. The loss mask covers each assistant text once:
    repeated turns are masked.

    Reads ``conv_id, turn, role, text``; other columns are ignored. Returns
    ``conv_id, window, text, n_repeated`` (turns shown before) and ``loss``
    (spans of code points in ``text``).

    * Turns are ordered by ``turn``, null first, ties by role and text;
      repeated rows are turns of their own. Null roles and texts read as empty.
    * Rows without a ``conv_id`` form one conversation.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def written(turn: Column) -> Column:
        head = F.concat(F.lit("<|"), F.replace(turn["role"], F.lit("|"), F.lit("\\")), F.lit("|>"))
        piece = F.concat(head, escape(turn["text"]), F.lit(END))
        return F.struct(turn["role"].alias("role"), piece.alias("piece"), F.length(head).alias("head"),
                        _turn_tokens(piece).alias("tokens"))

    pieces = turns.select("conv_id", F.transform("turns", written).alias("turns")).select(
        "conv_id", "turns", F.size("turns").alias("n"),
        (F.col("turns")[0]["role"] == "system").cast("int").alias("system"),
        F.aggregate("turns", F.array(F.lit(0).cast("long")),
                    lambda sums, t: F.concat(sums, F.array(F.element_at(sums, -1) + t["tokens"]))).alias("sums"))
    pieces = pieces.withColumn("room", F.lit(budget) - F.col("sums")[F.col("system")])

    def begin(i: Column) -> Column:
        """Turn i opens a window; the history before it fits beside it."""
        spare = F.greatest(F.lit(0), F.least(F.lit(history), F.col("room") - F.col("turns")[i]["tokens"]))
        return F.struct(i.alias("start"), F.greatest("system", F.size(F.filter(
            "sums", lambda s: F.col("sums")[i] - s > spare))).alias("shown"))

    def step(windows: Column, i: Column) -> Column:
        full = F.col("sums")[i + 1] - F.col("sums")[F.element_at(windows, -1)["shown"]] > F.col("room")
        return F.when(full, F.concat(windows, F.array(begin(i)))).otherwise(windows)

    first = F.array(F.struct(F.col("system").alias("start"), F.col("system").alias("shown")))
    later = F.when(F.col("n") > F.col("system") + 1, F.sequence(F.col("system") + 1, F.col("n") - 1)).otherwise(
        F.array().cast("array<int>"))
    # The outer form keeps Spark from filtering on the windows, which computes them anew for each turn.
    windows = pieces.withColumn("windows", F.aggregate(later, first, step)).select(
        "*", F.posexplode_outer("windows").alias("window", "span"))
    end = F.coalesce(F.get("windows", F.col("window") + 1)["start"], "n")
    shown = windows.select(
        "conv_id", "window",
        F.concat(F.slice("turns", F.lit(1), F.col("system")),
                 F.slice("turns", F.col("span.shown") + 1, end - F.col("span.shown"))).alias("turns"),
        (F.col("span.start") - F.col("span.shown") + F.when(F.col("window") > 0, F.col("system")).otherwise(0)).alias("n_repeated"),
        F.col("system"))

    def add_span(state: Column, turn: Column) -> Column:
        length = F.length(turn["piece"])
        span = F.struct((state["at"] + turn["head"]).alias("start"), (state["at"] + length - len(END)).alias("end"))
        fresh = (turn["role"] == "assistant") & (state["i"] >= F.col("n_repeated"))
        return F.struct((state["i"] + 1).alias("i"), (state["at"] + length).alias("at"),
                        F.when(fresh, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("i"), F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return shown.select(
        "conv_id", "window", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("text"), "n_repeated",
        F.aggregate("turns", nothing, add_span, lambda state: state["spans"]).alias("loss"))


def read_conversations(windows: DataFrame) -> DataFrame:
    """Read turns and loss texts back from formatted windows.

    Returns ``conv_id``, ``turns`` (role and text of each turn once, in order)
    and ``loss`` (the unmasked texts in order).
    """
    pieces = F.split("text", r"<\|end\|>", -1)
    fresh = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated"))
    role = lambda piece: F.replace(F.regexp_extract(piece, r"^<\|([^|]*)\|>", 1), F.lit("\\"), F.lit("|"))
    turns = F.transform(fresh, lambda p: F.struct(
        role(p).alias("role"), unescape(F.regexp_replace(p, r"^<\|[^|]*\|>", "")).alias("text")))
    loss = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    ordered = F.sort_array(F.collect_list(F.struct("window", turns.alias("turns"), loss.alias("loss"))))
    return windows.groupBy("conv_id").agg(ordered.alias("all")).select(
        "conv_id", F.flatten("all.turns").alias("turns"), F.flatten("all.loss").alias("loss"))
