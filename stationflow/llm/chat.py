"""Chat conversations as training windows within a token budget, with DataFrame expressions only.

Prefix sums of the turns' tokens cut each conversation at turn boundaries. Every window
starts with the conversation's system turn and a little of the turns before it as context;
only assistant turns that are new in the window are learned, so each is learned once.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts a backslash
stands before each backslash and before the bar of each ``<|``, which undoes exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 4096
HISTORY = 1024
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
SPANS = "array<struct<start:int,end:int>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|(?<=<)\|", r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def most_tokens(text: Column) -> Column:
    """The bytes of the text: no tokenizer of any language makes more tokens of it."""
    return F.octet_length(text)


def chat_windows(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 budget: int = BUDGET, history: int = HISTORY, tokens=most_tokens) -> DataFrame:
    """Formatted windows: ``conv``, ``window`` (from 0), ``formatted``, ``loss`` and ``n_repeated``.

    ``loss`` lists the spans of ``formatted`` (code points, end exclusive) to learn.
    ``n_repeated`` turns at the start come from earlier windows. ``tokens`` counts a column of
    turns as written, marks included; with another count than the default, set ``budget`` to suit. A window exceeds ``budget`` only by a turn that does so alone: turns are never
    cut. Null roles and texts are empty; equal turn numbers are ordered by role and text,
    and repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)  # equal turns one by one
    written = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT), escaped(F.col("text")), F.lit(END))
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text")).withColumn("n", tokens(written))
    rows = rows.withColumn("end", F.sum("n").over(so_far)).withColumn("first", F.row_number().over(order) == 1)
    system = F.when(F.col("first") & (F.col("role") == "system"), F.struct("role", "text", "n"))
    rows = rows.withColumn("system", F.first(system, ignorenulls=True).over(so_far))
    # New turns of a window start within half its room, and longer ones stand alone.
    half = F.greatest((F.lit(budget - history) - F.coalesce("system.n", F.lit(0))) / 2, F.lit(1))
    rows = rows.withColumn("alone", F.col("n") > half).withColumn("block", F.floor((F.col("end") - F.col("n")) / half))
    changed = F.col("alone") | F.lag("alone").over(order) | (F.col("block") != F.lag("block").over(order))
    rows = rows.withColumn("cut", F.coalesce(changed & ~F.col("first"), F.lit(False)).cast("int")).withColumn(
        "window", F.sum("cut").over(so_far))

    one = F.struct("turn", "role", "text", "end", "n", "first")
    windows = rows.groupBy("conv", "window").agg(F.array_sort(F.collect_list(one)).alias("new"), F.first("system").alias("system"))
    before = F.lag("new").over(Window.partitionBy("conv").orderBy("window"))
    windows = windows.withColumn("before", F.coalesce(before, F.filter("new", lambda _: F.lit(False))))
    recent = F.filter("before", lambda t: (F.element_at("before", -1)["end"] - t["end"] + t["n"] <= history)
                      & ~(t["first"] & (t["role"] == "system")))
    repeated = F.transform(recent, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"), F.lit(False).alias("learn")))
    head = F.when((F.col("window") > 0) & F.col("system").isNotNull(), F.array(
        F.struct(F.col("system.role").alias("role"), F.col("system.text").alias("text"), F.lit(False).alias("learn"))))
    new = F.transform("new", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"), (t["role"] == "assistant").alias("learn")))
    windows = windows.select("conv", "window", F.coalesce(F.concat(head, repeated), repeated).alias("repeated"), new.alias("new"))

    parts = F.transform(F.concat("repeated", "new"), lambda t: F.struct(
        F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("mark"), escaped(t["text"]).alias("text"), t["learn"].alias("learn")))
    windows = windows.select("conv", "window", F.size("repeated").alias("n_repeated"), parts.alias("parts"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["mark"])
        end = start + F.length(part["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(part["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    loss = F.aggregate("parts", F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add, lambda s: s["spans"])
    formatted = F.array_join(F.transform("parts", lambda p: F.concat(p["mark"], p["text"], F.lit(END))), "")
    return windows.select(F.col("conv").alias(conv), "window", formatted.alias("formatted"), loss.alias("loss"), "n_repeated")


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted window, as an array of ``role`` and ``text``."""
    pieces = F.split(formatted, r"<\|end\|>", -1)
    cut = r"(?s)^<\|turn\|>(.*?)<\|text\|>(.*)$"
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescaped(F.regexp_extract(p, cut, 1)).alias("role"), unescaped(F.regexp_extract(p, cut, 2)).alias("text")))


def conversation_digests(windows: DataFrame, conv: str = "conv_id") -> DataFrame:
    """What the windows of each conversation hold, read back from their formatted text.

    Repeated turns count once. Hashes are SHA-256 in hexadecimal: of role and text of each
    turn, each followed by a line feed, and of all text to learn.
    """
    turns = F.slice(parsed_turns(F.col("formatted")), F.col("n_repeated") + 1, 1_000_000_000)
    learned = F.transform("loss", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    read = windows.select(conv, "window", turns.alias("turns"), F.array_join(learned, "").alias("learned"),
                          F.length("formatted").cast("long").alias("chars"))
    read = read.select(conv, F.struct(
        "window", F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        "learned").alias("w"), F.size("turns").cast("long").alias("n"), "chars")
    whole = read.groupBy(conv).agg(F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
    turns, learned = (F.array_join(f"w.{name}", "") for name in ("turns", "learned"))  # in the order of the windows
    return whole.select(conv, "n_turns", F.sha2(turns, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
                        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
