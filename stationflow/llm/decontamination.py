"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units of measurement become typed
placeholders. Windows of five template words are hashed and joined with those of the
benchmark. A document counts as contaminated by an item if some part of it has enough of the
item's windows and fills the placeholders consistently, each value of the item standing for
one value in that part. Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.operators.joins import checked_broadcast
from stationflow.sources.tables import read_table

WINDOW = 5
LEAST_SHARE = 0.8
# The benchmark's windows are broadcast up to this number, of 8 bytes and a few more each.
BROADCAST_WINDOWS = 1_000_000

# A capitalized word within a sentence gets a mark, a character for private use.
MARK = "\ue000"
NAME = r"(?<=[\p{Ll},;]\x20)\p{Lu}\p{Ll}+"
UNMARKED = rf"(?<![\p{{L}}\p{{N}}{MARK}])"
UNITS = ("km|cm|mm|m|mi|miles?|feet|ft|inch(?:es)?|kg|g|mg|lbs?|pounds?|ounces?|l|ml|litres?|liters?|gallons?|"
         "seconds?|minutes?|hours?|days?|weeks?|months?|years?|euros?|dollars?|cents?|percent")


def _marked(text: Column) -> Column:
    """``text`` with its names marked; if some also start sentences, once more with those marked too.

    Both forms count: a name somewhere in a long text can be an ordinary word at the start
    of the question it holds.
    """
    def forms(marked: Column) -> Column:
        names = F.regexp_extract_all(marked, F.lit(rf"{MARK}(\p{{Lu}}\p{{Ll}}+)(?!\p{{L}})"), F.lit(1))
        starts = F.regexp_extract_all(marked, F.lit(rf"{UNMARKED}(\p{{Lu}}\p{{Ll}}+)(?!\p{{L}})"), F.lit(1))
        return F.transform(F.array(F.array_intersect(names, starts)), lambda both: with_starts(marked, both))[0]

    def with_starts(marked: Column, names: Column) -> Column:
        pattern = F.concat(F.lit(f"{UNMARKED}(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))
        return F.when(F.size(names) > 0, F.array(marked, F.regexp_replace(marked, pattern, F.lit(MARK + "$0")))).otherwise(F.array(marked))

    return F.transform(F.array(F.regexp_replace(text, NAME, MARK + "$0")), forms)[0]


def _words(marked: Column) -> Column:
    """The lower-cased words of a text without punctuation, parted by spaces; names keep their mark."""
    numbers = F.regexp_replace(marked, r"(?<=\d)[.,](?=\d)", "")
    words = F.lower(F.trim(F.regexp_replace(numbers, rf"[^\p{{L}}\p{{N}}{MARK}]+", " ")))
    return F.regexp_replace(words, rf"(?<=\d)(?=(?:{UNITS})(?:\x20|$))", " ")


def _template(words: Column) -> Column:
    """``words`` with one placeholder for each number, unit after a number and name."""
    units = F.regexp_replace(words, rf"(?<=\d\x20)(?:{UNITS})(?=\x20|$)", "%")
    return F.regexp_replace(units, rf"\d+|(?<={MARK})\p{{L}}+", "#")


def template_windows(docs: DataFrame, key: str, text: str, window: int = WINDOW) -> DataFrame:
    """Every run of ``window`` template words.

    Returns ``key``, ``text_hash``, ``at`` (number of the first word), ``window_hash``,
    ``filled`` (the words as they stood) and ``template``. A text of fewer words has one
    shorter window, an empty one none. Texts with names at the start of sentences have their
    windows twice, with and without placeholders there.
    """
    forms = docs.select(F.col(key).alias(key), F.xxhash64(text).alias("text_hash"), F.explode(_marked(F.col(text))).alias("marked"))
    split = forms.select(key, "text_hash", _words(F.col("marked")).alias("words"))
    split = split.select(key, "text_hash", F.split("words", " ").alias("words"), F.split(_template(F.col("words")), " ").alias("t"))
    shifted = [F.slice("t", k + 1, F.greatest(F.size("t") - k, F.lit(0))).alias(f"w{k}") for k in range(window)]
    zipped = F.slice(F.arrays_zip(*shifted), 1, F.greatest(F.size("t") - (window - 1), F.lit(1)))
    # The outer form keeps the optimizer from computing the words a second time in a filter.
    rows = split.select(key, "text_hash", "words", "t", F.posexplode_outer(zipped).alias("at", "w")).where("w.w0 <> ''")
    return rows.select(key, "text_hash", "at", F.xxhash64(*[F.col(f"w.w{k}") for k in range(window)]).alias("window_hash"),
                       F.slice("words", F.col("at") + 1, window).alias("filled"), F.slice("t", F.col("at") + 1, window).alias("template"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                           item_key: str = "item_id", item_text: str = "text", window: int = WINDOW,
                           least_share: float = LEAST_SHARE) -> DataFrame:
    """One row for each document and benchmark item it holds.

    Returns ``key``, ``text_hash``, ``item_key``, ``share`` (of the item's windows found),
    ``consistency`` (of the placeholders' values) and ``first_word``, all of the best
    occurrence. Both measures are at least ``least_share``. Null and empty texts and items
    match nothing.
    """
    items = template_windows(benchmark, item_key, item_text, window).select(
        item_key, F.col("text_hash").alias("item_hash"), F.col("at").alias("item_at"), "window_hash", F.col("filled").alias("item_filled"))
    items = items.dropDuplicates([item_key, "item_hash", "item_at", "window_hash"]).checkpoint()
    sizes = items.groupBy("item_hash").agg(F.count_distinct("item_at").alias("n_windows"))
    hits = template_windows(docs, key, text, window).drop("template").join(checked_broadcast(items, BROADCAST_WINDOWS), "window_hash")
    pair = [key, "text_hash", item_key, "item_hash"]
    hits = hits.select(*pair, "at", "item_at", "item_filled", "filled").checkpoint()
    # Most pairs have too few windows in common, wherever they stand.
    likely = hits.groupBy(*pair, "item_at").agg(F.lit(1).alias("one")).groupBy(*pair).agg(F.count("*").alias("n_found")).join(sizes, "item_hash")
    likely = likely.where(F.col("n_found") / F.col("n_windows") >= least_share).select(*[F.col(c).alias(f"likely_{c}") for c in pair], "n_windows")
    near = hits.join(likely, [hits[c].eqNullSafe(likely[f"likely_{c}"]) for c in pair]).select(*hits.columns, "n_windows")
    return _best_occurrences(near, pair, window, least_share).select(key, "text_hash", item_key, "share", "consistency", "first_word")


def _best_occurrences(hits: DataFrame, pair: list[str], window: int, least_share: float) -> DataFrame:
    """The best passing occurrence of an item in a document, for each ``pair`` that has one.

    The offset of a hit is where the item would start. Hits whose offsets differ by less than
    the item's length can belong to one occurrence, so that words may be added or left out;
    they share at least one of two overlapping ranges of offsets. In a range each window of
    the item counts once, at the offset nearest to the one that most windows have.
    """
    offset, place = F.col("at") - F.col("item_at"), [*pair, "n_windows", "range"]
    first = F.floor(offset / (F.col("n_windows") + window - 1))
    ranged = hits.withColumn("range", F.explode(F.array(first, first + 1))).groupBy(*place, "at", "item_at").agg(
        F.max(F.struct("item_filled", "filled")).alias("words")).withColumn("offset", offset)
    aligned = Window.partitionBy(*place, "offset")
    equal = (F.col("words.item_filled") == F.col("words.filled")).cast("int")
    ranged = ranged.withColumn("support", F.struct(F.count("*").over(aligned).alias("n"), F.sum(equal).over(aligned).alias("equal"), "offset"))
    ranged = ranged.withColumn("main", F.max("support").over(Window.partitionBy(*place))["offset"])
    chosen = ranged.groupBy(*place, "item_at").agg(F.min(F.struct(F.abs(F.col("offset") - F.col("main")), "at", "words")).alias("hit"))
    found = chosen.groupBy(*place).agg((F.count("*") / F.col("n_windows")).alias("share"), F.min("hit.at").alias("first_word"),
                                       F.collect_list("hit.words").alias("words")).where(F.col("share") >= least_share)

    place += ["share", "first_word"]
    slots = found.select(*place, F.explode(F.flatten(F.transform(
        "words", lambda w: F.arrays_zip(w["item_filled"].alias("item"), w["filled"].alias("doc"))))).alias("s"))
    fillings = slots.groupBy(*place, "s.item", "s.doc").agg(F.count("*").alias("n"))
    fillings = fillings.groupBy(*place, "item").agg(F.max("n").alias("most"), F.sum("n").alias("n"))
    slot = F.col("item").rlike(rf"[\d{MARK}]")
    judged = fillings.groupBy(*place).agg(
        F.coalesce(F.sum(F.when(slot, F.col("most"))) / F.sum(F.when(slot, F.col("n"))), F.lit(1.0)).alias("consistency"))
    best = F.max(F.struct("share", "consistency", (-F.col("first_word")).alias("before"))).alias("best")
    return judged.where(F.col("consistency") >= least_share).groupBy(*pair[:3]).agg(best).select(
        *pair[:3], "best.share", "best.consistency", (-F.col("best.before")).alias("first_word"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark questions, one row per document and question."""
    leaks = contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.drop("text_hash")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` (all columns) that hold no benchmark question; null and empty texts hold none."""
    # Few texts are leaked, so the others need not be shuffled to meet them.
    leaks = checked_broadcast(contaminated_documents(docs, benchmark).select(F.col("text_hash").alias("leaked_text")).distinct())
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leaked_text"], "left_anti")
