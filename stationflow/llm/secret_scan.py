"""Credentials in whole texts, with DataFrame expressions only.

Three kinds are certain on their own: assigned secrets, access identifiers and long
hexadecimal strings. Weaker candidates (names of accounts, short or merely random-looking
secrets, endpoints) mean something only together, so they are linked: a candidate is
reported if a complementary part lies within its scope, a distance in characters. The
interval join runs on cells as wide as the scope, and a part lies in every cell it touches.
Of each cell only the outermost ends of each role are kept, which decide whether anything lies within reach, so no pairs are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.joins import checked_broadcast
from stationflow.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}+"
ASSIGNED_CHARS = 12
KINDS = ("assign", "access", "hex", "account", "key", "short", "endpoint")  # in the order of equal starts

# Candidates that count only beside a complementary part; assigned secrets too short to be certain are others.
ACCOUNT = r"""(?i)\b(?:user|username|login|account|client_?id|access_?key_?id)["']?\x20{0,4}[:=]\x20{0,4}["']?[A-Za-z0-9._@-]{3,}+"""
KEY = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,64}[0-9])(?=[a-z0-9+/_-]{0,64}[A-Z])(?=[A-Z0-9+/_-]{0,64}[a-z])[A-Za-z0-9+/_-]{20,}+={0,2}"
ENDPOINT = r"""(?i)\b(?:https?|postgres|mysql|mongodb|redis|amqp|ftp|ssh)://[^\s"'<>]++"""
ROLES = {"assign": "secret", "hex": "secret", "key": "secret", "short": "secret", "access": "identity", "account": "identity", "endpoint": "endpoint"}
SCOPE = 200
BLOCK = 128  # spans handled at once where time grows with the square of their number

SPANS = "array<struct<start:int,rank:int,end:int>>"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body or its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, combine) -> Column:
    """Each element of an integer array combined with all before it.

    An aggregate copies its state at every element, so this runs within blocks and then over
    their last values; texts with very many matches would take quadratic time otherwise.
    """
    def after(before: Column, x: Column) -> Column:
        return F.coalesce(combine(before, x), x)

    def last(v: Column) -> Column:
        return F.get(v, F.size(v) - 1)

    def within(v: Column) -> Column:
        return F.aggregate(v, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(after(last(done), x))))

    def joined(blocks: Column) -> Column:
        return _let(within(F.transform(blocks, last)), lambda ends: F.flatten(F.transform(
            blocks, lambda block, k: F.transform(block, lambda x: after(F.get(ends, k - 1), x)))))

    blocks = _let(values, lambda v: F.transform(
        F.sequence(F.lit(0), (F.size(v) / BLOCK).cast("int")), lambda k: within(F.slice(v, k * BLOCK + 1, BLOCK))))
    return _let(blocks, joined)


def _matches(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans (``start``, ``rank`` of the kind, ``end``) of the pattern's matches, in code points.

    ``keep`` decides on the matched string.
    """
    def spans(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        ends = _running(F.zip_with(between, found, lambda before, m: F.length(before) + F.length(m)), lambda x, y: x + y)

        def span(m: Column, end: Column) -> Column:
            placed = F.struct((end - F.length(m)).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))
            return F.when(keep(m), placed) if keep else placed

        return F.filter(F.zip_with(found, ends, span), lambda s: s.isNotNull()).cast(SPANS)

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), _let(found, spans)).otherwise(F.array().cast(SPANS))


def _without_overlaps(spans: Column) -> Column:
    """Sorted spans without the candidates that overlap a certain one, which add nothing."""
    def certain(s: Column) -> Column:
        return s["rank"] < KINDS.index("account")

    def chosen(s: Column) -> Column:
        ended = _running(F.transform(s, lambda x: F.when(certain(x), x["end"]).otherwise(0)), F.greatest)
        follows = F.reverse(_running(F.reverse(F.transform(s, lambda x: F.when(certain(x), x["start"]).otherwise(2**31 - 1))), F.least))
        around = F.arrays_zip(s.alias("span"), ended.alias("ended"), follows.alias("follows"))
        free = F.filter(around, lambda x: certain(x["span"]) | (x["ended"] <= x["span"]["start"]) & (x["follows"] >= x["span"]["end"]))
        return F.transform(free, lambda x: x["span"])

    return _let(spans, chosen)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def _linked_candidates(found: DataFrame, scope: int) -> DataFrame:
    """``text_key`` and its ``linked`` candidate spans, those near a complementary part."""
    role = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (i, ROLES[k])])
    texts = found.groupBy("text_key").agg(F.first("base").alias("base"), F.first("weak").alias("weak"))
    parts = texts.select("text_key", F.explode(F.concat("base", "weak")).alias("s")).select(
        "text_key", "s", role[F.col("s.rank")].alias("role"), F.floor(F.col("s.start") / scope).alias("first"), F.floor(F.col("s.end") / scope).alias("last"))
    cells = parts.withColumn("cell", F.explode(F.sequence("first", "last"))).groupBy("text_key", "cell", F.col("role").alias("other_role")).agg(
        F.min("s.start").alias("first_start"), F.max("s.end").alias("last_end"))
    weak = parts.where(F.col("s.rank") >= KINDS.index("account")).withColumn(
        "cell", F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)))
    # A secret completes an identity or an endpoint, and either of them a secret.
    complementary = (F.col("role") == "secret") != (F.col("other_role") == "secret")
    near = (F.col("first_start") - F.col("s.end") <= scope) & (F.col("s.start") - F.col("last_end") <= scope)
    linked = weak.join(cells, ["text_key", "cell"]).where(complementary & near)
    return linked.groupBy("text_key").agg(F.collect_set("s").alias("linked"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``text_hash``, ``text_check`` (a second hash), ``base`` spans and all ``spans``.

    A span has ``start``, ``rank`` (place of its kind in ``KINDS``) and exclusive ``end`` in
    code points; spans are sorted. A null or empty text has none. Repeated rows give
    repeated results.
    """
    content = F.coalesce(F.col(text), F.lit(""))

    def long_enough(assignment: Column) -> Column:
        return F.length(F.regexp_extract(assignment, ASSIGN, 2)) >= ASSIGNED_CHARS

    base = F.array_sort(F.concat(_matches(content, ASSIGN, "assign", long_enough), _matches(content, ACCESS, "access"),
                                 _matches(content, HEX, "hex")))
    weak = F.concat(_matches(content, ACCOUNT, "account"), _matches(content, KEY, "key"),
                    _matches(content, ASSIGN, "short", lambda m: ~long_enough(m)), _matches(content, ENDPOINT, "endpoint"))
    found = docs.select(F.col(key).alias(key), F.xxhash64(text).alias("text_hash"), F.hash(text).alias("text_check"), base.alias("base"), weak.alias("weak"),
                        F.md5(content.cast("binary")).alias("text_key"))
    # Candidates can only be linked where the text has at least two parts.
    found = found.withColumn("text_key", F.when((F.size("weak") > 0) & (F.size("base") + F.size("weak") > 1), F.col("text_key"))).checkpoint()
    alone = found.where("text_key is null").select(key, "text_hash", "text_check", "base", F.col("base").alias("spans"))
    several = found.where("text_key is not null")
    joined = several.join(_linked_candidates(several, scope), "text_key", "left")
    spans = _without_overlaps(F.array_sort(F.concat("base", F.coalesce("linked", F.array().cast(SPANS)))))
    return alone.unionByName(joined.select(key, "text_hash", "text_check", "base", spans.alias("spans")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with ``mask`` for each of the sorted spans; those that overlap share one.

    What stands between the masks is cut out of the text in blocks, since finding a code
    point means reading the text from its start.
    """
    def pieces(s: Column) -> Column:
        """``start`` and ``end`` of the texts around the masks."""
        def around(ends: Column) -> Column:
            before = F.transform(s, lambda x, k: F.struct(F.coalesce(F.get(ends, k - 1), F.lit(0)).alias("start"), x["start"].alias("end")))
            rest = F.struct(F.element_at(ends, -1).alias("start"), F.length(text).alias("end"))
            return F.concat(F.filter(before, lambda p: p["start"] <= p["end"]), F.array(rest))

        return _let(_running(F.transform(s, lambda x: x["end"]), F.greatest), around)

    def cut(whole: Column, at: Column, some: Column) -> Column:
        return F.array_join(F.transform(some, lambda p: F.substring(whole, p["start"] - at + 1, p["end"] - p["start"])), mask)

    def block(some: Column) -> Column:
        first, end = some[0]["start"], F.element_at(some, -1)["end"]
        return _let(F.substring(text, first + 1, end - first), lambda part: cut(part, first, some))

    def joined(p: Column) -> Column:
        numbers = F.sequence(F.lit(0), ((F.size(p) - 1) / BLOCK).cast("int"))
        return F.array_join(F.transform(numbers, lambda k: _let(F.slice(p, k * BLOCK + 1, BLOCK), block)), mask)

    return _let(_let(spans, pieces), joined)


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[SECRET]", key: str = "doc_id") -> DataFrame:
    """``docs`` (all columns) with every reported span of the text replaced by ``mask``.

    Null and empty texts and repeated rows stay as they are.
    """
    found = find_secrets(docs, key, text).where(F.size("spans") > 0).groupBy("text_hash", "text_check").agg(F.first("spans").alias("spans"))
    # Few texts hold secrets, so the others need not be shuffled to meet them.
    found, content = checked_broadcast(found), docs[f"`{text}`"]
    joined = docs.join(found, (F.xxhash64(content) == found["text_hash"]) & (F.hash(content) == found["text_check"]), "left")
    masked = F.when(found["spans"].isNull(), content).otherwise(_masked(content, found["spans"], mask)).alias(text)
    return joined.select(*[masked if c == text else docs[f"`{c}`"] for c in docs.columns])
