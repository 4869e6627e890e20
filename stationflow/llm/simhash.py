"""Near-duplicate documents by the bit distance of SimHash fingerprints.

Fingerprints are split into blocks so that any two within the distance agree on two blocks
(pigeonhole). Distinct fingerprints are joined on those blocks and the pairs verified.
Where very many share the blocks, no pairs are made: fingerprints within 2 bits of each
other have a common neighbour at 1 bit, so each is linked through its neighbours instead,
which takes work in proportion to the group and finds the same components.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.components import connected_components
from stationflow.sources.tables import read_table

SEED = 42
BITS = 64
# Fingerprints on the same blocks up to which their pairs are compared one by one.
PAIRED_GROUP = 32
# Shingles hashed at once, which bounds the memory a very long text takes.
BLOCK = 1 << 16


def fingerprint_of(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of the ASCII-lower-cased words of a UTF-8 text, as an unsigned integer.

    Words are split at ASCII white space. A text with fewer words than ``shingle`` is one
    shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    n = len(words) - shingle + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at:min(at + BLOCK, n) + shingle - 1]
        hashes = [xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*(part[k:] for k in range(shingle))))]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def simhash(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column as a signed long."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return hashed(text.cast("binary"))


def _mask(bits) -> int:
    """The signed long with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``fp`` at most ``max_bits`` (0 to 2) apart.

    Every link is within the distance; of large groups only enough links to connect them.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    n_blocks = max_bits + 2
    edges = [BITS * k // n_blocks for k in range(n_blocks + 1)]
    blocks = [frozenset(range(edges[k], edges[k + 1])) for k in range(n_blocks)]
    shared = [x | y for x, y in combinations(blocks, 2)]
    keys = F.array(*[F.struct(F.lit(k).alias("blocks"), F.col("fp").bitwiseAND(F.lit(_mask(bits))).alias("key"))
                     for k, bits in enumerate(shared)])
    keyed = fingerprints.select("fp", F.explode(keys).alias("k")).select("fp", "k.*")
    groups = keyed.groupBy("blocks", "key").agg(F.count("*").alias("n")).where("n > 1")
    keyed = keyed.join(groups, ["blocks", "key"]).checkpoint()

    few = keyed.where(F.col("n") <= PAIRED_GROUP)
    pairs = (
        few.select("blocks", "key", F.col("fp").alias("a")).join(few.select("blocks", "key", F.col("fp").alias("b")), ["blocks", "key"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")
    )
    # A flip of one bit outside the shared blocks, or none.
    flips = F.array(*[F.array(F.lit(0), *[F.lit(_mask([b])) for b in range(BITS) if b not in bits]) for bits in shared])
    near = keyed.where(F.col("n") > PAIRED_GROUP).select(
        "fp", "blocks", F.explode(flips[F.col("blocks")]).alias("flip")).withColumn("centre", F.col("fp").bitwiseXOR(F.col("flip")))
    if max_bits == 2:
        hubs = near.groupBy("blocks", "centre").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
        many = near.join(hubs, ["blocks", "centre"]).select("a", F.col("fp").alias("b"))
    else:  # a value is its own centre, so the link is one flip long
        values = fingerprints.select(F.col("fp").alias("a"))
        many = near.join(values, F.col("centre") == F.col("a")).where(F.lit(max_bits == 1)).select("a", F.col("fp").alias("b"))
    return pairs.unionByName(many.where("a <> b")).distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``text_hash``, ``fp`` (signed long), ``group``, ``component_id``.

    ``group`` is the smallest fingerprint of the group of linked documents.
    ``component_id`` is the smallest ``key`` among the documents reachable over links of at
    most ``max_bits`` differing bits, the document included. Null and empty texts share
    fingerprint 0 and so form one group. An empty table gives an empty one.
    """
    prints = docs.select(F.col(key).alias(key), F.xxhash64(text).alias("text_hash"), simhash(F.col(text), shingle).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min(key).alias("least")).checkpoint()
    components = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    labelled = distinct.join(components, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    members = labelled.select("fp", "component").join(least, "component")
    return prints.join(members, "fp").select(key, "text_hash", "fp", F.col("component").alias("group"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` (all columns) with one row of each near-duplicate group: that with the smallest id.

    Of repeated rows with that id and equal texts one stays.
    """
    groups = near_duplicate_groups(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # Rows with one id can differ in text within a group; the smallest hash decides.
    kept = kept.groupBy("group", "component_id").agg(F.min("text_hash").alias("keep_hash"), F.count("*").alias("n_rows")).checkpoint()

    def chosen(of: DataFrame) -> DataFrame:
        return docs.join(of, docs["doc_id"].eqNullSafe(of["component_id"]) & (F.xxhash64(docs["text"]) == of["keep_hash"]), "left_semi")

    return chosen(kept.where("n_rows = 1")).unionByName(chosen(kept.where("n_rows > 1")).dropDuplicates(["doc_id", "text"]))
