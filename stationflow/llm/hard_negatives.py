"""Hard negatives for contrastive training, by exact integer scores of embeddings.

Embeddings are turned into integers, so that scores are exact and ties mean what they say.
Matrices of integers are multiplied in a residue number system: once modulo each of a few
small primes, in single precision, where no sum is rounded. The Chinese remainder theorem
gives the signed scores back. Anchors meet all rows in blocks of bounded size, first for
their positives, then for the negatives whose scores lie in a window below each positive's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRIMES = (1021, 1019, 1013, 1009, 997, 991)
# Components multiplied at once: 64 products of residues up to 510 stay below 2**24, so
# single precision holds their sum exactly.
DEPTH = 64
# Vectors this long or longer, as integers, would have scores beyond the primes' product.
LONGEST = 2.0**29
ANCHOR_ROWS = 2048
BLOCK_ROWS = 4096


def _residues(rows: np.ndarray, prime: int) -> np.ndarray:
    """``rows`` modulo ``prime``, nearest to zero."""
    left = np.mod(rows, prime)
    return np.where(left > prime // 2, left - prime, left).astype(np.float32)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, which hold whole numbers, as int64."""
    longest = [np.sqrt((x * x).sum(axis=1).max(initial=0)) for x in (a, b)]
    reach, total, modulus = 2.1 * longest[0] * longest[1] + 2, None, 1
    for prime in PRIMES:
        left, right = _residues(a, prime), _residues(b, prime)
        part = np.zeros((len(a), len(b)), np.int64)
        for at in range(0, a.shape[1], DEPTH):
            part += (left[:, at:at + DEPTH] @ right[:, at:at + DEPTH].T).astype(np.int64)
        if total is None:
            total = part % prime
        else:  # the number below modulus * prime that leaves both remainders
            total += modulus * ((part - total) % prime * pow(modulus, -1, prime) % prime)
        modulus *= prime
        if modulus > reach:
            break
    total[total > modulus // 2] -= modulus
    return total


def _whole_numbers(column: pa.ChunkedArray, scale: float, width: int) -> np.ndarray:
    """The vectors as rows of ``floor(scale * x)``, shorter ones filled up with zeros."""
    vectors = column.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows[np.repeat(np.arange(len(vectors)), sizes), places] = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64))
    return rows


def _width(*tables: pa.Table) -> int:
    return max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in tables)


def _greatest(values: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` greatest values, the greatest first and equal ones in order."""
    places = np.arange(len(values))
    if len(values) > n:
        places = np.flatnonzero(values >= np.partition(values, -n)[-n])
    return places[np.argsort(-values[places], kind="stable")][:n]


def _met(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int):
    """Both tables in blocks, so that every block of anchors meets every block of rows once."""
    i, j = max(1, -(-n_anchors // ANCHOR_ROWS)), max(1, -(-n_rows // BLOCK_ROWS))

    def dealt(table: DataFrame, mine: str, n: int, other: str, copies: int) -> DataFrame:
        # Both tables may stem from one: new names keep their columns apart.
        return table.select(*[F.col(c).alias(c) for c in table.columns], F.pmod(F.xxhash64("key"), F.lit(n)).cast("int").alias(mine),
                            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    return dealt(anchors, "i", i, "j", j).groupBy("i", "j").cogroup(dealt(rows, "j", j, "i", i).groupBy("i", "j"))


def hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
                   scale: float = 256) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score nearly as high.

    A component ``x`` counts as ``floor(scale * x)`` and a row's score is its inner product
    with the anchor; higher scores come first, equal ones by smaller ``key``. An anchor's
    positives are its first ``positives`` rows of the same label. Their negatives are the
    first ``negatives`` rows of another label whose score lies between ``least_percent`` and
    ``most_percent`` of the positive's. Returns ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score`` and ``negative_score``.

    ``anchor`` is a condition on ``vectors``. Rows without key, label or vector, or with a
    null or non-finite component, take no part, nor do vectors too long for exact scores (a
    length of 2**29 after scaling). Shorter vectors are filled up with zeros. A key listed
    more than once is one row, that with the smallest label and vector. An empty table or one
    without anchors gives an empty result.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2.0))))
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"),
                          F.coalesce(anchor, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("key").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = rows.where(length < LONGEST)
    rows = rows.groupBy("key").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("key", "r.*").checkpoint()
    anchors, n = rows.where("anchor").drop("anchor"), rows.agg(F.count("*"), F.count_if("anchor")).first()
    rows, id_type = rows.drop("anchor"), rows.schema["key"].dataType

    found = T.StructType([T.StructField("key", id_type), T.StructField("positive", id_type), T.StructField("score", T.LongType())])

    def best_positives(own: pa.Table, others: pa.Table) -> pa.Table:
        result = {"key": [], "positive": [], "score": []}
        if own.num_rows and others.num_rows:
            others, width = others.sort_by("key"), _width(own, others)
            a, b = (_whole_numbers(t["vector"], scale, width) for t in (own, others))
            labels, other_labels = (t["label"].to_numpy() for t in (own, others))
            keys, other_keys = own["key"].to_pylist(), others["key"].to_pylist()
            for one in np.unique(labels):
                mine, theirs = np.flatnonzero(labels == one), np.flatnonzero(other_labels == one)
                for row, scores in zip(mine, exact_scores(a[mine], b[theirs])):
                    picked = [k for k in _greatest(scores, positives + 1) if other_keys[theirs[k]] != keys[row]][:positives]
                    result["key"] += [keys[row]] * len(picked)
                    result["positive"] += [other_keys[theirs[k]] for k in picked]
                    result["score"] += [int(scores[k]) for k in picked]
        return pa.table(result, schema=pa.schema([("key", own.schema.field("key").type), ("positive", own.schema.field("key").type), ("score", pa.int64())]))

    by_anchor = Window.partitionBy("key").orderBy(F.desc("score"), "positive")
    chosen = _met(anchors, rows, n[1], n[0]).applyInArrow(best_positives, found).withColumn("place", F.row_number().over(by_anchor))
    chosen = chosen.where(F.col("place") <= positives).groupBy("key").agg(F.collect_list(F.struct("positive", "score")).alias("positives"))

    wanted = T.StructType([T.StructField("anchor_id", id_type), T.StructField("positive_id", id_type), T.StructField("negative_id", id_type),
                           T.StructField("positive_score", T.LongType()), T.StructField("negative_score", T.LongType())])

    def in_windows(own: pa.Table, others: pa.Table) -> pa.Table:
        lines = []
        if own.num_rows and others.num_rows:
            others, width = others.sort_by("key"), _width(own, others)
            scores = exact_scores(*(_whole_numbers(t["vector"], scale, width) for t in (own, others)))
            labels, other_keys = others["label"].to_numpy(), others["key"].to_pylist()
            for name, one, pairs, row in zip(own["key"].to_pylist(), own["label"].to_numpy(), own["positives"].to_pylist(), scores):
                places = np.flatnonzero(labels != one)
                row = row[places]
                for pair in pairs:
                    least, most = -(-least_percent * pair["score"] // 100), most_percent * pair["score"] // 100
                    inside = np.flatnonzero((row >= least) & (row <= most))
                    lines += [(name, pair["positive"], other_keys[places[k]], pair["score"], int(row[k]))
                              for k in inside[_greatest(row[inside], negatives)]]
        id_field = own.schema.field("key").type
        schema = pa.schema([(f.name, id_field if k < 3 else pa.int64()) for k, f in enumerate(wanted)])
        return pa.table([list(c) for c in zip(*lines)] or [[]] * 5, schema=schema)

    by_pair = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    mined = _met(anchors.join(chosen, "key"), rows, n[1], n[0]).applyInArrow(in_windows, wanted).withColumn("rank", F.row_number().over(by_pair))
    return mined.where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
