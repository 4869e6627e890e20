"""Near-duplicate embeddings by an exact range join in metric space.

Equal vectors are joined as one. Pivots split the unit vectors of each label into cells, each
vector belonging to its nearest pivot. By the triangle inequality a vector can have a partner
in another cell only if it lies near the boundary, so it is copied there only then, and every
cell finds all partners of its own vectors on its own. Cells are compared in blocks of bounded
size, however many vectors share a cell.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.components import connected_components
from stationflow.sources.tables import read_table

LEAST_COSINE = 0.93
BLOCK_ROWS = 2048
MAX_PIVOTS = 1024


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component and not only zeros."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors) -> np.ndarray:
    """The vectors as rows of length 1 in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _pivots(classes: DataFrame, block_rows: int, max_pivots: int) -> dict[object, np.ndarray]:
    """Pivots of the labels that fill more than one block, about one a block, ``max_pivots`` in all."""
    large = classes.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") > block_rows).orderBy(F.desc("n")).limit(max_pivots // 2).collect()
    total = sum(r["n"] for r in large)
    wanted = {r["label"]: max(2, min(math.ceil(r["n"] / block_rows), max_pivots * r["n"] // (2 * total))) for r in large}
    if not wanted:
        return {}
    # Pivots are the classes with the smallest hashes; twice as many are expected, the rest dropped.
    share = F.create_map(*[F.lit(x) for r in large for x in (r["label"], min(1.0, (2 * wanted[r["label"]] + 8) / r["n"]))])
    chosen = classes.where(F.xxhash64("node", F.lit("pivot")) / F.lit(2.0**64) + 0.5 < share[F.col("label")]).select("label", "node", "vector").collect()
    found: dict[object, list] = {}
    for r in sorted(chosen, key=lambda r: r["node"]):
        if len(found.setdefault(r["label"], [])) < wanted[r["label"]]:
            found[r["label"]].append(r["vector"])
    return {label: unit_rows(v) for label, v in found.items()}


def cells_of(units: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each row, and which cells may hold a partner within ``reach``.

    The distance of x to the boundary between pivots p (nearest) and q is
    (|x-q|^2 - |x-p|^2) / (2|p-q|).
    """
    squared = np.maximum(2 - 2 * units @ pivots.T, 0)
    home = squared.argmin(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    near = squared - squared[np.arange(len(units)), home][:, None] <= 2 * (reach + 1e-9) * between + 1e-9
    near[np.arange(len(units)), home] = True
    return home, near


def _compare(frame: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links between the owners and the members of one block: the number of vectors linked to
    each owner, and links that connect the same nodes as all found."""
    own, members = frame[frame["own"]], frame[~frame["own"]]
    if not len(own) or not len(members):
        return pd.DataFrame({"node": [], "n": [], "root": []})
    a, b = own["node"].to_numpy(), members["node"].to_numpy()
    hits = (unit_rows(own["vector"]) @ unit_rows(members["vector"]).T >= least_cosine) & (a[:, None] != b[None, :])
    counts = hits @ members["copies"].to_numpy()
    names, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    rows, cols = np.nonzero(hits)
    left, right, roots = places[rows], places[len(a) + cols], np.arange(len(names))
    while True:
        before = roots.copy()
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        if (before == roots).all():
            break
    linked = np.flatnonzero(roots != np.arange(len(names)))
    return pd.concat([pd.DataFrame({"node": a, "n": counts, "root": None}),
                      pd.DataFrame({"node": names[linked], "n": 0, "root": names[roots[linked]]})])


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    least_cosine: float = LEAST_COSINE, block_rows: int = BLOCK_ROWS, max_pivots: int = MAX_PIVOTS) -> DataFrame:
    """One row per row of ``vectors``: ``key``, ``n_links`` (rows linked directly) and ``component_id``.

    Rows of one label with a cosine of at least ``least_cosine`` (above 0) are linked.
    ``component_id`` is the smallest ``key`` reachable over links, the row's own included.
    Rows without label or direction link with nothing. Vectors of one label have one length.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = rows.withColumn("usable", F.col("label").isNotNull() & _usable("vector"))
    name = F.concat_ws(":", F.col("label").cast("string"), F.hex(F.xxhash64("vector")), F.hex(F.hash("vector")))
    rows = rows.withColumn("node", F.when(F.col("usable"), name))
    classes = rows.where("usable").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("key").alias("least"), F.count("*").alias("copies")).checkpoint()
    pivots, reach = _pivots(classes, block_rows, max_pivots), math.sqrt(2 - 2 * least_cosine)

    @F.pandas_udf("home int, cells array<int>")
    def assign(labels: pd.Series, values: pd.Series) -> pd.DataFrame:
        homes, cells = np.zeros(len(labels), np.int32), [[0]] * len(labels)
        for one, at in labels.groupby(labels.to_numpy()).indices.items():
            if one in pivots:
                homes[at], near = cells_of(unit_rows(values.iloc[at]), pivots[one], reach)
                for i, row in zip(at, near):
                    cells[i] = np.flatnonzero(row).tolist()
        return pd.DataFrame({"home": homes, "cells": cells})

    placed = classes.select("node", "label", "vector", "copies", assign("label", "vector").alias("p")).select(
        "node", "label", "vector", "copies", "p.home", F.explode("p.cells").alias("cell")).checkpoint()
    sizes = placed.groupBy("label", "cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / block_rows).alias("n_own"), F.ceil(F.count("*") / block_rows).alias("n_members"))
    sized = placed.join(sizes, ["label", "cell"]).where("n_own > 0").withColumn("h", F.abs(F.hash("node", F.lit("block")).cast("long")))

    def blocks(own: bool) -> DataFrame:
        """Rows once for each block of the other side."""
        mine, other = ("n_own", "n_members") if own else ("n_members", "n_own")
        side = sized.where("home = cell") if own else sized
        copied = side.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).withColumn("mine", F.col("h") % F.col(mine))
        i, j = ("mine", "other") if own else ("other", "mine")
        return copied.select("label", "cell", F.col(i).alias("i"), F.col(j).alias("j"), F.lit(own).alias("own"), "node", "vector", "copies")

    found = blocks(True).unionByName(blocks(False)).groupBy("label", "cell", "i", "j").applyInPandas(
        lambda frame: _compare(frame, least_cosine), "node string, n long, root string").checkpoint()
    counts = found.where("root is null").groupBy("node").agg(F.sum("n").alias("n"))
    components = connected_components(found.where("root is not null").select(F.col("node").alias("a"), F.col("root").alias("b")))
    joined = classes.select("node", "least", "copies").join(counts, "node").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    links = joined.join(least, "component").select("node", (F.col("n") + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.where("usable").select("key", "node").join(links, "node").select("key", "n_links", "component_id")
    single = rows.where("not usable").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.unionByName(single).withColumnRenamed("key", key)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding; the first vector of each group is kept."""
    found = similar_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
