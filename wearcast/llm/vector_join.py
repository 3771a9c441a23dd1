"""Link near-equal vectors by products of int8 tiles, with a rigorous bound on what rounding can hide.

A unit vector v is stored as v = s q + e, with small integers q, one scale s
and a remainder e. Then u.v is at most s t (q.r) + |e| + |f| + |e| |f| for
v = s q + e and u = t r + f. Only pairs whose bound reaches the threshold are
computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.components import components, local_roots
from wearcast.session import cut_lineage, read_table

#: Vectors in a tile, and rows of one that are multiplied at a time.
TILE, SLAB = 4096, 1024
#: What floating-point arithmetic can add to a bound.
SLACK = 1e-6


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes, scales, and the length of what the codes leave out, for rows of length 1."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of rows with a cosine of at least ``threshold``.

    Products of int8 codes are at most 127 * 127, so sums over fewer than a
    thousand dimensions are exact in single precision, where they are fastest.
    """
    unit_a, unit_b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    (codes_a, scale_a, lost_a), (codes_b, scale_b, lost_b) = quantise(unit_a), quantise(unit_b)
    kind = np.float32 if a.shape[1] < 1000 else np.float64
    right = codes_b.astype(kind).T
    found = []
    for start in range(0, len(a), SLAB):
        rows = slice(start, start + SLAB)
        bound = (codes_a[rows].astype(kind) @ right) * scale_a[rows, None].astype(kind) * scale_b.astype(kind)
        bound += (lost_a[rows, None] * (1 + lost_b) + lost_b + SLACK).astype(kind)
        x, y = np.nonzero(bound >= threshold)
        for part in range(0, len(x), 1 << 18):
            i, j = x[part: part + (1 << 18)] + start, y[part: part + (1 << 18)]
            exact = np.einsum("ij,ij->i", unit_a[i], unit_b[j]) >= threshold
            found.append((i[exact], j[exact]))
    return tuple(np.concatenate(x) if x else np.zeros(0, int) for x in ([f[0] for f in found], [f[1] for f in found]))


def _compare(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        tile = table.column("tile").to_numpy()
        one_tile = table.column("i")[0].as_py() == table.column("j")[0].as_py()
        vectors = np.stack(table.column("vector").to_numpy()).astype(float)
        x = np.flatnonzero(tile == table.column("i")[0].as_py())
        y = x if one_tile else np.flatnonzero(tile == table.column("j")[0].as_py())
        if not len(x) or not len(y):
            return pa.table({"node": ids[:0], "root": ids[:0], "links": ids[:0]})
        a, b = linked_pairs(vectors[x], vectors[y], threshold)
        a, b = x[a], y[b]
        other = a != b
        a, b = a[other], b[other]
        order = np.argsort(ids)
        rank = np.argsort(order)
        root = ids[order][local_roots(rank[a], rank[b], len(ids))][rank]
        links = np.bincount(a, copies[b], len(ids))
        if not one_tile:
            links += np.bincount(b, copies[a], len(ids))
        some = links > 0
        return pa.table({"node": ids[some], "root": root[some], "links": links[some].astype(np.int64)})

    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, tile: int = TILE) -> DataFrame:
    """Link vectors (vec_id, embedding) with a cosine of at least ``threshold``, whatever their other columns say.

    One row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (whether it is that
    one). Vectors that are NULL, empty, zero or hold a NULL, NaN or infinite
    component have no links; nor have vectors of different dimensions. A NULL
    vec_id has no links and no component.

    Equal vectors are compared once. Every pair of tiles is one group, so no
    task holds more than two tiles; it gives one row per linked vector.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.expr("""vec_id IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x <> 0)
        AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""")
    rows = cut_lineage(rows.withColumn("vector", F.when(usable, F.col("vector"))).withColumn("key", F.sha2(F.array_join("vector", " "), 256)), "vectors")
    distinct = rows.where("vector IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = cut_lineage(distinct, "distinct_vectors")
    sizes = distinct.groupBy(F.size("vector").alias("dimensions")).agg(F.ceil(F.count("*") / tile).alias("tiles"))
    tiled = (distinct.join(F.broadcast(sizes), F.size("vector") == F.col("dimensions"))
             .withColumn("tile", F.pmod(F.xxhash64("node"), "tiles")))
    pairs = (tiled.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .withColumn("i", F.least("tile", "other")).withColumn("j", F.greatest("tile", "other")))
    found = cut_lineage(pairs.select("node", "copies", "vector", "tile", "dimensions", "i", "j").groupBy("dimensions", "i", "j")
                        .applyInArrow(_compare(threshold), "node long, root long, links long"), "vector_links")
    roots = components(found.select(F.col("root").alias("a"), F.col("node").alias("b")))
    classes = (distinct.drop("vector").join(roots, "node", "left")
               .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .select("key", F.coalesce("root", "node").alias("lowest"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.select("vec_id", "key").join(classes, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("lowest", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def near_equal_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of ``embeddings`` with a cosine of 0.9 or more."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
