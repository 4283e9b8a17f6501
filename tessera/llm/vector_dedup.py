"""Near-duplicate vectors within a label, found by quantised tile products.

The vectors of a label are dealt into tiles, and every two tiles of a label meet
in one small group. There, products of 8-bit codes give each cosine with a
proven error bound; only pairs that could reach the threshold are computed in
double precision. Groups report link counts and a few connecting links instead
of all pairs, so large groups of near copies do not multiply rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.graph import connected_components
from tessera.llm.staging import staged
from tessera.session import read_table

THRESHOLD = 0.98
TILE_ROWS = 1024
_BLOCK = 256


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(8-bit codes, scale, length of what rounding lost) of unit vectors, row by row."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (i, j) of all pairs of vectors with a cosine of at least ``threshold``.

    For units u = a + e and v = b + f with codes a, b and losses e, f, the product
    of u and v differs from that of a and b by at most |e| + |f| + |e| |f|.
    """
    # Scaling by a power of two is exact and keeps squares of huge or tiny numbers in range.
    left, right = (np.ldexp(x, -np.frexp(np.abs(x).max(axis=1))[1][:, None]) for x in (left, right))
    lengths = [np.linalg.norm(x, axis=1) for x in (left, right)]
    (a, a_scale, a_loss), (b, b_scale, b_loss) = (quantise(x / n[:, None]) for x, n in zip((left, right), lengths))
    # Sums of products of codes are whole numbers, exact in the chosen type.
    exact = np.float32 if left.shape[1] * 127 * 127 < 1 << 24 else np.float64
    b = b.T.astype(exact)
    found = []
    for start in range(0, len(left), _BLOCK):
        rows = slice(start, start + _BLOCK)
        cosine = (a[rows].astype(exact) @ b) * a_scale[rows, None] * b_scale
        loss = a_loss[rows, None] + b_loss + a_loss[rows, None] * b_loss
        i, j = np.nonzero(cosine + loss >= threshold - 1e-5)
        for part in range(0, len(i), 1 << 16):
            x, y = i[part : part + (1 << 16)] + start, j[part : part + (1 << 16)]
            value = np.einsum("ij,ij->i", left[x], right[y]) / (lengths[0][x] * lengths[1][y])
            found.append(np.stack([x, y])[:, value >= threshold])
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, int), np.zeros(0, int))


def local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest one it reaches over the links (i, j)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
        root = root[root]
        if (root == before).all():
            return root


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Per row of ``vec_id``, ``embedding``, ``label``: ``n_links``, ``component_id`` and ``kept``.

    Only vectors of equal, non-null label are compared. A vector that is null,
    empty, zero or holds a null or non-finite number links with nothing, nor do
    vectors of different lengths link. Equal vectors are compared once for all their
    rows. ``vec_id`` must be unique. One vector of each component is kept. A row
    without ``vec_id`` links only with equal vectors, and is kept if there are none.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    sound_rows = rows.filter(F.coalesce(sound, F.lit(False)))
    distinct = staged(
        sound_rows.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors"
    )
    sizes = distinct.groupBy("label", F.size("vector").alias("width")).agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    dealt = (
        distinct.filter("first_id is not null")
        .withColumn("width", F.size("vector"))
        .join(sizes, ["label", "width"])
        .withColumn("tile", F.pmod(F.xxhash64("first_id"), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "label", "width", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), "tile",
            "first_id", "copies", "vector",
        )
    )

    def compare(table: pa.Table) -> pa.Table:
        tile, ids, copies = (table.column(c).to_numpy() for c in ("tile", "first_id", "copies"))
        own, other = table.column("a")[0].as_py(), table.column("b")[0].as_py()
        data = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.argsort(ids)
        ids, copies, data, tile = ids[order], copies[order], data[order], tile[order]
        left = np.flatnonzero(tile == own)
        right = left if own == other else np.flatnonzero(tile == other)
        i, j = close_pairs(data[left], data[right], threshold) if len(left) and len(right) else (left[:0], left[:0])
        i, j = left[i], right[j]
        i, j = i[i != j], j[i != j]
        links = np.bincount(i, weights=copies[j], minlength=len(ids))
        if own != other:
            links += np.bincount(j, weights=copies[i], minlength=len(ids))
        linked = np.flatnonzero(links)
        root = local_roots(len(ids), i, j)
        return pa.table({"first_id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[root[linked]]})

    met = staged(
        dealt.groupBy("label", "width", "a", "b").applyInArrow(compare, "first_id long, links long, root long"), "vector-links"
    )
    components = connected_components(met.select("first_id", "root")).withColumnsRenamed({"node": "first_id"})
    counted = met.groupBy("first_id").agg(F.sum("links").alias("links"))
    found = (
        distinct.join(counted, "first_id", "left")
        .join(components, "first_id", "left")
        .select(
            "label", "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
        .filter("n_links > 0")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per vector of the table: its links, its component and whether it is the one kept."""
    return link_vectors(read_table(spark, root, "embeddings"))
