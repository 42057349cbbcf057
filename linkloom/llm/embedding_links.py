"""Near-duplicate embeddings: every pair of vectors at or above a cosine, by int8 tile products."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.common import components, stored

# Candidate pairs recomputed in double precision at once.
PAIRS_AT_ONCE = 1 << 16


def quantise(unit: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors and the length of what each vector loses by them."""
    codes = np.rint(unit / scale).clip(-127, 127).astype(np.int8)
    return codes, np.linalg.norm(unit - codes * scale, axis=1)


def tile_pairs(x: np.ndarray, y: np.ndarray, min_cosine: float, same: bool):
    """Yield index arrays ``(i, j)`` of all pairs of rows with cosine >= ``min_cosine``; ``i < j`` if ``same``.

    With x = s*p + r and y = t*q + u, where p and q are the codes, the cosine
    differs from s*t*(p.q) by at most |r| + |u| + |r||u|.  Only pairs that can
    still reach the threshold under this bound are computed in double
    precision.  The products of codes are whole numbers that the chosen float
    type holds exactly.
    """
    x_norm, y_norm = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    x_unit, y_unit = x / x_norm[:, None], y / y_norm[:, None]
    s, t = np.abs(x_unit).max() / 127, np.abs(y_unit).max() / 127
    (p, x_lost), (q, y_lost) = quantise(x_unit, s), quantise(y_unit, t)
    exact = np.float32 if x.shape[1] * 127**2 < 2**24 else np.float64
    codes = np.ascontiguousarray(q.astype(exact).T)
    worst = x_lost.max() + y_lost.max() + x_lost.max() * y_lost.max() + 1e-9
    for start in range(0, len(x), 256):
        dots = p[start : start + 256].astype(exact) @ codes
        i, j = np.divmod(np.flatnonzero(dots.ravel() >= (min_cosine - worst) / (s * t)), len(y))
        bound = dots[i, j] * (s * t) + x_lost[i + start] + y_lost[j] + x_lost[i + start] * y_lost[j] + 1e-9
        i += start
        possible = (bound >= min_cosine) & ((i < j) if same else True)
        i, j = i[possible], j[possible]
        for k in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[k : k + PAIRS_AT_ONCE], j[k : k + PAIRS_AT_ONCE]
            linked = np.einsum("ij,ij->i", x[a], y[b]) / (x_norm[a] * y_norm[b]) >= min_cosine
            yield a[linked], b[linked]


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a`` and ``b`` in ``root``, which names a smaller or equal row for each row."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root[:] = root[root]


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = 0.95,
    tile_rows: int = 8192,
) -> DataFrame:
    """Link all vectors whose cosine is at least ``min_cosine``.

    Returns ``(id, n_links, component_id, kept)`` for every input row:
    vectors linked directly, the smallest id reachable by links, and whether
    that is the row itself.

    Equal vectors are folded into one first and counted back in, so a vector
    that a third of all rows share costs one row.  The others are dealt into
    tiles of about ``tile_rows``; a task compares two tiles and returns at most
    one row per vector (its count of links and its group in these tiles), never
    the pairs.  Work grows with the square of the distinct vectors, as a
    comparison of all of them must.

    Null vectors, zero vectors and vectors with null or non-finite components
    link with nothing, and neither do rows without an id.  Vectors of different
    lengths do not link.  Rows that repeat an id share the results of that id.
    Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = F.coalesce(
        F.col("id").isNotNull()
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0),
        F.lit(False),
    )
    good = rows.where(usable)
    distinct = stored(good.groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")))
    tiles = max(1, math.ceil(distinct.count() / tile_rows))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in cell.groupby(cell["vector"].map(len)):
            part = part.sort_values("first_id", kind="stable", ignore_index=True)
            data = np.stack(part["vector"].to_numpy()).astype(np.float64)
            side, copies = part["tile"].to_numpy(), part["copies"].to_numpy()
            rows_a = np.flatnonzero(side == side.min())
            rows_b = rows_a if part["same"].iat[0] else np.flatnonzero(side != side.min())
            if not len(rows_b):
                continue
            links, root = np.zeros(len(part), np.int64), np.arange(len(part))
            for i, j in tile_pairs(data[rows_a], data[rows_b], min_cosine, rows_a is rows_b):
                a, b = rows_a[i], rows_b[j]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                join_roots(root, a, b)
            ids, hit = part["first_id"].to_numpy(), links > 0
            found.append(pd.DataFrame({"first_id": ids[hit], "links": links[hit], "group_id": ids[root[hit]]}))
        return pd.concat(found) if found else pd.DataFrame({"first_id": [], "links": [], "group_id": []})

    id_type = distinct.schema["first_id"].dataType.simpleString()
    dealt = distinct.withColumn("tile", F.pmod(F.xxhash64("vector"), F.lit(tiles))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    )
    partial = stored(
        dealt.withColumn("same", F.col("tile") == F.col("other"))
        .groupBy(F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"))
        .applyInPandas(compare, f"first_id {id_type}, links long, group_id {id_type}")
    )
    links = partial.groupBy("first_id").agg(F.sum("links").alias("links"))
    groups = components(partial.select(F.col("first_id").alias("a"), F.col("group_id").alias("b")))
    classes = (
        distinct.join(links, "first_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "vector",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    linked = good.join(classes, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(
        F.col("id").alias(id_col),
        "n_links",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
