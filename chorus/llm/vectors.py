"""Near-duplicate embeddings: cosine links within a label, by int8 tile products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.components import connected_components
from chorus.llm.scratch import python_workers, stored
from chorus.llm.tiles import block_pairs, stars

#: Vectors in one side of a tile.
TILE_VECTORS = 1500


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their scales, and the exact length of what rounding lost."""
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(units - codes * scale[:, None], axis=1)


def close_pairs(vectors: np.ndarray, threshold: float, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs a < b with ``wanted[a, b]`` and a cosine of at least ``threshold``.

    With u = u' + e and v = v' + f, where u' and v' are the quantised unit
    vectors, u.v differs from u'.v' by at most |e| + |f| + |e||f|. Pairs whose
    product falls short by more than that cannot reach the threshold; the others
    are computed again in double precision.
    """
    norms = np.linalg.norm(vectors, axis=1)
    codes, scale, lost = quantised(vectors / norms[:, None])
    # Sums of int8 products are whole numbers that these types hold exactly.
    exact = codes.astype(np.float32 if vectors.shape[1] <= 1024 else np.float64)
    product = (exact @ exact.T) * scale[:, None] * scale
    bound = lost[:, None] + lost + lost[:, None] * lost + 1e-6
    a, b = np.nonzero(np.triu((product + bound >= threshold) & wanted, 1))
    keep = []
    for some in np.array_split(np.arange(len(a)), len(a) // 100_000 + 1):
        cosine = np.einsum("ij,ij->i", vectors[a[some]], vectors[b[some]]) / (norms[a[some]] * norms[b[some]])
        keep.append(some[cosine >= threshold])
    keep = np.concatenate(keep)
    return a[keep], b[keep]


def near_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link the embeddings of equal label whose cosine is ``threshold`` or more.

    Reads vec_id, embedding and label. Returns one row per row: vec_id, n_links
    (others linked directly), component_id (smallest vec_id that links lead to,
    itself included) and kept (vec_id = component_id). Vectors that are null,
    empty or zero, or hold a null or a non-finite number, link with nothing;
    neither do those without a label or of different lengths. Rows that repeat
    a vec_id link like any others. Null vec_ids are never the smallest, and a
    component of null vec_ids alone has a null id.
    """
    python_workers(embeddings.sparkSession)
    rows = stored(embeddings.select("vec_id", "label", "embedding", F.monotonically_increasing_id().alias("row")), "vectors")
    value = F.col("embedding")
    usable = (F.col("label").isNotNull() & (F.size(value) > 0)
              & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(value, lambda x: x != 0))
    whole = rows.where(usable).withColumn("length", F.size("embedding"))
    blocks = whole.groupBy("label", "length").agg(F.ceil(F.count("*") / TILE_VECTORS).alias("blocks"))
    tiles = block_pairs(whole.join(blocks, ["label", "length"]), "row")

    def compared(table: pa.Table) -> pa.Table:
        values = table.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64)
        row, block = table.column("row").to_numpy(), table.column("block").to_numpy()
        wanted = np.ones((len(row), len(row)), bool)
        if table.column("low")[0] != table.column("high")[0]:
            wanted = block[:, None] != block
        a, b = close_pairs(values.reshape(len(row), -1), threshold, wanted)
        links = np.bincount(a, minlength=len(row)) + np.bincount(b, minlength=len(row))
        found = np.flatnonzero(links)
        return pa.table({"row": row[found], "links": links[found], "root": row[stars(len(row), a, b)[found]]})

    linked = stored(tiles.groupBy("label", "length", "low", "high").applyInArrow(compared, "row long, links long, root long"), "links")
    counts = linked.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = connected_components(linked.select(F.col("row").alias("a"), F.col("root").alias("b")))
    tied = groups.withColumnRenamed("node", "row").join(rows.select("row", "vec_id"), "row")
    least = tied.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = tied.join(least, "component").select("row", "component_id").join(counts, "row")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (rows.select("row", "vec_id").join(found, "row", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
