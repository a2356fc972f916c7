"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Vectors are compared within their cell, and with the part of another cell that
they could be linked to: two vectors of different cells lie on either side of the
plane between the cells' centres, so both lie within the linking angle of it.
Vectors further away skip the other cell, and no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import connected_components
from eddy.llm.tables import saved

BLOCK_ROWS = 1024  # vectors that one matrix product compares with as many others


def unit_vectors(column) -> tuple[np.ndarray, np.ndarray]:
    """(rows that hold a usable vector, these vectors at length 1 in double precision).

    Null and empty vectors, zeros and vectors with null or non-finite parts are not usable.
    All usable vectors must have one length.
    """
    rows, vectors = [], []
    for i, v in enumerate(column):
        if v.is_valid and len(v.values) and not v.values.null_count:
            values = v.values.to_numpy(zero_copy_only=False).astype(float)
            largest = np.abs(values).max()
            if np.isfinite(largest) and largest > 0:
                values = values / largest  # keeps squares of very large or small parts in range
                rows.append(i)
                vectors.append(values / np.sqrt(values @ values))
    return np.array(rows, np.int64), np.array(vectors)


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means: unit centres that maximise the cosine to their vectors."""
    chance = np.random.default_rng(7)
    centres = vectors[chance.permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        size = np.sqrt((sums ** 2).sum(1, keepdims=True))
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _assign(centres, cosine: float):
    reach = math.sqrt(1 - cosine * cosine) + 1e-9

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = centres.value
        apart = np.sqrt(np.maximum(2 - 2 * c @ c.T, 0)) if len(c) else np.zeros((0, 0))
        for batch in batches:
            rows, vectors = unit_vectors(batch.column("vector"))
            if not len(rows):
                continue
            near = vectors @ c.T
            home = near.argmax(1)
            within = near[np.arange(len(home)), home][:, None] - near <= reach * apart[home]
            taken = batch.take(pa.array(rows))
            yield pa.record_batch([
                taken.column("rep"), taken.column("label"), taken.column("copies"), pa.array(home, pa.int32()),
                pa.array([np.flatnonzero(w).astype(np.int32) for w in within], pa.list_(pa.int32())),
                taken.column("vector")],
                names=["rep", "label", "copies", "cell", "cells", "vector"])
    return assign


def join_classes(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the smallest index of every index's class) after joining the classes of ``a[i]`` and ``b[i]``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _compare(cosine: float):
    def compare(tile: pa.Table) -> pa.Table:
        own, first, last = (tile[c].to_numpy() for c in ("own", "first", "last"))
        copies, reps = tile["copies"].to_numpy(), tile["rep"].to_numpy()
        units = unit_vectors(tile["vector"].combine_chunks())[1]
        links, root = np.zeros(len(reps), np.int64), np.arange(len(reps))
        left, right = (np.split(at, range(BLOCK_ROWS, len(at), BLOCK_ROWS))
                       for at in (np.flatnonzero(own == first), np.flatnonzero(own == last)))
        alone = first[0] == last[0]
        for i, a in enumerate(left):
            for j, b in enumerate(right[i:] if alone else right):
                linked = units[a] @ units[b].T >= cosine
                same = alone and j == 0
                if same:
                    np.fill_diagonal(linked, False)
                if not linked.any():
                    continue
                links[a] += linked @ copies[b]
                if not same:
                    links[b] += copies[a] @ linked
                x, y = np.nonzero(linked & (root[a][:, None] != root[b]))
                root = join_classes(root, a[x], b[y])
        some = np.flatnonzero(links)
        return pa.table({"rep": reps[some], "links": links[some], "other": reps[root[some]]})
    return compare


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", cosine: float = 0.93, sample: int = 20_000,
                    cell_rows: int = 32_768, most_cells: int = 1024) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors of equal, non-null label are linked from a cosine of ``cosine`` on, in
    double precision.  ``n_links`` counts the vectors linked directly, ``component_id``
    is the smallest id reachable and ``kept`` marks the vector that bears it.  Centres are
    learned from at most about ``sample`` vectors; the links do not depend on them.
    A vector is sent once for every ``cell_rows`` vectors of its label that it could be linked to,
    so the largest label sets the number of cells.

    Null, empty and zero vectors, vectors with null or non-finite parts and rows without
    a label link with nothing.  Equal vectors are compared once for all.  Rows without an
    id have no component and are kept; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"),
                          F.col(label_column).alias("label"))
    usable = rows.where("vec_id is not null and vector is not null and label is not null")
    distinct = saved(usable.groupBy("label", "vector").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors")
    sizes = distinct.groupBy("label").agg(F.count("*").alias("rows")).agg(F.sum("rows"), F.max("rows")).first()
    total, largest = sizes[0] or 0, sizes[1] or 0
    picked = distinct.where(F.pmod(F.xxhash64("rep"), F.lit(1_000_000))
                            < int(1_000_000 * min(1.0, sample / max(1, total)))).select("vector")
    known = unit_vectors(picked.toArrow().column("vector").combine_chunks())[1]
    cells = min(most_cells, max(1, largest // cell_rows), max(1, len(known)))
    centres = spark.sparkContext.broadcast(
        fit_centres(known, cells) if len(known) else np.zeros((1, len((distinct.first() or {"vector": [0]})["vector"]))))

    label = distinct.schema["label"].dataType.simpleString()
    vector = distinct.schema["vector"].dataType.simpleString()
    placed = saved(distinct.mapInArrow(_assign(centres, cosine), f"rep long, label {label}, copies long, cell int, "
                                                                 f"cells array<int>, vector {vector}"), "cells")
    parts = placed.groupBy("label", "cell").agg(
        F.greatest(F.lit(1), F.round(F.count("*") / F.lit(cell_rows)).cast("int")).alias("parts"))
    # A tile pairs two parts; a vector goes to every tile of its own part and a part within reach.
    tiles = (placed.join(parts, ["label", "cell"])
             .withColumn("own", F.struct("cell", F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int").alias("part")))
             .drop("cell", "parts").withColumn("cell", F.explode("cells")).drop("cells")
             .join(parts, ["label", "cell"])
             .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
             .withColumn("other", F.struct("cell", "part")))

    def number(name: str):
        return F.col(f"{name}.cell").cast("long") * (1 << 31) + F.col(f"{name}.part")

    found = saved(tiles.select("label", "rep", "copies", "vector", number("own").alias("own"),
                               F.least(number("own"), number("other")).alias("first"),
                               F.greatest(number("own"), number("other")).alias("last"))
                  .groupBy("label", "first", "last").applyInArrow(
                      _compare(cosine), "rep long, links long, other long"), "vector-links")
    linked = connected_components(found.select(F.col("rep").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = (placed.select("rep", "copies").join(links, "rep", "left")
               .join(linked, F.col("rep") == F.col("node"), "left")
               .select("rep", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    named = distinct.join(classes, "rep").select("label", "vector", "n_links", "component_id")
    return (rows.join(named, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
