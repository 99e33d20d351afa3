"""Embeddings that are near copies of each other, by cosine.

Equal vectors become one class first. The classes are scaled to length one, turned onto their principal axes and cut
into tiles in the order of the first axis. Two tiles are compared unless their ranges on that axis already lie too far
apart. A comparison multiplies the leading axes first: what the remaining axes can still add is bounded by the
product of the two vectors' remaining lengths, so most pairs stop there. Pairs that reach the end are checked with
the vectors as given, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.graph import Forest, name_groups
from changeflow.operators.sizing import global_row_number
from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read

TILE_ROWS = 4096
STEP_ROWS = 512
SLACK = 1e-9


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros, which changes no cosine."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = np.zeros((len(column), width))
    size = np.diff(column.offsets.to_numpy())
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def usable(column: str) -> F.Column:
    """True for vectors that have a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes as columns, the one with most spread first. Tasks send sums of products, not vectors."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch.column("vector"), width)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    total = np.zeros(width * width)
    for cell, value in cells.collect():  # width squared numbers, however many vectors there are
        total[cell] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1].copy()


def close_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs with a cosine of at least ``least``, a block of rows at a time."""
    size_x, size_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    u, v = (x / size_x[:, None]) @ axes, (y / size_y[:, None]) @ axes
    width = u.shape[1]
    steps = sorted({min(width, k) for k in (max(8, width // 4), max(16, width // 2), width)})
    rest = lambda m: {k: np.sqrt(np.maximum(0, (m[:, k:] ** 2).sum(1))) for k in steps}
    rest_u, rest_v = rest(u), rest(v)
    for top in range(0, len(u), STEP_ROWS):
        part, k = slice(top, top + STEP_ROWS), steps[0]
        sums = u[part, :k] @ v[:, :k].T
        i, j = np.nonzero(sums + rest_u[k][part, None] * rest_v[k] >= least - SLACK)
        sums, i = sums[i, j], i + top
        for a, k in zip(steps, steps[1:]):
            sums = sums + np.einsum("nd,nd->n", u[i, a:k], v[j, a:k])
            on = sums + rest_u[k][i] * rest_v[k][j] >= least - SLACK
            sums, i, j = sums[on], i[on], j[on]
        on = np.einsum("nd,nd->n", x[i], y[j]) / (size_x[i] * size_y[j]) >= least
        yield i[on], j[on]


def near_duplicates(spark: SparkSession, rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    least: float = 0.9) -> DataFrame:
    """One row per row of ``rows``: id, ``n_links`` (other rows with a cosine of at least ``least``),
    ``component_id`` (smallest id reachable by links) and ``kept`` (true for one row of each component).

    Vectors that are null, empty, zero, or hold null or non-finite components link with nothing. Vectors of several
    lengths count as filled with zeros. Rows without an id link with nothing, have a null component and are kept.
    Other columns aren't read.
    """
    folder = run_folder(spark, "near-embeddings")
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    good = F.col("id").isNotNull() & usable("vector")
    classes = write_and_read(spark, rows.where(good).groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")),
                             f"{folder}/classes")
    width = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = principal_axes(classes, width)

    def first_axis(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = matrix(b.column("vector"), width)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(x @ axes[:, 0] / np.linalg.norm(x, axis=1))], [*b.schema.names, "first"])

    kind = classes.schema["vector"].dataType.simpleString()
    turned = classes.mapInArrow(first_axis, f"vector {kind}, rep long, copies long, first double")
    tiled = write_and_read(spark, global_row_number(spark, turned, ["first", "rep"], "place")
                           .withColumn("tile", F.floor((F.col("place") - 1) / TILE_ROWS)), f"{folder}/tiles")
    # One row for each few thousand vectors. Unit vectors this far apart on one axis can't reach the cosine.
    ranges = tiled.groupBy("tile").agg(F.min("first").alias("low"), F.max("first").alias("high")).orderBy("tile").toPandas()
    reach = np.searchsorted(ranges["low"], ranges["high"] + np.sqrt(max(0.0, 2 - 2 * least)) + SLACK, "right") - 1
    # Pairs of tiles can be very many, so tasks list them.
    partners = (spark.createDataFrame(list(enumerate(reach.tolist())), "i long, reach long")
                .select("i", F.explode(F.sequence("i", "reach")).alias("j"))
                .select(F.explode(F.array_distinct(F.array("i", "j"))).alias("tile"), "i", "j"))

    def compare(table: pa.Table) -> pa.Table:
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        x, place, copies = (matrix(table.column("vector"), width), *(table.column(c).to_numpy() for c in ("place", "copies")))
        tile = table.column("tile").to_numpy()
        left, right = np.flatnonzero(tile == i), np.flatnonzero(tile == j)
        links, forest, a, b = np.zeros(len(place), np.int64), Forest(len(place)), [], []
        for p, q in close_pairs(x[left], x[right], axes, least):
            p, q = left[p], right[q]
            if i == j:
                p, q = p[p < q], q[p < q]
            np.add.at(links, p, copies[q])
            np.add.at(links, q, copies[p])
            for s, t in zip(p.tolist(), q.tolist()):
                if forest.join(s, t):
                    a.append(s), b.append(t)
        own = np.flatnonzero(links)
        return pa.table({"a": np.concatenate([place[own], place[np.array(a, int)]]), "b": pa.concat_arrays(
            [pa.nulls(len(own), pa.int64()), pa.array(place[np.array(b, int)], pa.int64())]), "links": np.append(links[own], np.zeros(len(a), int))})

    found = write_and_read(spark, tiled.join(partners, "tile").groupBy("i", "j").applyInArrow(compare, "a long, b long, links long"),
                           f"{folder}/links")
    counts = found.groupBy(F.col("a").alias("place")).agg(F.sum("links").alias("links"))
    named = name_groups(spark, tiled.join(counts, "place", "left"), found.where("b is not null").select("a", "b"), "place", "rep", folder)
    groups = write_and_read(spark, named.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"),
                            f"{folder}/groups")
    alone = rows.where(~good).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    out = rows.where(good).join(groups, "vector").select("id", "n_links", "component_id").unionByName(alone)
    return out.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))).withColumnRenamed("id", id_col)
