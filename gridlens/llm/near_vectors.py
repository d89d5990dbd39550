"""Find near-duplicate embeddings exactly, by a range join in metric space.

On unit vectors a cosine bound is a distance bound r. Pivots split the vectors of a large label
into cells by the nearest pivot. A vector has a link into a neighbouring cell only if that cell
begins within r of it. By the triangle inequality it is then at most 2r farther from that cell's
pivot than from its own; its distance from the plane halfway between the two pivots says the same
more sharply. It is replicated there and nowhere else. Every cell joins its own vectors with each
other and with the replicas, in parts that are joined independently. Equal vectors are one member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import components, staged

PART = 2048


def _units(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells(pivots: dict[int, np.ndarray], radius: float):
    """Rows for the cell of the nearest pivot and for earlier cells within reach.

    ``pivots`` has those of each label that is divided; the others are one cell.
    """
    gaps = {space: np.sqrt(np.maximum(0, 2 - 2 * p @ p.T)) for space, p in pivots.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = batch.column("space").to_numpy()
            divided = np.isin(spaces, list(pivots))
            rows, cell, own = [np.flatnonzero(~divided)], [np.zeros((~divided).sum(), int)], [np.ones((~divided).sum(), bool)]
            for space in np.unique(spaces[divided]).tolist():
                at = np.flatnonzero(spaces == space)
                near = _units(batch.column("vector").take(pa.array(at))) @ pivots[space].T
                home = near.argmax(axis=1)
                reach = near.max(axis=1)[:, None] - near <= radius * gaps[space][home] + 1e-7
                row, to = np.nonzero(reach & (np.arange(near.shape[1]) <= home[:, None]))
                rows.append(at[row]), cell.append(to), own.append(home[row] == to)
            row = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays([batch.column("space").take(row), batch.column("key").take(row),
                                              pa.array(np.concatenate(cell), pa.int32()), pa.array(np.concatenate(own))],
                                             names=["space", "key", "cell", "own"])
    return run


def joined(cosine: float):
    """Join the vectors of each block; per vector its links and one vector it is linked with.

    A block holds one part, joined with itself (side 2), or two parts, joined with each other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
                block = held.column("block").to_numpy()
                whole = int(np.searchsorted(block, block[-1]))
                if whole:
                    yield from _blocks(held.slice(0, whole), cosine)
                    held = held.slice(whole)
        if held is not None:
            yield from _blocks(held, cosine)
    return run


def _blocks(table: pa.Table, cosine: float) -> Iterator[pa.RecordBatch]:
    block = table.column("block").to_numpy()
    edges = np.append(np.flatnonzero(np.diff(block, prepend=~block[:1])), len(block)).tolist()
    for low, high in zip(edges, edges[1:]):
        part = table.slice(low, high - low)
        unit, side = _units(part.column("vector")), part.column("side").to_numpy()
        copies, keys = part.column("copies").to_numpy(), part.column("key").to_numpy()
        alone = side[0] == 2
        left, right = (np.arange(len(side)),) * 2 if alone else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
        link = unit[left] @ unit[right].T >= cosine
        if alone:
            np.fill_diagonal(link, False)
        if not link.any():
            continue
        links, label, none = np.zeros(len(side), np.int64), np.arange(len(side), dtype=np.int32), np.int32(len(side))
        links[left] = link @ copies[right]
        if not alone:
            links[right] = copies[left] @ link
        before = None
        while before is None or (before != label).any():
            before = label.copy()
            label[left] = np.minimum(label[left], np.where(link, label[right], none).min(axis=1))
            label[right] = np.minimum(label[right], np.where(link, label[left][:, None], none).min(axis=0))
        hit = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(keys[hit]), pa.array(links[hit]), pa.array(keys[label[hit]])], names=["key", "links", "other"])


def _pivots(members: DataFrame, most: int) -> dict[int, np.ndarray]:
    """Pivots of the labels with room for two or more: one for every ``PART`` vectors, and no more than
    the label's share of ``most``. They are picked by hash, so no label is ordered in one place."""
    total = max(members.count(), 1)
    n = F.count("*")
    large = members.groupBy("space").agg(n.alias("n"), F.floor(F.least(n / PART, n * most / total)).alias("k")).filter("k >= 2")
    picked = (members.join(F.broadcast(large), "space").filter(F.pmod(F.xxhash64("key"), F.floor(F.col("n") / F.col("k"))) == 0)
              .select("space", "vector").toArrow())
    spaces = picked.column("space").to_numpy()
    return {space: _units(picked.column("vector").take(pa.array(np.flatnonzero(spaces == space)))) for space in np.unique(spaces).tolist()}


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    cosine: float = 0.98, pivots: int = 2048) -> DataFrame:
    """Links among vectors of equal label with at least this cosine, in double precision.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest id reachable
    by links) and kept (vec_id = component_id), one row per input row. Vectors that are null,
    zero or hold a null or non-finite component, and rows without a label, link with nothing;
    vectors of different lengths do not link. Repeated rows count as separate vectors. An empty
    table gives an empty result; other columns are not read. ``pivots`` is about how many pivots all
    labels have together; it bounds what is sent to tasks.
    """
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    value = F.col(vector_col).cast("array<float>" if single else "array<double>")
    usable = (F.col(label_col).isNotNull() & value.isNotNull() & F.exists(value, lambda x: x != 0)
              & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.coalesce(usable, F.lit(False)).alias("usable"), value.alias("vector"),
                          F.xxhash64(label_col, F.size(value)).alias("space")).withColumn("key", F.xxhash64("space", "vector"))
    members = staged(rows.filter("usable").groupBy("key", "space", "vector")
                     .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    placed = staged(members.select("space", "key", "vector").mapInArrow(
        cells(_pivots(members, pivots), np.sqrt(2 - 2 * cosine)), "space long, key long, cell int, own boolean"), "cells")
    parts = lambda own: F.ceil(F.count_if(own) / PART).cast("int")
    sizes = placed.groupBy("space", "cell").agg(parts(F.col("own")).alias("inner"), parts(~F.col("own")).alias("outer"))

    def with_each(count: str, first, second, side, kind: str):
        """Blocks of a vector's part with each of ``count`` parts."""
        others = F.filter(F.sequence(F.lit(0), count), lambda other: other < F.col(count))
        return F.transform(others, lambda other: F.struct(
            F.xxhash64("space", "cell", first(other), second(other), F.lit(kind)).alias("block"), side(other).alias("side")))

    part = F.col("part")
    inside = with_each("inner", lambda o: F.least(part, o), lambda o: F.greatest(part, o),
                       lambda o: F.when(part == o, 2).otherwise((part > o).cast("int")), "inner")
    to_outer = with_each("outer", lambda o: part, lambda o: o, lambda o: F.lit(0), "outer")
    to_inner = with_each("inner", lambda o: o, lambda o: part, lambda o: F.lit(1), "outer")
    blocks = (placed.join(sizes, ["space", "cell"]).withColumn("part", F.pmod("key", F.when(F.col("own"), F.col("inner")).otherwise(F.col("outer"))).cast("int"))
              .select("key", F.explode(F.when(F.col("own"), F.concat(inside, to_outer)).otherwise(to_inner)).alias("b")).select("key", "b.*"))
    found = staged(blocks.join(members.select("key", "vector", "copies"), "key").repartition("block").sortWithinPartitions("block")
                   .mapInArrow(joined(cosine), "key long, links long, other long"), "links")
    names = members.select("key", "first")
    edges = (found.select("key", "other").distinct().join(names.toDF("key", "a"), "key").join(names.toDF("other", "b"), "other").select("a", "b"))
    groups = components(edges)
    of_key = (members.join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
              .join(groups, members["first"] == groups["id"], "left")
              .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "first").alias("group")))
    key = F.when(F.col("usable"), F.col("key"))
    out = rows.select("vec_id", key.alias("key")).join(of_key, "key", "left")
    component = F.coalesce("group", "vec_id")
    return out.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
