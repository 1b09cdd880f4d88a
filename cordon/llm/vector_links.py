"""Near-duplicate vectors by exact cosine, in tiles over principal components.

Vectors are turned to unit length and expressed in principal components, leading ones first. By
the Cauchy-Schwarz inequality the dot product over the components not yet read is at most the
product of the two remaining lengths, so a pair is dropped as soon as its partial sum plus that
bound stays below the threshold. One matrix product per tile reads the leading components and
adds the bound; the few surviving pairs go on in steps, and a pair that stays to the end is
decided on the original components in double precision. No pair at the threshold is lost.

Vectors are stored once, in blocks of bounded size. Tasks read the two blocks that they compare from
there, so the disk used grows with the vectors, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordon.llm.batches import map_rows, stored
from cordon.llm.graph import connected_components, forest

BLOCK_BYTES = 16 << 20  # of vectors, at most or so; a task holds two blocks
LEAST_ROWS, FEW_BLOCKS = 1024, 12  # a small table makes up to so many blocks, of so many vectors at least
BASIS_ROWS = 10_000  # vectors that the component order is fitted on; it changes speed, never results
_SLACK = 1e-4  # above the rounding error of the single-precision steps
_STRIP = 1024


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, dims, unit): unit vectors as doubles; none for null, zero, partly null or non-finite ones."""

    def work(rows: dict[str, list]) -> dict:
        out: dict[str, list] = {"vec_id": [], "dims": [], "unit": []}
        for vec_id, values in zip(rows["vec_id"], rows["embedding"], strict=True):
            if vec_id is None or not values or None in values:
                continue
            v = np.array(values, np.float64)
            largest = np.abs(v).max()
            if not np.isfinite(largest) or largest == 0:
                continue
            v /= largest  # so that squares neither overflow nor vanish
            for name, x in (("vec_id", vec_id), ("dims", len(v)), ("unit", (v / np.sqrt(v @ v)).tobytes())):
                out[name].append(x)
        return out

    return map_rows(vectors.select("vec_id", "embedding"), "vec_id long, dims int, unit binary", work)


def component_order(units: DataFrame, rows: int = BASIS_ROWS) -> dict[int, np.ndarray]:
    """Principal axes (columns, leading first) for each vector length in a bounded sample."""
    sample = units.orderBy(F.xxhash64("vec_id")).limit(rows).select("dims", "unit").toArrow()
    found = {}
    for dims in set(sample["dims"].to_pylist()):
        x = np.array([np.frombuffer(u, np.float64) for n, u in zip(*map(pa.ChunkedArray.to_pylist, sample.columns),
                                                                  strict=True) if n == dims])
        found[dims] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return found


def _bounded(x: np.ndarray, axes: np.ndarray, steps: list[int]) -> list[np.ndarray]:
    """For each step: the components read since the last one, and the length of what is left."""
    turned = x @ axes
    left = np.sqrt(np.cumsum(turned[:, ::-1] ** 2, axis=1)[:, ::-1])
    left = np.hstack([left, np.zeros((len(x), 1))])
    return [np.hstack([turned[:, i:j], left[:, j:j + 1]]).astype(np.float32)
            for i, j in zip([0, *steps], steps, strict=False)]


def pairs_at_least(x: np.ndarray, y: np.ndarray, axes: np.ndarray, least: float):
    """Yield index pairs (i, j) with ``x[i] @ y[j] >= least``, in strips of bounded size."""
    dims = x.shape[1]
    steps = sorted({min(s, dims) for s in (16, 32, dims)})
    a, b = _bounded(x, axes, steps), _bounded(y, axes, steps)
    for r in range(0, len(x), _STRIP):
        for c in range(0, len(y), _STRIP):
            bound = a[0][r:r + _STRIP] @ b[0][c:c + _STRIP].T
            i, j = np.nonzero(bound >= least - _SLACK)
            i, j = i + r, j + c
            so_far = np.einsum("ij,ij->i", a[0][i, :-1], b[0][j, :-1]) if len(steps) > 1 else None
            for p, q in zip(a[1:], b[1:], strict=True):
                so_far += np.einsum("ij,ij->i", p[i, :-1], q[j, :-1])
                on = so_far + p[i, -1] * q[j, -1] >= least - _SLACK
                i, j, so_far = i[on], j[on], so_far[on]
            exact = np.einsum("ij,ij->i", x[i], y[j]) >= least
            yield i[exact], j[exact]


def vector_blocks(vectors: DataFrame) -> DataFrame:
    """(dims, block, ids, units): the usable vectors, each once, in blocks that hold one length; a partition each."""
    lengths = vectors.groupBy(F.size("embedding").alias("dims")).agg(F.count("*").alias("n")).where("dims > 0").collect()
    sizes, first = [], 0
    for dims, n in lengths:
        blocks = max(-(-n * dims * 8 // BLOCK_BYTES), min(FEW_BLOCKS, -(-n // LEAST_ROWS)))
        sizes.append((dims, first, blocks))
        first += blocks
    known = vectors.sparkSession.createDataFrame(sizes, "dims int, first int, blocks int")
    dealt = usable_vectors(vectors).join(F.broadcast(known), "dims").select(
        "dims", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "blocks")).cast("int").alias("block"), "vec_id", "unit")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if rows is not None:
            once = sorted(set(zip(rows["vec_id"].to_pylist(), rows["unit"].to_pylist(), strict=True)))
            yield pa.RecordBatch.from_pydict({
                "dims": rows["dims"][:1].combine_chunks(), "block": rows["block"][:1].combine_chunks(),
                "ids": [np.array([i for i, _ in once], np.int64).tobytes()], "units": [b"".join(u for _, u in once)]})

    return dealt.repartitionById(max(1, first), "block").mapInArrow(pack, "dims int, block int, ids binary, units binary")


def tile_links(blocks: DataFrame, axes: dict[int, np.ndarray], least: float) -> DataFrame:
    """(vec_id, n, root): per pair of blocks, each linked vector's number of links and its smallest reachable vector."""

    def compare(dims: int, same: bool, ids: list[bytes], units: list[bytes]) -> tuple[np.ndarray, ...]:
        x, y = (np.frombuffer(u, np.float64).reshape(-1, dims) for u in units)
        ids = np.concatenate([np.frombuffer(i, np.int64) for i in (ids[:1] if same else ids)])
        count, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        order = np.argsort(ids, kind="stable")  # so that the smallest label is the smallest id
        place = np.argsort(order)
        for i, j in pairs_at_least(x, y, axes.get(dims, np.eye(dims)), least):
            j = j if same else j + len(x)
            other = ids[i] != ids[j]
            i, j = i[other], j[other]
            count += np.bincount(i, minlength=len(ids))
            if not same:
                count += np.bincount(j, minlength=len(ids))
            if len(i):
                label = forest(len(ids), np.concatenate([place[i], np.arange(len(ids))]), np.concatenate([place[j], label]))
        has = np.nonzero(count)[0]
        return ids[has], count[has], ids[order[label[place[has]]]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in batch.to_pylist():
                found = compare(t["dims"], t["block"] == t["other"], [t["ids"], t["ids2"]], [t["units"], t["units2"]])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["vec_id", "n", "root"])

    # Every pair of blocks once, half of them in either order, so that tasks are alike. This join
    # shuffles nothing: a task reads one partition of each side.
    others = blocks.select(F.col("dims").alias("dims2"), F.col("block").alias("other"), F.col("ids").alias("ids2"),
                           F.col("units").alias("units2"))
    in_turn = F.when((F.col("block") + F.col("other")) % 2 == 0, F.col("block") <= F.col("other")).otherwise(
        F.col("block") > F.col("other"))
    tiles = blocks.hint("shuffle_replicate_nl").join(others, in_turn & (F.col("dims") == F.col("dims2")))
    return tiles.drop("dims2").mapInArrow(run, "vec_id long, n long, root long")


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, embedding).

    Vectors link where their cosine is at least ``least``. ``n_links`` counts the vectors linked
    directly, ``component_id`` is the smallest vec_id reachable by links, and that one is kept.
    Vectors that are null, zero, of another length or hold null or non-finite values link with
    nothing. Rows that repeat a vec_id and vector count once, and each gets the same result. A
    null vec_id gives a null component and is kept. An empty table gives an empty result.
    """
    axes = component_order(usable_vectors(vectors))
    found = stored(tile_links(stored(vector_blocks(vectors)), axes, least))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    joined = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (
        vectors.select("vec_id").join(counts, "vec_id", "left")
        .join(joined.select(F.col("node").alias("vec_id"), "component"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
