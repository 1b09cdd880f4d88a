"""Near-copy detection on word shingles: MinHash signatures joined by Hamming distance.

A document's signature holds ``chunks * width`` small MinHash values. Two signatures that differ
in at most ``2 * chunks - 1`` values must, by the pigeonhole principle, have a chunk with at most
one differing value. Each chunk is therefore indexed once per value left out, and documents that
share any such key are candidates. Every pair under that distance is found, and most pairs a
little beyond it. Candidates are then confirmed on their full shingle sets.

No group of copies is expanded into pairs. Documents with equal sets are represented by one of
them. A key links its documents to the smallest only, which gives clusters that hold every
candidate pair; clusters are compared in tiles of bounded size, each of which returns a spanning
forest of its confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordon.llm.batches import map_rows, stored
from cordon.llm.graph import connected_components, forest

TILE_DOCS = 400  # documents of one side of a tile
TILE_SHINGLES = 400_000  # and their shingles
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words; a shorter text is one run."""
    found = (text or b"").lower().split()  # of bytes: A-Z and ASCII white space only
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if not len(h):
        return h
    size = min(words, len(h))
    run = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        run = (run ^ h[i:len(h) - size + 1 + i]) * _MIX
        run ^= run >> np.uint64(29)
    run.sort()
    return run[np.concatenate(([True], run[1:] != run[:-1]))]


def _signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[i:i + 2048, None] * factors).min(axis=0), out=least)
    return (least ^ (least >> np.uint64(31))) & np.uint64(0xFFFF)


def _keys(signatures: np.ndarray, chunks: int, width: int, salt: np.ndarray) -> np.ndarray:
    """One key for each chunk and each of its values left out."""
    part = (signatures * salt).reshape(-1, chunks, width)
    rest = (part.sum(axis=2, dtype=np.uint64)[:, :, None] - part).reshape(len(signatures), -1) + salt
    rest = (rest ^ (rest >> np.uint64(32))) * _MIX
    return (rest ^ (rest >> np.uint64(29))).view(np.int64)


def signatures(docs: DataFrame, words: int, chunks: int, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_hash, keys) per row of ``docs``; no keys where there is no word."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**63, chunks * width, np.uint64) * np.uint64(2) + np.uint64(1)
    salt = rng.integers(0, 2**63, chunks * width, np.uint64) * np.uint64(2) + np.uint64(1)

    def work(rows: dict[str, list]) -> dict:
        sets = [shingle_set(t, words) for t in rows["text"]]
        values = np.array([_signature(s, factors) for s in sets], np.uint64).reshape(len(sets), -1)
        keys = _keys(values, chunks, width, salt)
        return {
            "doc_id": rows["doc_id"],
            "n_shingles": [len(s) for s in sets],
            "set_hash": [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 for s in sets],
            "keys": [k if len(s) else None for k, s in zip(keys, sets, strict=True)],
        }

    return map_rows(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")),
        "doc_id long, n_shingles long, set_hash long, keys array<long>", work,
    )


def candidate_clusters(reps: DataFrame) -> DataFrame:
    """(node, component) of documents (``rep``, ``keys``) joined by shared keys."""
    keyed = reps.select(F.col("rep").alias("a"), F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b != last")
    return connected_components(keyed.join(hubs.drop("last"), "key"))


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, over the shingles that at least two sets share."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n > 1
    column = np.cumsum(shared) - 1
    keep = shared[code]
    owner, code = owner[keep], column[code[keep]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    total = np.zeros((len(sets), len(sets)), np.float32)  # exact below 2**24 shingles
    step = 8192
    for low in range(0, int(shared.sum()), step):
        i, j = np.searchsorted(code, [low, low + step])
        has = np.zeros((len(sets), step), np.float32)
        has[owner[i:j], code[i:j] - low] = 1
        total += has @ has.T
    return total.astype(np.int64)


def _confirm(ids: np.ndarray, texts: list[bytes], words: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    sets = [shingle_set(t, words) for t in texts]
    size = np.array([len(s) for s in sets])
    both = _intersections(sets)
    a, b = np.nonzero(np.triu(100 * both >= percent * (size[:, None] + size[None, :] - both), 1))
    root = forest(len(sets), a, b)
    moved = np.nonzero(root != np.arange(len(sets)))[0]
    return ids[moved], ids[root[moved]]


def confirmed_links(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): a forest of the links with ``100 * intersection >= percent * union`` in each cluster.

    ``members`` has ``rep``, ``n_shingles`` and ``cluster``. A cluster too large for one task is
    dealt into blocks, and every two of its blocks meet in a task of their own.
    """
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / TILE_DOCS, F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("blocks"))
    placed = members.join(sizes, "cluster").select(
        F.col("rep").alias("doc_id"), "cluster", "blocks",
        F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int").alias("own"))
    tiles = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(placed, "doc_id")
        .select("doc_id", "text", "cluster", "own", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
        .select("doc_id", "text", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    keys = ["cluster", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, texts = None, [], []

        def links() -> pa.RecordBatch:
            a, b = _confirm(np.array(ids, np.int64), texts, words, percent) if len(ids) > 1 else ([], [])
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            for doc, text, *tile in zip(*(batch.column(c) for c in ["doc_id", "text", *keys]), strict=True):
                if (tile := [x.as_py() for x in tile]) != at:
                    yield links()
                    at, ids, texts = tile, [], []
                ids.append(doc.as_py())
                texts.append(text.as_py())
        yield links()

    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, chunks: int = 10, width: int = 7) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents whose sets of ``words``-word shingles overlap by ``percent`` of their union are
    linked; a component is all documents reachable by links, named by its smallest doc_id, which
    is the one kept. Documents without a word, with a null text or with a null doc_id link with
    nothing (a null doc_id keeps a null component and is kept). Rows that repeat a doc_id count
    as one document. An empty table gives an empty result; other columns are ignored.
    """
    found = stored(signatures(docs, words, chunks, width))
    worded = found.where("n_shingles > 0 and doc_id is not null")
    least = stored(worded.groupBy("set_hash").agg(F.min("doc_id").alias("rep")))
    reps = worded.join(least, ["set_hash"]).where("doc_id = rep").dropDuplicates(["set_hash"])
    clusters = candidate_clusters(reps.select("rep", "keys"))
    members = reps.select("rep", "n_shingles").join(
        clusters.select(F.col("node").alias("rep"), F.col("component").alias("cluster")), "rep")
    joined = connected_components(confirmed_links(docs, members, words, percent))
    named = least.join(joined.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_hash", F.coalesce("component", "rep").alias("shared"))
    component = F.when(F.col("n_shingles") > 0, F.col("shared"))
    return found.join(named, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce(F.when(F.col("doc_id").isNotNull(), component), "doc_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
