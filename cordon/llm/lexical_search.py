"""The best documents for each of many queries, by the weight of the words they share.

A document's score for a query is a sum over the query's terms, so terms that several queries have
in common add up to the same partial sum in each. Such sets of terms are looked for once: with
every query's terms listed commonest first, neighbours that stand together in more than one query
become a node of their own, and so on until no two neighbours are shared. A document then gets one
partial sum a node, and a query adds up its few nodes.

Documents are scored where they are read. Only counts of the queries' terms, and the best documents
of each task, are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cordon.llm.batches import SLICE_ROWS, map_slices

TERMS_AT_ONCE = 20_000  # terms of the queries that are answered in one pass over the documents
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which comes last among equal scores


def terms(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and anything beyond ASCII; A to Z in lower case."""
    return (text or b"").translate(_LETTERS).split()


class QueryGraph:
    """Queries as sums over shared nodes. Nodes below ``len(vocabulary)`` are terms."""

    def __init__(self, queries: list[list[bytes]]):
        holders = Counter(t for q in queries for t in set(q))
        order = sorted(holders, key=lambda t: (-holders[t], t))
        self.vocabulary = {t: i for i, t in enumerate(order)}
        self.queries = [sorted(self.vocabulary[t] for t in q) for q in queries]
        self.size = len(order)
        self.steps: list[tuple[int, np.ndarray]] = []  # first new node, and the two nodes that each one adds
        while self._share():
            pass

    def _share(self) -> bool:
        """Replace neighbours that occur more than once by new nodes; False if there are none."""
        together = Counter(pair for q in self.queries for pair in pairwise(q))
        made: dict[tuple[int, int], int] = {}
        for i, query in enumerate(self.queries):
            left, at = [], 0
            while at < len(query):
                pair, next_ = tuple(query[at:at + 2]), tuple(query[at + 1:at + 3])
                if together[pair] > 1 and together[pair] >= together[next_]:
                    left.append(made.setdefault(pair, self.size + len(made)))
                    at += 2
                else:
                    left.append(query[at])
                    at += 1
            self.queries[i] = left
        if made:
            self.steps.append((self.size, np.array(list(made)).T))
            self.size += len(made)
        return bool(made)

    def scores(self, term_sums: np.ndarray) -> np.ndarray:
        """A row for each query, from a row for each term; columns are documents."""
        sums = np.zeros((self.size, term_sums.shape[1]), np.int64)
        sums[:len(term_sums)] = term_sums
        for first, (a, b) in self.steps:
            sums[first:first + len(a)] = sums[a] + sums[b]
        starts = np.cumsum([0] + [len(q) for q in self.queries[:-1]])
        return np.add.reduceat(sums[np.concatenate(self.queries)], starts, axis=0)


def _occurrences(texts: list[bytes | None], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Terms in each text; then (text, term, times) for each term of ``vocabulary`` in a text."""
    found = [terms(t) for t in texts]
    ids = np.concatenate([np.fromiter(map(vocabulary.get, f, repeat(-1)), np.int64, len(f)) for f in found])
    length = np.array([len(f) for f in found])
    known = ids >= 0
    pairs, times = np.unique((np.repeat(np.arange(len(texts)), length) * len(vocabulary) + ids)[known], return_counts=True)
    return length, pairs // len(vocabulary), pairs % len(vocabulary), times


def _statistics(texts: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each term of ``vocabulary``."""
    size = len(vocabulary)

    def work(rows: pa.RecordBatch) -> dict:
        length, _, term, _ = _occurrences(rows["text"].to_pylist(), vocabulary)
        held = np.concatenate([np.bincount(term, minlength=size), [np.count_nonzero(length), length.sum()]])
        return {"what": np.flatnonzero(held), "n": held[held > 0]}

    counted = map_slices(texts.select("text"), "what long, n long", work).groupBy("what").agg(F.sum("n").alias("n"))
    held = np.zeros(size + 2, np.int64)
    for row in counted.collect():  # a row for each term of the queries at most
        held[row.what] = row.n
    return int(held[size]), int(held[size + 1]), held[:size]


def _best(query: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` highest scores of each query, equal ones by the smaller doc."""
    order = np.lexsort((doc, -score, query))
    query, score, doc = query[order], score[order], doc[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < top
    return query[keep], score[keep], doc[keep]


def _search(texts: DataFrame, queries: list[list[bytes]], top: int) -> DataFrame:
    """(query, score, doc): the best documents of each task for each of ``queries``, by number."""
    graph = QueryGraph(queries)
    filled, total, held = _statistics(texts, graph.vocabulary)
    weight = np.array([int(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    shared = texts.sparkSession.sparkContext.broadcast((graph, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, weight = shared.value
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        floor = np.ones(len(queries), np.int64)  # what a document must score to be among the best
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                length, doc, term, times = _occurrences(rows["text"].to_pylist(), graph.vocabulary)
                damping = np.array([25 + 75 * n * filled // max(total, 1) for n in length.tolist()], np.int64)
                sums = np.zeros((len(graph.vocabulary), len(length)), np.int64)
                sums[term, doc] = weight[term] * (10**9 * times // (1000 * times + 8 * damping[doc]))
                scores = graph.scores(sums)
                query, at = np.nonzero(scores >= floor[:, None])
                ids = rows["doc_id"].fill_null(_NO_ID).to_numpy()
                found = query, scores[query, at], ids[at]
                best = _best(*(np.concatenate(both) for both in zip(best, found, strict=True)), top)
                number, n = np.unique(best[0], return_counts=True)
                floor[number[n == top]] = best[1][np.cumsum(n)[n == top] - 1]
        yield pa.RecordBatch.from_arrays([pa.array(b) for b in best], ["query", "score", "doc"])

    return texts.mapInArrow(run, "query long, score long, doc long")


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    A term weighs more the fewer documents hold it; its further occurrences in a document, and those
    in longer documents, add less. Every repeat of a term in a query counts. Scores are whole numbers
    above 0, equal ones rank by doc_id, a null doc_id last. A query without terms, or whose terms no
    document holds, gives no row, as does an empty table. Each row of either table counts, repeated
    ones too; other columns are ignored.

    Queries are answered in blocks of ``TERMS_AT_ONCE`` terms, each of which reads the documents twice.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    blocks: list[DataFrame] = []
    names, wanted = [], []

    def answer() -> None:
        if wanted:
            items = spark.createDataFrame(list(enumerate(names)), f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
            order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
            ranked = _search(texts, list(wanted), top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            blocks.append(ranked.join(F.broadcast(items), "query").select(
                "item_id", "rank", F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), "score"))
            names.clear()
            wanted.clear()

    for row in queries.select("item_id", F.col("text").cast("binary").alias("text")).toLocalIterator():
        if found := terms(row.text):
            if sum(map(len, wanted)) + len(found) > TERMS_AT_ONCE:
                answer()
            names.append(row.item_id)
            wanted.append(found)
    answer()
    kind = queries.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in blocks:
        result = result.unionByName(block)
    return result
