"""Importance resampling: draw texts so that the sample reads like a target set.

Two generative models over hashed words and word pairs are counted, one of the target texts and
one of all texts. A text's weight is the ratio of its probabilities under the two. Adding Gumbel
noise to the logarithm of the weights and keeping the largest sums draws without replacement
in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordon.llm.batches import SLICE_ROWS, map_rows, stored

BITS = 18  # of a hashed feature; the models have 2**BITS counts whatever the size of the corpus
PRIOR = 2**17  # features of all texts that the target model is smoothed with
NOMINAL = 60  # features that a text counts as, so that long texts get no extreme weights
_MIX = np.uint64(0x9E3779B97F4A7C15)


def features(text: bytes | None) -> np.ndarray:
    """Hashed words and pairs of neighbouring words of a text, in ``BITS`` bits."""
    words = (text or b"").lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = (h[:-1] * _MIX ^ h[1:]) * _MIX
    return (np.concatenate([h, pairs]) >> np.uint64(64 - BITS)).astype(np.int64)


def feature_counts(docs: DataFrame) -> np.ndarray:
    """How often each feature occurs in all of ``docs``; tasks add up their own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**BITS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                found = [features(t) for t in batch["text"].slice(start, SLICE_ROWS).to_pylist()]
                total += np.bincount(np.concatenate(found), minlength=2**BITS)
        has = np.nonzero(total)[0]
        yield pa.RecordBatch.from_pydict({"feature": has, "n": total[has]})

    parts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "feature long, n long")
    rows = parts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()  # at most 2**BITS
    total = np.zeros(2**BITS)
    total[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return total


def log_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, log_weight) per row: how much likelier a text is in ``target``; null without a word."""
    raw, wanted = feature_counts(docs), feature_counts(target)
    base = (raw + 1) / (raw.sum() + len(raw))
    ratio = np.log((wanted + PRIOR * base) / (wanted.sum() + PRIOR) / base).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def work(rows: dict[str, list]) -> dict:
        found = [features(t) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "log_weight": [float(shared.value[f].mean()) * NOMINAL if len(f) else None for f in found]}

    return map_rows(docs.select("doc_id", F.col("text").cast("binary").alias("text")), "doc_id long, log_weight double", work)


def _kth_largest(keys: DataFrame, k: int, few: int = 10_000) -> tuple[float, int]:
    """The ``k``-th row of (key, doc_id) by falling key, then rising doc_id, without a global sort.

    Counts per value range narrow the search until few rows are left in the range.
    """
    low, high, n = keys.agg(F.min("key"), F.max("key"), F.count("*")).first()
    while n > few and low < high:
        step = (high - low) / 1000
        place = F.least(F.floor((F.lit(high) - F.col("key")) / step), F.lit(999)).alias("place")
        ranges = keys.groupBy(place).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for r in sorted(ranges.collect()):
            if k <= r.n:
                break
            k -= r.n
        if (r.low, r.high) == (low, high):
            break
        keys, low, high, n = keys.where(F.col("key").between(r.low, r.high)), r.low, r.high, r.n
    row = keys.orderBy(F.desc("key"), "doc_id").limit(k).orderBy("key", F.desc("doc_id")).first()
    return row.key, row.doc_id


def resample(docs: DataFrame, target: DataFrame, share: float = 0.85, seed: int = 17) -> DataFrame:
    """(doc_id, log_weight, kept) per row of ``docs`` (doc_id, text), a ``share`` of which is drawn.

    ``target`` holds texts of the wanted kind. The draw depends on ``seed`` and doc_id only, so a
    repeated run draws the same texts, and rows that repeat a doc_id and text are drawn together.
    Texts without a word, null ones and those with a null doc_id are never drawn.
    """
    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**40)) + 0.5) / float(2**40)
    weighed = stored(log_weights(docs, target).withColumn("key", F.col("log_weight") - F.log(-F.log(even))))
    worded = weighed.where("key is not null and doc_id is not null").select("key", "doc_id")
    k = math.floor(worded.count() * share)
    if k == 0:
        return weighed.select("doc_id", "log_weight", F.lit(False).alias("kept"))
    key, last = _kth_largest(worded, k)
    drawn = (F.col("key") > key) | ((F.col("key") == key) & (F.col("doc_id") <= last))
    return weighed.select("doc_id", "log_weight", F.coalesce(drawn, F.lit(False)).alias("kept"))


def target_texts(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> DataFrame:
    """Texts of ``docs`` labelled as good: at most ``fit_rows``, chosen by a hash of their id."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return docs.select("doc_id", "text").join(F.broadcast(good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)), "doc_id")
