"""Removal of passages that repeat anywhere in a corpus, wherever in a line they begin.

A passage is found by windows of as many words as it must have at least. Of all windows of a text,
those at the start and end of a line or sentence are taken, and between them those whose first
letters hash lowest among ``SPREAD`` neighbours. The choice depends on a window's own surroundings
only, so two texts that share a passage take the same windows of it, whatever stands around it.
One document, the one with the smallest doc_id, keeps a window, and the others lose it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cordon.llm.batches import map_slices, stored

SPREAD = 8  # neighbouring windows of which at least one is taken
_ENDS = np.isin(np.arange(256), list(b".!?"))
_NONE = np.uint64(2**64 - 1)


class Windows:
    """The windows of ``size`` words taken from each of ``texts``, with their words numbered through all texts."""

    def __init__(self, texts: list[bytes], size: int):
        self.whole = b"\n".join(texts)
        letters = np.frombuffer(self.whole, np.uint8)
        edges = np.flatnonzero(np.diff(letters > 32, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)  # first word of each text
        lines = np.searchsorted(np.flatnonzero(letters == 10), self.starts)
        self.new_line = np.diff(lines, prepend=-1) > 0
        self.first = self._taken(letters, size)
        self.text = np.searchsorted(self.bounds, self.first, side="right") - 1
        pairs = zip(self.starts[self.first].tolist(), self.ends[self.first + size - 1].tolist(), strict=True)
        digests = b"".join([xxhash.xxh3_128_digest(self.whole[a:b]) for a, b in pairs])
        halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
        self.key, self.more = halves[:, 0], halves[:, 1].astype(np.int32)

    def _taken(self, letters: np.ndarray, size: int) -> np.ndarray:
        n = len(self.starts) - size + 1
        if n < 1:
            return np.zeros(0, np.int64)
        fresh = np.append(self.new_line, True)  # words that start a line or sentence
        fresh[1:-1] |= _ENDS[letters[self.ends[:-1] - 1]]
        # A window has more than eight bytes, so its rank depends on nothing behind it.
        eight = np.ndarray(len(letters), "<u8", self.whole + bytes(8), strides=(1,))[self.starts[:n]]
        rank = (eight ^ eight >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(1)
        rank[fresh[:n] | fresh[size:]] = 0
        text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        inside = text[:n] == text[size - 1:]
        rank[~inside] = _NONE
        # A window is taken if it is the lowest of any ``SPREAD`` neighbours.
        padded = np.pad(rank, SPREAD - 1, constant_values=_NONE)
        lowest = np.minimum.reduce([padded[k:k + n + SPREAD - 1] for k in range(SPREAD)])
        highest = np.maximum.reduce([lowest[k:k + n] for k in range(SPREAD)])
        return np.flatnonzero((rank == highest) & inside)


def _window_rows(docs: DataFrame, size: int) -> DataFrame:
    """A row for each window of each document that has an id, as a hash of 96 bits in two parts."""

    def work(rows: pa.RecordBatch) -> dict:
        found = Windows(rows["text"].to_pylist(), size)
        return {"doc_id": rows["doc_id"].to_numpy()[found.text], "key": found.key, "more": found.more}

    known = docs.where("doc_id is not null and text is not null")
    return map_slices(known.select("doc_id", F.col("text").cast("binary").alias("text")),
                      "doc_id long, key long, more int", work)


def _repeats(windows: DataFrame) -> DataFrame:
    """(doc_id, window) for each window that a document with a smaller doc_id has too.

    The windows are shuffled once, by ranges of hash and doc_id, so one that very many documents have
    spreads over several tasks. A task compares each row with the first of the same window. Only the
    first and last window of a task may have a smaller doc_id elsewhere; these meet in a second step.
    """
    order = ["key", "more", "doc_id"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(doc_id: np.ndarray, window: np.ndarray, edge: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"doc_id": doc_id, "window": window, "edge": np.full(len(doc_id), edge)})

        held = None  # the window of the last row, and the first doc_id that has it
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_id, key, more = (batch[name].to_numpy() for name in ("doc_id", *order[:2]))
            new = np.append(held is None or held[:2] != (key[0], more[0]), (key[1:] != key[:-1]) | (more[1:] != more[:-1]))
            start = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            first = np.where(start < 0, held[2] if held else 0, doc_id[start])
            if held is None:
                yield made(doc_id[:1], key[:1] ^ more[:1], edge=True)
            again = doc_id != first
            yield made(doc_id[again], (key ^ more)[again], edge=False)
            held = key[-1], more[-1], first[-1]
        if held is not None:
            yield made(np.array([held[2]]), np.array([held[0] ^ held[1]]), edge=True)

    blocks = windows.repartitionByRange(*order).sortWithinPartitions(*order)
    # Stored, because the ranges may have other bounds when they are made again.
    found = stored(blocks.mapInArrow(compare, "doc_id long, window long, edge boolean"))
    first = F.min("doc_id").over(Window.partitionBy("window"))
    edges = found.where("edge").withColumn("first", first).where("doc_id != first")
    return found.where("not edge").unionByName(edges.drop("first")).select("doc_id", "window")


def _without(texts: list[bytes], repeated: list[set[int]], size: int) -> list[bytes]:
    """``texts`` less their windows in ``repeated`` and those that the same text has had before."""
    found = Windows(texts, size)
    runs: list[list[list[int]]] = [[] for _ in texts]  # first word and the word behind the last
    at, seen = -1, {}
    for text, word, key in zip(found.text.tolist(), found.first.tolist(), (found.key ^ found.more).tolist(), strict=True):
        if text != at:
            at, seen = text, {}
        if seen.setdefault(key, word + size) <= word or key in repeated[text]:
            if runs[text] and word <= runs[text][-1][1]:
                runs[text][-1][1] = word + size
            else:
                runs[text].append([word, word + size])
    return [_cut(found, i, runs[i]) if runs[i] else text for i, text in enumerate(texts)]


def _cut(found: Windows, text: int, runs: list[list[int]]) -> bytes:
    """A text less runs of its words."""
    at, last = int(found.text_starts[text]), int(found.text_starts[text + 1]) - 1
    kept = []
    for word, behind in runs:
        # What starts a line goes with the space behind it, anything else with the space before.
        if found.new_line[word]:
            start = found.starts[word] if word > found.bounds[text] else at
            end = found.starts[behind] if behind < found.bounds[text + 1] else last
        else:
            start, end = found.ends[word - 1], found.ends[behind - 1]
        kept.append(found.whole[at:start])
        at = end
    return b"".join([*kept, found.whole[at:last]])


def remove_repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """``docs`` with ``text`` less the passages that an earlier document, or the text itself, has already.

    A passage is ``least_words`` neighbouring words or more with the same bytes, so short stock
    phrases stay. Every passage of ``least_words + SPREAD - 1`` words is found; where it begins or
    ends within a sentence, up to ``SPREAD - 1`` of its words may stay there. All rows and columns
    are returned. Null and empty texts, and texts without a repeat, come back as they are, and so
    do texts of a null doc_id unless they repeat themselves. Rows that share a doc_id count as one
    document and do not lose text to each other.
    """
    repeats = _repeats(_window_rows(docs, least_words))
    hits = repeats.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_list("window").alias("_repeated"))
    marked = docs.join(hits, F.col("doc_id") == F.col("_of"), "left").drop("_of")
    columns = docs.columns

    def work(rows: pa.RecordBatch) -> dict:
        texts = rows["text"].to_pylist()
        repeated = [set(keys or ()) for keys in rows["_repeated"].to_pylist()]
        left = _without([(t or "").encode() for t in texts], repeated, least_words)
        left = [t if t is None else new.decode() for t, new in zip(texts, left, strict=True)]
        return {c: rows[c] for c in columns} | {"text": left}

    return map_slices(marked, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), work)
