"""Removal of passages that occur more than once in a corpus, by relative Lempel-Ziv parsing.

A document is parsed into factors: stretches of its words that the rest of the corpus has too. The
reference that it is parsed against is the whole corpus, cut into blocks by content, so that a
document meets only those blocks that hold words of its own:

1. Every run of windows of a text that share their lowest-hashed few words is put into the block
   that those words belong to. Equal windows therefore always meet in one block.
2. Within a block, runs that are equal as a whole are factors. Where only the lowest-hashed words
   agree, a factor begins or ends within the run, so this boundary is checked window by window, in
   blocks of single windows.
3. Each document joins its factors, and loses the words that they cover.

Blocks are ranges of sorted hashes. A passage that very many documents share is thus spread over
as many tasks as it needs, and a block compares neighbours only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cordon.llm.batches import map_slices, stored

_ANCHOR = 12  # words by which runs find their block
_BASE, _SPREAD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd numbers without a pattern
_RUN = "of long, key long, more long, first int, last int"


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def _mixed(values: np.ndarray, factor: int) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(factor)
    return values ^ values >> np.uint64(29)


class Hashes:
    """Hashes of any stretch of a sequence, each from two prefix sums."""

    def __init__(self, values: np.ndarray, base: int):
        self.sums = np.append(np.uint64(0), np.cumsum(values * _powers(base, len(values))))
        self.back = _powers(pow(base, -1, 2**64), len(values) + 1)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.back[start]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each stretch of ``width`` values the place of the first lowest one."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        here, there = at[:-step], at[step:]
        at = np.where(values[there] < values[here], there, here)
        reach += step
    return at


class Windows:
    """All windows of ``size`` words of each of ``texts``, as hashes."""

    def __init__(self, texts: list[bytes], size: int):
        whole = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        word = ~((whole == 32) | (whole - np.uint8(9) < 5))  # below 9 the difference wraps round
        edges = np.flatnonzero(np.diff(word, prepend=False))
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.size = size
        self.bounds = np.searchsorted(edges[::2], starts)  # first word of each text
        words = Hashes(whole + np.uint64(1), _BASE).of(edges[::2], edges[1::2])
        self.one, self.other = (Hashes(_mixed(words, f), b) for f, b in ((_BASE, _SPREAD), (_SPREAD, _BASE)))

    def runs(self) -> dict[str, np.ndarray]:
        """Neighbouring windows with the same lowest-hashed words: text, first and last window, and two hashes."""
        n = self.bounds[-1] - self.size + 1
        if n < 1:
            return dict.fromkeys(("text", "first", "last", "key", "more"), np.zeros(0, np.int64))
        text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        at = np.arange(n + self.size - _ANCHOR)
        few = _mixed(self.one.of(at, at + _ANCHOR), _SPREAD)
        inside = np.flatnonzero(text[:n] == text[self.size - 1:])
        anchor = _lowest(few, self.size - _ANCHOR + 1)[inside]
        new = np.flatnonzero(np.diff(anchor, prepend=-1))
        first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1] if len(inside) else inside
        return {"text": text[first], "first": first, "last": last, "key": few[anchor[new]].view(np.int64),
                "more": self.other.of(first, last + self.size).view(np.int64)}


def _runs(texts: DataFrame, size: int) -> DataFrame:
    """The runs of windows of every text, counted from its first word."""

    def work(rows: pa.RecordBatch) -> dict:
        windows = Windows(rows["text"].to_pylist(), size)
        found = windows.runs()
        text = found.pop("text")
        moved = {name: found[name] - windows.bounds[text] for name in ("first", "last")}
        return found | moved | {"of": rows["of"].to_numpy()[text]}

    return map_slices(texts.select("of", "text"), _RUN, work)


def _boundary_windows(marked: DataFrame, size: int) -> DataFrame:
    """Each window of the runs in ``unsure``, as a run of its own."""

    def work(rows: pa.RecordBatch) -> dict:
        windows = Windows(rows["text"].to_pylist(), size)
        runs = rows["unsure"]
        text = np.repeat(np.arange(len(rows)), np.diff(runs.offsets.to_numpy()))
        first, last = (runs.flatten().field(name).to_numpy() for name in ("first", "last"))
        n = last - first + 1
        text = np.repeat(text, n)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
        start = at + windows.bounds[text]
        return {"of": rows["of"].to_numpy()[text], "first": at, "last": at,
                "key": _mixed(windows.one.of(start, start + size), _BASE).view(np.int64),
                "more": windows.other.of(start, start + size).view(np.int64)}

    return map_slices(marked, _RUN, work)


def _met(runs: DataFrame) -> DataFrame:
    """``runs`` that meet their like: ``same`` if another one equals them, ``unsure`` if a neighbour does in part.

    The first and last row of a block may have their like in the next block. These few are unsure,
    and compared among themselves.
    """
    order = ["key", "more", "of", "first"]
    blocks = runs.repartitionByRange(*order).sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, same, partly, opening = None, False, False, True  # the last row waits for its neighbour

        def made(rows: pa.RecordBatch, same: np.ndarray, partly: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
            marks = [pa.array(mark) for mark in (same, partly | edge, edge)]
            names = [*rows.schema.names, "same", "unsure", "edge"]
            return pa.RecordBatch.from_arrays([*rows.columns, *marks], names).filter(pa.array(same | partly | edge))

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.concat_batches([held, batch])
            key, more = rows["key"].to_numpy(), rows["more"].to_numpy()
            equal = more[1:] == more[:-1]
            near = key[1:] == key[:-1]
            is_same = np.append(near & equal, False) | np.insert(near & equal, 0, same)
            is_partly = np.append(near & ~equal, False) | np.insert(near & ~equal, 0, partly)
            last = len(key) - 1
            if last:
                yield made(rows.slice(0, last), is_same[:-1], is_partly[:-1], np.arange(last) < opening)
                opening = False
            held, same, partly = rows.slice(last), bool(is_same[-1]), bool(is_partly[-1])
        if held is not None:
            yield made(held, *(np.array([mark]) for mark in (same, partly, True)))

    # Stored, because blocks may have other bounds when they are made again.
    met = stored(blocks.mapInArrow(compare, f"{_RUN}, same boolean, unsure boolean, edge boolean"))
    alike = F.count("*").over(Window.partitionBy("key", "more")) > 1
    edges = met.where("edge").withColumn("same", F.col("same") | alike)
    return met.where("not edge").unionByName(edges).select("of", "first", "last", "same", "unsure")


def _by_text(runs: DataFrame, name: str) -> DataFrame:
    return runs.groupBy("of").agg(F.collect_list(F.struct("first", "last")).alias(name))


def remove_copied_passages(docs: DataFrame, least_words: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs`` (doc_id, text).

    A word goes if it is part of ``least_words`` neighbouring words that stand, the same byte by
    byte, in another place too, be it in another document or in the same one. All copies go, the
    first included. ``kept`` holds the words left, joined by one space. A null or empty text has no
    words. Repeated rows are copies of each other. Other columns are ignored, and an empty table gives
    an empty result.

    Words are compared by hashes of 128 bits together.
    """
    # Rows are told apart by a hash of id and text; equal rows have equal factors anyway.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("of"), "doc_id",
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    runs = _met(_runs(texts, least_words))
    unsure = texts.join(_by_text(runs.where("unsure"), "unsure"), "of")
    checked = _met(_boundary_windows(unsure, least_words))
    factors = _by_text(runs.where("same").unionByName(checked.where("same")), "factors")

    def work(rows: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"n_words": [], "n_removed": [], "kept": []}
        for text, found in zip(rows["text"], rows["factors"], strict=True):
            words = text.as_py().split()
            left = words
            if found.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                first, last = (found.values.field(name).to_numpy() for name in ("first", "last"))
                np.add.at(change, first, 1)
                np.add.at(change, last + least_words, -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            for name, value in zip(out, (len(words), len(words) - len(left), b" ".join(left)), strict=True):
                out[name].append(value)
        return out | {"doc_id": rows["doc_id"], "kept": pa.array(out["kept"], pa.binary()).cast(pa.string())}

    return map_slices(texts.join(factors, "of", "left"), "doc_id long, n_words long, n_removed long, kept string", work)
