"""Packing documents into training sequences of one length with a grouping genetic algorithm.

Which document of a given length sits in a sequence does not matter for the fill, so the problem
is solved on the number of pieces per length, which is bounded by the sequence length however
many documents there are. A packing is a list of patterns (lengths that share a sequence) with
their number of copies. Spark runs islands that each evolve a population of packings: crossover
injects one parent's well-filled patterns into the other, takes away patterns whose pieces are
thereby used twice, and best-fits what was displaced. After each epoch an island's best packing
migrates to the next one. The pieces are then numbered within their length and take the places
of the best packing.
"""

from __future__ import annotations

import json
import math
import random
import struct
from bisect import bisect_right
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence

from cordon.llm.batches import map_slices, stored
from cordon.operators.sequence import sequence_within

ISLANDS, EPOCHS, GENERATIONS, POPULATION = 6, 2, 6, 4
_MARKS = ".,;:!?#$%&*()[]{}<>|/\\\"+=_~^@-"  # an apostrophe may belong to a word
# Byte-level vocabularies write bytes without a printable Latin-1 letter as the letters from 256 on.
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
_REMEMBERED = 700_000  # words whose ids a process keeps at a time

Packing = list[tuple[tuple[int, ...], int]]  # patterns, longest piece first, and their copies


class WordIds(dict):
    """Token ids by word, for tokenizers that compose and lower-case text and never join letters with anything else.

    Ids are little-endian 32-bit numbers. A word is encoded when it is first asked for.
    """

    def __init__(self, definition: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.tokenizer.normalizer = Sequence([])  # ``encode`` normalizes whole texts
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if stem != word and stem[-1:].isalpha():  # marks behind the last letter are tokens of their own
            ids = self[stem] + self[word[len(stem):]]
        elif word.isalpha():  # needs no splitting
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = _packed([token.id for token in self.model.tokenize(spelled)])
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text."""
        if len(self) > _REMEMBERED:
            self.clear()
            self[""] = b""
        # Python alone gives the capital sigma another form at the end of a word.
        words = normalize("NFC", text).replace("\u03a3", "\u03c3").lower().replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_LOADED: dict[int, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end: int = 0, kind: str = "<u4") -> DataFrame:
    """(doc_id, piece, start, length, ids) of ``docs`` (doc_id, text), ids as numbers of ``kind``.

    A document is its token ids, then ``end``; a null or empty text has only ``end``. Documents
    of more than ``size`` ids are cut into pieces of that length, the last of which may be
    shorter. ``tokenizer`` is a definition in JSON.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    last = np.array([end], "<u4").tobytes()

    def work(rows: pa.RecordBatch) -> dict:
        key = hash(shared.value)
        words = _LOADED[key] if key in _LOADED else _LOADED.setdefault(key, WordIds(shared.value))
        out: dict[str, list] = {c: [] for c in ("doc_id", "piece", "start", "length", "ids")}
        for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
            ids = words.encode(text or "") + last
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                part = np.frombuffer(ids[at:at + 4 * size], "<u4")
                for name, value in zip(out, (doc_id, piece, at // 4, len(part), part.astype(kind).tobytes()), strict=True):
                    out[name].append(value)
        return out

    return map_slices(docs.select("doc_id", "text"),
                      "doc_id long, piece int, start long, length long, ids binary", work)


def best_fit(left: dict[int, int], size: int, rng: random.Random) -> Packing:
    """Patterns for all pieces in ``left`` (number by length), longest first, closing gaps exactly if possible."""
    left = {length: n for length, n in left.items() if n > 0}
    lengths = sorted(left)
    made: Packing = []

    def free(*more: int) -> bool:
        return all(left.get(length, 0) >= pattern.count(length) + more.count(length) for length in more)

    while lengths:
        pattern = [lengths[-1]]
        gap = size - lengths[-1]
        while gap >= lengths[0]:
            if free(gap):
                pattern.append(gap)
                break
            at = bisect_right(lengths, gap) - 1
            tries = [lengths[at]] + [lengths[rng.randint(0, at)] for _ in range(6)]
            best = next((a for a in tries if free(a, gap - a)), None)
            if best is None:  # no two pieces close the gap: take the longest that fits
                best = next((lengths[i] for i in range(at, -1, -1) if free(lengths[i])), None)
            if best is None:
                break
            pattern.append(best)
            gap -= best
        copies = min(left[length] // pattern.count(length) for length in set(pattern))
        made.append((tuple(sorted(pattern, reverse=True)), copies))
        for length in pattern:
            left[length] -= copies
        for length in {x for x in pattern if left[x] == 0}:
            lengths.pop(bisect_right(lengths, length) - 1)
    return made


def crossover(one: Packing, other: Packing, pieces: dict[int, int], size: int, rng: random.Random) -> Packing:
    """``other`` with well-filled patterns of ``one`` injected; displaced pieces are best-fitted."""
    left, made = dict(pieces), []
    full = [p for p in one if size - sum(p[0]) <= size // 1000]
    injected = rng.sample(full, rng.randint(len(full) // 4, len(full)))
    kept = sorted(other, key=lambda p: -sum(p[0]))[:max(1, int(len(other) * rng.uniform(0.6, 0.95)))]
    for pattern, copies in injected + kept:
        copies = min(copies, *(left[length] // pattern.count(length) for length in set(pattern)))
        if copies > 0:
            made.append((pattern, copies))
            for length in pattern:
                left[length] -= copies
    return made + best_fit(left, size, rng)


def cost(packing: Packing, size: int) -> tuple[int, float]:
    """Sequences in use; among equals, packings with fuller sequences come first."""
    return sum(n for _, n in packing), -sum(n * (sum(p) / size) ** 2 for p, n in packing)


def evolve(pieces: dict[int, int], size: int, seed: int, elites: list[Packing]) -> Packing:
    """The best packing of one island after its generations; it stops at the least possible number."""
    rng = random.Random(seed)
    least = math.ceil(sum(length * n for length, n in pieces.items()) / size)
    herd = elites + [best_fit(pieces, size, rng) for _ in range(POPULATION - len(elites))]
    for _ in range(GENERATIONS):
        herd.sort(key=lambda p: cost(p, size))
        if cost(herd[0], size)[0] <= least:
            break
        herd = herd[:POPULATION // 2 + 1]
        herd += [crossover(*rng.sample(herd, 2), pieces, size, rng) for _ in range(POPULATION - len(herd))]
    return min(herd, key=lambda p: cost(p, size))


def pack_lengths(spark: SparkSession, pieces: dict[int, int], size: int) -> Packing:
    """A packing of ``pieces`` (number by length) into few sequences, evolved on Spark islands."""
    best: list[Packing] = []
    for epoch in range(EPOCHS if pieces else 0):
        # An island starts from its own best packing and its neighbour's.
        starts = [[best[i], best[i - 1]] if best else [] for i in range(ISLANDS)]

        def run(batches: Iterator[pa.RecordBatch], starts=starts, epoch=epoch) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for island in batch["id"].to_pylist():
                    elites = [[(tuple(p), n) for p, n in e] for e in starts[island]]
                    made = json.dumps(evolve(pieces, size, epoch * ISLANDS + island, elites))
                    yield pa.RecordBatch.from_pydict({"island": [island], "packing": [made]})

        rows = spark.range(0, ISLANDS, 1, ISLANDS).mapInArrow(run, "island long, packing string").collect()
        best = [[(tuple(p), n) for p, n in json.loads(r.packing)] for r in sorted(rows)]
    return min(best, key=lambda p: cost(p, size), default=[])


def _places(packing: Packing) -> dict[int, np.ndarray]:
    """For each length: first number, pieces a sequence, offset and first sequence of each pattern that has it."""
    places: dict[int, list] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for pattern, copies in packing:
        for length in set(pattern):
            n, first = pattern.count(length), taken.get(length, 0)
            places.setdefault(length, []).append((first, n, sum(x for x in pattern if x > length), sequence))
            taken[length] = first + n * copies
        sequence += copies
    return {length: np.array(rows).T for length, rows in places.items()}


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` (doc_id, piece, length and others) with ``sequence_id`` and ``offset``.

    Sequences hold at most ``size`` ids, and their pieces lie side by side from offset 0. All
    rows are packed, repeated ones and those with a null doc_id included; an empty table gives
    an empty result. ``length`` must be between 1 and ``size``.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    places = pieces.sparkSession.sparkContext.broadcast(_places(pack_lengths(pieces.sparkSession, counts, size)))
    columns = pieces.columns
    numbered = sequence_within(pieces, ["length"], [F.col("doc_id").asc(), F.col("piece").asc()], out="number")

    def work(rows: pa.RecordBatch) -> dict:
        length, number = rows["length"].to_numpy(), rows["number"].to_numpy() - 1
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for each in np.unique(length):
            at = np.nonzero(length == each)[0]
            first, n, start, earlier = places.value[each]
            k = np.searchsorted(first, number[at], side="right") - 1
            place = number[at] - first[k]
            sequence[at], offset[at] = earlier[k] + place // n[k], start[k] + place % n[k] * each
        kept = {c: rows[c] for c in columns}
        return kept | {"sequence_id": sequence, "offset": offset}

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_slices(numbered, f"{schema}, sequence_id long, offset long", work)


def _widened(packed: DataFrame) -> DataFrame:
    """``packed`` with ids of 32 bits in place of 16."""
    columns = packed.columns

    def work(rows: pa.RecordBatch) -> dict:
        ids = [np.frombuffer(i, "<u2").astype("<u4").tobytes() for i in rows["ids"].to_pylist()]
        return {c: rows[c] for c in columns} | {"ids": ids}

    return map_slices(packed, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in packed.schema), work)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset) of ``docs`` (doc_id, text).

    Every piece comes with its token ids, as in ``token_pieces``, those of null and repeated
    doc_ids too. The ids stay out of the numbering and meet their places by a number of their own.
    Until then, those of a vocabulary of up to 65,536 tokens take 16 bits each.
    """
    short = Tokenizer.from_str(tokenizer).get_vocab_size() <= 2**16
    pieces = token_pieces(docs, tokenizer, size, kind="<u2" if short else "<u4")
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()))
    places = pack_pieces(pieces.select("row", "doc_id", "piece", "length"), size).select("row", "sequence_id", "offset")
    packed = pieces.join(places, "row").drop("row")
    return _widened(packed) if short else packed
