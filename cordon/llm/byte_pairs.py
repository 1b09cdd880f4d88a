"""Byte-level BPE encoding and decoding with a rank queue that stays fast on very long pieces.

A piece of text starts as single bytes, and the neighbouring pair of lowest rank is merged until
no pair is in the vocabulary. Pairs wait in one bucket per rank, found through a hierarchy of
bit maps: the upper one marks which of the maps below hold anything, so the lowest rank in use is
two find-first-set steps away however long the piece is. Merging leaves outdated
entries in the buckets; they are recognised and skipped when they come up. Pieces that were not
seen before share one queue, laid out side by side with a byte between them that joins with none.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordon.llm.batches import map_slices

_SPACE = r"\t-\r \x85\xa0  -     　"  # Unicode white space
# The split pattern published with the vocabulary, with white space spelled out.
_PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# Coarser pieces that never cut one of the above, found faster and worth remembering.
_WORDS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_REMEMBERED = 500_000  # words, and pieces, whose ids a process keeps at a time
_TOGETHER = 20_000  # bytes of new pieces that share a queue; a longer piece has its own
_WIDTH = 256  # ranks in one bit map
_APART = b"\xff"  # between pieces; UTF-8 never has this byte


class RankQueue:
    """Positions by rank; takes out all positions of the lowest rank."""

    def __init__(self, ranks: int):
        self.low = [0] * (ranks // _WIDTH + 1)  # a bit per rank
        self.top = 0  # a bit per map below that has any
        self.buckets: dict[int, list[int]] = {}

    def put(self, rank: int, positions: list[int]) -> None:
        """Open the bucket of a rank that has none."""
        self.buckets[rank] = positions
        self.low[rank // _WIDTH] |= 1 << rank % _WIDTH
        self.top |= 1 << rank // _WIDTH

    def take(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions from left to right."""
        word = (self.top & -self.top).bit_length() - 1
        held = self.low[word]
        bit = held & -held
        self.low[word] = held = held ^ bit
        if not held:
            self.top ^= 1 << word
        rank = word * _WIDTH + bit.bit_length() - 1
        positions = self.buckets.pop(rank)
        positions.sort()
        return rank, positions


class BytePairs:
    """Encodes and decodes text with a vocabulary of byte strings and their merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(_APART in token for token in ranks if len(token) > 1):
            raise ValueError("the vocabulary joins a byte that UTF-8 never has")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.double = np.full(2**16, -1)  # ranks of two bytes
        for token, rank in ranks.items():
            if len(token) == 2:
                self.double[token[0] * 256 + token[1]] = rank
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @classmethod
    def from_lines(cls, lines: bytes) -> BytePairs:
        """From lines of a base64 token and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())})

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as 32-bit numbers, each merged on its own."""
        find, queue = self.ranks.get, self.queue
        buckets, put = queue.buckets, queue.put
        text = _APART + _APART.join(pieces) + _APART
        n = len(text)
        codes = np.frombuffer(text, np.uint8).astype(np.int64)
        ids = self.single[codes].tolist()  # of the token that starts here; -1 inside a token
        end, before = list(range(1, n + 1)), list(range(-1, n))  # a linked list of tokens by start
        pairs = self.double[codes[:-1] * 256 + codes[1:]]
        by_rank = np.argsort(pairs, kind="stable")
        ranks, first = np.unique(pairs[by_rank], return_index=True)
        for rank, positions in zip(ranks.tolist(), np.split(by_rank, first[1:]), strict=True):
            if rank >= 0:
                put(rank, positions.tolist())
        pair: list[int | None] = pairs.tolist()
        pair.append(None)
        while queue.top:
            lowest, positions = queue.take()
            for k, i in enumerate(positions):
                if pair[i] != lowest:
                    continue  # outdated
                gone = end[i]
                end[i] = after = end[gone]
                before[after] = i
                ids[i], ids[gone], pair[gone] = lowest, -1, None
                left = before[i]
                pair[i] = rank = find(text[i:end[after]])
                sooner = False
                if rank is not None:
                    if rank in buckets:
                        buckets[rank].append(i)
                    else:
                        put(rank, [i])
                    sooner = rank < lowest
                pair[left] = rank = find(text[left:after])
                if rank is not None:
                    if rank in buckets:
                        buckets[rank].append(left)
                    else:
                        put(rank, [left])
                    sooner = sooner or rank < lowest
                if sooner:  # a pair of lower rank came up, which goes before the rest
                    if k + 1 < len(positions):
                        put(lowest, positions[k + 1:])
                    break
        merged = np.array(ids, np.int32)
        merged = merged[merged >= 0]
        cuts = (4 * np.nonzero(merged == self.single[_APART[0]])[0]).tolist()
        made = merged.tobytes()
        return [made[i + 4:j] for i, j in zip(cuts, cuts[1:], strict=False)]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words that are not known yet."""
        split = {word: _PIECES.findall(word) for word in words}
        if len(self.pieces) >= _REMEMBERED:
            self.pieces.clear()
        found = {}
        batch, held = [], 0
        for piece in {p for pieces in split.values() for p in pieces}:
            if (ids := self.pieces.get(piece)) is not None:
                found[piece] = ids
                continue
            batch.append(piece)
            held += len(piece)
            if held >= _TOGETHER:
                found.update(self._merged(batch))
                batch, held = [], 0
        found.update(self._merged(batch))
        self.pieces.update((p, ids) for p, ids in found.items() if len(p) < 64)
        return {word: b"".join(map(found.__getitem__, pieces)) for word, pieces in split.items()}

    def _merged(self, pieces: list[str]) -> zip:
        return zip(pieces, self.merge([p.encode("utf-8", "replace") for p in pieces]) if pieces else [], strict=True)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts, without special tokens."""
        split = list(map(_WORDS.findall, texts))
        if len(self.words) >= _REMEMBERED:
            self.words.clear()
        new = self._learn(set().union(*split).difference(self.words))
        self.words.update(new)
        made = [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]
        for word in new:
            if len(word) >= 64:
                del self.words[word]
        return made

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_LOADED: dict[int, BytePairs] = {}


def _codec(vocabulary) -> BytePairs:
    """One codec per process and broadcast vocabulary, so what it remembers serves later tasks."""
    key = hash(vocabulary.value)
    if key not in _LOADED:
        _LOADED[key] = BytePairs.from_lines(vocabulary.value)
    return _LOADED[key]


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, ids) per row of ``docs`` (doc_id, text); no ids for a null or empty text.

    ``vocabulary`` holds lines of a base64 token and its rank. Other columns are ignored, and
    repeated rows each get their ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(rows: pa.RecordBatch) -> dict:
        codec = _codec(shared)
        ids = codec.encode([t or "" for t in rows["text"].to_pylist()])
        offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
        return {"doc_id": rows["doc_id"], "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids))}

    return map_slices(docs.select("doc_id", "text"), "doc_id long, ids array<int>", work)


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids stand for in ``decoded``; null for null ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def work(rows: pa.RecordBatch) -> dict:
        codec = _codec(shared)
        ends = rows["ids"].offsets.to_numpy()
        flat = rows["ids"].values[ends[0]:ends[-1]].to_numpy().tolist()  # of these rows, not of their whole batch
        ends, known = (ends - ends[0]).tolist(), rows["ids"].is_valid().to_pylist()
        decoded = [codec.decode(flat[i:j]) if k else None for i, j, k in zip(ends, ends[1:], known, strict=False)]
        return {"doc_id": rows["doc_id"], "ids": rows["ids"], "decoded": decoded}

    return map_slices(encoded.select("doc_id", F.col("ids").cast("array<int>").alias("ids")),
                      "doc_id long, ids array<int>, decoded binary", work)
