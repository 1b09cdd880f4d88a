"""Fill-in-middle training texts: a span from the middle of a document moves to its end.

Cuts fall between tokens, a token being a word with the white space before it. Every character gets
one of four classes, from whether it and the character behind it belong to a word. A wavelet
matrix over these classes answers how many tokens end before a place (rank) and where the n-th
token ends (bisection on ranks), for all texts of a batch at once.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordon.llm.batches import map_rows

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"  # what marks the parts of an output
_IN_WORD, _BEFORE_WORD = 2, 1  # bits of a character's class
_WORD_END = _IN_WORD


class WaveletMatrix:
    """Counts of small numbers in any prefix of a sequence."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.size = len(symbols)
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
            before = np.cumsum(np.append(0, np.bitwise_count(blocks)), dtype=np.int64)
            self.levels.append((bit, blocks, before, self.size - before[-1]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, stop: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs in front of each place in ``stop``."""
        start = np.zeros_like(stop)
        for bit, blocks, before, zeros in self.levels:
            ones = [before[at >> 6] + np.bitwise_count(blocks[at >> 6] & (np.uint64(1) << (at & 63).astype("u8")) - np.uint64(1))
                    for at in (start, stop)]
            start, stop = (zeros + n if symbol >> bit & 1 else at - n for at, n in zip((start, stop), ones, strict=True))
        return stop - start

    def behind(self, symbol: int, nth: np.ndarray) -> np.ndarray:
        """The place behind each ``nth`` occurrence of ``symbol``, counted from 1; 0 for the 0th."""
        low, high = np.zeros_like(nth), np.full_like(nth, self.size)
        while (open_ := low < high).any():
            middle = low + high >> 1
            reached = self.rank(symbol, middle) >= nth
            high, low = np.where(open_ & reached, middle, high), np.where(open_ & ~reached, middle + 1, low)
        return high


class Tokens:
    """Tokens of each of ``texts``: how many there are, and where one ends, in characters."""

    def __init__(self, texts: list[str]):
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        self.stops = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = np.append(0, self.stops[:-1])
        word = ~((letters == 32) | (letters - np.uint32(9) < 5))  # below 9 the difference wraps round
        next_ = np.append(word[1:], False)
        filled = self.stops > self.starts
        next_[self.stops[filled] - 1] = False
        self.matrix = WaveletMatrix(word.astype(np.uint8) * _IN_WORD + next_ * np.uint8(_BEFORE_WORD), bits=2)
        self.before = self.matrix.rank(_WORD_END, self.starts)
        self.words = self.matrix.rank(_WORD_END, self.stops) - self.before
        open_end = np.zeros(len(texts), bool)
        open_end[filled] = ~word[self.stops[filled] - 1]
        self.count = self.words + open_end  # white space at the end is a token of its own

    def ends(self, tokens: np.ndarray) -> np.ndarray:
        """Characters in the first ``tokens`` tokens of each text."""
        found = self.matrix.behind(_WORD_END, self.before + np.minimum(tokens, self.words))
        return np.select([tokens == 0, tokens > self.words], [0, self.stops - self.starts], found - self.starts)


def _numbers(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers of 32 bits that depend on a document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs`` (doc_id, text).

    ``percent`` of the documents are rearranged; of these, ``suffix_first`` percent begin with the
    suffix (form ``spm``), the others with the prefix (``psm``). The rest keep their text (``plain``),
    as do empty texts and those that hold a mark already. ``n`` is the number of tokens. What
    happens to a document depends on ``seed`` and its id alone, so rows that share an id are cut
    by the same numbers. A null text counts as empty, and a null doc_id as one more id. Other
    columns are ignored; an empty table gives an empty result.
    """

    def work(rows: dict[str, list]) -> dict:
        texts = [t or "" for t in rows["text"]]
        tokens = Tokens(texts)
        drawn = np.array([_numbers(seed, d) for d in rows["doc_id"]], np.int64).reshape(-1, 4)
        cuts = np.sort(drawn[:, :2] % (tokens.count[:, None] + 1), axis=1)
        first, second = tokens.ends(cuts[:, 0]).tolist(), tokens.ends(cuts[:, 1]).tolist()
        out: dict[str, list] = {"form": [], "prefix_chars": [], "middle_chars": [], "output": []}
        for text, a, b, (_, _, move, order) in zip(texts, first, second, drawn.tolist(), strict=True):
            if not text or move % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                made = "plain", None, None, text
            elif order % 100 < suffix_first:
                made = "spm", a, b - a, f"{SUFFIX}{text[b:]}{PREFIX}{text[:a]}{MIDDLE}{text[a:b]}"
            else:
                made = "psm", a, b - a, f"{PREFIX}{text[:a]}{SUFFIX}{text[b:]}{MIDDLE}{text[a:b]}"
            for name, value in zip(out, made, strict=True):
                out[name].append(value)
        return out | {"doc_id": rows["doc_id"], "n": tokens.count}

    return map_rows(docs.select("doc_id", "text"),
                    "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string", work)


def restored_text(output: Column, form: Column) -> Column:
    """The document that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # nothing, then the three parts in their order
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
