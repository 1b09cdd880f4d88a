"""Quality rules learned from labelled texts as an ordered list of threshold conditions.

Sequential covering: grow a conjunction of thresholds that singles out one class among the
texts no rule covers yet, prune it on texts it was not grown on, add it to the list, and go on
with what is left. The list reads like hand-written rules and becomes one conditional column
expression, so applying it costs no more than the statistics it compares.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
RUN = 8  # words in a window that counts as repeated when it is found again
# Shares that rules may compare, each of two statistics.
MEASURES = {
    "mean_word": ("word_chars", "n_words"), "symbols": ("n_symbols", "n_words"), "dup_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"), "capitals": ("n_capitals", "word_chars"), "digits": ("n_digits", "word_chars"),
    "marks": ("n_marks", "n_words"), "stops": ("n_stops", "n_words"), "words": ("n_words", None),
}


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``RUN`` words found twice or more."""

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - RUN + 1), lambda i: F.xxhash64(F.slice(hashes, i, RUN)))

    def covered(found: Column) -> Column:
        # Equal windows stand side by side once sorted; their places, sorted, give what they cover.
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(pairs: Column) -> Column:
            twice = F.filter(pairs, lambda p, i: F.get(pairs, i - 1)["h"].eqNullSafe(p["h"]) | F.get(pairs, i + 1)["h"].eqNullSafe(p["h"]))
            return F.array_sort(F.transform(twice, lambda p: p["i"]))

        def cover(at: Column) -> Column:
            each = F.transform(at, lambda p, i: F.least(F.lit(RUN), F.coalesce(F.get(at, i + 1) - p, F.lit(RUN))))
            return F.aggregate(each, F.lit(0), lambda a, b: a + b)

        return _bound(_bound(placed, places), cover)

    def total(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > RUN, _bound(_bound(hashes, windows), total)).otherwise(0)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the whole numbers that rules are made of, for each row; zeros for a null or empty text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)
    words = F.filter(F.split("text", f"[{SPACE}]+"), lambda w: w != "")
    stops = F.array(*map(F.lit, "the of and to in is de la que y en les et der die und das von".split()))
    split = docs.select("doc_id", text.alias("text")).select("doc_id", "text", lines.alias("lines"), words.alias("words"))
    numbers = {
        "n_words": F.size("words"),
        "word_chars": F.length("text") - _count(F.col("text"), " \t\n\x0b\f\r"),
        "n_symbols": _count(F.col("text"), "#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": _count(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_digits": _count(F.col("text"), "0123456789"),
        "n_marks": _count(F.col("text"), ".,;:!?"),
        "n_stops": F.size(F.filter("words", lambda w: F.array_contains(stops, w))),
    }
    return split.select("doc_id", *[n.cast("long").alias(name) for name, n in numbers.items()])


@dataclass(frozen=True)
class Rule:
    """All of ``tests`` (measure, whether above, threshold) hold: the text is ``good`` or not."""

    tests: tuple[tuple[str, bool, float], ...]
    good: bool

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return reduce(np.logical_and, [(x[m] > t) if above else (x[m] <= t) for m, above, t in self.tests])


def _precision(hit: np.ndarray, y: np.ndarray) -> float:
    """Share of the wanted class among the texts hit, drawn towards one half where they are few."""
    return (float((hit & y).sum()) + 1) / (float(hit.sum()) + 2)


def _grow(x: dict[str, np.ndarray], y: np.ndarray, good: bool, longest: int) -> Rule:
    tests: tuple = ()
    hit, best = np.ones(len(y), bool), 0.0
    while len(tests) < longest:
        tries = []
        for name, values in x.items():
            for t in np.unique(np.quantile(values[hit], np.linspace(0.01, 0.99, 50))):
                for above in (True, False):
                    now = hit & ((values > t) if above else (values <= t))
                    # Information gained on the wanted class, weighed by how much of it stays covered.
                    gain = (now & y).sum() * (np.log2(_precision(now, y)) - np.log2(_precision(hit, y)))
                    tries.append((float(gain), name, above, float(t)))
        best, *test = max(tries)
        if best <= 1e-9:
            break
        tests += (tuple(test),)
        hit = Rule(tests, good).covers(x)
        if _precision(hit, y) > 0.99:
            break
    return Rule(tests, good)


def learn_rules(x: dict[str, np.ndarray], good: np.ndarray, most: int = 12, longest: int = 3, least: float = 0.8) -> list[Rule]:
    """An ordered list of rules; texts that none covers are good.

    Each rule is grown on two thirds of the texts left and pruned on the rest. Learning stops
    when a rule is right in fewer than ``least`` of the texts that it is pruned on.
    """
    rules: list[Rule] = []
    fold = np.arange(len(good)) % 3 == 0
    while len(rules) < most and (~good).sum() >= 3 and good.any():
        grown = _grow({m: v[~fold] for m, v in x.items()}, ~good[~fold], False, longest)
        if not grown.tests:
            break
        held, wanted = {m: v[fold] for m, v in x.items()}, ~good[fold]
        cut = [Rule(grown.tests[:n], False) for n in range(1, len(grown.tests) + 1)]
        rule = max(cut, key=lambda r: _precision(r.covers(held), wanted))
        if _precision(rule.covers(held), wanted) < least:
            break
        rules.append(rule)
        left = ~rule.covers(x)
        x, good, fold = {m: v[left] for m, v in x.items()}, good[left], fold[left]
    return rules


def _measures() -> dict[str, Column]:
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {m: share(a, b) if b else F.col(a).cast("double") for m, (a, b) in MEASURES.items()}


def rules_column(rules: list[Rule]) -> Column:
    """One conditional expression over ``text_statistics``: true where a text is good."""
    measures = _measures()
    tests = [reduce(Column.__and__, [measures[m] > t if above else measures[m] <= t for m, above, t in r.tests]) for r in rules]
    verdict = F.lit(True)
    for test, rule in reversed(list(zip(tests, rules, strict=True))):
        verdict = F.when(test, F.lit(rule.good)).otherwise(verdict)
    return verdict


def fit_rules(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> list[Rule]:
    """Rules learned from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most ``fit_rows`` labelled texts are used, chosen by a hash of their id. Null ids and
    other labels are left out; without examples of both classes there are no rules.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id", F.lit(5)), "doc_id").limit(fit_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``fit_rows`` pairs of numbers
    stats = text_statistics(texts.select("doc_id", "text")).join(F.broadcast(chosen), "doc_id")
    rows = stats.select("doc_id", "quality", *[c.alias(m) for m, c in _measures().items()]).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    return learn_rules({m: np.array([r[m] for r in rows], float) for m in MEASURES}, np.array([r.quality == 1 for r in rows], bool))
