"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models spell words letter by letter, so they know an insult by its stem whatever ending it
takes. Both back off to the same letter counts: an expression too rare to judge gets nearly the
same probability from either, and so weighs nothing. A text is described by the difference of
its toxic and ordinary log-likelihoods per word, by the same difference over its most telling
words, and by its length; a logistic curve, fitted on texts that the models have not seen, turns
these into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordon.llm.batches import map_rows

ORDER = 6  # letters in the longest context, the next letter included
DISCOUNT = 0.75
TELLING = 3  # words that a text is judged by beside its average
_WORDS = re.compile(r"[^\W\d_]+")
_REMEMBERED = 400_000  # words whose log-likelihood ratio a process keeps at a time


@dataclass
class Ratios:
    """Log-likelihood ratios, toxic to ordinary, of letter sequences and of backing off from a context."""

    seen: dict[str, float]
    backing_off: dict[str, float]

    def word(self, word: str) -> float:
        spelled, total = f"^{word}$", 0.0
        for end in range(2, len(spelled) + 1):
            gram = spelled[max(0, end - ORDER):end]
            while gram and gram not in self.seen:
                total += self.backing_off.get(gram[:-1], 0.0)
                gram = gram[1:]
            total += self.seen.get(gram, 0.0)
        return total


@dataclass
class ToxicityModel:
    """Ratios of letter sequences and the weights of a text's three figures and a constant."""

    ratios: Ratios
    weights: np.ndarray


def letter_ratios(counts: dict[str, tuple[int, int]]) -> Ratios:
    """Interpolated Kneser-Ney ratios from (ordinary, toxic) counts of the longest letter sequences."""
    by_class = []
    for of in (0, 1):
        levels: list[Counter] = [Counter() for _ in range(ORDER + 1)]
        for gram, n in counts.items():
            if n[of]:
                levels[len(gram)][gram] += n[of]
        for size in range(ORDER, 1, -1):  # shorter sequences count the letters they follow
            for gram in levels[size]:
                levels[size - 1][gram[1:]] += 1
        by_class.append(levels)
    shared = by_class[0][1] + by_class[1][1]
    low = {letter: (n + 0.5) / (sum(shared.values()) + 0.5 * len(shared)) for letter, n in shared.items()}
    likely = [dict(low), dict(low)]
    seen, backing_off = {}, {}
    for size in range(1, ORDER + 1):
        grams = by_class[0][size].keys() | by_class[1][size].keys()
        new = []
        weight: list[dict[str, float]] = []
        for of in (0, 1):
            total, kinds = Counter(), Counter()
            for gram, n in by_class[of][size].items():
                total[gram[:-1]] += n
                kinds[gram[:-1]] += 1
            weight.append({context: DISCOUNT * kinds[context] / n for context, n in total.items()})
            probability = {}
            for gram in grams:
                context, shorter = gram[:-1], likely[of][gram[1:] if size > 1 else gram]
                n = total.get(context)
                own = max(by_class[of][size].get(gram, 0) - DISCOUNT, 0) / n if n else 0
                probability[gram] = own + weight[of].get(context, 1.0) * shorter
            new.append(probability)
        likely = new
        seen.update((gram, math.log(new[1][gram] / new[0][gram])) for gram in grams)
        for context in weight[0].keys() | weight[1].keys():
            backing_off[context] = math.log(weight[1].get(context, 1.0) / weight[0].get(context, 1.0))
    return Ratios(seen, backing_off)


def _letters(docs: DataFrame) -> dict[str, tuple[int, int]]:
    """(ordinary, toxic) counts of the longest letter sequences, over each text's distinct words."""

    def work(rows: dict[str, list]) -> dict:
        found: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for text, toxic in zip(rows["text"], rows["toxic"], strict=True):
            for word in set(_WORDS.findall((text or "").lower())):
                spelled = f"^{word}$"
                for end in range(2, len(spelled) + 1):
                    found[spelled[max(0, end - ORDER):end]][toxic] += 1
        return {"gram": list(found), "ordinary": [n[0] for n in found.values()], "toxic": [n[1] for n in found.values()]}

    counted = map_rows(docs.select("text", F.col("toxic").cast("int")), "gram string, ordinary long, toxic long", work)
    summed = counted.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    return {r.gram: (r.ordinary, r.toxic) for r in summed.toLocalIterator()}


_KEPT: dict[int, dict[str, float]] = {}


def _figures(docs: DataFrame, ratios: Ratios) -> DataFrame:
    """(doc_id, mean, telling, length) per row: what the logistic curve is fed with."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def work(rows: dict[str, list]) -> dict:
        known = _KEPT.setdefault(id(shared.value), {})
        out = {"doc_id": rows["doc_id"], "mean": [], "telling": [], "length": []}
        for text in rows["text"]:
            words = _WORDS.findall((text or "").lower())
            if len(known) > _REMEMBERED:
                known.clear()
            distinct = set(words)
            for word in distinct:
                if word not in known:
                    known[word] = shared.value.word(word)
            best = nlargest(TELLING, map(known.__getitem__, distinct))
            out["mean"].append(sum(map(known.__getitem__, words)) / len(words) if words else 0.0)
            out["telling"].append(sum(best) / len(best) if best else 0.0)
            out["length"].append(math.log1p(len(words)))
        return out

    return map_rows(docs.select("doc_id", "text"), "doc_id long, mean double, telling double, length double", work)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    w[-1] = math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.diag([penalty] * (len(w) - 1) + [1e-6])
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = 10_000) -> ToxicityModel:
    """A model of ``docs`` (doc_id, text) as ``labels`` (doc_id, toxic 0 or 1) marks them.

    At most ``fit_rows`` labelled texts of each class are used, chosen by a hash of their id:
    half to count letters, half to fit the curve. Rows with a null id or label, or another
    label, are left out. With no example of a class, the score is a constant.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id", F.lit(11))
    chosen = known.where("toxic = 1").orderBy(order).limit(fit_rows).unionByName(
        known.where("toxic = 0").orderBy(order).limit(fit_rows))
    # At most twice ``fit_rows`` pairs of numbers, whatever the size of the corpus.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    second = F.pmod(F.xxhash64("doc_id", F.lit(12)), F.lit(2)) == 1
    ratios = letter_ratios(_letters(texts.where(~second)))
    curve = _figures(texts.where(second), ratios).join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()
    x = curve[["mean", "telling", "length"]].to_numpy(float)
    return ToxicityModel(ratios, _logistic(x, curve["toxic"].to_numpy(float)))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) per row of ``docs``; 0 to 1, higher where toxic is likelier.

    Whole texts count; null, empty and wordless texts get the score of a text without evidence.
    Nothing but the text has a part in the score. Repeated rows each get their score.
    """
    *w, constant = map(float, model.weights)
    z = sum((F.col(c) * k for c, k in zip(("mean", "telling", "length"), w, strict=True)), F.lit(constant))
    return _figures(docs, model.ratios).select("doc_id", (1 / (1 + F.exp(-z))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from fitting: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
