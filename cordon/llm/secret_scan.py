"""Secrets in texts: known shapes, and strings too random to be words.

Everything is a column expression. Known shapes are regular expressions. Other long strings are
scanned with a sliding window whose Shannon entropy is kept up to date from the counts of the
character that enters and the one that leaves. What counts as random depends on the characters
that a string is made of, and an allow list suppresses strings that only look random.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known shapes: name, pattern, group that holds the secret, least length of that group.
SHAPES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
KINDS = (*(s[0] for s in SHAPES), "entropy")


@dataclass(frozen=True)
class EntropyRule:
    """When a string of token characters counts as random, in bits a character over ``window`` characters."""

    window: int = 20
    hexadecimal: float = 3.0
    letters_and_digits: float = 3.6
    # Of both cases; a string in one case is taken for a word. 99 % of random strings of 20 letters reach it.
    letters: float = 3.5
    # Identifiers, version strings, paths, dashes in a row, placeholders of documentation, and camel-case names.
    allowed: str = (
        r"(?i)^[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}$|^[0-9+/_=-]+$|([+/_=-])\1{3}|example|placeholder|"
        r"abcdef|012345|^[a-z]+([/_=-][a-z]+)+$|"
        r"(?-i:^([A-Z]{2,5}(?=[A-Z][a-z])|[A-Z]?[a-z]{2,})"
        r"([A-Z]{2,5}(?=[A-Z][a-z])|[A-Z][a-z]{2,}|To|Of|By|In|Id|Is|On|As|At|Or|If)*([A-Z]{2,5})?$)"
    )


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans (start, rank, end, kind) of the matches whose group is long enough; ends are exclusive."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), whole.alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("held"),
    )
    rank = KINDS.index(kind)
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.coalesce(F.length(pair["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        fits = F.length(pair["held"]) >= least
        return F.struct(end.alias("at"), F.when(fits, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _surprise(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n)).otherwise(0.0)


def highest_entropy(string: Column, window: int) -> Column:
    """The highest entropy, in bits a character, of any ``window`` neighbouring characters; 0 for shorter strings."""

    def scan(letters: Column) -> Column:
        alphabet = F.array_distinct(letters)
        start = F.struct(
            F.transform(alphabet, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

        def step(state: Column, i: Column) -> Column:
            enters = F.array_position(alphabet, F.get(letters, i)).cast("int") - 1
            leaves = F.coalesce(F.array_position(alphabet, F.get(letters, i - window)).cast("int") - 1, F.lit(-1))
            more, less = F.get(state["counts"], enters), F.coalesce(F.get(state["counts"], leaves), F.lit(1))
            total = F.when(enters == leaves, state["sum"]).otherwise(
                state["sum"] + _surprise(more + 1) - _surprise(more) + _surprise(less - 1) - _surprise(less))
            counts = F.transform(
                state["counts"], lambda n, k: n + F.when(k == enters, 1).otherwise(0) - F.when(k == leaves, 1).otherwise(0))
            bits = F.log2(F.lit(float(window))) - total / window
            best = F.when(i >= window - 1, F.greatest(state["best"], bits)).otherwise(state["best"])
            return F.struct(counts.alias("counts"), total.alias("sum"), best.alias("best"))

        return F.aggregate(F.sequence(F.lit(0), F.size(letters) - 1), start, step, lambda state: state["best"])

    # Binding the letters to a lambda's variable has them split once, not once a character.
    found = F.transform(F.array(F.split(string, "")), scan)
    return F.when(F.length(string) >= window, F.get(found, F.lit(0))).otherwise(0.0)


def _random_strings(text: Column, rule: EntropyRule) -> Column:
    strings = _matches(text, "entropy", rf"[A-Za-z0-9+/_=-]{{{rule.window},}}", 0, rule.window)

    def is_random(span: Column) -> Column:
        string = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        least = (
            F.when(string.rlike(r"^([0-9a-f]+|[0-9A-F]+)$"), rule.hexadecimal)
            .when(string.rlike("[0-9]") & string.rlike("[A-Za-z]"), rule.letters_and_digits)
            .when(string.rlike("[a-z]") & string.rlike("[A-Z].*[A-Z]"), rule.letters)
        )
        return least.isNotNull() & ~string.rlike(rule.allowed) & (highest_entropy(string, rule.window) >= least)

    return F.filter(strings, is_random)


def secret_spans(text: Column, rule: EntropyRule | None = None) -> Column:
    """All secrets of ``text`` as an array of (start, rank, end, kind), by start, then kind.

    Positions are in characters and ends are exclusive. Matches of one kind do not overlap;
    those of different kinds may. A null or empty text gives an empty array.
    """
    text = F.coalesce(text, F.lit(""))
    parts = [_matches(text, *shape) for shape in SHAPES] + [_random_strings(text, rule or EntropyRule())]
    return F.array_sort(F.concat(*parts))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; null texts and other columns stay as they are."""

    def step(state: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        fresh = span["start"] >= state["at"]  # else it overlaps one that is replaced already
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["text"], between, F.lit(mark))).otherwise(state["text"]).alias("text"))

    replaced = F.aggregate(
        "_secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
        lambda state: F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    found = docs.withColumn("_secrets", secret_spans(F.col("text")))
    return found.withColumn("text", F.when(F.size("_secrets") > 0, replaced).otherwise(F.col("text"))).drop("_secrets")
