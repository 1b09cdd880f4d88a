"""Ranked search, copied passages and fill-in-middle against plain versions, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cordon.llm.copied_passages import remove_copied_passages
from cordon.llm.fill_middle import WaveletMatrix, fill_in_middle, restored_text
from cordon.llm.lexical_search import QueryGraph, best_documents

SYLLABLES = ["ba", "den", "fior", "gu", "kost", "lé", "ma", "nen", "日本", "ru", "sost", "ta"]
SPACES = [" ", " ", " ", "  ", "\n", "\t", "\x0b \n", "\x0c", "\r\n"]


def words(rng, n):
    return [rng.choice(SYLLABLES) + rng.choice(SYLLABLES) for _ in range(n)]


def spaced(rng, some):
    return "".join(w + rng.choice(SPACES) for w in some)


def frame(spark, rows):
    """``rows`` with columns whose names the operators use inside."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({name: F.lit(name) for name in ("of", "key", "score", "query", "n", "kept", "form")}).repartition(5)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    passages = [words(rng, n) for n in (34, 35, 36, 50, 70, 120)]
    made = [(9000, None), (9001, ""), (9002, " \n "), (9003, "ba"), (9004, " \x85\x1c"), (9005, "Ba, BA; ba-BA 7ba"),
            (9006, "a <P> b c d e f"), (None, spaced(rng, passages[2])), (9007, spaced(rng, ["ba"] * 90))]
    for doc in range(80):
        body = words(rng, rng.randrange(60))
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randrange(len(body) + 1)
            body[at:at] = passage[rng.randrange(5):]
        made.append((doc, spaced(rng, body)))
    return made + made[20:23] + made[1:2] + [(9100, spaced(rng, words(rng, 30_000) + passages[3]))]


def plain_removal(rows, size):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(t[i:i + size]) for t in texts for i in range(len(t) - size + 1))
    for (doc, _), text in zip(rows, texts, strict=True):
        gone = {j for i in range(len(text) - size + 1) if seen[tuple(text[i:i + size])] > 1 for j in range(i, i + size)}
        yield doc, len(text), len(gone), " ".join(w for i, w in enumerate(text) if i not in gone)


@pytest.mark.parametrize("size", [35, 20])
def test_copied_passages_equal_a_plain_count_of_all_windows(spark, rows, size):
    got = remove_copied_passages(frame(spark, rows), size).collect()
    assert Counter(map(tuple, got)) == Counter(plain_removal(rows, size))
    assert any(r.n_removed for r in got) and any(r.n_words > 35 and not r.n_removed for r in got)


def test_a_passage_in_very_many_documents_crosses_blocks(spark):
    rng = random.Random(2)
    shared = words(rng, 40)
    rows = [(i, spaced(rng, words(rng, 9) + shared + words(rng, 9))) for i in range(3000)]
    got = remove_copied_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert Counter(map(tuple, got)) == Counter(plain_removal(rows, 35))


def plain_search(docs, queries, top):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(doc, Counter(split(text))) for doc, text in docs]
    filled, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for t, n in held.items()}
    for item, text in queries:
        found = []
        for doc, c in counts:
            m = 100 - 75 + 75 * c.total() * filled // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in split(text) if c[t])
            if score:
                found.append((-score, doc is None, doc))
        yield from ((item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(found)[:top], 1))


def test_search_equals_plain_scores(spark, rows, monkeypatch):
    rng = random.Random(4)
    common = words(rng, 6)
    queries = [(i, " ".join(common[:rng.randrange(7)] + words(rng, rng.randrange(9)) * rng.choice([1, 1, 2]))) for i in range(40)]
    queries += [(50, None), (51, "?!"), (52, "absent"), (53, "BA ba Ba ba"), (54, spaced(rng, words(rng, 900)))]
    want = sorted(plain_search(rows, queries, 7))
    table = spark.createDataFrame(queries, "item_id int, text string").withColumn("doc", F.lit(1))
    for at_once in (20_000, 300):
        monkeypatch.setattr("cordon.llm.lexical_search.TERMS_AT_ONCE", at_once)
        assert sorted(map(tuple, best_documents(frame(spark, rows), table, top=7).collect())) == want


def test_shared_sums_are_computed_once():
    queries = [[b"a", b"b", b"c", b"x"], [b"a", b"b", b"c", b"y"], [b"a", b"b", b"z", b"z"]]
    graph = QueryGraph(queries)
    values = np.random.default_rng(1).integers(0, 9, (len(graph.vocabulary), 5))
    want = [sum(values[graph.vocabulary[t]] for t in q) for q in queries]
    assert (graph.scores(values) == want).all()
    assert graph.size > len(graph.vocabulary) and sum(map(len, graph.queries)) < sum(map(len, queries))


def test_wavelet_matrix_counts_and_finds():
    symbols = np.random.default_rng(3).integers(0, 4, 1000).astype(np.uint8)
    matrix, stops = WaveletMatrix(symbols, 2), np.arange(1001)
    for symbol in range(4):
        counts = np.append(0, np.cumsum(symbols == symbol))
        assert (matrix.rank(symbol, stops) == counts).all()
        assert (matrix.behind(symbol, np.arange(counts[-1] + 1)) == np.append(0, np.flatnonzero(symbols == symbol) + 1)).all()


def plain_middle(doc, text):
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc, len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return doc, len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc, len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_fill_in_middle_equals_cutting_token_lists_and_can_be_undone(spark, rows):
    made = fill_in_middle(frame(spark, rows))
    got = made.withColumn("text", restored_text(F.col("output"), F.col("form"))).collect()
    assert Counter(tuple(r)[:-1] for r in got) == Counter(plain_middle(*r) for r in rows)
    assert Counter((r.doc_id, r.text) for r in got) == Counter((d, t or "") for d, t in rows)
    assert {r.form for r in got} == {"plain", "spm", "psm"}


@pytest.mark.parametrize("work", [remove_copied_passages, fill_in_middle])
def test_empty_tables_give_empty_results(spark, work):
    assert work(frame(spark, [])).count() == 0


def test_searching_an_empty_table_or_with_no_query_finds_nothing(spark):
    some = spark.createDataFrame([(1, "ba")], "item_id long, text string")
    assert best_documents(frame(spark, []), some).count() == 0
    assert best_documents(frame(spark, [(1, "ba")]), some.where("false")).count() == 0
