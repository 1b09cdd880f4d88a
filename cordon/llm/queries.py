"""The operators with production parameters over the tables of a landing root."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon.llm import importance, quality_rules, toxicity
from cordon.llm.byte_pairs import decode_ids, encode_texts
from cordon.llm.copied_passages import remove_copied_passages
from cordon.llm.fill_middle import fill_in_middle, restored_text
from cordon.llm.lexical_search import best_documents
from cordon.llm.main_text import main_texts
from cordon.llm.near_copies import near_copies
from cordon.llm.packing import pack_documents
from cordon.llm.repeated_lines import remove_repeated_passages
from cordon.llm.secret_scan import KINDS, secret_spans
from cordon.llm.vector_links import near_vectors
from cordon.sources.tables import read_table

TOXIC_FROM = 0.7  # the score from which a text counts as toxic


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _hex_digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents less the passages that an earlier document has already."""
    return remove_repeated_passages(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, and where they stand."""
    found = read_table(spark, root, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        _hex_digest(listed(known)).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn so that the sample reads like those labelled as good."""
    docs = read_table(spark, root, "documents")
    return importance.resample(docs, importance.target_texts(docs, read_table(spark, root, "labels")))


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more."""
    return near_vectors(read_table(spark, root, "embeddings"), least=0.95)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_copies(read_table(spark, root, "documents"), words=3, percent=85, chunks=8, width=8)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    held_out = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where documents stand in sequences of 2,048 tokens, with checksums of their ids."""
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    packed = pack_documents(read_table(spark, root, "documents"), tokenizer, size=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, and whether fixed and learned quality rules keep it."""
    docs = read_table(spark, root, "documents")
    rules = quality_rules.fit_rules(docs, read_table(spark, root, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return quality_rules.text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & quality_rules.rules_column(rules)).alias("kept"))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to byte-pair ids and decoded again, as digests."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = decode_ids(encode_texts(read_table(spark, root, "documents"), vocabulary), vocabulary)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _hex_digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item, to see which of them a corpus holds already."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), top=10)


def uncopied_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents less every passage of 35 words or more that occurs twice, as digests."""
    left = remove_copied_passages(read_table(spark, root, "documents"), least_words=35)
    return left.select("doc_id", "n_words", "n_removed", _hex_digest(F.col("kept")).alias("kept_sha256"))


def middle_filling(spark: SparkSession, root: str) -> DataFrame:
    """Documents rearranged for filling in the middle and put together again, as digests."""
    made = fill_in_middle(read_table(spark, root, "documents"), seed=42, percent=50, suffix_first=80)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", _hex_digest(F.col("output")).alias("output_sha256"),
        _hex_digest(restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"))
