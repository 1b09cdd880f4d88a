"""From raw documents to packed training sequences.

Five stages run one after another: toxic documents go, passages that repeat across documents are
kept once, one document of each group of near copies stays, secrets are masked, and what is left
is packed into sequences. Each stage works on all that the one before it kept, and its result
is written as Parquet, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon import session
from cordon.llm import toxicity
from cordon.llm.near_copies import near_copies
from cordon.llm.packing import pack_documents
from cordon.llm.queries import TOXIC_FROM, tokenizer_file
from cordon.llm.repeated_lines import remove_repeated_passages
from cordon.llm.secret_scan import redact_secrets
from cordon.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` set to the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` less those whose toxicity score reaches ``TOXIC_FROM``; null and empty texts stay."""
    labels = read_table(spark, root, "labels").where(~toxicity.held_out(F.col("doc_id")))
    model = toxicity.fit_toxicity(docs, labels)
    toxic = toxicity.toxicity_scores(docs, model).where(F.col("score") >= TOXIC_FROM).select("doc_id")
    return docs.join(toxic.distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` less passages that other documents have; a document with nothing else goes."""
    blank = F.coalesce(F.trim("text") == "", F.lit(True))
    left = remove_repeated_passages(docs.withColumn("_was_blank", blank))
    return _measured(left.where(F.col("_was_blank") | ~blank).drop("_was_blank"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles; a repeated row stays once."""
    copies = near_copies(docs, words=5, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with secrets in their texts masked; every document stays."""
    return _measured(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each piece of each document, and its place in sequences of ``SEQUENCE_TOKENS`` tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode(), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near copies", keep_one_of_each),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a landing root."""
    docs = read_table(spark, root, "documents")
    folder = session.work_folder(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
