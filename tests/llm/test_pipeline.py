"""The corpus pipeline's stages, each on what the one before it kept."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cordon.sources import tables


@pytest.fixture(scope="module")
def stages(spark, data_dir, tmp_path_factory):
    """The documents before the first stage and after each one."""
    root = os.path.join(data_dir, "sf0.01")
    docs = [tables.read_table(spark, root, "documents")]
    folder = tmp_path_factory.mktemp("stages")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs[-1], root).write.parquet(f"{folder}/{name}")
        docs.append(spark.read.parquet(f"{folder}/{name}"))
    return docs


def test_toxic_documents_go_and_others_stay(spark, data_dir, stages):
    toxic = {r.doc_id: r.toxic for r in tables.read_table(spark, os.path.join(data_dir, "sf0.01"), "labels").collect()}
    before, after = ({r.doc_id for r in docs.select("doc_id").collect()} for docs in stages[:2])
    gone = before - after
    assert after < before
    assert not any(toxic.get(i) == 0 for i in gone)
    # Some languages have one or two labelled toxic texts only, too few to learn their words from.
    assert sum(toxic.get(i) == 1 for i in gone) > sum(toxic.values()) / 2


def test_stages_on_documents_keep_their_columns_and_lengths(stages):
    for docs in stages[1:5]:
        assert docs.columns == stages[0].columns
    for docs in (stages[2], stages[4]):
        assert docs.where("text is not null and n_chars != length(text)").isEmpty()


def test_later_stages_add_no_document(stages):
    for before, after in zip(stages[1:4], stages[2:5], strict=True):
        assert after.select("doc_id").exceptAll(before.select("doc_id")).isEmpty()


def test_one_of_equal_texts_stays(stages):
    full = stages[3].where(F.length(F.trim("text")) > 0)
    assert full.groupBy("text").count().where("count > 1").isEmpty()
    assert stages[2].select("text").where(F.length(F.trim("text")) > 0).distinct().count() >= full.count()


def test_secrets_are_masked_and_documents_stay(spark, stages):
    key = "AKIA" + "Q7ZK" * 4  # made up for the test
    rows = [{"doc_id": 1, "text": f"the key {key} opens it"}, {"doc_id": 2, "text": "nothing to hide"}, {"doc_id": 3, "text": None}]
    docs = spark.createDataFrame([tuple(r.get(c) for c in stages[0].columns) for r in rows], stages[0].schema)
    masked = {r.doc_id: r.text for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert key not in masked[1] and masked[1].startswith("the key ") and masked[1].endswith(" opens it")
    assert (masked[2], masked[3]) == ("nothing to hide", None)
    assert stages[4].count() == stages[3].count()


def test_every_document_is_packed_without_gaps(stages):
    packed = stages[5]
    assert packed.select("doc_id").distinct().count() == stages[4].select("doc_id").distinct().count()
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.where(f"n != end or n > {corpus_pipeline.SEQUENCE_TOKENS}").isEmpty()
