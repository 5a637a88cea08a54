"""The corpus pipeline on small tables with NULL and repeated ids."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(spark):
    # Texts and keys made up for this test.
    choice = random.Random(8)
    prose = lambda: " ".join(choice.choices("the river ran past old stones and a quiet mill where people met on market days to talk about rain".split(), k=120)) + "."
    secret = lambda k: f"{prose()} token = \"{k:020x}\" and some.person{k}@mail.example.com"
    copies = prose()
    texts = [secret(k) for k in range(40)] + [copies, copies, copies, None, "", ""]
    ids = [None, 7, 7, *range(100, 137), 3, None, 3, 4, 5, 5]
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in zip(ids, texts, strict=True)], COLUMNS)


def test_secrets_of_documents_without_an_id_are_masked(spark, documents):
    masked = corpus_pipeline.mask_found_secrets(spark, documents, "")
    assert masked.columns == documents.columns and masked.count() == documents.count()
    assert masked.where(F.col("text").rlike("token = .[0-9a-f]{20}")).count() == 0
    assert masked.where(F.contains("text", F.lit("[SECRET]"))).count() == 40


def test_one_copy_stays_whatever_its_id(spark, documents):
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert kept.count() == 42  # the texts with secrets, one copy, and one text without words
    assert kept.where(F.contains("text", F.lit("token"))).count() == 40


def test_rejected_documents_go_one_by_one(spark, scratch):
    choice = random.Random(9)
    good = lambda: " ".join(choice.choices("people met near the mill and talked about rain and bread".split(), k=80))
    bad = lambda: " ".join(choice.choices("$$ 99 ## !! 1234 buy 77 %% 00".split(), k=80))
    rows = [(k, good() if k % 2 else bad(), "en", "s", 1) for k in range(200)] + [(None, good(), "en", "s", 1), (None, bad(), "en", "s", 1), (1, bad(), "en", "s", 1)]
    docs = spark.createDataFrame(rows, COLUMNS)
    spark.createDataFrame([(k, k % 2, 0) for k in range(2, 160)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, scratch)
    assert kept.where("text LIKE '%$$%'").count() == 0 and kept.where("doc_id IS NULL").count() == 1 and kept.count() == 101


def test_every_stage_takes_an_empty_table(spark, documents, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    empty = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).count() == 0


def test_all_documents_pass_whole_through_the_run(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    assert 0 < out.count() <= spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert {"doc_id", "pieces"} <= set(out.columns)
