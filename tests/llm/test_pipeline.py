"""The corpus pipeline on small rows, odd ones included."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from clickcredit.llm import compression_quality

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "src0", len(t or "")) for i, t in rows], DOCS)


def test_one_document_of_each_group_stays(spark):
    rows = [(0, words(1, 50)), (1, words(1, 50)), (2, words(2, 50)), (2, words(2, 50)), (3, None), (4, "")]
    rows += [(None, words(3, 50)), (None, words(3, 50)), (None, words(4, 50))]
    left = corpus_pipeline.keep_one_of_each_group(spark, frame(spark, rows), "").collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in left) == [
        (False, 0), (False, 2), (False, 3), (False, 4), (True, 0), (True, 0)
    ]


def test_redacted_documents_keep_their_columns(spark):
    # The credential is made up for the test.
    docs = frame(spark, [(0, "password = abcdefgh12345 end"), (1, None), (2, "plain text")])
    clean = corpus_pipeline.redact_secrets(spark, docs, "")
    rows = {r.doc_id: r for r in clean.collect()}
    assert clean.columns == docs.columns
    assert "abcdefgh12345" not in rows[0].text and rows[0].text.endswith(" end")
    assert rows[0].n_chars == len(rows[0].text) and rows[1].text is None and rows[2].text == "plain text"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_pipeline_from_documents_to_tokens(spark, tmp_path):
    good = [(i, words(i, 60)) for i in range(0, 300, 2)]
    bad = [(i, " ".join(f"{w}***" for w in words(i, 60).split())) for i in range(1, 300, 2)]
    frame(spark, [*good, *bad]).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(r.doc_id % 2 == 0 for r in rows) >= 0.95 * len(rows) > 0
    assert all(len(r.ids) == len(r.starts) == len(r.ends) > 2 for r in rows)


def test_rejected_documents_go_and_all_others_stay(spark, tmp_path):
    texts = [(i, words(i, 60) if i % 2 else " ".join(f"{w}***" for w in words(i, 60).split())) for i in range(200)]
    docs = frame(spark, [*texts, (200, None), (201, ""), (201, ""), (None, words(301, 60))])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    judged = compression_quality.document_quality(spark, str(tmp_path)).where("predicted = 1")
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect())
    assert ids == sorted((r.doc_id is None, r.doc_id or 0) for r in judged.collect())
    assert {i for _, i in ids} >= set(range(1, 200, 2)) and (True, 0) in ids
    assert corpus_pipeline.keep_good(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_sampled_documents_are_unchanged_and_have_words(spark):
    rows = [(i, words(i, 40)) for i in range(300)] + [(300, None), (301, ""), (302, " "), (5, words(5, 40)), (None, words(9, 40))]
    docs = frame(spark, rows)
    mixed = corpus_pipeline.sample_mix(spark, docs, "")
    left = [tuple(r) for r in mixed.collect()]
    assert mixed.columns == docs.columns and left
    assert set(left) <= {tuple(r) for r in docs.where("doc_id IS NULL OR doc_id < 300").collect()}
    # Repeated rows share their fate.
    assert sum(r[0] == 5 for r in left) in (0, 2)
    assert corpus_pipeline.sample_mix(spark, docs.limit(0), "").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_every_document_is_encoded(spark):
    texts = [(0, "two words"), (1, None), (2, ""), (2, ""), (None, "é😀"), (3, "x" * 50_000)]
    rows = corpus_pipeline.encode(spark, frame(spark, texts).withColumnRenamed("lang", "ids"), "").collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.ends[-1]) for r in rows) == [
        (False, 0, 9), (False, 1, 0), (False, 2, 0), (False, 2, 0), (False, 3, 50_000), (True, 0, 6)
    ]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_pipeline_over_no_documents(spark, tmp_path):
    frame(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
