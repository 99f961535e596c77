"""Sketches of sentences against plain sets."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from clickcredit.llm import paragraph_sketch


def sentences(text: str | None) -> set[str]:
    return set(re.split(r"[.!?]+\s+|\n+", text or "")) - {""}


def alike(a: str | None, b: str | None) -> float:
    both = sentences(a) | sentences(b)
    return len(sentences(a) & sentences(b)) / len(both) if both else 1.0


def test_likeness_matches_plain_sets_for_texts_of_all_sizes(spark):
    pick = random.Random(5)
    pool = [f"sentence {i}" for i in range(900)]
    # Neighbours share nearly all, some or no sentences, and differ in length by up to a thousand times.
    texts = [None, "", " ", "one", "x" * 50_000, "one", "one. one. one. two"]
    for size in (1, 900, 2, 300, 299, 40, 640, 7, 13, 700, 0, 60):
        start = pick.choice([0, 0, 100])
        texts.append(". ".join(pool[start : start + size]))
    docs = spark.createDataFrame([(i, t, "src0") for i, t in enumerate(texts)], "doc_id long, text string, sketch string")
    rows = {r.doc_id: r for r in paragraph_sketch.compare_with_edits(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        after, text = texts[i - 1] or "", text or ""
        half = len(text) // 2
        assert rows[i].near_next == pytest.approx(alike(text, after)), i
        assert rows[i].near_edited == pytest.approx(alike(text, text[: len(text) - half] + after[:half])), i


def test_stored_sketches_are_subtracted_without_their_texts(spark, scratch):
    kept = [f"sentence {i}" for i in range(400)]
    texts = [". ".join(kept), ". ".join([*kept[:200], "new", *kept[201:]]), ". ".join([*kept, *(f"more {i}" for i in range(9))])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    paragraph_sketch.compare_with_edits(docs).select("doc_id", "sketch").write.parquet(f"{scratch}/sketches")
    stored = spark.read.parquet(f"{scratch}/sketches")
    first = stored.where("doc_id = 0").select(F.col("sketch").alias("first"))
    pairs = stored.join(F.broadcast(first))
    told = pairs.select("doc_id", paragraph_sketch.difference(F.col("first"), F.col("sketch")).alias("told"))
    found = {r.doc_id: sorted(e.number for table in r.told for e in table) for r in told.collect()}
    assert found == {0: [], 1: [-1, 1], 2: [-1] * 9}
    told = told.where("doc_id = 1").select(F.explode(F.flatten("told")).alias("entry")).select("entry.*")
    expected = {
        number: spark.range(1).select(paragraph_sketch.digests(F.lit(text))[0]).first()[0]
        for number, text in ((1, kept[200]), (-1, "new"))
    }
    assert {r.number: r.digest for r in told.collect()} == expected


def test_equal_sentences_have_equal_fingerprints(spark):
    docs = spark.createDataFrame([(1, "a. b. c"), (1, "a. b. c"), (2, "a. b. d"), (3, None)], "doc_id long, text string")
    names = [r.fingerprint for r in paragraph_sketch.compare_with_edits(docs).orderBy("doc_id").collect()]
    assert names[0] == names[1] and len(set(names)) == 3 and all(re.fullmatch("[0-9a-f]{32}", n) for n in names)
