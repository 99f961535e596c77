"""Sentence spans and quality scores against plain versions of the same rules."""

from __future__ import annotations

import random
import zlib

import pytest
from zstandard import ZstdCompressionDict, ZstdCompressor

from clickcredit.llm import compression_quality, sentence_spans


def passages(pieces: list[str]) -> set[tuple[int, int]]:
    """The shortest passages from each sentence on and up to each sentence, found by trying all."""

    def long_enough(a: int, b: int) -> bool:
        words = sum(len(p.split()) for p in pieces[a:b])
        return words >= 20 or (b - a >= 4 and words >= 12)

    n = len(pieces)
    onward = {(a, next((b for b in range(a, n + 1) if long_enough(a, b)), None)) for a in range(n)}
    back = {(next((a for a in range(b, -1, -1) if long_enough(a, b)), None), b) for b in range(n + 1)}
    return {run for run in onward | back if None not in run}


def without_repeats(texts: dict[int, str]) -> dict[int, str]:
    first, split = {}, {}
    for doc in sorted(texts):
        cuts = sentence_spans.sentence_cuts(texts[doc])
        split[doc] = [texts[doc][a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        for run in sorted(passages([p.strip() for p in split[doc]])):
            first.setdefault(tuple(p.strip() for p in split[doc][slice(*run)]), (doc, run))
    left = {}
    for doc, pieces in split.items():
        gone = set()
        for run in passages([p.strip() for p in pieces]):
            if first[tuple(p.strip() for p in pieces[slice(*run)])] != (doc, run):
                gone |= set(range(*run))
        left[doc] = "".join(p for i, p in enumerate(pieces) if i not in gone)
    return left


def test_repeated_spans_match_brute_force(spark):
    pick = random.Random(4)
    pool = [" ".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.choice([1, 2, 5, 9, 24]))) for _ in range(40)]
    texts = {}
    for doc in range(60):
        at = [pick.randrange(len(pool)) for _ in range(pick.randrange(6))]
        # Stretches of the pool in its order, so documents share passages of different length.
        texts[doc] = "".join(pool[i] + pick.choice([". ", ", ", "\n"]) for a in at for i in range(a, min(a + pick.randrange(1, 8), len(pool))))
    expected = without_repeats(texts)
    assert sum(expected[d] != texts[d] for d in texts) > 20
    rows = sentence_spans.remove_repeated_spans(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == expected
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sentence_spans.remove_repeated_spans(empty).collect() == []


def test_quality_scores_match_plain_compression(spark, tmp_path):
    pick = random.Random(2)
    texts = {i: " ".join(pick.choices(["lorem", "ipsum", "dolor", "sit"] if i % 2 else ["buy", "now", "free", "!!!"], k=60)) for i in range(200)}
    texts |= {200: None, 201: "", 202: "x" * 300_000}
    spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()], "doc_id long, text string, score double").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    model = compression_quality.train_quality_model(docs, labels)

    def size(text: str, words: bytes) -> int:
        made = ZstdCompressor(level=3, dict_data=ZstdCompressionDict(words), write_content_size=False)
        return len(made.compress(text.encode()))

    rows = {r.doc_id: r for r in compression_quality.document_quality(spark, str(tmp_path)).collect()}
    assert set(rows) == set(texts)
    for i, row in rows.items():
        good, bad = size(texts[i] or "", model.good), size(texts[i] or "", model.bad)
        assert row.score == pytest.approx(model.score((bad - good) / (bad + good + 400)), abs=1e-3)
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and row.predicted == (row.score >= 0.3)
