"""Importance weights and the draw against a plain computation on whole texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from clickcredit.llm import importance_sampling as sampling

ODD = [None, "", "\n\n", " .. \n !", "one", "One\nTWO", "é\nÉ x1\r\ny", "word " * 30_000]
DOCS = "doc_id long, text string, weight string, `key` string"


def random_text(seed: int) -> str:
    pick = random.Random(seed)
    lines = [" ".join(pick.choices("alpha beta gamma delta Eps, zeta".split(), k=pick.randrange(9))) for _ in range(pick.randrange(12))]
    return "\n".join([*lines, "a line that all documents share"])


def brute_features(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def brute_draw(docs, target, buckets=10_000):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    corpus = Counter(bucket(f) for _, t in docs for f in brute_features(t))
    wanted = Counter(bucket(f) for t in target for f in brute_features(t))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        found = brute_features(text)
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
            for b in map(bucket, found)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    long_enough = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(long_enough[: 25 * len(long_enough) // 100]):
        row[4] = place + 1
    return sorted(map(tuple, rows), key=lambda r: r[0])


@pytest.mark.parametrize("most_shared", [0, 3, 100_000])
def test_draw_equals_brute_force(spark, most_shared):
    docs = list(enumerate([*ODD, *(random_text(i) for i in range(150)), *[random_text(0)] * 5]))
    target = ["alpha beta gamma delta", None, "zeta\nzeta"]
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], DOCS)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    weighted = sampling.importance_weights(frame, wanted, most_shared=most_shared)
    got = sorted(map(tuple, sampling.draw(weighted).collect()))
    assert got == brute_draw(docs, target)


def test_no_documents_and_no_target(spark):
    empty, text = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b " * 20, "", "")], DOCS)
    assert sampling.draw(sampling.importance_weights(empty, text)).count() == 0
    assert sampling.draw(sampling.importance_weights(text, empty)).count() == 1


def test_repeated_rows_and_null_keys_are_drawn_row_by_row(spark):
    rows = [(None, 50, 5), (None, 50, 5), *[(3, 50, 9)] * 6, (4, 10, 0)]
    drawn = sampling.draw(spark.createDataFrame(rows, "doc_id long, n_features long, weight long"), percent=50).collect()
    assert len(drawn) == len(rows)
    assert sorted(r.rank for r in drawn if r.rank) == [1, 2, 3, 4]
