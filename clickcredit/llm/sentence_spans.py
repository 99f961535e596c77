"""Removal of passages that repeat across documents, found by runs of sentences.

Every run of several consecutive sentences is hashed, and of fewer where they
hold enough words. Runs are joined over all documents, the first document to
hold a run keeps it, and in all others the sentences that the run covers are
removed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import read_table, stored

#: Consecutive sentences in a run and the words they need to count as a passage, and the words with which fewer do.
RUN_SENTENCES, RUN_WORDS, SHORT_RUN_WORDS = 4, 12, 20
#: Sentences are also cut at clause marks, so a passage within a long sentence is found.
SENTENCE_END = re.compile(r"[.,;:!?]+\s+|\s*\n\s*")
#: Sentences of more words are cut further, at least once in every ``CUT_WORDS`` words.
LONG_WORDS, CUT_WORDS = 16, 8
WORD = re.compile(r"\S+")
#: Odd factor between the places of a run's hash, and its inverse.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
CLEANED = "text string, n_sentences int, n_removed int"


def sentence_cuts(text: str) -> list[int]:
    """Start of each sentence, and the text's end.

    Long sentences are cut before the word with the smallest hash of every few
    words. So equal words are cut alike, whatever stands around them.
    """
    cuts = [0]
    for end in (*(m.end() for m in SENTENCE_END.finditer(text)), len(text)):
        if end - cuts[-1] > 2 * LONG_WORDS:
            words = text[cuts[-1] : end].split()
            if len(words) > LONG_WORDS:
                hashes = [xxhash.xxh3_64_intdigest(w) for w in words]
                least = [min(hashes[i : i + CUT_WORDS]) for i in range(len(words) - CUT_WORDS + 1)]
                places = [m.start() for m in WORD.finditer(text, cuts[-1], end)]
                chosen = {hashes.index(x, i) for i, x in enumerate(least)}
                cuts += [places[i] for i in sorted(chosen) if i]
        if end > cuts[-1]:
            cuts.append(end)
    return cuts


def sentence_runs(text: str) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """(start of each sentence and the text's end, first sentence, end and hash of each run).

    Runs are the shortest passages from each sentence on and up to each sentence,
    so they cover every sentence of any longer passage.
    """
    cuts = sentence_cuts(text)
    pieces = [text[a:b].strip() for a, b in zip(cuts, cuts[1:], strict=False)]
    n = len(pieces)
    words = np.cumsum([0, *(len(p.split()) for p in pieces)])
    at = np.arange(n + 1)
    ends = np.minimum(
        np.searchsorted(words, words + SHORT_RUN_WORDS),
        np.maximum(at + RUN_SENTENCES, np.searchsorted(words, words + RUN_WORDS)),
    )
    starts = np.maximum(
        np.searchsorted(words, words - SHORT_RUN_WORDS, "right"),
        np.minimum(at - RUN_SENTENCES + 1, np.searchsorted(words, words - RUN_WORDS, "right")),
    ) - 1
    onward, back = ends <= n, starts >= 0
    runs = np.unique(np.concatenate([at[onward] * (n + 1) + ends[onward], starts[back] * (n + 1) + at[back]]))
    first, end = np.divmod(runs, n + 1)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(p) for p in pieces), np.uint64, n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _powers(FACTOR, n), out=sums[1:])
    return cuts, first, end, ((sums[end] - sums[first]) * _powers(INVERSE, n + 1)[first]).view(np.int64)


def _powers(factor: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``factor``, from 1 on, modulo 2 ** 64."""
    return np.cumprod(np.array([1, *[factor] * (count - 1)][:count], np.uint64))


def _distinct_runs(texts: pa.Array) -> pa.Array:
    rows = [np.unique(sentence_runs(t.as_py() or "")[3]) for t in texts]
    return pa.array(rows, pa.list_(pa.int64()))


def remove_runs(text: str, held_elsewhere: np.ndarray) -> tuple[str, int, int]:
    """(text left, sentences, sentences removed) without runs held elsewhere or repeated in the text."""
    cuts, first, end, runs = sentence_runs(text)
    n = len(cuts) - 1
    repeated = np.ones(len(runs), bool)
    repeated[np.unique(runs, return_index=True)[1]] = False
    found = repeated | np.isin(runs, held_elsewhere)
    covered = np.bincount(first[found], minlength=n + 1) - np.bincount(end[found], minlength=n + 1)
    removed = np.cumsum(covered)[:-1] > 0
    if not removed.any():
        return text, n, 0
    return "".join(text[cuts[i] : cuts[i + 1]] for i in np.flatnonzero(~removed)), n, int(removed.sum())


def _cleaned(texts: pa.Array, runs: pa.Array) -> pa.Array:
    rows = []
    for text, held in zip(texts, runs, strict=True):
        rows.append(remove_runs(text.as_py() or "", np.array(held.as_py() or [], np.int64)))
    columns = list(zip(*rows, strict=True)) or [()] * 3
    return pa.StructArray.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int32(), pa.int32()), strict=True)],
        names=["text", "n_sentences", "n_removed"],
    )


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_sentences, n_removed) for ``docs`` (doc_id, text).

    The document with the smallest id keeps a repeated run, at its first place
    there. Null texts count as empty. Exact copies lose all text but what is in
    no run, such as texts of a few words, which stay whole. Parts of long
    sentences count as sentences.
    """
    docs = docs.select("doc_id", "text")
    find = F.arrow_udf(_distinct_runs, "array<long>")
    runs = stored(docs.select("doc_id", find("text").alias("runs")), "runs").select("doc_id", F.explode("runs").alias("run"))
    spread = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = stored(spread.where("first < last").select("run", "first"), "repeated")
    held = runs.join(repeated, "run").where("doc_id != first").groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    clean = F.arrow_udf(_cleaned, CLEANED)
    return docs.join(held, "doc_id", "left").select("doc_id", clean("text", "runs").alias("c")).select("doc_id", "c.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return remove_repeated_spans(read_table(spark, folder, "documents"))
