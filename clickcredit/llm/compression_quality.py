"""Text quality judged by how well it compresses next to good and to bad labelled text.

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad. A text like the good samples shrinks more with the first.
The difference of the two compressed sizes, divided by their sum and a constant,
is turned into a probability by a logistic curve fitted on other labelled texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import read_table

#: Labelled documents of each class from which the two dictionaries are built.
DICTIONARY_DOCUMENTS = 2_000
#: Labelled documents, not used for the dictionaries, on which the curve is fitted.
CALIBRATION_DOCUMENTS = 4_000
#: The documents' text is cut into pieces of this many characters; so many pieces
#: of each class, spread over all of them, go to the Spark driver.
PIECE_CHARACTERS, PIECES = 1_000, 3_000
DICTIONARY_BYTES = 110_000
LEVEL = 3
#: Added to the sum of both sizes, so that a few bytes say little about a text that shrinks to almost nothing.
DAMPING_BYTES = 400
#: Documents scoring at least this are predicted to be good.
GOOD_FROM = 0.3


def held_out(doc_id: Column) -> Column:
    """Documents kept out of training: crc32 of the id, as text, divisible by 5."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and of bad text, and the logistic curve over their difference."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def compressors(self):
        from zstandard import ZstdCompressionDict, ZstdCompressor

        made = []
        for data in (self.good, self.bad):
            if not data:
                made.append(ZstdCompressor(level=LEVEL, write_content_size=False))
                continue
            words = ZstdCompressionDict(data)
            words.precompute_compress(level=LEVEL)
            made.append(ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False))
        return made

    def score(self, difference: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.intercept + self.slope * difference))))


_compressors: dict[tuple[bytes, bytes], list] = {}


def size_difference(text: str, model: QualityModel) -> float:
    """(bad size - good size) / (bad size + good size + damping), each compressed with that dictionary."""
    key = (model.good, model.bad)
    if key not in _compressors:
        _compressors[key] = model.compressors()
    good, bad = (len(c.compress(text.encode())) for c in _compressors[key])
    return (bad - good) / (bad + good + DAMPING_BYTES)


def _per_text(model: QualityModel, finish):
    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([finish(size_difference(t.as_py() or "", model)) for t in texts], pa.float64())

    return of


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that ``text`` is good. Null texts count as empty; every text gets a score."""
    return _per_text(model, model.score)(text)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Held-out documents are never used. Training takes a bounded sample of the
    others, the labelled documents whose hashed ids are smallest. Unless both
    classes are among those on which the curve is fitted, nothing tells them
    apart, and every text scores 0.5.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    order = [F.xxhash64("doc_id"), "doc_id"]
    even = F.xxhash64("doc_id", F.lit("part")) % 2 == 0
    sample = None
    for quality in (0, 1):
        rows = usable.where((F.col("quality") == quality) & even).orderBy(*order).limit(DICTIONARY_DOCUMENTS)
        sample = rows if sample is None else sample.union(rows)
    texts = docs.select("doc_id", "text").where("text != ''")
    pieces = (
        texts.join(F.broadcast(sample), "doc_id")
        .select("quality", "text", F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(PIECE_CHARACTERS))).alias("at"))
        .select("quality", F.substring("text", F.col("at"), F.lit(PIECE_CHARACTERS)).alias("piece"))
        .withColumn("order", F.xxhash64("piece"))
    )
    dictionaries = []
    for quality in (1, 0):
        found = pieces.where(F.col("quality") == quality).orderBy("order", "piece").limit(PIECES).collect()
        dictionaries.append(_dictionary([r.piece.encode() for r in found]))
    model = QualityModel(*dictionaries)

    rest = usable.where(~even).orderBy(*order).limit(CALIBRATION_DOCUMENTS)
    raw = _per_text(model, float)
    points = texts.join(F.broadcast(rest), "doc_id").select(raw("text").alias("x"), "quality").collect()
    if len({p.quality for p in points}) < 2:
        return model
    slope, intercept = fit_logistic([p.x for p in points], [p.quality for p in points])
    return QualityModel(model.good, model.bad, slope, intercept)


def _dictionary(pieces: list[bytes]) -> bytes:
    """A dictionary trained on ``pieces``, or the pieces themselves where they are too few for that."""
    from zstandard import ZstdError, train_dictionary

    size = min(DICTIONARY_BYTES, sum(map(len, pieces)) // 3)
    try:
        return train_dictionary(size, pieces).as_bytes()
    except (ZstdError, ValueError):
        return b"".join(pieces)[:DICTIONARY_BYTES]


def fit_logistic(xs: list[float], ys: list[int]) -> tuple[float, float]:
    """(slope, intercept) of the logistic curve of ``ys`` over ``xs``, by Newton steps with a small ridge."""
    import numpy as np

    x = np.stack([np.asarray(xs, float), np.ones(len(xs))], 1)
    scale = np.array([max(float(np.std(x[:, 0])), 1e-9) if len(xs) else 1.0, 1.0])
    x, y, w = x / scale, np.asarray(ys, float), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (y - p) - 1e-2 * w)
        w = w + step
        if np.abs(step).max() < 1e-9:
            break
    w = w / scale
    return float(w[0]), float(w[1])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction of every document, by a model trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
