"""Draws documents whose words resemble a target collection, by hashed word-pair importance weights.

Features are single words and pairs of neighbouring words, hashed into buckets.
A bucket's gain says how much more often the target has it than the corpus; a
document's weight is the mean gain of its features, and random noise on the
weights turns "take the highest" into a draw without replacement.

Texts repeat most of their lines across documents, so newlines cut them into
segments. Each distinct line is hashed once and its counts are multiplied by its
occurrences; pairs that reach over a line end belong to no line and are counted
with their document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.common import frequent_from, read_table, stored

#: Digits, letters without case and all bytes of other alphabets form words; the rest separates them.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
BUCKETS = 10_000
#: Most lines whose gains are broadcast, 24 bytes each.
MOST_SHARED = 100_000
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def feature_buckets(found: list[bytes], buckets: int = BUCKETS) -> list[int]:
    """Buckets of all words and of all pairs of neighbours, joined by one space."""
    single = [crc32(w) for w in found]
    pairs = [crc32(w, crc32(b" ", before)) for before, w in zip(single, found[1:])]
    return [c % buckets for c in single + pairs]


def line_key(line: str) -> bytes:
    return blake2b(line.encode(), digest_size=16).digest()


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the length of each row's list."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), lengths


def hashed_lines(texts: Column, docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(key, n_times, buckets) of every distinct line that has words."""
    lines = docs.select(F.explode(F.split(texts, "\n", -1)).alias("line")).groupBy("line").count()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(line, n, words(line)) for line, n in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            rows = [(line_key(line), n, feature_buckets(found, buckets)) for line, n, found in rows if found]
            kinds = {"key": pa.binary(), "n_times": pa.int64(), "buckets": pa.list_(pa.int32())}
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())]
            yield pa.RecordBatch.from_arrays(columns, names=list(kinds))

    return lines.mapInArrow(features, "key binary, n_times long, buckets array<int>")


def line_ends(text: Column, buckets: int = BUCKETS) -> Column:
    """Struct of a text's lines that have words (key to occurrences) and of the buckets of pairs across line ends."""

    @F.arrow_udf("lines map<binary, int>, crossing array<int>")
    def cut(texts: pa.Array) -> pa.Array:
        lines, crossing = [], []
        for value in texts:
            keys, across, last = Counter(), [], None
            for line in (value.as_py() or "").split("\n"):
                bare = line.encode().translate(WORD_BYTES).strip()
                if bare:
                    if last is not None:
                        across.append(crc32(last + b" " + bare.split(None, 1)[0]) % buckets)
                    last = bare.rsplit(None, 1)[-1]
                    keys[line_key(line)] += 1
            lines.append(list(keys.items()))
            crossing.append(across)
        columns = [pa.array(lines, pa.map_(pa.binary(), pa.int32())), pa.array(crossing, pa.list_(pa.int32()))]
        return pa.StructArray.from_arrays(columns, names=["lines", "crossing"])

    return cut(text)


def bucket_totals(lines: DataFrame, crossing: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Features in each bucket; one sum for each bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            values, lengths = _flat(batch.column("buckets"))
            times = np.repeat(batch.column("n_times").to_numpy(), lengths)
            totals += np.bincount(values, times, buckets).astype(np.int64)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], names=["bucket", "n"])

    rows = crossing.select(F.lit(1).cast("long").alias("n_times"), F.col("crossing").alias("buckets"))
    both = lines.select("n_times", "buckets").union(rows)
    sums = both.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    found = {r.bucket: r.n for r in sums}
    return [found.get(b, 0) for b in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of smoothed target and corpus shares, rounded down."""
    n, all_corpus, all_target = len(corpus), float(sum(corpus)), float(sum(target))
    ratios = [(t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n)) for s, t in zip(corpus, target, strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def summed_gains(buckets: Column, gains: np.ndarray) -> Column:
    """Struct of the number of features in a list of buckets and the sum of their gains."""

    @F.arrow_udf("n_features long, gain long")
    def add_up(found: pa.Array) -> pa.Array:
        values, lengths = _flat(found)
        sums = np.concatenate([[0], np.cumsum(gains[values])])
        ends = np.cumsum(lengths, dtype=np.int64)
        columns = [pa.array(lengths, pa.int64()), pa.array(sums[ends] - sums[ends - lengths], pa.int64())]
        return pa.StructArray.from_arrays(columns, names=["n_features", "gain"])

    return add_up(buckets)


def importance_weights(
    docs: DataFrame, target: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text",
    buckets: int = BUCKETS, most_shared: int = MOST_SHARED,
) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, ``n_features`` and ``weight``, both long.

    ``weight`` is the mean gain of the row's features towards the column
    ``text`` of ``target``, rounded down, and 0 without features. Null, empty
    and wordless texts have none. Repeated rows count and are weighed row by
    row; columns not in ``keep`` play no part. Either table may be empty.
    """
    lines = stored(hashed_lines(F.col(text), docs, buckets), "lines")
    # Row numbers hold for later steps only because they are stored.
    rows = stored(
        docs.select(F.struct(*keep).alias("doc"), line_ends(F.col(text), buckets).alias("cut"))
        .select("doc", "cut.*", F.monotonically_increasing_id().alias("row")),
        "line-ends",
    )
    wanted = bucket_totals(
        hashed_lines(F.col(text), target, buckets), target.select(line_ends(F.col(text), buckets).alias("cut")).select("cut.crossing"), buckets
    )
    gains = bucket_gains(bucket_totals(lines, rows, buckets), wanted)

    by_line = lines.select("key", "n_times", summed_gains(F.col("buckets"), gains).alias("of")).select("key", "n_times", "of.*")
    # A line that many documents share would gather them all in one task, so its gain goes to them.
    least = frequent_from(lines, "n_times", most_shared)
    shared = F.broadcast(by_line.where(F.col("n_times") >= least))
    uses = rows.select("row", F.explode("lines").alias("key", "times"))
    met = uses.join(shared, "key").union(
        uses.join(shared.select("key"), "key", "left_anti").join(by_line.where(F.col("n_times") < least), "key")
    )
    in_lines = met.groupBy("row").agg(
        F.sum(F.col("times") * F.col("n_features")).alias("n_in_lines"), F.sum(F.col("times") * F.col("gain")).alias("gain_in_lines")
    )
    total = (
        rows.select("doc", "row", summed_gains(F.col("crossing"), gains).alias("across"))
        .join(in_lines, "row", "left")
        .select(
            "doc",
            (F.col("across.n_features") + F.coalesce("n_in_lines", F.lit(0))).alias("n_features"),
            (F.col("across.gain") + F.coalesce("gain_in_lines", F.lit(0))).alias("gain"),
        )
    )
    mean = F.expr("if(n_features = 0, 0L, (gain - pmod(gain, n_features)) div n_features)")
    return total.select("doc.*", "n_features", mean.alias("weight"))


def draw(
    weighted: DataFrame, key: str = "doc_id", percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """``weighted`` with ``score``, the weight with noise, and ``rank``, the place in the draw or null.

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred are
    drawn, highest scores first and smaller keys first among equal ones. The
    noise depends on the key and the seed only, so a run can be repeated; null
    keys count as empty ones, and come first among equal scores.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    scored = weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))).cast("long"))
    long_enough = F.col("n_features") >= 2 * least_words - 1
    # Scores are whole numbers in a narrow range: one row for each of them is few rows at any size.
    sizes = scored.where(long_enough).groupBy(F.col("score").alias("at")).agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    places = F.broadcast(
        sizes.select(
            "at", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
            F.floor(F.sum("n").over(everything) * percent / 100).alias("most"),
        )
    )
    drawn = scored.where(long_enough).join(places, F.col("score") == F.col("at")).where("before < most")
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(key))
    ranked = drawn.withColumn("rank", place.cast("long"))
    rest = scored.join(places, (F.col("score") == F.col("at")) & long_enough & (F.col("before") < F.col("most")), "left_anti")
    rank = F.when(F.col("rank") <= F.col("most"), F.col("rank")).alias("rank")
    return ranked.select(*scored.columns, rank).union(rest.select(*scored.columns, F.lit(None).cast("long")))


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight, score and place in the draw of every document, towards the benchmark's texts."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return draw(stored(importance_weights(docs, target), "weights"))
