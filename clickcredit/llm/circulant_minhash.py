"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

Two fixed permutations replace the usual many hash functions: the first places
every shingle on a ring, the second, read from that place on, supplies all
signature values, one for each circular shift. Bands of the signature propose
pairs; every link is then confirmed by the exact similarity of the two sets.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import connected_components, read_table, stored

SHINGLE_WORDS = 5
#: Two documents are linked when their sets are at least this similar, in percent.
SIMILAR_PERCENT = 75
RING = 1 << 20
#: A pair at the limit shares no band with probability (1 - 0.75^4)^32, about 5 in a million.
BANDS, ROWS = 32, 4
#: Every shift also gives one bit. Pairs at the limit differ in 64 of the 512 bits on
#: average; more than 100 is over 4.8 standard deviations away.
SHIFTS = 512
MOST_DIFFERENT_BITS = 100

FEATURES = "n_shingles long, set_id binary, bands array<long>, bits array<long>"


@cache
def _rings() -> tuple[np.ndarray, np.ndarray]:
    """The place of each value on the ring, and each place's row of shifted values."""
    random = np.random.Generator(np.random.PCG64(7))
    place = random.permutation(RING)
    ring = random.permutation(RING).astype(np.uint32)
    ring = np.concatenate([ring, ring[: SHIFTS - 1]])
    return place, np.lib.stride_tricks.sliding_window_view(ring, SHIFTS)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of ``text``.

    A to Z are lower-cased and words end at ASCII white space. A text of one to
    four words has its whole sequence as one shingle; one without words has none.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return hashes
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest value over the set for each shift."""
    place, rows = _rings()
    places = place[(shingle_set % np.uint64(RING)).astype(np.int64)]
    smallest = np.full(SHIFTS, RING, np.uint32)
    for i in range(0, len(places), 256):
        np.minimum(smallest, rows[places[i : i + 256]].min(axis=0), out=smallest)
    return smallest


def _features(texts: pa.Array) -> pa.Array:
    factors = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)
    sizes, sets, bands, bits = [], [], [], []
    for text in texts:
        found = shingles(text.as_py() or "")
        sizes.append(len(found))
        sets.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
        if not len(found):
            bands.append([])
            bits.append([])
            continue
        values = signature(found)
        keys = ((values[: BANDS * ROWS].reshape(BANDS, ROWS) + np.uint64(1)) * factors).sum(axis=1, dtype=np.uint64)
        bands.append((keys ^ (keys >> np.uint64(31))).view(np.int64))
        bits.append(np.packbits((values & 1).astype(bool)).view(np.int64))
    longs = pa.list_(pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(bands, longs), pa.array(bits, longs)],
        names=["n_shingles", "set_id", "bands", "bits"],
    )


def _sets(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(t.as_py() or "").view(np.int64) for t in texts], pa.list_(pa.int64()))


def _similar(a: str, b: str) -> Column:
    """Whether the full sets of two sides are similar enough."""
    common = F.size(F.array_intersect(f"{a}.shingles", f"{b}.shingles"))
    return 100 * common >= SIMILAR_PERCENT * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles") - common)


def _may_be_similar(a: str, b: str) -> Column:
    """Sizes and signature bits that a similar pair can have."""
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differing = sum(
        F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(SHIFTS // 64)
    )
    return (
        (100 * F.least(size_a, size_b) >= SIMILAR_PERCENT * F.greatest(size_a, size_b))
        & (differing <= MOST_DIFFERENT_BITS)
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents with equal sets form one class, and only its smallest id takes
    part further. Within a band's bucket the classes are first compared with
    the smallest id, then with the largest, which joins a large group of copies
    by few comparisons. In buckets that still hold several components, all
    pairs of classes of different components are compared, so no link that a
    bucket holds is lost between components. About 6 in a million pairs exactly at
    the limit are missed, as they share no bucket or differ in too many signature
    bits; more similar pairs are missed far less often. Null and blank texts have
    no shingles and link with nothing.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    features = stored(docs.select("id", F.arrow_udf(_features, FEATURES)("text").alias("f")).select("id", "f.*"), "features")
    classes = stored(
        features.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "bits"))),
        "classes",
    )
    buckets = classes.select(F.explode("bands").alias("band"), "id")
    sizes = buckets.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
    shared = stored(buckets.join(sizes.where("n > 1"), "band"), "shared")
    traits = classes.select("id", "n_shingles", "bits")
    wanted = shared.select("id").distinct()
    find = F.arrow_udf(_sets, "array<long>")
    sets = stored(docs.join(wanted, "id", "left_semi").select("id", find("text").alias("shingles")), "sets")

    ends = shared.select(F.col("low").alias("a"), F.col("id").alias("b"))
    ends = ends.union(shared.where("n > 2").select(F.col("id").alias("a"), F.col("high").alias("b"))).where("a != b")
    a, b = traits.alias("a"), traits.alias("b")
    plausible = (
        ends.distinct().alias("p")
        .join(a, F.col("p.a") == F.col("a.id")).join(b, F.col("p.b") == F.col("b.id"))
        .where(_may_be_similar("a", "b")).select("p.a", "p.b").alias("p")
    )
    a, b = (sets.withColumn("n_shingles", F.size("shingles")).alias(x) for x in "ab")
    links = stored(
        plausible.join(a, F.col("p.a") == F.col("a.id"))
        .join(b, (F.col("p.b") == F.col("b.id")) & _similar("a", "b")).select("p.a", "p.b"),
        "links",
    )

    # Buckets of three or more classes can hide links between classes in neither end's component.
    joined = connected_components(links)
    members = (
        shared.where("n > 2").select("band", "id").join(joined, "id", "left")
        .select("band", "id", F.coalesce("component", "id").alias("component"))
    )
    mixed = members.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    # Their full sets go along, so the join itself confirms a pair, in the first band the two share.
    open_members = stored(
        members.join(mixed.where("least != most"), "band").join(classes.drop("set_id"), "id").join(sets, "id")
        .select("band", "id", "component", "n_shingles", "bits", "bands", "shingles"),
        "open",
    )
    first_shared = F.array_min(F.array_intersect("a.bands", "b.bands"))
    rest = open_members.alias("a").join(
        open_members.alias("b"),
        (F.col("a.band") == F.col("b.band")) & (F.col("a.component") < F.col("b.component"))
        & _may_be_similar("a", "b") & (first_shared == F.col("a.band")) & _similar("a", "b"),
    )
    components = connected_components(links.union(rest.select("a.id", "b.id")))

    groups = (
        classes.select("set_id", "id").join(components, "id", "left")
        .select("set_id", F.coalesce("component", "id").alias("component"))
    )
    return (
        features.select("id", "n_shingles", "set_id").join(groups, "set_id", "left")
        .select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(doc_id) == F.col("component_id"))
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))
