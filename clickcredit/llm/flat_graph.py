"""Near-duplicate embeddings found by searching a flat, robust-pruned neighbour graph.

Vectors are spread over overlapping cluster shards. Each shard builds a graph
in which a neighbour is kept only if no kept neighbour is much closer to it.
The neighbour lists of a vector are united over its shards. Every vector is
then searched from its shard's medoid, and the search widens for as long as it
meets vectors within range. A sample is audited against all rows by brute
force; if too many links are missing, the search is repeated with more overlap.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import connected_components, read_table, stored

LEAST_COSINE = 0.9
#: Vectors on which cluster centres are fitted, and vectors of one graph at most (about).
CENTRE_SAMPLE, GRAPH_ROWS, MOST_CENTRES = 20_000, 1_000, 1_024
#: Neighbours of a node, candidates they are chosen from (half near, half random), and
#: how much closer a kept neighbour must be to a candidate to replace it.
DEGREE, CANDIDATES, PRUNE = 24, 64, 1.2
#: Nodes expanded by every search before it may end, and nodes expanded at once.
BEAM, STEP = 48, 16
#: Clusters that a vector belongs to, in the first and in repeated searches.
OVERLAPS = (2, 4, 8)
#: Rows of a matrix over two sets of vectors that are worked on at once, to bound memory.
SLICE = 256
AUDIT_VECTORS, LEAST_RECALL = 1_000, 0.95


def unit_rows(vectors) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit centres by a few rounds of spherical k-means."""
    random = np.random.Generator(np.random.PCG64(3))
    centres = sample[random.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(8):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
    return centres


def _slices(count: int) -> list[slice]:
    return [slice(i, i + SLICE) for i in range(0, count, SLICE)]


def build_graph(x: np.ndarray) -> list[np.ndarray]:
    """Robust-pruned neighbour lists of the unit rows ``x``, with the edges of both directions."""
    n = len(x)
    if n == 1:
        return [np.zeros(0, np.int64)]
    random = np.random.Generator(np.random.PCG64(5))
    similar = x.astype(np.float32) @ x.astype(np.float32).T
    np.fill_diagonal(similar, -2)
    size = min(CANDIDATES // 2, n - 1)
    near = np.concatenate([np.argpartition(-similar[s], size - 1, axis=1)[:, :size] for s in _slices(n)])
    pool = np.concatenate([near, random.integers(0, n, (n, CANDIDATES // 2))], axis=1)
    pool = np.take_along_axis(pool, np.argsort(-np.take_along_axis(similar, pool, 1), axis=1), 1)
    distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(similar, pool, 1), 0))
    alive = pool != np.arange(n)[:, None]
    kept: list[list[int]] = [[] for _ in range(n)]
    for _ in range(min(DEGREE, pool.shape[1])):
        rows = np.flatnonzero(alive.any(axis=1))
        if not len(rows):
            break
        chosen = pool[rows, alive[rows].argmax(axis=1)]
        for row, node in zip(rows.tolist(), chosen.tolist(), strict=True):
            kept[row].append(node)
            kept[node].append(row)
        between = np.sqrt(np.maximum(2 - 2 * similar[chosen[:, None], pool[rows]], 0))
        alive[rows] &= (PRUNE * between > distance[rows]) & (pool[rows] != chosen[:, None])
    return [np.unique(k) for k in kept]


def search(queries: np.ndarray, x: np.ndarray, graph: list[np.ndarray]) -> np.ndarray:
    """For each query, which rows of ``x`` were found within range. All rows are of unit length."""
    degree = np.array([len(g) for g in graph])
    first, neighbours = np.cumsum(degree) - degree, np.concatenate(graph).astype(np.int64)
    medoid = int((x @ x.mean(axis=0)).argmax())
    known = np.full((len(queries), len(x)), -3, np.float32)
    known[:, medoid] = queries @ x[medoid]
    waiting = known.copy()
    within = np.zeros(known.shape, bool)
    within[:, medoid] = queries @ x[medoid] >= LEAST_COSINE
    active, expanded, size = np.arange(len(queries)), 0, min(STEP, len(x))
    while True:
        left = waiting[active]
        best = np.argpartition(-left, size - 1, axis=1)[:, :size]
        value = np.take_along_axis(left, best, 1)
        wanted = (value > -2) & (np.take_along_axis(within[active], best, 1) | (expanded < BEAM))
        row, column = np.nonzero(wanted)
        if not len(row):
            return within
        node, row = best[row, column], active[row]
        waiting[row, node] = -3
        active, count = np.unique(row), degree[node]
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        row, column = np.repeat(row, count), neighbours[np.repeat(first[node], count) + at]
        new = known[row, column] == -3
        row, column = row[new], column[new]
        cosine = np.einsum("ij,ij->i", queries[row], x[column])
        known[row, column] = waiting[row, column] = cosine
        within[row, column] = cosine >= LEAST_COSINE
        expanded += size


def _smallest(found: np.ndarray, values: np.ndarray, none: int) -> np.ndarray:
    """For each row of ``found``, the smallest of the ``values`` that it marks."""
    return np.concatenate([np.where(found[s], values, none).min(axis=1) for s in _slices(len(found))])


def _built(rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"id": ids, "near": [ids[g] for g in build_graph(unit_rows(rows["vector"]))]})


def _linked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links of one graph's queries: their number by vector, and the smallest id joined to each."""
    shard = key[0]
    index = rows[~rows["asks"]].sort_values("id")
    asking = rows[rows["asks"]]
    if index.empty or asking.empty:
        return pd.DataFrame({"id": [], "links": [], "root": []})
    ids, own = index["id"].to_numpy(), asking["id"].to_numpy()
    graph = []
    for near in index["near"]:
        near = np.asarray(near, np.int64)
        at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        graph.append(at[ids[at] == near])
    queries, rows = unit_rows(asking["vector"]), unit_rows(index["vector"])
    found = np.concatenate([search(queries[s], rows, graph) for s in _slices(len(queries))]) & (own[:, None] != ids)

    # A pair that shares several shards counts in the first of them.
    theirs, ours = np.stack(index["shards"]), np.stack(asking["shards"])
    earlier = np.zeros(found.shape, bool)
    for a in ours.T:
        for b in theirs.T:
            earlier |= (a[:, None] == b) & (b < shard)
    copies = index["copies"].to_numpy()
    links = np.concatenate([(found[s] & ~earlier[s]) @ copies for s in _slices(len(found))])

    # Smallest id reachable over this graph's links, so one edge for each vector is enough.
    names, labels = np.unique(np.concatenate([ids, own])), None
    at, to = np.searchsorted(names, own), np.searchsorted(names, ids)
    new = np.arange(len(names))
    while labels is None or (new != labels).any():
        labels = new.copy()
        reached = _smallest(found, labels[to], len(names))
        np.minimum.at(new, at, reached)
        back = _smallest(found.T, new[at], len(names))
        np.minimum.at(new, to, back)
    roots = pd.DataFrame({"id": names, "root": names[labels]})
    return roots.merge(pd.DataFrame({"id": own, "links": links}), on="id", how="left").fillna({"links": 0})


def _usable(vector: Column) -> Column:
    """Vectors without null or non-finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _links(classes: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """(id, links, root) by graph for the distinct vectors ``classes`` (id, vector, copies)."""
    overlap = min(overlap, len(centres))

    def nearest(vectors: pa.Array) -> pa.Array:
        order = np.argsort(-(unit_rows(vectors.to_pylist()) @ centres.T), axis=1)[:, :overlap]
        return pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))

    assigned = stored(classes.withColumn("shards", F.arrow_udf(nearest, "array<int>")("vector")), "assigned")
    # A cluster with very many vectors is cut into blocks, each with a graph of its own.
    spread = assigned.withColumn("shard", F.explode("shards"))
    sizes = spread.groupBy("shard").agg(F.ceil(F.count("*") / (4 * GRAPH_ROWS)).cast("int").alias("blocks"))
    placed = spread.join(F.broadcast(sizes), "shard").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    )
    near = (
        placed.groupBy("shard", "block").applyInPandas(_built, "id long, near array<long>")
        .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    )
    indexed = placed.join(near, "id")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    columns = ["shard", "id", "vector", "copies", "shards", "near"]
    index = indexed.select(*columns, F.lit(False).alias("asks"), "block", F.explode(others).alias("from"))
    asking = placed.select(
        *(F.lit(None).cast("array<long>").alias(c) if c == "near" else F.col(c) for c in columns),
        F.lit(True).alias("asks"), F.explode(others).alias("other"), F.col("block").alias("from"),
    )
    return index.union(asking).groupBy("shard", "block", "from").applyInPandas(_linked, "id long, links long, root long")


def audited_recall(classes: DataFrame, links: DataFrame) -> float:
    """Share of the links of a sample of vectors, counted against all rows, that ``links`` has."""
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(AUDIT_VECTORS).select("id", "vector").collect()
    asked = unit_rows([r.vector for r in sample])

    def count(batches):
        for rows in batches:
            within = asked @ unit_rows(rows["vector"]).T >= LEAST_COSINE
            yield pd.DataFrame({"id": [r.id for r in sample], "links": within @ rows["copies"].to_numpy()})

    true = classes.select("vector", "copies").mapInPandas(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("all"))
    own = classes.select("id", "copies").join(links, "id")
    sums = true.join(own, "id").agg(F.sum(F.col("all") - F.col("copies")), F.sum("n")).first()
    return 1.0 if not sums[0] else (sums[1] or 0) / sums[0]


def _linked_vectors(usable: DataFrame) -> DataFrame:
    """(id, n_links, component_id) for ``usable`` (id, vector), at least one row, with vectors of one length."""
    key = F.sha2(F.to_json(F.struct("vector")), 256)
    keyed = stored(usable.withColumn("key", key), "vectors")
    classes = stored(
        keyed.groupBy("key").agg(F.min("id").alias("id"), F.first("vector").alias("vector"), F.count("*").alias("copies")),
        "classes",
    )
    sample = classes.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(CENTRE_SAMPLE).select("vector").collect()
    centres = fit_centres(unit_rows([r.vector for r in sample]), min(MOST_CENTRES, math.ceil(classes.count() / GRAPH_ROWS)))
    for overlap in OVERLAPS:
        found = stored(_links(classes, centres, overlap), "found")
        links = found.groupBy("id").agg(F.sum("links").alias("n"))
        recall = audited_recall(classes, links)
        if recall >= LEAST_RECALL:
            break
    else:
        raise RuntimeError(f"only {recall:.3f} of the audited links were found")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = classes.select("key", "id", "copies").join(links, "id", "left").join(components, "id", "left").select(
        "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return keyed.select("id", "key").join(groups, "key").select("id", "n_links", "component_id")


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for ``vectors`` (vec_id, embedding).

    Vectors of the same length are linked from cosine 0.9 on; each length is
    searched on its own. Equal vectors are searched once and count as one
    another's links. Null and zero vectors and those with null or non-finite
    components link with nothing. A repeated row gives a row of its own. Raises
    RuntimeError if the audit still misses too many links with the widest overlap.
    """
    rows = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    fits, length = _usable(F.col("vector")), F.size("vector")
    linked = rows.where(~fits).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    for found in rows.where(fits).select(length.alias("n")).distinct().orderBy("n").collect():
        linked = linked.union(_linked_vectors(rows.where(fits & (length == found.n))))
    return linked.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of near-duplicates of every embedding."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
