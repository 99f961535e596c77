"""Mixing documents to target shares of sources, languages and topics.

Iterative proportional fitting rakes the token totals of every combination of
source, language and topic until all three sets of totals meet their targets.
Each document is then sampled with its combination's calibrated probability.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import read_table

#: Values without a target of their own share this one's.
OTHER = "other"
ROUNDS, TOLERANCE = 1_000, 1e-9
SEED = 17
#: Share of all tokens that is always sampled. Targets that a sample of this size misses do not shrink it.
LEAST_SHARE = 0.1
#: Targets up to this share may be missed, so that values with a few documents do not shrink the sample.
SMALL_TARGET = 0.02

SOURCE_TARGETS = {"src0": 0.30, OTHER: 0.70}
LANGUAGE_TARGETS = {"en": 0.60, "de": 0.15, "fr": 0.14, "es": 0.10, OTHER: 0.01}
TOPIC_TARGETS = {"records": 0.05, "licensed": 0.03, OTHER: 0.92}

Targets = Mapping[str, Mapping[str, float]]
TARGETS: Targets = {"source_group": SOURCE_TARGETS, "lang_group": LANGUAGE_TARGETS, "topic": TOPIC_TARGETS}


def token_count(text: Column) -> Column:
    """Words of ``text``, counted by the white space between them; 0 for null or blank text."""
    words = F.trim(F.translate(text, "\t\n\r", "   "))
    return F.when(F.length(words) > 0, F.length(words) - F.length(F.replace(words, F.lit(" "))) + 1).otherwise(0)


def topic_of(text: Column, targets: Mapping[str, float] = TOPIC_TARGETS) -> Column:
    """A coarse topic by content: texts that carry licence terms, texts with numbers of records, others.

    Topics without a target of their own count as "other".
    """
    licences, records = (name if name in targets else OTHER for name in ("licensed", "records"))
    licensed = text.contains("icensed under") | text.contains("icense,") | text.contains(" License.")
    return F.when(licensed, licences).when(text.rlike("[0-9]{4}"), records).otherwise(OTHER)


def _grouped(column: Column, targets: Mapping[str, float]) -> Column:
    return F.when(column.isin([k for k in targets if k != OTHER]), column).otherwise(OTHER)


def _filled(weights: np.ndarray, room: np.ndarray, total: float) -> np.ndarray:
    """``weights`` times one factor, cut off at ``room``, with the sum ``total``, or all room if that is less."""
    used = np.flatnonzero((weights > 0) & (room > 0))
    limits = room[used] / weights[used]
    used, limits = used[np.argsort(limits)], np.sort(limits)
    full = np.cumsum([0.0, *room[used][:-1]])
    factors = (total - full) / np.cumsum(weights[used][::-1])[::-1]
    fits = np.flatnonzero(factors <= limits)
    filled = np.zeros_like(weights)
    filled[used] = np.minimum(weights[used] * factors[fits[0]], room[used]) if len(fits) else room[used]
    return filled


def rake(totals: np.ndarray, targets: list[np.ndarray], share: float = 0.0) -> np.ndarray:
    """``totals`` scaled so that its sums along every axis meet ``targets``.

    The result sums to 1 and stands for a sample of ``share`` of the totals, so no
    cell gets more than it has; with share 0 there is no such limit. What the
    documents of a value cannot fill goes to the others of its axis.
    Where the targets contradict each other, the closest state reached after
    the last round is returned.
    """
    fitted = totals / max(totals.sum(), 1e-300)
    room = fitted / share if share else np.where(fitted > 0, np.inf, 0.0)
    for _ in range(ROUNDS):
        moved = 0.0
        for axis, target in enumerate(targets):
            cells, most = (np.moveaxis(x, axis, 0).reshape(len(target), -1) for x in (fitted, room))
            wanted = _filled(target, np.where(cells.sum(axis=1) > 0, most.sum(axis=1), 0.0), 1.0)
            moved = max(moved, float(np.abs(wanted - cells.sum(axis=1)).max(initial=0.0)))
            scaled = np.array([_filled(c, m, w) for c, m, w in zip(cells, most, wanted, strict=True)])
            fitted = np.moveaxis(scaled.reshape(np.moveaxis(fitted, axis, 0).shape), 0, axis)
        if moved < TOLERANCE:
            break
    return fitted


def _sums(fitted: np.ndarray) -> list[np.ndarray]:
    """Totals of every value, axis by axis."""
    return [np.moveaxis(fitted, i, 0).reshape(n, -1).sum(axis=1) for i, n in enumerate(fitted.shape)]


def largest_share(totals: np.ndarray, targets: list[np.ndarray]) -> float:
    """Largest share of ``totals``, from ``LEAST_SHARE`` on, whose sample meets the targets.

    Small targets do not count. A target that even the least share cannot meet
    counts by how much of it that sample reaches: one that is nearly met keeps the
    sample small, and one with a few documents leaves it large.
    """
    def sums(share: float) -> np.ndarray:
        return np.concatenate(_sums(rake(totals, targets, share)))

    ideal, least = sums(0.0), sums(LEAST_SHARE)
    counted = (np.concatenate(targets) > SMALL_TARGET) & (ideal > 0)
    reached = np.divide(least, ideal, out=np.ones_like(ideal), where=ideal > 0)
    goal = np.where(counted & (reached >= 0.999), ideal, 0.0)
    low, high = LEAST_SHARE, 1.0
    for _ in range(10):
        middle = (low + high) / 2
        low, high = (middle, high) if (sums(middle) >= 0.999 * goal).all() else (low, middle)
    return min([low, *(LEAST_SHARE ** reached[counted & (reached < 0.999)] ** 2).tolist()])


def missed_targets(sampled: np.ndarray, targets: Targets, values: list[list[str]]) -> dict[tuple[str, str], str]:
    """What is said about each (target name, value) whose share of the sample lies 5 % or more below its target."""
    shares = _sums(sampled / max(sampled.sum(), 1e-300))
    return {
        (name, value): f"{name} {value}: {share:.3f} instead of {targets[name][value]:.3f}"
        for name, known, got in zip(targets, values, shares, strict=True)
        for value, share in zip(known, got.tolist(), strict=True)
        if share < 0.95 * targets[name].get(value, 0.0)
    }


def mixing_probabilities(
    docs: DataFrame, targets: Targets, tokens: str = "tokens", share: float | None = None
) -> DataFrame:
    """(one column per target, probability, missed) for each combination of target values.

    The sample has ``share`` of all tokens, by default the largest that meets the
    targets. Values with too few documents for theirs keep all of them, and the
    others make up for the rest; ``missed`` names such targets of the combination,
    and is null without any. One row per combination of named targets reaches the Spark
    driver, whatever the number of documents or of different values.
    """
    names = list(targets)
    cells = docs.groupBy(names).agg(F.sum(tokens).cast("double").alias("total")).collect()
    values = [sorted({*targets[n], OTHER}) for n in names]
    totals = np.zeros([len(v) for v in values])
    for row in cells:
        totals[tuple(v.index(row[n]) for v, n in zip(values, names, strict=True))] += row.total or 0.0
    wanted = [np.array([float(targets[n].get(x, 0.0)) for x in v]) for v, n in zip(values, names, strict=True)]
    share = share or largest_share(totals, wanted)
    sampled = rake(totals, wanted, share) * share * totals.sum()
    weight = np.minimum(np.divide(sampled, totals, out=np.zeros_like(totals), where=totals > 0), 1.0)
    missed = missed_targets(sampled, targets, values)
    rows = []
    for at, w in np.ndenumerate(weight):
        cell = [v[i] for v, i in zip(values, at, strict=True)]
        said = "; ".join(missed[key] for key in zip(names, cell, strict=True) if key in missed)
        rows.append((*cell, float(w), said or None))
    schema = ", ".join(f"`{n}` string" for n in names) + ", probability double, missed string"
    return docs.sparkSession.createDataFrame(rows, schema)


def mixing_decisions(docs: DataFrame, share: float | None = None, targets: Targets = TARGETS) -> DataFrame:
    """(doc, source_group, lang_group, topic, tokens, probability, missed, sampled), where ``doc`` is the whole row.

    Needs columns ``doc_id``, ``text``, ``source`` and ``lang``. Null or unlisted values of
    source and language count as "other". Documents without a word carry no
    weight and are never sampled. A document's draw depends on its id alone, so
    a repeated run samples the same documents. ``share`` is the sample's share of
    all tokens, by default the largest that meets the targets; ``missed`` says which
    of a document's targets the sample falls short of. ``targets`` gives the wanted
    shares of the three columns' values, "other" included. Repeated rows are
    sampled together, and an empty table gives no rows.
    """
    cells = docs.select(
        F.struct("*").alias("doc"),
        _grouped(F.col("source"), targets["source_group"]).alias("source_group"),
        _grouped(F.col("lang"), targets["lang_group"]).alias("lang_group"),
        topic_of(F.coalesce("text", F.lit("")), targets["topic"]).alias("topic"),
        token_count(F.coalesce("text", F.lit(""))).alias("tokens"),
    )
    probabilities = mixing_probabilities(cells, targets, share=share)
    draw = F.pmod(F.xxhash64("doc.doc_id", F.lit(SEED)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (
        cells.join(F.broadcast(probabilities), list(targets))
        .select("doc", *targets, "tokens", "probability", "missed")
        .withColumn("sampled", (F.col("tokens") > 0) & (draw < F.col("probability")))
    )


def document_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated sampling probability of every document, and whether it is in the mix."""
    decisions = mixing_decisions(read_table(spark, folder, "documents"))
    return decisions.select("doc.doc_id", *(c for c in decisions.columns if c != "doc"))
