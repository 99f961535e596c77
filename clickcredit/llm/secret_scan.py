"""Secrets in texts: fixed patterns, and random-looking strings found by character models.

Two first-order Markov models, one of random strings and one of ordinary
identifiers, are counted from labelled samples: strings drawn from each usual
alphabet and names in each usual style, with as much weight for the secrets and
words of the corpus itself. A long token is a secret when the first model
explains it much better than the second. Everything is a DataFrame
expression; one row per pair of characters reaches the Spark driver.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import read_table

#: Kinds of the fixed patterns in their order, then the kind found by the models.
ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
ASSIGN_PATTERN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_VALUE_CHARACTERS = 8
ACCESS_PATTERN, ACCESS_CHARACTERS = "AKIA[A-Z0-9]+", 16
HEX_PATTERN, HEX_CHARACTERS = "[0-9a-f]+", 32

#: Tokens that the models judge: long, and not only digits.
TOKEN_CHARACTERS = 16
TOKEN_PATTERN = f"[A-Za-z0-9+/_=-]{{{TOKEN_CHARACTERS},}}"
#: Ordinary identifiers for training: long words of letters and underscores.
IDENTIFIER_PATTERN = r"\b[A-Za-z_]{12,}\b"
#: Least log-likelihood ratio of a secret: odds of e^12 for it outweigh its rarity.
LEAST_RATIO = 12.0

#: Identifiers of this form look random but are no secrets.
UUID_PATTERN = "[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"

#: Alphabets of keys, and how many strings of each are drawn as samples.
ALPHABETS = [
    "0123456789abcdef",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
]
DRAWN, SEED = 2_000, 1
#: Common words in the names of files, settings and code.
NAME_WORDS = """
account active address admin alert amount archive array backup balance batch binary block browser buffer build button
cache calendar change channel check city class client cloud code column comment company config content context count
create currency custom data date debug default delete detail device display document domain download email engine error
event export factory field file filter final folder format function global group handler header history home host image
import index input install interface invoice item job key language last layer length level library link list local
location manager map media member memory message method mode model month name network next node number object office
order output owner package page parameter path payment phone player point policy position price print private process
product profile project property public query queue range read record register release remote report request response
""".split()

#: Weight of a character's overall share in each transition, and of an equal share in that.
SMOOTHING, EVEN_SHARE = 5.0, 0.01

#: Code points from "+" to "z" cover every character of a token.
FIRST, CHARACTERS = ord("+"), ord("z") - ord("+") + 1
REDACTED = "[REDACTED]"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Array of struct(start, end, value) of the leftmost, non-overlapping matches.

    Positions count code points, end exclusive; ``value`` is the given group.
    They add up from the pieces between matches and the matches themselves.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    empty = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans"))
    hits = F.filter(found, lambda x: x["hit"].isNotNull())
    return F.aggregate(hits, start, add, lambda done: done["spans"])


def _none() -> Column:
    return F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")


def pattern_matches(text: Column) -> dict[str, Column]:
    """Matches of each fixed pattern that are long enough. Texts that cannot match skip the slow part."""
    assign = F.filter(matches(text, ASSIGN_PATTERN, 2), lambda x: F.length(x["value"]) >= ASSIGN_VALUE_CHARACTERS)
    # A run of the allowed characters matches from its start, so the least length can stand in the pattern.
    access = ACCESS_PATTERN.replace("+", f"{{{ACCESS_CHARACTERS - len('AKIA')},}}")
    runs = HEX_PATTERN.replace("+", f"{{{HEX_CHARACTERS},}}")
    return {
        ASSIGN: F.when(text.contains("=") | text.contains(":"), assign).otherwise(_none()),
        ACCESS: F.when(text.contains("AKIA"), matches(text, access)).otherwise(_none()),
        HEX: F.when(text.rlike(runs), matches(text, runs)).otherwise(_none()),
    }


def labelled_samples(found: DataFrame) -> DataFrame:
    """(value, random): the values of pattern matches as random strings, long words as ordinary identifiers."""
    values = F.flatten(F.array(*(F.transform(F.col(k), lambda x: x["value"]) for k in (ASSIGN, ACCESS, HEX))))
    words = F.regexp_extract_all("text", F.lit(IDENTIFIER_PATTERN), F.lit(0))
    return found.select(F.explode(values).alias("value"), F.lit(True).alias("random")).union(
        found.select(F.explode(words).alias("value"), F.lit(False).alias("random"))
    )


def styled_names(words: list[str] = NAME_WORDS) -> list[str]:
    """Ordinary names in the usual styles: joined words, capitals, paths, versions, settings, dates and times, long runs."""
    names = []
    for i, a in enumerate(words):
        b, c = words[(7 * i + 3) % len(words)], words[(13 * i + 5) % len(words)]
        year, month, day = f"20{i % 30:02}", f"{1 + i % 12:02}", f"{1 + i % 28:02}"
        hour, minute, second = f"{i % 24:02}", f"{i % 60:02}", f"{7 * i % 60:02}"
        names += [f"{a}_{b}_{c}", f"{a}_{b}_{c}".upper(), f"{a}{b.title()}{c.title()}", f"{a.title()}{b.title()}", f"{a}/{b}/{c}"]
        names += [f"{a}-{b}-{i % 100}", f"{a}={b}_{37 * i}", f"{year}-{month}-{day}T{hour}-{minute}-{second}Z_{a}"]
        names += [f"{b}_{year}{month}{day}_{hour}{minute}{second}", f"{a}/{year}/{month}/{day}"]
    return names + [chr(c) * 200 for c in range(FIRST, FIRST + CHARACTERS)]


def pair_counts(values: Iterable[str]) -> np.ndarray:
    counts = np.zeros((CHARACTERS, CHARACTERS))
    for value in values:
        codes = np.frombuffer(value.encode(), np.uint8).astype(int) - FIRST
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return counts


@cache
def made_counts() -> np.ndarray:
    """Pairs of characters in ordinary names and in strings drawn at random, the same in every run."""
    pick = random.Random(SEED)
    drawn = ("".join(pick.choices(alphabet, k=32)) for alphabet in ALPHABETS for _ in range(DRAWN))
    return np.stack([pair_counts(styled_names()), pair_counts(drawn)])


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of each character after each other.

    ``samples`` holds (value, random). Characters outside a token's are skipped.
    They join the made samples, with no more weight than these have, so a large
    corpus of plain words does not make digits and capitals suspicious.
    Each transition is smoothed with the character's share in all samples of its
    kind, and that with an equal share for every character, so characters that
    neither kind has say nothing.
    """
    pairs = (
        samples.where(F.length("value") > 1)
        .select("random", "value", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("at"))
        .groupBy("random", F.substring("value", F.col("at"), F.lit(2)).alias("pair"))
        .count()
        .where(F.col("pair").rlike("^[+-z]{2}$"))
    )
    counts = np.zeros((2, CHARACTERS, CHARACTERS))
    for row in pairs.collect():
        counts[int(row.random), ord(row.pair[0]) - FIRST, ord(row.pair[1]) - FIRST] += row["count"]
    made = made_counts()
    weight = made.sum(axis=(1, 2)) / np.maximum(counts.sum(axis=(1, 2)), 1)
    counts = made + counts * np.minimum(weight, 1)[:, None, None]
    shares = counts.sum(axis=1, keepdims=True)
    shares = (1 - EVEN_SHARE) * shares / np.maximum(shares.sum(axis=2, keepdims=True), 1) + EVEN_SHARE / CHARACTERS
    chances = np.log((counts + SMOOTHING * shares) / (counts.sum(axis=2, keepdims=True) + SMOOTHING))
    return (chances[1] - chances[0]).ravel().tolist()


def log_ratio(token: Column, ratios: list[float]) -> Column:
    """How much better the model of random strings explains ``token``."""
    table = F.lit(np.array(ratios))

    def add(done: Column, at: Column) -> Column:
        first, second = (F.ascii(F.substring(token, at + i, F.lit(1))) - FIRST for i in (0, 1))
        return done + F.get(table, first * CHARACTERS + second)

    return F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0), add)


def random_tokens(text: Column, known: Column, ratios: list[float]) -> Column:
    """Matches of long tokens that look random and touch no span in ``known``."""
    def wanted(x: Column) -> Column:
        apart = ~F.exists(known, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"]))
        rest = F.regexp_replace(x["value"], UUID_PATTERN, "")
        judged = F.when(F.length(rest) >= TOKEN_CHARACTERS, log_ratio(rest, ratios) >= LEAST_RATIO).otherwise(False)
        return x["value"].rlike("[A-Za-z]") & apart & judged

    return F.when(text.rlike(TOKEN_PATTERN), F.filter(matches(text, TOKEN_PATTERN), wanted)).otherwise(_none())


def _ordered(kinds: dict[str, Column]) -> Column:
    """Array of struct(start, order, end, kind) over all kinds, by start and then kind."""
    def labelled(order: int, kind: str):
        return lambda x: F.struct(
            x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind")
        )

    return F.sort_array(
        F.concat(*(F.transform(spans, labelled(i, kind)) for i, (kind, spans) in enumerate(kinds.items())))
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc, text, assign, access, hex, base, spans), where ``doc`` is the whole row of ``docs``.

    ``base`` holds the pattern matches and ``spans`` those and the random-looking
    tokens. Null texts count as empty and have no spans. The models are trained
    on all of ``docs`` besides their own samples. Repeated rows have equal spans.
    """
    found = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    found = found.select("doc", "text", *(c.alias(k) for k, c in pattern_matches(F.col("text")).items()))
    ratios = train_ratios(labelled_samples(found))
    kinds = {k: F.col(k) for k in (ASSIGN, ACCESS, HEX)}
    found = found.withColumn("base", _ordered(kinds))
    found = found.withColumn(RANDOM, random_tokens(F.col("text"), F.col("base"), ratios))
    return found.withColumn("spans", _ordered(kinds | {RANDOM: F.col(RANDOM)})).drop(RANDOM)


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by a mark; overlapping spans share one."""
    def add(done: Column, x: Column) -> Column:
        before = F.substring(text, done["at"] + 1, x["start"] - done["at"])
        fresh = x["start"] >= done["at"]
        return F.struct(
            F.greatest(done["at"], x["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], before, F.lit(REDACTED))).otherwise(done["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, add, rest))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and the position of each span."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc.doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in (ASSIGN, ACCESS, HEX)),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
