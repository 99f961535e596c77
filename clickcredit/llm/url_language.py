"""URLs accepted or rejected by host rules, and by character language models for all others.

Two variable-order Markov models are counted from the URLs that rules accept
and reject. The difference of their log-likelihoods, divided by the length, is
calibrated on labelled URLs kept out of the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import read_table, stored
from clickcredit.llm.compression_quality import fit_logistic

ALLOW, BLOCK = "allow", "block"
#: Verdict by host and path prefix; a rule covers subdomains, and the longest wins.
RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
#: Longest context in characters. A context is used only where it was seen, so its order varies.
ORDER = 5
#: Labelled URLs on which the difference is calibrated.
CALIBRATION_URLS = 20_000
START, ALPHABET = "\n", 128
#: Steps of one in which log-likelihoods are summed.
PRECISION = 1e9

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers the host and path, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, prefix = rule.partition("/")
        covered = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(covered & path.startswith("/" + prefix), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _windows(urls: DataFrame) -> DataFrame:
    """``urls`` with a row for every character of ``url``: the ``window`` of its longest context and itself."""
    padded = F.concat(F.lit(START), "url")
    windows = F.transform(F.sequence(F.lit(2), F.length(padded)), lambda end: F.substring(
        padded, F.greatest(end - ORDER, F.lit(1)), F.least(end, F.lit(ORDER + 1))
    ))
    return urls.where("url != ''").select("*", F.explode(windows).alias("window"))


def _contexts(windows: DataFrame) -> DataFrame:
    """``windows`` with a row for every order: the ``context`` of that many characters before the last one."""
    n = F.length("window")
    orders = windows.select("*", F.explode(F.sequence(F.lit(0), n - 1)).alias("order"))
    return orders.select("*", F.substring("window", n - F.col("order"), F.col("order")).alias("context"))


def train_models(urls: DataFrame) -> DataFrame:
    """Both models, counted from ``urls`` (url, verdict): one row for each context that occurs.

    ``next`` maps each following character to its counts. ``total`` and ``kinds``
    are the number of characters that followed and of different ones.
    """
    counts = [F.count_if(F.col("verdict") == v).alias(v) for v in (ALLOW, BLOCK)]
    seen = _contexts(_windows(urls).groupBy("window").agg(*counts))
    following = seen.groupBy("context", F.substring("window", -1, 1).alias("character")).agg(
        *(F.sum(v).alias(v) for v in (ALLOW, BLOCK))
    )
    return following.groupBy("context").agg(
        F.struct(*(F.sum(v).alias(v) for v in (ALLOW, BLOCK))).alias("total"),
        F.struct(*(F.count_if(F.col(v) > 0).alias(v) for v in (ALLOW, BLOCK))).alias("kinds"),
        F.map_from_entries(F.collect_list(F.struct("character", F.struct(ALLOW, BLOCK)))).alias("next"),
    )


def _log_chance(steps: Column, verdict: str) -> Column:
    """Chance of a character, interpolated from the shortest to the longest context seen (Witten-Bell)."""
    def longer(chance: Column, step: Column) -> Column:
        total, kinds = step["total"][verdict], step["kinds"][verdict]
        count = F.coalesce(step["found"][verdict], F.lit(0))
        return F.when(total > 0, (count + kinds * chance) / (total + kinds)).otherwise(chance)

    return F.log(F.aggregate(steps, F.lit(1 / ALPHABET), longer))


def url_differences(urls: DataFrame, models: DataFrame) -> DataFrame:
    """(url, difference) for the distinct, non-empty ``urls``.

    The difference is the log-likelihood as accepted minus that as rejected, for
    each character. The models grow with the URLs they are counted from, so they
    are joined, once for each distinct window. Sums are taken over whole
    numbers, so their order does not matter.
    """
    spelled = _windows(urls.select("url").distinct())
    step = F.struct("order", "total", "kinds", F.col("next")[F.substring("window", -1, 1)].alias("found"))
    steps = (
        _contexts(spelled.select("window").distinct()).join(models, "context")
        .groupBy("window").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    )
    ratio = _log_chance(F.col("steps"), ALLOW) - _log_chance(F.col("steps"), BLOCK)
    ratios = steps.select("window", F.round(ratio * PRECISION).cast("long").alias("ratio"))
    total = F.coalesce(F.sum("ratio"), F.lit(0)) / PRECISION
    return (
        spelled.join(ratios, "window", "left").groupBy("url").agg(total.alias("total"))
        .select("url", (F.col("total") / F.length("url")).alias("difference"))
    )


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, difference) for ``pages`` (page_id, url).

    A rule's verdict stands; all other URLs are judged by the models trained on
    those that rules decide. Null URLs, and those without "://", have an empty
    host and path. Where rules decide nothing, or all alike, the models know no
    difference and the more frequent verdict, or allow, is given.
    """
    host, path = F.col("host"), F.col("path")
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = parts.withColumn("rule", rule_of(host, path, rules))
    decided = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()), F.lit(None).cast("string"))
    parts = parts.withColumn("decided", decided)

    labelled = parts.where("decided is not null").select("url", F.col("decided").alias("verdict"))
    kept_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    # Read from a table, the join with the models can split the context that every window has.
    models = stored(train_models(labelled.where(~kept_out)), "url-models")
    differences = stored(url_differences(parts, models), "url-differences")
    sample = labelled.where(kept_out).orderBy(F.xxhash64("url", F.lit(1)), "url").limit(CALIBRATION_URLS)
    points = sample.join(differences, "url").select("difference", "verdict").collect()
    slope, intercept = fit_logistic([p.difference for p in points], [int(p.verdict == ALLOW) for p in points])

    difference = F.coalesce("difference", F.lit(0.0))
    judged = F.when(difference * slope + intercept >= 0, ALLOW).otherwise(BLOCK)
    return parts.join(differences, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decided", judged).alias("verdict"), difference.alias("difference")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    return judge_urls(read_table(spark, folder, "pages"))
