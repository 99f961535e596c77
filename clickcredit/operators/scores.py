"""Chance that a lead buys, learned from closed leads and known when the lead is created.

Every feature has few values, so Spark only counts leads and purchases for each
combination of values. These counts are all that a logistic regression needs;
their number is bounded whatever the number of leads. Closed leads fall into
folds by their id, and each is scored by the model of the other folds.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.channels import ORGANIC, PURCHASE_STATUS, is_paid
from clickcredit.operators.timelines import join_visitor_values, running_totals

LOST_STATUS = 143
FOLDS = 5
# Learning formats told apart; rarer ones count as one.
MOST_FORMATS = 20
# Weight of the pull towards no effect, in leads.
PENALTY = 100.0

FEATURES = ["format", "weekday", "quarter_of_day", "visits", "days_since_visit", "came_by_ad"]

log = logging.getLogger(__name__)


def _size_group(number: Column) -> Column:
    """0, 1, 2 to 3, 4 to 7 and more, as their binary digits; -1 for NULL."""
    return F.coalesce(F.when(number > 0, F.least(F.length(F.bin(number)), F.lit(4))).when(number == 0, F.lit(0)), F.lit(-1))


def lead_features(sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """``lead_id``, ``status_id`` and the features of every lead, once per lead_id.

    Features rest on the lead's creation time and learning format and on its
    visitor's visits up to then, nothing later. Visits at one instant count once.
    """
    one_per_lead = leads.dropDuplicates(["lead_id"]).select(
        "lead_id", "status_id", "learning_format", "visitor_id", F.col("created_at").alias("at")
    )
    on_timeline = F.col("visitor_id").isNotNull() & F.col("at").isNotNull()
    followed = one_per_lead.where(on_timeline)
    visits = join_visitor_values(
        sessions.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL").select(
            "visitor_id", F.col("visit_date").alias("at"), is_paid("medium", organic).alias("paid")
        ),
        followed.select("visitor_id").distinct(),
        "left_semi",
    )
    instants = visits.groupBy("visitor_id", "at").agg(F.max("paid").cast("int").alias("paid")).withColumn("visit", F.lit(1))
    timeline = followed.unionByName(instants, allowMissingColumns=True).fillna(0, ["paid", "visit"])
    known = running_totals(
        timeline, {"n_visits": F.col("visit"), "n_paid": F.col("paid")}, latest={"last_visit": F.when(F.col("visit") == 1, F.col("at"))}
    ).where("lead_id IS NOT NULL")
    alone = one_per_lead.where(~on_timeline)
    every = known.unionByName(alone, allowMissingColumns=True)

    named = leads.where("learning_format IS NOT NULL").groupBy("learning_format").count()
    frequent = [r[0] for r in named.orderBy(F.desc("count"), "learning_format").limit(MOST_FORMATS).collect()]
    known_format = F.when(F.col("learning_format").isin(frequent), F.concat(F.lit("="), F.col("learning_format"))).otherwise("other")
    features = {
        "format": F.when(F.col("learning_format").isNull(), "none").otherwise(known_format),
        "weekday": F.weekday("at"),
        "quarter_of_day": F.floor(F.hour("at") / 6),
        "visits": _size_group(F.coalesce("n_visits", F.lit(0))),
        "days_since_visit": _size_group(F.datediff("at", "last_visit")),
        "came_by_ad": F.coalesce("n_paid", F.lit(0)) > 0,
    }
    return every.select("lead_id", "status_id", *[F.coalesce(v.cast("string"), F.lit("none")).alias(k) for k, v in features.items()])


def fit_logistic(x: np.ndarray, n: np.ndarray, bought: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Coefficients, the last one constant, from ``n`` leads and ``bought`` purchases for each row of ``x``.

    Half a purchase and half a loss are added, so that few leads never give certainty.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    pull = np.full(x.shape[1], penalty)
    pull[-1] = 0
    share = (bought.sum() + 0.5) / (n.sum() + 1)
    found = np.zeros(x.shape[1])
    found[-1] = np.log(share / (1 - share))
    for _ in range(50 if 0 < bought.sum() < n.sum() else 0):
        chance = 1 / (1 + np.exp(-x @ found))
        slope = x.T @ (bought - n * chance) - pull * found
        step = np.linalg.solve((x * (n * chance * (1 - chance))[:, None]).T @ x + np.diag(pull + 1e-9), slope)
        found += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-10:
            break
    return found


@dataclass
class PurchaseModel:
    """One set of coefficients for each fold left out, and a last one from all closed leads."""

    names: list[tuple[str, str]]
    coefficients: np.ndarray
    log_loss: float
    share_log_loss: float


def _fold(folds: int) -> Column:
    return F.pmod(F.xxhash64("lead_id"), F.lit(folds)).cast("int")


def learn_purchases(
    features: DataFrame, purchase_status: int = PURCHASE_STATUS, lost_status: int = LOST_STATUS, folds: int = FOLDS
) -> PurchaseModel | None:
    """A model of the closed leads among ``features``, with its log loss on leads not learned from; None without any."""
    counts = (
        features.where(F.col("status_id").isin(purchase_status, lost_status))
        .groupBy(*FEATURES, _fold(folds).alias("fold"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status_id") == purchase_status).alias("bought"))
        .orderBy(*FEATURES, "fold")
        .collect()
    )
    if not counts:
        return None
    names = sorted({(f, r[f]) for r in counts for f in FEATURES})
    x = np.array([[r[f] == value for f, value in names] for r in counts], float)
    n, bought, fold = (np.array([r[c] for r in counts], float) for c in ("n", "bought", "fold"))
    fits = np.array([fit_logistic(x[fold != k], n[fold != k], bought[fold != k]) for k in range(folds + 1)])

    def loss(chance: np.ndarray | float) -> float:
        return float(-(bought * np.log(chance) + (n - bought) * np.log1p(-chance)).sum() / n.sum())

    logits = (x * fits[fold.astype(int), :-1]).sum(axis=1) + fits[fold.astype(int), -1]
    share = np.clip(bought.sum() / n.sum(), 1e-12, 1 - 1e-12)
    return PurchaseModel(names, fits, loss(1 / (1 + np.exp(-logits))), loss(share))


def lead_purchase_scores(
    sessions: DataFrame, leads: DataFrame, purchase_status: int = PURCHASE_STATUS, lost_status: int = LOST_STATUS, folds: int = FOLDS
) -> DataFrame:
    """``lead_id`` and ``purchase_probability`` of every lead; NULL only if no lead is closed.

    The log loss on leads not learned from is logged beside that of their plain share of purchases.
    """
    features = lead_features(sessions, leads)
    model = learn_purchases(features, purchase_status, lost_status, folds)
    if model is None:
        return features.select("lead_id", F.lit(None).cast("double").alias("purchase_probability"))
    log.info("log loss on leads not learned from: %.4f; of their share of purchases: %.4f", model.log_loss, model.share_log_loss)
    closed = F.col("status_id").isin(purchase_status, lost_status)
    fold = F.when(closed, _fold(folds)).otherwise(folds)
    per_fold = lambda values: F.array(*[F.lit(float(v)) for v in values])
    logit = F.get(per_fold(model.coefficients[:, -1]), fold)
    for feature in FEATURES:
        effects = [e for i, (f, value) in enumerate(model.names) if f == feature for e in (F.lit(value), per_fold(model.coefficients[:, i]))]
        logit += F.coalesce(F.get(F.try_element_at(F.create_map(*effects), F.col(feature)), fold), F.lit(0.0))
    return features.select("lead_id", (1 / (1 + F.exp(-logit))).alias("purchase_probability"))
