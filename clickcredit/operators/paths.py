"""Data-driven channel credit from the paths that visitors take to a purchase.

Paths form a first-order Markov chain. A channel's removal effect is the share of
the chance of a purchase that would be lost if the channel led nowhere. Spark
counts the transitions; only these counts, one for each pair of channels, reach
the driver, where the chain is solved.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.channels import ORGANIC, PURCHASE_STATUS, source_type
from clickcredit.operators.timelines import hour_of

# Channels up to which the chain is solved as one dense matrix (about 200 MB).
MOST_CHANNELS = 5_000

START, PURCHASE, LOSS = (("start", None, None), ("purchase", None, None), ("loss", None, None))


def visitor_paths(
    sessions: DataFrame, leads: DataFrame, purchase_status: int = PURCHASE_STATUS, organic: str = ORGANIC
) -> DataFrame:
    """Steps between channels within each visitor's hours, and the purchases of the visitor.

    Visits of one channel at one instant are one step. Equal steps (origin, channel)
    of an hour are one row with their number ``n`` and latest time ``at``; origin is
    NULL for an hour's first step. So a visitor has no more rows than hours times
    pairs of channels. Rows with ``bought_at`` are purchases. Visits after the first
    purchase of their hour are left out.
    """
    visits = sessions.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL").select(
        "visitor_id", F.col("visit_date").alias("at"), "source", source_type("medium", organic).alias("source_type")
    )
    purchases = leads.where(
        (F.col("status_id") == purchase_status) & F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull()
    ).select("visitor_id", F.col("created_at").alias("at"), F.col("created_at").alias("bought_at"))
    channel = F.struct(F.col("source").isNull().alias("none"), "source", "source_type")
    events = visits.unionByName(purchases, allowMissingColumns=True).select(
        "visitor_id", hour_of("at").alias("hour"), "at", "bought_at", channel.alias("channel")
    )
    # Visits come first, then purchases, since NULLs do.
    in_order = Window.partitionBy("visitor_id", "hour").orderBy("bought_at", "at", "channel")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    step = F.struct("at", "channel")
    return (
        events.withColumns({"before": F.lag(step).over(in_order), "first_bought": F.min("bought_at").over(whole)})
        .where(
            F.col("bought_at").isNotNull()
            | (~F.col("before").eqNullSafe(step) & (F.col("first_bought").isNull() | (F.col("at") <= F.col("first_bought"))))
        )
        .groupBy("visitor_id", "hour", "bought_at", F.col("before.channel").alias("origin"), "channel")
        .agg(F.max("at").alias("at"), F.count(F.lit(1)).alias("n"))
    )


def _state(kind: str, channel: str | None = None) -> F.Column:
    column = lambda name: F.col(f"{channel}.{name}") if channel else F.lit(None).cast("string")
    return F.struct(F.lit(kind).alias("kind"), column("source").alias("source"), column("source_type").alias("source_type"))


def path_transitions(paths: DataFrame) -> DataFrame:
    """(origin, target, n, paths): how often one state of the chain follows another.

    States are struct(kind, source, source_type), where kind is start, channel,
    purchase or loss. Steps are ordered by time, source and type, NULLs last, and
    end with the visitor's first purchase. ``paths`` counts those that reach the
    target for the first time by this transition, so its sum over all origins is
    the number of paths with the target.
    """
    in_order = Window.partitionBy("visitor_id").orderBy("bought_at", "at", "channel")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    steps = (
        paths.withColumns(
            {
                "first_bought": F.min("bought_at").over(whole),
                "before": F.lag("channel").over(in_order),
                "next_at": F.lead(F.when(F.col("bought_at").isNull(), F.col("at"))).over(in_order),
            }
        )
        .where("bought_at IS NULL AND (first_bought IS NULL OR at <= first_bought)")
        .withColumn("time", F.row_number().over(Window.partitionBy("visitor_id", "channel").orderBy("at")))
    )
    origin = (
        F.when(F.col("origin").isNotNull(), _state("channel", "origin"))
        .when(F.col("before").isNotNull(), _state("channel", "before"))
        .otherwise(_state("start"))
    )
    here, bought = _state("channel", "channel"), F.col("first_bought").isNotNull()
    link = lambda origin, target, n, paths: F.struct(origin.alias("origin"), target.alias("target"), n.alias("n"), paths.alias("paths"))
    reached = link(origin, here, F.col("n"), (F.col("time") == 1).cast("long"))
    ended = link(here, F.when(bought, _state("purchase")).otherwise(_state("loss")), F.lit(1).cast("long"), F.lit(1).cast("long"))
    is_last = F.col("next_at").isNull() | F.coalesce(F.col("next_at") > F.col("first_bought"), F.lit(False))
    return (
        steps.select(F.explode(F.array_compact(F.array(reached, F.when(is_last, ended)))).alias("link"))
        .groupBy("link.origin", "link.target")
        .agg(F.sum("link.n").alias("n"), F.sum("link.paths").alias("paths"))
    )


def removal_effects(transitions: dict[tuple, float]) -> dict[tuple, float | None]:
    """Removal effect of every channel of a chain given as {(origin, target): count}.

    States are (kind, source, source_type) tuples. What a removed channel takes
    away is the chance of ever reaching it times the chance of a purchase from
    there, so one inverse serves all channels. None for all if nothing is bought.
    """
    channels = sorted({s for pair in transitions for s in pair if s[0] == "channel"}, key=lambda s: [(v is None, v or "") for v in s])
    if len(channels) > MOST_CHANNELS:
        raise ValueError(f"{len(channels)} channels are more than {MOST_CHANNELS}; group rare sources before counting paths")
    place = {s: i + 1 for i, s in enumerate(channels)} | {START: 0}
    counts, bought = np.zeros((len(place), len(place))), np.zeros(len(place))
    leaving = np.zeros(len(place))
    for (origin, target), n in transitions.items():
        leaving[place[origin]] += n
        if target == PURCHASE:
            bought[place[origin]] += n
        elif target in place:
            counts[place[origin], place[target]] += n
    leaving[leaving == 0] = 1
    visits = np.linalg.inv(np.eye(len(place)) - counts / leaving[:, None])
    chance = visits @ (bought / leaving)
    if chance[0] <= 0:
        return dict.fromkeys(channels)
    lost = visits[0] / np.diag(visits) * chance / chance[0]
    return {s: float(lost[place[s]]) for s in channels}


def channel_removal_effects(
    sessions: DataFrame, leads: DataFrame, purchase_status: int = PURCHASE_STATUS, organic: str = ORGANIC
) -> DataFrame:
    """Per channel (source, source_type): paths_count, removal_effect and credit_share.

    Both figures are rounded to 6 places, and NULL if no path ends in a purchase.
    More than ``MOST_CHANNELS`` channels raise an error rather than being cut.
    """
    transitions = path_transitions(visitor_paths(sessions, leads, purchase_status, organic)).collect()
    effects = removal_effects({(tuple(r.origin), tuple(r.target)): r.n for r in transitions})
    containing = Counter()
    for r in transitions:
        containing[tuple(r.target)] += r.paths
    total = sum(e or 0.0 for e in effects.values())
    rounded = lambda value: None if value is None or not total else round(value, 6)
    rows = [(*s[1:], containing[s], rounded(e), rounded(e and e / total)) for s, e in effects.items()]
    return sessions.sparkSession.createDataFrame(
        rows, "source string, source_type string, paths_count long, removal_effect double, credit_share double"
    )
