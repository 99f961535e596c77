"""How leads respond to ad spend, and the division of the same budget that promises most leads.

A campaign's leads on a day are taken to be Poisson with mean ``pull * spend ** bend``.
All campaigns share the bend, below 1: every further rouble brings less than the
one before. Each has a pull of its own. For a given bend the best pulls are plain
ratios of sums, so one pass over the days judges every bend tried, and the best
division of the budget has a closed form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.channels import ORGANIC
from clickcredit.operators.campaigns import daily_outcomes
from clickcredit.operators.spend import total_spend
from clickcredit.schemas import SPEND_KEY, UTM

# Bends tried. Near 1 nearly all money would go to one campaign.
BENDS = [step / 20 for step in range(2, 17)]

# Leads of the average campaign that every campaign is credited with, so that few days do not decide alone.
PRIOR_LEADS = 5.0


def spend_days(sessions: DataFrame, leads: DataFrame, *ad_tables: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """(campaign_date, UTM triple, spend, leads) for each day on which a campaign spent money.

    Leads are those credited to the day's last paid clicks; a day without clicks has none.
    """
    spend = total_spend(*ad_tables).where("total_cost > 0").withColumnRenamed("total_cost", "spend")
    outcomes = daily_outcomes(sessions, leads, organic=organic).withColumnRenamed("visit_date", SPEND_KEY[0])
    return spend.join(outcomes, SPEND_KEY, "left").select(
        *SPEND_KEY, "spend", F.coalesce("leads_count", F.lit(0)).alias("leads")
    )


def budget_plan(days: DataFrame, bends: list[float] | None = None, prior: float = PRIOR_LEADS) -> DataFrame:
    """One row per campaign of :func:`spend_days`, with its spend so far and the planned one.

    Columns: the UTM triple, days_count, spend, leads_count, expected_leads at even
    daily spend, planned_spend and planned_leads. Planned spend adds up to all spend.
    Campaigns keep their number of days. Without any lead the plan is the past spend.
    """
    bends = bends or BENDS
    powers = {f"power_{i}": F.pow("spend", F.lit(b)) for i, b in enumerate(bends)}
    campaigns = days.groupBy(*UTM).agg(
        F.count(F.lit(1)).alias("days_count"), F.sum("spend").alias("spend"), F.sum("leads").alias("leads_count"),
        F.sum(F.col("leads") * F.log("spend")).alias("log_spend"), *[F.sum(p).alias(name) for name, p in powers.items()],
    )
    # The likelihood of a bend with each campaign's best pull, without the terms that all bends share.
    fits = [
        F.sum(F.when(F.col("leads_count") > 0, b * F.col("log_spend") - F.col("leads_count") * F.log(name)))
        for b, name in zip(bends, powers, strict=True)
    ]
    totals = campaigns.agg(
        F.sum("leads_count").alias("leads"), F.array(*fits).alias("fits"), F.array(*[F.sum(name) for name in powers]).alias("powers")
    ).first()
    past = [*UTM, "days_count", "spend", "leads_count"]
    if not totals.leads:
        same = [F.lit(0.0).alias("expected_leads"), F.col("spend").cast("double").alias("planned_spend"), F.lit(0.0).alias("planned_leads")]
        return campaigns.select(*past, *same)
    best = max(range(len(bends)), key=lambda i: totals.fits[i])
    bend, average = bends[best], totals.leads / totals.powers[best]
    pull = (F.col("leads_count") + prior) / (F.col(f"power_{best}") + prior / average)
    # Spend a day goes with this weight, so that a further rouble brings as much everywhere.
    rated = campaigns.withColumn("pull", pull).withColumn("weight", F.pow(F.col("pull") / average, F.lit(1 / (1 - bend))))
    sums = rated.agg(F.sum("spend").alias("spend"), F.sum(F.col("days_count") * F.col("weight")).alias("weight")).first()
    daily = F.col("weight") * (float(sums.spend) / sums.weight)
    leads_at = lambda spend: F.col("days_count") * F.col("pull") * F.pow(spend, F.lit(bend))
    return rated.select(
        *past, leads_at(F.col("spend") / F.col("days_count")).alias("expected_leads"),
        (F.col("days_count") * daily).alias("planned_spend"), leads_at(daily).alias("planned_leads"),
    )
