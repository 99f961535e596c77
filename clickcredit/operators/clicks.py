"""Last-paid-click attribution: which paid visit gets credit for a visitor's leads.

The model credits each visitor to its latest paid visit over all history (not
per lead), keeps every visit tied at that instant, and attaches every lead the
visitor created at or after it. Leads created before the last paid click stay
unattributed even if an earlier click preceded them.

Scale notes
-----------
* ``last_paid_time`` is a plain ``max`` aggregate: partial aggregation on the
  map side collapses even a bot visitor holding a large share of all visits to
  one row per task before the shuffle.
* ``last_paid_sessions`` ranks paid visits per visitor. Catalyst turns the
  ``rank() == 1`` filter into a ``WindowGroupLimit`` on both sides of the
  shuffle, so each map task ships only its local latest visits: the shuffle
  carries about one row per visitor per task, not all paid visits. Ties at the
  latest instant all survive that limit, so visitors with very many paid
  visits (possibly many copies of one visit) are taken out of the window and
  their winners picked by a broadcast filter where the visits are read.
* ``last_paid_sessions_any_medium`` adds the unpaid visits at the winning
  instant with an equi-join on (visitor, time). Keying the shuffle on both
  columns spreads a hot visitor's visits over all partitions.
* ``credit_leads`` streams leads through one inner sort-merge join against
  the clicks (few rows per visitor), so memory per task never depends on how
  many leads one visitor has. A visitor with more lead rows than one task
  should take is split over several tasks (its clicks are copied to each),
  so a hot visitor does not make one straggler. Clicks without a qualifying lead meet a marker
  row made from the per-visitor click time and latest lead time (two hash
  aggregates), instead of an outer join that would buffer all of a visitor's
  leads, and the clicks themselves are computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.channels import ORGANIC, is_paid
from clickcredit.schemas import ATTRIBUTION_COLUMNS

_VISIT_COLUMNS = ["visitor_id", "visit_date", "source", "medium", "campaign"]
_LEAD_COLUMNS = ["lead_id", "created_at", "amount", "closing_reason", "status_id"]

# Lead rows of one visitor above which its leads are split over several join tasks.
HOT_VISITOR_LEAD_ROWS = 1_000_000
# Most join tasks one visitor's leads are split over.
MAX_VISITOR_SPLITS = 4096
# Paid visits of one visitor above which its last paid click is picked by a
# broadcast filter instead of the ranked window.
HOT_VISITOR_VISITS = 1_000_000


def last_paid_time(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Latest paid visit time per visitor: ``visitor_id, last_paid_click_date``.

    NULL visitor_id forms a group of its own; the time is NULL only when all
    of the group's paid visits lack one. Later organic visits change nothing.
    """
    return (
        sessions.where(is_paid("medium", organic))
        .groupBy("visitor_id")
        .agg(F.max("visit_date").alias("last_paid_click_date"))
    )


def _known_visits(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())


def paid_visit_stats(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Per visitor with a paid visit that has a time: ``visitor_id, last_paid_click_date, paid_visits``.

    One aggregate serves both the click instants and the hot-visitor list, so
    a query that needs both shuffles it once.
    """
    return (
        _known_visits(sessions)
        .where(is_paid("medium", organic))
        .groupBy("visitor_id")
        .agg(F.max("visit_date").alias("last_paid_click_date"), F.count(F.lit(1)).alias("paid_visits"))
    )


def click_instants(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """``visitor_id, last_paid_click_date`` of every visitor with a paid visit that has a time."""
    # The filter is always true; it keeps the count in the aggregate, so the
    # aggregate is the same as the hot list's and is computed once.
    return (
        paid_visit_stats(sessions, organic)
        .where(F.col("paid_visits") > 0)
        .select("visitor_id", "last_paid_click_date")
    )


def last_paid_sessions(
    sessions: DataFrame, organic: str = ORGANIC, hot_visits: int = HOT_VISITOR_VISITS
) -> DataFrame:
    """Every paid visit at its visitor's last paid instant, ties and repeats kept.

    Columns: visitor_id, visit_date, source, medium, campaign.

    Visitors with more than ``hot_visits`` paid visits skip the ranked window:
    their click instants are broadcast (at most one row per ``hot_visits``
    paid visits) and their winning visits are picked by a filter where they
    are read, with no shuffle, so even many identical copies of one visit
    stay spread over the tasks that read them.
    """
    if hot_visits < 1:
        raise ValueError(f"hot_visits must be at least 1, got {hot_visits}")
    paid = _known_visits(sessions).where(is_paid("medium", organic)).select(*_VISIT_COLUMNS)
    hot = F.broadcast(
        paid_visit_stats(sessions, organic)
        .where(F.col("paid_visits") > hot_visits)
        .select(F.col("visitor_id").alias("_hot_visitor"), F.col("last_paid_click_date").alias("_hot_instant"))
    )
    latest_first = Window.partitionBy("visitor_id").orderBy(F.col("visit_date").desc())
    ranked = (
        paid.join(hot, F.col("visitor_id") == F.col("_hot_visitor"), "left_anti")
        .withColumn("_rank", F.rank().over(latest_first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
    hot_winners = paid.join(
        hot, (F.col("visitor_id") == F.col("_hot_visitor")) & (F.col("visit_date") == F.col("_hot_instant")), "inner"
    ).select(*_VISIT_COLUMNS)
    return ranked.unionByName(hot_winners)


def last_paid_sessions_any_medium(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Every visit, of any medium, at the instant of its visitor's last paid click.

    The paid winners come from :func:`last_paid_sessions`; organic and
    NULL-medium visits at the same instant are added by an equi-join on
    (visitor_id, visit_date) with the per-visitor maximum, a hash aggregate
    that needs no second sort. Columns as in :func:`last_paid_sessions`.
    """
    paid = last_paid_sessions(sessions, organic)
    instants = click_instants(sessions, organic)
    unpaid = _known_visits(sessions).where(~is_paid("medium", organic))
    return paid.unionByName(visits_at(unpaid, instants))


def visits_at(sessions: DataFrame, instants: DataFrame) -> DataFrame:
    """Visits whose (visitor_id, visit_date) equals a (visitor_id, last_paid_click_date) of ``instants``.

    The equi-join is keyed on both columns, so its shuffle spreads a visitor
    with many visits over all partitions.
    """
    keyed = instants.where(F.col("visitor_id").isNotNull() & F.col("last_paid_click_date").isNotNull()).select(
        F.col("visitor_id").alias("_visitor"), F.col("last_paid_click_date").alias("_instant")
    )
    visits = sessions.select(*_VISIT_COLUMNS)
    return visits.join(
        keyed,
        (visits["visitor_id"] == keyed["_visitor"]) & (visits["visit_date"] == keyed["_instant"]),
        "inner",
    ).select(*_VISIT_COLUMNS)


def hot_visitor_splits(counts: DataFrame, visitor: str, rows: str, hot_rows: int) -> DataFrame:
    """Broadcast list of hot visitors and their split counts: ``_hot_visitor, _splits``.

    ``counts`` holds one row per visitor with its row count in ``rows``.
    Visitors with more than ``hot_rows`` rows get ``ceil(rows / hot_rows)``
    splits, at most ``MAX_VISITOR_SPLITS``. At most (total rows / hot_rows)
    visitors qualify, which bounds the broadcast.
    """
    if hot_rows < 1:
        raise ValueError(f"hot_rows must be at least 1, got {hot_rows}")
    return F.broadcast(
        counts.where(F.col(rows) > hot_rows).select(
            F.col(visitor).alias("_hot_visitor"),
            F.least(F.lit(MAX_VISITOR_SPLITS), F.ceil(F.col(rows) / F.lit(hot_rows))).cast("int").alias("_splits"),
        )
    )


def split_of(row_hash: Column) -> Column:
    """Split of a row after a left join with :func:`hot_visitor_splits`: 0 unless its visitor is hot."""
    return F.coalesce(F.pmod(row_hash, F.col("_splits")).cast("int"), F.lit(0))


def copy_per_split(df: DataFrame, hot: DataFrame, visitor: str) -> DataFrame:
    """``df`` plus ``_click_split``: rows of hot visitors copied once per split, others once with split 0."""
    columns = df.columns
    return df.join(hot, F.col(visitor) == F.col("_hot_visitor"), "left").select(
        *columns,
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1)).alias("_click_split"),
    )


def credit_leads(
    clicks: DataFrame,
    leads: DataFrame,
    instants: DataFrame | None = None,
    extra_lead_columns: tuple[str, ...] = (),
    hot_lead_rows: int = HOT_VISITOR_LEAD_ROWS,
) -> DataFrame:
    """Pair each click with every lead of its visitor created at or after it.

    ``clicks`` needs ``visitor_id`` and ``visit_date`` (the click instant) and
    may carry any other columns. Each click yields one row per qualifying lead
    row (repeats included), or one row with NULL lead columns when there is
    none. Lead columns added: lead_id, created_at, amount, closing_reason,
    status_id, then ``extra_lead_columns``.

    ``instants`` (visitor_id, last_paid_click_date) names each visitor's click
    instant; every click of a visitor must be at that instant. Passing it lets
    the clicks be read once: visitors whose latest lead is older than their
    click (or who have no lead) get one marker row built from ``instants``,
    and a single inner join, with the lead rows streamed and the few clicks
    per visitor buffered, yields both kinds of output row.

    A visitor with more than ``hot_lead_rows`` lead rows has its leads split
    over ``ceil(rows / hot_lead_rows)`` join tasks (at most
    ``MAX_VISITOR_SPLITS``) and its clicks copied to each, so one visitor
    holding a large share of all leads does not land in a single task. The
    join is keyed on (visitor, split); every lead row meets every click of its
    visitor exactly once, so the result is the same as without splitting.
    """
    if instants is None:
        instants = clicks.select(
            "visitor_id", F.col("visit_date").alias("last_paid_click_date")
        ).distinct()
    lead_columns = [*_LEAD_COLUMNS, *extra_lead_columns]
    known_leads = leads.where(F.col("visitor_id").isNotNull())
    lead_types = {f.name: f.dataType for f in leads.schema.fields}
    per_visitor = known_leads.groupBy(F.col("visitor_id").alias("_lead_visitor")).agg(
        F.max("created_at").alias("_latest_lead"), F.count(F.lit(1)).alias("_lead_rows")
    )
    hot = hot_visitor_splits(per_visitor, "_lead_visitor", "_lead_rows", hot_lead_rows)
    # Content plus the input partition's index: a re-run task reproduces it,
    # and copies of one lead read in different partitions are spread too.
    lead_split = split_of(F.xxhash64("lead_id", "created_at", F.spark_partition_id()))
    lead_rows = known_leads.join(hot, F.col("visitor_id") == F.col("_hot_visitor"), "left").select(
        F.col("visitor_id").alias("_lead_visitor"),
        lead_split.alias("_lead_split"),
        F.lit(False).alias("_no_lead"),
        *lead_columns,
    )
    markers = (
        instants.where(F.col("visitor_id").isNotNull() & F.col("last_paid_click_date").isNotNull())
        .join(per_visitor, F.col("visitor_id") == F.col("_lead_visitor"), "left")
        .where(F.col("_latest_lead").isNull() | (F.col("_latest_lead") < F.col("last_paid_click_date")))
        .select(
            F.col("visitor_id").alias("_lead_visitor"),
            F.lit(0).alias("_lead_split"),
            F.lit(True).alias("_no_lead"),
            *[F.lit(None).cast(lead_types[c]).alias(c) for c in lead_columns],
        )
    )
    candidates = lead_rows.unionByName(markers)
    split_clicks = copy_per_split(clicks, hot, "visitor_id")
    return (
        candidates.join(
            split_clicks,
            (candidates["_lead_visitor"] == split_clicks["visitor_id"])
            & (candidates["_lead_split"] == split_clicks["_click_split"])
            & (candidates["_no_lead"] | (candidates["created_at"] >= split_clicks["visit_date"])),
            "inner",
        )
        .drop("_lead_visitor", "_lead_split", "_no_lead", "_click_split")
    )


def paid_clicks(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Last paid clicks with their UTM columns named as in the attribution table."""
    return last_paid_sessions(sessions, organic).select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )


def attribute_leads(sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Visitor-level attribution table: last paid click x leads at or after it.

    Ten columns: visitor_id, visit_date (the click instant), utm_source,
    utm_medium, utm_campaign, lead_id, created_at, amount, closing_reason,
    status_id. Unordered; see :mod:`clickcredit.operators.ordering`.
    """
    return credit_paid_clicks(sessions, leads, organic).select(*ATTRIBUTION_COLUMNS)


def credit_paid_clicks(
    sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC, extra_lead_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Last paid clicks with their credited leads (see :func:`credit_leads`)."""
    instants = click_instants(sessions, organic)
    return credit_leads(paid_clicks(sessions, organic), leads, instants, extra_lead_columns)


def with_lead_lag(attributed: DataFrame) -> DataFrame:
    """Attribution rows plus ``intervals``: calendar days from click to lead.

    Counts midnights crossed (23:59 to 00:01 is one day), NULL without a lead.
    """
    return attributed.withColumn(
        "intervals",
        F.datediff(F.to_date("created_at"), F.to_date("visit_date")).cast("int"),
    )


LAST_PAID_TIME_SQL = """
SELECT visitor_id, max(visit_date) AS last_paid_click_date
FROM sessions
WHERE medium IS NOT NULL AND medium <> 'organic'
GROUP BY visitor_id
"""

LAST_PAID_SESSIONS_SQL = """
WITH t AS (
  SELECT visitor_id, max(visit_date) AS t
  FROM sessions
  WHERE medium IS NOT NULL AND medium <> 'organic' AND visitor_id IS NOT NULL
  GROUP BY visitor_id
)
SELECT s.visitor_id, s.visit_date, s.source, s.medium, s.campaign
FROM sessions s JOIN t ON s.visitor_id = t.visitor_id AND s.visit_date = t.t
WHERE s.medium IS NOT NULL AND s.medium <> 'organic'
"""

LAST_PAID_SESSIONS_ANY_MEDIUM_SQL = """
WITH t AS (
  SELECT visitor_id, max(visit_date) AS t
  FROM sessions
  WHERE medium IS NOT NULL AND medium <> 'organic' AND visitor_id IS NOT NULL
  GROUP BY visitor_id
)
SELECT s.visitor_id, s.visit_date, s.source, s.medium, s.campaign
FROM sessions s JOIN t ON s.visitor_id = t.visitor_id AND s.visit_date = t.t
"""

ATTRIBUTE_LEADS_SQL = """
WITH t AS (
  SELECT visitor_id, max(visit_date) AS t
  FROM sessions
  WHERE medium IS NOT NULL AND medium <> 'organic' AND visitor_id IS NOT NULL
  GROUP BY visitor_id
), clicks AS (
  SELECT s.visitor_id, s.visit_date, s.source, s.medium, s.campaign
  FROM sessions s JOIN t ON s.visitor_id = t.visitor_id AND s.visit_date = t.t
  WHERE s.medium IS NOT NULL AND s.medium <> 'organic'
)
SELECT c.visitor_id, c.visit_date, c.source AS utm_source, c.medium AS utm_medium,
       c.campaign AS utm_campaign, l.lead_id, l.created_at, l.amount,
       l.closing_reason, l.status_id
FROM clicks c
LEFT JOIN leads l ON l.visitor_id = c.visitor_id AND l.created_at >= c.visit_date
"""

WITH_LEAD_LAG_SQL = f"""
SELECT a.*, CAST(CAST(created_at AS DATE) - CAST(visit_date AS DATE) AS INTEGER) AS intervals
FROM ({ATTRIBUTE_LEADS_SQL}) a
"""
