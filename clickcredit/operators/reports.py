"""Reports over the attribution table: lead counts, channels and time to lead.

The lag percentile uses Spark's ``percentile_disc``, whose aggregation buffer
is a map from value to count: intervals are whole days, so the buffer holds
at most one entry per distinct lag however many rows there are, and the
aggregate merges partially on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.channels import ORGANIC, PURCHASE_STATUS, is_paid
from clickcredit.functions.reasons import normalised_reason
from clickcredit.operators.clicks import (
    HOT_VISITOR_LEAD_ROWS,
    copy_per_split,
    credit_paid_clicks,
    hot_visitor_splits,
    last_paid_sessions,
    split_of,
)
from clickcredit.schemas import UTM

# utm_source values of the two ad platforms.
AD_SOURCES = ("vk", "yandex")
# Share of attributed leads the lead-lag reports cover.
LEAD_LAG_SHARE = 0.9


def _percentile_disc(column: str, share: float) -> F.Column:
    if not 0.0 <= share <= 1.0:
        raise ValueError(f"share must lie in [0, 1], got {share}")
    return F.expr(f"percentile_disc({share!r}) WITHIN GROUP (ORDER BY {column})")


def lagged_leads(lagged: DataFrame) -> DataFrame:
    """Rows of the lagged attribution table that carry a lead."""
    return lagged.where(F.col("lead_id").isNotNull())


def lead_lag_percentile(lagged: DataFrame, share: float = LEAD_LAG_SHARE) -> DataFrame:
    """Smallest lag (days) within which ``share`` of attributed lead rows are created.

    Exactly one row; NULL when there are no lead rows.
    """
    return lagged_leads(lagged).agg(
        _percentile_disc("intervals", share).cast("int").alias("leads_close_interval")
    )


def lead_lag_by_source(lagged: DataFrame, share: float = LEAD_LAG_SHARE) -> DataFrame:
    """The lag percentile and row count per paid source."""
    return (
        lagged_leads(lagged)
        .groupBy("utm_source")
        .agg(
            _percentile_disc("intervals", share).cast("int").alias("leads_close_interval"),
            F.count(F.lit(1)).alias("rows_count"),
        )
    )


def lead_lag_by_campaign(lagged: DataFrame, share: float = LEAD_LAG_SHARE) -> DataFrame:
    """The lag percentile and row count per UTM triple, to spot slowly converting campaigns."""
    return (
        lagged_leads(lagged)
        .groupBy(*UTM)
        .agg(
            _percentile_disc("intervals", share).cast("int").alias("leads_close_interval"),
            F.count(F.lit(1)).alias("rows_count"),
        )
    )


def lead_lag_histogram(lagged: DataFrame) -> DataFrame:
    """Rows and distinct leads per lag in days; lags without rows are not filled in."""
    return (
        lagged_leads(lagged)
        .groupBy("intervals")
        .agg(F.count(F.lit(1)).alias("rows_count"), F.countDistinct("lead_id").alias("leads_count"))
    )


def attributed_lead_count(attributed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of distinct leads credited to some last paid click, overall (one row) or per ``by`` group."""
    grouped = attributed.groupBy(*by) if by else attributed.groupBy()
    return grouped.agg(F.countDistinct("lead_id").alias("leads_count"))


def leads_by_channel(attributed: DataFrame) -> DataFrame:
    """Distinct attributed leads per utm_source (0 for a source with clicks only)."""
    return attributed.groupBy("utm_source").agg(F.countDistinct("lead_id").alias("leads_count"))


def visitors_by_channel(attributed: DataFrame) -> DataFrame:
    """Distinct attributed visitors per utm_source."""
    return attributed.groupBy("utm_source").agg(F.countDistinct("visitor_id").alias("visitors_count"))


def visitors_by_campaign(attributed: DataFrame, by: Sequence[str] = tuple(UTM)) -> DataFrame:
    """Distinct attributed visitors per UTM triple (or per the ``by`` columns)."""
    return attributed.groupBy(*by).agg(F.countDistinct("visitor_id").alias("visitors_count"))


def attribution_by_learning_format(
    sessions: DataFrame, leads: DataFrame, purchase_status: int = PURCHASE_STATUS, organic: str = ORGANIC
) -> DataFrame:
    """Attributed leads, purchases and revenue per course format and paid source.

    Each attributed lead counts once per (learning_format, utm_source), even
    when tied clicks or repeated lead rows give it several attribution rows;
    a lead credited to tied clicks of two sources counts for both.
    purchases_count counts leads with the purchase status, and revenue sums
    their amounts over leads of every status (NULL when none has one).
    """
    credited = credit_paid_clicks(sessions, leads, organic, extra_lead_columns=("learning_format",))
    per_lead = (
        credited.where(F.col("lead_id").isNotNull())
        .select("learning_format", "utm_source", "lead_id", "status_id", "amount")
        .dropDuplicates(["learning_format", "utm_source", "lead_id"])
    )
    return per_lead.groupBy("learning_format", "utm_source").agg(
        F.count(F.lit(1)).alias("leads_count"),
        F.count(F.when(F.col("status_id") == purchase_status, F.lit(1))).alias("purchases_count"),
        F.sum("amount").alias("revenue"),
    )


def closing_reasons_by_channel(attributed: DataFrame) -> DataFrame:
    """Attributed leads per paid source, CRM status and closing reason.

    Shows why each channel's leads were won or lost. Columns: utm_source,
    status_id, closing_reason (folded by :func:`normalised_reason`),
    leads_count and amount. Each attributed lead counts once per utm_source,
    even when tied clicks or repeated lead rows give it several attribution
    rows; amount sums those leads' amounts (NULL when none has one).

    The de-duplication shuffles on (utm_source, lead_id), which spreads a
    source holding most leads over all partitions; the grouping that follows
    merges partially on the map side.
    """
    per_lead = (
        attributed.where(F.col("lead_id").isNotNull())
        .select(
            "utm_source",
            "lead_id",
            "status_id",
            normalised_reason("closing_reason").alias("closing_reason"),
            "amount",
        )
        .dropDuplicates(["utm_source", "lead_id"])
    )
    return per_lead.groupBy("utm_source", "status_id", "closing_reason").agg(
        F.count(F.lit(1)).alias("leads_count"),
        F.sum("amount").alias("amount"),
    )


def retargeting_audiences(
    sessions: DataFrame, leads: DataFrame, sources: Sequence[str] = AD_SOURCES, organic: str = ORGANIC
) -> DataFrame:
    """Visitors without any lead whose last paid click came from one of ``sources``, once per source.

    Columns: utm_source, visitor_id, last_paid_click_date. Clicks tied between
    sources put a visitor in each of their lists.
    """
    clicks = (
        last_paid_sessions(sessions, organic)
        .where(F.col("source").isin(*sources))
        .select(F.col("source").alias("utm_source"), "visitor_id", F.col("visit_date").alias("last_paid_click_date"))
        .distinct()
    )
    known = leads.where(F.col("visitor_id").isNotNull()).select("visitor_id").distinct()
    return clicks.join(known, "visitor_id", "left_anti").select(*clicks.columns)


def unattributed_leads(
    sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC, hot_lead_rows: int = HOT_VISITOR_LEAD_ROWS
) -> DataFrame:
    """Leads no last paid click is credited with, one row per lead_id, with the reason.

    A lead is credited exactly when its visitor has a last paid click and the
    lead was created at or after it, so one join with the per-visitor click
    time decides it: ``no_visitor`` (NULL visitor), ``no_paid_click`` (no paid
    visit with a time) or ``not_after_click`` (created before the click, or
    without a time). A visitor with more than ``hot_lead_rows`` leads is split
    over several join tasks, as in :func:`clickcredit.operators.clicks.credit_leads`.
    """
    clicks = (
        sessions.where(is_paid("medium", organic) & F.col("visitor_id").isNotNull())
        .groupBy(F.col("visitor_id").alias("_visitor"))
        .agg(F.max("visit_date").alias("_click"))
        .where(F.col("_click").isNotNull())
    )
    one_per_lead = leads.where(F.col("lead_id").isNotNull()).dropDuplicates(["lead_id"])
    # Leads without a visitor skip the join, where they would all meet in one task.
    with_visitor = one_per_lead.where(F.col("visitor_id").isNotNull())
    per_visitor = (
        with_visitor.groupBy(F.col("visitor_id").alias("_lead_visitor"))
        .agg(F.count(F.lit(1)).alias("_lead_rows"))
    )
    hot = hot_visitor_splits(per_visitor, "_lead_visitor", "_lead_rows", hot_lead_rows)
    split_leads = with_visitor.join(hot, F.col("visitor_id") == F.col("_hot_visitor"), "left").select(
        *with_visitor.columns, split_of(F.xxhash64("lead_id")).alias("_lead_split")
    )
    split_clicks = copy_per_split(clicks, hot, "_visitor")
    joined = split_leads.join(
        split_clicks,
        (split_leads["visitor_id"] == split_clicks["_visitor"])
        & (split_leads["_lead_split"] == split_clicks["_click_split"]),
        "left",
    )
    reason = (
        F.when(F.col("_click").isNull(), F.lit("no_paid_click"))
        .when(F.col("created_at").isNull() | (F.col("created_at") < F.col("_click")), F.lit("not_after_click"))
    )
    columns = ["lead_id", "visitor_id", "created_at", "amount", "status_id"]
    return (
        joined.select(*columns, reason.alias("reason")).where(F.col("reason").isNotNull())
        .unionByName(
            one_per_lead.where(F.col("visitor_id").isNull()).select(*columns, F.lit("no_visitor").alias("reason"))
        )
    )


ATTRIBUTED_SQL_TEMPLATE = """
WITH t AS (
  SELECT visitor_id, max(visit_date) AS t
  FROM sessions
  WHERE medium IS NOT NULL AND medium <> 'organic' AND visitor_id IS NOT NULL
  GROUP BY visitor_id
), clicks AS (
  SELECT s.visitor_id, s.visit_date, s.source, s.medium, s.campaign
  FROM sessions s JOIN t ON s.visitor_id = t.visitor_id AND s.visit_date = t.t
  WHERE s.medium IS NOT NULL AND s.medium <> 'organic'
), a AS (
  SELECT c.visitor_id, c.visit_date, c.source AS utm_source, c.medium AS utm_medium,
         c.campaign AS utm_campaign, l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id,
         CAST(CAST(l.created_at AS DATE) - CAST(c.visit_date AS DATE) AS INTEGER) AS intervals
  FROM clicks c
  LEFT JOIN leads l ON l.visitor_id = c.visitor_id AND l.created_at >= c.visit_date
)
"""

LEAD_LAG_PERCENTILE_SQL = ATTRIBUTED_SQL_TEMPLATE + """
SELECT CAST(quantile_disc(intervals, 0.9) AS INTEGER) AS leads_close_interval
FROM a WHERE lead_id IS NOT NULL
"""

LEAD_LAG_BY_SOURCE_SQL = ATTRIBUTED_SQL_TEMPLATE + """
SELECT utm_source, CAST(quantile_disc(intervals, 0.9) AS INTEGER) AS leads_close_interval,
       count(*) AS rows_count
FROM a WHERE lead_id IS NOT NULL GROUP BY utm_source
"""

LEAD_LAG_BY_CAMPAIGN_SQL = ATTRIBUTED_SQL_TEMPLATE + """
SELECT utm_source, utm_medium, utm_campaign,
       CAST(quantile_disc(intervals, 0.9) AS INTEGER) AS leads_close_interval, count(*) AS rows_count
FROM a WHERE lead_id IS NOT NULL GROUP BY utm_source, utm_medium, utm_campaign
"""

LEAD_LAG_HISTOGRAM_SQL = ATTRIBUTED_SQL_TEMPLATE + """
SELECT intervals, count(*) AS rows_count, count(DISTINCT lead_id) AS leads_count
FROM a WHERE lead_id IS NOT NULL GROUP BY intervals
"""

ATTRIBUTED_LEAD_COUNT_SQL = ATTRIBUTED_SQL_TEMPLATE + """
SELECT count(DISTINCT lead_id) AS leads_count FROM a
"""

LEADS_BY_CHANNEL_SQL = ATTRIBUTED_SQL_TEMPLATE + """
SELECT utm_source, count(DISTINCT lead_id) AS leads_count FROM a GROUP BY utm_source
"""

VISITORS_BY_CHANNEL_SQL = ATTRIBUTED_SQL_TEMPLATE + """
SELECT utm_source, count(DISTINCT visitor_id) AS visitors_count FROM a GROUP BY utm_source
"""

ATTRIBUTION_BY_LEARNING_FORMAT_SQL = """
WITH t AS (
  SELECT visitor_id, max(visit_date) AS t
  FROM sessions
  WHERE medium IS NOT NULL AND medium <> 'organic' AND visitor_id IS NOT NULL
  GROUP BY visitor_id
), pairs AS (
  SELECT DISTINCT l.learning_format, s.source AS utm_source, l.lead_id, l.status_id, l.amount
  FROM sessions s JOIN t ON s.visitor_id = t.visitor_id AND s.visit_date = t.t
  JOIN leads l ON l.visitor_id = s.visitor_id AND l.created_at >= s.visit_date
  WHERE s.medium IS NOT NULL AND s.medium <> 'organic' AND l.lead_id IS NOT NULL
)
SELECT learning_format, utm_source, count(*) AS leads_count,
       count(CASE WHEN status_id = 142 THEN 1 END) AS purchases_count,
       CAST(sum(amount) AS BIGINT) AS revenue
FROM pairs GROUP BY learning_format, utm_source
"""

CLOSING_REASONS_BY_CHANNEL_SQL = ATTRIBUTED_SQL_TEMPLATE + r"""
, per_lead AS (
  SELECT DISTINCT utm_source, lead_id, status_id,
         nullif(lower(trim(regexp_replace(closing_reason, '[ \t\n\r\f\x0B]+', ' ', 'g'))), '') AS closing_reason,
         amount
  FROM a WHERE lead_id IS NOT NULL
)
SELECT utm_source, status_id, closing_reason, count(*) AS leads_count, CAST(sum(amount) AS BIGINT) AS amount
FROM per_lead GROUP BY utm_source, status_id, closing_reason
"""

UNATTRIBUTED_LEADS_SQL = ATTRIBUTED_SQL_TEMPLATE + """
, one AS (
  SELECT DISTINCT lead_id, visitor_id, created_at, amount, status_id FROM leads WHERE lead_id IS NOT NULL
)
SELECT one.*,
       CASE WHEN one.visitor_id IS NULL THEN 'no_visitor'
            WHEN t.t IS NULL THEN 'no_paid_click'
            ELSE 'not_after_click' END AS reason
FROM one LEFT JOIN t ON t.visitor_id = one.visitor_id AND t.t IS NOT NULL
WHERE one.lead_id NOT IN (SELECT lead_id FROM a WHERE lead_id IS NOT NULL)
"""

RETARGETING_AUDIENCES_SQL = """
WITH t AS (
  SELECT visitor_id, max(visit_date) AS t FROM sessions
  WHERE medium IS NOT NULL AND medium <> 'organic' AND visitor_id IS NOT NULL GROUP BY visitor_id
)
SELECT DISTINCT s.source AS utm_source, s.visitor_id, s.visit_date AS last_paid_click_date
FROM sessions s JOIN t ON t.visitor_id = s.visitor_id AND t.t = s.visit_date
WHERE s.medium IS NOT NULL AND s.medium <> 'organic' AND s.source IN ('vk', 'yandex')
  AND NOT EXISTS (SELECT 1 FROM leads l WHERE l.visitor_id = s.visitor_id)
"""
