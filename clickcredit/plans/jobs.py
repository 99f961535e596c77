"""Batch jobs that build, store and export the result tables.

Each job reads all history, writes its table as a new version of a stored
table (see :mod:`clickcredit.sources.storage`) and publishes it only when it
is complete, so a failed run leaves the previous version live. Extracts are
computed from the stored rows, not recomputed from the inputs.

The ``*_job`` functions take DataFrames and an output folder; the functions
with a ``(spark, folder)`` signature read the input tables from ``folder``
and write under the session's shared work folder.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit import operators as ops
from clickcredit.functions.channels import is_paid
from clickcredit.operators.campaigns import attach_spend, outcomes_of_clicks
from clickcredit.operators.cleaning import clean_visits, unusable_visits
from clickcredit.operators.clicks import paid_clicks
from clickcredit.operators.history import campaign_history
from clickcredit.operators.reports import AD_SOURCES
from clickcredit.schemas import ATTRIBUTION_COLUMNS, SPEND_KEY
from clickcredit.sources.export import export_csv, read_csv, stage_csv
from clickcredit.sources.storage import (
    Manifest,
    StoredTable,
    files_fingerprint,
    new_folder,
    read_text,
    replace_file,
    tasks_kept_small,
    work_root,
    write_text_new,
)
from clickcredit.sources.tables import read_ad_tables, read_leads, read_sessions


def job_root(spark: SparkSession, job: str) -> str:
    return f"{work_root(spark)}/clickcredit/{job}"


def output_folder(spark: SparkSession, job: str, folder: str) -> str:
    """The job's output folder for the tables in ``folder``; the next run replaces what it holds."""
    return f"{job_root(spark, job)}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def publish_with_extract(
    df: DataFrame, root: str, extract: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    """Store ``df`` as the new version of the table at ``root`` and its extract as the CSV file ``path``.

    Both are complete before either replaces its earlier version, so a run
    that fails while computing leaves both as they were.
    """
    spark, store = df.sparkSession, StoredTable(df.sparkSession, root)
    data = store.write_folder(df)
    staged = stage_csv(extract(spark.read.schema(df.schema).parquet(data)), path)
    store.commit(Manifest(parts={"all": data}, schema=df.schema.json()))
    replace_file(spark, staged, path)
    return store.read()


# Attribution ---------------------------------------------------------------


def run_last_paid_click(sessions: DataFrame, leads: DataFrame, out: str) -> DataFrame:
    """Store the attribution table under ``out/attribution`` and its top-ten CSV extract."""
    attributed = ops.attribute_leads(sessions, leads)
    return publish_with_extract(
        attributed, f"{out}/attribution", ops.top_attributions, f"{out}/attribution_top10.csv"
    )


def last_paid_click_job(spark: SparkSession, folder: str) -> DataFrame:
    out = output_folder(spark, "last_paid_click", folder)
    return run_last_paid_click(read_sessions(spark, folder), read_leads(spark, folder), out)


def export_attribution_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the attribution extract and return it read back from the file."""
    attributed = ops.attribute_leads(read_sessions(spark, folder), read_leads(spark, folder))
    top = ops.top_attributions(attributed)
    path = export_csv(top, f"{new_folder(job_root(spark, 'export_attribution'), prefix='run')}/top10.csv")
    return read_csv(spark, path, top.schema)


# Daily campaign table --------------------------------------------------------


def run_daily_campaigns(sessions: DataFrame, leads: DataFrame, ad_tables: list[DataFrame], out: str) -> DataFrame:
    """Store the daily campaign table under ``out/daily_campaigns`` and its top-fifteen extract."""
    daily = ops.daily_campaigns(sessions, leads, *ad_tables)
    return publish_with_extract(
        daily, f"{out}/daily_campaigns", ops.top_daily_campaigns, f"{out}/daily_campaigns_top15.csv"
    )


def daily_campaign_job(spark: SparkSession, folder: str) -> DataFrame:
    out = output_folder(spark, "daily_campaign", folder)
    return run_daily_campaigns(
        read_sessions(spark, folder), read_leads(spark, folder), read_ad_tables(spark, folder), out
    )


def export_daily_campaigns_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily campaign extract and return it read back from the file."""
    daily = ops.daily_campaigns(read_sessions(spark, folder), read_leads(spark, folder), *read_ad_tables(spark, folder))
    top = ops.top_daily_campaigns(daily)
    path = export_csv(top, f"{new_folder(job_root(spark, 'export_daily_campaigns'), prefix='run')}/top15.csv")
    return read_csv(spark, path, top.schema)


def run_campaign_history(sessions: DataFrame, leads: DataFrame, ad_tables: list[DataFrame], out: str) -> DataFrame:
    """Store the daily campaign table of every past week's end under ``out/campaign_history``; a later run replaces it."""
    history = campaign_history(sessions, leads, *ad_tables)
    return StoredTable(sessions.sparkSession, f"{out}/campaign_history").replace(history)


def campaign_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    out = output_folder(spark, "campaign_history", folder)
    return run_campaign_history(
        read_sessions(spark, folder), read_leads(spark, folder), read_ad_tables(spark, folder), out
    )


# Visits ------------------------------------------------------------------------


def run_clean_visits(sessions: DataFrame, out: str) -> DataFrame:
    """Store clean visits under ``out/visits``, and those without visitor or time unchanged under ``out/quarantine``."""
    spark = sessions.sparkSession
    StoredTable(spark, f"{out}/quarantine").replace(unusable_visits(sessions))
    # Hardly any visit repeats, so a task that drops repeats holds nearly all rows it gets.
    with tasks_kept_small(sessions):
        return StoredTable(spark, f"{out}/visits").replace(clean_visits(sessions))


def clean_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_clean_visits(read_sessions(spark, folder), output_folder(spark, "clean_visits", folder))


def run_retargeting_audiences(
    sessions: DataFrame, leads: DataFrame, out: str, sources: tuple[str, ...] = AD_SOURCES
) -> DataFrame:
    """Store one audience list for each of ``sources`` under ``out/<source>``, in place of the earlier one.

    A list holds the visitors whose last paid click came from the source and who
    never left a lead. An empty list replaces the earlier one too.
    """
    spark = sessions.sparkSession
    audiences = ops.retargeting_audiences(sessions, leads, sources)
    lists = [
        StoredTable(spark, f"{out}/{source}").replace(audiences.where(F.col("utm_source") == source)) for source in sources
    ]
    return functools.reduce(DataFrame.unionByName, lists)


def retargeting_audiences_job(spark: SparkSession, folder: str) -> DataFrame:
    out = output_folder(spark, "retargeting_audiences", folder)
    return run_retargeting_audiences(read_sessions(spark, folder), read_leads(spark, folder), out)


def run_invalid_clicks(sessions: DataFrame, ad_tables: list[DataFrame], out: str) -> DataFrame:
    """Store people's visits under ``out/visits``, those of bots under ``out/quarantine``, and the report of wasted clicks.

    The list of bots is kept under ``out/bots`` and the report under ``out/invalid_clicks``.
    """
    spark = sessions.sparkSession
    bots = StoredTable(spark, f"{out}/bots").replace(ops.bots(sessions))
    valid = StoredTable(spark, f"{out}/visits").replace(ops.visits_of(sessions, bots, others=True))
    invalid = StoredTable(spark, f"{out}/quarantine").replace(ops.visits_of(sessions, bots))
    return StoredTable(spark, f"{out}/invalid_clicks").replace(ops.invalid_clicks(valid, invalid, *ad_tables))


def invalid_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    out = output_folder(spark, "invalid_clicks", folder)
    return run_invalid_clicks(read_sessions(spark, folder), read_ad_tables(spark, folder), out)


# Spend -------------------------------------------------------------------------


def run_acquisition_costs(sessions: DataFrame, leads: DataFrame, ad_tables: list[DataFrame], out: str) -> DataFrame:
    """Store what every lead cost under ``out/lead_costs``, and the spend that reached no lead.

    ``out/spend_without_visits`` has the spend of days and campaigns without a visit,
    ``out/spend_without_leads`` that on visits that no lead follows. If the three do
    not add up to all spend, the run fails and leaves the earlier tables in place.
    """
    spark = sessions.sparkSession
    shared = StoredTable(spark, f"{out}/work/spend_per_visit").replace(ops.spend_per_visit(sessions, *ad_tables))
    visits = StoredTable(spark, f"{out}/work/bought_visits").replace(ops.bought_visits(sessions, leads, shared))
    results = {
        "lead_costs": ops.acquisition_costs(visits, leads),
        "spend_without_visits": shared.where("visits_count = 0").select(*SPEND_KEY, "spend"),
        "spend_without_leads": visits.where("NOT followed")
        .groupBy(*SPEND_KEY)
        .agg(F.count(F.lit(1)).alias("clicks_count"), F.sum("visit_cost").alias("spend")),
    }
    tables = {name: StoredTable(spark, f"{out}/{name}") for name in results}
    data = {name: tables[name].write_folder(df) for name, df in results.items()}
    written = {name: spark.read.schema(df.schema).parquet(data[name]) for name, df in results.items()}
    amount = lambda df, column: df.agg(F.sum(column).cast("double")).first()[0] or 0.0
    # Taken from the ad rows themselves, so that rows lost on the way are noticed.
    spent = sum(amount(ads, "daily_spent") for ads in ad_tables)
    told = sum(amount(df, "acquisition_cost" if name == "lead_costs" else "spend") for name, df in written.items())
    if not math.isclose(spent, told, rel_tol=1e-6, abs_tol=0.01):
        raise RuntimeError(f"costs of {told} do not add up to the spend of {spent}")
    for name, df in results.items():
        tables[name].commit(Manifest(parts={"all": data[name]}, schema=df.schema.json()))
    return tables["lead_costs"].read()


def acquisition_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    out = output_folder(spark, "acquisition_cost", folder)
    return run_acquisition_costs(
        read_sessions(spark, folder), read_leads(spark, folder), read_ad_tables(spark, folder), out
    )


def run_budget_plan(sessions: DataFrame, leads: DataFrame, ad_tables: list[DataFrame], out: str) -> DataFrame:
    """Store the days with spend under ``out/spend_days`` and the plan learnt from them under ``out/budget_plan``."""
    spark = sessions.sparkSession
    days = StoredTable(spark, f"{out}/spend_days").replace(ops.spend_days(sessions, leads, *ad_tables))
    return StoredTable(spark, f"{out}/budget_plan").replace(ops.budget_plan(days))


def budget_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    out = output_folder(spark, "budget_plan", folder)
    return run_budget_plan(read_sessions(spark, folder), read_leads(spark, folder), read_ad_tables(spark, folder), out)


# Dashboard -------------------------------------------------------------------


def run_dashboard(sessions: DataFrame, leads: DataFrame, ad_tables: list[DataFrame], out: str) -> DataFrame:
    """Refresh every dashboard data set under ``out``; returns (dataset, rows) per data set.

    The winning visits of every visitor are computed once and stored; both the
    daily campaign table (all visits at the click instant) and the attribution
    table (the paid ones) are built from them, so the visits are ranked once
    for the whole refresh. The reports then read the stored tables.
    """
    spark = sessions.sparkSession
    winners = StoredTable(spark, f"{out}/winning_visits").replace(ops.last_paid_sessions_any_medium(sessions))
    paid = winners.where(is_paid("medium"))
    instants = paid.groupBy("visitor_id").agg(F.max("visit_date").alias("last_paid_click_date"))
    daily = StoredTable(spark, f"{out}/daily_campaigns").replace(
        attach_spend(outcomes_of_clicks(winners, leads, instants=instants), ops.combined_spend(*ad_tables))
    )
    paid_winners = paid.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )
    lagged = StoredTable(spark, f"{out}/attribution_lag").replace(
        ops.with_lead_lag(ops.credit_leads(paid_winners, leads, instants).select(*ATTRIBUTION_COLUMNS))
    )
    series = StoredTable(spark, f"{out}/organic_vs_paid").replace(ops.organic_vs_paid(sessions))
    datasets = {
        "daily_traffic": ops.daily_traffic(sessions),
        "daily_leads": ops.daily_leads(leads),
        "attributed_lead_count": ops.attributed_lead_count(lagged),
        "leads_by_channel": ops.leads_by_channel(lagged),
        "visitors_by_channel": ops.visitors_by_channel(lagged),
        "top_campaigns_by_visitors": ops.top_campaigns_by_visitors(ops.visitors_by_campaign(lagged)),
        "lead_lag_percentile": ops.lead_lag_percentile(lagged),
        "lead_lag_histogram": ops.lead_lag_histogram(lagged),
        "campaign_metrics": ops.campaign_metrics(daily),
        "source_metrics": ops.source_metrics(daily),
        "payback": ops.payback(daily),
        "funnel": ops.funnel(daily),
        "source_funnel": ops.source_funnel(daily),
        "spend_by_campaign": ops.spend_by_campaign(daily),
        "spend_by_source": ops.spend_by_source(daily),
        "daily_spend_by_source": ops.daily_spend_by_source(daily),
        "organic_paid_correlation": ops.organic_paid_correlation(series),
    }
    summary = [
        ("winning_visits", f"{out}/winning_visits"),
        ("daily_campaigns", f"{out}/daily_campaigns"),
        ("attribution_lag", f"{out}/attribution_lag"),
        ("organic_vs_paid", f"{out}/organic_vs_paid"),
    ]
    for name, df in datasets.items():
        StoredTable(spark, f"{out}/{name}").replace(df)
        summary.append((name, f"{out}/{name}"))
    counts = [
        StoredTable(spark, loc).read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
        for name, loc in summary
    ]
    merged = counts[0]
    for c in counts[1:]:
        merged = merged.unionByName(c)
    return merged


def dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_folder(job_root(spark, "dashboard"), prefix="run")
    return run_dashboard(read_sessions(spark, folder), read_leads(spark, folder), read_ad_tables(spark, folder), out)


# Resumable attribution -------------------------------------------------------


def run_id_of(spark: SparkSession, *paths: str) -> str:
    """A run id for a run over all rows of the files at ``paths``, from their names, sizes and times.

    Unchanged files give the same id, so a restarted run finds the stages a
    stopped run already finished. A run over some of their rows, or over data
    that is in no file, needs an id of its own.
    """
    prints = [f"{path}|{files_fingerprint(spark, path)}" for path in paths]
    return hashlib.sha256("\n".join(prints).encode("utf-8")).hexdigest()[:20]


def stage_marker(run_dir: str, name: str) -> str:
    return f"{run_dir}/{name}.done"


def run_stage(spark: SparkSession, run_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Run one stage at most once per run and return its stored output.

    The output goes to a fresh folder that is recorded in a marker file only
    after the write succeeded; a stage whose marker exists is not run again.
    """
    marker = stage_marker(run_dir, name)
    recorded = read_text(spark, marker)
    if recorded is None:
        folder = new_folder(run_dir, prefix=name)
        build().write.mode("errorifexists").parquet(folder)
        try:
            write_text_new(spark, marker, folder)
            recorded = folder
        except FileExistsError:
            recorded = read_text(spark, marker)
    return spark.read.parquet(recorded.strip())


def resumable_attribution(sessions: DataFrame, leads: DataFrame, out: str, run_id: str) -> DataFrame:
    """Build and publish the attribution table so that a restart resumes, never doubles.

    Stages (last paid clicks, then credited leads) write to fresh folders and
    record them in marker files; a restart with the same ``run_id`` reuses the
    finished stages and redoes only the rest. The id stands for the inputs: give
    other inputs another one (see :func:`run_id_of`). Partial folders of a stopped
    stage are never read. The table under ``out/attribution`` is published
    once, when complete; restarting after success changes nothing.
    """
    spark = sessions.sparkSession
    run_dir = f"{out}/runs/{run_id}"
    table = StoredTable(spark, f"{out}/attribution")
    published = table.manifest()
    if published is not None and published.note.get("run_id") == run_id:
        return table.read()
    clicks = run_stage(spark, run_dir, "clicks", lambda: paid_clicks(sessions))
    credited = run_stage(
        spark, run_dir, "credited", lambda: ops.credit_leads(clicks, leads).select(*ATTRIBUTION_COLUMNS)
    )
    folder = read_text(spark, stage_marker(run_dir, "credited")).strip()
    table.commit(Manifest(parts={"all": folder}, schema=credited.schema.json(), note={"run_id": run_id}))
    return table.read()
