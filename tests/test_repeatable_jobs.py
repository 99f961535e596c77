"""Jobs run twice into one folder, exact extracts, replaced input files and unusual deliveries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickcredit import operators as ops
from clickcredit import schemas
from clickcredit.plans.jobs import run_daily_campaigns, run_last_paid_click
from clickcredit.plans.loads import load_ad_spend
from clickcredit.plans.upsert import keys_filter
from clickcredit.sources.export import export_csv, read_csv
from clickcredit.sources.ingest import ingest_files
from clickcredit.sources.tables import SchemaMismatch, read_sessions
from fixture_tables import inputs, sessions_df


def test_padded_text_survives_an_extract(spark, scratch):
    rows = spark.createDataFrame([(" vk", "paid ", 1), ("a,b", None, 2)], "source string, reason string, n int")
    path = export_csv(rows, f"{scratch}/padded.csv")
    assert [tuple(r) for r in read_csv(spark, path, rows.schema).collect()] == [(" vk", "paid ", 1), ("a,b", None, 2)]


def test_second_run_replaces_table_and_extract(spark, scratch):
    sessions, leads, *ads = inputs(spark)
    ads = ads[0] if len(ads) == 1 else ads
    run_last_paid_click(sessions, leads, f"{scratch}/a")
    fewer = leads.where("lead_id is null")
    second = run_last_paid_click(sessions, fewer, f"{scratch}/a")
    want = ops.attribute_leads(sessions, fewer)
    assert sorted(map(str, second.collect())) == sorted(map(str, want.collect()))
    extract = read_csv(spark, f"{scratch}/a/attribution_top10.csv", want.schema)
    assert extract.where("lead_id is not null").count() == 0
    for _ in range(2):
        run_daily_campaigns(sessions, leads, ads, f"{scratch}/d")
    assert os.path.isfile(f"{scratch}/d/daily_campaigns_top15.csv")


def test_failed_run_leaves_table_and_extract(spark, scratch):
    sessions, leads, *_ = inputs(spark)
    before = run_last_paid_click(sessions, leads, f"{scratch}/a").count()
    with open(f"{scratch}/a/attribution_top10.csv", encoding="utf-8") as file:
        text = file.read()
    broken = leads.withColumn("amount", F.raise_error(F.lit("stop")).cast("long"))
    with pytest.raises(Exception, match="stop"):
        run_last_paid_click(sessions, broken, f"{scratch}/a")
    from clickcredit.sources.storage import StoredTable

    assert StoredTable(spark, f"{scratch}/a/attribution").read().count() == before
    with open(f"{scratch}/a/attribution_top10.csv", encoding="utf-8") as file:
        assert file.read() == text


def test_replaced_file_without_a_column_is_refused(spark, scratch):
    path = f"{scratch}/sessions.parquet"
    sessions_df(spark).write.parquet(path)
    assert read_sessions(spark, scratch).count() == 12
    sessions_df(spark).drop("medium").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="medium"):
        read_sessions(spark, scratch)


def test_delivery_with_an_empty_file_and_a_space_in_a_name(spark, scratch):
    folder = f"{scratch}/delivery"
    sessions_df(spark).coalesce(1).write.parquet(folder)
    (name,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    spaced = f"{scratch}/visits of may.parquet"
    os.rename(f"{folder}/{name}", spaced)
    sessions_df(spark, []).coalesce(1).write.parquet(f"{scratch}/none")
    (name,) = [f for f in os.listdir(f"{scratch}/none") if f.endswith(".parquet")]
    result = ingest_files(spark, [spaced, f"{scratch}/none/{name}"], schemas.SESSIONS, f"{scratch}/sessions")
    assert result.table.count() == 12 and not result.rejected and len(result.loaded) == 2


def test_spend_load_reports_rejections_of_every_platform(spark, scratch):
    _, _, *ads = inputs(spark)
    ads = ads[0] if len(ads) == 1 else ads
    ads[0].drop("daily_spent").coalesce(1).write.parquet(f"{scratch}/vk.parquet")
    ads[1].write.parquet(f"{scratch}/ya.parquet")
    paths = {"vk": [f"{scratch}/vk.parquet"], "ya": [f"{scratch}/ya.parquet"]}
    result = load_ad_spend(spark, paths, f"{scratch}/out")
    assert len(result.rejected) == 1 and "vk.parquet" in result.rejected[0][0]


def test_day_filter_reaches_the_scan(spark, scratch):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    sessions_df(spark).write.parquet(f"{scratch}/s")
    plan = (
        spark.read.parquet(f"{scratch}/s").where(keys_filter(F.col("visit_date"), ["2026-01-02", "2026-01-03"]))
        ._jdf.queryExecution().executedPlan().toString()
    )
    assert "GreaterThanOrEqual(visit_date,2026-01-02" in plan and "LessThan(visit_date,2026-01-04" in plan
