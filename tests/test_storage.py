"""Stored tables, raw-file loads, CSV extracts and resumable runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickcredit import operators as ops
from clickcredit import schemas
from clickcredit.plans import jobs
from clickcredit.plans.jobs import resumable_attribution, run_daily_campaigns, run_dashboard, run_last_paid_click
from clickcredit.sources.export import export_csv, read_csv
from clickcredit.sources.ingest import ingest_files, rejected_files
from clickcredit.sources import storage
from clickcredit.sources.storage import OPEN_FILES, StoredTable
from fixture_tables import inputs, leads_df, sessions_df


def test_replace_keeps_old_version_until_complete(spark, scratch):
    table = StoredTable(spark, f"{scratch}/t")
    table.replace(spark.range(3).toDF("id"))
    failing = spark.range(5).toDF("id").withColumn("id", F.raise_error(F.lit("stop")).cast("long"))
    with pytest.raises(Exception):
        table.replace(failing)
    assert sorted(r[0] for r in table.read().collect()) == [0, 1, 2]
    table.replace(spark.range(2).toDF("id"))
    assert table.read().count() == 2
    assert table.read(version=0).count() == 3


def _write(spark, rows_df, folder, name):
    path = f"{folder}/{name}"
    rows_df.coalesce(1).write.parquet(path)
    return [f"{path}/{f}" for f in os.listdir(path) if f.endswith(".parquet")][0]


def test_ingest_rejects_bad_files_and_reloads_nothing_twice(spark, scratch):
    good = _write(spark, sessions_df(spark), scratch, "good")
    missing = _write(spark, sessions_df(spark).drop("medium"), scratch, "missing")
    mistyped = _write(spark, sessions_df(spark).withColumn("visit_date", F.col("visit_date").cast("string")), scratch, "typed")
    root = f"{scratch}/sessions"
    first = ingest_files(spark, [good, missing, mistyped], schemas.SESSIONS, root)
    assert first.table.count() == 12
    assert {p for p, _ in first.rejected} == {missing, mistyped}
    second = ingest_files(spark, [good], schemas.SESSIONS, root)
    assert second.table.count() == 12 and second.skipped == [good]
    assert rejected_files(spark, root).count() == 2
    assert second.table.schema == schemas.SESSIONS


def test_ingest_loads_every_file_of_a_folder(spark, scratch):
    folder = f"{scratch}/delivery"
    sessions_df(spark).repartition(3).write.parquet(folder)
    table = ingest_files(spark, [folder], schemas.SESSIONS, f"{scratch}/sessions").table
    assert table.count() == 12
    again = ingest_files(spark, [folder], schemas.SESSIONS, f"{scratch}/sessions")
    assert again.table.count() == 12 and not again.loaded
    missing = ingest_files(spark, [f"{scratch}/nothing-here"], schemas.SESSIONS, f"{scratch}/sessions")
    assert missing.rejected and missing.table.count() == 12


def test_ingest_keeps_values_as_delivered(spark, scratch):
    # Made-up lead: leading zeros, spaces and Cyrillic text must survive unchanged.
    rows = [("00042", " v1 ", dt.datetime(2026, 3, 2, 1, 2, 3, 456789), -5, "  Оплата, \"получена\"\n", 142, "group")]
    path = _write(spark, spark.createDataFrame(rows, schemas.LEADS), scratch, "leads")
    table = ingest_files(spark, [path, path], schemas.LEADS, f"{scratch}/leads").table
    assert [tuple(r) for r in table.collect()] == rows


def test_ingest_csv_exports(spark, scratch):
    # Made-up CRM exports: columns in another order, a broken timestamp, a missing column.
    good = f"{scratch}/good.csv"
    with open(good, "w", encoding="utf-8") as fh:
        fh.write("visitor_id,lead_id,created_at,amount,closing_reason,status_id,learning_format\n")
        fh.write('v1,0042,2026-03-02 01:02:03.456789,100,"Оплата, ""получена""\nи закрыта",142,group\n')
        fh.write("v2,0043,2026-03-03 00:00:00,,,13,mentor\n")
    broken = f"{scratch}/broken.csv"
    with open(broken, "w", encoding="utf-8") as fh:
        fh.write("lead_id,visitor_id,created_at,amount,closing_reason,status_id,learning_format\n")
        fh.write("1,v3,not a time,5,x,142,group\n")
    short = f"{scratch}/short.csv"
    with open(short, "w", encoding="utf-8") as fh:
        fh.write("lead_id,visitor_id,created_at\n1,v4,2026-03-02 00:00:00\n")
    result = ingest_files(spark, [good, broken, short], schemas.LEADS, f"{scratch}/leads", fmt="csv")
    rows = sorted(tuple(r) for r in result.table.collect())
    assert rows == [
        ("0042", "v1", dt.datetime(2026, 3, 2, 1, 2, 3, 456789), 100, 'Оплата, "получена"\nи закрыта', 142, "group"),
        ("0043", "v2", dt.datetime(2026, 3, 3), None, None, 13, "mentor"),
    ]
    assert {p for p, _ in result.rejected} == {broken, short}
    again = ingest_files(spark, [good], schemas.LEADS, f"{scratch}/leads", fmt="csv")
    assert again.table.count() == 2


def test_csv_extract_round_trip(spark, scratch):
    # Made-up attribution row with a comma, a quote and a line break in the text.
    rows = [
        ("v1", dt.datetime(2024, 1, 2, 10, 0, 0, 123456), "vk", "cpc", "a,b", "007", None, 5, 'say "hi"\nbye', 142),
        ("v2", dt.datetime(2024, 1, 3), None, "", "c", None, None, None, None, None),
    ]
    schema = "visitor_id string, visit_date timestamp_ntz, utm_source string, utm_medium string, utm_campaign string, lead_id string, created_at timestamp_ntz, amount bigint, closing_reason string, status_id int"
    df = spark.createDataFrame(rows, schema)
    path = export_csv(df, f"{scratch}/out/extract.csv")
    assert os.path.isfile(path)
    with open(path, encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(df.columns)
    back = [tuple(r) for r in read_csv(spark, path, df.schema).collect()]
    assert back[0][1] == dt.datetime(2024, 1, 2, 10, 0, 0, 123000)
    assert back[0][4] == "a,b" and back[0][5] == "007" and back[0][8] == 'say "hi"\nbye'
    assert back[1][3] is None


def test_jobs_store_tables_and_extracts(spark, scratch):
    sessions, leads, ads = inputs(spark)
    attributed = run_last_paid_click(sessions, leads, f"{scratch}/a")
    assert attributed.count() == 7
    assert os.path.isfile(f"{scratch}/a/attribution_top10.csv")
    daily = run_daily_campaigns(sessions, leads, ads, f"{scratch}/d")
    assert daily.count() == 6
    with open(f"{scratch}/d/daily_campaigns_top15.csv", encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith("visit_date,visitors_count") and lines[1].startswith("2024-01-02,2,yandex")


def test_dashboard_shares_one_ranking(spark, scratch):
    sessions, leads, ads = inputs(spark)
    counts = dict((r["dataset"], r["rows"]) for r in run_dashboard(sessions, leads, ads, scratch).collect())
    assert counts["daily_campaigns"] == 6 and counts["attribution_lag"] == 7 and counts["funnel"] == 3
    daily = StoredTable(spark, f"{scratch}/daily_campaigns").read()
    assert sorted(map(str, daily.collect())) == sorted(map(str, ops.daily_campaigns(sessions, leads, *ads).collect()))
    lagged = StoredTable(spark, f"{scratch}/attribution_lag").read()
    expected = ops.with_lead_lag(ops.attribute_leads(sessions, leads))
    assert sorted(map(str, lagged.collect())) == sorted(map(str, expected.collect()))


def test_resumable_attribution_restarts_without_doubling(spark, scratch):
    sessions, leads, _ = inputs(spark)
    broken = leads.withColumn("amount", F.raise_error(F.lit("stop")).cast("bigint"))
    with pytest.raises(Exception):
        resumable_attribution(sessions, broken, scratch, run_id="r1")
    done = resumable_attribution(sessions, leads, scratch, run_id="r1")
    again = resumable_attribution(sessions, leads, scratch, run_id="r1")
    expected = sorted(map(str, ops.attribute_leads(sessions, leads).collect()))
    assert sorted(map(str, done.collect())) == expected == sorted(map(str, again.collect()))
    assert StoredTable(spark, f"{scratch}/attribution").version() == 0


def test_attribution_schema_is_declared(spark):
    sessions, leads, _ = inputs(spark)
    assert ops.attribute_leads(sessions, leads).columns == schemas.ATTRIBUTION_COLUMNS
    assert leads_df(spark).schema == schemas.LEADS


def test_folders_by_key_hold_all_rows_of_tasks_with_many_keys(spark, scratch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    # More keys in one task than it keeps files open for.
    rows = spark.range(0, 1_000, 1, 1).withColumn("key", (F.col("id") % (3 * OPEN_FILES)).cast("string"))
    folder = StoredTable(spark, scratch).write_folder(rows, "key")
    assert spark.conf.get(setting) == before
    found = spark.read.parquet(folder)
    assert sorted(r.id for r in found.collect()) == list(range(1_000))
    assert found.where(f"id % {3 * OPEN_FILES} <> cast(key AS int)").isEmpty()


def test_more_visits_are_cleaned_by_more_tasks_not_larger_ones(spark, scratch, monkeypatch):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"]
    before, seen = [spark.conf.get(n) for n in names], []
    write = StoredTable.replace
    monkeypatch.setattr(StoredTable, "replace", lambda *a, **k: seen.append([spark.conf.get(n) for n in names]) or write(*a, **k))
    monkeypatch.setattr(storage, "TASK_ROWS", 1)
    visits = sessions_df(spark)
    many = visits.unionByName(visits).unionByName(visits)
    jobs.run_clean_visits(many, scratch)
    assert int(seen[-1][0]) <= storage.TASK_BYTES
    assert int(seen[-1][1]) == max(int(before[1]), many.count())
    assert many.count() > int(before[1])
    assert [spark.conf.get(n) for n in names] == before
