"""Stored history of streamed inputs, runs named by their files, and leads without a visitor."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickcredit import operators as ops
from clickcredit.plans.jobs import resumable_attribution, run_id_of
from clickcredit.sources.storage import list_files
from clickcredit.streaming.maintained import add_batch, month_key, rows_of, stored_batches, tagged_union
from fixture_tables import inputs


def visits(spark, first: int, count: int):
    return spark.range(first, first + count).select(
        "id", F.timestamp_seconds(F.lit(1_772_500_000) + F.col("id")).cast("timestamp_ntz").alias("visit_date")
    )


def test_every_batch_is_stored_once(spark, scratch):
    month, root = month_key(F.col("visit_date")), f"{scratch}/h"
    for batch in range(5):
        rows = visits(spark, 10 * batch, 10)
        add_batch(rows, root, month, batch)
        if batch % 2:  # the same batch again, as after a failure
            assert add_batch(rows, root, month, batch).count() == 10
    add_batch(visits(spark, 0, 0), root, month, 5)
    # What a stopped attempt left behind is not read.
    visits(spark, 900, 5).write.parquet(f"{root}/_staging/stopped")
    assert sorted(r.id for r in stored_batches(spark, root, rows.schema).collect()) == list(range(50))
    assert [stored_batches(spark, root, rows.schema, [m]).count() for m in ("2026-03", "2026-04")] == [50, 0]


def test_one_large_month_is_written_by_many_tasks(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        add_batch(visits(spark, 0, 200_000).repartition(8), f"{scratch}/h", month_key(F.col("visit_date")), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len([f for f in list_files(spark, f"{scratch}/h/batch_id=0/part_key=2026-03") if "part-" in f]) > 3


def test_arriving_rows_are_stored_where_they_are_read_in_the_columns_in_use(spark, scratch):
    add_batch(visits(spark, 0, 80).repartition(8), f"{scratch}/h", month_key(F.col("visit_date")), 0)
    assert len([f for f in list_files(spark, f"{scratch}/h/batch_id=0/part_key=2026-03") if "/part-" in f]) == 8
    sessions, leads, *_ = inputs(spark)
    stored = rows_of(tagged_union({"sessions": sessions, "leads": leads}), "sessions")
    assert stored.columns == ["visitor_id", "visit_date", "source", "medium", "campaign"]


def test_changed_files_never_return_the_old_table(spark, scratch):
    sessions, leads, *_ = inputs(spark)
    paths = [f"{scratch}/sessions", f"{scratch}/leads"]
    sessions.write.parquet(paths[0])
    for rows in (leads, leads.where("false")):
        rows.write.mode("overwrite").parquet(paths[1])
        stored = [spark.read.parquet(p) for p in paths]
        found = resumable_attribution(*stored, f"{scratch}/out", run_id_of(spark, *paths))
        assert sorted(map(str, found.collect())) == sorted(map(str, ops.attribute_leads(sessions, rows).collect()))


def test_leads_without_visitor_are_spread_over_tasks(spark):
    sessions, leads, *_ = inputs(spark)
    many = leads.limit(1).crossJoin(spark.range(400)).withColumn("lead_id", F.col("id").cast("string")).drop("id")
    many = many.withColumn("visitor_id", F.lit(None).cast("string"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = ops.unattributed_leads(sessions, many).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert len(rows) == 400 and {r.reason for r in rows} == {"no_visitor"}
    assert len({r.task for r in rows}) > 3
