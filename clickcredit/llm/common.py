"""Helpers shared by the training-data operators: table access, stored steps, connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.sources.storage import new_folder, work_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared work folder and read back.

    Cuts the lineage: later steps, and tasks re-run after an executor is lost,
    read the files instead of computing ``df`` again.
    """
    spark = df.sparkSession
    folder = new_folder(work_root(spark), name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def frequent_from(counts: DataFrame, count: str, most: int) -> int:
    """The smallest power of two that at most ``most`` rows of ``counts`` reach in the column ``count``."""
    bits = F.length(F.bin(count)).alias("bits")
    sizes = {r.bits: r["count"] for r in counts.where(F.col(count) > 0).groupBy(bits).count().collect()}
    least, rows = 63, 0
    while least and rows + sizes.get(least, 0) <= most:
        rows += sizes.get(least, 0)
        least -= 1
    return 1 << least


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b): the smallest id reachable from it.

    Each round gives every id the smallest label among itself and its
    neighbours, then follows labels one step further (label of the label), so
    long chains shrink quickly. Labels stay in stored tables; only the number
    of changed rows reaches the driver.
    """
    links = stored(
        edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(),
        "links",
    )
    labels = stored(links.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            links.join(labels, links.b == labels.id)
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        hooked = labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        parents = labels.select(F.col("id").alias("component"), F.col("component").alias("parent"))
        labels = stored(
            hooked.join(parents, "component").select("id", F.least("component", "parent").alias("component"), "before"),
            "labels",
        )
        if labels.where("component != before").isEmpty():
            return labels.select("id", "component")
        labels = labels.select("id", "component")
