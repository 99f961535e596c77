"""Totals along each visitor's timeline, without gathering a visitor in one task.

One visitor can hold a large share of all visits and leads. Its timeline is
therefore cut into hours: windows run within an hour, and only one row per hour
is brought together for a whole visitor.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.sources.storage import new_folder, work_root

# Rows of one key above which its rows are joined in several tasks, about so many in each.
MOST_KEY_ROWS = 2_000


def hour_of(time: str | Column) -> Column:
    """Hours since 1970-01-01 00:00 by the wall clock."""
    return F.unix_date(F.to_date(time)) * 24 + F.hour(time)


def join_spread(
    rows: DataFrame, values: DataFrame, on: list[str], how: str, counted: DataFrame | None = None, most_rows: int = MOST_KEY_ROWS
) -> DataFrame:
    """Join ``rows`` with ``values``, which has at most one row per ``on``, on these columns.

    A key with more than ``most_rows`` rows has its value copied once for each so
    many, and its rows take a copy by their content, so they are joined in that
    many tasks. All other values stay single: there is at most one extra copy for
    every ``most_rows`` rows. ``counted`` is a table that holds the keys of ``rows``
    at least as often and is cheaper to count.

    Values are never broadcast, since the size of their files says little about
    the memory that the driver would need for them.
    """
    keys = [f"_key_{c}" for c in on]
    many = F.broadcast(
        (rows if counted is None else counted)
        .groupBy(*[F.col(c).alias(k) for c, k in zip(on, keys, strict=True)])
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > most_rows)
        .select(*keys, F.ceil(F.col("_rows") / most_rows).cast("int").alias("_copies"))
    )
    # Rows without a key match no value, but may be many too.
    same = functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(on, keys, strict=True)])
    single = F.coalesce("_copies", F.lit(1))
    copies = values.join(many, same, "left").select(*values.columns, F.explode(F.sequence(F.lit(0), single - 1)).alias("_copy"))
    copy = F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), single).cast("int")
    spread = rows.join(many, same, "left").select(*rows.columns, copy.alias("_copy"))
    return spread.join(copies.hint("merge"), [*on, "_copy"], how).drop("_copy")


def join_visitor_values(rows: DataFrame, values: DataFrame, how: str, counted: DataFrame | None = None) -> DataFrame:
    """:func:`join_spread` on visitor_id."""
    return join_spread(rows, values, ["visitor_id"], how, counted)


def _written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared work folder and read back."""
    spark = df.sparkSession
    folder = new_folder(work_root(spark), "timeline")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def running_totals(
    timeline: DataFrame, totals: dict[str, Column], backwards: bool = False, latest: dict[str, Column] | None = None
) -> DataFrame:
    """``timeline`` (visitor_id, at, ...) with running sums of ``totals`` and maxima of ``latest`` over each visitor's rows.

    A row's figures take in all rows up to its time, those at the same time
    included; with ``backwards`` they run from the latest row down to its time.
    The timeline is written out first: hours and rows both read it, and repeated
    use would otherwise compute it anew each time. Hours are as many as visits in
    the worst case, so they are merged with the rows, never broadcast.
    """
    latest = latest or {}
    order = (lambda c: F.col(c).desc()) if backwards else F.col
    values = {f"_{name}": value for name, value in (totals | latest).items()}
    rows = _written(timeline.withColumns(values).withColumn("_hour", hour_of("at")))
    earlier = Window.partitionBy("visitor_id").orderBy(order("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        rows.groupBy("visitor_id", "_hour")
        .agg(*[F.sum(f"_{c}").alias(c) for c in totals], *[F.max(f"_{c}").alias(c) for c in latest])
        .select(
            "visitor_id", "_hour",
            *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in totals],
            *[F.max(c).over(earlier).alias(f"_before_{c}") for c in latest],
        )
    )
    within = Window.partitionBy("visitor_id", "_hour").orderBy(order("at"))
    return rows.join(hours.hint("merge"), ["visitor_id", "_hour"]).select(
        *timeline.columns,
        *[(F.col(f"_before_{c}") + F.sum(f"_{c}").over(within)).alias(c) for c in totals],
        *[F.greatest(f"_before_{c}", F.max(f"_{c}").over(within)).alias(c) for c in latest],
    )
