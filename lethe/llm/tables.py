"""Shared steps of the corpus jobs: reading tables, joining against sides of a
checked size, and running totals that never pass one group through one task."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lethe.session import new_work_dir

BROADCAST_ROWS = 1_000_000  # rows of at most a few dozen bytes each
GROUP_ROWS = 20_000         # rows that one window of a running total sorts on average


def share_package(spark: SparkSession) -> None:
    """Let Python workers of a local session find this package from any folder.

    On a cluster the package is installed or sent along with the job.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def keyed_rows(df: DataFrame, name: str = "_row") -> DataFrame:
    """``df`` with a key of its own for each row, in a long column ``name``.

    The rows are written, so that every later read finds the same keys, whatever
    the columns of ``df`` hold.
    """
    rows = df.withColumn(name, F.monotonically_increasing_id())
    target = new_work_dir(df.sparkSession, "rows")
    rows.write.parquet(target)
    return df.sparkSession.read.schema(rows.schema).parquet(target)


def sized(df: DataFrame, limit: int = BROADCAST_ROWS, entries: str | None = None) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``limit`` rows.

    ``entries`` names an array or map column whose entries count instead of the
    rows.  Beyond the limit the join shuffles both sides.  ``df`` should be
    materialised, since it is counted here.
    """
    size = df.agg(F.coalesce(F.sum(F.size(entries)), F.lit(0))).first()[0] if entries else df.count()
    return F.broadcast(df) if size <= limit else df


def running_total(df: DataFrame, group: str, order: list, value: str, name: str,
                  rows: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the same ``group``.

    ``order`` starts with a non-negative long column below 2**31 that spreads a
    group's rows evenly (a hash); further columns break its ties.  A group is
    cut into ranges of that column, summed first; windows then order single
    ranges, so a group holding most rows is still shared among many tasks.
    """
    rows = df.count() if rows is None else rows
    parts = max(1, -(-rows // GROUP_ROWS))
    part = F.floor(F.col(order[0]) * F.lit(parts) / F.lit(float(2 ** 31))).cast("long")
    cut = df.withColumn("_part", part)
    sums = cut.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col(group).alias("_group"), F.col("_part").alias("_at"),
                          F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    joined = cut.join(offsets, F.col(group).eqNullSafe(F.col("_group"))
                      & (F.col("_part") == F.col("_at")))
    within = (Window.partitionBy(group, "_part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    total = F.coalesce(F.sum(value).over(within), F.lit(0)) + F.col("_offset")
    return joined.withColumn(name, total).drop("_part", "_group", "_at", "_offset")
