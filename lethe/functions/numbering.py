"""Contiguous row numbers over a total order, without a one-partition window.

Rows are range-partitioned and sorted by the order keys, so partition i holds
only keys below those of partition i+1.  Each row gets its position inside its
partition from ``monotonically_increasing_id`` (partition index in the upper
bits, position in the lower 33).  A running sum over the per-partition counts,
a table with one row per partition, gives each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.session import checkpoint

_POSITION_BITS = 33


def number_rows(df: DataFrame, order_cols: list[str], name: str = "line_no",
                partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based contiguous ``name`` column following ``order_cols``.

    The order keys must be unique per row.  The tagged rows are checkpointed,
    so the numbers do not change if a later stage is recomputed.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = checkpoint(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = (tagged.withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS))
              .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("long"))
            .drop("_mid", "_part", "_pos", "_off"))
