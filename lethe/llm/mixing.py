"""Mixing sources to target weights by weighted fair queueing.

Each source is a flow whose documents queue in a keyed random order, once per
pass over the source.  A document's virtual finish time is the number of its
source's tokens up to and including it, divided by the source's target.  Served
in order of that time, all sources move through their targets at the same pace,
and the mix ends where the total budget is used up.
"""

from __future__ import annotations

from fractions import Fraction
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.tables import running_total, sized
from lethe.session import checkpoint

WEIGHTS = (3, 1, 2)
SHARE = Fraction(3, 2)
PASSES = 2
TOKEN = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: Sequence[int], weights: Sequence[int] = WEIGHTS,
                   share: Fraction = SHARE, passes: int = PASSES) -> list[Fraction]:
    """Token targets per source, ``weights`` repeating over the sources in order.

    Together the sources get ``share`` of all tokens.  No target exceeds
    ``passes`` times its source's size; the excess goes to the others by weight.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    target = [Fraction(0)] * len(sizes)
    left, open_ = share * sum(sizes), {i for i, size in enumerate(sizes) if size}
    while open_ and left > 0:
        total = sum(weight[i] for i in open_)
        full = {i for i in open_ if left * weight[i] >= passes * sizes[i] * total}
        for i in full or open_:
            target[i] = Fraction(passes * sizes[i]) if full else left * weight[i] / total
        left -= sum(target[i] for i in full or open_)
        open_ = open_ - full if full else set()
    return target


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: Fraction = SHARE,
                passes: int = PASSES, seed: int = 17, keep: Sequence[str] = ()) -> DataFrame:
    """How many tokens of each document the mix takes.

    Returns doc_id, size (words in the text), source_size, target (of the
    document's source) and taken: the size times the number of passes that
    reached the document.  Columns named in ``keep`` pass through and break ties.
    Whole documents are taken in order of their finish time until the budget, the
    sum of all targets, is used up.  So a source's sum misses its target by about
    one document, its own largest or its share of the others' largest.

    Sources weigh ``weights`` in code-point order, null last.  A null or empty
    text has size 0 and is never taken.  Each row counts by itself, also where
    rows repeat.  The order depends on doc_id and ``seed`` alone, so reruns
    agree.  An empty table gives an empty result.
    """
    rows = checkpoint(docs.select(
        F.monotonically_increasing_id().alias("_id"),
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(TOKEN)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 33).alias("_turn"), *keep))
    # One row per source: how many there are is a property of the mix, not of the data's volume.
    sums = sorted(((r["source"], r["size"], r["n"]) for r in
                   rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()),
                  key=lambda s: (s[0] is None, s[0] or ""))
    targets, count = source_targets([s[1] for s in sums], weights, share, passes), sum(s[2] for s in sums)
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(name, size, float(t), i) for i, ((name, size, _), t) in enumerate(zip(sums, targets))],
        "_source string, source_size long, target double, _flow int")
    rows = (rows.join(sized(table), F.col("source").eqNullSafe(F.col("_source")))
            .select("_id", "doc_id", "size", "source_size", "target", "_flow", "_turn", *keep))
    queued = checkpoint(running_total(rows, "_flow", ["_turn", "doc_id", "size", *keep], "size", "_before", rows=count))

    finish = (F.col("_pass") * F.col("source_size") + F.col("_before") + F.col("size")) / F.col("target")
    served = (queued.filter("size > 0 AND target > 0")
              .select("_id", "size", "source_size", "target", "_flow", "_before",
                      F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("_pass"))
              .select("_id", "size", "_flow", finish.alias("_finish"), F.lit(0).alias("_mix"))
              # Finish times have no upper end; this keeps their order within the range that totals are cut by.
              .withColumn("_range", F.floor(F.col("_finish") / (F.col("_finish") + 1) * (2 ** 31 - 1))))
    mix = running_total(served, "_mix", ["_range", "_finish", "_flow"], "size", "_used", rows=passes * count)
    # A document is in the mix if its middle comes before the end of the budget.
    taken = (mix.filter(F.col("_used") + F.col("size") / 2 < float(sum(targets)))
             .groupBy(F.col("_id").alias("_of")).agg(F.sum("size").alias("taken")))
    return queued.join(taken, F.col("_id") == F.col("_of"), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), *keep)
