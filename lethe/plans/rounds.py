"""A whole purge round in one run, and the next round on top of it.

A round's folder is a snapshot by itself.  It holds those of its steps::

    target/staged     the buckets with everyone who is eligible
    target/reviewed   the buckets after the libraries' decisions
    target/erased     every table without the people erased, and the closing figures

Each step reads what the one before wrote and can also run alone, later.  A round
that stopped is finished by the steps that are missing.  The next round starts
from the folder of the last, so purge buckets carry over and whoever was erased
stays erased.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.plans.erase import erase_from_buckets
from lethe.plans.rules import ruled_tables
from lethe.plans.staging import review_staged, stage_purge_candidates
from lethe.policy import DEFAULT_AS_OF, DEFAULT_BUCKET_OWNER, DEFAULT_STAND_IN, as_utc
from lethe.sources.snapshot import SnapshotWriter, read_snapshot
from lethe.sources.tables import ERASURE_TABLES, REVIEW_TABLES, load_tables


@dataclass
class RoundResult:
    target: str
    outcomes: DataFrame
    summary: DataFrame


def run_round(spark: SparkSession, location: str, target: str, as_of: datetime = DEFAULT_AS_OF,
              owner: int = DEFAULT_BUCKET_OWNER, stand_in: int = DEFAULT_STAND_IN,
              resume: bool = False) -> RoundResult:
    """Stage, review and erase from the tables or the snapshot at ``location``.

    ``outcomes`` has one row per person staged or added: user_id, and ``kept`` for
    those whom the review took out of every bucket, else the outcome of the
    erasure.  ``resume`` finishes a stopped round; it must name the same date, owner
    and stand-in.  A stand-in who would be erased is an error.
    """
    as_of = as_utc(as_of)
    root = SnapshotWriter(spark, target, resume=resume,
                          meta={"as_of": as_of.isoformat(), "owner": owner, "stand_in": stand_in})
    staged, reviewed, erased = (f"{root.target}/{step}" for step in ("staged", "reviewed", "erased"))
    tables = dict.fromkeys([*REVIEW_TABLES, *ERASURE_TABLES])
    if not root.published:
        staging = stage_purge_candidates(spark, load_tables(spark, location, tables), staged, as_of, owner, resume=resume)
        review = review_staged(spark, load_tables(spark, staged, tables), reviewed, as_of, resume=resume)
        erasure = erase_from_buckets(spark, load_tables(spark, reviewed, tables, ruled_tables()), erased, as_of, stand_in,
                                     resume=resume)
        people = (staging.staged.select("target_user").unionByName(review.reviewed.select("target_user"))
                  .select(F.col("target_user").cast("long").alias("_user")).distinct())
        outcomes = people.join(erasure.outcomes, F.col("_user") == F.col("user_id"), "left").select(
            F.col("_user").alias("user_id"), F.coalesce("outcome", F.lit("kept")).alias("outcome"))
        root.write("report_round_outcomes", outcomes)
        root.write("report_purge_summary", erasure.summary)
        root.base = load_tables(spark, erased, ())
        root.publish()
    reports = read_snapshot(spark, target)
    return RoundResult(root.target, reports["report_round_outcomes"], reports["report_purge_summary"])


def two_rounds(spark: SparkSession, location: str, first: str, second: str, first_as_of: datetime,
               second_as_of: datetime) -> DataFrame:
    """What became of everyone in two rounds, the second on top of the first.

    Columns: user_id, first_outcome, second_outcome (null where a round does not
    name the person) and usrname after both.
    """
    outcomes = [run_round(spark, source, target, as_of).outcomes.select("user_id", F.col("outcome").alias(name))
                for source, target, as_of, name in ((location, first, first_as_of, "first_outcome"),
                                                    (first, second, second_as_of, "second_outcome"))]
    patron = load_tables(spark, second, ["patron"])["patron"].select(F.col("id").alias("_id"), "usrname")
    both = outcomes[0].join(outcomes[1], "user_id", "full")
    return (both.join(patron, F.col("user_id") == F.col("_id"), "left")
            .select("user_id", "first_outcome", "second_outcome", "usrname"))
