"""Jobs before erasure: staging eligible patrons, the review round, teardown."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.functions.lookup import scalar_of
from lethe.operators import buckets as B
from lethe.operators.eligibility import eligible_from_db
from lethe.operators.scripts import change_script_lines, staging_statements, teardown_script
from lethe.policy import (
    DEFAULT_AS_OF,
    DEFAULT_BUCKET_OWNER,
    PURGE_BUCKET_PREFIX,
    RetentionPolicy,
    as_utc,
)
from lethe.session import checkpoint
from lethe.sources.snapshot import (
    SnapshotWriter,
    Tables,
    export_lines,
    locate_tables,
    read_snapshot,
)
from lethe.sources.tables import REVIEW_TABLES, STAGING_TABLES, check_db


SCRIPT = "staging_script"
REVIEWED_THROUGH = "reviewed_through"  # noted in a snapshot: the last decision applied


@dataclass
class StagingResult:
    target: str
    staged: DataFrame
    rejected: DataFrame
    tables: dict
    script_path: str


def stage_purge_candidates(spark: SparkSession, db: Mapping[str, DataFrame], target: str,
                           as_of: datetime = DEFAULT_AS_OF, owner: int = DEFAULT_BUCKET_OWNER,
                           policy: RetentionPolicy = RetentionPolicy(),
                           prefix: str = PURGE_BUCKET_PREFIX, resume: bool = False) -> StagingResult:
    """Stage eligible patrons into one purge bucket per library.

    Existing bucket and item rows are kept unchanged; missing library buckets
    are created and new items appended; libraries with ambiguous buckets are
    reported and skipped.  The bucket tables go to a new snapshot at
    ``target``, with the staging statements exported as text beside them.
    Running the job on its own output adds nothing.  ``resume`` finishes a
    stopped run.
    """
    check_db(db, STAGING_TABLES)
    as_of = as_utc(as_of)
    writer = SnapshotWriter(spark, target, resume=resume, base=db,
                            meta={"as_of": as_of.isoformat(), "owner": owner, "step": "staging"})
    if not writer.published:
        eligible = checkpoint(eligible_from_db(db, as_of, policy))
        ub, items = db["user_bucket"], db["user_bucket_item"]
        plan = checkpoint(B.bucket_plan(eligible, ub, owner, prefix, items, db.get("bucket_review")))
        new_ub, new_items = B.staged_tables(eligible, ub, items, owner, as_of, prefix, plan=plan)
        writer.write("user_bucket", new_ub)
        writer.write("user_bucket_item", new_items)
        writer.write("report_rejected_libraries", B.rejected_libraries(eligible, ub, prefix, plan))
        writer.write("report_staged", B.staged_pairs(eligible, ub, items, owner, prefix, plan))
        lines = change_script_lines(staging_statements(eligible, owner, prefix))
        writer.write(SCRIPT, lines, save=export_lines)
        del writer.attempts[SCRIPT]  # text, not a table
        writer.publish()
    tables = read_snapshot(spark, target)
    return StagingResult(target, tables["report_staged"], tables["report_rejected_libraries"], tables,
                         writer.complete_attempt(SCRIPT))


@dataclass
class ReviewResult:
    target: str
    reviewed: DataFrame
    directory: DataFrame
    staged_user_count: DataFrame
    tables: dict


def review_staged(spark: SparkSession, db: Mapping[str, DataFrame], target: str,
                  as_of: datetime = DEFAULT_AS_OF, prefix: str = PURGE_BUCKET_PREFIX,
                  resume: bool = False) -> ReviewResult:
    """Apply the libraries' review to staged buckets, as a new snapshot at ``target``.

    It holds the reviewed item table, the bucket directory and the staged user
    count, and notes the last decision that it applied: a later round takes only
    decisions with higher ids.  The result lists the reviewed membership by
    library and bucket name.
    """
    check_db(db, ("user_bucket", "user_bucket_item", "bucket_review", "org_unit"))
    writer = SnapshotWriter(spark, target, resume=resume, base=db,
                            meta={"as_of": as_utc(as_of).isoformat(), "step": "review"})
    if not writer.published:
        ub, items = db["user_bucket"], db["user_bucket_item"]
        settled = getattr(db, "notes", {}).get(REVIEWED_THROUGH)
        reviews = db["bucket_review"] if settled is None else db["bucket_review"].filter(F.col("id") > settled)
        last = scalar_of(reviews.agg(F.max("id")))
        writer.write("user_bucket", ub)
        written = spark.read.parquet(writer.write(
            "user_bucket_item", B.reviewed_items_table(ub, items, reviews, prefix, by_name=True)))
        writer.write("report_bucket_directory", B.bucket_directory(ub, db["org_unit"], prefix))
        writer.write("report_staged_user_count", B.staged_user_count(ub, written, prefix))
        writer.write("report_reviewed", B.reviewed_pairs(ub, items, written, prefix))
        writer.publish(**({} if last is None else {REVIEWED_THROUGH: last}))
    tables = read_snapshot(spark, target)
    return ReviewResult(target, tables["report_reviewed"], tables["report_bucket_directory"],
                        tables["report_staged_user_count"], tables)


def review_round(spark: SparkSession, db: Mapping[str, DataFrame], target: str,
                 as_of: datetime = DEFAULT_AS_OF, owner: int = DEFAULT_BUCKET_OWNER,
                 policy: RetentionPolicy = RetentionPolicy(),
                 prefix: str = PURGE_BUCKET_PREFIX, resume: bool = False) -> ReviewResult:
    """Stage into ``target/staged``, then apply the review in ``target/reviewed``."""
    check_db(db, REVIEW_TABLES)
    root = target.rstrip("/")
    staging = stage_purge_candidates(spark, db, f"{root}/staged", as_of, owner, policy, prefix, resume)
    staged = Tables({**db, "user_bucket": staging.tables["user_bucket"],
                     "user_bucket_item": staging.tables["user_bucket_item"]},
                    **locate_tables(spark, f"{root}/staged").__dict__)
    return review_staged(spark, staged, f"{root}/reviewed", as_of, prefix, resume)


@dataclass
class TeardownResult:
    target: str
    removed: DataFrame
    statements: DataFrame
    tables: dict


def teardown_purge_buckets(spark: SparkSession, db: Mapping[str, DataFrame], target: str,
                           prefix: str = PURGE_BUCKET_PREFIX) -> TeardownResult:
    """Remove all purge buckets and their items into a new snapshot, and
    report per bucket how many items went, with the delete statements."""
    ub, items = db["user_bucket"], db["user_bucket_item"]
    removed = B.teardown_report(ub, items, prefix)
    kept_ub, kept_items = B.drop_buckets(ub, items, prefix)
    statements = teardown_script(ub, prefix)
    writer = SnapshotWriter(spark, target, meta={"step": "teardown"}, base=db)
    writer.write("user_bucket", kept_ub)
    writer.write("user_bucket_item", kept_items)
    writer.write("report_teardown", removed)
    writer.write("report_teardown_script", statements)
    writer.publish()
    return TeardownResult(target, removed, statements, read_snapshot(spark, target))

