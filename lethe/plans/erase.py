"""The erasure job: guard the purge buckets, erase the guarded members in one
batch across every carried table, and write a new snapshot.

Order of work:

1. Members of the purge buckets, less users sharing an address, form the
   worklist; it is resolved to subjects (unknown and profile-less accounts
   dropped, conflicting stand-ins refused).
2. Subjects whose address deletion would orphan someone else's reference are
   reported and skipped whole.
3. The remaining subjects are materialised once, from the input snapshot, so
   the batch does not depend on the order of tables or on what was written.
4. Trial counts per rule are taken before any write.
5. Of each table, the files that name a subject are written anew, several tables
   at a time; the others stay where they lie.  The people's loans, without the
   people, and the closing figures are written too.  The snapshot is published
   only after all that.  A stopped run resumes into the same location, reusing
   the tables that were completed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lethe.functions.lookup import SubjectSet, as_subject_set
from lethe.operators.addresses import reference_violations, shared_address_users
from lethe.operators.audit import dry_run
from lethe.operators.buckets import purge_bucket_items, purge_summary
from lethe.operators.erasure import (
    CHANGED,
    delete_users,
    erase_table,
    resolve_subjects,
    without_flag,
)
from lethe.operators.hierarchy import library_roots
from lethe.operators.loans import aged_loans
from lethe.plans.rules import Rule, qualified_name, resolve_rules, rules_by_table
from lethe.policy import (
    DEFAULT_AS_OF,
    DEFAULT_STAND_IN,
    PURGE_BUCKET_PREFIX,
    ErasureDefaults,
    as_utc,
)
from lethe.session import checkpoint
from lethe.sources.snapshot import (
    REPORT,
    SnapshotWriter,
    Tables,
    plain_path,
    read_files,
    read_snapshot,
    side_by_side,
)
from lethe.sources.tables import ERASURE_TABLES, check_db


def purge_worklist(user_bucket: DataFrame, items: DataFrame, patron: DataFrame,
                   stand_in: int = DEFAULT_STAND_IN,
                   prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """Purge-bucket items to erase, less users sharing an address; one row per
    item (a user in two buckets gives two rows).  Eligibility is not checked
    again.  Columns: bucket, src_usr, dest_usr."""
    blocked = shared_address_users(patron).select(F.col("user_id").alias("_blocked"))
    staged = purge_bucket_items(user_bucket, items, prefix)
    return (staged.join(blocked, staged["target_user"] == blocked["_blocked"], "left_anti")
            .select(F.col("bucket").cast("long").alias("bucket"),
                    F.col("target_user").cast("long").alias("src_usr"),
                    F.lit(stand_in).cast("long").alias("dest_usr")))


@dataclass
class GuardedBatch:
    worklist: DataFrame
    resolved: DataFrame
    violations: DataFrame
    subjects: SubjectSet


def guarded_subjects(db: Mapping[str, DataFrame], stand_in: int = DEFAULT_STAND_IN,
                     prefix: str = PURGE_BUCKET_PREFIX) -> GuardedBatch:
    """Worklist, resolved subjects, reference violations and the final batch."""
    worklist = purge_worklist(db["user_bucket"], db["user_bucket_item"], db["patron"],
                              stand_in, prefix)
    resolved = resolve_subjects(worklist, db["patron"], stand_in)
    violations = checkpoint(reference_violations(db["patron"], db["patron_address"],
                                                 SubjectSet.materialize(resolved, checkpointed=True)))
    rejected = violations.select(F.col("src_usr").alias("_rej")).distinct()
    final = resolved.join(rejected, resolved["src_usr"] == rejected["_rej"], "left_anti")
    return GuardedBatch(worklist, resolved, violations, SubjectSet.materialize(final))


def erasure_outcomes(db: Mapping[str, DataFrame], violations: DataFrame,
                     prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """One row per purge-bucket member: blocked_address, unknown,
    rejected_reference or erased, in that order of precedence."""
    members = purge_bucket_items(db["user_bucket"], db["user_bucket_item"], prefix).select(
        F.col("target_user").cast("long").alias("user_id")).distinct()
    blocked = shared_address_users(db["patron"]).select(
        F.col("user_id").alias("_b"), F.lit(True).alias("_blocked"))
    known = db["patron"].filter(F.col("profile").isNotNull()).select(
        F.col("id").alias("_k"), F.lit(True).alias("_known"))
    rejected = violations.select(F.col("src_usr").alias("_r")).distinct().withColumn(
        "_rejected", F.lit(True))
    j = (members.join(blocked, members["user_id"] == blocked["_b"], "left")
         .join(known, members["user_id"] == known["_k"], "left")
         .join(rejected, members["user_id"] == rejected["_r"], "left"))
    outcome = (F.when(F.col("_blocked").isNotNull(), F.lit("blocked_address"))
               .when(F.col("_known").isNull(), F.lit("unknown"))
               .when(F.col("_rejected").isNotNull(), F.lit("rejected_reference"))
               .otherwise(F.lit("erased")))
    return j.select("user_id", outcome.alias("outcome"))


@dataclass
class ErasureResult:
    target: str
    outcomes: DataFrame
    dry_run: DataFrame
    violations: DataFrame
    tables: dict
    summary: DataFrame | None
    aged_loans: DataFrame | None = None


def files_naming(table: DataFrame, rules: Iterable[Rule], subjects: SubjectSet) -> set[str]:
    """The files of a stored table with a row that names a subject in a ruled column."""
    columns = dict.fromkeys(r.key if r.action == "scrub" else r.column for r in rules)
    people = F.array_distinct(F.array_compact(F.array(*[F.col(c).cast("long") for c in columns])))
    named = table.select(F.col("_metadata.file_path").alias("file"), F.explode(people).alias("_p"))
    hits = named.join(subjects.ids("_s"), F.col("_p") == F.col("_s"), "left_semi").select("file").distinct()
    return {plain_path(row["file"]) for row in hits.collect()}  # one row per file


def split_files(spark: SparkSession, db: Mapping[str, DataFrame], rules: Iterable[Rule], subjects: SubjectSet,
                patron_table: str = "patron") -> dict[str, tuple[list[str], list[str]]]:
    """Per ruled table of more than one file, the files to write anew and the others.

    Whoever takes over a named object needs names that are free in the whole table,
    so tables with such objects are written anew as a whole, or not at all.
    """
    by_table = rules_by_table(rules)
    by_table.setdefault(patron_table, []).append(Rule(patron_table, "delete", "id"))

    def split(name: str) -> tuple[list[str], list[str]]:
        table = read_files(spark, db.files[name])
        files = table.inputFiles()
        if len(files) < 2:
            return files, []
        hit = files_naming(table, by_table[name], subjects)
        if hit and any(r.action == "rename" for r in by_table[name]):
            return files, []
        return [f for f in files if plain_path(f) in hit], [f for f in files if plain_path(f) not in hit]

    return side_by_side({name: (lambda name=name: split(name)) for name in by_table if name in db.files})


def write_erased(writer: SnapshotWriter, db: Mapping[str, DataFrame], subjects: SubjectSet, rules: list[Rule],
                 as_of: datetime, defaults: ErasureDefaults = ErasureDefaults(),
                 only_tables: Iterable[str] | None = None) -> dict[str, tuple[list[str], list[str]]]:
    """Write every ruled table without the subjects; returns what :func:`split_files` does."""
    spark = writer.spark
    parts = split_files(spark, db, rules, subjects) if isinstance(db, Tables) else {}
    narrowed = {name: read_files(spark, hit) for name, (hit, others) in parts.items() if hit and others}
    roots = library_roots(db["grp_tree"], db["org_unit"])
    erased = delete_users({**db, **narrowed}, subjects, rules, as_of, defaults, grp_roots=roots[0], ou_roots=roots[1])
    jobs = {}
    for name in sorted({r.table for r in rules} | {"patron"}):
        if only_tables is None or name in set(only_tables):
            hit, others = parts.get(name, (["all"], []))
            if hit:
                jobs[name] = lambda name=name, others=others: writer.write(name, without_flag(erased[name]), others)
            else:
                writer.keep(name, others)
    side_by_side(jobs)
    return parts


def erase_ruled_tables(spark: SparkSession, db: Mapping[str, DataFrame], target: str, subjects,
                       as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Erase ``subjects`` from every ruled table of ``db``, identity rows apart, into a new
    snapshot, several tables at a time.

    Columns: table_name, with its schema; row_count afterwards; deleted_rows;
    changed_rows.  They are counted as the rows are written.
    """
    subj, by_table = as_subject_set(subjects), rules_by_table(resolve_rules(db.keys()))
    writer = SnapshotWriter(spark, target, base=db, meta={"as_of": as_utc(as_of).isoformat(), "step": "tables"})

    def erase(name: str) -> tuple:
        seen = Observation()
        rows = erase_table(db[name], by_table[name], subj, as_of, track=True)
        counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(CHANGED).alias("changed"))
        writer.write(name, without_flag(counted))
        figures = seen.get
        return qualified_name(name), figures["rows"], db[name].count() - figures["rows"], figures["changed"]

    figures = side_by_side({name: (lambda name=name: erase(name)) for name in by_table})
    writer.publish()
    return spark.createDataFrame(list(figures.values()),
                                 "table_name string, row_count long, deleted_rows long, changed_rows long")


def erase_from_buckets(spark: SparkSession, db: Mapping[str, DataFrame], target: str,
                       as_of: datetime = DEFAULT_AS_OF, stand_in: int = DEFAULT_STAND_IN,
                       defaults: ErasureDefaults = ErasureDefaults(),
                       rules: Iterable[Rule] | None = None,
                       declared: Iterable[str] | None = None,
                       resume: bool = False, only_tables: Iterable[str] | None = None,
                       prefix: str = PURGE_BUCKET_PREFIX) -> ErasureResult:
    """Erase every guarded member of the purge buckets into a new snapshot.

    ``resume`` continues a stopped run in ``target`` with the same input and
    ``as_of``.  ``only_tables`` writes a subset and leaves the snapshot
    unpublished, for runs split over several windows.
    """
    check_db(db, ERASURE_TABLES)
    as_of = as_utc(as_of)
    rules = list(rules) if rules is not None else resolve_rules(db.keys(), declared)
    writer = SnapshotWriter(spark, target, resume=resume, base=db,
                            meta={"as_of": as_of.isoformat(), "stand_in": stand_in})
    if not writer.published:
        batch = guarded_subjects(db, stand_in, prefix)
        outcomes = erasure_outcomes(db, batch.violations, prefix)
        trial = checkpoint(dry_run(db, batch.subjects, rules))
        write_erased(writer, db, batch.subjects, rules, as_of, defaults, only_tables)
        if only_tables is not None:
            return ErasureResult(target, outcomes, trial, batch.violations, {}, None)
        after = {name: read_files(spark, writer.attempts[name]) for name in ("patron", "user_bucket", "user_bucket_item")}
        reports = {
            "outcomes": outcomes, "dry_run": trial, "violations": batch.violations,
            "purge_summary": purge_summary(db["patron"], *after.values(), prefix)}
        if "post_code" in db["patron_address"].columns:
            reports["aged_loans"] = aged_loans(db["patron"], db["patron_address"], db["circulation"], batch.subjects)
        side_by_side({name: (lambda name=name, df=df: writer.write(REPORT + name, df)) for name, df in reports.items()})
        writer.publish()
    tables = read_snapshot(spark, target)
    reports = {name.removeprefix(REPORT): tables.pop(name) for name in list(tables) if name.startswith(REPORT)}
    return ErasureResult(target, reports["outcomes"], reports["dry_run"], reports["violations"], tables,
                         reports["purge_summary"], reports.get("aged_loans"))


def snapshot_row_counts(spark: SparkSession, target: str) -> DataFrame:
    """One row per table of a published snapshot, with its row count."""
    parts = []
    for name, table in sorted(read_snapshot(spark, target).items()):
        if name.startswith(REPORT):
            continue
        parts.append(table.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def resume_erasure(spark: SparkSession, db: Mapping[str, DataFrame], target: str,
                   as_of: datetime = DEFAULT_AS_OF, **kwargs) -> DataFrame:
    """Finish a stopped erasure run in ``target`` and report the snapshot's tables."""
    erase_from_buckets(spark, db, target, as_of, resume=True, **kwargs)
    return snapshot_row_counts(spark, target)


def outcomes_by_library(db: Mapping[str, DataFrame], stand_in: int = DEFAULT_STAND_IN,
                        prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """Per home library of the purge-bucket members, how many an erasure run
    would erase, and how many the address guard, the reference check or an
    unknown account would hold back, without writing anything.

    Members that are not accounts have no library (NULL).  Columns:
    library_id, shortname, erased, blocked_address, rejected_reference, unknown.
    """
    batch = guarded_subjects(db, stand_in, prefix)
    outcomes = erasure_outcomes(db, batch.violations, prefix)
    home = db["patron"].select(F.col("id").alias("_pid"), F.col("home_ou").cast("long").alias("library_id"))
    libs = db["org_unit"].select(F.col("id").alias("_ou"), "shortname")
    j = (outcomes.join(home, outcomes["user_id"] == home["_pid"], "left")
         .join(libs, F.col("library_id") == libs["_ou"], "left"))
    return j.groupBy("library_id", "shortname").agg(
        *[F.count_if(F.col("outcome") == kind).cast("long").alias(kind)
          for kind in ("erased", "blocked_address", "rejected_reference", "unknown")])
