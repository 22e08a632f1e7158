"""Ready-made jobs over a folder of library tables.

Each function takes a session and the folder holding the tables (one Parquet
file or folder per table, named as in :mod:`lethe.sources.tables`), runs one
step of the workflow with the consortium's defaults (as of the start of 2027,
stand-in and bucket owner 1) and returns its result as a DataFrame.  Jobs that
write snapshots write them to a fresh folder under the session's checkpoint
folder.

The steps of a round (staging, review, erasure and its resumption) also take
their date, stand-in and the new folder ``target`` of their snapshot, and
``snapshot``, an earlier step's snapshot whose tables replace those of the
folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.functions.lookup import SubjectSet
from lethe.operators import addresses as A
from lethe.operators import audit as AU
from lethe.operators import buckets as B
from lethe.operators import eligibility as E
from lethe.operators import erasure as P
from lethe.operators import hierarchy as H
from lethe.operators import scripts as X
from lethe.operators.loans import age_loan_history, erased_accounts
from lethe.operators.sheets import library_review_sheets, write_sheets
from lethe.operators.texts import people_in_texts
from lethe.plans import erase as R
from lethe.plans import monthly as M
from lethe.plans import rounds as W
from lethe.plans.redact import write_redacted
from lethe.plans import staging as S
from lethe.plans.rules import resolve_rules, ruled_tables, rules_frame
from lethe.policy import DEFAULT_AS_OF, DEFAULT_STAND_IN
from lethe.session import checkpoint, new_work_dir
from lethe.sources.snapshot import SnapshotWriter, write_snapshot
from lethe.sources.tables import (
    ELIGIBILITY_TABLES,
    ERASURE_TABLES,
    LIBRARY_TABLES,
    REVIEW_TABLES,
    STAGING_TABLES,
    job,
    load_tables,
    table_inventory,
)

# The mid-2027 round: buckets and references go to staff accounts of their own.
MIDYEAR_AS_OF = datetime(2027, 7, 1, tzinfo=timezone.utc)
MIDYEAR_OWNER = 2
MIDYEAR_STAND_IN = 3

BUCKET_TABLES = ("user_bucket", "user_bucket_item")
SUBJECT_TABLES = ("user_bucket", "user_bucket_item", "patron")


def _db(spark, location, names, snapshot=None, optional=()):
    return load_tables(spark, location, names, optional, snapshot)


def _subjects(db) -> SubjectSet:
    """Subjects as the guarded purge worklist resolves them."""
    worklist = R.purge_worklist(db["user_bucket"], db["user_bucket_item"], db["patron"])
    return SubjectSet.materialize(P.resolve_subjects(worklist, db["patron"]), checkpointed=True)


def _candidates(db):
    return E.purge_candidates(db["patron"], db["grp_tree"], db["org_unit"], DEFAULT_AS_OF)


# Eligibility

@job
def run_retention_policy(spark: SparkSession, location: str) -> DataFrame:
    return E.retention_policy(_db(spark, location, ["org_unit"])["org_unit"], DEFAULT_AS_OF)


@job
def run_purge_candidates(spark: SparkSession, location: str) -> DataFrame:
    return _candidates(_db(spark, location, ["patron", "grp_tree", "org_unit"]))


@job
def run_without_lost_items(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, ["patron", "grp_tree", "org_unit", "asset_copy", "circulation"])
    return E.without_lost_items(_candidates(db), db["circulation"], db["asset_copy"])


@job
def run_without_recent_loans(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, ["patron", "grp_tree", "org_unit", "circulation"])
    return E.without_recent_loans(_candidates(db), db["circulation"], DEFAULT_AS_OF)


@job
def run_without_recent_holds(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, ["patron", "grp_tree", "org_unit", "hold_request"])
    return E.without_recent_holds(_candidates(db), db["hold_request"], DEFAULT_AS_OF)


@job
def run_without_open_bills(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, ["patron", "grp_tree", "org_unit", "billable_xact"])
    return E.without_open_bills(_candidates(db), db["billable_xact"])


@job
def run_eligible_patrons(spark: SparkSession, location: str) -> DataFrame:
    return E.eligible_from_db(_db(spark, location, ELIGIBILITY_TABLES), DEFAULT_AS_OF)


@job
def run_eligibility_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return E.eligibility_breakdown(_db(spark, location, ELIGIBILITY_TABLES), DEFAULT_AS_OF)


@job
def run_upcoming_eligibility(spark: SparkSession, location: str) -> DataFrame:
    return E.upcoming_eligibility(_db(spark, location, ELIGIBILITY_TABLES), DEFAULT_AS_OF)


@job
def run_patron_last_activity(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, ["patron", "circulation", "hold_request"])
    return E.patron_last_activity(db["patron"], db["circulation"], db["hold_request"])


# Staging and review

@job
def run_create_buckets(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, STAGING_TABLES)
    return B.create_buckets(E.eligible_from_db(db), db["user_bucket"], items=db["user_bucket_item"])


@job
def run_fill_buckets(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, STAGING_TABLES)
    return B.fill_buckets(E.eligible_from_db(db), db["user_bucket"], db["user_bucket_item"])


@job
def run_stage_purge_candidates(spark: SparkSession, location: str, target: str | None = None,
                               snapshot: str | None = None,
                               as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    db = _db(spark, location, STAGING_TABLES, snapshot)
    return S.stage_purge_candidates(spark, db, target or new_work_dir(spark, "staging"), as_of).staged


@job
def run_apply_review(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, BUCKET_TABLES + ("bucket_review",))
    tables = db["user_bucket"], db["user_bucket_item"], db["bucket_review"]
    write_snapshot(spark, {"user_bucket_item": B.reviewed_items_table(*tables)}, new_work_dir(spark, "reviewed"), base=db)
    return B.apply_review(*tables)


@job
def run_review_round(spark: SparkSession, location: str, target: str | None = None,
                     snapshot: str | None = None, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stage and apply the review; the snapshot to erase from is ``target/reviewed``."""
    db = _db(spark, location, REVIEW_TABLES, snapshot)
    return S.review_round(spark, db, target or new_work_dir(spark, "review"), as_of).reviewed


@job
def run_bucket_directory(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, ["user_bucket", "org_unit"])
    return B.bucket_directory(db["user_bucket"], db["org_unit"])


@job
def run_bucket_members(spark: SparkSession, location: str) -> DataFrame:
    """Members of the purge bucket with the smallest id."""
    db = _db(spark, location, BUCKET_TABLES)
    first = B.purge_buckets(db["user_bucket"]).agg(F.min("id").alias("m")).first()["m"]
    bucket_id = -1 if first is None else int(first)
    return B.bucket_members(db["user_bucket"], db["user_bucket_item"], bucket_id)


@job
def run_staged_user_count(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, BUCKET_TABLES)
    return B.staged_user_count(db["user_bucket"], db["user_bucket_item"])


@job
def run_approx_staged_user_count(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, BUCKET_TABLES)
    return B.approx_staged_user_count(db["user_bucket"], db["user_bucket_item"])


@job
def run_bucket_sizes(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, BUCKET_TABLES + ("org_unit",))
    return B.bucket_sizes(db["user_bucket"], db["user_bucket_item"], db["org_unit"])


@job
def run_bucket_item_anomalies(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, SUBJECT_TABLES)
    return B.bucket_item_anomalies(db["user_bucket"], db["user_bucket_item"], db["patron"])


@job
def run_staged_not_eligible(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, STAGING_TABLES)
    return B.staged_not_eligible(db["user_bucket"], db["user_bucket_item"], db["patron"],
                                 E.eligible_from_db(db), _candidates(db))


@job
def run_review_exclusions_by_library(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, ["user_bucket", "bucket_review"])
    return B.review_exclusions_by_library(db["user_bucket"], db["bucket_review"])


@job
def run_review_conflicts(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, ["user_bucket", "bucket_review"])
    return B.review_conflicts(db["user_bucket"], db["bucket_review"])


@job
def run_drop_buckets(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, BUCKET_TABLES)
    kept, items = B.drop_buckets(db["user_bucket"], db["user_bucket_item"])
    write_snapshot(spark, {"user_bucket": kept, "user_bucket_item": items}, new_work_dir(spark, "dropped"), base=db)
    return kept.select("id", "owner", "name", "owning_lib")


@job
def run_teardown_purge_buckets(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, BUCKET_TABLES)
    return S.teardown_purge_buckets(spark, db, new_work_dir(spark, "teardown")).removed


# Address guard and worklist

@job
def run_shared_address_users(spark: SparkSession, location: str) -> DataFrame:
    return A.shared_address_users(_db(spark, location, ["patron"])["patron"])


@job
def run_shared_address_members(spark: SparkSession, location: str) -> DataFrame:
    return A.shared_address_members(_db(spark, location, ["patron"])["patron"])


@job
def run_purge_worklist(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, SUBJECT_TABLES)
    return R.purge_worklist(db["user_bucket"], db["user_bucket_item"], db["patron"])


# Change scripts

@job
def run_staging_statements(spark: SparkSession, location: str) -> DataFrame:
    return X.staging_statements(E.eligible_from_db(_db(spark, location, ELIGIBILITY_TABLES)))


@job
def run_export_change_script(spark: SparkSession, location: str) -> DataFrame:
    from lethe.sources.snapshot import export_lines
    lines = X.change_script_lines(X.staging_statements(
        E.eligible_from_db(_db(spark, location, ELIGIBILITY_TABLES))))
    export_lines(lines, new_work_dir(spark, "change-script"))
    return lines


@job
def run_purge_script(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, SUBJECT_TABLES)
    return X.purge_script(R.purge_worklist(db["user_bucket"], db["user_bucket_item"], db["patron"]))


@job
def run_teardown_script(spark: SparkSession, location: str) -> DataFrame:
    return X.teardown_script(_db(spark, location, ["user_bucket"])["user_bucket"])


# Subjects

@job
def run_resolve_subjects(spark: SparkSession, location: str) -> DataFrame:
    return _subjects(_db(spark, location, SUBJECT_TABLES)).df


@job
def run_subject_conflicts(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, SUBJECT_TABLES)
    worklist = R.purge_worklist(db["user_bucket"], db["user_bucket_item"], db["patron"])
    return P.subject_conflicts(worklist, db["patron"])


@job
def run_reference_violations(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, SUBJECT_TABLES + ("patron_address",))
    return A.reference_violations(db["patron"], db["patron_address"], _subjects(db))


# Erasure operators, shown on single tables

@job
def run_reassign_references(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, SUBJECT_TABLES + ("hold_request",))
    return P.reassign_references(db["hold_request"],
                                 ["requestor", "fulfillment_staff", "canceled_by"], _subjects(db))


@job
def run_delete_owned_rows(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, SUBJECT_TABLES + ("billable_xact",))
    return P.delete_owned_rows(db["billable_xact"], "usr", _subjects(db))


@job
def run_transfer_with_rename(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, SUBJECT_TABLES)
    return P.transfer_with_rename(db["user_bucket"], _subjects(db)).select("id", "owner", "name")


@job
def run_scrub_fields(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, SUBJECT_TABLES + ("patron_address",))
    out = P.scrub_fields(db["patron_address"], "usr", [("replaces", None)], _subjects(db))
    return out.select("id", "usr", "replaces")


@job
def run_deactivate_users(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, SUBJECT_TABLES)
    return P.deactivate_users(db["patron"], _subjects(db)).select(
        "id", "active", "card", "mailing_address", "billing_address")


def _table_rules(db, table):
    return [r for r in resolve_rules(db.keys()) if r.table == table]


def _erase_one(spark, location, table) -> DataFrame:
    db = _db(spark, location, SUBJECT_TABLES + (table,))
    return P.erase_table(db[table], _table_rules(db, table), _subjects(db), DEFAULT_AS_OF)


@job
def run_erase_circulation(spark: SparkSession, location: str) -> DataFrame:
    return _erase_one(spark, location, "circulation")


@job
def run_erase_hold_requests(spark: SparkSession, location: str) -> DataFrame:
    return _erase_one(spark, location, "hold_request")


@job
def run_erase_addresses(spark: SparkSession, location: str) -> DataFrame:
    return _erase_one(spark, location, "patron_address")


@job
def run_erase_bucket_items(spark: SparkSession, location: str) -> DataFrame:
    return _erase_one(spark, location, "user_bucket_item")


@job
def run_reassign_copy_staff(spark: SparkSession, location: str) -> DataFrame:
    return _erase_one(spark, location, "asset_copy")


_PURGE_TABLES = ("user_bucket", "user_bucket_item", "patron", "patron_address", "asset_copy",
                 "circulation", "hold_request", "billable_xact")


@job
def run_purge_user_data(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, _PURGE_TABLES)
    after = P.purge_user_data(db, _subjects(db), resolve_rules(db.keys()), DEFAULT_AS_OF,
                              track=True)
    return P.change_stats(db, after)


@job
def run_delete_users(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, ERASURE_TABLES)
    after = P.delete_users(db, _subjects(db), resolve_rules(_PURGE_TABLES), DEFAULT_AS_OF,
                           track=True)
    return P.change_stats(db, after)


@job
def run_anonymize_users(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, SUBJECT_TABLES + ("grp_tree", "org_unit", "ident_type"))
    grp_roots, ou_roots = H.library_roots(db["grp_tree"], db["org_unit"])
    return P.anonymized_rows(db["patron"], _subjects(db), grp_roots, ou_roots,
                             db["ident_type"], DEFAULT_AS_OF)


@job
def run_hierarchy_roots(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, ["grp_tree", "org_unit"])
    return H.hierarchy_roots_all(db["grp_tree"], db["org_unit"])


@job
def run_unit_ancestors(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, ["grp_tree", "org_unit"])
    return H.unit_ancestors_all(db["grp_tree"], db["org_unit"])


@job
def run_dry_run(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, _PURGE_TABLES)
    batch = R.guarded_subjects(db)
    return AU.dry_run(db, batch.subjects, resolve_rules(db.keys()))


# The erasure round

def _erasure_db(spark, location, snapshot=None):
    """The tables erasure needs, and every other one in the folder that holds data on accounts."""
    others = [name for name in ruled_tables() if name not in ERASURE_TABLES]
    return _db(spark, location, ERASURE_TABLES, snapshot, others)


def _erase(spark, location, target=None, snapshot=None, as_of=DEFAULT_AS_OF, stand_in=DEFAULT_STAND_IN):
    db = _erasure_db(spark, location, snapshot)
    return R.erase_from_buckets(spark, db, target or new_work_dir(spark, "erasure"), as_of, stand_in)


@job
def run_outcomes_by_library(spark: SparkSession, location: str) -> DataFrame:
    return R.outcomes_by_library(_db(spark, location, SUBJECT_TABLES + ("patron_address", "org_unit")))


@job
def run_erase_from_buckets(spark: SparkSession, location: str, target: str | None = None,
                           snapshot: str | None = None, as_of: datetime = DEFAULT_AS_OF,
                           stand_in: int = DEFAULT_STAND_IN) -> DataFrame:
    return _erase(spark, location, target, snapshot, as_of, stand_in).outcomes


@job
def run_resume_erasure(spark: SparkSession, location: str, target: str | None = None,
                       snapshot: str | None = None, as_of: datetime = DEFAULT_AS_OF,
                       stand_in: int = DEFAULT_STAND_IN) -> DataFrame:
    """Finish the erasure run that stopped in ``target``.

    Without one, a new run is stopped after half of its tables, as one cut off
    part-way would be, and then resumed: it reuses those tables and writes the rest.
    """
    db = _erasure_db(spark, location, snapshot)
    if target:
        return R.resume_erasure(spark, db, target, as_of, stand_in=stand_in)
    target = new_work_dir(spark, "erasure")
    ruled = sorted({r.table for r in resolve_rules(db.keys())} | {"patron"})
    R.erase_from_buckets(spark, db, target, as_of, stand_in, only_tables=ruled[: len(ruled) // 2])
    return R.resume_erasure(spark, db, target, as_of, stand_in=stand_in)


@job
def run_purge_summary(spark: SparkSession, location: str) -> DataFrame:
    return _erase(spark, location).summary


@job
def run_subject_reference_audit(spark: SparkSession, location: str) -> DataFrame:
    result = _erase(spark, location)
    erased = result.outcomes.filter(F.col("outcome") == "erased").select(
        F.col("user_id").alias("src_usr"), F.lit(1).cast("long").alias("dest_usr"))
    return AU.subject_reference_audit(result.tables, erased, resolve_rules(result.tables.keys()))


@job
def run_residual_personal_data(spark: SparkSession, location: str) -> DataFrame:
    return AU.residual_personal_data(_db(spark, location, ["patron"])["patron"])


@job
def run_deactivation_side_effects(spark: SparkSession, location: str) -> DataFrame:
    """Aged loan history for this round's subjects and for accounts erased
    before whose loans are still linked to them."""
    db = _db(spark, location, SUBJECT_TABLES + ("circulation",))
    accounts = (_subjects(db).df.select(F.col("src_usr").alias("id"))
                .unionByName(erased_accounts(db["patron"]).select("id")))
    return age_loan_history(db["patron"], db["circulation"], accounts)


@job
def run_purge_round(spark: SparkSession, location: str, target: str | None = None,
                    as_of: datetime = MIDYEAR_AS_OF, owner: int = MIDYEAR_OWNER,
                    stand_in: int = MIDYEAR_STAND_IN, resume: bool = False) -> DataFrame:
    """Stage, review and erase in one run; without other parameters, the mid-2027 round."""
    return W.run_round(spark, location, target or new_work_dir(spark, "round"), as_of, owner, stand_in, resume).outcomes


@job
def run_next_purge_round(spark: SparkSession, location: str, target: str | None = None,
                         as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """A round in ``target/first`` and, a year later, the next one in ``target/second``."""
    root = target or new_work_dir(spark, "rounds")
    return W.two_rounds(spark, location, f"{root}/first", f"{root}/second", as_of, as_of.replace(year=as_of.year + 1))


@job
def run_save_aged_loans(spark: SparkSession, location: str) -> DataFrame:
    """The loans that an erasure deletes, as it saves them: without the people."""
    return _erase(spark, location).aged_loans


def _staged(db):
    return B.purge_bucket_items(db["user_bucket"], db["user_bucket_item"])


@job
def run_blocked_households(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, SUBJECT_TABLES)
    return A.blocked_households(db["patron"], _staged(db))


@job
def run_erase_whole_households(spark: SparkSession, location: str, target: str | None = None,
                               as_of: datetime = DEFAULT_AS_OF, stand_in: int = DEFAULT_STAND_IN) -> DataFrame:
    """Erase households whose members are all staged, whom the address guard holds back."""
    db = _erasure_db(spark, location)
    outcomes = checkpoint(A.household_outcomes(db["patron"], db["patron_address"], _staged(db), stand_in))
    subjects = SubjectSet.materialize(outcomes.filter("outcome = 'erased'").select(
        F.col("user_id").alias("src_usr"), F.lit(stand_in).alias("dest_usr")))
    writer = SnapshotWriter(spark, target or new_work_dir(spark, "households"), base=db,
                            meta={"as_of": as_of.isoformat(), "stand_in": stand_in})
    R.write_erased(writer, db, subjects, resolve_rules(db.keys()), as_of)
    writer.write("report_outcomes", outcomes)
    writer.publish()
    return outcomes


@job
def run_erased_people_in_text(spark: SparkSession, location: str) -> DataFrame:
    """Texts that still hold the e-mail address of someone whom this round erases."""
    db = _db(spark, location, SUBJECT_TABLES + ("patron_address", "bucket_review", "notification_output"))
    return people_in_texts(db, R.guarded_subjects(db).subjects)


@job
def run_redact_erased_people(spark: SparkSession, location: str, target: str | None = None,
                             as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Erase this round's people, then take their addresses out of all texts as well.

    The redacted tables go to ``target/redacted``, on top of the erasure in ``target/erased``.
    """
    root = target or new_work_dir(spark, "redaction")
    erased = _erase(spark, location, f"{root}/erased", as_of=as_of).outcomes.filter("outcome = 'erased'")
    people = SubjectSet.materialize(erased.select(F.col("user_id").alias("src_usr"),
                                                  F.lit(DEFAULT_STAND_IN).alias("dest_usr")))
    return write_redacted(spark, _db(spark, location, ["patron"])["patron"], f"{root}/erased", f"{root}/redacted", people)


@job
def run_round_change_log(spark: SparkSession, location: str) -> DataFrame:
    """Every row that this round's erasure deleted or changed, and whether it explains it."""
    result, db = _erase(spark, location), _erasure_db(spark, location)
    erased = result.outcomes.filter("outcome = 'erased'").select(
        F.col("user_id").alias("src_usr"), F.lit(DEFAULT_STAND_IN).alias("dest_usr"))
    return AU.round_change_log(db, result.tables, erased, resolve_rules(result.tables.keys()))


@job
def run_library_review_sheets(spark: SparkSession, location: str, target: str | None = None,
                              snapshot: str | None = None, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One sheet per purge bucket, each in a folder of its own under ``target``."""
    sheets = library_review_sheets(_db(spark, location, STAGING_TABLES, snapshot), as_of)
    return write_sheets(sheets, target or new_work_dir(spark, "sheets"))


@job
def run_erase_on_request(spark: SparkSession, location: str, target: str | None = None, user_id: int | None = None,
                         as_of: datetime = DEFAULT_AS_OF, stand_in: int = DEFAULT_STAND_IN) -> DataFrame:
    """Erase one person between rounds; by default, the first whom a library's review added
    to a bucket and who can be erased."""
    root = target or new_work_dir(spark, "request")
    db = M.store_by_month(spark, _erasure_db(spark, location), f"{root}/months", M.MONTHLY)
    if user_id is None:
        reviews = _db(spark, location, ["bucket_review"])["bucket_review"]
        added = reviews.filter("decision = 'add'").select(F.col("target_user").cast("long").alias("user_id")).distinct()
        user_id = added.join(M.refused(db, added, stand_in), "user_id", "left_anti").agg(F.min("user_id")).first()[0]
    return M.erase_person(spark, db, user_id, f"{root}/erased", as_of, stand_in)


@job
def run_notification_output_retention(spark: SparkSession, location: str, target: str | None = None,
                                      as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Let go of generated notices that are five years old, by whole months."""
    root = target or new_work_dir(spark, "notices")
    db = M.store_by_month(spark, _db(spark, location, ["notification_output"]), f"{root}/months",
                          {"notification_output": "create_time"})
    return M.age_out_notices(spark, db, f"{root}/kept", as_of)


# Sources and rule planning

@job
def run_load_tables(spark: SparkSession, location: str) -> DataFrame:
    return table_inventory(_db(spark, location, LIBRARY_TABLES))


@job
def run_resolve_rule_tables(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, _PURGE_TABLES)
    return rules_frame(spark, resolve_rules(db.keys()))


@job
def run_write_snapshot(spark: SparkSession, location: str) -> DataFrame:
    db = _db(spark, location, LIBRARY_TABLES)
    return write_snapshot(spark, db, new_work_dir(spark, "snapshot"))


@job
def run_activity_blocklist_stream(spark: SparkSession, location: str) -> DataFrame:
    from lethe.streaming.blocklist import activity_blocklist
    return activity_blocklist(spark, location, new_work_dir(spark, "blocklist"))
