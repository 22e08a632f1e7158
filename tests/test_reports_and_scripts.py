"""Worklists, bucket reports, scripts and trial counts against rows worked out by hand."""

from lethe.functions.lookup import SubjectSet
from lethe.operators import audit as AU
from lethe.operators import buckets as B
from lethe.operators import scripts as X
from lethe.operators.erasure import deactivate_users
from lethe.plans.erase import purge_worklist
from lethe.plans.rules import resolve_rules
from lethe.sources.tables import load_tables

from helpers import patrons, spark_rows

BUCKETS = [(1, 5, "Purge Eligible - BR1", 4), (2, 5, "Purge Eligible - BR2 ", 5), (3, 5, "Purge Eligible - X", None),
           (4, 5, "purge eligible - BR1", 4), (5, 5, None, 4), (6, 5, "Purge Eligible - Y", 99), (7, 8, "Reading list", 4)]


def buckets(spark):
    return spark.createDataFrame(BUCKETS, "id BIGINT, owner BIGINT, name STRING, owning_lib BIGINT")


def items(spark):
    return spark.createDataFrame([(1, 1, 20), (2, 1, 10), (3, 1, 20), (4, 2, 20), (5, 4, 30), (6, 7, 30), (7, 1, 40),
                                  (8, 99, 10), (9, 3, 999)], "id BIGINT, bucket BIGINT, target_user BIGINT")


def people(spark):
    return patrons(spark, [{"id": 10}, {"id": 20, "mailing_address": 5, "billing_address": 5}, {"id": 30},
                           {"id": 40, "mailing_address": 6}, {"id": 50, "billing_address": 6}])


def subjects(spark, *pairs):
    return SubjectSet.materialize(spark.createDataFrame(list(pairs), "src_usr BIGINT, dest_usr BIGINT"))


def test_worklist_and_its_script(spark):
    worklist = purge_worklist(buckets(spark), items(spark), people(spark))
    assert spark_rows(worklist) == [(1, 10, 1), (1, 20, 1), (1, 20, 1), (2, 20, 1), (3, 999, 1)]
    call = lambda user: (user, f"SELECT actor.usr_delete({user}, 1);")
    assert spark_rows(X.purge_script(worklist)) == [call(10), call(20), call(20), call(20), call(999)]


def test_teardown_script(spark):
    assert spark_rows(X.teardown_script(buckets(spark))) == [
        (i, f"DELETE FROM container.user_bucket WHERE id = {i};") for i in (1, 2, 3, 6)]


def test_bucket_directory(spark):
    libraries = spark.createDataFrame([(4, "b Library"), (5, "Z Library")], "id BIGINT, name STRING")
    assert [tuple(r) for r in B.bucket_directory(buckets(spark), libraries).collect()] == [("Z Library", 2), ("b Library", 1)]


def test_bucket_members(spark):
    members = lambda bucket: [tuple(r) for r in B.bucket_members(buckets(spark), items(spark), bucket).collect()]
    name = "Purge Eligible - BR1"
    assert members(1) == [(1, name, 10), (1, name, 20), (1, name, 20), (1, name, 40)]
    assert members(7) == [(7, "Reading list", 30)]
    assert members(99) == [] and members(5) == []


def test_deactivated_accounts(spark):
    accounts = patrons(spark, [{"id": i, "active": True, "card": 7, "mailing_address": 8, "billing_address": 9}
                               for i in (10, 20)])
    after = deactivate_users(accounts, subjects(spark, (10, 1)))
    assert spark_rows(after.select("id", "active", "card", "mailing_address", "billing_address")) == [
        (10, False, None, None, None), (20, True, 7, 8, 9)]
    assert spark_rows(after.drop("active", "card", "mailing_address", "billing_address")) == spark_rows(
        accounts.drop("active", "card", "mailing_address", "billing_address"))


def test_trial_counts_of_every_rule(spark, library):
    tables = ["asset_copy", "circulation", "hold_request", "patron_address", "billable_xact", "user_bucket",
              "user_bucket_item", "patron"]
    db = load_tables(spark, library, tables)
    got = AU.dry_run(db, subjects(spark, (101, 1), (109, 1), (107, 1)), resolve_rules(tables))
    assert spark_rows(got) == sorted([
        ("asset_copy", "reassign", "creator", 1), ("asset_copy", "reassign", "editor", 0),
        ("circulation", "delete", "usr", 3), ("circulation", "reassign", "circ_staff", 1),
        ("circulation", "reassign", "checkin_staff", 2),
        ("hold_request", "delete", "usr", 1), ("hold_request", "reassign", "requestor", 2),
        ("hold_request", "reassign", "fulfillment_staff", 0), ("hold_request", "reassign", "canceled_by", 0),
        ("patron_address", "delete", "usr", 3), ("patron_address", "scrub", "replaces", 0),
        ("billable_xact", "delete", "usr", 1), ("user_bucket", "rename", "owner", 1),
        ("user_bucket_item", "delete", "target_user", 1), ("patron", "anonymize", "id", 3),
        *(("patron", "scrub", c, 3) for c in ("active", "card", "mailing_address", "billing_address"))])


def test_leftover_references_are_found(spark):
    holds = spark.createDataFrame([(1, 9, 10, None), (2, 9, 10, 20), (3, 9, 9, None)],
                                  "id BIGINT, usr BIGINT, requestor BIGINT, fulfillment_staff BIGINT")
    rules = [r for r in resolve_rules(["hold_request"]) if r.column in holds.columns]
    found = AU.subject_reference_audit({"hold_request": holds}, subjects(spark, (10, 1), (20, 1)), rules)
    assert spark_rows(found) == [("hold_request", "fulfillment_staff", 1), ("hold_request", "requestor", 2)]
