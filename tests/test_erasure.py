"""Erasure operators on hand-built rows: subjects, the address guard, the
reference check, reassignment, renaming with padding, scrubs, anonymisation,
and a batch against the same subjects one at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lethe.operators import addresses as A
from lethe.operators import erasure as P
from lethe.operators.hierarchy import hierarchy_roots, unit_ancestors
from lethe.plans.rules import resolve_rules

from helpers import patrons, ts

SUBJECTS = "src_usr BIGINT, dest_usr BIGINT"


def subjects(spark, pairs):
    return spark.createDataFrame(pairs, SUBJECTS)


def test_null_stand_in_becomes_default_and_unknown_users_drop(spark):
    people = patrons(spark, [{"id": 10}, {"id": 11, "profile": None}])
    req = subjects(spark, [(10, None), (11, 1), (12, 1)])
    got = [tuple(r) for r in P.resolve_subjects(req, people).collect()]
    assert got == [(10, 1)]


@pytest.mark.parametrize("pairs,reason", [
    ([(10, 1), (10, 2)], "several_stand_ins"),
    ([(10, 11), (11, 1)], "stand_in_is_subject"),
])
def test_conflicting_batches_are_refused(spark, pairs, reason):
    people = patrons(spark, [{"id": 10}, {"id": 11}])
    req = subjects(spark, pairs)
    assert reason in {r["reason"] for r in P.subject_conflicts(req, people).collect()}
    with pytest.raises(P.SubjectConflictError):
        P.resolve_subjects(req, people)


@pytest.mark.parametrize("taken,expected", [([], 0), ([0], 1), ([0, 1], 2), ([0, 2], 1)])
def test_rename_takes_first_free_pad(spark, taken, expected):
    rows = [(1, 5, "List")] + [(100 + p, 1, "List (5)" + " " * p) for p in taken]
    df = spark.createDataFrame(rows, "id BIGINT, owner BIGINT, name STRING")
    out = P.transfer_with_rename(df, subjects(spark, [(5, 1)]))
    moved = out.filter(F.col("id") == 1).first()
    assert moved["owner"] == 1 and moved["name"] == "List (5)" + " " * expected
    assert out.groupBy("owner", "name").count().filter("count > 1").count() == 0


def test_rename_orders_same_base_by_id_and_keeps_null_names(spark):
    df = spark.createDataFrame([(3, 5, "L"), (2, 5, "L "), (4, 5, None), (9, 1, "L (5)")],
                               "id BIGINT, owner BIGINT, name STRING")
    out = {r["id"]: (r["owner"], r["name"])
           for r in P.transfer_with_rename(df, subjects(spark, [(5, 1)])).collect()}
    assert out[3] == (1, "L (5) ")
    assert out[2] == (1, "L  (5)")
    assert out[4] == (1, None)
    assert out[9] == (1, "L (5)")


def test_address_guard_covers_all_four_pairings(spark):
    people = patrons(spark, [
        {"id": 1, "mailing_address": 100}, {"id": 2, "mailing_address": 100},
        {"id": 3, "billing_address": 200}, {"id": 4, "billing_address": 200},
        {"id": 5, "mailing_address": 300}, {"id": 6, "billing_address": 300},
        {"id": 7, "billing_address": 400}, {"id": 8, "mailing_address": 400},
        {"id": 9, "mailing_address": 500, "billing_address": 500},
        {"id": 10}, {"id": 11},
    ])
    got = sorted(r["user_id"] for r in A.shared_address_users(people).collect())
    assert got == [1, 2, 3, 4, 5, 6, 7, 8]
    members = A.shared_address_members(people).collect()
    assert {(r["address_id"], r["users_sharing"]) for r in members} == {
        (100, 2), (200, 2), (300, 2), (400, 2)}


def test_reference_check_reports_other_users_pointing_at_subject_address(spark):
    people = patrons(spark, [{"id": 1, "mailing_address": 10}, {"id": 2, "billing_address": 11},
                             {"id": 3}])
    addr = spark.createDataFrame([(10, 1, None), (11, 1, None), (12, 3, 11), (13, 1, 10)],
                                 "id BIGINT, usr BIGINT, replaces BIGINT")
    got = sorted(tuple(r) for r in A.reference_violations(people, addr, subjects(spark, [(1, 1)])).collect())
    assert got == [(1, "patron", "billing_address", 11), (1, "patron_address", "replaces", 11)]
    assert A.shared_address_users(people).count() == 0


def test_reassign_each_column_on_its_own_and_twice_is_once(spark):
    df = spark.createDataFrame([(1, 5, 6, None), (2, 6, 5, 5), (3, 7, None, 8)],
                               "id BIGINT, a BIGINT, b BIGINT, c BIGINT")
    subj = subjects(spark, [(5, 1), (6, 2)])
    once = P.reassign_references(df, ["a", "b", "c"], subj)
    twice = P.reassign_references(once, ["a", "b", "c"], subj)
    got = sorted(tuple(r) for r in once.collect())
    assert got == [(1, 1, 2, None), (2, 2, 1, 1), (3, 7, None, 8)]
    assert sorted(tuple(r) for r in twice.collect()) == got


def test_delete_keeps_null_keys(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 6)], "id BIGINT, usr BIGINT")
    got = sorted(r["id"] for r in P.delete_owned_rows(df, "usr", subjects(spark, [(5, 1)])).collect())
    assert got == [2, 3]


def test_anonymize_rewrites_identity_row(spark):
    people = patrons(spark, [{"id": 42, "profile": 11, "home_ou": 4},
                             {"id": 43, "dob": None, "profile": 50},
                             {"id": 44}])
    grp = spark.createDataFrame([(1, None), (2, 1), (11, 2), (50, 77)], "id BIGINT, parent BIGINT")
    org = spark.createDataFrame([(1, None), (4, 1)], "id BIGINT, parent_ou BIGINT")
    idents = spark.createDataFrame([(6,), (3,), (9,)], "id BIGINT")
    as_of = ts(2027, 1, 1)
    rows = {r["id"]: r for r in P.anonymized_rows(
        people, subjects(spark, [(42, 1), (43, 1)]), hierarchy_roots(grp, "id", "parent"),
        hierarchy_roots(org, "id", "parent_ou"), idents, as_of).collect()}
    assert set(rows) == {42, 43}
    r = rows[42]
    assert r["usrname"] == r["first_given_name"] == r["family_name"] == "42-PURGED-2027-01-01 00:00:00+00"
    assert (r["profile"], r["home_ou"], r["ident_type"]) == (1, 1, 3)
    assert r["dob"] == dt.date(1980, 1, 1)
    assert rows[43]["dob"] is None and rows[43]["profile"] is None
    assert r["passwd"] not in (None, "secret") and r["passwd"] != rows[43]["passwd"]
    assert (r["active"], r["barred"], r["deleted"], r["usrgroup"]) == (False, False, True, 0)
    assert (r["standing"], r["net_access_level"], r["claims_returned_count"]) == (1, 1, 0)
    assert (r["master_account"], r["super_user"], r["juvenile"]) == (False, False, False)
    assert str(r["credit_forward_balance"]) == "0.00" and r["last_xact_id"] == "none"
    assert r["create_date"] == r["expire_date"]
    for column in ("card", "email", "ident_value", "ident_type2", "ident_value2", "photo_url",
                   "prefix", "second_given_name", "suffix", "alias", "guardian", "day_phone",
                   "evening_phone", "other_phone", "mailing_address", "billing_address",
                   "name_keywords", "pref_prefix", "pref_first_given_name",
                   "pref_second_given_name", "pref_family_name", "pref_suffix"):
        assert r[column] is None, column


def test_hierarchy_roots_with_second_root_orphan_and_cycle(spark):
    nodes = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (80, None), (81, 80), (90, 999), (91, 92), (92, 91)],
        "id BIGINT, parent BIGINT")
    roots = {r["id"]: r["root_id"] for r in hierarchy_roots(nodes).collect()}
    assert roots == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 80: 80, 81: 80, 90: None, 91: None, 92: None}
    anc = {(r["id"], r["ancestor_id"]): r["distance"] for r in unit_ancestors(nodes).collect()}
    assert anc[(5, 1)] == 4 and anc[(5, 5)] == 0 and anc[(81, 80)] == 1
    assert anc[(90, 90)] == 0 and not any(a == 999 for _, a in anc)
    assert anc[(91, 92)] == 1 and anc[(91, 91)] == 0
    assert len([k for k in anc if k[0] == 91]) == 2


def _small_db(spark):
    people = patrons(spark, [{"id": i, "mailing_address": 1000 + i} for i in (1, 5, 6, 7)])
    addr = spark.createDataFrame([(1001, 1, None), (1005, 5, None), (1006, 6, 1005), (1007, 7, None)],
                                 "id BIGINT, usr BIGINT, replaces BIGINT")
    circ = spark.createDataFrame([(1, 5, 6, 7, ts(2020, 1, 1)), (2, 7, 5, 6, None), (3, None, 5, 5, None)],
                                 "id BIGINT, usr BIGINT, circ_staff BIGINT, checkin_staff BIGINT, "
                                 "xact_finish TIMESTAMP")
    ub = spark.createDataFrame([(1, 5, "L"), (2, 6, "L"), (3, 1, "L (5)")],
                               "id BIGINT, owner BIGINT, name STRING")
    items = spark.createDataFrame([(1, 3, 5), (2, 3, 6), (3, 3, 7)],
                                  "id BIGINT, bucket BIGINT, target_user BIGINT")
    return {"patron": people, "patron_address": addr, "circulation": circ, "user_bucket": ub,
            "user_bucket_item": items}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_batch_equals_one_subject_at_a_time(spark):
    db = _small_db(spark)
    rules = resolve_rules(db.keys())
    batch = P.purge_user_data(db, subjects(spark, [(5, 1), (6, 1)]), rules)
    step = P.purge_user_data(db, subjects(spark, [(5, 1)]), rules)
    step = P.purge_user_data({**db, **step}, subjects(spark, [(6, 1)]), rules)
    for table in batch:
        assert _rows(batch[table]) == _rows(step[table]), table
    assert _rows(batch["user_bucket"]) == [(1, 1, "L (5) "), (2, 1, "L (6)"), (3, 1, "L (5)")]
    assert _rows(batch["user_bucket_item"]) == [(3, 3, 7)]
    assert [r[0] for r in _rows(batch["circulation"])] == [2, 3]
