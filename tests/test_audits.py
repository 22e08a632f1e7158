"""Change statistics of a whole erasure, the ageing of loan history, and the
audit of personal data left on erased accounts, on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from lethe.operators import erasure as P
from lethe.operators.audit import residual_personal_data
from lethe.operators.loans import age_loan_history
from lethe.plans.rules import resolve_rules

from helpers import patrons, ts


def test_delete_users_keeps_schemas_and_identity_rows(spark):
    people = patrons(spark, [{"id": 1}, {"id": 5, "mailing_address": 50}, {"id": 6}])
    addr = spark.createDataFrame([(50, 5, None), (60, 6, None)], "id BIGINT, usr BIGINT, replaces BIGINT")
    circ = spark.createDataFrame([(1, 5, 6, None), (2, 6, 5, None), (2, 6, 5, None)],
                                 "id BIGINT, usr BIGINT, circ_staff BIGINT, checkin_staff BIGINT")
    grp = spark.createDataFrame([(1, None), (11, 1)], "id BIGINT, parent BIGINT")
    org = spark.createDataFrame([(1, None, "CONS", "C"), (4, 1, "BR1", "B")],
                                "id BIGINT, parent_ou BIGINT, shortname STRING, name STRING")
    idents = spark.createDataFrame([(3,)], "id BIGINT")
    db = {"patron": people, "patron_address": addr, "circulation": circ, "grp_tree": grp,
          "org_unit": org, "ident_type": idents}
    rules = [r for r in resolve_rules(db.keys()) if r.table in ("patron", "patron_address", "circulation")]
    subj = spark.createDataFrame([(5, 1)], "src_usr BIGINT, dest_usr BIGINT")
    after = P.delete_users(db, subj, rules, ts(2027, 1, 1), track=True)
    stats = {r["table_name"]: (r["row_count"], r["deleted_rows"], r["changed_rows"])
             for r in P.change_stats(db, after).collect()}
    assert stats["circulation"] == (2, 1, 2)
    assert stats["patron_address"] == (1, 1, 0)
    assert stats["patron"] == (3, 0, 1)
    for name in ("patron", "patron_address", "circulation"):
        assert P.without_flag(after[name]).schema == db[name].schema
    erased = P.without_flag(after["patron"]).filter(F.col("id") == 5).first()
    assert erased["usrname"].startswith("5-PURGED-") and erased["mailing_address"] is None


def test_loan_history_of_deactivated_accounts_is_aged(spark):
    people = patrons(spark, [{"id": 5, "dob": dt.date(1970, 3, 2), "home_ou": 4, "profile": 11},
                             {"id": 6}, {"id": 7, "usrname": "7-PURGED-2020-01-01 00:00:00+00"}])
    circ = spark.createDataFrame(
        [(1, 5, 10, 4, ts(2010, 1, 1), None, ts(2010, 2, 1)), (1, 5, 10, 4, ts(2010, 1, 1), None, ts(2010, 2, 1)),
         (2, 6, 11, 4, ts(2011, 1, 1), None, None), (3, 7, 12, 4, ts(2012, 1, 1), None, None)],
        "id BIGINT, usr BIGINT, target_copy BIGINT, circ_lib BIGINT, xact_start TIMESTAMP, "
        "checkin_time TIMESTAMP, xact_finish TIMESTAMP")
    accounts = spark.createDataFrame([(5,)], "id BIGINT")
    aged = age_loan_history(people, circ, accounts).collect()
    assert len(aged) == 1 and "usr" not in aged[0].asDict()
    assert (aged[0]["usr_home_ou"], aged[0]["usr_profile"], aged[0]["usr_birth_year"]) == (4, 11, 1970)
    assert [r["id"] for r in age_loan_history(people, circ).collect()] == [3]


def test_residual_personal_data_only_on_erased_accounts(spark):
    people = patrons(spark, [
        {"id": 8, "usrname": "8-PURGED-2020-01-01 00:00:00+00", "email": "left@example.org",
         **{c: None for c in ("card", "ident_value", "ident_type2", "ident_value2", "photo_url",
                              "prefix", "second_given_name", "suffix", "alias", "guardian",
                              "pref_prefix", "pref_first_given_name", "pref_second_given_name",
                              "pref_family_name", "pref_suffix", "name_keywords", "day_phone",
                              "evening_phone", "other_phone", "mailing_address", "billing_address")}},
        {"id": 9, "usrname": "x-PURGED-typed"},
    ])
    assert [tuple(r) for r in residual_personal_data(people).collect()] == [(8, "email")]
