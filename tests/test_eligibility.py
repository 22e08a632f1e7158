"""Eligibility on hand-built library rows: retention per library, the patron
group rule, the erasure marker, and the four exclusions at their edges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lethe import sql
from lethe.operators import eligibility as E
from lethe.policy import DEFAULT_AS_OF, RetentionPolicy, minus_years
from lethe.plans import queries as Q

from helpers import duckdb_rows, patrons, spark_rows, ts

MICRO = dt.timedelta(microseconds=1)


@pytest.fixture(scope="module")
def db(spark):
    org_unit = spark.createDataFrame(
        [(1, None, "CONS", "Consortium"), (4, 1, "BR1", "Branch One"), (5, 1, "ROCKVL", "Rockville"),
         (6, 5, "ROCKVL-KSK", "Rockville Kiosk"), (7, 1, "O'NEIL", "O'Neil")],
        "id BIGINT, parent_ou BIGINT, shortname STRING, name STRING")
    grp_tree = spark.createDataFrame([(1, None), (2, 1), (11, 2), (21, 11), (3, 1)],
                                     "id BIGINT, parent BIGINT")
    people = patrons(spark, [
        {"id": 101, "home_ou": 5}, {"id": 102}, {"id": 103, "deleted": False},
        {"id": 104, "deleted": None}, {"id": 105, "profile": 2}, {"id": 106},
        {"id": 107, "profile": 21}, {"id": 108, "family_name": None},
        {"id": 109, "family_name": "PURGED"}, {"id": 110, "family_name": "purged"},
        {"id": 111}, {"id": 112}, {"id": 113}, {"id": 114}, {"id": 115}, {"id": 116},
        {"id": 117}, {"id": 118, "home_ou": 6}, {"id": 119, "usrname": "119-PURGED-2020"},
        {"id": 120, "profile": None}, {"id": 121, "home_ou": 99}, {"id": 122, "home_ou": 7},
    ])
    asset_copy = spark.createDataFrame([(1, 0, 2, 2), (2, 3, 2, 2)],
                                       "id BIGINT, status INT, creator BIGINT, editor BIGINT")
    cutoff = ts(2022, 1, 1)
    circ = spark.createDataFrame([
        (1, 101, 1, ts(2021, 1, 1), 2, 2),
        (2, 102, 1, ts(2021, 1, 1), 2, 2),
        (3, 111, 2, ts(2007, 1, 1), 2, 2),
        (4, 112, 1, cutoff, 2, 2),
        (5, 113, 1, cutoff + MICRO, 2, 2),
        (6, 114, 1, None, 2, None),
        (7, 118, 1, ts(2021, 1, 1), 2, 2),
        (7, 118, 1, ts(2021, 1, 1), 2, 2),
        (8, None, 2, ts(2026, 1, 1), 2, 2),
        (9, 122, 3, ts(2015, 1, 1), 2, 2),
    ], "id BIGINT, usr BIGINT, target_copy BIGINT, xact_finish TIMESTAMP, circ_staff BIGINT, "
       "checkin_staff BIGINT")
    holds = spark.createDataFrame([
        (1, 116, cutoff, 2, 2, None), (2, 117, cutoff + MICRO, 2, 2, None),
        (3, 101, ts(2018, 1, 1), 101, None, None), (3, 101, ts(2018, 1, 1), 101, None, None),
    ], "id BIGINT, usr BIGINT, request_time TIMESTAMP, requestor BIGINT, fulfillment_staff BIGINT, "
       "canceled_by BIGINT")
    bills = spark.createDataFrame([(1, 115, None), (2, None, None), (3, 102, ts(2010, 1, 1))],
                                  "id BIGINT, usr BIGINT, xact_finish TIMESTAMP")
    return {"org_unit": org_unit, "grp_tree": grp_tree, "patron": people,
            "asset_copy": asset_copy, "circulation": circ, "hold_request": holds,
            "billable_xact": bills}


@pytest.fixture(scope="module")
def stored(db, tmp_path_factory):
    folder = tmp_path_factory.mktemp("eligibility-tables")
    for name, df in db.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def ids(df, col="patron_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_candidates_follow_group_marker_and_library_rules(db):
    cands = E.purge_candidates(db["patron"], db["grp_tree"], db["org_unit"])
    assert ids(cands) == [101, 102, 106, 110, 111, 112, 113, 114, 115, 116, 117, 118, 122]


def test_retention_years_match_exact_shortname(db):
    rows = {r["shortname"]: (r["purge_limit_years"], r["cutoff"])
            for r in E.retention_policy(db["org_unit"]).collect()}
    assert rows["ROCKVL"][0] == 8 and rows["ROCKVL-KSK"][0] == 5 and rows["BR1"][0] == 5
    assert rows["ROCKVL"][1].replace(tzinfo=None) == dt.datetime(2019, 1, 1)


def test_each_exclusion_at_its_edge(db):
    cands = E.purge_candidates(db["patron"], db["grp_tree"], db["org_unit"])
    lost = set(ids(cands)) - set(ids(E.without_lost_items(cands, db["circulation"], db["asset_copy"])))
    loans = set(ids(cands)) - set(ids(E.without_recent_loans(cands, db["circulation"])))
    holds = set(ids(cands)) - set(ids(E.without_recent_holds(cands, db["hold_request"])))
    bills = set(ids(cands)) - set(ids(E.without_open_bills(cands, db["billable_xact"])))
    assert lost == {111}
    assert loans == {101, 113}
    assert holds == {117}
    assert bills == {115}


def test_eligible_patrons(db):
    eligible = E.eligible_from_db(db)
    assert ids(eligible) == [102, 106, 110, 112, 114, 116, 118, 122]
    oneil = eligible.filter(F.col("patron_id") == 122).first()
    assert oneil["shortname"] == "O'NEIL" and oneil["purge_limit_years"] == 5


def test_breakdown_sums_to_eligible(db):
    rows = E.eligibility_breakdown(db).collect()
    assert sum(r["eligible"] for r in rows) == 8
    assert sum(r["candidates"] for r in rows) == 13
    rock = [r for r in rows if r["shortname"] == "ROCKVL"][0]
    assert (rock["candidates"], rock["with_recent_loan"], rock["eligible"]) == (1, 1, 0)


def test_leap_day_cutoff_falls_to_28_february():
    assert minus_years(ts(2028, 2, 29), 5) == ts(2023, 2, 28)
    assert RetentionPolicy().cutoff(DEFAULT_AS_OF, 8) == ts(2019, 1, 1)


def test_last_activity_matches_reference_sql_on_built_rows(spark, stored):
    got = spark_rows(Q.run_patron_last_activity(spark, stored))
    assert got == duckdb_rows(sql.QUERIES["patron_last_activity"], stored)


def test_upcoming_eligibility_dates(db):
    rows = {r["patron_id"]: r["eligible_from"].replace(tzinfo=dt.timezone.utc)
            for r in E.upcoming_eligibility(db).collect()}
    assert set(rows) == {101, 113, 117}
    assert rows[101] == ts(2029, 1, 1)
    assert rows[113] == ts(2027, 1, 1) + MICRO
    for pid, when in rows.items():
        cands = E.purge_candidates(db["patron"], db["grp_tree"], db["org_unit"], when)
        later = E.eligibility_flags(cands, db["circulation"], db["asset_copy"], db["hold_request"],
                                    db["billable_xact"], when).filter(F.col("patron_id") == pid).first()
        assert not (later["with_recent_loan"] or later["with_recent_hold"]), pid
        before = when - MICRO
        cands = E.purge_candidates(db["patron"], db["grp_tree"], db["org_unit"], before)
        earlier = E.eligibility_flags(cands, db["circulation"], db["asset_copy"], db["hold_request"],
                                      db["billable_xact"], before).filter(F.col("patron_id") == pid).first()
        assert earlier["with_recent_loan"] or earlier["with_recent_hold"], pid


def test_plus_calendar_years_on_leap_days(spark):
    df = spark.createDataFrame([(ts(2024, 2, 29, 10, 30), 5), (ts(2024, 2, 29, 10, 30), 4),
                                (ts(2023, 3, 1, 23, 59), 5)], "t TIMESTAMP, y INT")
    got = [r[0].replace(tzinfo=dt.timezone.utc)
           for r in df.select(E.plus_calendar_years(F.col("t"), F.col("y"))).collect()]
    assert got == [ts(2029, 3, 1), ts(2028, 2, 29, 10, 30), ts(2028, 3, 1, 23, 59)]
    for start, years, when in zip([ts(2024, 2, 29, 10, 30)] * 2, [5, 4], got[:2]):
        assert minus_years(when, years) >= start
        assert minus_years(when - MICRO, years) < start
