"""Who may be purged: candidates, the four exclusions, and the eligible set.

Every exclusion reduces its activity table to one row per user before joining
the candidates, so a heavy account (an institution holding a tenth of all
loans) is collapsed by the map-side partial aggregate and never forms a skewed
join key.  Activity is pre-filtered to the oldest possible cutoff, which the
Parquet scan receives as a pushed filter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.functions.expressions import free_of_marker
from lethe.policy import (
    DEFAULT_AS_OF,
    LOST_STATUS,
    PATRON_PARENT_GROUP,
    RetentionPolicy,
)

CANDIDATE_COLUMNS = ("patron_id", "home_ou", "shortname", "purge_limit_years")
EXCLUSION_FLAGS = ("with_lost_item", "with_recent_loan", "with_recent_hold", "with_open_bill")


def retention_policy(org_unit: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                     policy: RetentionPolicy = RetentionPolicy()) -> DataFrame:
    """Retention years and activity cutoff of every library."""
    years = policy.years_column(F.col("shortname"))
    return org_unit.select(
        F.col("id").cast("long").alias("library_id"),
        F.col("shortname"),
        years.alias("purge_limit_years"),
        policy.cutoff_column(years, as_of).alias("cutoff"),
    )


def purge_candidates(patron: DataFrame, grp_tree: DataFrame, org_unit: DataFrame,
                     as_of: datetime = DEFAULT_AS_OF,
                     policy: RetentionPolicy = RetentionPolicy(),
                     parent_group: int = PATRON_PARENT_GROUP) -> DataFrame:
    """Deleted accounts in a direct child group of the patron group, at a known
    library, with no erasure marker in any of their three names."""
    groups = grp_tree.filter(F.col("parent") == parent_group).select(F.col("id").alias("_group"))
    libraries = retention_policy(org_unit, as_of, policy).drop("cutoff")
    accounts = patron.filter(
        (F.col("deleted") == F.lit(True))
        & free_of_marker(F.col("usrname"))
        & free_of_marker(F.col("first_given_name"))
        & free_of_marker(F.col("family_name"))
    ).select(F.col("id").cast("long").alias("patron_id"), "profile",
             F.col("home_ou").cast("long").alias("home_ou"))
    return (accounts
            .join(groups, accounts["profile"] == groups["_group"], "left_semi")
            .join(libraries, accounts["home_ou"] == libraries["library_id"], "inner")
            .select(*CANDIDATE_COLUMNS))


def _with_cutoff(cands: DataFrame, as_of: datetime, policy: RetentionPolicy) -> DataFrame:
    return cands.withColumn("_cutoff", policy.cutoff_column(F.col("purge_limit_years"), as_of))


def lost_item_borrowers(circulation: DataFrame, asset_copy: DataFrame,
                        lost_status: int = LOST_STATUS) -> DataFrame:
    """Distinct users who ever borrowed a copy whose current status is lost."""
    lost = asset_copy.filter(F.col("status") == lost_status).select(F.col("id").alias("_copy"))
    loans = circulation.filter(F.col("usr").isNotNull()).select("usr", "target_copy")
    return (loans.join(lost, loans["target_copy"] == lost["_copy"], "left_semi")
            .select(F.col("usr").cast("long").alias("usr")).distinct())


def last_activity_after(df: DataFrame, ts_col: str, after: datetime) -> DataFrame:
    """Per user, the latest ``ts_col`` among rows later than ``after``."""
    return (df.filter(F.col("usr").isNotNull() & (F.col(ts_col) > F.lit(after)))
            .groupBy(F.col("usr").cast("long").alias("usr"))
            .agg(F.max(ts_col).alias("_last")))


def open_bill_holders(billable_xact: DataFrame) -> DataFrame:
    """Distinct users with a billable transaction that is not finished."""
    return (billable_xact.filter(F.col("usr").isNotNull() & F.col("xact_finish").isNull())
            .select(F.col("usr").cast("long").alias("usr")).distinct())


def without_lost_items(cands: DataFrame, circulation: DataFrame,
                       asset_copy: DataFrame) -> DataFrame:
    """Candidates less everyone who ever borrowed a copy that is lost now."""
    blocked = lost_item_borrowers(circulation, asset_copy)
    return cands.join(blocked, cands["patron_id"] == blocked["usr"], "left_anti")


def without_recent_loans(cands: DataFrame, circulation: DataFrame,
                         as_of: datetime = DEFAULT_AS_OF,
                         policy: RetentionPolicy = RetentionPolicy()) -> DataFrame:
    """Candidates less everyone with a loan finished after their library's cutoff."""
    last = last_activity_after(circulation, "xact_finish", policy.earliest_cutoff(as_of))
    c = _with_cutoff(cands, as_of, policy)
    return (c.join(last, (c["patron_id"] == last["usr"]) & (last["_last"] > c["_cutoff"]),
                   "left_anti").drop("_cutoff"))


def without_recent_holds(cands: DataFrame, hold_request: DataFrame,
                         as_of: datetime = DEFAULT_AS_OF,
                         policy: RetentionPolicy = RetentionPolicy()) -> DataFrame:
    """Candidates less everyone who requested a hold after their library's cutoff."""
    last = last_activity_after(hold_request, "request_time", policy.earliest_cutoff(as_of))
    c = _with_cutoff(cands, as_of, policy)
    return (c.join(last, (c["patron_id"] == last["usr"]) & (last["_last"] > c["_cutoff"]),
                   "left_anti").drop("_cutoff"))


def without_open_bills(cands: DataFrame, billable_xact: DataFrame) -> DataFrame:
    """Candidates less everyone with an open billable transaction of any age."""
    blocked = open_bill_holders(billable_xact)
    return cands.join(blocked, cands["patron_id"] == blocked["usr"], "left_anti")


def blocking_activity(circulation: DataFrame, asset_copy: DataFrame,
                      hold_request: DataFrame, billable_xact: DataFrame,
                      as_of: datetime = DEFAULT_AS_OF,
                      policy: RetentionPolicy = RetentionPolicy()) -> DataFrame:
    """One row per user with any activity that could block a purge.

    The four sources are unioned and reduced with a single aggregate, so the
    activity tables are shuffled once, after map-side combining.
    """
    earliest = policy.earliest_cutoff(as_of)
    null_ts = F.lit(None).cast("timestamp")
    lost = lost_item_borrowers(circulation, asset_copy).select(
        "usr", F.lit(True).alias("lost"), null_ts.alias("loan"), null_ts.alias("hold"),
        F.lit(False).alias("open_bill"))
    loans = circulation.filter(F.col("usr").isNotNull() & (F.col("xact_finish") > F.lit(earliest))) \
        .select(F.col("usr").cast("long").alias("usr"), F.lit(False).alias("lost"),
                F.col("xact_finish").cast("timestamp").alias("loan"), null_ts.alias("hold"),
                F.lit(False).alias("open_bill"))
    holds = hold_request.filter(F.col("usr").isNotNull() & (F.col("request_time") > F.lit(earliest))) \
        .select(F.col("usr").cast("long").alias("usr"), F.lit(False).alias("lost"),
                null_ts.alias("loan"), F.col("request_time").cast("timestamp").alias("hold"),
                F.lit(False).alias("open_bill"))
    bills = open_bill_holders(billable_xact).select(
        "usr", F.lit(False).alias("lost"), null_ts.alias("loan"), null_ts.alias("hold"),
        F.lit(True).alias("open_bill"))
    return (lost.unionByName(loans).unionByName(holds).unionByName(bills)
            .groupBy("usr")
            .agg(F.max("lost").alias("any_lost"), F.max("loan").alias("last_loan"),
                 F.max("hold").alias("last_hold"), F.max("open_bill").alias("any_open_bill")))


def eligibility_flags(cands: DataFrame, circulation: DataFrame, asset_copy: DataFrame,
                      hold_request: DataFrame, billable_xact: DataFrame,
                      as_of: datetime = DEFAULT_AS_OF,
                      policy: RetentionPolicy = RetentionPolicy()) -> DataFrame:
    """Candidates with one boolean per exclusion, each judged on its own."""
    act = blocking_activity(circulation, asset_copy, hold_request, billable_xact, as_of, policy)
    c = _with_cutoff(cands, as_of, policy)
    j = c.join(act, c["patron_id"] == act["usr"], "left")
    return j.select(
        *CANDIDATE_COLUMNS,
        F.coalesce(F.col("any_lost"), F.lit(False)).alias("with_lost_item"),
        F.coalesce(F.col("last_loan") > F.col("_cutoff"), F.lit(False)).alias("with_recent_loan"),
        F.coalesce(F.col("last_hold") > F.col("_cutoff"), F.lit(False)).alias("with_recent_hold"),
        F.coalesce(F.col("any_open_bill"), F.lit(False)).alias("with_open_bill"),
    )


def eligible_from_db(db, as_of: datetime = DEFAULT_AS_OF,
                     policy: RetentionPolicy = RetentionPolicy()) -> DataFrame:
    """Patrons who may be purged as of ``as_of``: candidates that pass all four
    exclusions, one row each."""
    cands = purge_candidates(db["patron"], db["grp_tree"], db["org_unit"], as_of, policy)
    flags = eligibility_flags(cands, db["circulation"], db["asset_copy"], db["hold_request"],
                              db["billable_xact"], as_of, policy)
    blocked = F.col(EXCLUSION_FLAGS[0])
    for flag in EXCLUSION_FLAGS[1:]:
        blocked = blocked | F.col(flag)
    return flags.filter(~blocked).select(*CANDIDATE_COLUMNS)


def eligibility_breakdown(db, as_of: datetime = DEFAULT_AS_OF,
                          policy: RetentionPolicy = RetentionPolicy()) -> DataFrame:
    """Per library: candidates, how many each exclusion blocks, and how many remain."""
    cands = purge_candidates(db["patron"], db["grp_tree"], db["org_unit"], as_of, policy)
    flags = eligibility_flags(cands, db["circulation"], db["asset_copy"], db["hold_request"],
                              db["billable_xact"], as_of, policy)
    any_block = F.col(EXCLUSION_FLAGS[0])
    for flag in EXCLUSION_FLAGS[1:]:
        any_block = any_block | F.col(flag)
    return (flags.groupBy(F.col("home_ou").alias("library_id"), "shortname")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 *[F.count_if(F.col(flag)).alias(flag) for flag in EXCLUSION_FLAGS],
                 F.count_if(~any_block).alias("eligible")))


def patron_last_activity(patron: DataFrame, circulation: DataFrame,
                         hold_request: DataFrame) -> DataFrame:
    """Latest loan finish and hold request per patron, NULL when there is none."""
    null_ts = F.lit(None).cast("timestamp")
    loans = circulation.filter(F.col("usr").isNotNull() & F.col("xact_finish").isNotNull()) \
        .select(F.col("usr").cast("long").alias("usr"),
                F.col("xact_finish").cast("timestamp").alias("loan"), null_ts.alias("hold"))
    holds = hold_request.filter(F.col("usr").isNotNull()) \
        .select(F.col("usr").cast("long").alias("usr"), null_ts.alias("loan"),
                F.col("request_time").cast("timestamp").alias("hold"))
    last = (loans.unionByName(holds).groupBy("usr")
            .agg(F.max("loan").alias("last_loan_finish"), F.max("hold").alias("last_hold_request")))
    ids = patron.select(F.col("id").cast("long").alias("patron_id"))
    j = ids.join(last, ids["patron_id"] == last["usr"], "left")
    return j.select("patron_id", "last_loan_finish", "last_hold_request",
                    F.greatest("last_loan_finish", "last_hold_request").alias("last_activity"))


_DAY_MICROS = 86_400_000_000


def plus_calendar_years(ts: Column, years: Column) -> Column:
    """The first instant whose cutoff (``minus_years``) reaches ``ts``: ``ts``
    plus whole calendar years in UTC, and 1 March 00:00 for a 29 February
    that lands in a common year.  Computed on UTC day numbers, so the session
    time zone does not matter."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(_DAY_MICROS)).cast("int")
    day = F.date_from_unix_date(days)
    time_of_day = micros - days.cast("long") * F.lit(_DAY_MICROS)
    target = F.add_months(day, years * 12)
    leap_slip = (F.month(day) == 2) & (F.dayofmonth(day) == 29) & (F.dayofmonth(target) == 28)
    target_micros = F.unix_date(target).cast("long") * F.lit(_DAY_MICROS)
    return F.when(leap_slip, F.timestamp_micros(target_micros + F.lit(_DAY_MICROS))) \
        .otherwise(F.timestamp_micros(target_micros + time_of_day))


def upcoming_eligibility(db, as_of: datetime = DEFAULT_AS_OF,
                         policy: RetentionPolicy = RetentionPolicy()) -> DataFrame:
    """Candidates held back only by recent loans or holds, with the date they
    become eligible if nothing else happens: their latest blocking loan finish
    or hold request plus their library's retention years.

    For planning the next round; candidates with a lost item or an open bill
    are left out, since time alone does not clear them.  Columns: patron_id,
    home_ou, shortname, purge_limit_years, last_activity, eligible_from.
    """
    cands = purge_candidates(db["patron"], db["grp_tree"], db["org_unit"], as_of, policy)
    act = blocking_activity(db["circulation"], db["asset_copy"], db["hold_request"],
                            db["billable_xact"], as_of, policy)
    c = _with_cutoff(cands, as_of, policy)
    j = c.join(act, c["patron_id"] == act["usr"], "inner")
    last = F.greatest("last_loan", "last_hold")
    held = j.filter(~F.coalesce(F.col("any_lost"), F.lit(False))
                    & ~F.coalesce(F.col("any_open_bill"), F.lit(False))
                    & (last > F.col("_cutoff")))
    return held.select(*CANDIDATE_COLUMNS, last.alias("last_activity"),
                       plus_calendar_years(last, F.col("purge_limit_years")).alias("eligible_from"))
