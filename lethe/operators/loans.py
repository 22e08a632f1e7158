"""Ageing the loan history of erased accounts.

Erasure deletes an account's current loans, but the loan history keeps the
link from each past loan to the person.  What the host database's own
triggers would do on deactivation is done here as a job: each loan of an
erased account becomes an aged loan that keeps only coarse demographics
(home library, permission group, birth year) and drops the account id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.lookup import as_subject_set
from lethe.operators.erasure import reassign_references
from lethe.policy import ERASURE_MARKER


def erased_accounts(patron: DataFrame) -> DataFrame:
    """Accounts whose username is their own id followed by the erasure marker."""
    return patron.filter(F.col("usrname").startswith(
        F.concat(F.col("id").cast("string"), F.lit(f"-{ERASURE_MARKER}-"))))


def age_loan_history(patron: DataFrame, circulation: DataFrame,
                     accounts: DataFrame | None = None) -> DataFrame:
    """One aged row per loan of the given accounts, without the account id.

    ``accounts`` holds the ids (column ``id``) being deactivated, such as a
    round's subjects; by default, accounts already marked as erased.  Repeated
    loan rows give one aged row.

    Columns: id, usr_home_ou, usr_profile, usr_birth_year, target_copy,
    circ_lib, xact_start, checkin_time, xact_finish.
    """
    if accounts is None:
        accounts = erased_accounts(patron).select("id")
    ids = accounts.select(F.col("id").cast("long").alias("_a")).distinct()
    owners = patron.join(ids, patron["id"] == ids["_a"], "left_semi")
    who = owners.select(
        F.col("id").alias("_u"), F.col("home_ou").cast("long").alias("usr_home_ou"),
        F.col("profile").cast("long").alias("usr_profile"),
        F.year("dob").alias("usr_birth_year"))
    loans = circulation.join(who, circulation["usr"] == who["_u"], "inner")
    return loans.select(F.col("id").cast("long").alias("id"), "usr_home_ou", "usr_profile",
                        "usr_birth_year", "target_copy", "circ_lib", "xact_start",
                        "checkin_time", "xact_finish").dropDuplicates()


def aged_loans(patron: DataFrame, patron_address: DataFrame, circulation: DataFrame, subjects) -> DataFrame:
    """The loans that erasing ``subjects`` deletes, without the people.

    In place of the account stand the post code of its mailing address (of its
    billing address, if the first has none), home library, permission group and
    birth year.  Staff who are erased themselves give way to their stand-ins.
    Repeated rows of a loan give one.
    """
    subj = as_subject_set(subjects)
    codes = patron_address.filter(F.col("post_code").isNotNull())
    who = patron.join(subj.ids("_s"), F.col("id") == F.col("_s"), "left_semi").select(
        F.col("id").alias("_u"), "mailing_address", "billing_address",
        F.col("home_ou").cast("long").alias("usr_home_ou"), F.col("profile").cast("long").alias("usr_profile"),
        F.year("dob").alias("usr_birth_year"))
    for column in ("mailing_address", "billing_address"):
        code = codes.select(F.col("id").alias(f"_{column}"), F.col("post_code").alias(f"_code_{column}"))
        who = who.join(code, F.col(column) == F.col(f"_{column}"), "left")
    who = who.select("_u", F.coalesce("_code_mailing_address", "_code_billing_address").alias("usr_post_code"),
                     "usr_home_ou", "usr_profile", "usr_birth_year")
    if subj.small:
        who = F.broadcast(who)
    loans = reassign_references(circulation, ["circ_staff", "checkin_staff"], subj)
    rest = [c for c in circulation.columns if c not in ("id", "usr")]
    return (loans.join(who, loans["usr"] == who["_u"]).dropDuplicates(["id"])
            .select("id", "usr_post_code", "usr_home_ou", "usr_profile", "usr_birth_year", *rest))
