"""Shared addresses and references that erasure would break.

Households share address rows: one account points its mailing or billing
address at another account's address.  The original guard is a self-join with
a four-way OR, which Spark can only run as a nested loop.  Here each account's
two address ids are unpivoted into (user, address) pairs and grouped by
address, an equi-aggregate.  An address shared by a third of all users then
costs one combined row per map task, not a quadratic join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.components import connected_components
from lethe.functions.lookup import as_subject_set
from lethe.session import checkpoint

ADDRESS_COLUMNS = ("mailing_address", "billing_address")


def address_links(patron: DataFrame) -> DataFrame:
    """Distinct (user_id, address_id) over the mailing and billing columns."""
    addr = F.array_distinct(F.array_compact(F.array(
        *[F.col(c).cast("long") for c in ADDRESS_COLUMNS])))
    return patron.select(F.col("id").cast("long").alias("user_id"),
                         F.explode(addr).alias("address_id"))


def shared_addresses(patron: DataFrame) -> DataFrame:
    """Address ids used by two or more distinct users, with their number."""
    links = address_links(patron)
    return (links.groupBy("address_id")
            .agg(F.count(F.lit(1)).alias("users_sharing"),
                 F.min("user_id").alias("_lo"), F.max("user_id").alias("_hi"))
            .filter(F.col("_lo") != F.col("_hi"))
            .select("address_id", F.col("users_sharing").cast("long").alias("users_sharing")))


def shared_address_users(patron: DataFrame) -> DataFrame:
    """Users whose mailing or billing address id is also another user's mailing
    or billing address id.  NULL never matches; using one address for one's own
    mailing and billing does not count."""
    links = address_links(patron)
    shared = shared_addresses(patron).select(F.col("address_id").alias("_a"))
    return (links.join(shared, links["address_id"] == shared["_a"], "left_semi")
            .select("user_id").distinct())


def shared_address_members(patron: DataFrame) -> DataFrame:
    """One row per user of each shared address, with how many users share it.

    This explains every block by the address guard in rows linear in the
    number of accounts, where a list of all sharing pairs would grow with the
    square of a household's size.
    """
    links = address_links(patron)
    shared = shared_addresses(patron).withColumnRenamed("address_id", "_a")
    return (links.join(shared, links["address_id"] == shared["_a"], "inner")
            .select("address_id", "user_id", "users_sharing"))


def households(patron: DataFrame) -> DataFrame:
    """(user_id, household_id) of everyone who shares an address, over chains of any length.

    A household is named for its smallest user.  Users of an address are linked to
    one of them, not to each other, so links grow with users, whoever shares.
    """
    links = address_links(patron)
    first = links.groupBy(F.col("address_id").alias("_a")).agg(F.min("user_id").alias("b"))
    stars = links.join(first, links["address_id"] == first["_a"]).select(F.col("user_id").alias("a"), "b")
    return connected_components(stars).select(F.col("node").alias("user_id"), F.col("component").alias("household_id"))


def blocked_households(patron: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged users (column target_user) who share an address, with their household's size.

    Where members equals staged_members, only the household itself holds its
    members back.  Columns: user_id, household_id, members, staged_members.
    """
    members = checkpoint(households(patron))
    marked = members.join(staged.select(F.col("target_user").cast("long").alias("_s")).distinct(),
                          F.col("user_id") == F.col("_s"), "left")
    sizes = marked.groupBy(F.col("household_id").alias("_h")).agg(
        F.count("*").alias("members"), F.count("_s").alias("staged_members"))
    return (marked.filter("_s IS NOT NULL").join(sizes, F.col("household_id") == F.col("_h"))
            .select("user_id", "household_id", "members", "staged_members"))


def household_outcomes(patron: DataFrame, patron_address: DataFrame, staged: DataFrame, stand_in: int) -> DataFrame:
    """Whether each blocked household can be erased whole: (user_id, household_id, outcome).

    ``incomplete``: a member is not staged, has no profile or is the stand-in.
    ``rejected_reference``: someone outside refers to an address that a member owns.
    Else ``erased``.  All members share one outcome.
    """
    members = checkpoint(households(patron))
    wanted = (staged.select(F.col("target_user").cast("long").alias("id")).distinct()
              .join(patron.filter("profile IS NOT NULL").select("id"), "id", "left_semi")
              .filter(F.col("id") != stand_in).select(F.col("id").alias("_w")))
    complete = (members.join(wanted, F.col("user_id") == F.col("_w"), "left").groupBy("household_id")
                .agg((F.count("_w") == F.count("*")).alias("_complete")))

    used = (address_links(patron).unionByName(patron_address.filter("replaces IS NOT NULL").select(
        F.col("usr").cast("long").alias("user_id"), F.col("replaces").cast("long").alias("address_id"))))
    owners = patron_address.select(F.col("id").alias("_a"), F.col("usr").cast("long").alias("owner"))
    pairs = used.join(owners, F.col("address_id") == F.col("_a")).select("user_id", "owner").distinct()
    inside = members.select(F.col("user_id").alias("owner"), "household_id")
    holder = members.select("user_id", F.col("household_id").alias("_holder"))
    rejected = (pairs.filter("user_id <> owner").join(inside, "owner").join(holder, "user_id", "left")
                .filter(~F.col("household_id").eqNullSafe(F.col("_holder"))).select("household_id").distinct()
                .withColumn("_rejected", F.lit(True)))
    outcome = (F.when(~F.col("_complete"), "incomplete").when(F.col("_rejected"), "rejected_reference")
               .otherwise("erased"))
    mine = members.join(staged.select(F.col("target_user").alias("user_id")).distinct(), "user_id", "left_semi")
    return (mine.join(complete, "household_id").join(rejected, "household_id", "left")
            .select("user_id", "household_id", outcome.alias("outcome")))


def reference_violations(patron: DataFrame, patron_address: DataFrame, subjects) -> DataFrame:
    """Subjects whose address deletion would orphan another row's reference.

    An address owned by subject ``s`` is referenced by a patron row other than
    ``s`` (mailing or billing) or by an address row of another owner
    (``replaces``).  References are first reduced to the smallest and largest
    referencing user per (address, column), so the join with the subjects'
    addresses has one row per key however many users point at an address.
    """
    subj = as_subject_set(subjects)
    ids = subj.ids("_s")
    owned = (patron_address.join(ids, patron_address["usr"] == ids["_s"], "inner")
             .select(F.col("id").cast("long").alias("parent_key"),
                     F.col("usr").cast("long").alias("src_usr")))
    from_patron = (patron.select(F.col("id").cast("long").alias("_ref"), F.explode(F.array(
        *[F.struct(F.lit(c).alias("child_column"), F.col(c).cast("long").alias("_addr"))
          for c in ADDRESS_COLUMNS])).alias("_link"))
        .select("_ref", "_link.child_column", "_link._addr")
        .filter(F.col("_addr").isNotNull())
        .groupBy("_addr", "child_column")
        .agg(F.min("_ref").alias("_lo"), F.max("_ref").alias("_hi"))
        .withColumn("child_table", F.lit("patron")))
    from_address = (patron_address.filter(F.col("replaces").isNotNull())
                    .groupBy(F.col("replaces").cast("long").alias("_addr"))
                    .agg(F.min("usr").cast("long").alias("_lo"), F.max("usr").cast("long").alias("_hi"))
                    .select("_addr", F.lit("replaces").alias("child_column"), "_lo", "_hi",
                            F.lit("patron_address").alias("child_table")))
    refs = from_patron.unionByName(from_address)
    j = owned.join(refs, owned["parent_key"] == refs["_addr"], "inner")
    return (j.filter(~((F.col("_lo") == F.col("src_usr")) & (F.col("_hi") == F.col("src_usr"))))
            .select("src_usr", "child_table", "child_column", "parent_key").distinct())
