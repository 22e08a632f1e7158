"""Review sheets: what each library needs to look over the people in its purge bucket."""

from __future__ import annotations

from datetime import datetime
from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.operators.addresses import shared_address_users
from lethe.operators.buckets import purge_bucket_items, purge_buckets
from lethe.operators.eligibility import eligible_from_db, patron_last_activity
from lethe.policy import DEFAULT_AS_OF, PURGE_BUCKET_PREFIX

PEOPLE_PER_FILE = 100_000


def library_review_sheets(db: Mapping[str, DataFrame], as_of: datetime = DEFAULT_AS_OF,
                          prefix: str = PURGE_BUCKET_PREFIX) -> DataFrame:
    """One row per purge bucket and person in it, with the signs that staff look for:
    the last loan or hold, whether the person is still eligible, and whether a
    shared address will hold them back.  Unknown accounts have nulls and false flags.
    """
    items = purge_bucket_items(db["user_bucket"], db["user_bucket_item"], prefix).select(
        F.col("bucket").cast("long").alias("bucket_id"), F.col("target_user").cast("long").alias("user_id")).distinct()
    libraries = db["org_unit"].select(F.col("id").alias("_ou"), F.col("name").alias("library_name"))
    buckets = purge_buckets(db["user_bucket"], prefix).select(F.col("id").alias("_b"), "owning_lib").join(
        libraries, F.col("owning_lib") == F.col("_ou"), "left").select("_b", "library_name")
    last = patron_last_activity(db["patron"], db["circulation"], db["hold_request"]).select(
        F.col("patron_id").alias("_l"), "last_activity")
    eligible = eligible_from_db(db, as_of).select(F.col("patron_id").alias("_e"))
    shared = shared_address_users(db["patron"]).select(F.col("user_id").alias("_s"))
    people = db["patron"].select(F.col("id").alias("_p"), "usrname", "first_given_name", "family_name", "active")
    known = F.col("_p").isNotNull()
    return (items.join(buckets, F.col("bucket_id") == F.col("_b"))
            .join(people, F.col("user_id") == F.col("_p"), "left")
            .join(last, F.col("user_id") == F.col("_l"), "left")
            .join(eligible, F.col("user_id") == F.col("_e"), "left")
            .join(shared, F.col("user_id") == F.col("_s"), "left")
            .select("bucket_id", "library_name", "user_id", "usrname", "first_given_name", "family_name", "active",
                    "last_activity", (known & F.col("_e").isNotNull()).alias("eligible"),
                    (known & F.col("_s").isNotNull()).alias("shares_address")))


def write_sheets(sheets: DataFrame, target: str) -> DataFrame:
    """Write each bucket's sheet to a folder of its own, ``target/sheet=<bucket id>``.

    Rows are dealt to tasks by ranges of bucket and person, so a very large bucket is
    shared by several tasks and small ones are written together.
    """
    (sheets.withColumn("sheet", F.col("bucket_id")).repartitionByRange("bucket_id", "user_id")
     .sortWithinPartitions("bucket_id", "user_id").write.option("maxRecordsPerFile", PEOPLE_PER_FILE)
     .partitionBy("sheet").mode("errorifexists").parquet(target))
    return sheets.sparkSession.read.schema(sheets.schema).parquet(target).select(sheets.columns)
